"""The star as DataFrames: read from a warehouse, or derived from landed polls.

`DerivedStar` is what loading every landed poll into an empty warehouse
produces, built from the same operators as the load but without writing the
intermediate tables; the reports run on either form. Members are computed on
first use, so a report that needs only facts and devices never numbers the
history.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.calendar import date_key
from footfall.functions.reading_time import parse_reading_time
from footfall.operators import readings, star
from footfall.operators.dimensions import (
    DEFAULT_CALENDAR,
    Calendar,
    build_date_dimension,
    build_device_dimension,
    build_time_dimension,
)
from footfall.plans.warehouse import Warehouse
from footfall.session import checkpoint_dir, new_work_dir
from footfall.sources.landing import Landing


class DerivedStar:
    """The star that one load of all landed polls into an empty warehouse leaves."""

    # Columns that order the fact candidates by arrival.
    arrival_order = star.ARRIVAL_ORDER

    def __init__(self, spark: SparkSession, landing: Landing, calendar: Calendar = DEFAULT_CALENDAR):
        self.spark = spark
        self.landing = landing
        self.calendar = calendar

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR) -> "DerivedStar":
        return cls(spark, Landing.read(spark, source_dir), calendar)

    # -- dimensions ------------------------------------------------------------

    @cached_property
    def d_date(self) -> DataFrame:
        return build_date_dimension(self.spark, self.calendar)

    @cached_property
    def d_time(self) -> DataFrame:
        return build_time_dimension(self.spark)

    @cached_property
    def d_device(self) -> DataFrame:
        return build_device_dimension(self.landing.device_register)

    @cached_property
    def d_weather(self) -> DataFrame:
        empty = self.spark.createDataFrame([], schemas.D_WEATHER)
        # One row for each member; the readings themselves aren't kept for this alone.
        staged = self.staged if "checked" in self.__dict__ else readings.staged_readings(readings.check_readings(self.landing))
        checkpoint_dir(self.spark)
        return star.new_weather_members(star.weather_members(staged).checkpoint(), empty, 0)

    # -- readings ----------------------------------------------------------------

    @cached_property
    def checked(self) -> DataFrame:
        """Every delivered record with its reject reason, computed once, since the weather
        numbering, the facts and the history all start from it.

        Kept as a Parquet table in the checkpoint folder: it takes a fraction of a
        checkpoint's room, and each report reads only the columns it needs.
        """
        checked = readings.outcome_columns(readings.check_readings(self.landing))
        path = new_work_dir(self.spark, "checked")
        checked.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(checked.schema).parquet(path)

    @cached_property
    def staged(self) -> DataFrame:
        return readings.staged_readings(self.checked)

    @cached_property
    def staging_rejects(self) -> DataFrame:
        """Rejects with the poll's polled_at."""
        return readings.staging_rejects(self.checked)

    # -- facts -------------------------------------------------------------------

    @cached_property
    def fact_stage(self) -> DataFrame:
        return star.build_fact_stage(self.staged, self.d_device, self.d_weather, self.calendar)

    @cached_property
    def fact_rejects(self) -> DataFrame:
        polls = self.landing.polls().select("poll_id", "polled_at")
        return star.fact_rejects(self.fact_stage).join(polls, "poll_id", "left")

    @cached_property
    def fact_candidates(self) -> DataFrame:
        return star.fact_candidates(self.fact_stage)

    @cached_property
    def facts(self) -> DataFrame:
        return star.first_per_key(self.fact_candidates)

    def day(self, date_id: int, *columns: str) -> DataFrame:
        """Columns of one day's facts; `temperature` can be asked for, too.

        Only the polls that sent a reading of this day are checked. Their ids are
        stored, so that the planner knows how few they are and sends them to the
        records instead of shuffling these. Weather members are numbered only
        for their key.
        """
        read_at = parse_reading_time(F.col("iso_time"))
        sent = self.landing.sensor_records.where(date_key(F.to_date(read_at)) == date_id).select("poll_id").distinct()
        path = new_work_dir(self.spark, "polls-of-day")
        sent.write.parquet(path)
        checked = readings.check_readings(self.landing.restrict(self.spark.read.schema(sent.schema).parquet(path)))
        staged = readings.staged_readings(checked.where(date_key(F.to_date("iso_ts")) == date_id))
        keyed = star.lookup_time_key(star.lookup_date_key(star.lookup_device_key(staged, self.d_device), self.calendar))
        if "weather_dim_id" in columns:
            keyed = star.lookup_weather_key(keyed, self.d_weather)
        keyed = keyed.withColumn("temperature", F.col("temperature").cast("double"))
        values = tuple(c for c in columns if c not in schemas.FACT_KEY)
        return star.first_per_key(star.fact_candidates(keyed), values=values).select(*columns)

    @property
    def arrived(self) -> DataFrame:
        """The history's readings without their numbers, for reports that don't need these."""
        return self.staged

    @cached_property
    def history(self) -> DataFrame:
        empty = self.spark.createDataFrame([], schemas.HISTORY)
        return star.new_history(self.staged, empty, 0)


class StoredStar:
    """The star as a warehouse holds it."""

    # History ids follow arrival.
    arrival_order = ("id",)

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.calendar = warehouse.calendar

    @property
    def d_date(self) -> DataFrame:
        return self.warehouse.read("d_date")

    @property
    def d_time(self) -> DataFrame:
        return self.warehouse.read("d_time")

    @property
    def d_device(self) -> DataFrame:
        return self.warehouse.read("d_device")

    @property
    def d_weather(self) -> DataFrame:
        return self.warehouse.read("d_weather")

    @property
    def facts(self) -> DataFrame:
        return self.warehouse.facts()

    def day(self, date_id: int, *columns: str) -> DataFrame:
        """Columns of one day's facts; `temperature` can be asked for, too."""
        facts = self.facts.where(F.col("date_dim_id") == date_id)
        if "temperature" in columns:
            facts = facts.join(self.d_weather.select("weather_dim_id", "temperature"), "weather_dim_id")
        return facts.select(*columns)

    @property
    def history(self) -> DataFrame:
        return self.warehouse.history()

    @property
    def arrived(self) -> DataFrame:
        return self.history

    @property
    def fact_stage(self) -> DataFrame:
        """Every reading of the history with its keys; the stored stage holds the last load only."""
        return star.build_fact_stage(self.history, self.d_device, self.d_weather, self.calendar, carry=("id",))

    @property
    def fact_candidates(self) -> DataFrame:
        return star.fact_candidates(self.fact_stage)

    @property
    def staging_rejects(self) -> DataFrame:
        return self.warehouse.read("staging_rejects").drop("poll_month")

    @property
    def fact_rejects(self) -> DataFrame:
        return self.warehouse.read("fact_rejects").drop("poll_month")


def poll_date_of(df: DataFrame) -> F.Column:
    """The poll date of a rejects frame, stored or derived."""
    return F.col("poll_date") if "poll_date" in df.columns else F.to_date("polled_at")

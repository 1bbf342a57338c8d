"""Landed poll tables.

Collectors land each poll as one `poll_log` row, the sensor response's `data`
array as `sensor_records` rows and the weather object as one
`weather_responses` row; the counter register and the weather code list sit
beside them. A poll that lands twice repeats its rows identically, so every
reader here keeps one row per key, using a partial aggregate that collapses
copies before they are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas

TABLES = {
    "poll_log": schemas.POLL_LOG,
    "sensor_records": schemas.SENSOR_RECORDS,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "device_register": schemas.DEVICE_REGISTER,
    "weather_codes": schemas.WEATHER_CODES,
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table `<source_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Landing:
    """The five landed tables, as DataFrames. Any of them may be a filtered view."""

    poll_log: DataFrame
    sensor_records: DataFrame
    weather_responses: DataFrame
    device_register: DataFrame
    weather_codes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Landing":
        return cls(**{name: read_table(spark, source_dir, name) for name in TABLES})

    # -- one row per key ----------------------------------------------------

    # Copies are identical whole rows, so a whole-row distinct keeps one row
    # per key; it runs as a hash aggregate with a map-side partial step.

    def polls(self) -> DataFrame:
        """One row per poll_id; a poll landed twice has identical rows."""
        return self.poll_log.distinct()

    def records(self) -> DataFrame:
        """One row per (poll_id, pos) of the sensor records.

        Shuffled by poll, so that joins with polls need no shuffle of their own.
        """
        return self.sensor_records.repartition("poll_id").distinct()

    def weather(self) -> DataFrame:
        """One row per poll_id of the weather responses."""
        return self.weather_responses.distinct()

    # -- batches --------------------------------------------------------------

    def restrict(self, poll_ids: DataFrame) -> "Landing":
        """The same landing restricted to the polls in `poll_ids` (a poll_id column)."""
        keys = poll_ids.select("poll_id").distinct()
        return Landing(
            poll_log=self.poll_log.join(keys, "poll_id", "left_semi"),
            sensor_records=self.sensor_records.join(keys, "poll_id", "left_semi"),
            weather_responses=self.weather_responses.join(keys, "poll_id", "left_semi"),
            device_register=self.device_register,
            weather_codes=self.weather_codes,
        )

    def arrival_order(self) -> DataFrame:
        """poll_id with its rank in landing order (landed_at, then poll_id), from 1."""
        from footfall.operators.keys import assign_surrogate_keys

        polls = self.polls().select("poll_id", "landed_at")
        return assign_surrogate_keys(polls, ["landed_at", "poll_id"], "arrival_rank")


def landed_dates(poll_log: DataFrame) -> DataFrame:
    """The landing date of every poll."""
    return poll_log.select("poll_id", F.to_date("landed_at").alias("landed_date")).dropDuplicates(["poll_id"])


def id_runs(polls: DataFrame, at_most: int = 20) -> Column:
    """A condition on poll_id that the polls meet and most others don't.

    Poll ids grow with time, so the ids of a day lie together. The condition
    names a few ranges, from which Parquet statistics tell which row groups to
    skip; one late poll doesn't stretch the range to its day.
    """
    days = polls.groupBy(F.to_date("polled_at")).agg(F.min("poll_id").alias("low"), F.max("poll_id").alias("high")).collect()
    runs: list[list[int]] = []
    for low, high in sorted((day.low, day.high) for day in days if day.low is not None):
        if runs and low <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], high)
        else:
            runs.append([low, high])
    while len(runs) > at_most:
        closest = min(range(1, len(runs)), key=lambda k: runs[k][0] - runs[k - 1][1])
        runs[closest - 1][1] = runs.pop(closest)[1]
    return reduce(Column.__or__, (F.col("poll_id").between(low, high) for low, high in runs), F.lit(False))

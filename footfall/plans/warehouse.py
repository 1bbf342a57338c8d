"""The Parquet warehouse and its incremental load.

Layout below the warehouse folder, one folder per table:

    d_date, d_time, d_device, d_weather          dimensions
    staged_readings                               the batch being loaded, its rejects included
    staging_rejects    (partitioned by poll_month) records that could not be staged
    fact_footfall_stage                            keys of the staged readings
    fact_rejects       (partitioned by poll_month) staged readings that cannot be facts
    fact_footfall      (partitioned by date_dim_id)
    reading_history    (partitioned by poll_date)

A load is `stage` then `refresh`. Every step appends only rows it does not
find already written (anti-joins on the table's key, limited to the partitions
the batch touches and to the batch's range of poll ids, which Parquet
statistics turn into skipped row groups, since poll ids grow with time), so a
load stopped after any step can simply be run again,
and a batch loaded twice changes nothing. Weather members are written before
the facts that point at them. Parquet enforces no key, so there must be one
writer at a time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators import readings, star
from footfall.operators.dimensions import (
    DEFAULT_CALENDAR,
    Calendar,
    build_date_dimension,
    build_device_dimension,
    build_time_dimension,
)
from footfall.operators.keys import max_key
from footfall.sources.landing import Landing, id_runs

TABLES = {
    "d_date": (schemas.D_DATE, None),
    "d_time": (schemas.D_TIME, None),
    "d_device": (schemas.D_DEVICE, None),
    "d_weather": (schemas.D_WEATHER, None),
    "staged_readings": (schemas.CHECKED_RECORDS, None),
    "staging_rejects": (schemas.STORED_REJECTS, "poll_month"),
    "fact_footfall_stage": (schemas.FACT_STAGE, None),
    "fact_rejects": (schemas.STORED_REJECTS, "poll_month"),
    "fact_footfall": (schemas.FACT, "date_dim_id"),
    "reading_history": (schemas.STORED_HISTORY, "poll_date"),
    "fact_footfall_rebuilt": (schemas.FACT, "date_dim_id"),
    "key_marks": (schemas.KEY_MARKS, None),
    # Copies that a table is replaced from; empty except while that happens.
    "staging_rejects_revised": (schemas.STORED_REJECTS, "poll_month"),
    "fact_rejects_revised": (schemas.STORED_REJECTS, "poll_month"),
    "fact_footfall_compacted": (schemas.FACT, "date_dim_id"),
    "reading_history_compacted": (schemas.STORED_HISTORY, "poll_date"),
}

INIT_TABLES = ["d_date", "d_time", "d_device", "d_weather", "fact_footfall", "staged_readings", "reading_history"]
REFRESH_TABLES = [
    "staged_readings", "d_weather", "fact_footfall_stage", "fact_footfall",
    "reading_history", "d_date", "d_time", "d_device",
]

# Views of the ingest stream: schema and partition column.
STREAM_VIEWS = {
    "view_daily_visitors": (
        "device_name string, date_dim_id int, visitors bigint, n_readings bigint, month_id int", "month_id"),
    "view_reject_counts": ("poll_date date, reject_reason string, n_rows bigint, poll_month int", "poll_month"),
}

# Steps of a load, in order; a load may be stopped after any of them.
STEPS = [
    "stage", "weather_members", "fact_stage", "fact_rejects", "facts", "history", "clear_staging",
]


class StopAfter(Exception):
    """Raised by a load asked to stop after a given step (for recovery drills)."""


def _month(date_col: F.Column) -> F.Column:
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def _poll_range(df: DataFrame) -> tuple[int, int] | None:
    """Smallest and largest poll_id of a batch (one aggregate row)."""
    lo, hi = df.agg(F.min("poll_id"), F.max("poll_id")).head()
    return None if lo is None else (int(lo), int(hi))


def _in_range(df: DataFrame, poll_range: tuple[int, int] | None) -> DataFrame:
    if poll_range is None:
        return df.limit(0)
    return df.filter(F.col("poll_id").between(*poll_range))


def _span(df: DataFrame, column: str) -> tuple:
    """Smallest and largest value of a column (one aggregate row); None twice if it has none."""
    return tuple(df.agg(F.min(column), F.max(column)).head())


def _month_span(dates: tuple) -> tuple:
    return tuple(None if d is None else d.year * 100 + d.month for d in dates)


@dataclass
class Warehouse:
    spark: SparkSession
    path: str
    calendar: Calendar = field(default=DEFAULT_CALENDAR)

    def table_path(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    # -- reading ---------------------------------------------------------------

    def read(self, name: str) -> DataFrame:
        """A table with its declared schema and column order (partition column last)."""
        if name == "staged_readings":
            return self._checked_records().where("reject_reason is null").drop("reject_reason")
        return self._stored(name)

    def _stored(self, name: str) -> DataFrame:
        schema, _ = TABLES[name]
        df = self.spark.read.schema(schema).parquet(self.table_path(name))
        return df.select(*[f.name for f in schema.fields])

    def _checked_records(self) -> DataFrame:
        """The batch being loaded: its staged readings, and its rejects with their reason."""
        return self._stored("staged_readings")

    def facts(self) -> DataFrame:
        return self.read("fact_footfall")

    def history(self) -> DataFrame:
        return self.read("reading_history").drop("poll_date")

    def rejects(self, name: str) -> DataFrame:
        return self.read(name).select("poll_id", "pos", "reject_reason")

    def count(self, name: str) -> int:
        return self.read(name).count()

    def counts(self, names: list[str]) -> DataFrame:
        """(table_name, n_rows) per table, as one lazy plan (a union of counts)."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("table_name"), "n_rows") for n in names]
        return reduce(DataFrame.unionByName, parts)

    # -- writing ---------------------------------------------------------------

    def write(self, df: DataFrame, name: str, mode: str, in_ranges: bool = False) -> None:
        """Write a table's columns of df, in the table's types and partitions.

        `in_ranges` says that each task of df already holds few partition values.
        """
        schema, partition = TABLES[name]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        writer = out
        if partition is not None and not in_ranges:
            # Rows of one partition value go to few files; adaptive execution
            # splits a value that holds too many rows.
            writer = out.hint("rebalance", partition)
        w = writer.write.mode(mode)
        if partition is not None:
            w = w.partitionBy(partition)
        w.parquet(self.table_path(name))

    def _empty(self, name: str) -> DataFrame:
        schema, _ = TABLES[name]
        return self.spark.createDataFrame([], schema)

    def _write_all(self, writes: list[tuple[DataFrame, str, str]]) -> None:
        """Run independent writes as concurrent Spark jobs (they share the executors)."""
        with ThreadPoolExecutor(max_workers=max(1, min(4, len(writes)))) as pool:
            for done in [pool.submit(self.write, *w) for w in writes]:
                done.result()

    def init(self, register: DataFrame) -> DataFrame:
        """Replace the warehouse: filled date, time and device dimensions, every other table empty."""
        d_device = build_device_dimension(register)
        writes = [
            (build_date_dimension(self.spark, self.calendar), "d_date", "overwrite"),
            (build_time_dimension(self.spark), "d_time", "overwrite"),
            (d_device, "d_device", "overwrite"),
        ] + [
            (self._empty(name), name, "overwrite") for name in TABLES
            if name not in ("d_date", "d_time", "d_device", "fact_footfall_rebuilt")
        ]
        self._write_all(writes)
        # The views that the ingest stream keeps start empty as well.
        for name, (schema, partition) in STREAM_VIEWS.items():
            empty = self.spark.createDataFrame([], schema)
            empty.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition).parquet(self.table_path(name))
        return self.counts(INIT_TABLES)

    # -- the load ----------------------------------------------------------------

    def _keys_in(self, name: str, column: str, span: tuple) -> DataFrame:
        """The rows of the partitions from the first to the last of `span`, and those without a value."""
        return self.read(name).filter(F.col(column).between(*map(F.lit, span)) | F.col(column).isNull())

    def stage(self, landing: Landing) -> None:
        """Load staging: validate the batch; append its rejects and staged rows not written before.

        All outcomes are written in one pass; the rejects are then copied from there to their own table.
        """
        dates = _span(landing.poll_log.select(F.to_date("polled_at").alias("poll_date")), "poll_date")
        polls = _poll_range(landing.sensor_records)
        seen = (
            _in_range(self._keys_in("reading_history", "poll_date", dates), polls).select("poll_id", "pos")
            .unionByName(_in_range(self._keys_in("staging_rejects", "poll_month", _month_span(dates)), polls)
                         .select("poll_id", "pos"))
            .unionByName(self._checked_records().select("poll_id", "pos"))
        )
        checked = readings.checked_records(readings.check_readings(landing))
        self.write(checked.join(seen, ["poll_id", "pos"], "left_anti"), "staged_readings", "append")
        self._keep_rejects()

    def _keep_rejects(self) -> None:
        """Append the rejects of staging to their table, but for those that a stopped load has written."""
        rejects = readings.staging_rejects(self._checked_records()).withColumn("poll_date", F.to_date("polled_at"))
        stored = _in_range(self._keys_in("staging_rejects", "poll_month", _month_span(_span(rejects, "poll_date"))), _poll_range(rejects))
        fresh = rejects.join(stored.select("poll_id", "pos"), ["poll_id", "pos"], "left_anti")
        self.write(fresh.withColumn("poll_month", _month(F.col("poll_date"))), "staging_rejects", "append")

    # -- largest ids -------------------------------------------------------------

    def _marks(self) -> dict[str, int]:
        try:
            return {r.table_name: r.last_id for r in self.read("key_marks").collect()}
        except AnalysisException:
            return {}

    def last_id(self, name: str, key: str) -> int:
        """The largest stored id of a table.

        `key_marks` keeps a lower bound of it, written after each append; only
        rows above the mark are aggregated, and since ids only grow, Parquet
        statistics skip every row group written before the mark. A missing or
        stale mark only makes the scan longer, never the answer wrong.
        """
        mark = self._marks().get(name, 0)
        newer = max_key(self.read(name).filter(F.col(key) > F.lit(mark)), key)
        return max(mark, newer)

    def _mark(self, name: str, key: str) -> None:
        marks = self._marks()
        marks[name] = self.last_id(name, key)
        rows = sorted(marks.items())
        self.write(self.spark.createDataFrame(rows, schemas.KEY_MARKS), "key_marks", "overwrite")

    # -- refresh steps; each appends only what it does not find written -------

    def _staged_polls(self, staged: DataFrame) -> tuple[DataFrame, tuple, tuple, tuple | None]:
        polls = staged.select("poll_id", F.to_date("polled_at").alias("poll_date")).distinct()
        dates = _span(polls, "poll_date")
        return polls, dates, _month_span(dates), _poll_range(polls)

    def merge_weather_dimension(self, staged: DataFrame) -> None:
        """Append weather combinations of staging not yet in d_weather, numbered after the stored ones."""
        d_weather = self.read("d_weather")
        last = self.last_id("d_weather", "weather_dim_id")
        members = star.new_weather_members(star.weather_members(staged), d_weather, last)
        self.write(members, "d_weather", "append")
        self._mark("d_weather", "weather_dim_id")

    def replace_fact_stage(self, staged: DataFrame) -> None:
        """Rewrite the fact stage: every staged reading with its device, date, minute and weather keys."""
        stage = star.build_fact_stage(
            staged, self.read("d_device"), self.read("d_weather"), self.calendar, carry=("landed_at",)
        )
        self.write(stage, "fact_footfall_stage", "overwrite")

    def write_fact_rejects(self, stage: DataFrame, polls: DataFrame, months, poll_range) -> None:
        """Append stage rows that cannot become facts, with their reason."""
        rejects = star.fact_rejects(stage).join(polls, "poll_id").withColumn("poll_month", _month(F.col("poll_date")))
        stored = _in_range(self._keys_in("fact_rejects", "poll_month", months), poll_range)
        self.write(rejects.join(stored.select("poll_id", "pos"), ["poll_id", "pos"], "left_anti"),
                    "fact_rejects", "append")

    def merge_facts(self, stage: DataFrame) -> None:
        """Append the first loadable reading of each device, date and minute not yet in the fact table."""
        candidates = star.fact_candidates(stage)
        existing = self._keys_in("fact_footfall", "date_dim_id", _span(candidates, "date_dim_id"))
        self.write(star.new_facts(candidates, existing), "fact_footfall", "append")

    def append_history(self, staged: DataFrame, dates, poll_range) -> None:
        """Append staged readings not yet in the history, with ids in arrival order."""
        history = self.read("reading_history")
        existing = _in_range(self._keys_in("reading_history", "poll_date", dates), poll_range)
        rows = star.new_history(staged, existing, self.last_id("reading_history", "id"))
        self.write(rows.withColumn("poll_date", F.to_date("polled_at")), "reading_history", "append", in_ranges=True)
        self._mark("reading_history", "id")

    def clear(self, name: str) -> None:
        """Empty a table, keeping its schema."""
        self.write(self._empty(name), name, "overwrite")

    def clear_staging(self) -> None:
        self.clear("staged_readings")

    # -- later changes -------------------------------------------------------------

    def add_members(self, register: DataFrame, calendar: Calendar) -> None:
        """Add the devices and days not yet in the dimensions; stored ones keep their attributes."""
        columns = schemas.D_DEVICE.fieldNames()
        devices = self.read("d_device")
        new = register.select(*columns).join(devices, "device_dim_id", "left_anti").select(*columns)
        # Fails if a node id would appear twice.
        build_device_dimension(devices.unionByName(new))
        self.write(new, "d_device", "append")
        days = build_date_dimension(self.spark, calendar)
        self.write(days.join(self.read("d_date"), "date_dim_id", "left_anti"), "d_date", "append")
        self.calendar = calendar

    def restore(self, name: str, copy: str, key: list[str]) -> None:
        """Put back the rows of a stopped run's copy that the table lacks, then empty the copy."""
        rows = self.read(copy)
        if not rows.isEmpty():
            self.write(rows.join(self.read(name).select(*key), key, "left_anti"), name, "append")
            self.clear(copy)

    def revise_rejects(self, name: str, outcomes: DataFrame) -> None:
        """Give rejects that were tested again their new reason, and take out those without one.

        `outcomes` has poll_id, pos and new_reason of the tested records. The new
        list is written in full before it replaces the old one. If a run stops
        on the way, the next one first puts back what is missing.
        """
        self.restore(name, f"{name}_revised", ["poll_id", "pos"])
        tested = outcomes.select("poll_id", "pos", "new_reason", F.lit(True).alias("tested"))
        revised = (
            self.read(name).join(tested, ["poll_id", "pos"], "left")
            .withColumn("reject_reason", F.when(F.col("tested"), F.col("new_reason")).otherwise(F.col("reject_reason")))
            .where("reject_reason is not null")
        )
        self.write(revised, f"{name}_revised", "overwrite")
        self.write(self.read(f"{name}_revised"), name, "overwrite")
        self.clear(f"{name}_revised")

    def refresh(self, stop_after: str | None = None) -> DataFrame:
        """Move staging into the star, in the order of STEPS; returns table counts."""
        def done(step: str) -> None:
            if stop_after == step:
                raise StopAfter(step)

        staged = self.read("staged_readings")
        self.merge_weather_dimension(staged)
        done("weather_members")
        self.replace_fact_stage(staged)
        done("fact_stage")
        stage = self.read("fact_footfall_stage")
        polls, dates, months, poll_range = self._staged_polls(staged)
        steps = [
            ("fact_rejects", lambda: self.write_fact_rejects(stage, polls, months, poll_range)),
            ("facts", lambda: self.merge_facts(stage)),
            ("history", lambda: self.append_history(staged, dates, poll_range)),
        ]
        if stop_after is None:
            # The three appends read only the fact stage and staging, so they run
            # as concurrent jobs; staging is emptied only after all of them.
            with ThreadPoolExecutor(max_workers=len(steps)) as pool:
                for future in [pool.submit(step) for _, step in steps]:
                    future.result()
        else:
            for name, step in steps:
                step()
                done(name)
        self.clear_staging()
        done("clear_staging")
        return self.counts(REFRESH_TABLES)

    def replace_facts(self, rebuilt: DataFrame) -> DataFrame:
        """Replace the fact table with `rebuilt`, only once the rebuild has been written in full.

        The rebuilt rows are first written to their own table; a failure there
        leaves the fact table as it was. The fact table is then overwritten from
        that written copy, not from the (longer) rebuild plan.
        """
        self.write(rebuilt, "fact_footfall_rebuilt", "overwrite")
        self.write(self.read("fact_footfall_rebuilt"), "fact_footfall", "overwrite")
        return self.facts()

    def load(self, landing: Landing, stop_after: str | None = None) -> DataFrame:
        """Stage and refresh one batch of polls; returns table counts."""
        self.stage(landing)
        if stop_after == "stage":
            raise StopAfter("stage")
        return self.refresh(stop_after)


def batches_in_arrival_order(landing: Landing, n_batches: int) -> list[Landing]:
    """Split the polls into `n_batches` consecutive runs of landing order (landed_at, poll_id)."""
    ranked = landing.arrival_order()
    n_polls = ranked.count()
    size = max(1, -(-n_polls // n_batches))
    ranked = ranked.withColumn("_batch", F.floor((F.col("arrival_rank") - 1) / size).cast("int"))
    ranked = ranked.persist(StorageLevel.MEMORY_AND_DISK)
    return [_polls_of(landing, ranked.filter(F.col("_batch") == b)) for b in range(n_batches)]


def _polls_of(landing: Landing, polls: DataFrame) -> Landing:
    """The landing restricted to some polls; ranges of their ids let the scans skip the row groups of others."""
    in_range = id_runs(landing.poll_log.join(polls, "poll_id", "left_semi"))
    near = replace(landing, sensor_records=landing.sensor_records.where(in_range), weather_responses=landing.weather_responses.where(in_range))
    return near.restrict(polls)

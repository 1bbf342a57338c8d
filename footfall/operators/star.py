"""From staged readings to the star: weather members, fact stage, facts, history.

Each operator takes the staged rows of a batch plus what the warehouse already
holds, and returns only what is new, so a batch of one poll, a backfill of
years and a replayed batch all run the same code:

* `new_weather_members`: unseen (temperature, wind speed, code) combinations,
  numbered after the stored ones in the arrival order of their first poll.
* `build_fact_stage`: device, date, minute and weather keys of each reading.
* `fact_rejects`: stage rows that cannot become facts.
* `new_facts`: the first loadable reading in arrival order per device, date
  and minute not yet in the fact table.
* `new_history`: staged readings not yet in the history, numbered after the
  stored ids in arrival order.

Arrival order is (landed_at of the poll, poll_id, pos). Ordered picks use
min-of-struct aggregates, which combine on the map side, so a device minute
delivered by thousands of polls never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.calendar import date_key, time_key
from footfall.functions.numbers import round_half_away
from footfall.operators.dimensions import DEFAULT_CALENDAR, Calendar
from footfall.operators.keys import assign_key_blocks, assign_surrogate_keys

UNKNOWN_DEVICE = "unknown_device"
DATE_OUT_OF_RANGE = "date_out_of_range"
NULL_COUNTER = "null_counter"
FACT_REASONS = [UNKNOWN_DEVICE, DATE_OUT_OF_RANGE, NULL_COUNTER]

WEATHER_KEY = ["temperature", "wind_speed", "weather_code"]


def _weather_values(staged: DataFrame) -> DataFrame:
    """The weather key of each staged row as stored in the dimension (double, double, smallint)."""
    return staged.select(
        "*",
        F.col("temperature").cast("double").alias("_w_temperature"),
        F.col("windspeed").cast("double").alias("_w_wind_speed"),
        F.col("weather_code").alias("_w_weather_code"),
    )


def weather_members(staged: DataFrame) -> DataFrame:
    """Distinct weather combinations of staged rows with the arrival of their first poll."""
    first = F.min(F.struct("landed_at", "poll_id", "weather_desc")).alias("first")
    return (
        staged.select(
            F.col("temperature").cast("double").alias("temperature"),
            F.col("windspeed").cast("double").alias("wind_speed"),
            F.col("weather_code"),
            "landed_at", "poll_id", "weather_desc",
        )
        # One row for each landing first, so that the ordered pick doesn't sort every reading.
        .groupBy(*WEATHER_KEY, "landed_at", "weather_desc")
        .agg(F.min("poll_id").alias("poll_id"))
        .groupBy(*WEATHER_KEY)
        .agg(first)
        .select(
            *WEATHER_KEY,
            F.col("first.weather_desc").alias("weather_code_desc"),
            F.col("first.landed_at").alias("landed_at"),
            F.col("first.poll_id").alias("poll_id"),
        )
    )


def new_weather_members(members: DataFrame, d_weather: DataFrame, last_id: int) -> DataFrame:
    """The weather_members not yet in `d_weather`, numbered from last_id + 1 in arrival order."""
    unseen = members.join(d_weather.select(*WEATHER_KEY), WEATHER_KEY, "left_anti")
    numbered = assign_surrogate_keys(unseen, ["landed_at", "poll_id"], "weather_dim_id", last_id)
    return numbered.select(
        F.col("weather_dim_id").cast("int").alias("weather_dim_id"),
        *WEATHER_KEY,
        "weather_code_desc",
    )


def lookup_device_key(staged: DataFrame, d_device: DataFrame) -> DataFrame:
    """Add device_dim_id: the device whose node id equals `nodeid` exactly; NULL if none.

    The register refuses repeated node ids, so the join cannot repeat a reading.
    """
    devices = d_device.select(F.col("device_node_id").alias("_node"), "device_dim_id")
    return staged.join(devices, F.col("nodeid") == F.col("_node"), "left").drop("_node")


def lookup_date_key(staged: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Add date_dim_id: yyyymmdd of the reading's date inside the calendar, else NULL.

    The date dimension is generated from the calendar, so the key is computed
    rather than joined.
    """
    day = F.to_date(F.col("iso_time"))
    in_calendar = day.between(F.lit(calendar.first_day), F.lit(calendar.last_day))
    return staged.withColumn("date_dim_id", F.when(in_calendar, date_key(day)))


def lookup_time_key(staged: DataFrame) -> DataFrame:
    """Add time_dim_id: HHMM of the reading time, seconds cut off, no time zone applied."""
    return staged.withColumn("time_dim_id", time_key(F.col("iso_time")))


def lookup_weather_key(staged: DataFrame, d_weather: DataFrame) -> DataFrame:
    """Add weather_dim_id: the member with exactly the reading's temperature, wind speed and code."""
    members = d_weather.select(
        F.col("temperature").alias("_w_temperature"),
        F.col("wind_speed").alias("_w_wind_speed"),
        F.col("weather_code").alias("_w_weather_code"),
        "weather_dim_id",
    )
    keyed = _weather_values(staged).join(members, ["_w_temperature", "_w_wind_speed", "_w_weather_code"], "left")
    return keyed.drop("_w_temperature", "_w_wind_speed", "_w_weather_code")


def build_fact_stage(
    staged: DataFrame,
    d_device: DataFrame,
    d_weather: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    carry: tuple[str, ...] = ("landed_at",),
) -> DataFrame:
    """Every staged reading with its four keys and unrounded measures, plus the `carry` columns."""
    keyed = lookup_weather_key(
        lookup_time_key(lookup_date_key(lookup_device_key(staged, d_device), calendar)), d_weather
    )
    return keyed.select(
        "poll_id", "pos", "device_dim_id", "date_dim_id", "time_dim_id",
        "weather_dim_id", "counter", "ltr", "rtl", *carry,
    )


def fact_reject_reason(stage: DataFrame) -> F.Column:
    return (
        F.when(F.col("device_dim_id").isNull(), UNKNOWN_DEVICE)
        .when(F.col("date_dim_id").isNull(), DATE_OUT_OF_RANGE)
        .when(F.col("counter").isNull(), NULL_COUNTER)
    )


def fact_rejects(stage: DataFrame) -> DataFrame:
    """(poll_id, pos, reject_reason) of stage rows that cannot become facts."""
    return (
        stage.withColumn("reject_reason", fact_reject_reason(stage))
        .filter(F.col("reject_reason").isNotNull())
        .select("poll_id", "pos", "reject_reason")
    )


def fact_candidates(stage: DataFrame) -> DataFrame:
    """Stage rows that can become facts."""
    return stage.filter(fact_reject_reason(stage).isNull())


ARRIVAL_ORDER = ("landed_at", "poll_id", "pos")


def first_per_key(
    candidates: DataFrame, order: tuple[str, ...] = ARRIVAL_ORDER, values: tuple[str, ...] = ("weather_dim_id", "counter", "ltr", "rtl")
) -> DataFrame:
    """The key and `values` of the first candidate by `order` for each device, date and minute; ltr and rtl as facts have them."""
    picked = candidates.groupBy(*schemas.FACT_KEY).agg(F.min(F.struct(*order, *values)).alias("first"))
    return round_direction_counts(picked.select(*schemas.FACT_KEY, *[F.col(f"first.{value}").alias(value) for value in values]))


def round_direction_counts(df: DataFrame) -> DataFrame:
    """ltr and rtl as integers, rounded half away from zero (2.5 -> 3, -2.5 -> -3)."""
    return df.withColumns({c: round_half_away(F.col(c)).cast("int") for c in ("ltr", "rtl") if c in df.columns})


def new_facts(candidates: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Facts for keys not yet stored; `existing_keys` needs only the key columns."""
    return first_per_key(candidates).join(
        existing_keys.select(*schemas.FACT_KEY), schemas.FACT_KEY, "left_anti"
    )


def new_history(staged: DataFrame, existing_keys: DataFrame, last_id: int) -> DataFrame:
    """Staged rows not yet in the history, with ids from last_id + 1 in arrival order.

    Only polls are sorted over all partitions and kept; readings are numbered within their poll.
    The rows come in ranges of poll ids, which grow with time, so each task holds few days.
    """
    unseen = staged.join(existing_keys.select("poll_id", "pos"), ["poll_id", "pos"], "left_anti")
    polls = unseen.groupBy("landed_at", "poll_id").agg(F.count(F.lit(1)).alias("_size"))
    blocks = assign_key_blocks(polls, ["landed_at", "poll_id"], "_size", "_before", last_id).select("poll_id", "landed_at", "_before")
    # Each poll's block lies before its readings, so that a join doesn't have to deal them again.
    rows = unseen.unionByName(blocks, allowMissingColumns=True).repartitionByRange("poll_id")
    within = Window.partitionBy("poll_id", "landed_at").orderBy(F.col("_before").asc_nulls_last(), "pos", "nodeid", "time")
    numbered = rows.withColumn("id", F.first("_before").over(within) + F.row_number().over(within) - 1).where("_before is null")
    return numbered.select(*[f.name for f in schemas.HISTORY.fields])


def facts_from_history(
    history: DataFrame,
    d_device: DataFrame,
    d_weather: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rebuild facts from the history alone: the row with the smallest id wins per key.

    History ids follow arrival order, so this equals the incremental merge.
    """
    stage = build_fact_stage(history, d_device, d_weather, calendar, carry=("id",))
    return first_per_key(fact_candidates(stage), order=("id",))

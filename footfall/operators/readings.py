"""From delivered sensor records to staged readings.

1. `poll_context`: one row per poll with its times, the text of its weather
   object and the weather description.
2. `enrich_readings`: every delivered record tagged with the weather of the
   poll that delivered it (not of the reading's own time).
3. `check_readings`: typed values and the first reject reason that applies;
   within a poll, the first valid record per node id and time value wins and
   later ones are rejected as duplicates.
4. `staged_readings` / `staging_rejects`: the two outcomes.

Validation comes before deduplication, so a broken record never claims a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.numbers import (
    fits_int,
    integer_value,
    is_integer_text,
    number_value,
    round_half_away,
)
from footfall.functions.reading_time import parse_reading_time
from footfall.functions.weather import UNDEFINED_WEATHER, describe_weather_codes
from footfall.sources.landing import Landing

BAD_TIMESTAMP = "bad_timestamp"
BAD_NUMBER = "bad_number"
MISSING_REQUIRED = "missing_required"
NO_WEATHER = "no_weather"
DUPLICATE_IN_POLL = "duplicate_in_poll"
STAGING_REASONS = [BAD_TIMESTAMP, BAD_NUMBER, MISSING_REQUIRED, NO_WEATHER, DUPLICATE_IN_POLL]

ENRICHED_COLUMNS = [f.name for f in schemas.ENRICHED_READINGS.fields]


def poll_context(landing: Landing) -> DataFrame:
    """One row per poll id seen in the poll log or the weather responses.

    Columns: poll_id, polled_at, landed_at, temperature, windspeed, weathercode
    (text as sent), has_weather, weather_desc. Both inputs are one row per
    poll, so this is poll-sized, far smaller than the readings.
    """
    polls = landing.polls().select("poll_id", "polled_at", "landed_at")
    weather = landing.weather().select(
        "poll_id", "temperature", "windspeed", "weathercode", F.lit(True).alias("has_weather")
    )
    context = polls.join(weather, "poll_id", "full")
    return describe_weather_codes(context, "weathercode", landing.weather_codes, "weather_desc")


def enrich_readings(landing: Landing, context: DataFrame | None = None) -> DataFrame:
    """Every delivered record (one per poll_id, pos) with its poll's weather.

    Record fields stay text as sent, except missing direction counts, which
    become '0'. Also carries polled_at, landed_at and has_weather for the
    later steps.
    """
    context = poll_context(landing) if context is None else context
    records = fill_direction_counts(landing.records())
    joined = records.join(context, "poll_id", "left")
    return joined.select(
        "poll_id", "pos", "nodeid", "name", "counter", "time", "iso_time", "ltr", "rtl",
        "temperature", "windspeed", "weathercode",
        F.coalesce("weather_desc", F.lit(UNDEFINED_WEATHER)).alias("weather_desc"),
        "polled_at", "landed_at", "has_weather",
    )


def fill_direction_counts(df: DataFrame) -> DataFrame:
    """Missing ltr and rtl become '0' (text, as the counts are still text here)."""
    return df.withColumn("ltr", F.coalesce(F.col("ltr"), F.lit("0"))).withColumn(
        "rtl", F.coalesce(F.col("rtl"), F.lit("0"))
    )


def _bad_count(text: F.Column, value: F.Column) -> F.Column:
    """A present count that is not a number, or whose rounded value is no 32-bit integer."""
    return text.isNotNull() & (value.isNull() | ~fits_int(round_half_away(value)))


def type_records(records: DataFrame) -> DataFrame:
    """Typed values of the record fields, and whether the record alone passes the checks.

    Adds iso_ts, time_value, counter_value (rounded), ltr_value, rtl_value (0
    when absent) and record_ok. A record is ok when its time parses, its
    numbers are numbers that fit, and node id and name are present; the
    poll's weather is checked separately.
    """
    c = F.col
    # Each text is parsed once, in a step of its own: parsing again in every test that needs
    # the value makes Spark's generated code too long for the JVM to compile.
    parsed = fill_direction_counts(records).select(
        "*",
        parse_reading_time(c("iso_time")).alias("iso_ts"),
        integer_value(c("time"), "bigint").alias("time_value"),
        number_value(c("counter")).alias("counter_number"),
        number_value(c("ltr")).alias("ltr_value"),
        number_value(c("rtl")).alias("rtl_value"),
    )
    counter_rounded = round_half_away(c("counter_number"))
    typed = parsed.select(
        "*",
        F.when(fits_int(counter_rounded), counter_rounded.cast("int")).alias("counter_value"),
        (c("time_value").isNull() | _bad_count(c("counter"), c("counter_number"))
         | _bad_count(c("ltr"), c("ltr_value")) | _bad_count(c("rtl"), c("rtl_value"))).alias("record_bad_number"),
    ).drop("counter_number")
    ok = c("iso_ts").isNotNull() & ~c("record_bad_number") & c("nodeid").isNotNull() & c("name").isNotNull()
    return typed.withColumn("record_ok", ok)


def type_weather(context: DataFrame) -> DataFrame:
    """Typed values of each poll's weather, and whether a value is no number or missing."""
    c = F.col
    typed = context.select(
        "*",
        number_value(c("temperature")).alias("temperature_value"),
        number_value(c("windspeed")).alias("windspeed_value"),
        F.when(is_integer_text(c("weathercode")), F.trim(c("weathercode")).try_cast("smallint")).alias("weather_code_value"),
    )
    values = {"temperature": "temperature_value", "windspeed": "windspeed_value", "weathercode": "weather_code_value"}
    bad = [c(text).isNotNull() & c(value).isNull() for text, value in values.items()]
    missing = [c(text).isNull() for text in values]
    return typed.select(
        "*",
        (bad[0] | bad[1] | bad[2]).alias("weather_bad_number"),
        (c("has_weather").isNull() | missing[0] | missing[1] | missing[2]).alias("lacks_weather"),
    )


def with_first_position(typed: DataFrame) -> DataFrame:
    """Add first_pos: the first position of the record's poll, node id and time value that passes its own checks.

    Whether a record passes every earlier check depends on its poll's weather
    too, but a poll with unusable weather rejects all of its records, so
    within a poll that can stage anything this is the first valid record.
    """
    same_key = Window.partitionBy("poll_id", "nodeid", "time_value")
    return typed.withColumn("first_pos", F.min(F.when(F.col("record_ok"), F.col("pos"))).over(same_key))


def check_readings(landing: Landing, context: DataFrame | None = None) -> DataFrame:
    """Every delivered record with typed values, its poll's weather and its staging reject reason.

    The records are shuffled once, by poll: copies, the duplicate test and the
    join to the poll's context all work within a poll. The weather is typed once
    for each poll, not for each of its records.
    """
    c = F.col
    context = poll_context(landing) if context is None else context
    records = landing.sensor_records.drop("extra").repartition("poll_id").distinct()
    joined = with_first_position(type_records(records)).join(type_weather(context), "poll_id", "left")
    reason = (
        F.when(c("iso_ts").isNull(), BAD_TIMESTAMP)
        .when(c("record_bad_number") | F.coalesce(c("weather_bad_number"), F.lit(False)), BAD_NUMBER)
        .when(c("nodeid").isNull() | c("name").isNull(), MISSING_REQUIRED)
        .when(F.coalesce(c("lacks_weather"), F.lit(True)), NO_WEATHER)
        .when(c("pos") != c("first_pos"), DUPLICATE_IN_POLL)
    )
    return joined.withColumn(
        "weather_desc", F.coalesce(c("weather_desc"), F.lit(UNDEFINED_WEATHER))
    ).withColumn("reject_reason", reason)


CHECKED_COLUMNS = [
    "poll_id", "pos", "nodeid", "name", "counter_value", "time_value", "iso_ts", "ltr_value", "rtl_value",
    "temperature_value", "windspeed_value", "weather_code_value", "weather_desc", "polled_at", "landed_at",
    "reject_reason",
]


def outcome_columns(checked: DataFrame) -> DataFrame:
    """Only what staging and the rejects need, to keep a materialized copy small."""
    return checked.select(*CHECKED_COLUMNS)


def staged_readings(checked: DataFrame) -> DataFrame:
    """The staged rows: valid, first in their poll, with typed columns (staging schema)."""
    return checked_records(checked).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def checked_records(checked: DataFrame) -> DataFrame:
    """Every record in the columns of the staging schema, with its reject reason."""
    c = F.col
    return checked.select(
        "poll_id", "pos", "nodeid", "name",
        c("counter_value").alias("counter"),
        c("time_value").alias("time"),
        c("iso_ts").alias("iso_time"),
        c("ltr_value").alias("ltr"),
        c("rtl_value").alias("rtl"),
        c("temperature_value").alias("temperature"),
        c("windspeed_value").alias("windspeed"),
        c("weather_code_value").alias("weather_code"),
        "weather_desc", "polled_at", "landed_at", "reject_reason",
    )


def staging_rejects(checked: DataFrame) -> DataFrame:
    """(poll_id, pos, reject_reason) of every record that cannot be staged, plus polled_at."""
    return checked.filter(F.col("reject_reason").isNotNull()).select(
        "poll_id", "pos", "reject_reason", "polled_at"
    )

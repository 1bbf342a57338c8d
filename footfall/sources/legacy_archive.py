"""Polls kept as one CSV file each, named by the minute and without poll ids.

Each file holds the weather-tagged records of one poll, in the order they were
delivered. The end of its name, as dd_MM_yyyy_HH_mm, is all that is known of the
poll's time, so it serves as polled_at, as landing time and, read as the number
yyyyMMddHHmm, as poll_id. An empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import schemas
from footfall.session import checkpoint_dir
from footfall.sources.archive import CSV_OPTIONS
from footfall.sources.landing import Landing

COLUMNS = [c for c in schemas.ENRICHED_READINGS.fieldNames() if c not in ("poll_id", "pos")]
_MINUTE = r"(\d\d)_(\d\d)_(\d{4})_(\d\d)_(\d\d)(\.\w+)*$"


def read_legacy_archive(spark: SparkSession, path: str, device_register: DataFrame, weather_codes: DataFrame) -> Landing:
    """The files below `path` as landed polls. Files whose name doesn't end in a minute are left out."""
    lines = spark.read.schema(", ".join(f"{c} string" for c in COLUMNS)).options(**CSV_OPTIONS).csv(path)
    name = F.col("_metadata.file_name")
    day, month, year, hour, minute = (F.regexp_extract(name, _MINUTE, k) for k in range(1, 6))
    # One task reads a whole file from its start, so these numbers follow the file's lines.
    numbered = lines.select(
        F.concat(year, month, day, hour, minute).try_cast("long").alias("poll_id"), F.monotonically_increasing_id().alias("line"),
        *(F.nullif(F.col(c), F.lit("")).alias(c) for c in COLUMNS),
    ).where("poll_id is not null")
    pos = F.row_number().over(Window.partitionBy("poll_id").orderBy("line")) - 1
    checkpoint_dir(spark)
    rows = numbered.withColumn("pos", pos).drop("line").checkpoint()

    digits = F.col("poll_id").cast("string")
    parts = [F.substring(digits, at, n).cast("int") for at, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2))]
    time = F.make_timestamp_ntz(*parts, F.lit(0))
    polls = rows.select("poll_id").distinct().withColumns({
        "collector": F.lit("archive"), "polled_at": time, "landed_at": time, "sensor_status": F.lit(200), "weather_status": F.lit(200)})
    return Landing(
        poll_log=_shaped(polls, schemas.POLL_LOG),
        sensor_records=_shaped(rows, schemas.SENSOR_RECORDS),
        weather_responses=_shaped(rows.dropDuplicates(["poll_id"]), schemas.WEATHER_RESPONSES),
        device_register=device_register,
        weather_codes=weather_codes,
    )


def _shaped(df: DataFrame, schema) -> DataFrame:
    """The schema's columns; those that the files lack are NULL."""
    return df.select(*((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))

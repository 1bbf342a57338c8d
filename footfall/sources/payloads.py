"""Landed poll payloads as JSON lines.

A collector can land each poll as one JSON line that holds both API
responses, so a poll is never split between files or micro-batches:

    {"poll_id": 1, "polled_at": "2023-10-17T10:01:00",
     "sensors": {"data": [{"nodeid": "...", "name": "...", "counter": "10", ...}, ...]},
     "weather": {"current_weather": {"temperature": "2.9", "windspeed": "5.0", ...}}}

Every value inside the responses is read as text (a JSON number becomes its
text), so nothing is lost or mistyped at the edge; typing happens in
validation. The readers use a declared schema, never inference. Fields of a
sensor record that no column is declared for are kept together in `extra`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall import schemas

SENSOR_FIELDS = [f.name for f in schemas.SENSOR_RECORDS.fields if f.name not in ("poll_id", "pos")]
WEATHER_FIELDS = [f.name for f in schemas.WEATHER_RESPONSES.fields if f.name != "poll_id"]

POLL_PAYLOAD = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.StringType()),
    T.StructField("sensors", T.StructType([
        T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ])),
    T.StructField("weather", T.StructType([
        T.StructField("current_weather", T.StructType([T.StructField(n, T.StringType()) for n in WEATHER_FIELDS])),
    ])),
])


def read_poll_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The poll lines under `path`, parsed with the declared payload schema."""
    return spark.read.schema(POLL_PAYLOAD).json(path)


def sensor_rows(payloads: DataFrame) -> DataFrame:
    """One row per element of each poll's `data` array: poll_id, pos (index from 0) and the fields as text.

    `extra` is the text sent under that name; where there is none, it holds the
    undeclared fields as a JSON object of texts.
    """
    exploded = payloads.select("poll_id", F.posexplode("sensors.data").alias("pos", "rec"))
    rec = F.col("rec")
    undeclared = F.map_filter(rec, lambda name, _: ~name.isin(SENSOR_FIELDS))
    as_json = F.when(F.size(undeclared) > 0, F.to_json(undeclared, {"ignoreNullFields": "false"}))
    fields = {n: rec[n] for n in SENSOR_FIELDS} | {"extra": F.coalesce(rec["extra"], as_json)}
    return exploded.select("poll_id", F.col("pos").cast("int").alias("pos"), *[c.alias(n) for n, c in fields.items()])


def weather_rows(payloads: DataFrame) -> DataFrame:
    """One row per poll line that carries a weather object: poll_id and the weather fields as text."""
    with_weather = payloads.filter(F.col("weather.current_weather").isNotNull())
    return with_weather.select("poll_id", *[F.col(f"weather.current_weather.{n}").alias(n) for n in WEATHER_FIELDS])


def scan_sensor_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Sensor records of the landed poll lines under `path`."""
    return sensor_rows(read_poll_payloads(spark, path))


def scan_weather_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Weather objects of the landed poll lines under `path`."""
    return weather_rows(read_poll_payloads(spark, path))

"""Hourly poll counts and API failures per collector, kept current from the poll-log stream.

Each micro-batch is stored under its own number, by day of `polled_at`, and the
hours of the days it touches are counted anew from all stored polls. A poll
counts in its own hour however late it lands, and once however often it lands.
Nothing is dropped for its age, and a micro-batch that runs again replaces what
it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.streaming.ingest import poll_log_stream

RESULT_SCHEMA = (
    "collector string, window_start timestamp_ntz, n_polls bigint, n_sensor_failed bigint, n_weather_failed bigint"
)
_POLLS_SCHEMA = (
    "poll_id bigint, collector string, polled_at timestamp_ntz, sensor_status smallint, weather_status smallint, "
    "batch bigint, poll_day date"
)


def hourly_poll_health(polls: DataFrame) -> DataFrame:
    """Per collector and hour of polled_at: distinct polls and failed API calls."""
    hour = F.date_trunc("hour", F.col("polled_at")).cast("timestamp_ntz")
    return polls.dropDuplicates(["poll_id"]).groupBy("collector", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if(F.col("sensor_status") != 200).alias("n_sensor_failed"),
        F.count_if(F.col("weather_status") != 200).alias("n_weather_failed"),
    )


def start_poll_health(spark: SparkSession, landing_dir: str, result_path: str, checkpoint_location: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start the stream; it keeps the counts, and the polls behind them, below `result_path`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        polls = batch.select(
            "poll_id", "collector", "polled_at", "sensor_status", "weather_status", F.to_date("polled_at").alias("poll_day")
        )
        polls.write.mode("overwrite").partitionBy("poll_day").parquet(f"{result_path}/polls/batch={batch_id}")
        stored = spark.read.schema(_POLLS_SCHEMA).parquet(f"{result_path}/polls")
        # One value per day of polls in the batch.
        days = [row[0] for row in stored.where(F.col("batch") == batch_id).select("poll_day").distinct().collect()]
        if days:
            counts = hourly_poll_health(stored.where(F.col("poll_day").isin(days)))
            (counts.withColumn("poll_day", F.to_date("window_start")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("poll_day").parquet(f"{result_path}/hours"))

    return (poll_log_stream(spark, landing_dir).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint_location)
            .trigger(**(trigger or {"processingTime": "12 minutes"})).start())


def read_poll_health(spark: SparkSession, result_path: str) -> DataFrame:
    hours = spark.read.schema(f"{RESULT_SCHEMA}, poll_day date").parquet(f"{result_path}/hours")
    return hours.drop("poll_day")

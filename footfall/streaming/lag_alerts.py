"""Alerts for polls that land too long after they were made.

Each micro-batch appends the alerts of its own late polls. A poll that an
earlier micro-batch alerted, or that lands twice, alerts once. A micro-batch
that runs again after a stop replaces its own alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.streaming.ingest import poll_log_stream

ALERT_SCHEMA = "collector string, poll_id bigint, polled_at timestamp_ntz, landed_at timestamp_ntz, delay_seconds double"


def late_polls(polls: DataFrame, threshold_seconds: float) -> DataFrame:
    """One row for each poll that landed more than threshold_seconds after it was made."""
    delay = F.timestamp_diff("MICROSECOND", F.col("polled_at"), F.col("landed_at")) / F.lit(1e6)
    return (
        polls.select("collector", "poll_id", "polled_at", "landed_at", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > threshold_seconds).dropDuplicates(["poll_id"])
    )


def start_lag_alerts(spark: SparkSession, landing_dir: str, alerts_path: str, checkpoint_location: str,
                     threshold_seconds: float = 3600, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream; alerts collect below `alerts_path`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        late = late_polls(batch, threshold_seconds)
        if batch_id:
            earlier = spark.read.schema(f"{ALERT_SCHEMA}, batch bigint").parquet(alerts_path).where(F.col("batch") < batch_id)
            late = late.join(earlier.select("poll_id"), "poll_id", "left_anti").select(late.columns)
        late.write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")

    return (poll_log_stream(spark, landing_dir).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint_location)
            .trigger(**(trigger or {"processingTime": "12 minutes"})).start())


def read_lag_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.schema(f"{ALERT_SCHEMA}, batch bigint").parquet(alerts_path).drop("batch")

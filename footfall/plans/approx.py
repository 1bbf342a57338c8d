"""Approximate reports: distinct counts by HyperLogLog++, quantiles by Greenwald-Khanna sketches.

Both sketches merge partial results, so they aggregate on the map side and
never gather a group's values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: 1% keeps a 5%
# error bound five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_readings(star) -> DataFrame:
    """Estimated number of distinct (nodeid, time) in the history."""
    return star.arrived.agg(
        F.approx_count_distinct(F.struct("nodeid", "time"), DISTINCT_RSD).cast("double").alias("estimate")
    )


def approx_daily_active_devices(star) -> DataFrame:
    """Estimated distinct devices with a fact, per day."""
    return star.facts.groupBy("date_dim_id").agg(
        F.approx_count_distinct("device_dim_id", DISTINCT_RSD).cast("double").alias("estimate")
    )


def approx_counter_quantiles(star) -> DataFrame:
    """Exact fact count and approximate median and 90th percentile of the counter per device."""
    q = F.percentile_approx("counter", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = star.facts.groupBy("device_dim_id").agg(F.count(F.lit(1)).alias("n_readings"), q.alias("_q"))
    return agg.select(
        "device_dim_id", "n_readings",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
    )


def approx_landing_delay_quantiles(poll_log: DataFrame) -> DataFrame:
    """Exact poll count and approximate 50th, 95th and 99th percentile of landing delay per collector."""
    polls = poll_log.dropDuplicates(["poll_id"]).select(
        "collector",
        (F.timestamp_diff("MICROSECOND", F.col("polled_at"), F.col("landed_at")) / F.lit(1e6)).alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = polls.groupBy("collector").agg(F.count(F.lit(1)).alias("n_polls"), q.alias("_q"))
    return agg.select(
        "collector", "n_polls",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )

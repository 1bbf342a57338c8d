"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings recommended for the load and the reports. Adaptive execution
# coalesces small shuffle partitions, splits skewed join partitions and turns
# joins into broadcasts once it has seen a side's real size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
}

# On a single machine or a file system with fast listing, list the day folders
# of a partitioned table on the driver rather than with a Spark job; on object
# stores keep Spark's default (parallel listing above 32 folders).
LOCAL_DISK_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; raises if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: the jobs need a folder on storage shared by all executors"
            )
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder, for tables a job writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/footfall-{purpose}-{uuid.uuid4().hex[:12]}"

"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once below spark.checkpoint.dir and read it back.

    The rows then survive lost executors and are not computed again by each
    use. The folder goes with the checkpoint folder, which the cluster clears.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

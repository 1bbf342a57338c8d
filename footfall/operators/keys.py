"""Surrogate keys numbered in arrival order.

Dimension members and history rows get consecutive ids in a given order,
continuing after the largest id already stored, and never renumbering stored
rows. A global `row_number()` would pull every row into one task, so the
numbering is done the way a distributed sort does it:

1. range-partition and sort by the order columns, so partition i holds only
   keys smaller than partition i+1;
2. tag each row with its partition and its position inside the partition,
   and freeze that with a reliable checkpoint, so that a recomputation after
   a lost executor cannot move a row to another position;
3. count rows per partition (one small row per partition), turn the counts
   into offsets, and add each row's offset to its position.

The offsets table has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.

Where many rows share the leading order columns, as the readings of a poll do,
`assign_key_blocks` numbers only the groups, each by its number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.session import checkpoint_dir

_PART, _POS, _OFFSET = "_key_part", "_key_pos", "_key_offset"


def _offsets(frozen: DataFrame, keys: Column) -> DataFrame:
    """One row per partition: the keys that the partitions before it take."""
    counts = frozen.groupBy(_PART).agg(keys.alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))


def assign_surrogate_keys(
    df: DataFrame,
    order_by: list[str | Column],
    key: str,
    start: int | Column = 0,
) -> DataFrame:
    """Add `key` = start + 1, start + 2, ... in the order of `order_by` (which must be a total order)."""
    checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id()
    )
    frozen = tagged.checkpoint(eager=True)
    offsets = _offsets(frozen, F.count(F.lit(1)))
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = frozen.join(F.broadcast(offsets), _PART).withColumn(
        key, (start_col.cast("long") + F.col(_OFFSET) + position + 1)
    )
    return numbered.drop(_PART, _POS, _OFFSET)


def assign_key_blocks(df: DataFrame, order_by: list[str], size: str, before: str, start: int = 0) -> DataFrame:
    """Give each row `size` consecutive keys in the order of `order_by`; adds `before`, the key before its first one."""
    checkpoint_dir(df.sparkSession)
    frozen = df.repartitionByRange(*order_by).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(_PART).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    blocks = frozen.withColumn(before, F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    blocks = blocks.join(F.broadcast(_offsets(frozen, F.sum(size))), _PART)
    return blocks.withColumn(before, F.lit(start).cast("long") + F.col(_OFFSET) + F.col(before)).drop(_PART, _OFFSET)


def max_key(df: DataFrame, key: str) -> int:
    """The largest stored id, 0 for an empty table (one aggregate value to the driver)."""
    value = df.agg(F.max(key)).head()[0]
    return int(value) if value is not None else 0

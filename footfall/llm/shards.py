"""Training shards that all have the mixture of the whole corpus.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank
as a fraction of its source's size says how far into the corpus it belongs;
sorting by that fraction spreads every source evenly, and equal cuts give
shards of one mixture.

Ranks come from hash ranges: rows are counted per range, and only the rows of a
range are sorted together, so that a source may be as large as it likes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import stored

# Rows that are ranked together, about.
RANGE_ROWS = 20_000


def _measures() -> dict[str, Column]:
    """The size and checksum that a row's place is kept with."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return {"size": (F.octet_length(text) + F.lit(16)).cast("long"), "text_crc32": F.crc32(text)}


def assign_shards(docs: DataFrame, shards: int = 40, seed: int = 0, mixed: str = "source") -> DataFrame:
    """Deal all rows of docs to `shards` shards whose row counts differ by one at most.

    Returns doc_id, size (the text's UTF-8 bytes plus 16), text_crc32, shard and
    slot (the row's place in its shard, from 0). Every shard has the share of
    each value of the `mixed` column that the whole table has, up to one or two
    rows. Null is a value of its own. A null text has no bytes. The same rows
    and seed give the same shards, in whatever order the rows come.
    """
    measures = _measures()
    rows = stored(
        docs.select(
            "doc_id", *(value.alias(name) for name, value in measures.items()),
            F.when(F.col(mixed).isNull(), F.xxhash64(F.lit(seed))).otherwise(F.xxhash64(F.lit(seed), F.lit(1), mixed)).alias("stratum"),
            F.xxhash64(F.lit(seed), "doc_id", measures["text_crc32"]).alias("shuffle"),
        ),
        "shuffled",
    )
    total = rows.count()
    ranges = max(1, -(-total // RANGE_ROWS))
    # Where in 0 to 1 the shuffle hash lies, and so which range of its source it is in.
    rows = rows.withColumn("range", (F.shiftrightunsigned("shuffle", 11) / F.lit(float(1 << 53)) * ranges).cast("long"))
    counts = rows.groupBy("stratum", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("stratum").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "stratum", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("stratum")).alias("stratum_rows"),
    )
    within = Window.partitionBy("stratum", "range").orderBy("shuffle", "doc_id", "text_crc32", "size")
    # Each source starts at an offset of its own, or else all small sources would meet in the middle.
    offset = F.shiftrightunsigned("stratum", 11) / F.lit(float(1 << 53))
    ranked = stored(
        rows.join(counts, ["stratum", "range"])
        .withColumn("fraction", (F.col("before") + F.row_number().over(within) - 1 + offset) / F.col("stratum_rows"))
        .select("doc_id", "size", "text_crc32", "stratum", "shuffle", "fraction", (F.col("fraction") * ranges).cast("long").alias("part")),
        "ranked",
    )
    parts = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # One row for each RANGE_ROWS documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("fraction", "stratum", "shuffle", "doc_id", "text_crc32", "size")
    place = ranked.join(parts, "part").withColumn("place", F.col("before") + F.row_number().over(within) - 1)
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    return place.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "shard",
        F.expr(f"place - (cast(shard as long) * {total} + {shards - 1}) div {shards}").alias("slot"),
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write docs as Parquet below path, a folder `shard=N` for each shard with its rows in slot order.

    assigned is what `assign_shards` returned for docs. Every row is written
    once, also one without a doc_id or with a repeated one. Columns of docs that
    are named shard or slot are replaced by the row's place.
    """
    # Rows with one doc_id and text are told apart by counting them; which of their places each gets doesn't matter.
    key = ["doc_id", "size", "text_crc32"]
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*columns).alias("doc"), "doc_id", *(value.alias(name) for name, value in _measures().items()))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0))))
    places = assigned.select(*key, "shard", "slot").withColumn("copy", F.row_number().over(Window.partitionBy(*key).orderBy("shard", "slot")))
    same = reduce(Column.__and__, (rows[c].eqNullSafe(places[c]) for c in [*key, "copy"]))
    placed = rows.join(places, same).select("doc.*", "shard", "slot")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

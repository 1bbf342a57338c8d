"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, component).

    links has columns a and b of one type, each row an undirected link. Every
    round hangs the neighbours of each id below the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left. The
    number of rounds grows with the logarithm of the longest path, and no id's
    links are gathered in one place: minima are aggregated and joined back.
    """
    links = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("up")).where("id <> up").distinct()
    links, state = stored(links, "links"), None
    while (now := _summary(links)) != state:
        state = now
        both = links.union(links.select("up", "id"))
        lowest = both.groupBy("id").agg(F.min("up").alias("low")).select("id", F.least("id", "low").alias("low"))
        larger = both.where("up > id").join(lowest, "id").select(F.col("up").alias("id"), F.col("low").alias("up")).distinct()
        lowest = larger.groupBy("id").agg(F.min("up").alias("low"))
        smaller = larger.join(lowest, "id").select(F.explode(F.array("id", "up")).alias("id"), F.col("low").alias("up"))
        links = stored(smaller.where("id <> up").distinct(), "links")
    return links.select("id", F.col("up").alias("component"))


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "up"))).head())

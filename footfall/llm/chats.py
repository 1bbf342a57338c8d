"""Logged chats as training texts, without the shorter snapshots of longer chats.

A service that logs a chat after every answer leaves many conversations that
are the beginning of others. Each turn gets a rolling hash of the conversation
up to it; a conversation whose last hash is the hash of a turn within a longer
one is a snapshot and goes, by an anti-join. Everything is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def format_chats(turns: DataFrame) -> DataFrame:
    """Keep the conversations that don't begin a longer one, and render each as one text.

    turns has conv_id, turn, role and text. Of equal conversations, the one
    with the smallest conv_id stays. Returns conv_id, n_turns, n_copies (equal
    conversations, itself included) and text: for each turn the start mark, the
    role, a line feed, the turn's text, the end mark and a line feed.

    Repeated rows count once; different turns with one number follow each other
    by role and text. Turns without a conv_id are left out. A null role is
    rendered as "unknown", a null text as an empty one. Marks inside roles and
    texts get a space after their "<", so that no turn can pretend to be another. Other
    columns are ignored. A conversation is one row of the result, so one task
    must be able to hold the longest.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(in_order))
    content = ("place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = placed.select(
        "conv_id", "place",
        F.bit_xor(F.xxhash64(*content)).over(so_far).alias("hash1"),
        F.bit_xor(F.xxhash64(F.lit(1), *content)).over(so_far).alias("hash2"),
        (F.lead("place").over(in_order).isNull()).alias("last"),
    )
    prefix = ["place", "hash1", "hash2"]
    whole = hashed.where("last").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    begun = hashed.where("not last").select(*prefix).distinct()
    longest = whole.join(begun, prefix, "left_anti").select("conv_id", "n_copies")

    plain = lambda column, default: F.replace(F.coalesce(column, F.lit(default)), F.lit("<|"), F.lit("< |"))
    rendered = F.concat(F.lit(START), plain("role", "unknown"), F.lit("\n"), plain("text", ""), F.lit(END + "\n"))
    return (
        placed.join(longest, "conv_id")
        .groupBy("conv_id").agg(
            F.count(F.lit(1)).alias("n_turns"), F.first("n_copies").alias("n_copies"),
            F.sort_array(F.collect_list(F.struct("place", rendered.alias("text")))).alias("turns"),
        )
        .select("conv_id", "n_turns", "n_copies", F.array_join("turns.text", "").alias("text"))
    )

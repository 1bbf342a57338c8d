"""Groups of documents whose sets of word shingles are nearly equal.

Signatures are min-max hashes: each permutation of the hash space gives two
values, the smallest and the largest shingle under it, so that half the
permutations do. Bands of values bring similar documents into buckets. In a
bucket, each document is first compared with the first and the last one only,
which links most large groups. Where a bucket's documents are still in several
groups, more and more of them are compared with those of other groups, until it
is one group or no pair is left. Parities of the sets rule out nearly all pairs
that are too different before these become rows, so documents that only resemble
a large group don't multiply with it. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.components import connected_components
from footfall.llm.passages import window_hashes
from footfall.llm.storage import stored
from footfall.llm.words import ROW_BITS, SPACED, find_words, grouped_texts, hash_words, lower_ascii, mix, pair_hash

# 42 bands of 6 values from 126 permutations: two sets with a similarity of 0.8
# share no bucket with a probability of 3 in a million.
BAND_VALUES = 6
BANDS = 42
_PERMUTATIONS = BANDS * BAND_VALUES // 2
# For each of 1,024 groups of shingles by hash, whether a set has an odd number of them, as 16 numbers of 64 bits.
_PARITIES = [f"parity{k}" for k in range(16)]
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, _PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, _PERMUTATIONS, dtype=np.uint32)


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each group of rows: its first row, all rows' sorted distinct shingles, and where each row's begin."""
    for texts in grouped_texts(column):
        texts = lower_ascii(texts)
        words = find_words(texts, SPACED)
        names, counts = hash_words(texts, words), words.counts()
        found = []
        for length in range(1, size + 1):
            # A text of fewer words is one shingle as a whole.
            per_row = np.where(counts == length, 1, 0) if length < size else np.maximum(counts - size + 1, 0)
            if per_row.any():
                rows = np.repeat(np.arange(texts.rows), per_row)
                at = np.arange(len(rows)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + words.rows[rows]
                hashes = window_hashes(names, length, salt=31)[at] >> np.uint64(ROW_BITS)
                found.append(rows.astype(np.uint64) << np.uint64(64 - ROW_BITS) | hashes)
        keys = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        begins = np.searchsorted(keys >> np.uint64(64 - ROW_BITS), np.arange(texts.rows + 1))
        yield texts.first, keys & np.uint64((1 << 64 - ROW_BITS) - 1), begins


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, shingles, begins in _shingle_sets(batch.column("text"), size):
            counts = np.diff(begins)
            filled = np.flatnonzero(counts)
            starts = begins[:-1][filled]
            marks = np.zeros((2, len(counts)), np.uint64)
            bands = np.zeros((len(filled), BANDS), np.uint64)
            if len(filled):
                for k in (0, 1):
                    marks[k, filled] = np.add.reduceat(mix(shingles + np.uint64(k)), starts)
                short = shingles.astype(np.uint32)
                low = np.empty((_PERMUTATIONS, len(filled)), np.uint64)
                high = np.empty_like(low)
                for k in range(_PERMUTATIONS):
                    permuted = short * _FACTORS[k] + _SHIFTS[k]
                    low[k] = np.minimum.reduceat(permuted, starts)
                    high[k] = np.maximum.reduceat(permuted, starts)
                # The bands of largest values straddle those of smallest ones, so that no two share all permutations.
                values = np.concatenate([low, np.roll(high, BAND_VALUES // 2, axis=0)])
                for band in range(BANDS):
                    key = np.full(len(filled), band, np.uint64)
                    for value in values[band * BAND_VALUES : (band + 1) * BAND_VALUES]:
                        key = pair_hash(key, value)
                    bands[:, band] = key
            offsets = np.append(0, np.cumsum(np.where(counts > 0, BANDS, 0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(counts)), pa.array(counts),
                 *(pa.array(m.view(np.int64)) for m in marks),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(bands.ravel().view(np.int64)))],
                names=["doc_id", "n_shingles", "mark1", "mark2", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, shingles, begins in _shingle_sets(batch.column("text"), size):
            sets = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(begins) - 1, [None, pa.py_buffer((begins * 8).astype(np.int64)), pa.py_buffer(shingles)]
            )
            sizes = np.diff(begins)
            filled = np.flatnonzero(sizes)
            parities = np.zeros((len(_PARITIES), len(sizes)), np.uint64)
            if len(filled):
                bits = np.uint64(1) << (shingles & np.uint64(63))
                places = shingles >> np.uint64(6) & np.uint64(len(_PARITIES) - 1)
                for k in range(len(_PARITIES)):
                    parities[k, filled] = np.bitwise_xor.reduceat(np.where(places == k, bits, np.uint64(0)), begins[:-1][filled])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in parities),
                 sets.cast(pa.binary())],
                names=["doc_id", "size", *_PARITIES, "shingles"],
            )


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
            at = np.searchsorted(left, right)
            common = np.count_nonzero(left[np.minimum(at, len(left) - 1)] == right)
            keep.append(100 * common >= percent * (len(left) + len(right) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _outline(sets: DataFrame, side: str) -> DataFrame:
    """The columns that `_may_be_similar` needs, named for one side of a pair."""
    return sets.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("size", *_PARITIES)))


def _may_be_similar(percent: int) -> str:
    """A condition on the outlines of a and b that all similar sets meet and few others."""
    # Each shingle that only one set has changes one parity at most.
    different = " + ".join(f"bit_count({p}_a ^ {p}_b)" for p in _PARITIES)
    return (
        f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"
        f" and {100 + percent} * ({different}) <= {100 - percent} * (size_a + size_b)"
    )


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar."""
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .mapInArrow(lambda batches: _similar(batches, percent), pairs.schema)
    )


def _join_rest(rest: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The components (id, component) after all pairs of `rest` (doc_id, band) that share a band are linked or ruled out.

    Each round compares some documents of each bucket with all that are in other
    components. They are chosen outside the bucket's largest component, so a
    large group never meets itself, and their number grows eightfold: the links
    found early spare most of the later pairs.
    """
    chosen = 8
    while True:
        placed = rest.select("doc_id", "band").join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
            "doc_id", "band", F.coalesce("component", "doc_id").alias("component")
        )
        parts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
        split = parts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
        rest = stored(
            placed.join(split.select("band", F.col("main.component").alias("main"), (F.col("n") - F.col("main.n")).alias("others")), "band"),
            "open-buckets",
        )
        most = rest.agg(F.max("others")).head()[0]
        if most is None:
            return components
        # A number from 0 to 1 for each document decides when its turn comes.
        turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
        some = rest.where((F.col("component") != F.col("main")) & (turn * F.col("others") < chosen))
        some = some.select("band", F.col("doc_id").alias("a"), F.col("component").alias("its")).join(_outline(sets, "a"), "a")
        others = rest.select("band", F.col("doc_id").alias("b"), "component").join(_outline(sets, "b"), "b")
        pairs = (
            some.join(others, "band").where("component <> its").where(_may_be_similar(percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        )
        links = _links(stored(pairs, "pairs"), sets, percent)
        components = connected_components(components.toDF("a", "b").union(links))
        if most <= chosen:
            return components
        chosen *= 8


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that are linked, directly or through others, by nearly equal texts.

    Two documents are linked if their sets of shingles of `shingle_words`
    consecutive words have at least `percent` per cent in common (intersection
    over union). Words end at white space, with A-Z in lower case. A text of
    fewer words is one shingle; a null text or one without words has none and is
    linked with nothing.

    Returns one row per row of docs: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (whether the row is that one). Rows
    without a doc_id are kept, in no group. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_field, long = docs.schema["doc_id"].dataType, T.LongType()
    signatures = stored(
        docs.mapInArrow(
            lambda batches: _signatures(batches, shingle_words),
            T.StructType().add("doc_id", id_field).add("n_shingles", long).add("mark1", long).add("mark2", long)
            .add("bands", T.ArrayType(long)),
        ),
        "signatures",
    )
    # Equal sets are one class, and only its first document looks for others.
    known = signatures.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy("mark1", "mark2").agg(F.min("doc_id").alias("class_id"))
    members = stored(
        known.select("doc_id", "mark1", "mark2").join(classes, ["mark1", "mark2"]).select("doc_id", "class_id").distinct(),
        "classes",
    )
    leaders = members.where("doc_id = class_id").select("doc_id")
    buckets = known.join(leaders, "doc_id").select("doc_id", F.explode("bands").alias("band"))
    ends = (
        buckets.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low < high")
    )
    pairs = (
        buckets.join(ends, "band").select("doc_id", F.explode(F.array("low", "high")).alias("other"))
        .where("doc_id <> other").select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
        .distinct()
    )
    pairs = stored(pairs, "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The pairs grow with the documents, so they are never broadcast, however few a small table has.
    sets = stored(
        docs.join(paired.hint("merge"), "doc_id").mapInArrow(
            lambda batches: _sets(batches, shingle_words),
            reduce(lambda fields, name: fields.add(name, long), ["size", *_PARITIES], T.StructType().add("doc_id", id_field))
            .add("shingles", T.BinaryType()),
        ).dropDuplicates(["doc_id"]),
        "shingles",
    )
    # Pairs that are too different go before any set is moved.
    likely = pairs.join(_outline(sets, "a"), "a").join(_outline(sets, "b"), "b").where(_may_be_similar(percent)).select("a", "b")
    components = connected_components(_links(likely, sets, percent))
    # The first and the last one of each bucket have met all others.
    rest = buckets.join(ends.where("n > 3"), "band").where("doc_id <> low and doc_id <> high")
    components = _join_rest(rest, components, sets, percent).select(F.col("id").alias("class_id"), "component")
    groups = members.join(components, "class_id", "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("component")
    )
    component_id = F.coalesce("component", "doc_id")
    return signatures.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"),
    )

"""Removal of long passages that an earlier document already has.

Repeats are found by recompression. Each document's words are named by hashes
and compressed in rounds: runs of one word become one symbol, then adjacent
symbols of opposite classes become pair symbols. A name is a hash of what it
stands for, so all tasks give equal passages equal names without a shared
dictionary. How a passage is compressed depends on the words around it only
near its edges; for each symbol the words that it depends on are tracked, and
every window of `window` words is led by the highest symbol that depends on
words of the window alone. Equal windows therefore have equal leaders, wherever
they stand.

Consecutive windows with one leader make a segment, about one for ten words.
Spark finds the leaders that several documents share, keeps the segments under
them, and decides most by a fingerprint of all their words: a segment that an
earlier document also has is a repeat as a whole. Only segments at the edges of
shared passages are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.storage import stored
from footfall.llm.words import (
    SPACED,
    Words,
    find_words,
    grouped_texts,
    hash_words,
    join_words,
    mix,
    pair_hash,
    spans_to_mask,
)

WINDOW = 50
_OUTSIDE = 1 << 40
# Symbols of the first rounds span a few words; they lead a window only where no higher symbol does.
_LOW_ROUNDS = 5


class _Symbols:
    """One round's symbols in text order, and the words that each depends on, as from:to."""

    def __init__(self, names, row_start, row_end, depends_from, depends_to):
        self.names, self.row_start, self.row_end = names, row_start, row_end
        self.depends_from, self.depends_to = depends_from, depends_to

    @classmethod
    def of_words(cls, names: np.ndarray, words: Words) -> _Symbols:
        row_start, row_end = np.zeros(len(names), bool), np.zeros(len(names), bool)
        filled = words.counts() > 0
        row_start[words.rows[:-1][filled]] = True
        row_end[words.rows[1:][filled] - 1] = True
        at = np.arange(len(names))
        return cls(names, row_start, row_end, at, at + 1)

    def name_runs(self) -> _Symbols:
        """Runs of one symbol become one; where a run ends depends on both neighbours."""
        starts = np.ones(len(self.names), bool)
        starts[1:] = (self.names[1:] != self.names[:-1]) | self.row_start[1:]
        first = np.flatnonzero(starts)
        after = np.append(first[1:], len(starts))
        names = self.names[first]
        runs = np.flatnonzero(after - first > 1)
        names[runs] = pair_hash(names[runs], (after - first)[runs].astype(np.uint64), salt=1)
        row_start, row_end = self.row_start[first], self.row_end[after - 1]
        before, behind = np.maximum(first - 1, 0), np.minimum(after, len(starts) - 1)
        return _Symbols(
            names, row_start, row_end,
            np.where(row_start, -_OUTSIDE, self.depends_from[before]),
            np.where(row_end, _OUTSIDE, self.depends_to[behind]),
        )

    def name_pairs(self, salt: int) -> _Symbols:
        """A left-class symbol and a right-class one after it become one symbol."""
        left = (mix(self.names + np.uint64(salt)) >> np.uint64(63)).astype(bool)
        leads = left & ~self.row_end
        leads[:-1] &= ~left[1:]
        # A left-class symbol looks at the symbol after it, a right-class one at the symbol before it.
        depends_to = np.where(left, np.append(self.depends_to[1:], 0), self.depends_to)
        depends_from = np.where(left, self.depends_from, np.append(0, self.depends_from[:-1]))
        depends_to[left & self.row_end] = _OUTSIDE
        depends_from[~left & self.row_start] = -_OUTSIDE
        keep = np.ones(len(left), bool)
        keep[1:] = ~leads[:-1]
        kept = np.flatnonzero(keep)
        paired = leads[kept]
        names, row_end = self.names[kept], self.row_end[kept]
        names[paired] = pair_hash(names[paired], self.names[kept[paired] + 1], salt)
        row_end[paired] = self.row_end[kept[paired] + 1]
        return _Symbols(names, self.row_start[kept], row_end, depends_from[kept], depends_to[kept])

    def within(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Names and dependencies of the symbols that fit into a window."""
        fit = np.flatnonzero(self.depends_to - self.depends_from <= window)
        return self.names[fit], self.depends_from[fit], self.depends_to[fit]


def window_leaders(names: np.ndarray, words: Words, window: int) -> np.ndarray:
    """For each word, the name that leads the window starting there; arbitrary where no whole window starts."""
    symbols, rounds = _Symbols.of_words(names, words).name_runs(), []
    while True:
        symbols = symbols.name_pairs(len(rounds) + 2)
        fitting = symbols.within(window)
        if not len(fitting[0]):
            break
        rounds.append(fitting)
    leaders, led = names.copy(), np.zeros(len(names), bool)
    for found, depends_from, depends_to in rounds[_LOW_ROUNDS:]:
        # The leftmost fitting symbol leads: the windows from the one after its left neighbour's last.
        first = np.maximum(np.append(-1, depends_from[:-1]) + 1, np.maximum(depends_to - window, 0))
        counts = np.maximum(depends_from - first + 1, 0)
        at = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        leaders[at], led[at] = np.repeat(found, counts), True
    rest = np.flatnonzero(~led)
    for found, depends_from, depends_to in reversed(rounds[:_LOW_ROUNDS]):
        nearest = np.searchsorted(depends_from, rest)
        inside = nearest < len(found)
        inside[inside] = depends_to[nearest[inside]] <= rest[inside] + window
        leaders[rest[inside]] = found[nearest[inside]]
        rest = rest[~inside]
    return leaders


def window_hashes(names: np.ndarray, window: int, salt: int) -> np.ndarray:
    """A hash of the `window` names from each position on, by doubling; arbitrary near the end."""
    def joined(hashes, step):
        out = hashes.copy()
        out[: len(hashes) - step] = pair_hash(hashes[: len(hashes) - step], hashes[step:], salt + step)
        return out

    span, hashes = 1, mix(names + np.uint64(salt))
    while span < window:
        step = min(span, window - span)
        hashes, span = (joined(hashes, step) if step < len(hashes) else hashes), span + step
    return hashes


def _whole_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The words that start a whole window, and the row of each."""
    counts = np.maximum(words.counts() - window + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    return np.repeat(words.rows[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum()), rows


def _segments(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in grouped_texts(batch.column("text")):
            words = find_words(texts, SPACED)
            starts, rows = _whole_windows(words, window)
            if not len(starts):
                continue
            names = hash_words(texts, words)
            leaders = window_leaders(names, words, window)[starts]
            breaks = np.ones(len(starts), bool)
            breaks[1:] = (leaders[1:] != leaders[:-1]) | (rows[1:] != rows[:-1])
            first = np.flatnonzero(breaks)
            # No segment has more than `window` windows: then its first and last window cover all its words.
            since = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
            first = np.flatnonzero(since % window == 0)
            last = np.append(first[1:], len(starts)) - 1
            marks = []
            for salt in (11, 12):
                hashes = window_hashes(names, window, salt)
                marks.append(pair_hash(hashes[starts[first]], hashes[starts[last]], salt) + (last - first).astype(np.uint64))
            ids = batch.column("doc_id").take(pa.array(texts.first + rows[first]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaders[first].view(np.int64)), *(pa.array(m.view(np.int64)) for m in marks), ids,
                 pa.array((starts[first] - words.rows[rows[first]]).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32))],
                names=["leader", "mark1", "mark2", "doc_id", "start", "windows"],
            )


def _listed_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The hashes of the windows of each document's listed segments."""
    for batch in batches:
        lists = batch.column("segments")
        for texts in grouped_texts(batch.column("text")):
            words = find_words(texts, SPACED)
            names = hash_words(texts, words)
            listed = lists.slice(texts.first, texts.rows)
            per_row = listed.value_lengths().to_numpy(zero_copy_only=False)
            start, count = (listed.flatten().field(k).to_numpy() for k in (0, 1))
            rows = np.repeat(np.repeat(np.arange(texts.rows), per_row), count)
            at = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
            fits = at + window <= words.counts()[rows]
            at, rows = at[fits], rows[fits]
            marks = [window_hashes(names, window, salt)[words.rows[rows] + at] for salt in (21, 22)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(m.view(np.int64)) for m in marks), batch.column("doc_id").take(pa.array(texts.first + rows)),
                 pa.array(at.astype(np.int32))],
                names=["mark1", "mark2", "doc_id", "start"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("spans")
        for texts in grouped_texts(batch.column("text")):
            words = find_words(texts, SPACED)
            spans = lists.slice(texts.first, texts.rows)
            per_row = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            start, stop = (spans.flatten().field(k).to_numpy() for k in (0, 1))
            rows = np.repeat(np.arange(texts.rows), per_row)
            ends = words.rows[1:][rows]
            cut = spans_to_mask(len(words.starts), np.minimum(words.rows[rows] + start, ends),
                                np.minimum(words.rows[rows] + stop, ends))
            removed = np.diff(np.append(0, np.cumsum(cut))[words.rows])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(texts.first, texts.rows), pa.array(words.counts()), pa.array(removed),
                 join_words(texts, words, ~cut)],
                names=["doc_id", "n_words", "n_removed", "text"],
            )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a window of `window` words which a document with a smaller doc_id also has.

    Returns doc_id, n_words, n_removed and text: the kept words, joined by one
    space. Words are maximal runs of characters other than white space. Windows
    are judged on the texts as given, so the order of the rows plays no part.

    A null text has no words. Rows without a doc_id are returned uncut and cut
    no other row; rows that repeat a doc_id with its text don't cut each other.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType
    integer, long = T.IntegerType(), T.LongType()

    def fields(**types):
        return T.StructType([T.StructField(name, kind) for name, kind in types.items()])

    segments = stored(
        docs.where(F.col("doc_id").isNotNull()).mapInArrow(
            lambda batches: _segments(batches, window),
            fields(leader=long, mark1=long, mark2=long, doc_id=id_type, start=integer, windows=integer),
        ),
        "segments",
    )
    shared = (
        segments.groupBy("leader").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high").select("leader")
    )
    shared_segments = stored(segments.join(shared, "leader"), "shared-segments")

    # The first document with each segment, and whether its leader also leads other words.
    firsts = shared_segments.groupBy("leader", "mark1", "mark2").agg(F.min("doc_id").alias("first_doc"))
    varied = firsts.groupBy("leader").agg((F.count(F.lit(1)) > 1).alias("varied"))
    judged = shared_segments.join(firsts.join(varied, "leader").drop("leader"), ["mark1", "mark2"])
    whole = judged.where("first_doc < doc_id").select(
        "doc_id", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("stop")
    )
    edges = (
        judged.where("first_doc = doc_id and varied")
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("segments"))
    )
    windows = docs.join(edges, "doc_id").mapInArrow(
        lambda batches: _listed_windows(batches, window),
        fields(mark1=long, mark2=long, doc_id=id_type, start=integer),
    )
    windows = stored(windows, "windows")
    first_windows = (
        windows.groupBy("mark1", "mark2").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc").drop("last_doc")
    )
    single = (
        windows.join(first_windows, ["mark1", "mark2"]).where("first_doc < doc_id")
        .select("doc_id", "start", (F.col("start") + window).alias("stop"))
    )
    spans = whole.unionByName(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _cut, fields(doc_id=id_type, n_words=long, n_removed=long, text=T.StringType())
    )

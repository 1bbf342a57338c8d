"""Search of benchmark passages in documents.

A benchmark item is contained where a window of consecutive item words occurs.
All windows are searched at once with the multi-pattern method of Wu and
Manber, on words instead of characters: a table says how far the search may
jump after the last two words read; only where they end some window is the text
compared with the windows that end so.

Windows reach every task as a broadcast of at most `pass_bytes` of benchmark
text. A larger benchmark is searched in several passes over the documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import ALPHANUMERIC, Texts, Words, find_words, grouped_texts, hash_words, lower_ascii, pair_hash, spans_to_mask

WINDOW = 13
PASS_BYTES = 16 << 20


class _Benchmark:
    """The words of all items. A worker holds them as arrays, up to twenty times the size of their text."""

    def __init__(self, items: list[tuple[str, str]]):
        texts = [text.encode() for _, text in items]
        offsets = np.append(0, np.cumsum([len(text) for text in texts], dtype=np.int64))
        self.ids = [item for item, _ in items]
        self.texts = lower_ascii(Texts(0, np.frombuffer(b"".join(texts), np.uint8), offsets))
        self.words = find_words(self.texts, ALPHANUMERIC)
        self.names = hash_words(self.texts, self.words)


class _WindowSearch:
    """Finds all windows of one length, those of the given items."""

    def __init__(self, benchmark: _Benchmark, length: int, items: np.ndarray):
        self.benchmark, self.length, self.block = benchmark, length, min(2, length)
        begins, counts = benchmark.words.rows[items], benchmark.words.counts()[items]
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(begins, counts) + place
        # How far the search may jump after a block: to where the first window that holds the block would end. Blocks share
        # entries by chance; the shortest jump counts.
        farthest = length - self.block + 1
        self.jumps = np.full(1 << max(16, 3 + len(at).bit_length()), farthest, np.min_scalar_type(farthest))
        blocks, whole = self.blocks(benchmark.names), place >= self.block - 1
        np.minimum.at(self.jumps, self.entries(blocks[at[whole]]), np.maximum(length - 1 - place[whole], 0).astype(self.jumps.dtype))
        # Windows in the order of their last block, then of all their words.
        ends = place >= length - 1
        first = at[ends] - length + 1
        keys = self.keys(benchmark.names, blocks, first)
        order = np.argsort(keys)
        self.ending, self.first, self.items = keys[order], first[order], np.repeat(items, counts)[ends][order]
        self.shown: dict[int, dict[bytes, set[str]]] = {}

    def blocks(self, names: np.ndarray) -> np.ndarray:
        """At each word, a name for it and, in longer windows, the word before it."""
        return names if self.block == 1 or not len(names) else np.append(np.uint64(0), pair_hash(names[:-1], names[1:]))

    def entries(self, blocks: np.ndarray) -> np.ndarray:
        return blocks & np.uint64(len(self.jumps) - 1)

    def keys(self, names: np.ndarray, blocks: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A number for each window: half of it names the last block, half all words."""
        whole = names[first]
        for k in range(1, self.length):
            whole = pair_hash(whole, names[first + k])
        half = np.uint64(32)
        return blocks[first + self.length - 1] >> half << half | whole >> half

    def find(self, texts: Texts, words: Words, names: np.ndarray) -> Iterator[tuple[int, set[str]]]:
        """The first word of each occurrence, and the items that it shows. Occurrences may run over the end of a row."""
        blocks = self.blocks(names)
        jumps, at, ends = self.jumps[self.entries(blocks)].tolist(), self.length - 1, []
        while at < len(jumps):
            if step := jumps[at]:
                at += step
            else:
                ends.append(at)
                at += 1
        first = np.array(ends, np.int64) - self.length + 1
        keys = self.keys(names, blocks, first)
        like = np.searchsorted(self.ending, keys)
        known = self.ending[np.minimum(like, len(self.ending) - 1)] == keys
        for start, window in zip(first[known].tolist(), like[known].tolist()):
            if items := self.items_by_text(window).get(_window_text(texts, words, start, self.length)):
                yield start, items

    def items_by_text(self, window: int) -> dict[bytes, set[str]]:
        """The texts of the windows with the key of this one, their first, and the items that have each."""
        if window not in self.shown:
            found = self.shown[window] = defaultdict(set)
            for k in range(window, int(np.searchsorted(self.ending, self.ending[window], side="right"))):
                text = _window_text(self.benchmark.texts, self.benchmark.words, int(self.first[k]), self.length)
                found[text].add(self.benchmark.ids[self.items[k]])
        return self.shown[window]


def _window_text(texts: Texts, words: Words, first: int, length: int) -> bytes:
    return b" ".join(
        texts.data[start:end].tobytes()
        for start, end in zip(words.starts[first : first + length].tolist(), words.ends[first : first + length].tolist())
    )


@lru_cache(1)
def _searches(items: Broadcast, window: int) -> list[_WindowSearch]:
    """One search for each window length: `window`, and the lengths of shorter items. A worker keeps them between tasks."""
    benchmark = _Benchmark(items.value)
    lengths = np.minimum(benchmark.words.counts(), window)
    return [_WindowSearch(benchmark, length, np.flatnonzero(lengths == length)) for length in np.unique(lengths[lengths > 0]).tolist()]


def _search(batches: Iterator[pa.RecordBatch], items: Broadcast, window: int) -> Iterator[pa.RecordBatch]:
    searches = _searches(items, window)
    for batch in batches:
        doc, known_spans, known_items = (batch.column(name) for name in ("doc", "spans", "items"))
        for texts in grouped_texts(pc.struct_field(doc, "text")):
            texts = lower_ascii(texts)
            words = find_words(texts, ALPHANUMERIC)
            names = hash_words(texts, words)
            here = slice(texts.first, texts.first + texts.rows)
            found = [set(ids) for ids in known_items[here].to_pylist()]
            spans = known_spans[here]
            rows = np.repeat(np.arange(texts.rows), spans.value_lengths().to_numpy(zero_copy_only=False))
            starts, stops = ([spans.flatten().field(k).to_numpy() + words.rows[rows]] for k in (0, 1))
            for search in searches:
                hits = list(search.find(texts, words, names))
                first = np.array([at for at, _ in hits], np.int64)
                rows = np.searchsorted(words.rows, first, side="right") - 1
                inside = first + search.length <= words.rows[rows + 1]
                starts.append(first[inside])
                stops.append(first[inside] + search.length)
                for row, (_, ids) in zip(rows[inside].tolist(), (hits[k] for k in np.flatnonzero(inside))):
                    found[row] |= ids
            hit = spans_to_mask(len(names), np.concatenate(starts), np.concatenate(stops))
            yield pa.RecordBatch.from_arrays(
                [doc[here], pa.array(words.counts()), _hit_spans(hit, words), pa.array([sorted(ids) for ids in found], pa.list_(pa.string()))],
                names=["doc", "n_words", "spans", "items"],
            )


def _hit_spans(hit: np.ndarray, words: Words) -> pa.Array:
    """The runs of hit words of each row, as word positions start:stop in the row."""
    before = np.append(False, hit[:-1])
    before[words.rows[:-1][words.counts() > 0]] = False
    after = np.append(hit[1:], False)
    after[words.rows[1:][words.counts() > 0] - 1] = False
    starts, stops = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after) + 1
    offsets = np.searchsorted(starts, words.rows)
    base = np.repeat(words.rows[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [pa.array((starts - base).astype(np.int32)), pa.array((stops - base).astype(np.int32))], names=["start", "stop"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """Find every benchmark window in every document.

    docs needs a text column, benchmark item_id and text. Words are runs of
    letters, digits and non-ASCII characters, with A-Z in lower case. A window
    is `window` consecutive words of an item; a shorter item is one window.

    Returns one row per row of docs: doc (the row as it came, as a struct),
    n_words, spans (the runs of words inside occurrences, as start and stop)
    and items (the ids, as text and sorted, of the items that occur). A null or
    empty text has no words; items without words or without an id never occur.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    found = docs.select(
        F.struct("*").alias("doc"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: int, stop: int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = found.schema
    for k in range(passes):
        # At most about pass_bytes of text: the items of one pass.
        part = [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(part)
        found = found.mapInArrow(lambda batches, shared=shared: _search(batches, shared, window), schema)
    return found


def hit_words(spans: str = "spans"):
    """The number of words in the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])


def is_contaminated(n_words: str = "n_words", spans: str = "spans"):
    """Whether a twentieth of the words, and at least one, lies inside benchmark passages."""
    hit = hit_words(spans)
    return (hit > 0) & (20 * hit >= F.col(n_words))

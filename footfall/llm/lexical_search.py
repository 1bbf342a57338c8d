"""The documents that match each of many queries best, by the weight of shared terms.

The work is a pipeline over the terms. The terms of the queries are dealt to a
few owners, rare terms first. A bundle for each query and block of documents
carries the scores found so far from owner to owner; each owner adds what its
own terms contribute, in whole numbers, so that sums don't depend on the order.
A document that can't reach the best ones of its block any more is left out of
the bundle, which is safe: what the terms still to come can add at most is known.

Queries reach the tasks in passes of bounded size; documents are never sent to
the queries as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import stored
from footfall.llm.words import ALPHANUMERIC, Texts, Words, find_words, grouped_texts, hash_words, lower_ascii

# Bounds of a pass over the documents, for its queries' text and number.
PASS_BYTES, PASS_ITEMS = 16 << 20, 1_000
BLOCK_DOCS = 2_048
OWNERS = 3
# More than one occurrence of a term of weight 1 can ever add.
LARGEST_SHARE = 1_000_000


class Queries(NamedTuple):
    """Distinct terms by two hashes, sorted by the first; the queries of term t, and how often they have it, are at[t]:at[t + 1]."""

    names: np.ndarray
    checks: np.ndarray
    at: np.ndarray
    items: np.ndarray
    times: np.ndarray


def _terms(texts: Texts) -> tuple[Texts, Words]:
    texts = lower_ascii(texts)
    return texts, find_words(texts, ALPHANUMERIC)


def _queries(texts: list[str]) -> Queries:
    found = []
    for group in grouped_texts(pa.array(texts, pa.string())):
        group, words = _terms(group)
        items = np.repeat(np.arange(group.rows) + group.first, words.counts()).astype(np.uint64)
        found.append(np.stack([hash_words(group, words), hash_words(group, words, 1), items]))
    found = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.uint64)
    (names, checks, items), times = np.unique(found, axis=1, return_counts=True)
    first = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (checks[1:] != checks[:-1]))[: len(names)])
    return Queries(names[first], checks[first], np.append(first, len(names)), items.astype(np.int64), times)


def _occurrences(texts: Texts, queries: Queries) -> tuple[np.ndarray, ...]:
    """The number of terms in each row; and term, row and count for each query term in a row."""
    texts, words = _terms(texts)
    names = hash_words(texts, words)
    term = np.minimum(np.searchsorted(queries.names, names), max(len(queries.names) - 1, 0))
    known = np.flatnonzero(queries.names[term] == names) if len(queries.names) else np.zeros(0, np.int64)
    same = hash_words(texts, Words(words.starts[known], words.ends[known], words.rows), 1) == queries.checks[term[known]]
    known = known[same]
    rows = np.searchsorted(words.rows, known, side="right") - 1
    pairs, counts = np.unique(term[known] * texts.rows + rows, return_counts=True)
    return words.counts(), pairs // texts.rows, pairs % texts.rows, counts


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int64)))


def _index(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: one row with their ids and lengths, and one for each query term with its documents and counts."""
    block, waiting, size = TaskContext.get().partitionId() << 32, [], 0

    def close() -> pa.RecordBatch:
        ids = pa.concat_arrays([ids for ids, _ in waiting])
        # Documents are numbered by id, so that equal scores are in the right order.
        order = pc.sort_indices(pa.table({"id": ids}), [("id", "ascending")], null_placement="at_start").to_numpy()
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        first = np.cumsum([0] + [len(ids) for ids, _ in waiting])
        lengths, terms, docs, counts = (
            np.concatenate([found[k] + (at if k == 2 else 0) for at, (_, found) in zip(first, waiting)]) for k in range(4)
        )
        by_term = np.argsort(terms, kind="stable")
        terms, docs, counts = terms[by_term], number[docs[by_term]], counts[by_term]
        starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)])
        offsets = np.concatenate([[0], starts, [len(terms)]])
        return pa.RecordBatch.from_pydict({
            "block": np.full(len(starts) + 1, block),
            "term": pa.array(np.append(-1, terms[starts]).astype(np.int32)),
            "docs": _lists(docs, offsets),
            "counts": _lists(np.append(lengths[order], counts), np.append(0, offsets[1:] + len(order))),
            "ids": pa.ListArray.from_arrays(pa.array([0] + [len(order)] * (len(starts) + 1), pa.int32()), ids.take(pa.array(order))),
        })

    for batch in batches:
        ids = batch.column("doc_id")
        for texts in grouped_texts(batch.column("text")):
            waiting.append((ids[texts.first : texts.first + texts.rows], _occurrences(texts, queries)))
            size += texts.rows
            if size >= BLOCK_DOCS:
                yield close()
                block, waiting, size = block + 1, [], 0
    if waiting:
        yield close()


def _best(scores: np.ndarray, top: int) -> np.ndarray:
    """For each query, the score that `top` documents reach; 1 if fewer have any."""
    if scores.shape[1] < top:
        return np.ones(len(scores), np.int64)
    return np.maximum(np.partition(scores, -top, axis=1)[:, -top], 1)


def _add_terms(bundles: pa.Table, owned: pa.Table, queries: Queries, totals: tuple[int, int], rest: np.ndarray, top: int) -> tuple:
    """All scores of a block after one owner, which of them can still be among the best, and the documents' ids."""
    terms = owned.column("term").to_numpy()
    docs, counts = (owned.column(name).combine_chunks() for name in ("docs", "counts"))
    own_row = int(np.flatnonzero(terms == -1)[0])
    n_docs, n_terms = totals
    lengths = counts[own_row].values.to_numpy()
    longer = 12 * (100 - 25 + 25 * lengths * n_docs // max(n_terms, 1))
    scores = np.zeros((len(rest), len(lengths)), np.int64)
    for item, at, carried in zip(*(bundles.column(name).to_pylist() if name == "item" else bundles.column(name) for name in ("item", "docs", "scores"))):
        scores[item, at.values.to_numpy()] = carried.values.to_numpy()
    weights = owned.column("weight").to_numpy()
    for row in np.flatnonzero(terms >= 0).tolist():
        at, tf = docs[row].values.to_numpy(), counts[row].values.to_numpy()
        added = weights[row] * (1_000_000_000 * tf // (1000 * tf + longer[at]))
        having = slice(queries.at[terms[row]], queries.at[terms[row] + 1])
        scores[queries.items[having][:, None], at] += queries.times[having][:, None] * added
    return scores, (scores > 0) & (scores + rest[:, None] >= _best(scores, top)[:, None]), owned.column("ids")[own_row].values


def _stage(shared: Broadcast, totals: tuple[int, int], rest: np.ndarray, top: int):
    """What one owner does with the bundles of a block."""

    def add(key: tuple, bundles: pa.Table, owned: pa.Table) -> pa.Table:
        scores, keep, _ = _add_terms(bundles, owned, Queries(*shared.value), totals, rest, top)
        items, docs = np.flatnonzero(keep.any(axis=1)), np.nonzero(keep)[1]
        offsets = np.append(0, np.cumsum(keep.sum(axis=1)[items]))
        return pa.table({
            "block": np.full(len(items), key[0].as_py()), "item": pa.array(items.astype(np.int32)),
            "docs": _lists(docs, offsets), "scores": _lists(scores[keep], offsets),
        })

    return add


def _last_stage(shared: Broadcast, totals: tuple[int, int], rest: np.ndarray, top: int):
    """The last owner's work: it also picks the best documents of the block."""

    def pick(bundles: pa.Table, owned: pa.Table) -> pa.Table:
        scores, keep, ids = _add_terms(bundles, owned, Queries(*shared.value), totals, rest, top)
        items, docs = np.nonzero(keep)
        order = np.lexsort((docs, -scores[items, docs], items))
        items, docs = items[order], docs[order]
        best = np.arange(len(items)) - np.searchsorted(items, items) < top
        items, docs = items[best], docs[best]
        return pa.table({"item": pa.array(items.astype(np.int32)), "doc_id": ids.take(pa.array(docs)), "score": scores[items, docs]})

    return pick


def _search(docs: DataFrame, texts: list[str], top: int, owners: int) -> DataFrame:
    """item (the position in texts), doc_id and score of the best documents of each block."""
    spark = docs.sparkSession
    queries = _queries(texts)
    shared = spark.sparkContext.broadcast(tuple(queries))
    kind = docs.schema["doc_id"].dataType.simpleString()
    index = stored(docs.mapInArrow(
        lambda batches: _index(batches, Queries(*shared.value)),
        f"block long, term int, docs array<long>, counts array<long>, ids array<{kind}>",
    ), "term-index")
    blocks = index.where("term = -1").withColumn("weight", F.lit(0).cast("long"))
    totals = blocks.select(
        F.sum(F.size(F.filter("counts", lambda n: n > 0))), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n))
    ).head()
    n_docs, n_terms = (int(total or 0) for total in totals)

    # One number for each query term of the pass.
    found = index.where("term >= 0").groupBy("term").agg(F.sum(F.size("docs")).alias("df")).collect()
    found = sorted((row.df, row.term) for row in found)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df, _ in found]
    # Owners have about equally many occurrences, the first ones those of rare terms.
    before = np.cumsum([0] + [df for df, _ in found])
    owner = (before[:-1] * owners // max(before[-1], 1)).tolist()
    owned = spark.createDataFrame([(term, w, k) for (_, term), w, k in zip(found, weights, owner)], "term int, weight long, owner int")
    # What the terms of later owners can add to each query at most.
    rest = np.zeros((owners, len(texts)), np.int64)
    for (_, term), weight, k in zip(found, weights, owner):
        having = slice(queries.at[term], queries.at[term + 1])
        rest[:k, queries.items[having]] += queries.times[having] * weight * LARGEST_SHARE

    bundles = spark.createDataFrame([], "block long, item int, docs array<long>, scores array<long>")
    for k in range(owners):
        terms = index.where("term >= 0").join(F.broadcast(owned.where(F.col("owner") == k).drop("owner")), "term")
        work = bundles.groupBy("block").cogroup(blocks.unionByName(terms).groupBy("block"))
        if k < owners - 1:
            bundles = work.applyInArrow(_stage(shared, (n_docs, n_terms), rest[k], top), bundles.schema)
    return work.applyInArrow(_last_stage(shared, (n_docs, n_terms), rest[-1], top), f"item int, doc_id {kind}, score long")


def search(
    docs: DataFrame, items: DataFrame, top: int = 20, owners: int = OWNERS, pass_bytes: int = PASS_BYTES, pass_items: int = PASS_ITEMS
) -> DataFrame:
    """The `top` best documents for each item: item_id, rank (from 1), doc_id and score.

    docs needs doc_id and text, items item_id and text. Terms are runs of
    letters, digits and non-ASCII characters, with A-Z in lower case. A term
    counts more the fewer documents have it, the more often a document has it
    and the shorter the document is; one that an item repeats counts as often.

    Documents without a common term are never listed. Equal scores are ordered
    by doc_id, a null one first. Each row of docs is a document, also if it
    repeats another. Texts of one item_id are one query, repeated rows once;
    items without an item_id are left out. A null text has no terms. Other
    columns are ignored. A task must be able to hold the longest text.
    """
    items = items.where("item_id is not null").groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    size, count = items.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).head()
    passes = max(1, math.ceil((size or 0) / pass_bytes), math.ceil(count / pass_items))
    docs, found = docs.select("doc_id", "text"), []
    for k in range(passes):
        # About pass_bytes of text and pass_items items at most.
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        names = docs.sparkSession.createDataFrame([(at, row.item_id) for at, row in enumerate(part)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(_search(docs, [row.text for row in part], top, owners).join(F.broadcast(names), "item"))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")

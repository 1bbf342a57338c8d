"""Quality scores from the most similar labelled documents.

Documents are compared in a latent-semantic space. The terms are words, by hash,
which tell what a text is about, and word forms (kinds of the first and the last
two characters, and whether the word repeats the one before it), which tell
prose from menus, symbol noise, shouting and repetition in any language. A singular value decomposition of a bounded sample
of labelled documents gives the space. The sample's vectors reach every task
as a broadcast; each document's cosines with all of them are computed as a
matrix product, block by block, and its nearest neighbours vote with their
labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import SPACED, Texts, find_words, grouped_texts, hash_words, mix

# Labelled documents to learn from, at most; their vectors take about 2 MB.
SAMPLE = 6_000
DIMENSIONS = 48
NEIGHBOURS = 15
# The most frequent word forms of the sample, and as many groups of words at most, span the space.
TERMS = 1_500
# Words weigh less than forms, so that a text's subject doesn't hide its noise.
WORD_WEIGHT = 0.3


def _kind(byte: int) -> int:
    """Lower case, upper case, digit, non-ASCII, or one of 12 groups of other characters."""
    letter = chr(byte)
    return 3 if byte >= 0x80 else 0 if letter.islower() else 1 if letter.isupper() else 2 if letter.isdigit() else 4 + byte % 12


_KINDS = np.array([_kind(b) for b in range(256)])
_FORMS = 2 * 16**3
# Words are counted in this many groups by hash, after the forms.
_WORDS = 1 << 12
_ALL = _FORMS + _WORDS


class Model(NamedTuple):
    """The space (term numbers, their weights, and directions) and the sample's unit vectors with their labels."""

    terms: np.ndarray
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Unit vectors of documents, from their counts of the model's terms and of all; zero for those without known terms."""
        return _unit(_weighted(counts, lengths, self.weights) @ self.directions)

    def score(self, counts: np.ndarray, neighbours: int) -> np.ndarray:
        cosines = self.place(counts[:, self.terms], counts.sum(axis=1)) @ self.vectors.T
        neighbours = min(neighbours, cosines.shape[1])
        nearest = np.argpartition(-cosines, neighbours - 1, axis=1)[:, :neighbours]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64) ** 4
        return (weights * self.labels[nearest]).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-12)


def _weighted(counts: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each term's weighted share of each document."""
    return np.sqrt(counts / np.maximum(lengths, 1).astype(np.float32)[:, None], dtype=np.float32) * weights.astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _term_counts(texts: Texts) -> np.ndarray:
    """How often each word form and each group of words occurs in each row."""
    words = find_words(texts, SPACED)
    names = hash_words(texts, words)
    last = words.ends - 1
    kinds = [_KINDS[texts.data[at]] for at in (words.starts, np.maximum(last - 1, words.starts), last)]
    forms = kinds[0] * 256 + kinds[1] * 16 + kinds[2]
    forms[1:] += (names[1:] == names[:-1]) * 16**3
    rows = np.repeat(np.arange(texts.rows), words.counts())
    groups = _FORMS + (mix(names) >> np.uint64(52)).astype(np.int64)
    at = np.concatenate([rows * _ALL + forms, rows * _ALL + groups])
    return np.bincount(at, minlength=texts.rows * _ALL).reshape(texts.rows, _ALL)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in grouped_texts(batch.column("text")):
            for begin in range(0, texts.rows, 256):
                counts = _term_counts(_rows(texts, begin, begin + 256))
                row, term = np.nonzero(counts)
                offsets = np.searchsorted(row, np.arange(len(counts) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.astype(np.int32))) for x in (term, counts[row, term])]
                at = texts.first + begin
                labels, names = (batch.column(name).slice(at, len(counts)) for name in ("label", "name"))
                yield pa.RecordBatch.from_arrays([labels, names, *lists], names=["label", "name", "terms", "counts"])


def _rows(texts: Texts, begin: int, end: int) -> Texts:
    offsets = texts.offsets[begin : end + 1]
    return Texts(texts.first + begin, texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])


def _main_directions(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """The right singular vectors of the largest singular values, by orthogonal iteration, which needs no square matrix of all terms."""
    basis = np.random.default_rng(0).standard_normal((vectors.shape[1], min(dimensions + 16, *vectors.shape))).astype(np.float32)
    for _ in range(20):
        basis, _ = np.linalg.qr(vectors.T @ (vectors @ basis))
    return basis @ np.linalg.svd(vectors @ basis, full_matrices=False)[2].T[:, :dimensions]


def fit(labelled: DataFrame) -> Model:
    """Learn from rows of text and label (0 or 1). The caller bounds them, see `sample_labelled`.

    The driver holds the sample's term counts as Arrow columns, and one matrix
    of the chosen terms, some 70 MB for 6,000 texts.
    """
    rows = labelled.select("text", F.col("label").cast("int"), F.xxhash64("text").alias("name"))
    found = rows.mapInArrow(_counted, "label int, name long, terms array<int>, counts array<int>").toArrow()
    found = found.sort_by([("name", "ascending"), ("label", "ascending")]).combine_chunks()
    term, count = (found.column(name).combine_chunks() for name in ("terms", "counts"))
    row = np.repeat(np.arange(len(found)), pc.list_value_length(term).to_numpy(zero_copy_only=False))
    term, count = term.flatten().to_numpy(), count.flatten().to_numpy()
    seen = np.bincount(term, minlength=_ALL)
    forms, words = (np.argsort(-part, kind="stable")[:TERMS] for part in (seen[:_FORMS], seen[_FORMS:]))
    terms = np.concatenate([forms, _FORMS + words])
    terms = terms[seen[terms] > 1]
    weights = np.log1p(len(found) / np.maximum(seen[terms], 1)) * np.where(terms < _FORMS, 1, WORD_WEIGHT)
    column = np.full(_ALL, -1)
    column[terms] = np.arange(len(terms))
    known = column[term] >= 0
    counts = np.zeros((len(found), len(terms)), np.float32)
    counts[row[known], column[term[known]]] = count[known]
    lengths = np.bincount(row, count, minlength=len(found))
    directions = _main_directions(_unit(_weighted(counts, lengths, weights)), DIMENSIONS) if counts.size else np.zeros((len(terms), 0), np.float32)
    model = Model(terms, weights, directions, np.zeros(0), found.column("label").to_numpy().astype(float))
    return model._replace(vectors=model.place(counts, lengths))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, size: int = SAMPLE) -> DataFrame:
    """text and label of at most `size` labelled documents, chosen by a hash of doc_id."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def _scored(batches: Iterator[pa.RecordBatch], model: Model, neighbours: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc = batch.column("doc")
        for texts in grouped_texts(pc.struct_field(doc, "text")):
            for begin in range(0, texts.rows, 256):
                block = _rows(texts, begin, begin + 256)
                counts = _term_counts(block)
                scores = model.score(counts, neighbours) if len(model.labels) else np.zeros(len(counts))
                yield pa.RecordBatch.from_arrays([doc.slice(block.first, block.rows), pa.array(scores)], names=["doc", "score"])


def score_quality(docs: DataFrame, model: Model, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Score every text from 0 (like documents labelled 0) to 1.

    Returns doc (the row as it came, as a struct) and score. A text without
    words, a null text, and every text under a model without labelled documents
    scores 0. Only the text is looked at. Of labelled documents that are equally
    similar, those that come first in the model vote. A task must be able to
    hold the longest text a few times over.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    found = docs.select(F.struct("*").alias("doc"), F.lit(0.0).alias("score"))
    return found.mapInArrow(lambda batches: _scored(batches, Model(*shared.value), neighbours), found.schema)

"""Texts rearranged so that a model learns to fill in a missing middle part.

A text is cut at two drawn places into prefix, middle and suffix, and the middle
moves to the end. Cuts lie between units: runs of letters A-Z and a-z, and single
other characters. Texts stay UTF-8 bytes in blocks of fixed size; a Fenwick tree
over the blocks holds how many units and code points they have. Walking down the
tree finds the block of a cut, and only this block is then searched. One tree
serves all the texts of a group, and all their cuts walk down together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.words import Texts, grouped_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts, so many are rearranged, and of 100 of these, so many start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
BLOCK_BYTES = 1024

_LETTERS = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_CONTINUES = np.array([0x80 <= b < 0xC0 for b in range(256)])


class BlockTree:
    """Units and code points of a group of texts, by block."""

    def __init__(self, texts: Texts):
        data, offsets = texts.data, texts.offsets
        characters = ~_CONTINUES[data]
        letters = _LETTERS[data]
        units = characters.copy()
        units[1:] &= ~(letters[1:] & letters[:-1])
        units[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        self.bytes = len(data)
        self.size = len(data) // BLOCK_BYTES + 1
        # For each block: the bytes that start a unit, and those that start a code point.
        starts = np.zeros((2, self.size * BLOCK_BYTES), bool)
        starts[0, : len(data)], starts[1, : len(data)] = units, characters
        self.starts = starts.reshape(2, self.size, BLOCK_BYTES)
        self.tree = np.zeros((2, self.size + 1), np.int64)
        self.tree[:, 1:] = self.starts.sum(axis=2)
        for node in range(1, self.size + 1):
            if (above := node + (node & -node)) <= self.size:
                self.tree[:, above] += self.tree[:, node]

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many units and code points start before each byte."""
        node, inside = at // BLOCK_BYTES, at % BLOCK_BYTES
        found = (self.starts[:, node] & (np.arange(BLOCK_BYTES) < inside[:, None])).sum(axis=2)
        while node.any():
            found += self.tree[:, node]
            node = node & (node - 1)
        return found

    def find(self, unit: np.ndarray) -> np.ndarray:
        """The byte at which each unit starts, counted over all texts; the end of the data for the unit after the last."""
        node, step = np.zeros_like(unit), 1 << self.size.bit_length()
        while step := step >> 1:
            ahead = np.minimum(node + step, self.size)
            go = (node + step <= self.size) & (self.tree[0, ahead] <= unit)
            unit = unit - np.where(go, self.tree[0, ahead], 0)
            node = np.where(go, ahead, node)
        block = np.minimum(node, self.size - 1)
        inside = np.argmax(np.cumsum(self.starts[0, block], axis=1) > unit[:, None], axis=1)
        return np.where(node < self.size, block * BLOCK_BYTES + inside, self.bytes)


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    for batch in batches:
        doc, draws = batch.column("doc"), batch.column("draws")
        for texts in grouped_texts(pc.struct_field(doc, "text")):
            here = slice(texts.first, texts.first + texts.rows)
            drawn = np.stack([pc.list_element(draws[here], k).to_numpy(zero_copy_only=False) for k in range(4)])
            tree = BlockTree(texts)
            units, characters = tree.before(texts.offsets)
            n = np.diff(units)
            first, second = np.sort(drawn[:2] % (n + 1), axis=0)
            first, second = tree.find(units[:-1] + first), tree.find(units[:-1] + second)
            to_first, to_second = tree.before(first)[1], tree.before(second)[1]
            forms, outputs = [], []
            data = texts.data.tobytes()
            rows = zip(texts.offsets[:-1].tolist(), first.tolist(), second.tolist(), texts.offsets[1:].tolist(), *drawn[2:].tolist())
            for start, cut, cut2, end, plain, order in rows:
                text = data[start:end]
                prefix, middle, suffix = data[start:cut], data[cut:cut2], data[cut2:end]
                if not text or plain % 100 >= REARRANGED or any(mark in text for mark in marks):
                    forms.append("plain")
                    outputs.append(text)
                elif order % 100 < SUFFIX_FIRST:
                    forms.append("spm")
                    outputs.append(b"".join((marks[1], suffix, marks[0], prefix, marks[2], middle)))
                else:
                    forms.append("psm")
                    outputs.append(b"".join((marks[0], prefix, marks[1], suffix, marks[2], middle)))
            plain = np.array([form == "plain" for form in forms])
            yield pa.RecordBatch.from_pydict({
                "doc": doc[here], "n": n, "form": forms,
                "prefix_chars": pa.array(to_first - characters[:-1], mask=plain), "middle_chars": pa.array(to_second - to_first, mask=plain),
                "output": pa.array(outputs, pa.binary()).cast(pa.string()),
            })


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Move the middle of most texts to their end.

    docs needs doc_id and text. What is drawn for a document follows from seed
    and its doc_id alone, so rows with one doc_id get the same draws; a null
    doc_id counts as an empty one.

    Returns doc (the row as it came, as a struct), n (units of the text), form,
    prefix_chars and middle_chars (code points; null if plain) and output:

    * plain: the text as it is. Empty and null texts, texts that contain a mark,
      and a tenth of the others.
    * psm: <P>prefix<S>suffix<M>middle
    * spm: <S>suffix<P>prefix<M>middle, for a fifth of the rearranged texts

    A task must be able to hold the longest text a few times over.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])
    rows = docs.select(F.struct("*").alias("doc"), draws.alias("draws"))
    schema = T.StructType([rows.schema["doc"]])
    for name, kind in [("n", "long"), ("form", "string"), ("prefix_chars", "long"), ("middle_chars", "long"), ("output", "string")]:
        schema.add(name, kind)
    return rows.mapInArrow(_rearranged, schema)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one."""
    output, form = F.col(output), F.col(form)
    prefix, suffix, middle = (F.instr(output, mark) for mark in (PREFIX, SUFFIX, MIDDLE))
    part = lambda begin, end: F.substring(output, begin + 3, end - begin - 3)
    end = F.char_length(output) + 1
    psm = F.concat(part(prefix, suffix), part(middle, end), part(suffix, middle))
    spm = F.concat(part(prefix, middle), part(middle, end), part(suffix, prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)

"""Words and hashes of whole Arrow text columns, as numpy arrays.

Texts stay the UTF-8 bytes that Arrow holds. The words of many documents are
found at once and named by 64-bit hashes, so that a task spends no Python
step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Documents are handled in groups of about this many bytes of text, so that the
# arrays of a group stay in the processor's cache; a longer document makes a
# group of its own.
GROUP_BYTES = 512 << 10
# A row's number in its group fits into this many bits.
ROW_BITS = 12

_SPACES = bytes([0x20, *range(0x09, 0x0E)])
# Bytes of words that end at white space.
SPACED = np.array([b not in _SPACES for b in range(256)])
# Bytes of words of letters and digits: a-z, 0-9 and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([chr(b).isdigit() or "a" <= chr(b) <= "z" or b >= 0x80 for b in range(128)] + [True] * 128)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_FIRST_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


class Texts(NamedTuple):
    """Some consecutive rows of a text column: `first` is the first row, offsets are those of the rows in `data`."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte ranges of all words; the words of row i are rows[i]:rows[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


def grouped_texts(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[Texts]:
    """The column's rows in groups of about group_bytes; a null is an empty text."""
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + group_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + (1 << ROW_BITS), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def lower_ascii(texts: Texts) -> Texts:
    """The texts with A-Z in lower case and all other characters as they are."""
    return texts._replace(data=_LOWER[texts.data])


def find_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """All maximal runs of word_bytes inside each row."""
    data, offsets = texts.data, texts.offsets
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    for marks, edges in ((begins, offsets[:-1][filled]), (stops, offsets[1:][filled] - 1)):
        marks[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def pair_hash(left: np.ndarray, right: np.ndarray, salt: int = 0) -> np.ndarray:
    """A hash of ordered pairs of 64-bit values."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + (right ^ np.uint64(salt * 0x632BE59BD9B4E019 & (1 << 64) - 1)))


def hash_words(texts: Texts, words: Words, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes a step."""
    lengths = words.ends - words.starts
    names = mix(lengths.astype(np.uint64) + np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    if not len(names):
        return names
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(texts.data) + 1,), np.uint64, padded, strides=(1,))
    at, done, live = words.starts, 0, slice(None)
    while True:
        part = eight[at + done] & _FIRST_BYTES[np.minimum(lengths[live] - done, 8)]
        names[live] = mix(names[live] * np.uint64(0x9E3779B97F4A7C15) + part)
        done += 8
        live = np.flatnonzero(lengths > done) if isinstance(live, slice) else live[lengths[live] > done]
        if not len(live):
            return names
        at = words.starts[live]


def spans_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """True at every position below size inside one of the ranges start:stop."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.clip(starts, 0, size), 1)
    np.add.at(edges, np.clip(stops, 0, size), -1)
    return np.cumsum(edges[:-1]) > 0


def join_words(texts: Texts, words: Words, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    kept = np.flatnonzero(keep)
    rows = np.searchsorted(kept, words.rows)
    ends_row = np.zeros(len(kept), bool)
    ends_row[rows[1:][rows[1:] > rows[:-1]] - 1] = True
    lengths = words.ends[kept] - words.starts[kept] + ~ends_row
    stops = np.cumsum(lengths)
    padded = np.append(texts.data, np.uint8(0x20))
    out = padded[np.repeat(words.starts[kept] - (stops - lengths), lengths) + np.arange(stops[-1] if len(kept) else 0)]
    out[stops[~ends_row] - 1] = 0x20
    offsets = np.append(0, stops)[rows]
    return pa.LargeStringArray.from_buffers(texts.rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())

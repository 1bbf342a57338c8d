"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

The last token of an encoded prefix decides how the prefix can go on: a token
may follow another if merging their bytes by rank leaves both tokens as they
are. The tokens of a word follow from the last token of each of its prefixes.
Words that share a prefix share these states, so the distinct words of a batch
are walked as a trie, in depth-first order, and each prefix is computed once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.words import grouped_texts

# Letters and numbers that came after Unicode 16, whose classes the public tokenizer goes by: for it, they are other characters.
NEWER = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
    10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    16FF4-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_newer = "".join("-".join(rf"\U{int(code, 16):08x}" for code in codes.split("-")) for codes in NEWER.split())
# For texts with newer characters.
_OLDER = rf"[\p{{L}}--[{_newer}]]", rf"[\p{{N}}--[{_newer}]]"
# Four ranges that hold all newer characters and few common ones; most texts have none of these.
_PERHAPS_NEWER = re.compile("[\u0558-\u0CDC\u208F-\u209F\uA7CE-\uAB6D\U00010000-\U0010FFFF]")


def _word(letter: str, number: str, space: str) -> str:
    """How byte-level vocabularies cut a text into words before merging."""
    return (
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _listed(kind: str) -> str:
    """All characters below U+10000 of a kind. The standard library's patterns lack kinds, but test such a list twice as fast."""
    return "".join(regex.findall(kind, "".join(map(chr, range(1 << 16)))))


WORD = re.compile(_word(_listed(r"\p{L}"), _listed(r"\p{N}"), _listed(r"\s")))
_OLDER_WORD = regex.compile("(?V1)" + _word(*_OLDER, r"\s"))


def split_words(text: str) -> list[str]:
    return (_OLDER_WORD if _PERHAPS_NEWER.search(text) else WORD).findall(text)


# Memory for encoded words that a Python worker remembers; beyond it, it starts anew.
KNOWN_BYTES = 128 << 20
# What an entry takes besides its characters and tokens.
_ENTRY_BYTES = 190


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts as the tokenizer of the given file content does."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        letters = byte_letters()
        in_bytes = lambda token: bytes(letters[c] for c in token)
        model = file["model"]
        self.ids = {in_bytes(token): k for token, k in model["vocab"].items()}
        self.longest = max(map(len, self.ids))
        self.specials = {token["content"]: token["id"] for token in file["added_tokens"]}
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.parts, self.ranks = {}, {}
        for rank, (left, right) in enumerate(pairs):
            left, right = in_bytes(left), in_bytes(right)
            pair = self.ids[left], self.ids[right]
            self.ranks[pair] = rank
            self.parts[self.ids[left + right]] = (*pair, rank)
        contents = {k: token for token, k in self.ids.items()} | {k: t.encode() for t, k in self.specials.items()}
        contents = [contents.get(k, b"") for k in range(max(contents) + 1)]
        self.token_lengths = [len(x) for x in contents]
        self.lengths = np.array(self.token_lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(contents), np.uint8)
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.edge = lru_cache(None)(self._edge)
        self.follows = lru_cache(1 << 20)(self._follows)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one side (0 left, 1 right) while `token` is merged, with the rank that ends each."""
        found = [(token, float("inf"))]
        while parts := self.parts.get(token):
            token = parts[side]
            found.append((token, parts[2]))
        return found

    def _follows(self, token: int, after: int) -> bool:
        """Whether no merge across the border comes before the merges inside the two tokens."""
        for left, left_ends in self.edge(after, 1):
            for right, right_ends in self.edge(token, 0):
                rank = self.ranks.get((left, right))
                # Of equal pairs that overlap, the leftmost is merged first.
                if rank is not None and rank < left_ends and rank <= right_ends:
                    return False
        return True

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """The tokens of each distinct word. Sorted words are the paths of their trie in depth-first order."""
        find, follows, longest, lengths = self.ids.get, self.follows, self.longest, self.token_lengths
        last: list[int] = [-1]  # the last token of each prefix on the path
        path = b""
        for word in sorted(words):
            shared, limit = 0, min(len(path), len(word))
            while shared < limit and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = find(word[start:end])
                    if token is not None and (not start or follows(token, last[start])):
                        last.append(token)
                        break
            path, end, tokens = word, len(word), []
            while end:
                token = last[end]
                tokens.append(token)
                end -= lengths[token]
            yield word, tokens[::-1]

    def _words(self, texts: list[str]) -> list[list[str]]:
        """The words of each text; afterwards the tokens of all of them are known."""
        pieces, new = [], set()
        if self.known_bytes > KNOWN_BYTES:
            self.known.clear()
            self.known_bytes = 0
        for text in texts:
            words = []
            for k, part in enumerate(self.special_text.split(text) if self.specials else [text]):
                words += [part] if k % 2 else split_words(part)
            pieces.append(words)
            new.update(words)
        known = self.known
        new = {word.encode(): word for word in new if word not in known}
        for word, tokens in self.encode_words(word for word, text in new.items() if text not in self.specials):
            known[new[word]] = pack(f"<{len(tokens)}I", *tokens)
            # Up to four bytes for each character, as for each token.
            self.known_bytes += _ENTRY_BYTES + 4 * (len(word) + len(tokens))
        for text, token in self.specials.items():
            known[text] = pack("<I", token)
        return pieces

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(map(self.known.__getitem__, words)) for words in self._words(texts)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        return [sum(map(len, map(self.known.__getitem__, words))) // 4 for words in self._words(texts)]

    def decode(self, tokens: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(tokens, "<u4")
        lengths = self.lengths[ids]
        stops = np.cumsum(lengths)
        at = np.repeat(self.starts[ids] - (stops - lengths), lengths)
        at += np.arange(len(at))
        return self.letters[at].tobytes().decode("utf-8", "replace")


@lru_cache(1)
def _codec(definition: str) -> BytePairCodec:
    """One codec for each Python worker; it keeps its known words between tasks."""
    return BytePairCodec(definition)


def _encode(batches: Iterator[pa.RecordBatch], definition: str, decode: bool) -> Iterator[pa.RecordBatch]:
    codec = _codec(definition)
    for batch in batches:
        doc = batch.column("doc")
        text = pc.struct_field(doc, "text").cast(pa.large_string()).fill_null("")
        for texts in grouped_texts(text):
            here = slice(texts.first, texts.first + texts.rows)
            tokens = codec.encode(text[here].to_pylist())
            columns = {"doc": doc[here], "n_tokens": pa.array([len(x) // 4 for x in tokens], pa.int64()), "tokens": pa.array(tokens, pa.binary())}
            if decode:
                columns["decoded"] = pa.array([codec.decode(x) for x in tokens], pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def _count(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    codec = _codec(definition)
    for batch in batches:
        text, counts = batch.column("text").cast(pa.large_string()).fill_null(""), []
        for texts in grouped_texts(text):
            counts += codec.count(text[texts.first : texts.first + texts.rows].to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(counts, pa.int64())], names=["doc", "n_tokens"])


def count_text_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The number of tokens of every text, without the tokens: doc (the row's other columns, as a struct) and n_tokens.

    docs needs another column than text. A null or empty text has no tokens.
    """
    definition = _shared_file(docs, tokenizer)
    split = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("doc"), "text")
    schema = T.StructType([split.schema["doc"], T.StructField("n_tokens", T.LongType())])
    return split.mapInArrow(lambda batches: _count(batches, definition.value), schema)


def _shared_file(docs: DataFrame, path: str) -> Broadcast:
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """Encode every text with the byte-level BPE vocabulary file at `tokenizer` (a path on the driver).

    Returns doc (the row as it came, as a struct), n_tokens and tokens: the ids
    as little-endian unsigned 32-bit integers. With decode=True, also decoded:
    the text that the tokens give back. Strings of special tokens become these
    tokens. A null or empty text has no tokens and decodes to an empty text.
    """
    definition = _shared_file(docs, tokenizer)
    encoded = docs.select(F.struct("*").alias("doc"))
    schema = T.StructType([encoded.schema["doc"], T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])
    if decode:
        schema.add("decoded", T.StringType())
    return encoded.mapInArrow(lambda batches: _encode(batches, definition.value, decode), schema)

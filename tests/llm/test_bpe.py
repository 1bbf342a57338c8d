"""The codec against the tokenizers library, on the public byte-level vocabulary."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.bpe import BytePairCodec, count_text_tokens, encode_texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, encoding="utf-8") as file:
        return BytePairCodec(file.read())


def check(codec, library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    tokens = codec.encode([text])[0]
    assert np.frombuffer(tokens, "<u4").tolist() == ids
    assert codec.decode(tokens) == library.decode(ids, skip_special_tokens=False)


def test_every_token(codec, library):
    for token in library.get_vocab(with_added_tokens=False):
        check(codec, library, library.decoder.decode([token]))


def test_every_letter(codec, library):
    """Unicode letters, spaces and symbols must be cut into words as the library does."""
    for start in range(0, 0x110000, 64):
        letters = [chr(c) for c in range(start, start + 64) if not 0xD800 <= c < 0xE000]
        if any(c.isprintable() or c.isspace() or ord(c) < 0x3000 for c in letters):
            check(codec, library, "x1".join(letters))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["aaaa", "'s", " the", "  ", "\n\n", "é", "日本", "12345", "!!", "<|endoftext|>", "<|endof", " ", "Thes", "\x1c", "\x85"]) | st.text(max_size=8)))
def test_made_up_texts(codec, library, parts):
    check(codec, library, "".join(parts))


def test_table(spark, library):
    rows = [(1, "Hello world", "x"), (2, None, None), (3, "", "y"), (4, "word " * 30_000, "z"), (4, "a" * 50_000, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    found = [(r.doc.doc_id, r.doc.tokens, r.n_tokens, r.decoded) for r in encode_texts(df, VOCABULARY, decode=True).collect()]
    expected = [(i, extra, len(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t, extra in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert encode_texts(df.where("false"), VOCABULARY).count() == 0
    counts = [(r.doc.doc_id, r.doc.tokens, r.n_tokens) for r in count_text_tokens(df, VOCABULARY).collect()]
    assert sorted(counts, key=repr) == sorted(((i, extra, n) for i, extra, n, _ in expected), key=repr)
    assert count_text_tokens(df.where("false"), VOCABULARY).count() == 0


def test_forgotten_words_are_encoded_anew(library, monkeypatch):
    monkeypatch.setattr("footfall.llm.bpe.KNOWN_BYTES", 1000)
    with open(VOCABULARY, encoding="utf-8") as file:
        codec = BytePairCodec(file.read())
    for k in range(50):
        check(codec, library, f"some words, one{k} of them new<|endoftext|>")
        assert len(codec.known) < 20


def test_every_character_alone_and_before_a_contraction(codec, library):
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    blocks = [characters[k : k + 500] for k in range(0, len(characters), 500)]
    texts = ["".join(f"{c}'s\n{c}\n" for c in block) for block in blocks]
    found = [np.frombuffer(tokens, "<u4").tolist() for tokens in codec.encode(texts)]
    assert found == [encoding.ids for encoding in library.encode_batch(texts, add_special_tokens=False)]

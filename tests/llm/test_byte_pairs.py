"""Byte-pair encoding and decoding against the ``tokenizers`` library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import byte_pairs
from tests.conftest import canonical

SCHEMA = "doc_id long, text string, ids string, n_tokens string"


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(file):
    with open(file, encoding="utf-8") as model:
        return byte_pairs.BytePairs(model.read())


@pytest.fixture(scope="module")
def tokens(file):
    with open(file, encoding="utf-8") as model:
        return byte_pairs.Spellings(model.read())


def same(encoder, tokens, tokenizer, text):
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    own = encoder.encode(text)
    return np.frombuffer(own, "<u4").tolist() == ids and tokens.decode(own) == tokenizer.decode(ids, skip_special_tokens=False)


def test_odd_texts_equal_the_library(encoder, tokens, file):
    """Random strings of letters, signs, contractions, special tokens, odd spaces and letters of any age."""
    tokenizer = Tokenizer.from_file(file)
    random = np.random.default_rng(7)
    pieces = [*"abSTe''!?.-_12 \n\x0b\x1c\x85\xa0　", "'s", "'LL", "'re", " the", "aaaa", "<|endoftext|>", "    ", "\r\n"]
    pieces += [*"éÉ́漢字😀한ֈ\U00010940​İ"]
    assert all(same(encoder, tokens, tokenizer, "".join(random.choice(pieces, random.integers(40)))) for _ in range(3000))
    letters = [*"aeinrst hEo01-="]
    assert all(same(encoder, tokens, tokenizer, "".join(random.choice(letters, random.integers(60)))) for _ in range(3000))


def test_every_token_and_very_long_words(encoder, tokens, file):
    tokenizer = Tokenizer.from_file(file)
    assert all(same(encoder, tokens, tokenizer, word.decode("utf-8", "ignore")) for word in list(tokens.bytes_of.values())[::7])
    for text in ("a" * 100_000, "1-" * 50_000, " " * 30_000, "ab1 " * 50_000):
        assert same(encoder, tokens, tokenizer, text)


def test_tables_round_trip(spark, file):
    rows = [(1, "One text, don't lose it."), (1, "One text, don't lose it."), (2, None), (3, ""), (None, "漢字 \r\n")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, file), file).collect()
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in got)) == sorted((i or 0, t or "") for i, t in rows)
    assert canonical((r["doc_id"], r["decoded"]) for r in byte_pairs.encode_texts(docs, file).collect()) == canonical(
        (i, t or "") for i, t in rows
    )
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0), file), file).count() == 0
    assert byte_pairs.encode_texts(docs.where("doc_id = 2"), file).first()["ids"] == b""

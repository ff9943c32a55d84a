"""Exact byte-pair encoding of texts by the last token of every prefix, and decoding.

Merging the pairs of a word in order of their rank gives each prefix of the word one
last token. A token that ends at a place is that last token if it fits behind the last
token of the prefix before it: if merging the two alone leaves both as they are. An
automaton of all tokens lists those that end at each place, so one pass over a word
stores the last token of every prefix, and the ids are read off from the end. The time
grows with the length of the word, not with its square.

The model is a ``tokenizers`` file of a byte-level model without normalizer. Null and
empty texts have no ids. Special tokens written in a text become their ids, as the
``tokenizers`` library does. Texts may have any length: a text is encoded by one task,
which holds its ids but no table over it, only one over the word at hand.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# A Python worker forgets the ids of words when it knows more than so many. Words of
# more characters than these are not remembered.
KNOWN_WORDS = 300_000
KNOWN_WORD_SIZE = 64
# Results leave a task in batches of at most so many texts.
BATCH_TEXTS = 1_000
# So many answers to whether one token fits behind another are remembered.
KNOWN_FITS = 1 << 17

# How a byte-level model cuts a text into words before it merges bytes.
_WORDS = regex.compile(r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class Spellings:
    """The bytes of every token of a byte-level model."""

    def __init__(self, model: str) -> None:
        spec = json.loads(model)
        splitter = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or splitter.get("type") != "ByteLevel":
            raise ValueError("the tokenizer file must hold a byte-level BPE model without normalizer")
        letters = _byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


class BytePairs(dict):
    """Packed ids of the words seen lately; an unknown word is encoded when it is looked up."""

    def __init__(self, model: str) -> None:
        super().__init__()
        bytes_of = Spellings(model).bytes_of
        spec = json.loads(model)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._splitter = Tokenizer.from_str(model).pre_tokenizer
        self._alike: set[str] = set()
        self._apart: set[str] = set()
        self._read_merges([m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]], vocab)
        self.tokens = ahocorasick.Automaton()
        for i in vocab.values():
            self.tokens.add_word(bytes_of[i].decode("latin-1"), (i, len(bytes_of[i])))
        self.tokens.make_automaton()
        self.fits = lru_cache(maxsize=KNOWN_FITS)(self._fits)

    def _read_merges(self, merges: list[list[str]], vocab: dict[str, int]) -> None:
        """Ranks of pairs, and the tokens on both edges of each token with the rank at which they are merged on."""
        self.rank: dict[tuple[int, int], int] = {}
        self.left_edge = {i: ((i, inf),) for i in vocab.values()}
        self.right_edge = dict(self.left_edge)
        for rank, (left, right) in enumerate(merges):
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.rank[a, b] = rank
            self.left_edge[whole] = (*self.left_edge[a][:-1], (a, rank), (whole, inf))
            self.right_edge[whole] = (*self.right_edge[b][:-1], (b, rank), (whole, inf))

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends in these two tokens.

        Follows the merges next to their border in order of rank. Of merges of equal
        rank the leftmost comes first: one inside ``left``, then one across the border.
        """
        before, after = iter(self.right_edge[left]), iter(self.left_edge[right])
        (a, a_until), (b, b_until) = next(before), next(after)
        while True:
            across = self.rank.get((a, b), inf)
            if across < a_until and across <= b_until and across != inf:
                return False
            if a_until == b_until == inf:
                return True
            if a_until <= b_until:
                a, a_until = next(before)
            else:
                b, b_until = next(after)

    def ids_of_word(self, word: bytes) -> list[int]:
        last: list[tuple[int, int]] = []
        fits, size = self.fits, 0
        for end, found in self.tokens.iter(word.decode("latin-1")):
            # The last token of this prefix may have been found already: there is only one.
            if end == size:
                start = end + 1 - found[1]
                if not start or fits(last[start - 1][0], found[0]):
                    last.append(found)
                    size += 1
        ids = []
        while size:
            token, length = last[size - 1]
            ids.append(token)
            size -= length
        ids.reverse()
        return ids

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self._pack(self.ids_of_word(word.encode()))
        if len(word) <= KNOWN_WORD_SIZE:
            self[word] = ids
        return ids

    def _words(self, text: str) -> list[str]:
        """The words of a text, cut by the library itself where ``regex`` knows newer letters than it does."""
        if not text.isascii():
            signs = set(text)
            for sign in signs - self._alike - self._apart:
                probe = f"a{sign}a1{sign}1-{sign}-\n"
                cut = [probe[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(probe)]
                (self._alike if cut == _WORDS.findall(probe) else self._apart).add(sign)
            if signs & self._apart:
                return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]
        return _WORDS.findall(text)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        found: list[bytes] = []
        for k, part in enumerate(self._cut.split(text or "") if self._cut else [text or ""]):
            if k % 2:
                found.append(self._pack([self.special[part]]))
            else:
                found.extend(map(self.__getitem__, self._words(part)))
        return b"".join(found)


@lru_cache(maxsize=1)
def byte_pairs(model: str) -> BytePairs:
    """The one encoder of this process, shared by the tasks of a Python worker."""
    return BytePairs(model)


@lru_cache(maxsize=1)
def spellings(model: str) -> Spellings:
    return Spellings(model)


def _model_text(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            yield batch.slice(at, BATCH_TEXTS)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every row of ``docs`` (doc_id, text).

    ``ids`` are little-endian 32-bit integers, and ``decoded`` is the text that they spell.
    It is worked out beside the ids, in the same task.
    """
    model = _model_text(docs.sparkSession, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = byte_pairs(model.value), spellings(model.value)
        for batch in _slices(batches):
            ids = [encoder.encode(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(tokens.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, decoded string")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, text`` of every row of ``encoded`` (doc_id, ids); null ids give an empty text."""
    model = _model_text(encoded.sparkSession, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = spellings(model.value)
        for batch in _slices(batches):
            text = pa.array([tokens.decode(ids.as_py() or b"") for ids in batch.column("ids")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def run_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the ``documents`` table and the texts they decode to, as counts and checksums."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )

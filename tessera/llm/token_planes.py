"""Token ids of a corpus, stored as compressed byte planes.

Format: a Parquet table of chunks. A chunk holds the ids of whole consecutive
documents, cut into blocks of 65,536 ids. Each block of little-endian 32-bit ids
is transposed into four planes, of all first bytes, all second bytes and so on,
and each plane is compressed with zstandard. The other columns are the index:
``shard`` and ``chunk`` give the order, ``first`` the number of ids before the chunk in its
shard, ``doc_ids`` and ``lengths`` the documents. The table in order is one long sequence of
ids. Spark's writer commits whole files, so a lost executor leaves none half written.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.words import SEPARATORS, hash_spans, runs
from tessera.runtime import checkpoint_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 16
# A chunk is closed when its documents have so many ids.
CHUNK_IDS = 1 << 19
# A Python worker forgets the ids of word parts when it knows more than so many.
KNOWN_PARTS = 1_000_000

# What a byte can be: white space, an ASCII letter, another ASCII character, or part
# of a character that may belong with either (an apostrophe, all beyond ASCII).
_SPACE, _LETTER, _SIGN, _EITHER = 0, 1, 2, 4
_KINDS = np.full(256, _EITHER, np.uint8)
_KINDS[:128] = [_LETTER if chr(b).isalpha() else _SIGN for b in range(128)]
_KINDS[ord("'")] = _EITHER
_KINDS[list(SEPARATORS)] = _SPACE

_CHUNKS = "shard int, chunk int, first long, doc_ids array<long>, lengths array<long>, planes array<binary>"


class TextIds:
    """Ids of texts by one tokenizer, with the ids of word parts seen lately at hand.

    The tokenizer lower-cases, drops white space and joins nothing across it, nor
    across the border of an ASCII letter and another ASCII character other than an
    apostrophe. Texts are cut into parts there, and a part is encoded once while it
    is remembered. Parts are found and looked up by hash, a run of texts at a time.
    """

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level tokens spell each byte as one character.
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.token_bytes[token_id] = len(token.removesuffix("</w>"))
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.firsts = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _together(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts without white space, encoded as one text and told apart by their length in bytes."""
        joined = " ".join(parts)
        spelled = joined if joined.isascii() else self.tokenizer.normalizer.normalize_str(joined)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        part_ends = np.cumsum([len(p) for p in spelled.encode().split(b" ")])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), part_ends) + 1
        return ids, np.diff(ends, prepend=0)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        # White space beyond ASCII stands inside a part.
        whole = np.array([p.split() == [p] for p in parts])
        for chosen, encode in ((whole, self._together), (~whole, self._one_by_one)):
            if chosen.any():
                ids, sizes = encode([parts[i] for i in np.flatnonzero(chosen)])
                at = np.searchsorted(self.known, hashes[chosen])
                self.firsts = np.insert(self.firsts, at, len(self.ids) + np.cumsum(sizes) - sizes)
                self.sizes = np.insert(self.sizes, at, sizes)
                self.known = np.insert(self.known, at, hashes[chosen])
                self.ids = np.append(self.ids, ids)

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a string column as little-endian 32-bit integers; a null text has none."""
        for _, _, data, bounds in runs(column):
            held = data.tobytes()
            lowered = held.lower()
            if any(token in lowered for token in self.special):
                texts = [held[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                ids, sizes = self._one_by_one(texts)
                ends = np.concatenate(([0], np.cumsum(sizes)))
            else:
                ids, ends = self._encode_run(data, held, bounds)
            packed = ids.astype("<u4").tobytes()
            yield from (packed[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))

    def _encode_run(self, data: np.ndarray, held: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kinds = np.concatenate(([_SPACE], _KINDS[data], [_SPACE]))
        border = (kinds[:-1] == _SPACE) | (kinds[1:] == _SPACE) | (kinds[:-1] + kinds[1:] == _LETTER + _SIGN)
        border[bounds] = True
        first = np.flatnonzero(border[:-1] & (kinds[1:-1] != _SPACE))
        last = np.flatnonzero(border[1:] & (kinds[1:-1] != _SPACE)) + 1
        hashes, at, which = np.unique(hash_spans(data, first, last, lower=True), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PARTS:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            spans = zip(first[at[new]].tolist(), last[at[new]].tolist(), strict=True)
            self._learn(hashes[new], [held[a:b].decode("utf-8", "replace") for a, b in spans])
        place = np.searchsorted(self.known, hashes)[which]
        sizes = self.sizes[place]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.firsts[place] - ends[:-1], sizes)]
        return ids, ends[np.searchsorted(first, bounds)]


@lru_cache(maxsize=1)
def text_ids(model: str) -> TextIds:
    """The one encoder of this process: Spark's Python workers run many tasks, which share what it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextIds(model)


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes of little-endian 32-bit ids, four for each block."""
    compress = zstandard.ZstdCompressor(level=1).compress
    values = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [
        compress(np.ascontiguousarray(values[at : at + BLOCK_IDS, k]).tobytes())
        for at in range(0, len(values), BLOCK_IDS)
        for k in range(4)
    ]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that :func:`to_planes` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = []
    for at in range(0, len(planes), 4):
        block = [np.frombuffer(unpack(p), np.uint8) for p in planes[at : at + 4]]
        blocks.append(np.stack(block, axis=1).tobytes())
    return b"".join(blocks)


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, by_id: bool = True) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id`` and write the table at ``path``.

    Documents are put in the order of doc_id: rows without one come first, and rows with
    equal doc_id follow each other in the order of their texts. With ``by_id`` false they stay
    in the order of ``docs``, as for a table that was shuffled. Null and empty texts hold the
    end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_ids(model.value)
        shard, chunk = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        parts: list[bytes] = []
        held = first = 0

        def close() -> pa.RecordBatch:
            row = {
                "shard": shard,
                "chunk": chunk,
                "first": first,
                "doc_ids": doc_ids,
                "lengths": [len(p) // 4 for p in parts],
                "planes": to_planes(b"".join(parts)),
            }
            return pa.RecordBatch.from_pylist([row], schema=_chunk_schema())

        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                doc_ids.append(doc_id)
                parts.append(found + end)
                held += len(found) // 4 + 1
                if held >= CHUNK_IDS:
                    yield close()
                    doc_ids, parts, held, chunk, first = [], [], 0, chunk + 1, first + held
        if parts:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if by_id:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(encode, _CHUNKS).write.option("compression", "none").parquet(path)


def _chunk_schema() -> pa.Schema:
    return pa.schema(
        [
            ("shard", pa.int32()),
            ("chunk", pa.int32()),
            ("first", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())),
            ("planes", pa.list_(pa.binary())),
        ]
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document: ``start`` ids precede it, ``ids`` are little-endian 32-bit integers."""
    chunks = spark.read.schema(_CHUNKS).parquet(path)
    sizes = chunks.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # One row a shard, of which there are no more than tasks that wrote the table.
    before = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = from_planes(batch.column("planes")[row].as_py())
                lengths = np.array(batch.column("lengths")[row].as_py(), np.int64)
                ends = np.cumsum(lengths)
                first = batch.column("first")[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("shard")[row : row + 1].take(pa.array(np.zeros(len(lengths), np.int32))),
                        pa.array(batch.column("doc_ids")[row].as_py(), pa.int64()),
                        pa.array(first + ends - lengths),
                        pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths, strict=True)], pa.binary()),
                    ],
                    names=["shard", "doc_id", "within", "ids"],
                )

    found = chunks.select("shard", "first", "doc_ids", "lengths", "planes").mapInArrow(
        decode, "shard int, doc_id long, within long, ids binary"
    )
    return found.join(F.broadcast(before), "shard").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "ids")


def token_id_summary(docs: DataFrame, tokenizer_file: str, path: str, by_id: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from the table written at ``path``."""
    write_token_ids(docs, path, tokenizer_file, by_id=by_id)
    return read_token_ids(docs.sparkSession, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def _default_places(spark: SparkSession) -> tuple[str, str]:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenizer, f"{checkpoint_dir(spark).rstrip('/')}/token-ids/{uuid.uuid4().hex}"


def run_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the ``documents`` table, written and read back."""
    return token_id_summary(spark.read.parquet(f"{tables_dir}/documents.parquet"), *_default_places(spark))


def token_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of ``docs``, written in the order that they come in, and read back."""
    return token_id_summary(docs, *_default_places(spark), by_id=False)

"""Remove passages that repeat across documents.

The repeats are the deep inner nodes of the suffix tree over all documents' words:
a sequence of 50 words that begins in two documents. The tree is never held as a
whole. Suffixes are dealt out by a prefix of ten words, and only those prefixes are
followed further down, to depth 50, that several documents share. To meet every
repeat, it is enough to follow from each window of 50 words its least ten-word
prefix, the same one wherever the window occurs, so one suffix in twenty is dealt
out. At both depths a node is named by the hash of its path and reduced to its
smallest doc_id before the shuffle, so a passage that a third of all documents
share takes no more room in one task than any other.

Documents with equal words are settled first, and only one of each goes on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, shingle_at, within_texts, word_runs
from tessera.runtime import materialize

WINDOW_WORDS = 50
PREFIX_WORDS = 10

# A window with more than one in so many of all rows is hot; there are at most as many hot ones.
HOT_WINDOWS = 10_000

_EMPTY = hashlib.sha256(b"").hexdigest()
_SUMMARY = "doc_id long, own long, text_key long, n_words long, kept_sha256 string, prefixes array<long>"


def _least_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` values in a row."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _window_prefixes(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least prefix of every window, and which windows lie within one text."""
    if len(hashes) < WINDOW_WORDS:
        return np.empty(0, np.uint64), np.empty(0, bool)
    least = _least_in_window(shingle_at(hashes, PREFIX_WORDS), WINDOW_WORDS - PREFIX_WORDS + 1)
    return least, within_texts(starts, WINDOW_WORDS, len(least))


def _text_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each text's word sequence."""
    place = np.arange(len(hashes)) - np.repeat(starts[:-1], np.diff(starts))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + mix(place.astype(np.uint64))))))
    return mix(sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)


def _sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for first, end, (hashes, starts) in word_runs(batch.column("text")):
            least, valid = _window_prefixes(hashes, starts)
            prefixes = [
                np.unique(least[a:b][valid[a:b]]).view(np.int64) for a, b in zip(starts[:-1], starts[1:], strict=True)
            ]
            digests = [_sha256((t.as_py() or b"").split()) for t in texts[first:end]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[first:end],
                    batch.column("own")[first:end],
                    pa.array(_text_keys(hashes, starts)),
                    pa.array(np.diff(starts)),
                    pa.array(digests),
                    pa.array(prefixes, pa.list_(pa.int64())),
                ],
                names=["doc_id", "own", "text_key", "n_words", "kept_sha256", "prefixes"],
            )


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each text that hold a prefix shared with another document."""
    for batch in batches:
        shared = batch.column("shared")
        for first, end, (hashes, starts) in word_runs(batch.column("text")):
            least, valid = _window_prefixes(hashes, starts)
            windows = shingle_at(hashes, WINDOW_WORDS)
            for i in range(first, end):
                a, b = starts[i - first], min(starts[i - first + 1], len(least))
                known = np.array(shared[i].values, np.int64).view(np.uint64)
                at = np.flatnonzero(np.isin(least[a:b], known) & valid[a:b])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(windows[a:b][at].view(np.int64)),
                        pa.array(np.full(len(at), batch.column("doc_id")[i].as_py(), np.int64)),
                        pa.array(np.full(len(at), batch.column("own")[i].as_py(), np.int64)),
                        pa.array(at.astype(np.int32)),
                    ],
                    names=["window", "doc_id", "own", "at"],
                )


def _without_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the words of its repeated windows."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        removed, digests, left = [], [], []
        for i in range(batch.num_rows):
            words = texts[i].as_py().split()
            turns = np.zeros(len(words) + 1, np.int64)
            begins = np.array(batch.column("windows")[i].values, np.int64)
            np.add.at(turns, begins, 1)
            np.add.at(turns, begins + WINDOW_WORDS, -1)
            gone = np.cumsum(turns[:-1]) > 0
            kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
            removed.append(int(gone.sum()))
            digests.append(_sha256(kept))
            left.append(b" ".join(kept).decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("own"),
                pa.array(removed, pa.int64()),
                pa.array(digests, pa.string()),
                pa.array(left, pa.string()),
            ],
            names=["doc_id", "own", "n_removed", "left_sha256", "left_text"],
        )


def _repeated_windows(windows: DataFrame, hot_windows: int = HOT_WINDOWS) -> DataFrame:
    """The rows of ``windows`` (window, doc_id, own, at) whose window also begins in a smaller doc_id.

    Rows of hot windows stay where they are and meet their nodes, a bounded number, by
    broadcast. The others are joined by window, so no task gets more than a small share.
    """
    nodes = materialize(
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low < high")
        .select("window", "low", (F.col("n") * hot_windows > windows.count()).alias("hot"))
    )
    hot = F.broadcast(nodes.where("hot").select("window", "low"))
    cold = windows.join(hot.select("window"), "window", "left_anti").join(nodes.where("not hot"), "window").drop("hot")
    return windows.join(hot, "window").unionByName(cold).where(F.col("doc_id") > F.col("low"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row of ``docs`` (doc_id, text).

    A word goes if it lies in 50 consecutive words that also begin in a document with
    a smaller doc_id. ``kept_sha256`` is the digest of the remaining words, joined by
    one space. Null and empty texts have no words, and texts under 50 words lose none.
    Equal rows get equal results. A row without doc_id neither loses words nor takes
    any from others. Where one doc_id has several texts, they are judged as the texts
    of one document.
    """
    # ``own`` tells apart rows that share a doc_id.
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("own"), F.col("text").cast("string")
    )
    found = materialize(texts.mapInArrow(_summaries, _SUMMARY))
    long_ones = found.where((F.col("doc_id").isNotNull()) & (F.col("n_words") >= WINDOW_WORDS))
    firsts = materialize(
        long_ones.groupBy("text_key", "n_words").agg(F.min(F.struct("doc_id", "prefixes")).alias("first"))
        .select("text_key", "n_words", "first.*")
    )
    suffixes = firsts.select("doc_id", F.explode("prefixes").alias("prefix"))
    shared = suffixes.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    followed = suffixes.join(shared.select("prefix"), "prefix").groupBy("doc_id").agg(F.collect_set("prefix").alias("shared"))
    candidates = materialize(texts.where("text is not null").join(followed, "doc_id"))
    windows = materialize(candidates.mapInArrow(_shared_windows, "window long, doc_id long, own long, at int"))
    repeated = _repeated_windows(windows).groupBy("doc_id", "own").agg(F.collect_set("at").alias("windows"))
    left = (
        candidates.select("doc_id", "own", "text").join(repeated, ["doc_id", "own"])
        .mapInArrow(_without_windows, "doc_id long, own long, n_removed long, left_sha256 string, left_text string")
        .drop("left_text").dropDuplicates(["doc_id", "own"])
    )
    # Later copies of a text lose all of it; the first of them loses what earlier documents hold.
    copy = F.col("doc_id") > F.col("first_id")
    return (
        found.drop("prefixes")
        .join(firsts.select("text_key", "n_words", F.col("doc_id").alias("first_id")), ["text_key", "n_words"], "left")
        .join(left, ["doc_id", "own"], "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
            F.when(copy, F.lit(_EMPTY)).otherwise(F.coalesce("left_sha256", "kept_sha256")).alias("kept_sha256"),
        )
    )


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the ``documents`` table loses to repeated passages."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))

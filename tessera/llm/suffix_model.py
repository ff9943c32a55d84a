"""Score texts with a probabilistic suffix tree over words.

A state of the tree is a context of one or more preceding words. It is kept if the
words seen after it speak clearly enough for a distribution of its own, other than
that of its longest suffix. A word is scored in the longest kept context that ends
before it. Counts are discounted, and what that frees falls to the shorter context
and at last to add-one word frequencies, so each state's distribution adds up to 1.

The tree is a Spark table that grows with the corpus: every sequence of words seen
eight times or more is in it, however large the corpus is. Each sequence has one
weight, the sum of what its last word gains by the context before it and of what the
context that it is itself leaves to others. A text's score is then the sum of the
weights of all its sequences, which is a join and a sum. The most frequent sequences,
up to a fixed number, go to every task instead, so the join has no hot keys.

Most sequences of a corpus are rare and need no row. So occurrences are first counted by
a 32-bit number of their sequence, of which two bytes are shuffled, and only sequences
whose number is frequent enough are then counted by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.words import mix, within_texts, word_runs
from tessera.runtime import materialize

# Words of the longest context.
CONTEXT_WORDS = 3
# Least count of a sequence of words after which, or within which, words are predicted.
MIN_COUNT = 8
# A context is kept if its counts are this much likelier, in nats, by its own distribution.
MIN_EVIDENCE = 4.0
DISCOUNT = 0.5
HOLD_OUT = (7, 2)
# Most sequences that go to every task, the most frequent ones.
HOT_ENTRIES = 1 << 20
# Most bits of the filter that tells tasks which sequences cannot be in a table; it only saves work.
FILTER_BITS = 1 << 28

# Sequences that a task counts at once, by name and by number, and rows that it hands over at once.
COUNT_TOKENS = 1 << 20
COUNT_NUMBERS = 1 << 22
BATCH_ROWS = 1 << 16
_BUCKET_BITS = 1 << 15
_END = np.uint64(0x5851F42D4C957F2D)


class Model(NamedTuple):
    """``entries`` has a row for each known word and weighted sequence: ``gram, is_word, n, weight``."""

    entries: DataFrame
    n_tokens: int
    n_distinct: int


class Filter(NamedTuple):
    """A set of hashes, as one bit for each; others may seem to be in it, members always do."""

    bits: np.ndarray

    def may_hold(self, grams: np.ndarray) -> np.ndarray:
        slots = grams & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


class Hot(NamedTuple):
    """Frequent sequences in the order of their hashes, with what each adds to the results of a text."""

    grams: np.ndarray
    is_word: np.ndarray
    base: np.ndarray
    score: np.ndarray


def _token_runs(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, token hashes, starts)``: the words of each text and one end token."""
    for first, end, (hashes, starts) in word_runs(column, lower=True):
        yield first, end, np.insert(hashes, starts[1:], _END), starts + np.arange(len(starts))


def _joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hashes of sequences, given those of all but their last token and of all but their first."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + suffix)


def _grams(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` tokens from each position on."""
    grams = tokens
    for _ in range(size - 1):
        grams = _joined(grams[:-1], grams[1:])
    return grams


@F.pandas_udf(LongType())
def _joined_column(context: pd.Series, suffix: pd.Series) -> pd.Series:
    parts = (c.to_numpy(np.int64).view(np.uint64) for c in (context, suffix))
    return pd.Series(_joined(*parts).view(np.int64))


def _filter(grams: DataFrame) -> Filter:
    """The filter of column ``gram``, put together bucket by bucket and then folded to what its members need."""
    slots = grams.select(F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot"))
    buckets = (
        slots.select(F.shiftright("slot", 15).alias("bucket"), (F.col("slot") % _BUCKET_BITS).alias("place"))
        .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits"))
    )
    bits = np.zeros((FILTER_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for row in buckets.collect():
        bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    bits = bits.ravel()
    members = int(np.bitwise_count(bits).sum(dtype=np.int64))
    while len(bits) > 1 and 64 * members <= 8 * len(bits):
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return Filter(bits)


def _found_grams(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``grams, context, suffix`` of all sequences of ``size`` tokens, run by run of texts.

    The parts of a sequence are all its tokens but the last and all but the first; a single token is its own suffix.
    """
    for batch in batches:
        for _, _, tokens, starts in _token_runs(batch.column("text")):
            if size == 1:
                yield tokens, np.zeros_like(tokens), tokens
                continue
            parts = _grams(tokens, size - 1)
            inside = within_texts(starts, size, max(len(parts) - 1, 0))
            context, suffix = parts[:-1][inside], parts[1:][inside]
            yield _joined(context, suffix), context, suffix


def _shelved(held: list[np.ndarray]) -> pa.RecordBatch:
    """Numbers of sequences in rows of equal upper halves, each as often as it was held, up to the least count."""
    numbers, times = np.unique(np.concatenate(held), return_counts=True)
    numbers = np.repeat(numbers, np.minimum(times, MIN_COUNT))
    shelves, first = np.unique(numbers >> np.uint32(16), return_index=True)
    bounds = np.append(first, len(numbers)).astype(np.int32) * 2
    places = numbers.astype(np.uint16)
    column = pa.Array.from_buffers(pa.binary(), len(shelves), [None, pa.py_buffer(bounds), pa.py_buffer(places)])
    return pa.RecordBatch.from_arrays([pa.array(shelves.astype(np.int32)), column], names=["shelf", "places"])


def _number_grams(size: int, seen: Filter, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of the sequences of ``size`` tokens of which both parts are ``seen``."""
    held, n = [], 0
    for grams, context, suffix in _found_grams(size, batches):
        held.append(grams[seen.may_hold(context) & seen.may_hold(suffix)].astype(np.uint32))
        n += len(held[-1])
        if n >= COUNT_NUMBERS:
            yield _shelved(held)
            held, n = [], 0
    if n:
        yield _shelved(held)


def _frequent_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers that occur :data:`MIN_COUNT` times or more, given rows in the order of their shelves."""

    def frequent(numbers: np.ndarray) -> pa.RecordBatch:
        found, times = np.unique(numbers, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found[times >= MIN_COUNT].astype(np.int64))], names=["gram"])

    held = np.empty(0, np.uint32)
    for batch in batches:
        if not batch.num_rows:
            continue
        shelves, places = batch.column("shelf").to_numpy().astype(np.uint32), batch.column("places")
        bounds = np.frombuffer(places.buffers()[1], np.int32)[places.offset : places.offset + len(places) + 1] // 2
        numbers = np.frombuffer(places.buffers()[2], np.uint16)[bounds[0] : bounds[-1]]
        held = np.concatenate((held, np.repeat(shelves << np.uint32(16), np.diff(bounds)) | numbers))
        # The last shelf may go on in the next batch.
        ended = held >> np.uint32(16) != shelves[-1]
        yield frequent(held[ended])
        held = held[~ended]
    yield frequent(held)


def _frequent(texts: DataFrame, size: int, seen: Filter) -> Filter:
    """A filter of the sequences of ``size`` tokens that may occur often enough; it misses none that do."""
    shared = texts.sparkSession.sparkContext.broadcast(seen)
    found = _filter(
        texts.mapInArrow(lambda batches: _number_grams(size, shared.value, batches), "shelf int, places binary")
        .repartition("shelf").sortWithinPartitions("shelf").mapInArrow(_frequent_numbers, "gram long")
    )
    shared.unpersist()
    return found


def _counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    grams, context, suffix = np.concatenate(held, axis=1)
    held.clear()
    _, at, counts = np.unique(grams, return_index=True, return_counts=True)
    columns = [context[at].view(np.int64), suffix[at].view(np.int64), counts]
    found = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["context", "suffix", "n"])
    del grams, context, suffix
    for first in range(0, len(found), BATCH_ROWS):
        yield found.slice(first, BATCH_ROWS)


def _count_grams(size: int, frequent: Filter | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count sequences of ``size`` tokens by their parts, less those that are not ``frequent``."""
    held, n = [], 0
    for found in _found_grams(size, batches):
        found = np.stack(found)
        held.append(found if frequent is None else found[:, frequent.may_hold(found[0])])
        n += held[-1].shape[1]
        if n >= COUNT_TOKENS:
            yield from _counted(held)
            n = 0
    if n:
        yield from _counted(held)


def _gram_counts(texts: DataFrame, size: int, frequent: Filter | None) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    return (
        texts.mapInArrow(lambda batches: _count_grams(size, shared.value, batches), "context long, suffix long, n long")
        .groupBy("context", "suffix").agg(F.sum("n").alias("n"))
    )


def _states(grams: DataFrame) -> DataFrame:
    """``context, free``: the contexts to keep, with the chance that each leaves to its suffix.

    ``grams`` has context, n, total and below: how often the context occurs, and the
    chance of the last word by the suffix. Words not listed are compared as one.
    """
    direct = (F.col("n") - DISCOUNT) / F.col("total")
    rest = F.greatest(1 - F.col("covered"), F.lit(1e-12))
    return (
        grams.groupBy("context")
        .agg(
            F.max("total").alias("total"), F.greatest(1 - F.sum(direct), F.lit(1e-12)).alias("free"),
            F.sum("below").alias("covered"), F.sum(direct * F.log(direct / F.col("below"))).alias("gain"),
        )
        .where(F.col("total") * (F.col("gain") + F.col("free") * F.log(F.col("free") / rest)) >= MIN_EVIDENCE)
        .select("context", "free")
    )


def learn(docs: DataFrame, context_words: int = CONTEXT_WORDS) -> Model:
    """The suffix tree of the texts of ``docs`` (text), with contexts of up to ``context_words`` words."""
    texts = docs.select(F.col("text").cast("string"))
    words = materialize(_gram_counts(texts, 1, None).select(F.col("suffix").alias("gram"), "n"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n_tokens, n_distinct = total["n"], total["v"]

    entries = words.select("gram", F.lit(True).alias("is_word"), "n", F.lit(0.0).alias("weight"))
    shorter = words.where(F.col("n") >= MIN_COUNT).withColumn("chance", (F.col("n") + 1) / F.lit(float(n_tokens + n_distinct + 1)))
    for size in range(2, context_words + 2):
        counts = _gram_counts(texts, size, _frequent(texts, size, _filter(shorter))).where(F.col("n") >= MIN_COUNT)
        grams = materialize(
            counts.join(shorter.select(F.col("gram").alias("context"), F.col("n").alias("total")), "context")
            .join(shorter.select(F.col("gram").alias("suffix"), F.col("chance").alias("below")), "suffix")
            .withColumn("gram", _joined_column("context", "suffix")).drop("suffix")
        )
        states = materialize(_states(grams))
        own = (F.col("n") - DISCOUNT) / F.col("total") + F.col("free") * F.col("below")
        shorter = materialize(
            grams.join(states, "context", "left").select(
                "gram", "n", F.coalesce(own, "below").alias("chance"),
                F.coalesce(F.log10(own / F.col("below") / F.col("free")), F.lit(0.0)).alias("weight"),
            )
        )
        entries = entries.unionByName(shorter.select("gram", F.lit(False).alias("is_word"), "n", "weight")).unionByName(
            states.select(F.col("context").alias("gram"), F.lit(False).alias("is_word"), F.lit(0).cast("long").alias("n"), F.log10("free").alias("weight"))
        )
    entries = (
        entries.groupBy("gram").agg(F.max("is_word").alias("is_word"), F.max("n").alias("n"), F.sum("weight").alias("weight"))
        .where("is_word or weight != 0")
    )
    return Model(materialize(entries), n_tokens, n_distinct)


_PARTS = (
    "text long, gram long, times int, "
    "known struct<doc_id: long, held_out: boolean, n_tokens: long, n_known: long, base: double, score: double>"
)


def _score_texts(
    hot: Hot, seen: Filter, context_words: int, no_count: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A row for each text with all that the hot sequences add, and one for each other sequence of a text to look up."""
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        for first, end, tokens, starts in _token_runs(batch.column("text")):
            n = end - first
            sums = np.zeros((3, n))
            sums[1:] = np.diff(starts) * no_count
            texts, left = [], []
            longer = tokens
            for size in range(1, context_words + 2):
                grams = longer if size == 1 else _joined(longer[:-1], longer[1:])
                longer = grams
                inside = np.flatnonzero(within_texts(starts, size, len(grams)))
                # In the order of their hashes, sequences are found faster.
                inside = inside[np.argsort(grams[inside])]
                grams, text = grams[inside], np.searchsorted(starts, inside, "right") - 1
                found = np.zeros(len(grams), bool)
                if len(hot.grams):
                    at = np.minimum(np.searchsorted(hot.grams, grams), len(hot.grams) - 1)
                    found = hot.grams[at] == grams
                    for own, added in zip(sums, (hot.is_word, hot.base, hot.score), strict=True):
                        own += np.bincount(text[found], added[at[found]], n)
                wanted = ~found & seen.may_hold(grams)
                texts.append(text[wanted])
                left.append(grams[wanted])
            text, grams = np.concatenate(texts), np.concatenate(left)
            order = np.lexsort((grams, text))
            text, grams = text[order], grams[order]
            new = np.flatnonzero(np.concatenate(([True], (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])))[: len(grams)])
            times = np.diff(np.append(new, len(grams)))
            rows, m = row + np.arange(n), len(new)
            sums = [pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]
            known = pa.StructArray.from_arrays(
                [batch.column("doc_id")[first:end], batch.column("held_out")[first:end], pa.array(np.diff(starts)), *sums],
                names=["doc_id", "held_out", "n_tokens", "n_known", "base", "score"],
            )
            # Rows of texts are spread by sequences that no text has.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((rows, rows[text[new]]))),
                    pa.array(np.concatenate((-rows - 1, grams[new].view(np.int64)))),
                    pa.array(np.concatenate((np.zeros(n, np.int32), times.astype(np.int32)))),
                    pa.concat_arrays([known, pa.nulls(m, known.type)]),
                ],
                names=["text", "gram", "times", "known"],
            )
            row += n


def _held_out() -> Column:
    """Whether a document is kept out of learning, by the checksum of its id; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % HOLD_OUT[0] == HOLD_OUT[1]


def _level(n: str) -> Column:
    """Counts in steps of about a tenth."""
    return F.floor(8 * F.log2(n))


def _least_hot_level(entries: DataFrame) -> int:
    """The lowest level of counts from which on there are no more than :data:`HOT_ENTRIES` entries, of two or more."""
    least, n = 1 << 10, 0
    for level, size in sorted(entries.where("n > 1").groupBy(_level("n")).count().collect(), reverse=True):
        n += size
        if n > HOT_ENTRIES:
            break
        least = level
    return least


def score_texts(docs: DataFrame, model: Model, context_words: int = CONTEXT_WORDS) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text) under what :func:`learn` returned for the same ``context_words``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    A-Z are lower-cased, and each text has an end token after its words; null and empty
    texts have only that. Texts of any length are scored whole. ``base_score`` is the
    log10 probability by add-one word frequencies, ``score`` that by the suffix tree.
    Equal rows get equal scores.
    """
    spark = docs.sparkSession
    # What a sequence adds beyond the score of a word never seen.
    entries = model.entries.withColumn("base", F.when(F.col("is_word"), F.log10(F.col("n") + 1.0)).otherwise(0.0)).select(
        "gram", "is_word", "n", "base", (F.col("base") + F.col("weight")).alias("gain")
    )
    is_hot = _level("n") >= _least_hot_level(entries)
    listed = entries.where(is_hot).drop("n").toArrow()
    grams = listed["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    hot = Hot(grams[order], *(listed[c].to_numpy()[order] for c in ("is_word", "base", "gain")))
    rare = entries.where(~is_hot).drop("n")
    shared = spark.sparkContext.broadcast((hot, _filter(rare)))
    no_count = -float(np.log10(model.n_tokens + model.n_distinct + 1))
    parts = docs.select(
        F.col("doc_id").cast("long"), _held_out().alias("held_out"), F.col("text").cast("string")
    ).mapInArrow(lambda batches: _score_texts(*shared.value, context_words, no_count, batches), _PARTS)

    def total(known: str, added: str) -> Column:
        return F.sum(F.coalesce(F.col(known), F.lit(0)) + F.col("times") * F.coalesce(F.col(added), F.lit(0)))

    return (
        parts.join(rare.withColumn("is_word", F.col("is_word").cast("long")), "gram", "left")
        .groupBy("text")
        .agg(
            F.max("known.doc_id").alias("doc_id"),
            F.max("known.held_out").alias("held_out"),
            F.sum("known.n_tokens").alias("n_tokens"),
            total("known.n_known", "is_word").alias("n_known"),
            F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            total("known.base", "base").alias("base_score"),
            total("known.score", "gain").alias("score"),
        )
        .drop("text")
    )


def run_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the ``documents`` table, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, learn(docs.where(~_held_out())))

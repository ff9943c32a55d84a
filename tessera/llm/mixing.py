"""Mix the sources of a corpus to target weights by Poisson replication.

A source's target weight and its number of documents give the mean number of
times each of its documents should appear. A document's own count is the inverse
of that Poisson distribution at a uniform number hashed from the document, so it
is the same in every run and after every lost task. Documents are repeated by
their counts and put in a random global order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.runtime import materialize

# Weight of a source in proportion to this power of its number of documents: less
# than 1 brings small sources up and large ones down.
SOURCE_POWER = 0.7
SEED = 17


def _uniform(*cols: Column) -> Column:
    """A number strictly between 0 and 1, from the hash of ``cols``."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _poisson_steps(mean: Column) -> Column:
    """The cumulative probabilities of 0, 1, 2, … up to where a double reaches 1."""
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    logs = F.aggregate(
        F.sequence(F.lit(1), last),
        F.array(-mean),
        lambda done, k: F.concat(done, F.array(F.element_at(done, -1) + F.log(mean) - F.log(k.cast("double")))),
    )
    return F.aggregate(
        logs,
        F.array(F.lit(0.0)),
        lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + F.exp(x))),
        lambda done: F.slice(done, 2, F.size(done) - 1),
    )


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None, size: float | None) -> DataFrame:
    """``source, n_docs, rate`` for every source of ``docs``."""
    counts = docs.groupBy(F.col("source").cast("string").alias("source")).agg(F.count("*").alias("n_docs"))
    if weights is None:
        weighed = counts.withColumn("weight", F.pow("n_docs", F.lit(SOURCE_POWER)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()] or [(None, 0.0)], "listed string, weight double"
        )
        weighed = counts.join(given, F.col("source").eqNullSafe(F.col("listed")), "left").drop("listed").fillna(0.0, "weight")
    weighed = materialize(weighed)
    totals = weighed.agg(F.sum("weight").alias("all_weight"), F.sum("n_docs").alias("all_docs"))
    target = F.col("all_docs") if size is None else F.lit(float(size))
    rate = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * target / F.col("n_docs"))
    return weighed.join(F.broadcast(totals)).select("source", "n_docs", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` (doc_id, text, source, …) repeated to target weights, in random order, with all its columns.

    ``weights`` maps sources to their shares of the result; a source that is not
    listed gets none. Without it, a source weighs its number of documents to the
    power 0.7. ``size`` is the expected number of documents of the result, by
    default as many as ``docs`` has. Null is a source like any other. Equal rows
    (doc_id and text) appear equally often. A null or empty text counts as a document.
    """
    rates = repetition_rates(docs, weights, size)
    # A small written table: Spark broadcasts it by its size, or joins by shuffle beyond that.
    steps = materialize(rates.where("rate > 0").select(F.col("source").alias("of"), _poisson_steps(F.col("rate")).alias("steps")))
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("own"),
    )
    counted = rows.join(steps, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "own", F.size(F.filter("steps", lambda p: p < _uniform(F.col("own")))).alias("times")
    )
    copies = counted.where("times > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), "times")).alias("copy"), "own"
    )
    placed = copies.select("doc", F.xxhash64(F.lit(seed + 1), "own", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table mixed to the default weights."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def mix_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` mixed to the default weights."""
    return mix_sources(docs)

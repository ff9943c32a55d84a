"""Structured Streaming versions of the check-in, headline and similarity jobs.

Each job reads raw line files (``line_no, raw_line`` Parquet files) arriving in
a landing folder, processes every micro-batch with ``foreachBatch`` and keeps
its state as tables in a state folder. State is merged per batch id exactly
once (see ``tessera.streaming.store``); together with the stream checkpoint,
which records which files each batch read, a stopped job resumes where it
left off without counting a line twice, and its final state equals the batch
job over all lines, whatever the batching.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import share_of_group_total
from tessera.operators.setsim import (
    candidate_pairs,
    encode,
    encoded_postings,
    token_frequency,
    token_order,
    verify_pairs,
)
from tessera.plans.headlines import headline_terms, term_frequency, tfidf_from_counts, top_terms
from tessera.plans.similarity import TAU, rid_pairs
from tessera.sources.checkins import parse_checkins
from tessera.sources.headlines import parse_headlines
from tessera.sources.tokensets import distinct_records, parse_token_lines
from tessera.streaming.store import AppendLog, BatchStore, MergedLog

LINE_SCHEMA = "line_no long, raw_line string"
PAIR_SCHEMA = "rid1 long, rid2 long, sim double"


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw line files arriving in ``landing`` as a stream of ``line_no, raw_line`` rows."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_stream(
    lines: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    until_done: bool = True,
):
    """Run ``on_batch`` for every micro-batch; with ``until_done`` process what is there and stop."""
    writer = lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


# ---------------------------------------------------------------- check-ins


def checkin_counts_store(spark: SparkSession, folder: str) -> MergedLog:
    """The count table ``user_id, loc_id, n, last_line_no`` of a check-in stream."""
    return MergedLog(
        spark,
        folder,
        "user_id string, loc_id string, n long, last_line_no long",
        lambda rows: rows.groupBy("user_id", "loc_id").agg(F.sum("n").alias("n"), F.max("last_line_no").alias("last_line_no")),
    )


def merge_checkin_counts(store: MergedLog, lines: DataFrame, batch_id: int) -> bool:
    """Add one batch of check-in lines to the counts of ``store``; a batch added before changes nothing."""
    delta = parse_checkins(lines).groupBy("user_id", "loc_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("line_no").alias("last_line_no")
    )
    return store.append(batch_id, delta)


def checkin_counts_stream(spark: SparkSession, landing: str, state: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge arriving check-in lines into the count table under ``state``; return the table."""
    counts = checkin_counts_store(spark, f"{state}/pair_counts")
    run_stream(
        line_stream(spark, landing, files_per_batch),
        lambda df, batch_id: merge_checkin_counts(counts, df, batch_id),
        checkpoint,
    )
    return counts.current()


def checkin_probability_stream(
    spark: SparkSession, landing: str, state: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep pair counts current under ``state`` and return the ``loc_id, user_id, prob`` table that they give.

    One more check-in changes all probabilities of its user, so these are not stored but
    worked out from the counts when the table is read. A batch writes its own counts only.
    """
    counts = checkin_counts_stream(spark, landing, state, checkpoint, files_per_batch)
    return share_of_group_total(counts, ["user_id"], "n", "prob").select("loc_id", "user_id", "prob")


# ---------------------------------------------------------------- headlines


def top_terms_stream(
    spark: SparkSession,
    landing: str,
    stopwords: DataFrame,
    state: str,
    checkpoint: str,
    k: int = 20,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep per-year term counts and the years seen as state; publish top terms each batch.

    A batch adds its own counts to the state. Only the published table, ``k`` rows a year, is
    written whole.

    ``stopwords`` is the fixed ``word`` table. Weights of earlier years change
    as N and df change; the published table after the last batch equals the
    batch job over all lines.
    """
    tf_state = MergedLog(
        spark,
        f"{state}/term_counts",
        "year string, term string, tf long",
        lambda rows: rows.groupBy("year", "term").agg(F.sum("tf").alias("tf")),
    )
    year_state = MergedLog(spark, f"{state}/years", "year string", lambda rows: rows.distinct())
    published = BatchStore(spark, f"{state}/top_terms")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        heads = parse_headlines(df)
        tf_state.append(batch_id, term_frequency(headline_terms(heads, stopwords)).select("year", "term", "tf"))
        year_state.append(batch_id, heads.select("year").distinct())
        published.merge(
            batch_id, lambda _: top_terms(tfidf_from_counts(tf_state.current(), year_state.current()), k)
        )

    run_stream(line_stream(spark, landing, files_per_batch), on_batch, checkpoint)
    return published.current()


# ---------------------------------------------------------------- token sets


def build_join_index(spark: SparkSession, r_lines: DataFrame, state: str, tau: float = TAU) -> None:
    """Store the collection ``r`` once: its token order, encoded records and prefix postings."""
    folder = f"{state}/index"
    done = BatchStore(spark, folder)
    if done.is_merged(0):
        return
    r = distinct_records(parse_token_lines(r_lines)).select(F.col("line_no").alias("rec"), "rid", "tokens")
    token_order(token_frequency(r)).write.mode("overwrite").parquet(f"{folder}/order")
    order = spark.read.parquet(f"{folder}/order")
    encode(r, order, ["rid"]).write.mode("overwrite").parquet(f"{folder}/records")
    encoded_postings(spark.read.parquet(f"{folder}/records"), tau).write.mode("overwrite").parquet(
        f"{folder}/postings"
    )
    done.merge(0, lambda _: spark.createDataFrame([(tau,)], "tau double"))


def join_batch(spark: SparkSession, state: str, s_lines: DataFrame, tau: float = TAU) -> DataFrame:
    """Pairs of the stored ``r`` records with one batch of ``s`` lines.

    Batch tokens unknown to ``r`` get no number and count as the rarest, which
    extends ``r``'s token order to them; the stored r-side prefixes stay valid
    and are never recomputed.
    """
    folder = f"{state}/index"
    r = spark.read.parquet(f"{folder}/records")
    r_post = spark.read.parquet(f"{folder}/postings")
    order = spark.read.parquet(f"{folder}/order")
    s = distinct_records(parse_token_lines(s_lines)).select(F.col("line_no").alias("rec"), "rid", "tokens")
    s_enc = encode(s, order, ["rid"])
    pairs = verify_pairs(candidate_pairs(r_post, encoded_postings(s_enc, tau), tau), r, s_enc, tau)
    return rid_pairs(pairs)


def set_similarity_stream(
    spark: SparkSession,
    r_lines: DataFrame,
    landing: str,
    state: str,
    checkpoint: str,
    tau: float = TAU,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join arriving ``s`` lines against the stored ``r``; append pairs per batch.

    Returns every appended pair reduced to its highest similarity.
    """
    build_join_index(spark, r_lines, state, tau)
    results = AppendLog(spark, f"{state}/pairs")
    run_stream(
        line_stream(spark, landing, files_per_batch),
        lambda df, batch_id: results.append(batch_id, join_batch(spark, state, df, tau)),
        checkpoint,
    )
    return results.read(PAIR_SCHEMA).groupBy("rid1", "rid2").agg(F.max("sim").alias("sim"))

"""Token-set similarity jobs over the collections ``tokenset_r`` and ``tokenset_s``.

A record is one distinct (side, rid, token set); its key is the first line
giving it. Similarities are Jaccard of the sets rounded half-up to 6 places,
and a pair qualifies when the rounded value is at least the threshold. When a
rid carries several sets, a pair of rids takes the highest similarity.

The exact joins use prefix filtering (see ``tessera.operators.setsim``); the
intermediate jobs (token order, prefixes, postings, candidates) expose each of
its stages as a result of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import plain_decimal_6
from tessera.operators.components import connected_components
from tessera.operators.minhash import all_sets_of_pairs, minhash_join
from tessera.operators.ranking import number_rows, top_k_per_group
from tessera.operators.setsim import (
    candidate_pairs,
    encode,
    encoded_postings,
    first_shared_postings,
    order_tokens,
    prefix_postings,
    similarity_join,
    token_frequency,
    token_order,
)
from tessera.runtime import materialize
from tessera.sources.lines import read_table
from tessera.sources.tokensets import distinct_records, parse_token_lines, parse_token_sets

TAU = 0.6
CLUSTER_TAU = 0.8
SWEEP_TAUS = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def token_lines(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    return read_table(spark, tables_dir, f"tokenset_{side}").select("line_no", "raw_line")


def side_records(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    """Distinct records of one collection: ``rec`` (first line), ``rid``, ``tokens``."""
    recs = distinct_records(parse_token_lines(token_lines(spark, tables_dir, side)))
    return recs.select(F.col("line_no").alias("rec"), "rid", "tokens")


# ---------------------------------------------------------------- operators


def rid_pairs(pairs: DataFrame) -> DataFrame:
    """Reduce record pairs to rid pairs with their highest similarity."""
    return pairs.groupBy(F.col("rid_l").alias("rid1"), F.col("rid_r").alias("rid2")).agg(
        F.max("sim").alias("sim")
    )


def cross_join_pairs(r: DataFrame, s: DataFrame, tau: float = TAU) -> DataFrame:
    """``rid1, rid2, sim``: exact r-versus-s similarity join."""
    return rid_pairs(similarity_join(r, s, tau))


def self_join_pairs(r: DataFrame, tau: float = TAU) -> DataFrame:
    """``rid1, rid2, sim`` with rid1 < rid2: exact join of a collection with itself."""
    pairs = similarity_join(r, None, tau).where(F.col("rid_l") != F.col("rid_r"))
    return pairs.groupBy(
        F.least("rid_l", "rid_r").alias("rid1"), F.greatest("rid_l", "rid_r").alias("rid2")
    ).agg(F.max("sim").alias("sim"))


def similarity_report(pairs: DataFrame) -> DataFrame:
    """``seq, line``: ``(rid1,rid2)<TAB>sim`` ordered by rid1, rid2."""
    numbered = number_rows(pairs, [F.col("rid1").asc(), F.col("rid2").asc()], name="seq")
    line = F.concat(
        F.lit("("), F.col("rid1").cast("string"), F.lit(","), F.col("rid2").cast("string"),
        F.lit(")\t"), plain_decimal_6("sim"),
    )
    return numbered.select("seq", line.alias("line"))


def threshold_sweep(r: DataFrame, s: DataFrame, taus=SWEEP_TAUS) -> DataFrame:
    """``tau, n_pairs``: qualifying rid pairs at each threshold, from one join at the lowest."""
    pairs = cross_join_pairs(r, s, min(taus))
    spark = r.sparkSession
    grid = F.broadcast(spark.createDataFrame([(float(t),) for t in taus], "tau double"))
    counts = (
        pairs.crossJoin(grid).where(F.col("sim") >= F.col("tau")).groupBy("tau").agg(F.count(F.lit(1)).alias("n"))
    )
    return grid.join(counts, "tau", "left").select(
        "tau", F.coalesce("n", F.lit(0)).cast("long").alias("n_pairs")
    )


def best_matches(pairs: DataFrame) -> DataFrame:
    """``rid1, rid2, sim``: each rid1's most similar rid2, ties to the smallest rid2."""
    top = top_k_per_group(pairs, ["rid1"], [F.col("sim").desc(), F.col("rid2").asc()], 1)
    return top.select("rid1", "rid2", "sim")


def clusters(records: DataFrame, tau: float = CLUSTER_TAU) -> DataFrame:
    """Connected components of records linked by similarity >= tau, within or across sides.

    ``records`` holds ``side, line_no, rid, tokens``. Returns ``side, rid,
    cluster_side, cluster_rid`` for every node (side, rid) in a component of
    two or more nodes; the representative is the smallest node.
    """
    recs = records.select(F.struct("side", "line_no").alias("rec"), "side", "rid", "tokens")
    links = similarity_join(recs, None, tau)
    edges = links.select(
        F.struct(F.col("side_l").alias("side"), F.col("rid_l").alias("rid")).alias("u"),
        F.struct(F.col("side_r").alias("side"), F.col("rid_r").alias("rid")).alias("v"),
    )
    comp = connected_components(edges)
    return comp.select(
        F.col("node.side").alias("side"),
        F.col("node.rid").alias("rid"),
        F.col("component.side").alias("cluster_side"),
        F.col("component.rid").alias("cluster_rid"),
    )


def global_token_order(freq: DataFrame) -> DataFrame:
    """``token, n, position``: 1-based rank by count, then token."""
    return number_rows(freq, [F.col("n").asc(), F.col("token").asc()])


def both_sides(r: DataFrame, s: DataFrame) -> DataFrame:
    """Both collections with a composite key ``rec = (side, line_no)``."""
    def tag(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.struct(F.lit(side).alias("side"), F.col("rec").alias("line_no")).alias("rec"),
            F.lit(side).alias("side"),
            F.col("rec").alias("line_no"),
            "rid",
            "tokens",
        )

    return tag(r, "r").unionByName(tag(s, "s"))


def prefixes(r: DataFrame, s: DataFrame, tau: float = TAU) -> DataFrame:
    """``side, line_no, pos, rid, token``: prefix rows of both collections."""
    freq = token_frequency(r, s)
    return prefix_postings(both_sides(r, s), freq, tau, ["side", "line_no", "rid"]).select(
        "side", "line_no", "pos", "rid", "token"
    )


def inverted_index(prefix_rows: DataFrame) -> DataFrame:
    """``token, postings``: the (side, rid) of every prefix row of each token, sorted."""
    return prefix_rows.groupBy("token").agg(
        F.array_sort(F.collect_list(F.struct("side", "rid"))).alias("postings")
    )


def shared_tokens(prefix_rows: DataFrame) -> DataFrame:
    """``token, n_records, n_r, n_s`` for prefix tokens posted by at least two records."""
    return (
        prefix_rows.groupBy("token")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(F.col("side") == "r", 1)).alias("n_r"),
            F.count(F.when(F.col("side") == "s", 1)).alias("n_s"),
        )
        .where(F.col("n_records") >= 2)
    )


def prefix_candidates(r: DataFrame, s: DataFrame, tau: float = TAU) -> DataFrame:
    """``rid1, rid2``: distinct r-s rid pairs sharing a prefix token (no length filter)."""
    order = materialize(token_order(token_frequency(r, s)))

    def postings(side: DataFrame) -> DataFrame:
        prefix = encoded_postings(encode(side, order, ["rid"]), tau, ["rid"])
        return materialize(first_shared_postings(prefix.select(F.col("rid").alias("rec"), "tid")))

    lp, rp = postings(r), postings(s)
    one, several = F.col("parts") == 1, F.col("parts") > 1
    pairs = candidate_pairs(lp.where(one), rp.where(one), None)
    # Only a rid with very many tokens can meet another more than once.
    again = candidate_pairs(lp.where(several), rp, None).unionByName(candidate_pairs(lp.where(one), rp.where(several), None))
    return pairs.unionByName(again.distinct()).select(F.col("rec_l").alias("rid1"), F.col("rec_r").alias("rid2"))


# ---------------------------------------------------------------- jobs over tables


def _r_and_s(spark: SparkSession, tables_dir: str):
    return side_records(spark, tables_dir, "r"), side_records(spark, tables_dir, "s")


def run_scan_token_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_token_sets(token_lines(spark, tables_dir, "r"), token_lines(spark, tables_dir, "s"))


def run_token_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_frequency(*_r_and_s(spark, tables_dir))


def run_token_global_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_token_order(run_token_frequency(spark, tables_dir))


def run_frequency_ordered_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, s = _r_and_s(spark, tables_dir)
    ordered = order_tokens(both_sides(r, s), token_frequency(r, s), ["side", "line_no", "rid"])
    return ordered.select("side", "line_no", "rid", "tokens")


def run_prefix_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prefixes(*_r_and_s(spark, tables_dir))


def run_prefix_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverted_index(run_prefix_tokens(spark, tables_dir))


def run_shared_prefix_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_tokens(run_prefix_tokens(spark, tables_dir))


def run_prefix_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prefix_candidates(*_r_and_s(spark, tables_dir))


def run_set_similarity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_join_pairs(*_r_and_s(spark, tables_dir))


def run_similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity_report(run_set_similarity_join(spark, tables_dir))


def run_set_similarity_self_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return self_join_pairs(side_records(spark, tables_dir, "r"))


def run_similarity_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threshold_sweep(*_r_and_s(spark, tables_dir))


def run_best_match_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_matches(run_set_similarity_join(spark, tables_dir))


def run_near_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters(run_scan_token_sets(spark, tables_dir))


def run_minhash_similarity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, s = _r_and_s(spark, tables_dir)
    return rid_pairs(all_sets_of_pairs(minhash_join(r, s, TAU), r, s, TAU))


# ---------------------------------------------------------------- DuckDB statements of the same results

TOKEN_SETS_SQL = r"""
WITH l AS (
  SELECT 'r' AS side, line_no, trim(regexp_replace(raw_line, '\r$', ''), ' ') AS t FROM tokenset_r WHERE raw_line IS NOT NULL
  UNION ALL
  SELECT 's' AS side, line_no, trim(regexp_replace(raw_line, '\r$', ''), ' ') AS t FROM tokenset_s WHERE raw_line IS NOT NULL
), f AS (
  SELECT side, line_no, regexp_split_to_array(t, ' +') AS a FROM l WHERE t <> ''
), v AS (
  SELECT side, line_no, TRY_CAST(a[1] AS BIGINT) AS rid, list_sort(list_distinct(a[2:])) AS tokens
  FROM f WHERE regexp_matches(a[1], '^[+-]?[0-9]+$')
)
SELECT side, min(line_no) AS line_no, rid, tokens FROM v WHERE rid IS NOT NULL GROUP BY side, rid, tokens
"""

SCAN_TOKEN_SETS_SQL = TOKEN_SETS_SQL

TOKEN_FREQUENCY_SQL = f"""
SELECT token, count(*)::BIGINT AS n FROM (SELECT unnest(tokens) AS token FROM ({TOKEN_SETS_SQL})) GROUP BY token
"""

TOKEN_GLOBAL_ORDER_SQL = f"""
SELECT token, n, row_number() OVER (ORDER BY n, token)::BIGINT AS position FROM ({TOKEN_FREQUENCY_SQL})
"""

FREQUENCY_ORDERED_SETS_SQL = f"""
WITH rec AS ({TOKEN_SETS_SQL}), freq AS ({TOKEN_FREQUENCY_SQL}),
e AS (SELECT side, line_no, rid, unnest(tokens) AS token FROM rec)
SELECT rec.side, rec.line_no, rec.rid,
       coalesce((SELECT list(e.token ORDER BY f.n, e.token) FROM e JOIN freq f USING (token)
                 WHERE e.side = rec.side AND e.line_no = rec.line_no), []) AS tokens
FROM rec
"""

PREFIX_TOKENS_SQL = f"""
WITH rec AS ({TOKEN_SETS_SQL}), freq AS ({TOKEN_FREQUENCY_SQL}),
e AS (SELECT side, line_no, rid, len(tokens) AS size, unnest(tokens) AS token FROM rec),
o AS (
  SELECT e.*, row_number() OVER (PARTITION BY side, line_no ORDER BY f.n, e.token) AS pos
  FROM e JOIN freq f USING (token)
)
SELECT side, line_no, pos::BIGINT AS pos, rid, token FROM o
WHERE pos <= size - ceil(size * 0.599999) + 1
"""

PREFIX_INVERTED_INDEX_SQL = f"""
SELECT token, list({{'side': side, 'rid': rid}} ORDER BY side, rid) AS postings
FROM ({PREFIX_TOKENS_SQL}) GROUP BY token
"""

SHARED_PREFIX_TOKENS_SQL = f"""
SELECT token, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE side = 'r')::BIGINT AS n_r, count(*) FILTER (WHERE side = 's')::BIGINT AS n_s
FROM ({PREFIX_TOKENS_SQL}) GROUP BY token HAVING count(*) >= 2
"""

PREFIX_CANDIDATE_PAIRS_SQL = f"""
WITH p AS ({PREFIX_TOKENS_SQL})
SELECT DISTINCT a.rid AS rid1, b.rid AS rid2 FROM p a JOIN p b ON a.token = b.token
WHERE a.side = 'r' AND b.side = 's'
"""


def _exact_pairs_sql(tau: str, where: str, key: str) -> str:
    """Brute-force overlap counting over every shared token (no prefix filter)."""
    return f"""
WITH rec AS ({TOKEN_SETS_SQL}),
e AS (SELECT side, line_no, rid, len(tokens) AS size, unnest(tokens) AS token FROM rec),
o AS (
  SELECT a.rid AS ra, b.rid AS rb, a.size AS na, b.size AS nb, count(*) AS shared
  FROM e a JOIN e b ON a.token = b.token AND {where}
  GROUP BY a.side, a.line_no, b.side, b.line_no, a.rid, b.rid, a.size, b.size
)
SELECT {key}, max(round(shared / (na + nb - shared), 6)) AS sim FROM o
GROUP BY ALL HAVING max(round(shared / (na + nb - shared), 6)) >= {tau}
"""


SET_SIMILARITY_JOIN_SQL = _exact_pairs_sql(
    "0.6", "a.side = 'r' AND b.side = 's'", "ra AS rid1, rb AS rid2"
)

SET_SIMILARITY_SELF_JOIN_SQL = _exact_pairs_sql(
    "0.6", "a.side = 'r' AND b.side = 'r' AND a.rid <> b.rid",
    "least(ra, rb) AS rid1, greatest(ra, rb) AS rid2",
)

SIMILARITY_THRESHOLD_SWEEP_SQL = f"""
WITH p AS ({_exact_pairs_sql("0.5", "a.side = 'r' AND b.side = 's'", "ra AS rid1, rb AS rid2")}),
t AS (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9, 1.0])::DOUBLE AS tau)
SELECT tau, (SELECT count(*) FROM p WHERE p.sim >= t.tau)::BIGINT AS n_pairs FROM t
"""

BEST_MATCH_PER_RECORD_SQL = f"""
SELECT rid1, rid2, sim FROM (
  SELECT *, row_number() OVER (PARTITION BY rid1 ORDER BY sim DESC, rid2) AS k FROM ({SET_SIMILARITY_JOIN_SQL})
) WHERE k = 1
"""

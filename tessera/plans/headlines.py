"""Headline jobs: terms per year and their TF-IDF weights.

``tf`` of a (year, term) is the number of that year's headlines containing the
term, ``df`` the number of years containing it, ``N`` the number of years, and
``weight = round(tf * log10(N / df), 6)``. Terms are a headline's distinct
pieces between runs of spaces and tabs, case and punctuation kept, minus the
stop words (exact, case-sensitive match).

All counts are partial aggregates, so a year holding a large share of the
headlines is pre-counted in every task before the shuffle. The stop-word list
is broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.sets import tfidf_weight
from tessera.functions.text import plain_decimal_6, split_runs
from tessera.operators.ranking import top_k_per_group
from tessera.operators.setsim import similarity_join
from tessera.sources.headlines import parse_headlines, parse_stopwords
from tessera.sources.lines import read_table

TOP_K = 20


def headline_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "headline_lines").select("line_no", "raw_line")


def stopword_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stopword_lines").select("line_no", "raw_line")


# ---------------------------------------------------------------- operators


def headline_terms(headlines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``line_no, year, term``: each headline's distinct non-stop terms."""
    terms = headlines.select(
        "line_no", "year", F.explode(F.array_distinct(split_runs("text", " \t"))).alias("term")
    )
    stop = stopwords.select(F.col("word").alias("term"))
    return terms.join(stop, "term", "left_anti").select("line_no", "year", "term")


def term_frequency(terms: DataFrame) -> DataFrame:
    """``year, term, tf``."""
    return terms.groupBy("year", "term").agg(F.count(F.lit(1)).alias("tf"))


def years_per_term(tf: DataFrame) -> DataFrame:
    """``term, df``: the number of years whose headlines contain the term."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def year_count(headlines: DataFrame) -> DataFrame:
    """One row ``n_years``: distinct years among valid headlines."""
    return headlines.agg(F.count_distinct("year").alias("n_years"))


def term_total_by_year(headlines: DataFrame, terms: DataFrame) -> DataFrame:
    """``year, total``: surviving term occurrences per year (0 for a year of stop words)."""
    years = headlines.select("year").distinct()
    totals = terms.groupBy("year").agg(F.count(F.lit(1)).alias("total"))
    return years.join(totals, "year", "left").select(
        "year", F.coalesce("total", F.lit(0)).cast("long").alias("total")
    )


def tfidf(headlines: DataFrame, terms: DataFrame) -> DataFrame:
    """``year, term, tf, df, weight`` for every term of every year it occurs in."""
    return tfidf_from_counts(term_frequency(terms), headlines.select("year"))


def tfidf_from_counts(tf: DataFrame, years: DataFrame) -> DataFrame:
    """TF-IDF weights from ``year, term, tf`` counts and the ``year`` of every headline.

    ``df`` is counted with a window over each term's rows of the already
    aggregated counts (at most one row per year, so every window is small),
    which reuses one pass over the headlines instead of aggregating them twice
    and joining. ``N`` is a single row, broadcast to every task.
    """
    with_df = tf.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("term")))
    n = F.broadcast(year_count(years))
    weight = tfidf_weight("tf", "n_years", "df")
    return with_df.crossJoin(n).select("year", "term", "tf", "df", weight.alias("weight"))


def top_terms(weights: DataFrame, k: int = TOP_K) -> DataFrame:
    """``year, rank, term, weight``: the k heaviest terms per year, ties by term."""
    top = top_k_per_group(weights, ["year"], [F.col("weight").desc(), F.col("term").asc()], k)
    return top.select("year", "rank", "term", "weight")


def top_terms_arrays(top: DataFrame) -> DataFrame:
    """``year, top_terms``: the ranked terms of each year as one ordered list.

    At most k entries per year are gathered, so the list is bounded.
    """
    ranked = F.array_sort(F.collect_list(F.struct("rank", "term", "weight")))
    return top.groupBy("year").agg(
        F.transform(ranked, lambda x: F.struct(x["term"].alias("term"), x["weight"].alias("weight"))).alias(
            "top_terms"
        )
    )


def top_terms_report(top: DataFrame) -> DataFrame:
    """``year, line``: ``year<TAB>term,weight;term,weight;…`` in rank order."""
    arrays = top_terms_arrays(top)
    items = F.transform(
        "top_terms", lambda x: F.concat(x["term"], F.lit(","), plain_decimal_6(x["weight"]))
    )
    return arrays.select("year", F.concat("year", F.lit("\t"), F.array_join(items, ";")).alias("line"))


def term_entries(terms: DataFrame) -> DataFrame:
    """``line_no, year, term, value``: each headline's terms as (term, 1) map entries, one row each.

    Terms must already be distinct per headline, since a map cannot repeat a key.
    """
    per_line = terms.groupBy("line_no", "year").agg(F.collect_list("term").alias("terms"))
    entries = F.map_from_arrays("terms", F.transform("terms", lambda _: F.lit(1)))
    return per_line.select("line_no", "year", F.explode(entries).alias("term", "value"))


def term_count_maps(tf: DataFrame) -> DataFrame:
    """``year, term_counts``: one map term → tf per year, built from the aggregated tf rows."""
    return tf.groupBy("year").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "tf"))).alias("term_counts")
    )


def term_trends(headlines: DataFrame, weights: DataFrame) -> DataFrame:
    """``term, trend``: each term's weight in every year, years ascending, 0 in years without it.

    The list of years is one row of at most 10,000 four-character entries.
    """
    years = headlines.agg(F.array_sort(F.collect_set("year")).alias("years"))
    per_term = weights.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("year", "weight"))).alias("found"))
    trend = F.transform(
        "years", lambda y: F.struct(y.alias("year"), F.coalesce(F.try_element_at("found", y), F.lit(0.0)).alias("weight"))
    )
    return per_term.crossJoin(F.broadcast(years)).select("term", trend.alias("trend"))


def near_duplicate_headlines(headlines: DataFrame, tau: float = 0.8) -> DataFrame:
    """``line_no1, line_no2, year, sim``: same-year headlines with similar word sets."""
    sets = headlines.select(
        F.col("line_no").alias("rec"), "year", F.array_distinct(split_runs("text", " \t")).alias("tokens")
    ).where(F.size("tokens") > 0)
    pairs = similarity_join(sets, None, tau, group_by=["year"])
    return pairs.select(
        F.col("rec_l").alias("line_no1"), F.col("rec_r").alias("line_no2"), F.col("year_l").alias("year"), "sim"
    )


# ---------------------------------------------------------------- jobs over tables


def run_scan_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_headlines(headline_lines(spark, tables_dir))


def run_scan_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_stopwords(stopword_lines(spark, tables_dir))


def run_headline_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headline_terms(run_scan_headlines(spark, tables_dir), run_scan_stopwords(spark, tables_dir))


def run_term_frequency_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_frequency(run_headline_terms(spark, tables_dir))


def run_years_per_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return years_per_term(run_term_frequency_by_year(spark, tables_dir))


def run_year_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_count(run_scan_headlines(spark, tables_dir))


def run_term_total_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_total_by_year(run_scan_headlines(spark, tables_dir), run_headline_terms(spark, tables_dir))


def run_term_year_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf(run_scan_headlines(spark, tables_dir), run_headline_terms(spark, tables_dir))


def run_top_terms_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_terms(run_term_year_tfidf(spark, tables_dir))


def run_top_terms_array_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_terms_arrays(run_top_terms_per_year(spark, tables_dir))


def run_top_terms_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_terms_report(run_top_terms_per_year(spark, tables_dir))


def run_yearly_term_count_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_count_maps(run_term_frequency_by_year(spark, tables_dir))


def run_headline_term_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_trends(run_scan_headlines(spark, tables_dir), run_term_year_tfidf(spark, tables_dir))


def run_headline_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_headlines(run_scan_headlines(spark, tables_dir))


# ---------------------------------------------------------------- DuckDB statements of the same results

HEADLINES_SQL = r"""
WITH l AS (
  SELECT line_no, regexp_replace(raw_line, '\r$', '') AS line
  FROM headline_lines WHERE raw_line IS NOT NULL
)
SELECT line_no, substr(line, 1, 8) AS date, substr(line, 1, 4) AS year, substr(line, 10) AS text
FROM l WHERE regexp_matches(line, '^[0-9]{8},')
"""

SCAN_HEADLINES_SQL = HEADLINES_SQL

SCAN_STOPWORDS_SQL = r"""
SELECT DISTINCT w AS word FROM (
  SELECT unnest(regexp_split_to_array(regexp_replace(raw_line, '\r$', ''), '[ \t]+')) AS w
  FROM stopword_lines WHERE raw_line IS NOT NULL
) WHERE w <> ''
"""

HEADLINE_TERMS_SQL = f"""
WITH h AS ({HEADLINES_SQL}),
t AS (
  SELECT DISTINCT line_no, year, w AS term
  FROM (SELECT line_no, year, unnest(regexp_split_to_array(text, '[ \t]+')) AS w FROM h)
  WHERE w <> ''
)
SELECT line_no, year, term FROM t WHERE term NOT IN (SELECT word FROM ({SCAN_STOPWORDS_SQL}))
"""

TERM_FREQUENCY_BY_YEAR_SQL = f"""
SELECT year, term, count(*)::BIGINT AS tf FROM ({HEADLINE_TERMS_SQL}) GROUP BY year, term
"""

YEARS_PER_TERM_SQL = f"""
SELECT term, count(DISTINCT year)::BIGINT AS df FROM ({HEADLINE_TERMS_SQL}) GROUP BY term
"""

YEAR_COUNT_SQL = f"""
SELECT count(DISTINCT year)::BIGINT AS n_years FROM ({HEADLINES_SQL})
"""

TERM_TOTAL_BY_YEAR_SQL = f"""
SELECT y.year, coalesce(t.total, 0)::BIGINT AS total
FROM (SELECT DISTINCT year FROM ({HEADLINES_SQL})) y
LEFT JOIN (SELECT year, count(*) AS total FROM ({HEADLINE_TERMS_SQL}) GROUP BY year) t USING (year)
"""

TERM_YEAR_TFIDF_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_BY_YEAR_SQL}),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS ({YEAR_COUNT_SQL})
SELECT year, term, tf, df::BIGINT AS df, round(tf * log10(n_years / df), 6) AS weight
FROM tf JOIN df USING (term) CROSS JOIN n
"""

TOP_TERMS_PER_YEAR_SQL = f"""
SELECT year, rank::BIGINT AS rank, term, weight FROM (
  SELECT year, term, weight, row_number() OVER (PARTITION BY year ORDER BY weight DESC, term) AS rank
  FROM ({TERM_YEAR_TFIDF_SQL})
) WHERE rank <= 20
"""

TOP_TERMS_ARRAY_PER_YEAR_SQL = f"""
SELECT year, list({{'term': term, 'weight': weight}} ORDER BY rank) AS top_terms
FROM ({TOP_TERMS_PER_YEAR_SQL}) GROUP BY year
"""

YEARLY_TERM_COUNT_MAP_SQL = f"""
SELECT year, map_from_entries(list({{'k': term, 'v': tf}})) AS term_counts
FROM ({TERM_FREQUENCY_BY_YEAR_SQL}) GROUP BY year
"""

HEADLINE_NEAR_DUPLICATES_SQL = f"""
WITH h AS ({HEADLINES_SQL}),
w AS (
  SELECT DISTINCT line_no, year, t AS word
  FROM (SELECT line_no, year, unnest(regexp_split_to_array(text, '[ \t]+')) AS t FROM h) WHERE t <> ''
),
s AS (SELECT line_no, count(*) AS size FROM w GROUP BY line_no),
o AS (
  SELECT a.line_no AS line_no1, b.line_no AS line_no2, a.year, count(*) AS shared
  FROM w a JOIN w b ON a.year = b.year AND a.word = b.word AND a.line_no < b.line_no
  GROUP BY a.line_no, b.line_no, a.year
)
SELECT line_no1, line_no2, year, round(shared / (s1.size + s2.size - shared), 6) AS sim
FROM o JOIN s s1 ON s1.line_no = o.line_no1 JOIN s s2 ON s2.line_no = o.line_no2
WHERE round(shared / (s1.size + s2.size - shared), 6) >= 0.8
"""

HEADLINE_TERM_TREND_SQL = f"""
WITH w AS ({TERM_YEAR_TFIDF_SQL}), y AS (SELECT DISTINCT year FROM ({HEADLINES_SQL})),
t AS (SELECT DISTINCT term FROM w)
SELECT t.term, list({{'year': y.year, 'weight': coalesce(w.weight, 0)}} ORDER BY y.year) AS trend
FROM t CROSS JOIN y LEFT JOIN w ON w.term = t.term AND w.year = y.year GROUP BY t.term
"""

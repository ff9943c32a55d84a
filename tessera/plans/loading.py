"""Load all raw line inputs at once: typed tables, one quarantine table, and an account of every line."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import strip_cr
from tessera.plans.quality import MALFORMED_CHECKS, QUARANTINE_MALFORMED_LINES_SQL, quarantine
from tessera.runtime import checkpoint_dir
from tessera.sinks.text import write_table
from tessera.sources.checkins import parse_checkins
from tessera.sources.headlines import parse_headlines
from tessera.sources.lines import read_table
from tessera.sources.marks import parse_marks, parse_nested_marks
from tessera.sources.tokensets import parse_token_lines, parse_token_sets

PARSERS = {
    "checkin_log": parse_checkins,
    "headline_lines": parse_headlines,
    "tokenset_r": parse_token_lines,
    "tokenset_s": parse_token_lines,
    "mark_lines": parse_marks,
    "nested_mark_lines": parse_nested_marks,
}


def load_inputs(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the typed tables and ``quarantine`` under ``folder``; count what became of each input's lines.

    ``tables`` holds the six line tables by name. The result has one row per input:
    ``source, n_lines, n_blank, n_valid, n_malformed``. A line of spaces and tabs alone is blank.
    """
    spark = tables["checkin_log"].sparkSession
    blank = F.coalesce(F.translate(strip_cr("raw_line"), " \t", "") == "", F.lit(True))
    filled = {name: lines.where(~blank) for name, lines in tables.items()}

    write_table(parse_checkins(filled["checkin_log"]), f"{folder}/checkins")
    write_table(parse_headlines(filled["headline_lines"]), f"{folder}/headlines")
    write_table(parse_token_sets(filled["tokenset_r"], filled["tokenset_s"]), f"{folder}/token_sets")
    write_table(parse_marks(filled["mark_lines"]), f"{folder}/marks")
    write_table(parse_nested_marks(filled["nested_mark_lines"]), f"{folder}/nested_marks")
    write_table(quarantine(filled), f"{folder}/quarantine")

    n = F.count(F.lit(1))
    counts = spark.read.parquet(f"{folder}/quarantine").groupBy("source").agg(n.alias("n_malformed"))
    for name, lines in tables.items():
        source = F.lit(name).alias("source")
        for part in (
            lines.agg(source, n.alias("n_lines"), F.count_if(blank).alias("n_blank")),
            PARSERS[name](filled[name]).agg(source, n.alias("n_valid")),
        ):
            counts = counts.unionByName(part, allowMissingColumns=True)
    sums = (F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_lines", "n_blank", "n_valid", "n_malformed"))
    return counts.groupBy("source").agg(*sums)


def run_load_raw_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six line tables into a new folder beside the checkpoints."""
    tables = {name: read_table(spark, tables_dir, name).select("line_no", "raw_line") for name in MALFORMED_CHECKS}
    return load_inputs(tables, f"{checkpoint_dir(spark).rstrip('/')}/loaded/{uuid.uuid4().hex}")


_ALL_LINES_SQL = " UNION ALL ".join(f"SELECT '{name}' AS source, line_no, raw_line FROM {name}" for name in MALFORMED_CHECKS)

LOAD_RAW_INPUTS_SQL = rf"""
WITH l AS (SELECT *, regexp_full_match(raw_line, '[ \t]*\r?') AS blank FROM ({_ALL_LINES_SQL})),
q AS (SELECT source, line_no, true AS bad FROM ({QUARANTINE_MALFORMED_LINES_SQL}))
SELECT source, count(*)::BIGINT AS n_lines, count_if(blank)::BIGINT AS n_blank,
       count_if(NOT blank AND bad IS NULL)::BIGINT AS n_valid, count_if(NOT blank AND bad)::BIGINT AS n_malformed
FROM l LEFT JOIN q USING (source, line_no) GROUP BY source
"""

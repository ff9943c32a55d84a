"""Quarantine: every non-blank input line that its job cannot parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.checkins import malformed_checkins
from tessera.sources.headlines import malformed_headlines
from tessera.sources.lines import read_table
from tessera.sources.marks import malformed_marks, malformed_nested_marks
from tessera.sources.tokensets import malformed_token_lines

# Each line table and the check its job applies.
MALFORMED_CHECKS = {
    "checkin_log": malformed_checkins,
    "headline_lines": malformed_headlines,
    "tokenset_r": malformed_token_lines,
    "tokenset_s": malformed_token_lines,
    "mark_lines": malformed_marks,
    "nested_mark_lines": malformed_nested_marks,
}


def quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """``source, line_no, raw_line`` for the malformed lines of each named line table."""
    parts = [
        MALFORMED_CHECKS[name](lines).select(F.lit(name).alias("source"), "line_no", "raw_line")
        for name, lines in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(
        {name: read_table(spark, tables_dir, name).select("line_no", "raw_line") for name in MALFORMED_CHECKS}
    )


QUARANTINE_MALFORMED_LINES_SQL = r"""
WITH c AS (SELECT line_no, raw_line, regexp_replace(raw_line, '\r$', '') AS line FROM checkin_log),
h AS (SELECT line_no, raw_line, regexp_replace(raw_line, '\r$', '') AS line FROM headline_lines),
t AS (
  SELECT 'tokenset_r' AS source, line_no, raw_line, trim(regexp_replace(raw_line, '\r$', ''), ' ') AS line FROM tokenset_r
  UNION ALL
  SELECT 'tokenset_s', line_no, raw_line, trim(regexp_replace(raw_line, '\r$', ''), ' ') FROM tokenset_s
),
m AS (SELECT line_no, raw_line, regexp_replace(raw_line, '\r$', '') AS line FROM mark_lines),
n AS (SELECT line_no, raw_line, regexp_replace(raw_line, '\r$', '') AS line FROM nested_mark_lines)
SELECT 'checkin_log' AS source, line_no, raw_line FROM c
WHERE line <> '' AND NOT (instr(line, ',') > 1 AND instr(substr(line, instr(line, ',') + 1), ',') > 1)
UNION ALL
SELECT 'headline_lines', line_no, raw_line FROM h WHERE line <> '' AND NOT regexp_matches(line, '^[0-9]{8},')
UNION ALL
SELECT source, line_no, raw_line FROM t
WHERE line <> '' AND NOT (regexp_matches(split_part(line, ' ', 1), '^[+-]?[0-9]+$')
                          AND TRY_CAST(split_part(line, ' ', 1) AS BIGINT) IS NOT NULL)
UNION ALL
SELECT 'mark_lines', line_no, raw_line FROM m
WHERE line <> '' AND NOT (len(string_split(line, ' ')) = 3
                          AND regexp_matches(string_split(line, ' ')[3], '^-?[0-9]+(\.[0-9]+)?$'))
UNION ALL
SELECT 'nested_mark_lines', line_no, raw_line FROM n WHERE line <> '' AND instr(line, ':') = 0
"""

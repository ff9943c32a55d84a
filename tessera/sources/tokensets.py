"""Token-set lines ``rid tok tok …`` of the two collections ``r`` and ``s``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import DECIMAL_INTEGER_PATTERN
from tessera.sources.lines import prepared

TOKEN_SET_COLUMNS = ("side", "line_no", "rid", "tokens")


def _fields(lines: DataFrame) -> DataFrame:
    p = prepared(lines).select("line_no", "raw_line", F.trim("line").alias("t"))
    p = p.where(F.col("t") != "")
    f = F.split("t", " +")
    rid_text = F.get(f, 0)
    rid = F.when(rid_text.rlike(DECIMAL_INTEGER_PATTERN), rid_text.try_cast("long"))
    return p.select(
        "line_no",
        "raw_line",
        rid.alias("rid"),
        F.array_sort(F.array_distinct(F.slice(f, 2, F.size(f) - 1))).alias("tokens"),
    )


def parse_token_lines(lines: DataFrame) -> DataFrame:
    """Every valid line: ``line_no, rid, tokens`` (distinct tokens, code-point order)."""
    return _fields(lines).where(F.col("rid").isNotNull()).select("line_no", "rid", "tokens")


def malformed_token_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines whose first field is not a decimal integer fitting bigint."""
    return _fields(lines).where(F.col("rid").isNull()).select("line_no", "raw_line")


def distinct_records(records: DataFrame, side: str | None = None) -> DataFrame:
    """One record per distinct (rid, token set); ``line_no`` is the first line giving it."""
    out = records.groupBy("rid", "tokens").agg(F.min("line_no").alias("line_no"))
    if side is not None:
        out = out.withColumn("side", F.lit(side))
    return out


def parse_token_sets(r_lines: DataFrame, s_lines: DataFrame) -> DataFrame:
    """Both collections as tagged distinct records: ``side, line_no, rid, tokens``."""
    r = distinct_records(parse_token_lines(r_lines), "r")
    s = distinct_records(parse_token_lines(s_lines), "s")
    return r.unionByName(s).select(*TOKEN_SET_COLUMNS)

"""Headline lines ``yyyyMMdd,text`` and the stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import split_runs
from tessera.sources.lines import prepared

HEADLINE_COLUMNS = ("line_no", "date", "year", "text")

# Eight ASCII digits then a comma.
_VALID_HEADLINE = r"^[0-9]{8},"


def _fields(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return (
        prepared(lines)
        .where(line != "")
        .select(
            "line_no",
            "raw_line",
            line.substr(1, 8).alias("date"),
            line.substr(1, 4).alias("year"),
            line.substr(F.lit(10), F.length(line)).alias("text"),
            line.rlike(_VALID_HEADLINE).alias("_valid"),
        )
    )


def parse_headlines(lines: DataFrame) -> DataFrame:
    """Valid headlines: date (8 digits), year (its first 4), text after the first comma."""
    return _fields(lines).where("_valid").select(*HEADLINE_COLUMNS)


def malformed_headlines(lines: DataFrame) -> DataFrame:
    return _fields(lines).where(~F.col("_valid")).select("line_no", "raw_line")


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Distinct words of a stop-word list: whitespace-separated, kept exactly."""
    return (
        prepared(lines)
        .select(F.explode(split_runs("line", " \t")).alias("word"))
        .distinct()
    )

"""Mark lines: flat ``student course mark`` and nested ``student:course,mark;…``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import decimal_number_or_null, is_decimal_number
from tessera.sources.lines import prepared

MARK_COLUMNS = ("line_no", "student", "course", "mark")


def _flat_fields(lines: DataFrame) -> DataFrame:
    p = prepared(lines).where(F.col("line") != "")
    f = F.split("line", " ", -1)
    return p.select(
        "line_no",
        "raw_line",
        F.get(f, 0).alias("student"),
        F.get(f, 1).alias("course"),
        F.get(f, 2).alias("_mark"),
        ((F.size(f) == 3) & is_decimal_number(F.get(f, 2))).alias("_valid"),
    )


def parse_marks(lines: DataFrame) -> DataFrame:
    """Valid flat marks: exactly three single-space-separated fields, numeric mark."""
    return (
        _flat_fields(lines)
        .where("_valid")
        .select("line_no", "student", "course", F.col("_mark").cast("double").alias("mark"))
    )


def malformed_marks(lines: DataFrame) -> DataFrame:
    return _flat_fields(lines).where(~F.col("_valid")).select("line_no", "raw_line")


def _nested_fields(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    p = prepared(lines).where(line != "")
    colon = F.instr(line, ":")
    rest = line.substr(colon + 1, F.length(line))
    items = F.filter(F.split(rest, ";", -1), lambda x: (x != "") & (F.instr(x, ",") > 0))
    marks = F.transform(
        items,
        lambda x: F.struct(
            F.substring_index(x, ",", 1).alias("course"),
            decimal_number_or_null(x.substr(F.instr(x, ",") + 1, F.length(x))).alias("mark"),
        ),
    )
    return p.select(
        "line_no",
        "raw_line",
        F.substring_index(line, ":", 1).alias("student"),
        marks.alias("marks"),
        (colon > 0).alias("_valid"),
    )


def parse_nested_marks(lines: DataFrame) -> DataFrame:
    """Valid nested lines: ``line_no, student, marks array<struct<course, mark>>``.

    Items keep their order; a non-numeric mark is null; items without a comma
    and empty items are dropped.
    """
    return _nested_fields(lines).where("_valid").select("line_no", "student", "marks")


def malformed_nested_marks(lines: DataFrame) -> DataFrame:
    return _nested_fields(lines).where(~F.col("_valid")).select("line_no", "raw_line")


def flatten_nested_marks(nested: DataFrame) -> DataFrame:
    """One row per kept item: ``line_no, item_pos (1-based), student, course, mark``."""
    return nested.select(
        "line_no", "student", F.posexplode("marks").alias("_pos", "_item")
    ).select(
        "line_no",
        (F.col("_pos") + 1).cast("long").alias("item_pos"),
        "student",
        F.col("_item.course").alias("course"),
        F.col("_item.mark").alias("mark"),
    )

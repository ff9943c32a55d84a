"""Writers for reports and quarantined lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_lines(df: DataFrame, path: str, order_by: Sequence[Column | str], line: str = "line") -> None:
    """Write one text line per row into a folder of part files, in ``order_by`` order.

    The sort is a range partitioning, so part files follow one another in
    order and the lines inside each file are sorted; reading the part files
    in name order gives the whole report in order.
    """
    df.orderBy(*order_by).select(line).write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Write rows as headerless CSV part files in ``order_by`` order."""
    df.orderBy(*order_by).write.mode("errorifexists").option("header", False).csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a result or quarantine table as Parquet."""
    df.write.mode("errorifexists").parquet(path)

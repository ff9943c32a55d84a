"""Readers of line-oriented input.

Every job works on a *line table*: ``line_no bigint`` (position in the input,
larger is later) and ``raw_line string`` (the line exactly as read). Line
tables come from Parquet tables or from folders of text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_cr
from tessera.runtime import materialize

LINE_TABLE_COLUMNS = ("line_no", "raw_line")

# A table of this many file splits, some 100 bytes each, is sent to every executor. At
# Spark's usual split size they hold 60 TB of text; beyond that, Spark chooses the join.
BROADCAST_SPLITS = 500_000


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A line table stored as Parquet with ``line_no`` and ``raw_line`` columns."""
    return spark.read.parquet(path).select(*LINE_TABLE_COLUMNS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` inside ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A folder (or file) of text files as a line table with exact line numbers.

    Lines end in LF or CRLF, which are cut off; a missing final newline is fine. ``line_no``
    counts from 0 over all files in path order, then line order within a file.

    The lines are written once with ids that rise within each file split. A table with one
    row per split holds its lowest id and the number of lines before it, and a line's number
    follows from the two. So line texts are never sorted or shuffled.
    """
    rows = materialize(
        spark.read.option("lineSep", "\n").text(path).select(
            strip_cr("value").alias("raw_line"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    splits = rows.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        splits.select("_file", "_start", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    if offsets.count() <= BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    return rows.join(offsets, ["_file", "_start"]).select((F.col("_row") + F.col("_shift")).alias("line_no"), "raw_line")


def prepared(lines: DataFrame) -> DataFrame:
    """Line table plus ``line``: the raw line less one trailing CR. Null lines are dropped."""
    return lines.where(F.col("raw_line").isNotNull() & F.col("line_no").isNotNull()).select(
        "line_no", "raw_line", strip_cr("raw_line").alias("line")
    )

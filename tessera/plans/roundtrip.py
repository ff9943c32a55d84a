"""Raw line files: write lines out as text and read them back in order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.runtime import checkpoint_dir
from tessera.sinks.lines import write_raw_lines
from tessera.sources.lines import read_table, read_text_lines


def roundtrip(lines: DataFrame, folder: str, files: int) -> DataFrame:
    """Write ``lines`` to ``folder`` as text files, then read them back.

    Returns ``seq, line``: every line read back, 1-based over all files in
    write order, with any trailing CR removed by the reader.
    """
    write_raw_lines(lines, folder, files)
    spark = lines.sparkSession
    return read_text_lines(spark, folder).select(
        (F.col("line_no") + 1).alias("seq"), F.col("raw_line").alias("line")
    )


def run_text_lines_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the headline lines through a new folder beside the checkpoints."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/text-lines-{uuid.uuid4().hex}"
    lines = read_table(spark, tables_dir, "headline_lines").select("line_no", "raw_line")
    files = max(1, spark.sparkContext.defaultParallelism)
    return roundtrip(lines, folder, files)


TEXT_LINES_ROUNDTRIP_SQL = r"""
SELECT row_number() OVER (ORDER BY line_no)::BIGINT AS seq, regexp_replace(raw_line, '\r$', '') AS line
FROM headline_lines WHERE raw_line IS NOT NULL
"""

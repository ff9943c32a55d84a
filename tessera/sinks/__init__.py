"""Sinks: ordered text reports, CSV, Parquet tables, raw line files."""

from tessera.sinks.text import write_csv, write_lines, write_table

__all__ = ["write_csv", "write_lines", "write_table"]

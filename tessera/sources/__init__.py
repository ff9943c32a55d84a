"""Readers and parsers: line tables in, typed rows (and malformed lines) out."""

from tessera.sources.checkins import malformed_checkins, parse_checkins
from tessera.sources.headlines import malformed_headlines, parse_headlines, parse_stopwords
from tessera.sources.lines import prepared, read_line_table, read_table, read_text_lines
from tessera.sources.marks import (
    flatten_nested_marks,
    malformed_marks,
    malformed_nested_marks,
    parse_marks,
    parse_nested_marks,
)
from tessera.sources.tokensets import (
    distinct_records,
    malformed_token_lines,
    parse_token_lines,
    parse_token_sets,
)

__all__ = [
    "distinct_records",
    "flatten_nested_marks",
    "malformed_checkins",
    "malformed_headlines",
    "malformed_marks",
    "malformed_nested_marks",
    "malformed_token_lines",
    "parse_checkins",
    "parse_headlines",
    "parse_marks",
    "parse_nested_marks",
    "parse_stopwords",
    "parse_token_lines",
    "parse_token_sets",
    "prepared",
    "read_line_table",
    "read_table",
    "read_text_lines",
]

"""Scalar column expressions: line cleaning, tokenizing, shingles, set scores, number text."""

from tessera.functions.sets import (
    jaccard,
    jaccard_from_overlap,
    length_compatible,
    lowered_threshold,
    prefix_length,
    round_score,
)
from tessera.functions.text import (
    char_shingles,
    decimal_number_or_null,
    is_blank,
    is_decimal_number,
    plain_decimal_6,
    shortest_double_text,
    split_runs,
    split_whitespace,
    strip_cr,
)

__all__ = [
    "char_shingles",
    "decimal_number_or_null",
    "is_blank",
    "is_decimal_number",
    "jaccard",
    "jaccard_from_overlap",
    "length_compatible",
    "lowered_threshold",
    "plain_decimal_6",
    "prefix_length",
    "round_score",
    "shortest_double_text",
    "split_runs",
    "split_whitespace",
    "strip_cr",
]

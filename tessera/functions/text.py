"""Column expressions for raw text lines.

Every helper returns a Spark ``Column`` built from built-in functions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as mark fields are written: optional minus sign, digits,
# optional fraction ("72", "72.5", "-3").
DECIMAL_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# A decimal integer as record ids are written: optional sign, then digits.
DECIMAL_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Java's scientific notation for doubles: sign, one digit, fraction, exponent.
_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """The line without one trailing carriage return (CRLF files keep it)."""
    c = col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_blank(line: Column | str) -> Column:
    """True for an empty line (after the trailing CR is removed)."""
    return col(line) == ""


def split_runs(c: Column | str, chars: str = " \t") -> Column:
    """Split on runs of the given characters and drop empty pieces."""
    return F.array_remove(F.split(col(c), f"[{chars}]+"), "")


def split_whitespace(c: Column | str) -> Column:
    """Split on runs of ASCII whitespace and drop empty pieces."""
    return F.array_remove(F.split(col(c), "[ \\t\\n\\r\\f\\x0B]+"), "")


def is_decimal_number(c: Column | str) -> Column:
    return col(c).rlike(DECIMAL_NUMBER_PATTERN)


def decimal_number_or_null(c: Column | str) -> Column:
    """The field as a double when it is a decimal number, else null."""
    c = col(c)
    return F.when(is_decimal_number(c), c.try_cast("double"))


def char_shingles(c: Column | str, k: int = 2) -> Column:
    """Overlapping k-character substrings, one per start position.

    Characters are Unicode code points; repeats and spaces are kept. A text
    shorter than k, or null, gives an empty array.
    """
    # Each match takes one character and captures k from there on, in one pass over the text.
    found = F.regexp_extract_all(col(c), F.lit(f"(?s)(?=(.{{{k}}}))."), F.lit(1))
    return F.coalesce(found, F.array().cast("array<string>"))


def plain_decimal_6(c: Column | str) -> Column:
    """A score already rounded to 6 places as plain text.

    No exponent, no trailing zeros, at least one digit after the point:
    2.557507, 0.75, 1.0, 0.0.
    """
    s = col(c).cast("decimal(38,6)").cast("string")
    s = F.regexp_replace(s, "0+$", "")
    return F.when(s.endswith("."), F.concat(s, F.lit("0"))).otherwise(s)


def shortest_double_text(c: Column | str) -> Column:
    """A double as the shortest decimal text that reads back as the same value.

    Spark prints doubles below 1e-3 or from 1e7 up in scientific notation
    (``3.3333333333333335E-4``); this expands the exponent so the text is a
    plain decimal with at least one digit after the point.
    """
    s = col(c).cast("string")
    sign = F.regexp_extract(s, _SCIENTIFIC, 1)
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(s, _SCIENTIFIC, 2), F.regexp_extract(s, _SCIENTIFIC, 3)),
        "(.)0+$",
        "$1",
    )
    point = F.regexp_extract(s, _SCIENTIFIC, 4).try_cast("int") + 1
    nd = F.length(digits)
    expanded = (
        F.when(point <= 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= nd, F.concat(sign, digits, F.repeat(F.lit("0"), point - nd), F.lit(".0")))
        .otherwise(
            F.concat(sign, digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, nd))
        )
    )
    return F.when(s.rlike(_SCIENTIFIC), expanded).otherwise(s)

"""Check-in lines: ``user,location,time``.

A line splits at its first two commas; the time may hold more commas and is
never used by the jobs. Fields are kept exactly as written (no trimming, case
matters, ``*`` is an ordinary location).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.lines import prepared

CHECKIN_COLUMNS = ("line_no", "user_id", "loc_id", "checkin_time")


def _fields(lines: DataFrame) -> DataFrame:
    p = prepared(lines).where(F.col("line") != "")
    f = F.split("line", ",", 3)
    return p.select(
        "line_no",
        "raw_line",
        F.get(f, 0).alias("user_id"),
        F.get(f, 1).alias("loc_id"),
        F.get(f, 2).alias("checkin_time"),
        ((F.size(f) == 3) & (F.get(f, 0) != "") & (F.get(f, 1) != "")).alias("_valid"),
    )


def parse_checkins(lines: DataFrame) -> DataFrame:
    """Valid check-ins: ``line_no, user_id, loc_id, checkin_time``, one per valid line."""
    return _fields(lines).where("_valid").select(*CHECKIN_COLUMNS)


def malformed_checkins(lines: DataFrame) -> DataFrame:
    """Non-blank lines with fewer than two commas or an empty user or location."""
    return _fields(lines).where(~F.col("_valid")).select("line_no", "raw_line")

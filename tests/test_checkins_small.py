"""Check-in jobs on small hand-made line tables, odd lines included."""

from __future__ import annotations

from collections import Counter

import pytest
from tessera.plans.quality import quarantine
from tessera.sources.checkins import parse_checkins

# Made-up check-in lines: visits to four places in a port town, then odd lines
# (blank, CR only, too few commas, empty fields, a comma inside the time, '*' and
# spaced or upper-case locations, repeats).
LINES = [
    "7001,pier,08:10",
    "7001,museum,09:00\r",
    "7001,pier,10:30",
    "7001,pier,11:15",
    "7002,market,08:40",
    "7002,museum,09:20",
    "7002,market,09:50",
    "7002,harbour,12:00",
    "7002,market,13:00",
    "7003,harbour,10:05",
    "",
    "\r",
    "no commas here",
    "u4,onlyone",
    ",l1,t9",
    "u5,,t10",
    "853,*,Mon, 04 Mar 2019 12:00:09",
    "2202,*,t11",
    "853,*,t12",
    "2202,*,t13",
    "853, L9 ,t14",
    "853,L9,t15",
    "853,l9,",
    "853,l9,",
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_no long, raw_line string")


def valid_rows():
    out = []
    for i, raw in enumerate(LINES):
        line = raw[:-1] if raw.endswith("\r") else raw
        parts = line.split(",", 2)
        if line and len(parts) == 3 and parts[0] and parts[1]:
            out.append((i, parts[0], parts[1], parts[2]))
    return out


def expected_probabilities():
    pairs = Counter((u, l) for _, u, l, _ in valid_rows())
    users = Counter(u for _, u, _, _ in valid_rows())
    return {(l, u): n / users[u] for (u, l), n in pairs.items()}


def test_scan_keeps_exact_fields(lines):
    got = sorted(tuple(r) for r in parse_checkins(lines).collect())
    assert got == valid_rows()
    assert (16, "853", "*", "Mon, 04 Mar 2019 12:00:09") in got


def test_quarantine_lists_exactly_the_dropped_lines(spark, lines):
    bad = {r.line_no for r in quarantine({"checkin_log": lines}).collect()}
    kept = {r[0] for r in valid_rows()}
    blank = {i for i, raw in enumerate(LINES) if raw in ("", "\r")}
    assert bad == set(range(len(LINES))) - kept - blank

"""Next locations, location pairs, quartiles, best marks, term trends and the load job, with values worked out by hand."""

from __future__ import annotations

import pytest

from tessera.plans import headlines, loading, marks
from tessera.sources import parse_headlines, parse_marks, parse_nested_marks, parse_stopwords

LINES = "line_no long, raw_line string"


@pytest.fixture
def table(spark):
    return lambda *lines: spark.createDataFrame(list(enumerate(lines)), LINES)


def test_quartiles_are_interpolated(table):
    lines = table("s c 40", "s c 10", "s c 30", "s c 20", "s d 7.5", "s e 1", "s e 1", "s e 4")
    got = {r.course: (r.q1, r.median, r.q3) for r in marks.course_quantiles(parse_marks(lines)).collect()}
    assert got == {"c": (17.5, 25.0, 32.5), "d": (7.5, 7.5, 7.5), "e": (1.0, 1.0, 2.5)}


def test_best_marks_of_a_line(table):
    lines = table("s:b,9;a,9;c,10;d,x;e,8", "s:d,x", "t:")
    got = {r.line_no: [tuple(m) for m in r.best_marks] for r in marks.best_marks(parse_nested_marks(lines)).collect()}
    assert got == {0: [("c", 10.0), ("a", 9.0), ("b", 9.0)], 1: [], 2: []}


def test_trend_lists_every_year(table):
    found = parse_headlines(table("20010101,fog fog", "20020101,fog rain", "20020102,rain", "20030101,the"))
    weights = headlines.tfidf(found, headlines.headline_terms(found, parse_stopwords(table("the"))))
    got = {r.term: [tuple(t) for t in r.trend] for r in headlines.term_trends(found, weights).collect()}
    assert got == {
        "fog": [("2001", 0.176091), ("2002", 0.176091), ("2003", 0.0)],
        "rain": [("2001", 0.0), ("2002", 0.954243), ("2003", 0.0)],
    }


def test_load_accounts_for_every_line(spark, table, tmp_path):
    tables = {
        "checkin_log": table("u,a,t", "u,a", " \t\r", ""),
        "headline_lines": table("20010101,x"),
        "tokenset_r": table("1 a b", "1 b a", "x a"),
        "tokenset_s": table(),
        "mark_lines": table("s c 1", "s c x", "  "),
        "nested_mark_lines": table("s:c,1", "s"),
    }
    got = {r.source: tuple(r)[1:] for r in loading.load_inputs(tables, str(tmp_path)).collect()}
    assert got == {
        "checkin_log": (4, 2, 1, 1), "headline_lines": (1, 0, 1, 0), "tokenset_r": (3, 0, 2, 1),
        "tokenset_s": (0, 0, 0, 0), "mark_lines": (3, 1, 1, 1), "nested_mark_lines": (2, 0, 1, 1),
    }
    rejected = {(r.source, r.raw_line) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert rejected == {("checkin_log", "u,a"), ("tokenset_r", "x a"), ("mark_lines", "s c x"), ("nested_mark_lines", "s")}

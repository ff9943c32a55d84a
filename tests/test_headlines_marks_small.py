"""Headline and mark jobs on small hand-made line tables, checked by plain counting."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tessera.plans import headlines as H
from tessera.plans import marks as M
from tessera.sources.headlines import parse_headlines, parse_stopwords
from tessera.sources.marks import flatten_nested_marks, parse_marks, parse_nested_marks

# Made-up headlines over four years, with odd lines: blank, a space instead of
# the comma, a dashed date, an empty headline, double spaces, punctuation, a
# repeated line, a year with only stop words, and commas inside the text.
HEADLINES = [
    "20110310,comet passes near full moon",
    "20110311,telescope finds second comet",
    "20110312,the observatory, open: late tonight",
    "20140501,seedlings need warm soil",
    "20140502,Tomatoes  love   compost\r",
    "20140502,Tomatoes  love   compost\r",
    "",
    "20140503 missing comma",
    "2014-05-04,dashed date",
    "20160101,",
    "20160102,the a an",
    "20180701,bakers name sourdough after comet",
    "20180702,sourdough rises slowly, warm",
]
STOPWORDS = ["the a\tan", "open", "", "the\r", "plan's"]


def parse_ref():
    rows = []
    for i, raw in enumerate(HEADLINES):
        line = raw[:-1] if raw.endswith("\r") else raw
        if line and len(line) >= 9 and line[:8].isdigit() and line[:8].isascii() and line[8] == ",":
            rows.append((i, line[:4], line[9:]))
    return rows


def stop_ref():
    return {w for raw in STOPWORDS for w in raw.rstrip("\r").split()}


def tfidf_ref():
    stop = stop_ref()
    tf = Counter()
    years = set()
    for _, year, text in parse_ref():
        years.add(year)
        for term in {t for t in text.replace("\t", " ").split(" ") if t} - stop:
            tf[(year, term)] += 1
    df = Counter(term for (_, term) in tf)
    n = len(years)
    return {(y, t): (c, df[t], round(c * math.log10(n / df[t]), 6)) for (y, t), c in tf.items()}, n


@pytest.fixture(scope="module")
def tables(spark):
    h = spark.createDataFrame(list(enumerate(HEADLINES)), "line_no long, raw_line string")
    s = spark.createDataFrame(list(enumerate(STOPWORDS)), "line_no long, raw_line string")
    return parse_headlines(h), parse_stopwords(s)


def test_tfidf_matches_counting(tables):
    heads, stop = tables
    got = {
        (r.year, r.term): (r.tf, r.df, r.weight)
        for r in H.tfidf(heads, H.headline_terms(heads, stop)).collect()
    }
    want, n = tfidf_ref()
    assert n == 4
    assert got.keys() == want.keys()
    for key, (tf, df, w) in want.items():
        assert got[key][:2] == (tf, df)
        assert got[key][2] == pytest.approx(w, abs=1e-9)
    assert ("2011", "open:") in got and ("2011", "open") not in got
    assert ("2014", "Tomatoes") in got and got[("2014", "Tomatoes")][0] == 2


def test_top_terms_and_report(tables):
    heads, stop = tables
    weights = H.tfidf(heads, H.headline_terms(heads, stop))
    top = H.top_terms(weights, k=3)
    want, _ = tfidf_ref()
    by_year = defaultdict(list)
    for (y, t), (_, _, w) in want.items():
        by_year[y].append((-w, t.encode(), t, w))
    got = defaultdict(list)
    for r in top.orderBy("year", "rank").collect():
        got[r.year].append((r.term, r.weight))
    for y, items in by_year.items():
        assert got[y] == [(t, w) for _, _, t, w in sorted(items)[:3]]
    lines = {r.year: r.line for r in H.top_terms_report(top).collect()}
    assert set(lines) == set(by_year)
    for y, line in lines.items():
        year, body = line.split("\t")
        assert year == y
        for item, (term, weight) in zip(body.split(";"), got[y]):
            name, text = item.rsplit(",", 1)
            assert name == term and float(text) == weight
            assert "E" not in text and not (text.endswith("0") and not text.endswith(".0"))


def test_year_totals_keep_stopword_only_years(tables):
    heads, stop = tables
    totals = {r.year: r.total for r in H.term_total_by_year(heads, H.headline_terms(heads, stop)).collect()}
    assert totals["2016"] == 0
    counts = Counter()
    for (y, _), (tf, _, _) in tfidf_ref()[0].items():
        counts[y] += tf
    assert {y: t for y, t in totals.items() if t} == dict(counts)
    assert H.year_count(heads).first().n_years == 4


def test_near_duplicates_pair_repeated_lines(tables):
    heads, _ = tables
    rows = H.near_duplicate_headlines(heads).collect()
    assert [(r.line_no1, r.line_no2, r.year, r.sim) for r in rows] == [(4, 5, "2014", 1.0)]


# Made-up mark lines: ties, 9 against 100, half marks, non-numeric marks,
# field-count errors, CR endings and a repeated line.
MARKS = [
    "s1 C1 90",
    "s2 C1 100",
    "s3 C1 9",
    "s4 C1 90\r",
    "s4 C1 90\r",
    "s5 C2 72.5",
    "s6 C2 absent",
    "s7 C2 NA",
    "s8 C2",
    "s9 C2 70 extra",
    "",
    "s10 C2 -",
    "s11 C2 8O",
    "s12 C3 50",
]


def test_course_rank_numeric_and_by_arrival(spark):
    lines = spark.createDataFrame(list(enumerate(MARKS)), "line_no long, raw_line string")
    ranks = {r.line_no: (r.course, r.rank) for r in M.course_ranks(parse_marks(lines)).collect()}
    assert ranks == {1: ("C1", 1), 0: ("C1", 2), 3: ("C1", 3), 4: ("C1", 4), 2: ("C1", 5), 5: ("C2", 1), 13: ("C3", 1)}
    report = {r.line_no: r.line for r in M.rank_report(M.course_ranks(parse_marks(lines))).collect()}
    assert report[2] == "s3: C1,5"
    avg = {r.course: (r.n, r.avg) for r in M.course_average(parse_marks(lines)).collect()}
    assert avg["C1"] == (5, pytest.approx((90 + 100 + 9 + 90 + 90) / 5))
    top = [(r.rank, r.student) for r in M.top_students(parse_marks(lines), 3).where("course = 'C1'").orderBy("rank").collect()]
    assert top == [(1, "s2"), (2, "s1"), (3, "s4")]


# Made-up nested mark lines: empty list, trailing ';', repeated course,
# non-numeric marks, an item without a comma, a line without a colon.
NESTED = [
    "t1:C1,80;C2,90",
    "t2:C1,70;C1,100;\r",
    "t3:",
    "t4:C2,abc;C3,65.5;;C4",
    "t5 C1,50",
    "t1:C3,20",
]


def test_nested_flatten_and_averages(spark):
    lines = spark.createDataFrame(list(enumerate(NESTED)), "line_no long, raw_line string")
    nested = parse_nested_marks(lines)
    items = sorted(tuple(r) for r in flatten_nested_marks(nested).collect())
    assert items == [
        (0, 1, "t1", "C1", 80.0), (0, 2, "t1", "C2", 90.0),
        (1, 1, "t2", "C1", 70.0), (1, 2, "t2", "C1", 100.0),
        (3, 1, "t4", "C2", None), (3, 2, "t4", "C3", 65.5),
        (5, 1, "t1", "C3", 20.0),
    ]
    avg = {r.course: r.avg for r in M.nested_course_average(flatten_nested_marks(nested)).collect()}
    assert avg == {"C1": pytest.approx(250 / 3), "C2": 90.0, "C3": pytest.approx(42.75)}
    csv = [r.line for r in M.course_average_csv(M.nested_course_average(flatten_nested_marks(nested))).orderBy("seq").collect()]
    assert csv == [f"C1,{repr(250 / 3)}", "C2,90.0", "C3,42.75"]
    students = {r.student: (r.n_marks, r.avg) for r in M.student_average(nested).collect()}
    assert students["t3"] == (0, None)
    assert students["t1"] == (3, pytest.approx(190 / 3))


def test_averages_keep_every_digit(spark):
    marks = spark.createDataFrame(
        [("A", 4e-11), ("A", 4e-11), ("B", 0.123456789012), ("C", 1e30)], "course string, mark double"
    )
    avg = {r.course: r.avg for r in M.course_average(marks).collect()}
    assert avg == {"A": 4e-11, "B": 0.123456789012, "C": 1e30}


def test_marks_end_with_the_field(spark):
    # Made-up marks with a second CR and with a line separator character behind the number.
    lines = spark.createDataFrame([(0, "s1 C1 90\r\r"), (1, "s2 C1 90\u2028"), (2, "s3 C1 90\r")], "line_no long, raw_line string")
    assert [r.line_no for r in parse_marks(lines).collect()] == [2]

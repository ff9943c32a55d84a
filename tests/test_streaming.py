"""Streaming jobs on small made-up line files: batching, restarts and replays."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tessera.plans import similarity as S
from tessera.plans.headlines import headline_terms, term_frequency, tfidf_from_counts, top_terms
from tessera.sources.headlines import parse_headlines
from tessera.sources.tokensets import distinct_records, parse_token_lines
from tessera.streaming import (
    MergedLog,
    checkin_counts_store,
    merge_checkin_counts,
    set_similarity_stream,
    top_terms_stream,
)

# Made-up check-in lines, odd ones included; repeats of a line all count.
CHECKINS = [
    "u1,l1,t", "u1,l1,t", "u1,l2,t", "u2,l1,t", "", "bad", "u2,l3,t", "u3,l2,t",
    "u3,l2,t\r", "u3,l3,t", "u1,*,a,b", ",x,t", "u4,L1,t", "u4, l1 ,t",
]


def land(spark, folder, rows, start, name):
    """Write rows numbered from ``start`` as one Parquet file in the landing folder."""
    table = pa.table(
        {"line_no": pa.array(range(start, start + len(rows)), pa.int64()), "raw_line": pa.array(rows, pa.string())}
    )
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_upsert_ignores_a_replayed_batch(spark):
    root = tempfile.mkdtemp(prefix="tessera-upsert-")
    store = checkin_counts_store(spark, f"{root}/counts")
    lines = spark.createDataFrame(list(enumerate(CHECKINS)), "line_no long, raw_line string")
    first, second = lines.where("line_no < 7"), lines.where("line_no >= 7")
    assert merge_checkin_counts(store, first, 0)
    assert merge_checkin_counts(store, second, 1)
    before = sorted(store.current().collect())
    assert not merge_checkin_counts(store, second, 1)
    assert sorted(store.current().collect()) == before
    valid = [(i, r.split(",", 2)) for i, r in enumerate(CHECKINS)]
    valid = [(i, p) for i, p in valid if len(p) == 3 and p[0] and p[1]]
    counts = Counter((p[0], p[1].rstrip("\r")) for _, p in valid)
    last = {}
    for i, p in valid:
        last[(p[0], p[1])] = i
    assert {(r.user_id, r.loc_id): (r.n, r.last_line_no) for r in before} == {
        k: (n, last[k]) for k, n in counts.items()
    }


def test_merged_log_writes_each_batch_and_few_runs(spark):
    root = tempfile.mkdtemp(prefix="tessera-merged-")

    def store():
        return MergedLog(spark, root, "k long, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), fan=3)

    assert store().current().count() == 0
    for batch in range(14):
        assert store().append(batch, spark.createDataFrame([(0, 1), (batch % 4, 10)], "k long, n long"))
        assert not store().append(batch // 2, spark.createDataFrame([(0, 1000)], "k long, n long"))
    want = Counter({0: 14})
    for batch in range(14):
        want[batch % 4] += 10
    assert {r.k: r.n for r in store().current().collect()} == want
    # 14 batches are 9 + 3 + 1 + 1.
    assert store().runs() == [(0, 8, 2), (9, 11, 1), (12, 12, 0), (13, 13, 0)]
    # A run that was written but not marked, as by a job that died, does not count.
    pq.write_table(pa.table({"k": [0], "n": [1000]}), os.path.join(root, "runs", "stray.parquet"))
    assert {r.k: r.n for r in store().current().collect()} == want


def test_top_terms_stream_survives_restart(spark):
    # Made-up headlines.
    lines = ["20200101,harbour opens new pier", "20210101,old pier closes", "20210203,new mill opens", "20200405,harbour festival", "bad"]
    root = tempfile.mkdtemp(prefix="tessera-terms-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    stop = spark.createDataFrame([("new",)], "word string")
    for part in (slice(0, 2), slice(2, 5)):
        land(spark, landing, lines[part], part.start, f"f{part.start}")
        got = top_terms_stream(spark, landing, stop, f"{root}/state", f"{root}/ck", 2)
    heads = parse_headlines(spark.createDataFrame(list(enumerate(lines)), "line_no long, raw_line string"))
    counts = term_frequency(headline_terms(heads, stop))
    want = top_terms(tfidf_from_counts(counts, heads.select("year").distinct()), 2)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))


# Made-up token-set lines for both collections.
R_LINES = ["1 a b c d", "2 a b", "3 x y z ", "3 x y z ", "r9 bad id", "4 ", "5 q r s t u"]
S_LINES = ["10 a b c d", "11 a b c", "12 x y z w", "13 q r s t", "14 b a", "15 a b c d e"]


@pytest.mark.parametrize("files", [1, 3, 6])
def test_similarity_stream_equals_batch(spark, files):
    root = tempfile.mkdtemp(prefix="tessera-simstream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    step = max(1, len(S_LINES) // files)
    for j in range(0, len(S_LINES), step):
        land(spark, landing, S_LINES[j : j + step], j, f"f{j:03d}")
    r = spark.createDataFrame(list(enumerate(R_LINES)), "line_no long, raw_line string")
    got = set_similarity_stream(spark, r, landing, f"{root}/state", f"{root}/ck", 0.6, files_per_batch=1)
    s = spark.createDataFrame(list(enumerate(S_LINES)), "line_no long, raw_line string")
    r_recs = distinct_records(parse_token_lines(r)).selectExpr("line_no AS rec", "rid", "tokens")
    s_recs = distinct_records(parse_token_lines(s)).selectExpr("line_no AS rec", "rid", "tokens")
    want = S.cross_join_pairs(r_recs, s_recs, 0.6)
    assert sorted(got.collect()) == sorted(want.collect())

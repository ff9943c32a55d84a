"""Similarity jobs on made-up token sets, with results worked out by hand."""

from __future__ import annotations

import pytest

from tessera.functions.text import char_shingles
from tessera.operators.minhash import all_sets_of_pairs
from tessera.operators.setsim import candidate_pairs, first_shared_postings
from tessera.plans import similarity

SETS = "line_no long, rid long, tokens array<string>"


def test_clusters_follow_chains_of_links(spark):
    # 1-2 and 2-3 share 9 of 11 tokens (0.818), 1-3 only 8 of 12; 4 and 5 are equal; 6 is alone.
    a = [f"t{k}" for k in range(12)]
    rows = [
        ("r", 0, 1, a[:10]), ("s", 0, 2, a[1:11]), ("r", 1, 3, a[2:12]),
        ("s", 1, 4, ["x", "y"]), ("s", 2, 5, ["x", "y"]), ("r", 2, 6, ["x", "z"]),
    ]
    got = similarity.clusters(spark.createDataFrame(rows, "side string, " + SETS))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("r", 1, "r", 1), ("r", 3, "r", 1), ("s", 2, "r", 1), ("s", 4, "s", 4), ("s", 5, "s", 4),
    ]


def test_report_is_ordered_by_number(spark):
    pairs = spark.createDataFrame([(10, 2, 0.75), (9, 30, 1.0), (9, 4, 0.666667)], "rid1 long, rid2 long, sim double")
    lines = [r.line for r in similarity.similarity_report(pairs).orderBy("seq").collect()]
    assert lines == ["(9,4)\t0.666667", "(9,30)\t1.0", "(10,2)\t0.75"]


@pytest.mark.parametrize("tau", [0.1234567, 0.000001, 1.0])
def test_every_threshold_is_accepted(spark, tau):
    def sets(rows):
        return spark.createDataFrame(rows, SETS).withColumnRenamed("line_no", "rec")

    left, right = sets([(0, 1, ["a", "b", "c", "d"])]), sets([(0, 7, ["a", "b", "c", "d"]), (1, 8, ["a", "e", "f", "g"])])
    got = {(r.rid1, r.rid2): r.sim for r in similarity.cross_join_pairs(left, right, tau).collect()}
    assert got == ({(1, 7): 1.0} if tau > 0.2 else {(1, 7): 1.0, (1, 8): 0.142857})


def test_found_ids_get_the_similarity_of_their_best_sets(spark):
    left = spark.createDataFrame([(0, 1, list("abcd")), (1, 1, list("wxyz"))], SETS).withColumnRenamed("line_no", "rec")
    right = spark.createDataFrame([(0, 5, list("abce")), (1, 5, list("wxyz"))], SETS).withColumnRenamed("line_no", "rec")
    found = spark.createDataFrame([(1, 5)], "rid_l long, rid_r long")
    assert [tuple(r) for r in similarity.rid_pairs(all_sets_of_pairs(found, left, right, 0.6)).collect()] == [(1, 5, 1.0)]


def test_shingles_are_code_points(spark):
    rows = spark.createDataFrame([("a😀b\nb",), ("a",), ("",), (None,)], "text string")
    got = [r[0] for r in rows.select(char_shingles("text", 2)).collect()]
    assert got == [["a😀", "😀b", "b\n", "\nb"], [], [], []]


def test_prefix_candidates_are_the_pairs_that_share_a_prefix_token(spark):
    def side(rows):
        return spark.createDataFrame([(i, rid, toks.split()) for i, (rid, toks) in enumerate(rows)], "rec long, rid long, tokens array<string>")

    # Records 1 and 7 share several prefix tokens, and record id 1 has two sets.
    r = side([(1, "a b c d e f g h"), (1, "a b x y"), (2, "k l"), (3, "")])
    s = side([(7, "a b c d e f g h"), (8, "x z"), (9, "q"), (9, "k l")])
    rows = similarity.prefixes(r, s).collect()
    want = {(a.rid, b.rid) for a in rows for b in rows if a.side == "r" and b.side == "s" and a.token == b.token}
    assert {(1, 7), (2, 9)} <= want
    assert sorted(map(tuple, similarity.prefix_candidates(r, s).collect())) == sorted(want)


@pytest.mark.parametrize("part", [1, 2, 256])
def test_postings_give_each_pair_once(spark, part):
    left = {1: {1, 2, 3, 70}, 2: {65, 9}, 3: {4}}
    right = {5: {2, 3, 70}, 6: {1, 65, 9}, 7: {8}}

    def posted(sets):
        rows = [(rec, tid) for rec, tids in sets.items() for tid in tids]
        return first_shared_postings(spark.createDataFrame(rows * 2, "rec long, tid long"), part)

    got = sorted(map(tuple, candidate_pairs(posted(left), posted(right), None).collect()))
    want = sorted((a, b) for a in left for b in right if left[a] & right[b])
    assert sorted(set(got)) == want
    assert part < 256 or got == want

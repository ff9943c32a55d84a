"""Operators checked against brute force on small generated inputs."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.text import plain_decimal_6, shortest_double_text
from tessera.operators.components import connected_components
from tessera.operators.minhash import band_candidates, minhash_join
from tessera.operators.ranking import number_rows
from tessera.operators.setsim import SIGNATURE, candidate_pairs, encode, encoded_postings, similarity_join
from tessera.operators.shingles import shingle_overlap


def rounded(shared: int, union: int) -> float:
    """Half-up rounding of shared/union to 6 places, computed exactly."""
    q = Fraction(shared, union) * 10**6
    return float(int(q + Fraction(1, 2))) / 10**6


def jaccard_ref(a, b):
    a, b = set(a), set(b)
    if not a and not b:
        return None
    return rounded(len(a & b), len(a | b))


def random_sets(seed, n, vocab, max_size, base=None):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        if base and rng.random() < 0.4:
            src = rng.choice(base)[1]
            s = set(src)
            for _ in range(rng.randint(0, 3)):
                s.symmetric_difference_update({str(rng.randint(0, vocab))})
        else:
            size = rng.choice([0, 1, 2, 3, 5, 8, 13, 25, max_size])
            # A hot token in about a third of the sets.
            s = {str(int(rng.paretovariate(1.2)) % vocab) for _ in range(size)}
            if rng.random() < 0.33:
                s.add("7")
        out.append((i, sorted(s)))
    return out


@pytest.mark.parametrize("tau", [0.28, 0.5, 0.6, 0.8, 1.0])
def test_cross_join_equals_brute_force(spark, tau):
    left = random_sets(1, 120, 60, 40)
    right = random_sets(2, 120, 60, 40, base=left)
    # The edge case of a 7-token subset of a 25-token set at 0.28 = 7/25.
    big = [f"x{i}" for i in range(25)]
    left.append((1000, big))
    right.append((2000, big[:7]))
    want = {
        (a, b): s
        for a, ta in left
        for b, tb in right
        if (s := jaccard_ref(ta, tb)) is not None and ta and tb and s >= tau
    }
    l = spark.createDataFrame(left, "rec long, tokens array<string>")
    r = spark.createDataFrame(right, "rec long, tokens array<string>")
    got = {(row.rec_l, row.rec_r): row.sim for row in similarity_join(l, r, tau).collect()}
    assert got == want
    if tau == 0.28:
        assert got[(1000, 2000)] == 0.28


def test_self_join_equals_brute_force(spark):
    recs = random_sets(3, 150, 40, 30)
    recs += [(500 + i, s) for i, s in recs[:20]]
    want = {
        (a, b): s
        for a, ta in recs
        for b, tb in recs
        if a < b and ta and tb and (s := jaccard_ref(ta, tb)) >= 0.6
    }
    df = spark.createDataFrame(recs, "rec long, tokens array<string>")
    got = {(row.rec_l, row.rec_r): row.sim for row in similarity_join(df, None, 0.6).collect()}
    assert got == want


@pytest.mark.parametrize("block", [1, 7])
def test_hot_tokens_are_joined_block_by_block(spark, block):
    # Few tokens, so every one of them is in the prefix of many records.
    left, right = random_sets(14, 90, 12, 9), random_sets(15, 90, 12, 9)
    l = spark.createDataFrame(left, "rec long, tokens array<string>")
    r = spark.createDataFrame(right, "rec long, tokens array<string>")

    def brute(one, other, apart):
        pairs = ((a, b, jaccard_ref(x, y)) for a, x in one for b, y in other if x and y and (a < b or not apart))
        return {(a, b, s) for a, b, s in pairs if s >= 0.6}

    for other, want in ((r, brute(left, right, False)), (None, brute(left, left, True))):
        got = similarity_join(l, other, 0.6, block=block).select("rec_l", "rec_r", "sim").collect()
        assert set(map(tuple, got)) == want and len(got) == len(want)


def test_signatures_rule_out_most_candidates(spark):
    # Every record shares its rarest token with all others, so prefixes alone rule out nothing.
    rows = [(k, ["rare", *(f"t{(k * 7 + j * j) % 60}" for j in range(12))]) for k in range(120)]
    sets = spark.createDataFrame([(k, sorted(set(t))) for k, t in rows], "rec long, tokens array<string>")
    order = spark.createDataFrame([("rare", 1), *((f"t{j}", j + 2) for j in range(60))], "token string, tid long")
    postings = encoded_postings(encode(sets, order), 0.6).persist()
    without = candidate_pairs(postings.drop(*SIGNATURE), None, 0.6).count()
    assert candidate_pairs(postings, None, 0.6).count() < without / 3


def test_join_does_not_depend_on_partitioning(spark):
    left = spark.createDataFrame(random_sets(4, 100, 30, 20), "rec long, tokens array<string>")
    right = spark.createDataFrame(random_sets(5, 100, 30, 20), "rec long, tokens array<string>")
    one = sorted(similarity_join(left.repartition(1), right.repartition(1), 0.5).collect())
    many = sorted(similarity_join(left.repartition(7), right.repartition(5), 0.5).collect())
    assert one == many


def test_minhash_finds_a_subset_with_high_recall(spark):
    left = random_sets(6, 300, 200, 40)
    right = random_sets(7, 300, 200, 40, base=left)
    l = spark.createDataFrame(left, "rec long, tokens array<string>")
    r = spark.createDataFrame(right, "rec long, tokens array<string>")
    exact = {(x.rec_l, x.rec_r): x.sim for x in similarity_join(l, r, 0.6).collect()}
    approx = {(x.rec_l, x.rec_r): x.sim for x in minhash_join(l, r, 0.6).collect()}
    assert approx.items() <= exact.items()
    high = [k for k, s in exact.items() if s >= 0.8]
    assert sum(k in approx for k in high) >= 0.95 * len(high)
    assert len(approx) >= 0.8 * len(exact)


def test_chance_meetings_in_a_band_are_no_candidates(spark):
    # All sets share the token 7 and little else, so with one value a band many meet by chance.
    rows = [(k, ["7", *(f"{k}-{j}" for j in range(9))]) for k in range(60)]
    sets = spark.createDataFrame(rows, "rec long, tokens array<string>")
    found = band_candidates(sets, sets, 0.6, 20, 1)
    assert {tuple(r) for r in found.collect()} == {(k, k) for k in range(60)}


def test_number_rows_spreads_a_hot_group(spark):
    rng = random.Random(8)
    rows = [(i, "hot" if rng.random() < 0.6 else f"g{rng.randint(0, 20)}", rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, grp string, v long").repartition(6)
    got = {
        r.id: r.position
        for r in number_rows(df, [F.col("v").desc(), F.col("id").asc()], ["grp"]).collect()
    }
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        want.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert got == want
    overall = number_rows(df, [F.col("id").asc()]).collect()
    assert sorted((r.id, r.position) for r in overall) == [(i, i + 1) for i in range(3000)]


def test_connected_components_equal_union_find(spark):
    rng = random.Random(9)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def overlap_ref(a, b, k):
    ga = [a[i : i + k] for i in range(len(a) - k + 1)] if a else []
    gb = [b[i : i + k] for i in range(len(b) - k + 1)] if b else []
    same = sum(1 for x in ga for y in gb if x == y)
    return same, len(ga) * len(gb) - same


@pytest.mark.parametrize("k", [2, 3])
def test_shingle_overlap_equals_nested_loop(spark, k):
    # Made-up texts: empty, one character, repeats, accents, emoji, other scripts.
    texts = [(1, "aaaa"), (2, ""), (3, "a"), (4, None), (5, "the cat sat on the mat"),
             (6, "thé cat sät 🙂🙂 on"), (7, "日本語のテキスト日本"), (8, "at at at")]
    pairs = [(i, a, b) for i, (a, b) in enumerate(
        [(1, 1), (1, 8), (5, 6), (6, 5), (2, 5), (3, 3), (4, 5), (7, 7), (5, 99), (8, 5), (5, 8)])]
    t = spark.createDataFrame(texts, "id long, text string")
    p = spark.createDataFrame(pairs, "pair_id long, id1 long, id2 long")
    got = {r.pair_id: (r.same, r.different) for r in shingle_overlap(p, t, k).collect()}
    body = dict(texts)
    want = {i: overlap_ref(body.get(a), body.get(b), k) for i, a, b in pairs}
    assert got == want
    if k == 2:
        assert got[0] == (9, 0)


@pytest.mark.parametrize("k", [2, 3])
def test_shingle_overlap_moves_texts_not_shingles(spark, k):
    t = spark.createDataFrame([(1, "abcabc"), (2, "bcabca")], "id long, text string")
    p = spark.createDataFrame([(0, 1, 2)], "pair_id long, id1 long, id2 long")
    plan = shingle_overlap(p, t, k)._jdf.queryExecution().toString()
    assert "Generate" not in plan  # no row for each shingle


def test_shingle_overlap_of_long_texts(spark):
    n = 400_000
    t = spark.createDataFrame([(1, "a" * n), (2, "ab" * n), (3, "b")], "id long, text string")
    p = spark.createDataFrame([(0, 1, 1), (1, 1, 2), (2, 2, 2), (3, 3, 1)], "pair_id long, id1 long, id2 long").coalesce(1)
    got = {r.pair_id: r.same for r in shingle_overlap(p, t).collect()}
    assert got == {0: (n - 1) ** 2, 1: 0, 2: n**2 + (n - 1) ** 2, 3: 0}


def test_number_text(spark):
    rng = random.Random(10)
    values = [1.0, 0.0, 2 / 3, 1 / 3000, 5e-4, 1e-7, 123456789.0, 1.5e7, 0.1, 86.66666666666667, 1e22, 2.5e-10]
    values += [rng.random() * 10 ** rng.randint(-8, 9) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(shortest_double_text("x").alias("t")).collect()]
    for v, text in zip(values, got):
        assert "E" not in text and "e" not in text
        assert float(text) == v
        want = np.format_float_positional(v, unique=True)
        want = want + "0" if want.endswith(".") else want
        assert text == want
    six = [r.t for r in spark.createDataFrame([(0.0,), (1.5,), (2.557507,), (0.000001,), (12.0,)], "x double")
           .select(plain_decimal_6("x").alias("t")).collect()]
    assert six == ["0.0", "1.5", "2.557507", "0.000001", "12.0"]


def test_small_helpers(spark):
    from tessera.functions.sets import tfidf_weight, top_k_in_array
    from tessera.operators.ranking import sort_within_key
    from tessera.plans.headlines import term_entries

    df = spark.createDataFrame([(3, 19, 1), (5, 19, 19), (2, 19, 3)], "tf long, n long, df long")
    assert [r.w for r in df.select(tfidf_weight("tf", "n", "df").alias("w")).collect()] == [
        round(3 * np.log10(19), 6), 0.0, round(2 * np.log10(19 / 3), 6)]
    items = spark.createDataFrame(
        [([("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", 0.5)],)], "items array<struct<term:string,weight:double>>"
    )
    top = items.select(top_k_in_array("items", 3).alias("t")).first().t
    assert [(x.term, x.weight) for x in top] == [("c", 2.0), ("a", 1.0), ("b", 1.0)]
    rows = spark.createDataFrame([(i % 3, i) for i in range(30)], "k long, v long")
    parts = sort_within_key(rows, ["k"], [F.col("v").desc()]).rdd.glom().collect()
    for part in parts:
        keys = [r.k for r in part]
        assert keys == sorted(keys)
        for k in set(keys):
            vs = [r.v for r in part if r.k == k]
            assert vs == sorted(vs, reverse=True) and len(vs) == 10
    terms = spark.createDataFrame([(1, "2001", "a"), (1, "2001", "b"), (2, "2002", "a")], "line_no long, year string, term string")
    assert sorted(tuple(r) for r in term_entries(terms).collect()) == [
        (1, "2001", "a", 1), (1, "2001", "b", 1), (2, "2002", "a", 1)]

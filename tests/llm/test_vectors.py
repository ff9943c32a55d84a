"""Vector compression and whitening against plain NumPy, on tables with odd vectors."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from tessera.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string, x string, n string"


def made_up_rows(n=700, width=16, seed=5):
    """Invented vectors in clusters, with null, broken, short, empty and repeated ones."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((9, width))
    rows = []
    for k in range(n):
        vector = (centres[k % 9] * 0.3 + random.standard_normal(width) * np.linspace(0.3, 0.05, width)).astype(np.float32)
        rows.append((int(k * 7 % 1009), vector.tolist(), [0, 1, None][k % 3] if k % 2 else 0))
    rows += [rows[3]] * 200
    rows += [(-1, None, 1), (-2, [], 1), (-3, [0.5] * 3, 1), (-4, [math.nan] * width, None), (-5, [0.1] * (width - 1) + [None], 2)]
    rows += [(-6, [math.inf] * width, 2), (5000, [3.0] * width, 77)]
    return [(*r, "a", "b", "c") for r in rows]


def whole(rows):
    return [r for r in rows if r[1] and len(r[1]) == 16 and all(v is not None and math.isfinite(v) for v in r[1])]


def brute_codes(rows):
    """Every part against every entry."""
    rows = sorted(whole(rows), key=lambda r: (r[0], np.floor(np.array(r[1]) * 1024).tolist()))
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64).reshape(len(rows), 4, -1)
    books = x[:256].transpose(1, 0, 2).copy()
    for last in [False] * 4 + [True]:
        apart = ((x[:, :, None] - books[None]) ** 2).sum(3)
        entry = apart.argmin(2)
        if not last:
            for part in range(4):
                for e in set(entry[:, part]):
                    own = x[entry[:, part] == e, part]
                    books[part, e] = own.sum(0) // len(own)
    errors = apart.min(2).sum(1).tolist()
    by_label = {label: sum(e for r, e in zip(rows, errors, strict=True) if r[2] == label) for label in {r[2] for r in rows}}
    digest = sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return [(r[0], bytes(c.tolist()).hex(), e, by_label[r[2]], digest) for r, c, e in zip(rows, entry, errors, strict=True)]


@pytest.mark.parametrize("n", [700, 40])
def test_vector_codes_equal_brute_force(spark, n):
    rows = made_up_rows(n)
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted(brute_codes(rows))


def test_nearest_entry_takes_the_lower_index_of_equal_ones():
    nearest = vector_codes.NearestEntry(np.array([[8, 0], [0, 0], [0, 0], [300, 0]]))
    entry, squared = nearest.find(np.array([[4, 0], [1, 0], [301, 2], [-40_000, 0]]))
    assert (entry.tolist(), squared.tolist()) == ([0, 1, 3, 1], [16, 1, 5, 1_600_000_000])


def test_whitening_equals_a_full_decomposition(spark):
    rows = made_up_rows()
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=8).collect()
    kept = whole(rows)
    x = np.floor(np.array([r[1] for r in kept]) * 1024).astype(np.int64)
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = np.abs((x - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    assert len(got) == n
    assert sorted((r["vec_id"], int(r["deviation"]), r["n"]) for r in got) == sorted(
        (r[0], int(d), n) for r, d in zip(kept, ((n * x - sums) ** 2).sum(1), strict=True)
    )
    by_id = {r[0]: w for r, w in zip(kept, wanted, strict=True)}
    for row in got:
        assert np.abs(row["whitened"]) == pytest.approx(by_id[row["vec_id"]], abs=1e-8)
        assert row["explained"] == pytest.approx(values[::-1][:8] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9


def test_components_of_difficult_matrices():
    random = np.random.default_rng(1)
    turn = np.linalg.qr(random.standard_normal((12, 12)))[0]
    for values in ([5.0] * 12, [9, 9, 9, 1, 1, 0.5, 0, 0, 0, 0, 0, 0], [1, 1 - 1e-9, 1 - 2e-9, *[1e-6] * 9], [1e12, *[1.0] * 11]):
        made = turn @ np.diag(values) @ turn.T
        made = (made + made.T) / 2
        found, axes = whitening.leading_components(made, 8)
        assert len(found) == min(8, np.count_nonzero(values))
        assert found == pytest.approx(np.array(values)[: len(found)], rel=1e-9, abs=max(values) * 1e-12)
        assert axes @ axes.T == pytest.approx(np.eye(len(found)), abs=1e-9)
        assert np.abs(made @ axes.T - axes.T * found).max() < 1e-10 * max(values)
    swap = np.array([[0.0, 2.0], [2.0, 0.0]])
    assert [whitening.count_above(swap, s) for s in (-3, 0, 3)] == [2, 1, 0]


def test_vectors_without_variance_and_empty_tables(spark):
    alike = spark.createDataFrame([(k, [0.5] * 8, k, "", "", "") for k in range(5)], SCHEMA)
    assert [r["whitened"] for r in whitening.whiten(alike).collect()] == [[]] * 5
    assert {(r["code"], r["error"]) for r in vector_codes.compress_vectors(alike).collect()} == {("00000000", 0)}
    for frame in (alike.limit(0), spark.createDataFrame([(1, None, 1, "", "", "")], SCHEMA)):
        assert whitening.whiten(frame).count() == 0
        assert vector_codes.compress_vectors(frame).count() == 0


def test_deviations_beyond_64_bits_are_exact():
    x = np.array([[3, -4], [100, 7]])
    found = whitening._deviations(x, 10**10, [5, 6]).to_pylist()
    assert list(map(int, found)) == [sum((10**10 * int(v) - s) ** 2 for v, s in zip(row, (5, 6), strict=True)) for row in x]

"""Column expressions over sets held as arrays."""

from __future__ import annotations

import math
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col

SCORE_SCALE = 6


def round_score(c: Column | str) -> Column:
    """Half-up rounding to 6 places (Spark rounds the decimal value, half up)."""
    return F.round(col(c), SCORE_SCALE)


def jaccard(a: Column | str, b: Column | str) -> Column:
    """|A ∩ B| / |A ∪ B| of two arrays of distinct elements; null if both are empty."""
    a, b = col(a), col(b)
    shared = F.size(F.array_intersect(a, b))
    return F.try_divide(shared, F.size(a) + F.size(b) - shared)


def jaccard_from_overlap(shared: Column, size_a: Column, size_b: Column) -> Column:
    return F.try_divide(shared, size_a + size_b - shared)


def lowered_threshold(tau: float) -> Decimal:
    """The threshold used for filtering when scores are rounded before the test.

    A pair passes when round(sim, 6) >= tau, i.e. for sims a little below tau.
    Filters therefore use tau - 1e-6, cut to 6 places, which is below every passing sim.
    """
    if not (Decimal(0) < Decimal(str(tau)) <= Decimal(1)):
        raise ValueError(f"threshold must lie in (0, 1], got {tau}")
    lowered = (Decimal(str(tau)) - Decimal("0.000001")).quantize(Decimal("0.000001"), ROUND_FLOOR)
    return max(lowered, Decimal(0))


_SCALE = 10**SCORE_SCALE


def _scaled_threshold(tau: float) -> int:
    """t = tau - 1e-6 as an integer count of millionths (t = T / 10^6 exactly)."""
    return int(lowered_threshold(tau) * _SCALE)


def prefix_length(size: Column, tau: float) -> Column:
    """Prefix size p = n - ceil(n * t) + 1 with t = tau - 1e-6, exact in decimal.

    Any two sets with Jaccard >= t share a token among their first p tokens
    under any common total order of tokens.
    """
    t = lowered_threshold(tau)
    need = F.ceil(size.cast("decimal(20,0)") * F.lit(t).cast("decimal(8,6)")).cast("long")
    return size - need + 1


def length_compatible(size_a: Column, size_b: Column, tau: float) -> Column:
    """Necessary condition for Jaccard >= t: min(|A|, |B|) >= t * max(|A|, |B|)."""
    big_t = _scaled_threshold(tau)
    return F.least(size_a, size_b).cast("long") * _SCALE >= F.greatest(size_a, size_b).cast("long") * big_t


def position_compatible(
    size_a: Column, pos_a: Column, size_b: Column, pos_b: Column, tau: float
) -> Column:
    """Positional filter for a shared prefix token at 1-based places ``pos_a``, ``pos_b``.

    If this token is the pair's first common one in the global order, at most
    ``1 + min(|A| - pos_a, |B| - pos_b)`` tokens are shared, while Jaccard >= t
    needs ``t / (1 + t) * (|A| + |B|)``. A qualifying pair always passes at its
    first common token, so rows failing here can be dropped before the pairs
    are de-duplicated. Exact integer arithmetic: (1 + t) * room >= t * (|A| + |B|).
    """
    return overlap_compatible(F.least(size_a - pos_a, size_b - pos_b) + 1, size_a, size_b, tau)


def overlap_compatible(shared: Column, size_a: Column, size_b: Column, tau: float) -> Column:
    """Whether two sets that share at most ``shared`` tokens can reach Jaccard >= t."""
    big_t = _scaled_threshold(tau)
    return shared.cast("long") * (_SCALE + big_t) >= (size_a + size_b).cast("long") * big_t


def length_band(size: Column, tau: float) -> Column:
    """Geometric size band: floor(log(n) / w) with w a hair wider than log(1 / t).

    Two sets whose sizes pass ``length_compatible`` differ by less than one
    band width in log size, so their bands differ by at most one; the extra
    width (one part in a billion) absorbs floating-point error.
    """
    if not lowered_threshold(tau):
        return F.lit(0).cast("long")
    width = math.log(1 / float(lowered_threshold(tau))) * (1 + 1e-9)
    return F.floor(F.log(size.cast("double")) / F.lit(width)).cast("long")


def tfidf_weight(tf: Column | str, n_groups: Column | str, df: Column | str) -> Column:
    """``round(tf * log10(N / df), 6)``: raw counts, base-10 log, no smoothing; 0 when df = N."""
    return round_score(col(tf) * F.log10(col(n_groups) / col(df)))


def top_k_in_array(items: Column | str, k: int, score: str = "weight", name: str = "term") -> Column:
    """The first k structs of an array, by ``score`` descending then ``name`` ascending."""
    if k < 1:
        raise ValueError("k must be at least 1")

    def compare(a: Column, b: Column) -> Column:
        return (
            F.when(a[score] > b[score], -1)
            .when(a[score] < b[score], 1)
            .when(a[name] < b[name], -1)
            .when(a[name] > b[name], 1)
            .otherwise(0)
        )

    return F.slice(F.array_sort(col(items), compare), 1, k)

"""Character-shingle operators over a text table ``id, text``."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import char_shingles
from tessera.runtime import materialize

# Characters whose shingles are counted at a time.
CHARACTERS = 1 << 20


def shingle_positions(texts: DataFrame, k: int = 2) -> DataFrame:
    """Every overlapping k-shingle with its 1-based start: ``id, pos, shingle``."""
    return texts.select(
        "id", F.posexplode(char_shingles("text", k)).alias("_p", "shingle")
    ).select("id", (F.col("_p") + 1).cast("long").alias("pos"), "shingle")


def shingle_counts(texts: DataFrame, k: int = 2) -> DataFrame:
    """``id, shingle, c``: how often each shingle occurs in each text."""
    return (
        texts.select("id", F.explode(char_shingles("text", k)).alias("shingle"))
        .groupBy("id", "shingle")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def shingle_totals(texts: DataFrame, k: int = 2) -> DataFrame:
    """``id, total``: the number of shingle positions of each text."""
    n = F.greatest(F.coalesce(F.length("text"), F.lit(0)) - (k - 1), F.lit(0)).cast("long")
    return texts.groupBy("id").agg(F.sum(n).alias("total"))


def _matching_positions(a: pa.Array, b: pa.Array, k: int) -> np.ndarray:
    """For each row, how many pairs of a position in texts ``a`` and one in texts ``b`` have the same k-shingle."""
    rows = len(a)
    texts = [*a.flatten().to_pylist(), *b.flatten().to_pylist()]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    # The rows of ``a`` are numbered from 0, those of ``b`` go on from there.
    owners = np.repeat(np.arange(2 * rows), np.concatenate([pc.list_value_length(c).to_numpy(False) for c in (a, b)]))
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    starts = np.flatnonzero(np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points)) >= k)
    codes = np.zeros(len(starts), np.int64)
    for i in range(k):
        if i > 2:
            # Three characters fill 63 bits; renumbered, the shingles so far leave room for the next one.
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes << 21 | points[starts + i]
    codes = np.unique(codes, return_inverse=True)[1]
    owner, n = np.repeat(owners, lengths)[starts], len(starts) + 1
    of_a = owner < rows
    found_a, count_a = np.unique(owner[of_a] * n + codes[of_a], return_counts=True)
    found_b, count_b = np.unique((owner[~of_a] - rows) * n + codes[~of_a], return_counts=True)
    both, at_a, at_b = np.intersect1d(found_a, found_b, assume_unique=True, return_indices=True)
    same = np.zeros(rows, np.int64)
    np.add.at(same, both // n, count_a[at_a] * count_b[at_b])
    return same


def _same_positions(k: int):
    """A function of two columns of texts, ``array<string>`` each: see :func:`_matching_positions`."""

    def same(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
        # Rows are taken together up to a number of characters, so that long texts need no more memory.
        part = np.cumsum(sizes.to_numpy(False)) // CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(a)]
        found = [_matching_positions(a[i:j], b[i:j], k) for i, j in pairwise(cuts)]
        return pa.array(np.concatenate(found), pa.int64())

    return F.arrow_udf(same, "long")


def shingle_overlap(pairs: DataFrame, texts: DataFrame, k: int = 2) -> DataFrame:
    """For each pair ``pair_id, id1, id2``: matching and differing shingle position pairs.

    ``same = Σ_g cA(g)·cB(g)`` and ``different = nA·nB − same``. The two texts of a
    pair are brought together whole and their shingles counted there, so what is moved
    are the texts of the listed pairs, never a row for each shingle. Pairs with nothing
    in common, or naming a missing text, get ``same = 0``.
    """
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    # The written size of the texts decides how they are joined.
    known = materialize(
        texts.where(F.col("id").isNotNull()).groupBy("id").agg(
            F.collect_list("text").alias("texts"),
            F.sum(length).alias("size"),
            F.sum(F.greatest(length - (k - 1), F.lit(0))).alias("n"),
        )
    )
    out = pairs.select("pair_id", "id1", "id2")
    for i in ("1", "2"):
        out = out.join(known.select(*(F.col(c).alias(f"{c}{i}") for c in known.columns)), f"id{i}", "left")
    empty, zero = F.array().cast("array<string>"), F.lit(0).cast("long")
    size = F.coalesce("size1", zero) + F.coalesce("size2", zero)
    out = out.withColumn("same", _same_positions(k)(F.coalesce("texts1", empty), F.coalesce("texts2", empty), size))
    different = F.coalesce("n1", zero) * F.coalesce("n2", zero) - F.col("same")
    return out.select("pair_id", "id1", "id2", "same", different.alias("different"))

"""Approximate set-similarity join by MinHash locality-sensitive hashing.

Each record gets ``bands × rows`` MinHash values, each the minimum over its
tokens of a 64-bit hash seeded by the value's index (generated code, with the
minima taken as a partial aggregate). Records sharing all ``rows`` values of some band become candidates;
every candidate is then verified exactly, so the result never holds a wrong
pair, only possibly misses some. Most records that share a band by chance are told
apart where they meet, by their sizes and a signature of 256 bits, so the pairs that
are moved and verified grow with the result and not with the square of the input.

A pair with Jaccard s becomes a candidate with probability
``1 - (1 - s^rows)^bands``; with the defaults (20 bands of 3) that is 0.992
at s = 0.6 and above 0.9999 at s = 0.8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.sets import length_compatible
from tessera.operators.setsim import SIGNATURE, signature_compatible, verify_pairs

DEFAULT_BANDS = 20
DEFAULT_ROWS = 3

BAND_SIGNATURE = SIGNATURE[:4]


def band_keys(records: DataFrame, bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS, seed: int = 0) -> DataFrame:
    """``rec, band, bucket, size`` and signature for every non-empty record and band.

    Tokens are exploded so the ``bands * rows`` seeded hashes are computed by
    generated code, and the per-record minimum is a partial aggregate: a
    record's tokens sit in one task, so only one row of minima per record is
    shuffled.
    """
    n = bands * rows
    exploded = records.select("rec", F.explode("tokens").alias("token"))
    place = F.pmod(F.xxhash64("token"), F.lit(64 * len(BAND_SIGNATURE)))
    bit = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    hashed = exploded.withColumn("place", place).select(
        "rec",
        *[F.when(F.floor(F.col("place") / 64) == i, bit).otherwise(F.lit(0).cast("long")).alias(c) for i, c in enumerate(BAND_SIGNATURE)],
        *[F.xxhash64(F.lit(seed * 1_000_003 + i), F.col("token")).alias(f"h{i}") for i in range(n)]
    )
    minima = hashed.groupBy("rec").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.bit_or(c).alias(c) for c in BAND_SIGNATURE],
        *[F.min(f"h{i}").alias(f"m{i}") for i in range(n)],
    )
    keyed = F.array(
        *[
            F.struct(
                F.lit(j).alias("band"),
                F.xxhash64(F.lit(j), *[F.col(f"m{i}") for i in range(j * rows, (j + 1) * rows)]).alias("bucket"),
            )
            for j in range(bands)
        ]
    )
    kept = ["rec", "size", *BAND_SIGNATURE]
    return minima.select(*kept, F.explode(keyed).alias("b")).select(*kept, "b.band", "b.bucket")


def _as_sets(records: DataFrame) -> DataFrame:
    """Records in the form the exact check takes, with the tokens themselves as ids."""
    keep = [c for c in records.columns if c not in ("rec", "tokens")]
    return records.select("rec", *keep, F.size("tokens").alias("size"), F.col("tokens").alias("ids"))


def band_candidates(left: DataFrame, right: DataFrame, tau: float, bands: int, rows: int, seed: int = 0) -> DataFrame:
    """Distinct ``rec_l, rec_r`` that share a band and that sizes and signatures do not rule out."""
    l, r = (
        band_keys(side, bands, rows, seed).select("band", "bucket", *(F.col(c).alias(f"{c}{s}") for c in ("rec", "size", *BAND_SIGNATURE)))
        for side, s in ((left, "_l"), (right, "_r"))
    )
    possible = length_compatible(F.col("size_l"), F.col("size_r"), tau) & signature_compatible(tau, BAND_SIGNATURE)
    return l.join(r, ["band", "bucket"]).where(possible).select("rec_l", "rec_r").distinct()


def minhash_join(
    left: DataFrame,
    right: DataFrame,
    tau: float,
    bands: int = DEFAULT_BANDS,
    rows: int = DEFAULT_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Verified pairs found through shared MinHash bands (see module docs)."""
    return verify_pairs(band_candidates(left, right, tau, bands, rows, seed), _as_sets(left), _as_sets(right), tau)


def all_sets_of_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame, tau: float) -> DataFrame:
    """Verified pairs of every set of ``rid_l`` with every set of ``rid_r``, for the ids in ``pairs``.

    A record id may have several sets of which the bands found only some.
    """
    cands = (
        pairs.select("rid_l", "rid_r").distinct()
        .join(left.select(F.col("rid").alias("rid_l"), F.col("rec").alias("rec_l")), "rid_l")
        .join(right.select(F.col("rid").alias("rid_r"), F.col("rec").alias("rec_r")), "rid_r")
        .select("rec_l", "rec_r").distinct()
    )
    return verify_pairs(cands, _as_sets(left), _as_sets(right), tau)

"""Exact set-similarity joins with prefix filtering.

Records are rows with a unique key column ``rec`` and an array column
``tokens`` of distinct tokens. A pair qualifies when its Jaccard similarity,
rounded half-up to 6 places, is at least ``tau``.

Plan (all DataFrame operations, no Python per row):

1. Count each token's records and number the tokens rarest first (count, then
   token). The number (``tid``) is the token's place in this global order.
2. Re-encode each record as the sorted array of its token numbers, so its
   rarest tokens come first and set operations work on integers.
3. Each record posts only its first ``p = n - ceil(n * t) + 1`` numbers
   (``t = tau - 1e-6``); two sets with Jaccard >= t must share one of them.
4. Equi-join the postings on the token number (plus optional group columns),
   keeping only pairs whose sizes, token positions and signatures still allow
   the threshold, and de-duplicate the candidate ids. Ids and signatures are
   shuffled here, never token arrays. A signature holds 512 bits, one set for
   each token; a bit that only one record has is a token that the other lacks,
   which bounds what the two can share.
5. Join the encoded arrays back to the distinct candidates and verify exactly.

Hot tokens sort last, so they rarely reach a prefix. The postings of a token that
is still shared by many prefixes are dealt into blocks on both sides, and every
block meets every other in a join key of its own. So no task gets a whole hot
token, and no candidate is ever dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.sets import (
    jaccard_from_overlap,
    length_band,
    length_compatible,
    overlap_compatible,
    position_compatible,
    prefix_length,
    round_score,
)
from tessera.operators.ranking import number_rows
from tessera.runtime import materialize

SIGNATURE_WORDS = 8
SIGNATURE = [f"_sig{i}" for i in range(SIGNATURE_WORDS)]

# Postings of one join key on one side that a task pairs with as many others.
POSTING_BLOCK = 1024

# Tokens of a record that are listed beside each of its postings, about.
TOKEN_PART = 256


def token_frequency(*record_sets: DataFrame) -> DataFrame:
    """``token, n``: the number of records (over all inputs) whose set holds the token."""
    exploded = None
    for records in record_sets:
        e = records.select(F.explode("tokens").alias("token"))
        exploded = e if exploded is None else exploded.unionByName(e)
    return exploded.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def token_order(freq: DataFrame) -> DataFrame:
    """``token, n, tid``: tokens numbered 1.. rarest first, ties by token."""
    return number_rows(freq, [F.col("n").asc(), F.col("token").asc()], name="tid")


def order_tokens(records: DataFrame, freq: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each record's tokens reordered rarest first (count, then token).

    Returns ``rec, *keep, tokens``; a record with no tokens keeps an empty array.
    """
    ex = records.select("rec", *keep, F.explode_outer("tokens").alias("token"))
    ex = ex.join(freq, "token", "left")
    item = F.when(F.col("token").isNotNull(), F.struct("n", "token"))
    return ex.groupBy("rec", *keep).agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda x: x["token"]).alias("tokens")
    )


def prefix_postings(
    records: DataFrame, freq: DataFrame, tau: float, keep: Sequence[str] = ()
) -> DataFrame:
    """The prefix tokens of every record as text: ``rec, *keep, size, pos, token``.

    ``pos`` is the token's 1-based place in the record's rare-first order; only
    places up to the prefix length for ``tau`` are kept. Empty sets post nothing.
    The window is per record, so no group is larger than one record.
    """
    ex = records.select(
        "rec", *keep, F.size("tokens").alias("size"), F.explode("tokens").alias("token")
    ).join(freq, "token")
    w = Window.partitionBy("rec").orderBy("n", "token")
    return (
        ex.withColumn("pos", F.row_number().over(w).cast("long"))
        .where(F.col("pos") <= prefix_length(F.col("size"), tau))
        .select("rec", *keep, "size", "pos", "token")
    )


def encode(records: DataFrame, order: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records as ``rec, *keep, size, ids`` and signature: the sorted numbers of their known tokens.

    ``size`` counts all tokens. Tokens missing from ``order`` get no number;
    they can match nothing, and they count as the rarest of all (before every
    numbered token), which extends the order without changing it. Records with
    no numbered token are dropped, since they can match nothing.
    """
    ex = records.select(
        "rec", *keep, F.size("tokens").alias("size"), F.explode("tokens").alias("token")
    ).join(order.select("token", "tid"), "token")
    bit = F.expr("shiftleft(1L, CAST(tid % 64 AS INT))")
    word = F.shiftright("tid", 6) % SIGNATURE_WORDS
    signature = [
        F.coalesce(F.bit_or(F.when(word == i, bit)), F.lit(0).cast("long")).alias(name) for i, name in enumerate(SIGNATURE)
    ]
    return ex.groupBy("rec", *keep, "size").agg(F.array_sort(F.collect_list("tid")).alias("ids"), *signature)


def encoded_postings(encoded: DataFrame, tau: float, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix postings ``rec, *keep, size, pos, tid`` and signature of encoded records."""
    unseen = F.col("size") - F.size("ids")
    known_in_prefix = F.greatest(prefix_length(F.col("size"), tau) - unseen, F.lit(0))
    return encoded.select(
        "rec",
        *keep,
        "size",
        *SIGNATURE,
        unseen.alias("_unseen"),
        F.posexplode(F.slice("ids", 1, known_in_prefix.cast("int"))).alias("_i", "tid"),
    ).select("rec", *keep, "size", *SIGNATURE, (F.col("_unseen") + F.col("_i") + 1).alias("pos"), "tid")


def first_shared_postings(tokens: DataFrame, part: int = TOKEN_PART) -> DataFrame:
    """Postings ``rec, tid, earlier, earlier_bits, parts`` of the distinct rows of ``tokens`` (rec, tid).

    ``earlier`` lists the record's smaller numbers, so two records can tell whether a token is
    the first that they share; ``earlier_bits`` has a bit for each, which answers that for most
    pairs. Records of more than about ``part`` tokens are cut into ``parts``, each with lists of its own.
    """
    tokens = tokens.select("rec", "tid").distinct()
    parts = tokens.groupBy("rec").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    lists = (
        tokens.join(parts, "rec")
        .groupBy("rec", "parts", F.pmod(F.xxhash64("tid"), "parts").alias("_part"))
        .agg(F.array_sort(F.collect_list("tid")).alias("_tids"))
    )
    posted = lists.select("rec", "parts", "_tids", F.posexplode("_tids").alias("_i", "tid"))
    bits = F.expr("aggregate(earlier, 0L, (bits, t) -> bits | shiftleft(1L, CAST(t % 64 AS INT)))")
    return posted.select("rec", "tid", F.slice("_tids", F.lit(1), F.col("_i")).alias("earlier"), "parts").withColumn("earlier_bits", bits)


def signature_compatible(tau: float, signature: Sequence[str] = SIGNATURE) -> Column:
    """Necessary condition for the threshold on the signatures of a pair ``_l``, ``_r``.

    A token whose bit the other record lacks is not shared, and different bits are different tokens.
    """
    def missing(one: str, other: str) -> Column:
        words = [F.bit_count(F.col(f"{s}{one}").bitwiseAND(F.bitwise_not(f"{s}{other}"))) for s in signature]
        return reduce(add, words)

    shared = F.least(F.col("size_l") - missing("_l", "_r"), F.col("size_r") - missing("_r", "_l"))
    return overlap_compatible(shared, F.col("size_l"), F.col("size_r"), tau)


def _deal_hot_keys(l: DataFrame, r: DataFrame, on: Sequence[str], block: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """Deal the rows of join keys with more than ``block`` rows on a side into a grid of blocks.

    ``on`` names the key columns without their suffixes ``_l`` and ``_r``. Each row of a hot
    key goes to one block of its own side, by a hash of its record, and meets every block of
    the other. Returns both sides and the key columns to join on.
    """
    keys = [f"_hot_{c}" for c in on]

    def tagged(side: DataFrame, suffix: str) -> DataFrame:
        return side.select(*[F.col(f"{c}{suffix}").alias(k) for c, k in zip(on, keys, strict=True)], F.lit(suffix).alias("_side"))

    counts = tagged(l, "_l").union(tagged(r, "_r")).groupBy(*keys)
    counts = counts.agg(*(F.count_if(F.col("_side") == s).alias(f"_n{s}") for s in ("_l", "_r")))
    hot = counts.where((F.greatest("_n_l", "_n_r") > block) & (F.least("_n_l", "_n_r") > 0))
    # At most one row for every ``block`` postings; its written size decides how it is joined.
    hot = materialize(hot.select(*keys, *[F.ceil(F.col(f"_n{s}") / block).cast("int").alias(f"_blocks{s}") for s in ("_l", "_r")]))
    if hot.isEmpty():
        return l, r, list(on)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        cond = reduce(and_, [side[f"{c}{own}"] == hot[f"_hot_{c}"] for c in on])
        mine = F.pmod(F.xxhash64(f"rec{own}"), F.coalesce(F.col(f"_blocks{own}"), F.lit(1)))
        meets = F.explode(F.sequence(F.lit(0), F.coalesce(F.col(f"_blocks{other}"), F.lit(1)) - 1))
        return side.join(hot, cond, "left").select(
            *side.columns, mine.cast("int").alias(f"_block{own}{own}"), meets.alias(f"_block{other}{own}")
        )

    return dealt(l, "_l", "_r"), dealt(r, "_r", "_l"), [*on, "_block_l", "_block_r"]


def _suffixed(df: DataFrame, suffix: str, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{c}{suffix}") for c in cols])


def candidate_pairs(
    left_prefix: DataFrame,
    right_prefix: DataFrame | None,
    tau: float | None,
    group_by: Sequence[str] = (),
    carry: Sequence[str] = (),
    on: str = "tid",
    block: int = POSTING_BLOCK,
) -> DataFrame:
    """Distinct ``rec_l, rec_r`` sharing a prefix token (and the group columns).

    With ``right_prefix`` None this is a self join and only ``rec_l < rec_r`` is
    kept. With ``tau`` set, pairs whose sizes, token positions or signatures (where
    the postings have them) alone rule out the threshold are dropped inside the join.
    ``carry`` names posting columns returned with suffixes ``_l`` / ``_r``; ``on`` is the
    token column. Keys with more than ``block`` postings on a side are joined block by block.
    Postings made by :func:`first_shared_postings` give each pair once, at the first token that
    its records share, so the pairs need no shuffle to be told apart.
    """
    once = "earlier" in left_prefix.columns
    signed = tau is not None and SIGNATURE[0] in left_prefix.columns
    filters = ["earlier", "earlier_bits"] if once else []
    filters += ["size", "pos"] if tau is not None else []
    cols = ["rec", on, *filters, *group_by, *[c for c in carry if c not in group_by], *(SIGNATURE if signed else [])]
    l = _suffixed(left_prefix, "_l", cols)
    r = _suffixed(right_prefix if right_prefix is not None else left_prefix, "_r", cols)
    keys = [on, *group_by]
    if tau is not None and tau < 1:
        # Size bands as a second join key: each left posting sits in its own
        # band and each right posting probes its band and both neighbours, so
        # a token shared by many records only pairs records of similar size.
        l = l.withColumn("band_l", length_band(F.col("size_l"), tau))
        r = r.withColumn(
            "band_r",
            F.explode(F.sequence(length_band(F.col("size_r"), tau) - 1, length_band(F.col("size_r"), tau) + 1)),
        )
        keys.append("band")
    l, r, keys = _deal_hot_keys(l, r, keys, block)
    # The postings are few bytes but many pairs, so their partitions must not be merged by size.
    parts = int(l.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    l = l.repartition(parts, *[f"{c}_l" for c in keys])
    r = r.repartition(parts, *[f"{c}_r" for c in keys])
    cond = reduce(and_, [l[f"{c}_l"] == r[f"{c}_r"] for c in keys])
    if right_prefix is None:
        cond = cond & (l["rec_l"] < r["rec_r"])
    if tau is not None:
        cond = cond & length_compatible(l["size_l"], r["size_r"], tau)
        cond = cond & position_compatible(l["size_l"], l["pos_l"], r["size_r"], r["pos_r"], tau)
    if signed:
        cond = cond & signature_compatible(tau)
    if once:
        no_common_bit = l["earlier_bits_l"].bitwiseAND(r["earlier_bits_r"]) == 0
        cond = cond & (no_common_bit | ~F.arrays_overlap(l["earlier_l"], r["earlier_r"]))
    extra = [f"{c}{s}" for c in carry for s in ("_l", "_r")]
    pairs = l.join(r, cond).select("rec_l", "rec_r", *extra)
    return pairs if once else pairs.distinct()


def verify_pairs(
    candidates: DataFrame, left: DataFrame, right: DataFrame, tau: float
) -> DataFrame:
    """Exact check of candidate pairs over encoded records.

    Returns ``rec_l, rec_r, sim`` plus every other column of each record side
    with suffix ``_l`` / ``_r``; ``sim`` is rounded to 6 places and >= tau.
    """
    lcols = [c for c in left.columns if c not in ("ids", "size", *SIGNATURE)]
    rcols = [c for c in right.columns if c not in ("ids", "size", *SIGNATURE)]
    l = left.select(
        *[F.col(c).alias(f"{c}_l") for c in lcols], F.col("size").alias("_na"), F.col("ids").alias("_ids_l")
    )
    r = right.select(
        *[F.col(c).alias(f"{c}_r") for c in rcols], F.col("size").alias("_nb"), F.col("ids").alias("_ids_r")
    )
    v = candidates.join(l, "rec_l").join(r, "rec_r")
    v = v.withColumn("_shared", F.size(F.array_intersect("_ids_l", "_ids_r")))
    sim = round_score(jaccard_from_overlap(F.col("_shared"), F.col("_na"), F.col("_nb")))
    return (
        v.withColumn("sim", sim)
        .where(F.col("sim") >= F.lit(tau))
        .drop("_ids_l", "_ids_r", "_shared", "_na", "_nb")
    )


def similarity_join(
    left: DataFrame,
    right: DataFrame | None,
    tau: float,
    group_by: Sequence[str] = (),
    block: int = POSTING_BLOCK,
) -> DataFrame:
    """All record pairs with rounded Jaccard >= ``tau``.

    ``left`` and ``right`` hold ``rec`` (unique key), ``tokens`` and any other
    columns, which come back suffixed ``_l`` / ``_r``. With ``right`` None the
    join is a self join over ``left`` with ``rec_l < rec_r``. ``group_by``
    columns must be equal on both sides of a pair. ``block`` is as in :func:`candidate_pairs`.
    """
    # The input is read twice (token counts, then encoding): keep it cached for
    # those two passes only. Encoded records feed both the postings and the
    # verification, so they are written once instead of being recomputed.
    inputs = [left] if right is None else [left, right]
    for df in inputs:
        df.persist()
    try:
        order = token_order(token_frequency(*inputs))
        encoded = [
            materialize(encode(df, order, [c for c in df.columns if c not in ("rec", "tokens")]))
            for df in inputs
        ]
    finally:
        for df in inputs:
            df.unpersist()
    le = encoded[0]
    lp = encoded_postings(le, tau, group_by)
    if right is None:
        return verify_pairs(candidate_pairs(lp, None, tau, group_by, block=block), le, le, tau)
    re_ = encoded[1]
    rp = encoded_postings(re_, tau, group_by)
    return verify_pairs(candidate_pairs(lp, rp, tau, group_by, block=block), le, re_, tau)

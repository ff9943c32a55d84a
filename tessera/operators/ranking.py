"""Ordering operators: positions within groups, top k per group, shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order_by``.

    The order must be total (unique per row) so positions are deterministic.

    This is a skew-safe replacement for ``row_number()`` over a window: a window
    sorts each whole group in one task, which fails when one group holds a large
    share of the rows. Here the rows are range-partitioned and sorted on the
    group and order keys together, so a hot group spreads over many partitions.
    Once the sorted rows and their per-partition row ids are written out, a
    small table with one row per (partition, group) gives each group's running
    offset, and every row's position is its offset plus its index within the
    partition.
    """
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    sorted_rows = materialize(df.orderBy(*keys).withColumn("_row", F.monotonically_increasing_id()))
    groups = [F.col(c).alias(f"_g{i}") for i, c in enumerate(partition_by)]
    group_names = [f"_g{i}" for i in range(len(partition_by))]
    stats = sorted_rows.groupBy(F.shiftright("_row", 33).alias("_part"), *groups).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = (
        Window.partitionBy(*group_names).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    stats = stats.select(
        "_part",
        *group_names,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # Without groups there is one row per partition, a bound known in advance;
    # with groups the size of the written table decides how it is joined.
    stats = F.broadcast(stats) if not partition_by else materialize(stats)
    cond = F.shiftright(sorted_rows["_row"], 33) == stats["_part"]
    for c, g in zip(partition_by, group_names):
        cond = cond & sorted_rows[c].eqNullSafe(stats[g])
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias(name)
    return sorted_rows.join(stats, cond).select(*df.columns, position)


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total order, with their rank.

    ``row_number() <= k`` with a literal k is planned as a group limit that
    runs before the shuffle as well as after it, so each task forwards at most
    k rows per group and a hot group costs no more than any other.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= F.lit(k))


def share_of_group_total(
    df: DataFrame, group_by: Sequence[str], value: str, name: str = "share"
) -> DataFrame:
    """Divide ``value`` by the sum of ``value`` over its group.

    Group totals are aggregated (partially, before the shuffle) and joined back
    instead of computed with a window, so a hot group is never sorted or held
    in one task; the join of the hot key is split by adaptive skew handling.
    """
    totals = df.groupBy(*group_by).agg(F.sum(value).alias("_total"))
    return df.join(totals, list(group_by)).withColumn(
        name, F.col(value) / F.col("_total")
    ).drop("_total")


def sort_within_key(df: DataFrame, key: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Cluster rows by ``key`` and sort each partition by key, then ``order_by``.

    Each key's rows end up together and in order inside one partition without
    a total order across partitions: the cheaper layout when a report only
    needs each key's block sorted.
    """
    return df.repartition(*key).sortWithinPartitions(*[F.col(c) for c in key], *order_by)

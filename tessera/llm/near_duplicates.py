"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Each document is its set of distinct 5-word shingles. Several independent trees
branch the documents by minwise tokens: two documents follow the same branch with
a probability equal to the Jaccard similarity of their sets. A node is branched
further while it holds too many documents; a small node is compared exhaustively,
first on 64 minwise tokens, then on the full sets. With eight trees, a pair at
the threshold stays apart in all of them once in some millions of cases.

Documents with equal sets are one node of the link graph from the start, so
copies cost nothing. A node that never splits holds documents that agree on eight
minwise tokens in a row, hence near copies of each other; it is dealt into
blocks, anew in each tree, that all hold the node's first document as well.

Each branching of a crowded node can part linked documents, so the trees alone
would lose links among documents that share a long passage with many others. The
links that are left between components of such documents are found by a prefix
filter, which loses none: with shingles ordered from rare to common, two linked
documents share one among the first of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import shingle_sets, word_runs
from tessera.operators.components import connected_components
from tessera.runtime import materialize

SHINGLE_WORDS = 5
LINK_PERCENT = 85
TREES = 8
DEPTH = 8
NODE_LIMIT = 64
# Pairs whose 64 minwise tokens agree less than this are not compared on their
# full sets: six standard deviations below the threshold.
SCREEN = 0.58
# Counters for the shingles of crowded nodes, to tell rare from common ones. They go to
# every task. Shingles that share a counter count together, which changes no result.
COUNTER_BITS = 20
# Documents on each side of a comparison within a large group.
BLOCK = 256

_FACTORS = np.random.default_rng(8).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def _document_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingles)`` for every text of a column."""
    for first, end, words in word_runs(column, lower=True):
        shingles, bounds = shingle_sets(words, SHINGLE_WORDS)
        for i in range(end - first):
            yield first + i, np.unique(shingles[bounds[i] : bounds[i + 1]])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        sizes = np.zeros(n, np.int64)
        keys = np.zeros((2, n), np.uint64)
        tokens = np.zeros((n, len(_FACTORS)), np.uint32)
        for row, shingles in _document_sets(batch.column("text")):
            if len(shingles):
                sizes[row] = len(shingles)
                keys[0, row] = shingles.sum()
                keys[1, row] = ((shingles ^ (shingles >> np.uint64(29))) * _FACTORS[0]).sum()
                for k, factor in enumerate(_FACTORS):
                    tokens[row, k] = (shingles * factor).min() >> np.uint64(32)
        minwise = pa.ListArray.from_arrays(
            np.arange(0, tokens.size + 1, len(_FACTORS), dtype=np.int32), pa.array(tokens.view(np.int32).ravel())
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), *(pa.array(k.view(np.int64)) for k in keys), minwise],
            names=["doc_id", "n_shingles", "key_a", "key_b", "minwise"],
        )


def _path(tree: int, depth: int):
    """The node that a document reaches in ``tree`` after ``depth`` branchings."""
    return F.xxhash64(F.lit(tree), *(F.col("minwise")[tree * DEPTH + k] for k in range(depth)))


def _small_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, doc_id``: for every tree, the small node in which a document ends, unless alone there.

    Also returns the ``doc_id`` of every document that was in a crowded node.
    """
    first = sets.select("doc_id", F.posexplode(F.array(*(_path(t, 1) for t in range(TREES)))).alias("tree", "node"))
    shared = first.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    placed = materialize(first.join(shared, "node"))
    crowded = placed.where(F.col("n") > NODE_LIMIT).select("doc_id", "tree")
    paths = F.array(*(F.array(*(_path(t, d) for d in range(2, DEPTH + 1))) for t in range(TREES)))
    deeper = materialize(
        crowded.join(sets, "doc_id").select("doc_id", "tree", F.posexplode(paths[F.col("tree")]).alias("depth", "node"))
    )
    sizes = deeper.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("leader")).where("n > 1")
    ends = (F.col("n") <= NODE_LIMIT) | (F.col("depth") == DEPTH - 2)
    blocks = F.ceil(F.col("end.n") / NODE_LIMIT)
    # A node in several blocks has its first document in each.
    members = F.when(blocks > 1, F.array("doc_id", "end.leader")).otherwise(F.array("doc_id"))
    deep = (
        deeper.join(sizes, "node")
        .where(ends)
        .groupBy("doc_id", "tree")
        .agg(F.min(F.struct("depth", "node", "n", "leader")).alias("end"))
        .select(
            F.xxhash64("end.node", F.pmod(F.xxhash64("doc_id", "tree"), blocks)).alias("node"),
            F.explode(members).alias("doc_id"),
        )
        .distinct()
    )
    small = placed.where(F.col("n") <= NODE_LIMIT).select("node", "doc_id").unionByName(deep)
    return small, crowded.select("doc_id").distinct()


def _counters(shingles: np.ndarray) -> np.ndarray:
    return ((shingles * _FACTORS[0]) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        for _, shingles in _document_sets(batch.column("text")):
            np.add.at(counts, _counters(shingles), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all ``texts`` (text) fall on each counter."""
    found = texts.select("text").mapInArrow(_count_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    # As Arrow columns: a million rows as Python objects would take hundreds of megabytes here.
    table = found.toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    return counts


def _prefixes(counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each document, of which linked documents share at least one.

    Of two linked documents, the one with fewer shingles has the first shared one among
    those marked ``short``.
    """
    for batch in batches:
        rows, kept, short = [], [np.empty(0, np.uint64)], [np.empty(0, bool)]
        for row, shingles in _document_sets(batch.column("text")):
            n = len(shingles)
            # At least this many of a document's shingles are shared with any linked one, and with a larger one.
            shared, shared_with_larger = -(-LINK_PERCENT * n // 100), -(-2 * LINK_PERCENT * n // (100 + LINK_PERCENT))
            first = shingles[np.argsort(counts[_counters(shingles)], kind="stable")[: n - shared + 1]]
            rows += [row] * len(first)
            kept.append(first)
            short.append(np.arange(len(first)) <= n - shared_with_larger)
        taken = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(kept).view(np.int64)), batch.column("doc_id").take(taken),
                batch.column("component").take(taken), pa.array(np.concatenate(short)),
            ],
            names=["shingle", "doc_id", "component", "short"],
        )


def _prefix_nodes(texts: DataFrame) -> DataFrame:
    """``node, doc_id``: groups in which every two linked rows of ``texts`` (doc_id, component, text) meet.

    That holds for rows of different components; groups within one component are left out.
    """
    counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts))
    prefixes = materialize(
        texts.mapInArrow(
            lambda batches: _prefixes(counts.value, batches), "shingle long, doc_id long, component long, short boolean"
        )
    )
    nodes = (
        prefixes.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.sum(F.col("short").cast("long")).alias("n_short"))
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n"), F.sum("n_short").alias("n_short"), F.count("*").alias("n_components"),
            F.max(F.struct("n", "component")).alias("main"),
        )
        .where("n_components > 1 and n_short > 0")
    )
    # Two documents to compare include a short one and one outside the main component.
    # The fewer of these, in blocks, meet all documents of the node, in blocks.
    n_rest = F.col("n") - F.col("main.n")
    by_rest = n_rest <= F.col("n_short")
    leads = F.when(by_rest, F.col("component") != F.col("main.component")).otherwise(F.col("short"))
    cells = (
        prefixes.join(nodes, "shingle")
        .withColumn("lead_blocks", F.ceil(F.least(n_rest, "n_short") / BLOCK))
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
        .withColumn("lead_block", F.pmod(F.xxhash64("doc_id", F.lit(1)), "lead_blocks"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(2)), "blocks"))
    )
    met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("lead_blocks") - 1), lambda k: F.xxhash64("shingle", k, "block"))
    led = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.xxhash64("shingle", "lead_block", k))
    # Many shingles bring the same documents together.
    return (
        cells.select("doc_id", F.explode(F.when(leads, F.array_union(met, led)).otherwise(met)).alias("cell"))
        .groupBy("cell").agg(F.sort_array(F.collect_set("doc_id")).alias("ids"))
        .where(F.size("ids") > 1)
        .select("ids").distinct()
        .select(F.xxhash64("ids").alias("node"), F.explode("ids").alias("doc_id"))
    )


class _Groups:
    """Disjoint sets over ``range(n)``, each named for its smallest member."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        low, high = sorted((self.find(i), self.find(j)))
        self.parent[high] = low


def _likely_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each node into groups chained by similar minwise tokens; a group is named for its members."""
    for batch in batches:
        nodes = batch.column("documents")
        bounds = nodes.offsets.to_numpy() - nodes.offsets[0].as_py()
        rows = nodes.flatten()
        all_ids = rows.field("doc_id").to_numpy()
        all_tokens = rows.field("minwise").flatten().to_numpy().reshape(-1, len(_FACTORS))
        names, members = [], []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            order = a + np.argsort(all_ids[a:b])
            tokens, groups = all_tokens[order], _Groups(b - a)
            for i in range(b - a - 1):
                for j in np.flatnonzero((tokens[i + 1 :] == tokens[i]).sum(axis=1) >= SCREEN * len(_FACTORS)) + i + 1:
                    groups.join(i, int(j))
            found: dict[int, list[int]] = {}
            for i, doc_id in enumerate(all_ids[order].tolist()):
                found.setdefault(groups.find(i), []).append(doc_id)
            for ids in found.values():
                if len(ids) > 1:
                    names += [hash(tuple(ids))] * len(ids)
                    members += ids
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int64()), pa.array(members, pa.int64())], names=["members", "doc_id"]
        )


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Join documents that links, confirmed on full sets, connect within a group: each to the first of them."""
    group = group.sort_values("doc_id")
    ids = group["doc_id"].to_numpy()
    sets = [s for _, s in _document_sets(pa.array(group["text"], pa.large_string()))]
    groups = _Groups(len(ids))
    for i, one in enumerate(sets):
        for j in range(i):
            low, high = sorted((len(one), len(sets[j])))
            if 100 * low < LINK_PERCENT * high or groups.find(i) == groups.find(j):
                continue
            shared = len(np.intersect1d(one, sets[j], assume_unique=True))
            if 100 * shared >= LINK_PERCENT * (low + high - shared):
                groups.join(i, j)
    first = np.array([groups.find(i) for i in range(len(ids))])
    own = first != np.arange(len(ids))
    return pd.DataFrame({"u": ids[first[own]], "v": ids[own]}, dtype="int64")


def _node_links(texts: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``u, v``: links that connect what is linked within each of ``nodes`` (node, doc_id)."""
    grouped = materialize(
        nodes.join(sets, "doc_id")
        .groupBy("node")
        .agg(F.collect_list(F.struct("doc_id", "minwise")).alias("documents"))
        .select("documents")
        .mapInArrow(_likely_groups, "members long, doc_id long")
        .distinct()
    )
    # First the few texts that are in a group at all, then each to its groups.
    wanted = materialize(grouped.select("doc_id").distinct().sortWithinPartitions("doc_id"))
    return (
        texts.join(wanted, "doc_id", "left_semi").join(grouped, "doc_id").groupBy("members").applyInPandas(_links, "u long, v long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (doc_id, text).

    A-Z are lower-cased. Documents are linked if the intersection of their
    shingle sets is at least 85% of the union; ``component_id`` is the smallest
    doc_id reachable over links, and ``kept`` marks the document that bears it.
    A text with fewer than five words has one shingle, its whole sequence; a null
    or empty text has none and no links. Rows that share a doc_id are one
    document and get the same component. A row without doc_id has no links, a null
    component_id and is kept.
    """
    found = materialize(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _signatures, "doc_id long, n_shingles long, key_a long, key_b long, minwise array<int>"
        )
    )
    linkable = found.where("doc_id is not null and n_shingles > 0")
    classes = materialize(
        linkable.groupBy("key_a", "key_b", "n_shingles")
        .agg(F.min(F.struct("doc_id", "minwise")).alias("first"))
        .select("key_a", "key_b", "n_shingles", "first.*")
    )
    # A doc_id with several texts is several classes, linked through the id itself.
    sets = materialize(classes.select("doc_id", "minwise").dropDuplicates(["doc_id"]))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    nodes, crowded = _small_nodes(sets)
    joined = connected_components(_node_links(texts, sets, nodes)).withColumnRenamed("node", "doc_id")
    crowded = materialize(
        crowded.join(joined, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    if not crowded.isEmpty():
        more = _node_links(texts, sets, _prefix_nodes(texts.join(crowded, "doc_id")))
        known = joined.select(F.col("doc_id").alias("u"), F.col("component").alias("v"))
        joined = connected_components(known.unionByName(more)).withColumnRenamed("node", "doc_id")
    components = classes.join(joined, "doc_id", "left").select(
        "key_a", "key_b", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        found.join(components, ["key_a", "key_b", "n_shingles"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` less every document that is a near copy of one with a smaller doc_id."""
    gone = materialize(near_duplicates(docs).where("not kept").select("doc_id").distinct())
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")

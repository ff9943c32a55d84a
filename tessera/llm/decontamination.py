"""Find test items that leaked into training documents.

The items form an inverted index with BM25 weights, cut into blocks of items; each
word's greatest weight in each block is known. Every document is cut into overlapping
passages, and each passage is a query: all items are retrieved that it scores above
their threshold, a share of what the item itself would score. Weights are divided by
that threshold, so a block in which a passage's greatest weights do not add up to 1
is passed over at once; in the others, block-max WAND skips items that cannot reach 1. Retrieved
items are then verified on the document: most of the item's five-word shingles must
occur, in its question as well as in its answer. The words of a shorter item may stand
anywhere by chance, so such an item counts only in a document that is little else.

The index goes to every task, so it holds a bounded number of items; a larger item
table is searched one such part after another.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import shingle_at, word_runs
from tessera.runtime import materialize

INDEX_ITEMS = 5_000
# A passage is two steps long, and the next one begins a step later.
STEP_WORDS = 64
# Share of an item's own score that a passage must reach.
RETRIEVE_SHARE = 0.6
SHINGLE_WORDS = 5
# Least share of shingles found: in the whole item, and in question and answer each.
ITEM_OVERLAP = 0.8
PART_OVERLAP = 0.5
# Share of a document that an item of fewer words than a shingle must make up.
SHORT_SHARE = 0.5
# The last share of an item's words is taken as its answer.
ANSWER_SHARE = 0.25
K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
MAX_BLOCKS = 128
# For the rounding of sums of 32-bit weights.
SLACK = 1e-3

_FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


class Index(NamedTuple):
    """Posting lists of every word, the greatest weight of each word in each block of items, and the items' shingles."""

    item_ids: list[int]
    words: np.ndarray
    block_items: int
    block_greatest: np.ndarray
    postings: list[tuple[list[int], list[float]]]
    shingles: list[np.ndarray]
    sizes: list[int]


def build_index(items: list[tuple[int, str]]) -> Index:
    """Index items with a word; weights are BM25 divided by the item's threshold."""
    ids, texts = [i for i, _ in items], pa.array([t for _, t in items], pa.string())
    words = [h[s[k] : s[k + 1]] for a, b, (h, s) in word_runs(texts, lower=True) for k in range(b - a)]
    spread = Counter(w for own in words for w in np.unique(own).tolist())
    mean = sum(map(len, words)) / max(1, len(words))
    lists: dict[int, tuple[list[int], list[float]]] = {word: ([], []) for word in sorted(spread)}
    for k, own in enumerate(words):
        weights = {}
        for word, n in Counter(own.tolist()).items():
            rarity = math.log(1 + (len(words) - spread[word] + 0.5) / (spread[word] + 0.5))
            weights[word] = rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(own) / mean))
        # A passage is sure to hold only so many words of a long item.
        threshold = RETRIEVE_SHARE * sum(weights.values()) * min(1.0, STEP_WORDS / len(own))
        for word, weight in weights.items():
            lists[word][0].append(k)
            lists[word][1].append(weight / threshold)
    block_items = max(BLOCK_ITEMS, math.ceil(len(words) / MAX_BLOCKS))
    greatest = np.zeros((len(lists) + 1, math.ceil(len(words) / block_items)), np.float32)
    for row, (found, weights) in enumerate(lists.values()):
        np.maximum.at(greatest[row], np.array(found) // block_items, weights)
    sizes = [min(SHINGLE_WORDS, len(own)) for own in words]
    shingles = [shingle_at(own, n) for own, n in zip(words, sizes, strict=True)]
    return Index(ids, np.array(list(lists), np.uint64), block_items, greatest, list(lists.values()), shingles, sizes)


def retrieve(index: Index, own: np.ndarray, block: int) -> dict[int, float]:
    """Items of a block that a passage scores 1 or more; ``own`` are its distinct words' rows in the index.

    Posting lists are walked side by side. The pivot is the first item at which the
    greatest weights of the lists that have come to it add up to 1; none before it can.
    """
    low, high = block * index.block_items, (block + 1) * index.block_items
    cursors = []
    for row in own[index.block_greatest[own, block] > 0].tolist():
        items, weights = index.postings[row]
        a, b = bisect_left(items, low), bisect_left(items, high)
        cursors.append([items[a], a, b, items, weights, float(index.block_greatest[row, block])])
    found = {}
    while cursors:
        cursors.sort(key=itemgetter(0))
        reach, pivot = 0.0, None
        for cursor in cursors:
            reach += cursor[5]
            if reach >= 1 - SLACK:
                pivot = cursor[0]
                break
        if pivot is None:
            break
        if cursors[0][0] == pivot:
            score = sum(c[4][c[1]] for c in cursors if c[0] == pivot)
            if score >= 1:
                found[pivot] = score
            target = pivot + 1
        else:
            target = pivot
        for cursor in cursors:
            if cursor[0] < target:
                cursor[1] = bisect_left(cursor[3], target, cursor[1], cursor[2])
                cursor[0] = cursor[3][cursor[1]] if cursor[1] < cursor[2] else high
        cursors = [c for c in cursors if c[0] < high]
    return found


def _retrieved(index: Index, hashes: np.ndarray) -> dict[int, float]:
    """Items that any passage of a text retrieves, with their best scores."""
    rows = np.minimum(np.searchsorted(index.words, hashes), len(index.words) - 1)
    known = np.flatnonzero(index.words[rows] == hashes)
    # Distinct words of every step; a passage is two steps.
    steps = np.unique(known // STEP_WORDS * len(index.words) + rows[known])
    step, rows = np.divmod(steps, len(index.words))
    n_steps = len(hashes) // STEP_WORDS + 1
    bounds = np.searchsorted(step, np.arange(n_steps + 2))
    # The last row is all zeros and stands behind the last step, where sums over no rows begin.
    sums = np.add.reduceat(index.block_greatest[np.append(rows, len(index.words))], bounds, axis=0)
    sums[:-1][bounds[:-1] == bounds[1:]] = 0
    best: dict[int, float] = {}
    for k, block in np.argwhere(sums[:-1] + sums[1:] >= 1 - SLACK).tolist():
        own = np.unique(rows[bounds[k] : bounds[min(k + 2, n_steps + 1)]])
        if index.block_greatest[own, block].sum() >= 1 - SLACK:
            for item, score in retrieve(index, own, block).items():
                best[item] = max(score, best.get(item, 0.0))
    return best


def find_items(index: Index, hashes: np.ndarray) -> Iterator[tuple[int, float, float, float]]:
    """``(item id, score, question overlap, answer overlap)`` of the items that a text contains."""
    sets: dict[int, np.ndarray] = {}
    for item, score in sorted(_retrieved(index, hashes).items()):
        size, wanted = index.sizes[item], index.shingles[item]
        if size < SHINGLE_WORDS and size < SHORT_SHARE * len(hashes):
            continue
        if size not in sets:
            sets[size] = np.unique(shingle_at(hashes, size))
        there = np.isin(wanted, sets[size])
        answer = max(1, math.ceil(ANSWER_SHARE * len(there)))
        question = there[:-answer] if len(there) > answer else there
        overlaps = float(question.mean()), float(there[-answer:].mean())
        if there.mean() >= ITEM_OVERLAP and min(overlaps) >= PART_OVERLAP:
            yield index.item_ids[item], score, *overlaps


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for every leaked item of every document.

    ``docs`` has doc_id and text, ``items`` item_id and text; A-Z are lower-cased.
    Null and empty texts match nothing. A document without doc_id that contains an item
    is returned with a null. Rows that repeat are returned again; items that repeat are
    each found. The score is in units of the item's threshold.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    wanted = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        F.col("item_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    parts = max(1, math.ceil(wanted.count() / (INDEX_ITEMS // 2)))
    found = spark.createDataFrame([], _FOUND)
    for part in range(parts):
        own = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        if own:
            shared = spark.sparkContext.broadcast(build_index([(r["item_id"], r["text"]) for r in own]))
            found = found.unionByName(texts.mapInArrow(_finder(shared), _FOUND)) if part else texts.mapInArrow(_finder(shared), _FOUND)
    return found


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
        for batch in batches:
            rows = []
            for first, end, (hashes, starts) in word_runs(batch.column("text"), lower=True):
                for i in range(end - first):
                    own = hashes[starts[i] : starts[i + 1]]
                    if len(own):
                        doc_id = batch.column("doc_id")[first + i].as_py()
                        rows += [(doc_id, *item) for item in find_items(shared.value, own)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names
            )

    return find


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return find_contamination(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` less every document that contains an item of the ``benchmark`` table; rows without doc_id stay."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    gone = materialize(find_contamination(docs, items).select("doc_id").distinct())
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")

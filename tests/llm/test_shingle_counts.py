"""Shingle counts that order the prefixes of near-duplicate search, on made-up texts."""

from __future__ import annotations

import tracemalloc

from tessera.llm.near_duplicates import shingle_counts


def test_every_document_is_counted(spark):
    # 70,000 texts of one shingle each, half of them the same.
    texts = spark.range(70_000).selectExpr("if(id % 2 = 0, 'one two three four five', concat('a b c d ', id)) AS text")
    counts = shingle_counts(texts)
    assert counts.sum() == 70_000
    assert 35_000 <= counts.max() < 35_100


def test_counts_take_little_memory_here(spark):
    texts = spark.range(100_000).selectExpr("concat('a b c d ', id) AS text")
    tracemalloc.start()
    counts = shingle_counts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.sum() == 100_000
    # The counters themselves take 8 MiB.
    assert peak < 16 << 20


def test_no_texts_count_nothing(spark):
    assert shingle_counts(spark.createDataFrame([], "text string")).sum() == 0

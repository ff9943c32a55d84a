"""Reading and writing raw line files, and the plans of the jobs."""

from __future__ import annotations

import os
import tempfile

from tessera.plans import  similarity
from tessera.plans.roundtrip import roundtrip
from tessera.sources.lines import read_text_lines


def test_read_text_lines_numbers_over_files(spark):
    folder = tempfile.mkdtemp(prefix="tessera-lines-")
    contents = {
        "a-0.txt": b"one\r\ntwo\r\n\r\nfour",
        "a-1.txt": b"five\nsix\n",
        "a-2.txt": b"seven\rnine\n\nlast",
    }
    for name, data in contents.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    rows = read_text_lines(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.raw_line) for r in rows] == list(
        enumerate(["one", "two", "", "four", "five", "six", "seven\rnine", "", "last"])
    )


def test_numbering_many_splits_does_not_shuffle_texts(spark):
    folder = tempfile.mkdtemp(prefix="tessera-splits-")
    lines = [f"{'long ' * (k % 9)}line {k}" for k in range(3000)]
    for part in range(3):
        with open(os.path.join(folder, f"p{part}.txt"), "w") as f:
            f.write("\n".join(lines[part * 1000 : part * 1000 + 1000]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        numbered = read_text_lines(spark, folder)
        got = {r.line_no: r.raw_line for r in numbered.collect()}
        assert "hashpartitioning" not in _plan_text(numbered)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == dict(enumerate(lines))


def test_roundtrip_keeps_every_line(spark):
    # Made-up raw lines with CR endings, blank lines in the middle and at the end.
    raw = ["a,b", "c\r", "", "d\r\r", "\r", "e e", "", "f\r", "g", "", "h", ""]
    lines = spark.createDataFrame(list(enumerate(raw)), "line_no long, raw_line string")
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-roundtrip-"), "out")
    got = roundtrip(lines, folder, files=3).orderBy("seq").collect()
    assert [r.line for r in got] == [x[:-1] if x.endswith("\r") else x for x in raw]
    assert [r.seq for r in got] == list(range(1, len(raw) + 1))
    files = sorted(os.listdir(folder))
    assert files and all(f.startswith("part-") for f in files)
    for name in files[:-1]:
        with open(os.path.join(folder, name), "rb") as f:
            assert not f.read().endswith(b"\n")


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_similarity_join_has_no_cartesian_product(spark, data_root):
    df = similarity.run_set_similarity_join(spark, f"{data_root}/sf0.001")
    plan = _plan_text(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_line_numbers_hold_across_file_splits(spark):
    # Made-up lines in files large enough to be cut into many splits.
    folder = tempfile.mkdtemp(prefix="tessera-splits-")
    expected = []
    for f in range(3):
        lines = [f"file{f} line {i} " + "x" * (i % 37) for i in range(400)]
        expected.extend(lines)
        with open(os.path.join(folder, f"part-{f}.txt"), "w", encoding="utf-8", newline="") as out:
            out.write("\r\n".join(lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 3
        rows = read_text_lines(spark, folder).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [(r.line_no, r.raw_line) for r in rows] == list(enumerate(expected))

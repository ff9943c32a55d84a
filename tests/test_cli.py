"""Command-line jobs: argument checks and report files written in order."""

from __future__ import annotations

import glob
import os
import tempfile

from tessera import cli


def write(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def read_report(folder) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    return lines


def test_wrong_argument_count_is_refused():
    assert cli.main(["checkin-probability", "only-one"]) == 2
    assert cli.main(["no-such-job"]) == 2
    assert cli.main(["top-terms", "a", "b", "c"]) == 2


def test_checkin_report(spark):
    tmp = tempfile.mkdtemp(prefix="tessera-cli-")
    # Made-up visits with CRLF endings and no final newline.
    src = write(
        tmp, "checkins.txt",
        b"31,library,mon\r\n31,library,tue\r\n31,pool,wed\r\n31,library,thu\r\n"
        b"8,pool,mon\r\n8,cinema,tue\r\nbad line",
    )
    out = os.path.join(tmp, "out")
    quarantine = os.path.join(tmp, "bad")
    assert cli.main(["checkin-probability", src, out, "--quarantine", quarantine]) == 0
    assert read_report(out) == [
        '"cinema"\t"8,0.5"',
        '"library"\t"31,0.75"',
        '"pool"\t"8,0.5"',
        '"pool"\t"31,0.25"',
    ]
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.line_no, r.raw_line) for r in bad] == [(6, "bad line")]


def test_similarity_and_rank_reports(spark):
    tmp = tempfile.mkdtemp(prefix="tessera-cli-")
    a = write(tmp, "a.txt", b"0 t1 t2 t3 \n1 t4 t5 \n2 t1 t2 \n")
    b = write(tmp, "b.txt", b"5 t1 t2 t3 t9 \n6 t4 t5 \n7 zz \n")
    out = os.path.join(tmp, "sim")
    assert cli.main(["similarity-join", a, b, "0.5", out]) == 0
    assert read_report(out) == ["(0,5)\t0.75", "(1,6)\t1.0", "(2,5)\t0.5"]
    assert cli.main(["similarity-join", a, b, "two", os.path.join(tmp, "x")]) == 2
    marks = write(tmp, "marks.txt", b"s1 C1 90\ns2 C1 100\ns3 C1 9\ns4 C2 70\nbad\n")
    out = os.path.join(tmp, "rank")
    assert cli.main(["course-rank", marks, out]) == 0
    assert read_report(out) == ["s1: C1,2", "s2: C1,1", "s3: C1,3", "s4: C2,1"]
    nested = write(tmp, "nested.txt", b't1: C1,80;C"2,90\nt2: C1,70; C1,100\n')
    out = os.path.join(tmp, "avg")
    assert cli.main(["course-average", nested, out]) == 0
    assert read_report(out) == [" C1,83.33333333333333", 'C"2,90.0']


def test_top_terms_report(spark):
    tmp = tempfile.mkdtemp(prefix="tessera-cli-")
    heads = write(tmp, "h.txt", b"20200101,virus spreads fast\n20200102,virus again\n20190101,election day\n")
    stop = write(tmp, "stop.txt", b"again\n")
    out = os.path.join(tmp, "top")
    assert cli.main(["top-terms", heads, out, stop, "2"]) == 0
    assert read_report(out) == [
        "2019\tday,0.30103;election,0.30103",
        "2020\tvirus,0.60206;fast,0.30103",
    ]

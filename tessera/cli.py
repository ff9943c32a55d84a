"""Command-line jobs: read raw text files, write text reports.

Run with ``spark-submit`` (or ``python -m tessera.cli``)::

    tessera checkin-probability INPUT OUTPUT
    tessera top-terms INPUT OUTPUT STOPWORDS K
    tessera similarity-join INPUT1 INPUT2 TAU OUTPUT
    tessera course-rank INPUT OUTPUT
    tessera course-average INPUT OUTPUT

INPUT is a text file or a folder of text files (LF or CRLF, final newline
optional); a path ending in ``.parquet`` is read as a ``line_no, raw_line``
table instead. OUTPUT must not exist; reports are folders of part files whose
lines, read in file-name order, are the report in order. ``--quarantine PATH``
after the arguments also writes the malformed lines, with their line numbers,
as a Parquet table.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import plain_decimal_6, shortest_double_text
from tessera.plans import checkins, headlines, marks, similarity
from tessera.sinks.text import write_lines, write_table
from tessera.sources.checkins import malformed_checkins, parse_checkins
from tessera.sources.headlines import malformed_headlines, parse_headlines, parse_stopwords
from tessera.sources.lines import read_line_table, read_text_lines
from tessera.sources.marks import flatten_nested_marks, malformed_marks, malformed_nested_marks, parse_marks, parse_nested_marks
from tessera.sources.tokensets import distinct_records, malformed_token_lines, parse_token_lines

USAGE = {
    "checkin-probability": "INPUT OUTPUT",
    "top-terms": "INPUT OUTPUT STOPWORDS K",
    "similarity-join": "INPUT1 INPUT2 TAU OUTPUT",
    "course-rank": "INPUT OUTPUT",
    "course-average": "INPUT OUTPUT",
}


class UsageError(Exception):
    pass


def lines_of(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return read_line_table(spark, path)
    return read_text_lines(spark, path)


def _report_malformed(bad: DataFrame, quarantine: str | None, label: str) -> None:
    if quarantine:
        write_table(bad.withColumn("source", F.lit(label)), quarantine)
        bad = bad.sparkSession.read.parquet(quarantine)
    print(f"{label}: skipped {bad.count()} malformed lines", file=sys.stderr)


def checkin_probability_job(spark: SparkSession, args: list[str], quarantine: str | None) -> None:
    src, out = args
    lines = lines_of(spark, src)
    _report_malformed(malformed_checkins(lines), quarantine, "check-ins")
    probs = checkins.checkin_probability(parse_checkins(lines))
    line = F.concat(
        F.lit('"'), F.col("loc_id"), F.lit('"\t"'), F.col("user_id"), F.lit(","),
        shortest_double_text("prob"), F.lit('"'),
    )
    write_lines(probs.withColumn("line", line), out, checkins.report_order())


def top_terms_job(spark: SparkSession, args: list[str], quarantine: str | None) -> None:
    src, out, stop_path, k_text = args
    try:
        k = int(k_text)
    except ValueError as exc:
        raise UsageError(f"K must be a whole number, got {k_text!r}") from exc
    if k < 1:
        raise UsageError("K must be at least 1")
    lines = lines_of(spark, src)
    _report_malformed(malformed_headlines(lines), quarantine, "headlines")
    heads = parse_headlines(lines)
    stop = parse_stopwords(lines_of(spark, stop_path))
    top = headlines.top_terms(headlines.tfidf(heads, headlines.headline_terms(heads, stop)), k)
    write_lines(headlines.top_terms_report(top), out, ["year"])


def similarity_join_job(spark: SparkSession, args: list[str], quarantine: str | None) -> None:
    src1, src2, tau_text, out = args
    try:
        tau = float(tau_text)
    except ValueError as exc:
        raise UsageError(f"TAU must be a number, got {tau_text!r}") from exc
    if not 0 < tau <= 1:
        raise UsageError("TAU must lie in (0, 1]")
    r_lines, s_lines = lines_of(spark, src1), lines_of(spark, src2)
    _report_malformed(
        malformed_token_lines(r_lines).unionByName(malformed_token_lines(s_lines)), quarantine, "token sets"
    )

    def records(lines: DataFrame) -> DataFrame:
        return distinct_records(parse_token_lines(lines)).select(F.col("line_no").alias("rec"), "rid", "tokens")

    pairs = similarity.cross_join_pairs(records(r_lines), records(s_lines), tau)
    line = F.concat(
        F.lit("("), F.col("rid1").cast("string"), F.lit(","), F.col("rid2").cast("string"),
        F.lit(")\t"), plain_decimal_6("sim"),
    )
    write_lines(pairs.withColumn("line", line), out, ["rid1", "rid2"])


def course_rank_job(spark: SparkSession, args: list[str], quarantine: str | None) -> None:
    src, out = args
    lines = lines_of(spark, src)
    _report_malformed(malformed_marks(lines), quarantine, "marks")
    report = marks.rank_report(marks.course_ranks(parse_marks(lines)))
    write_lines(report, out, ["line_no"])


def course_average_job(spark: SparkSession, args: list[str], quarantine: str | None) -> None:
    src, out = args
    lines = lines_of(spark, src)
    _report_malformed(malformed_nested_marks(lines), quarantine, "nested marks")
    averages = marks.nested_course_average(flatten_nested_marks(parse_nested_marks(lines)))
    write_lines(marks.course_average_csv(averages), out, ["seq"])


JOBS = {
    "checkin-probability": checkin_probability_job,
    "top-terms": top_terms_job,
    "similarity-join": similarity_join_job,
    "course-rank": course_rank_job,
    "course-average": course_average_job,
}


def parse_args(argv: list[str]) -> tuple[str, list[str], str | None]:
    if not argv or argv[0] not in JOBS:
        raise UsageError("choose a job: " + ", ".join(JOBS))
    job, rest = argv[0], list(argv[1:])
    quarantine = None
    if "--quarantine" in rest:
        i = rest.index("--quarantine")
        if i + 1 >= len(rest):
            raise UsageError("--quarantine needs a path")
        quarantine = rest[i + 1]
        del rest[i : i + 2]
    expected = len(USAGE[job].split())
    if len(rest) != expected:
        raise UsageError(f"{job} takes {expected} arguments: {USAGE[job]}")
    return job, rest, quarantine


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    try:
        job, args, quarantine = parse_args(argv)
    except UsageError as exc:
        print(f"usage error: {exc}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tessera {job}").getOrCreate()
    try:
        JOBS[job](spark, args, quarantine)
    except UsageError as exc:
        print(f"usage error: {exc}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())

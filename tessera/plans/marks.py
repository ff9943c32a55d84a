"""Mark jobs: positions within courses and averages, from flat and nested mark lines.

Full rankings use the skew-safe
``number_rows`` (a course holding a large share of marks is spread over many
tasks); top-k rankings use a group limit that runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.sets import top_k_in_array
from tessera.functions.text import shortest_double_text
from tessera.operators.ranking import number_rows, top_k_per_group
from tessera.sources.lines import read_table
from tessera.sources.marks import flatten_nested_marks, parse_marks, parse_nested_marks

TOP_K = 3


def mark_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mark_lines").select("line_no", "raw_line")


def nested_mark_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nested_mark_lines").select("line_no", "raw_line")


# ---------------------------------------------------------------- operators


def course_ranks(marks: DataFrame) -> DataFrame:
    """``line_no, student, course, mark, rank``: position within the course.

    Highest mark first (numerically), ties by line order, so ranks are 1..n.
    """
    return number_rows(
        marks, [F.col("mark").desc(), F.col("line_no").asc()], ["course"], name="rank"
    ).select("line_no", "student", "course", "mark", "rank")


def rank_report(ranks: DataFrame) -> DataFrame:
    """``line_no, line``: ``student: course,rank`` for every ranked mark."""
    line = F.concat(F.col("student"), F.lit(": "), F.col("course"), F.lit(","), F.col("rank").cast("string"))
    return ranks.select("line_no", line.alias("line"))


def course_average(marks: DataFrame) -> DataFrame:
    """``course, n, avg`` over flat marks."""
    return marks.groupBy("course").agg(F.count(F.lit(1)).alias("n"), F.avg("mark").alias("avg"))


def top_students(marks: DataFrame, k: int = TOP_K) -> DataFrame:
    """``course, rank, student, mark, line_no``: the k best marks of each course."""
    top = top_k_per_group(marks, ["course"], [F.col("mark").desc(), F.col("line_no").asc()], k)
    return top.select("course", "rank", "student", "mark", "line_no")


def course_quantiles(marks: DataFrame) -> DataFrame:
    """``course, q1, median, q3``: exact quartiles, interpolated linearly between neighbouring marks.

    Positions come from a distributed sort, so no course is gathered into one task.
    """
    placed = number_rows(marks, [F.col("mark").asc(), F.col("line_no").asc()], ["course"], name="place")
    sizes = marks.groupBy("course").agg((F.count(F.lit(1)) - 1).alias("last"))

    def quartile(k: int):
        # The quantile lies at place 1 + last * k / 4.
        below = F.max(F.when(F.col("place") == F.floor(F.col("last") * k / 4) + 1, F.col("mark")))
        above = F.max(F.when(F.col("place") == F.ceil(F.col("last") * k / 4) + 1, F.col("mark")))
        return below + (above - below) * (F.max(F.col("last") * k % 4) / 4)

    return placed.join(sizes, "course").groupBy("course").agg(
        quartile(1).alias("q1"), quartile(2).alias("median"), quartile(3).alias("q3")
    )


def best_marks(nested: DataFrame, k: int = TOP_K) -> DataFrame:
    """``line_no, student, best_marks``: the k best numeric marks of each line, ties by course."""
    numeric = F.filter("marks", lambda m: m["mark"].isNotNull())
    return nested.select("line_no", "student", top_k_in_array(numeric, k, "mark", "course").alias("best_marks"))


def nested_course_average(items: DataFrame) -> DataFrame:
    """``course, avg`` over the numeric marks of flattened nested items."""
    return (
        items.where(F.col("mark").isNotNull())
        .groupBy("course")
        .agg(F.avg("mark").alias("avg"))
    )


def course_average_csv(averages: DataFrame) -> DataFrame:
    """``seq, line``: ``course,avg`` CSV lines ordered by course."""
    numbered = number_rows(averages, [F.col("course").asc()], name="seq")
    line = F.concat(F.col("course"), F.lit(","), shortest_double_text("avg"))
    return numbered.select("seq", line.alias("line"))


def nested_course_ranks(items: DataFrame) -> DataFrame:
    """``line_no, item_pos, student, course, mark, rank`` for numeric nested marks."""
    return number_rows(
        items.where(F.col("mark").isNotNull()),
        [F.col("mark").desc(), F.col("line_no").asc(), F.col("item_pos").asc()],
        ["course"],
        name="rank",
    ).select("line_no", "item_pos", "student", "course", "mark", "rank")


def student_average(nested: DataFrame) -> DataFrame:
    """``student, n_marks, avg`` over every valid nested line of the student."""
    marks = nested.select("student", F.explode_outer("marks").alias("m")).select(
        "student", F.col("m.mark").alias("mark")
    )
    return marks.groupBy("student").agg(F.count("mark").alias("n_marks"), F.avg("mark").alias("avg"))


# ---------------------------------------------------------------- jobs over tables


def run_scan_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_marks(mark_lines(spark, tables_dir))


def run_course_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_ranks(run_scan_marks(spark, tables_dir))


def run_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_report(run_course_rank(spark, tables_dir))


def run_course_mark_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_average(run_scan_marks(spark, tables_dir))


def run_top_students_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_students(run_scan_marks(spark, tables_dir))


def run_scan_nested_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_nested_marks(nested_mark_lines(spark, tables_dir))


def run_flatten_nested_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_nested_marks(run_scan_nested_marks(spark, tables_dir))


def run_nested_course_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested_course_average(run_flatten_nested_marks(spark, tables_dir))


def run_course_average_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_average_csv(run_nested_course_average(spark, tables_dir))


def run_course_rank_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested_course_ranks(run_flatten_nested_marks(spark, tables_dir))


def run_student_average_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_average(run_scan_nested_marks(spark, tables_dir))


def run_course_mark_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_quantiles(run_scan_marks(spark, tables_dir))


def run_best_marks_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_marks(run_scan_nested_marks(spark, tables_dir))


# ---------------------------------------------------------------- DuckDB statements of the same results

MARKS_SQL = r"""
WITH l AS (
  SELECT line_no, regexp_replace(raw_line, '\r$', '') AS line FROM mark_lines WHERE raw_line IS NOT NULL
), f AS (SELECT line_no, string_split(line, ' ') AS a FROM l WHERE line <> '')
SELECT line_no, a[1] AS student, a[2] AS course, a[3]::DOUBLE AS mark
FROM f WHERE len(a) = 3 AND regexp_matches(a[3], '^-?[0-9]+(\.[0-9]+)?$')
"""

SCAN_MARKS_SQL = MARKS_SQL

COURSE_RANK_SQL = f"""
SELECT line_no, student, course, mark,
       row_number() OVER (PARTITION BY course ORDER BY mark DESC, line_no)::BIGINT AS rank
FROM ({MARKS_SQL})
"""

RANK_REPORT_SQL = f"""
SELECT line_no, student || ': ' || course || ',' || rank AS line FROM ({COURSE_RANK_SQL})
"""

COURSE_MARK_AVERAGE_SQL = f"""
SELECT course, count(*)::BIGINT AS n, sum(mark::DECIMAL(38,10))::DOUBLE / count(*) AS avg
FROM ({MARKS_SQL}) GROUP BY course
"""

TOP_STUDENTS_PER_COURSE_SQL = f"""
SELECT course, rank, student, mark, line_no FROM ({COURSE_RANK_SQL}) WHERE rank <= 3
"""

NESTED_SQL = r"""
WITH l AS (
  SELECT line_no, regexp_replace(raw_line, '\r$', '') AS line FROM nested_mark_lines WHERE raw_line IS NOT NULL
), v AS (
  SELECT line_no, split_part(line, ':', 1) AS student, substr(line, instr(line, ':') + 1) AS rest
  FROM l WHERE instr(line, ':') > 0
), items AS (
  SELECT line_no, student,
         list_filter(string_split(rest, ';'), lambda x: x <> '' AND instr(x, ',') > 0) AS kept
  FROM v
)
SELECT line_no, student,
       list_transform(kept, lambda x: {'course': split_part(x, ',', 1),
                                  'mark': CASE WHEN regexp_matches(substr(x, instr(x, ',') + 1), '^-?[0-9]+(\.[0-9]+)?$')
                                          THEN substr(x, instr(x, ',') + 1)::DOUBLE END}) AS marks
FROM items
"""

SCAN_NESTED_MARKS_SQL = NESTED_SQL

FLATTEN_NESTED_MARKS_SQL = f"""
SELECT line_no, item_pos::BIGINT AS item_pos, student, m.course AS course, m.mark AS mark FROM (
  SELECT line_no, student, unnest(marks) AS m, generate_subscripts(marks, 1) AS item_pos FROM ({NESTED_SQL})
)
"""

NESTED_COURSE_AVERAGE_SQL = f"""
SELECT course, sum(mark::DECIMAL(38,10))::DOUBLE / count(mark) AS avg
FROM ({FLATTEN_NESTED_MARKS_SQL}) WHERE mark IS NOT NULL GROUP BY course
"""

COURSE_RANK_NESTED_SQL = f"""
SELECT line_no, item_pos, student, course, mark,
       row_number() OVER (PARTITION BY course ORDER BY mark DESC, line_no, item_pos)::BIGINT AS rank
FROM ({FLATTEN_NESTED_MARKS_SQL}) WHERE mark IS NOT NULL
"""

STUDENT_AVERAGE_NESTED_SQL = f"""
WITH s AS (SELECT DISTINCT student FROM ({NESTED_SQL})),
m AS (SELECT student, count(mark) AS n, sum(mark::DECIMAL(38,10))::DOUBLE AS total
      FROM ({FLATTEN_NESTED_MARKS_SQL}) GROUP BY student)
SELECT s.student, coalesce(m.n, 0)::BIGINT AS n_marks, CASE WHEN m.n > 0 THEN m.total / m.n END AS avg
FROM s LEFT JOIN m USING (student)
"""

COURSE_MARK_QUANTILES_SQL = f"""
SELECT course, quantile_cont(mark, 0.25) AS q1, quantile_cont(mark, 0.5) AS median, quantile_cont(mark, 0.75) AS q3
FROM ({MARKS_SQL}) GROUP BY course
"""

BEST_MARKS_PER_LINE_SQL = f"""
WITH r AS (
  SELECT line_no, course, mark, row_number() OVER (PARTITION BY line_no ORDER BY mark DESC, course) AS place
  FROM ({FLATTEN_NESTED_MARKS_SQL}) WHERE mark IS NOT NULL
), b AS (
  SELECT line_no, list({{'course': course, 'mark': mark}} ORDER BY place) AS best_marks FROM r WHERE place <= 3 GROUP BY line_no
)
SELECT n.line_no, n.student, coalesce(b.best_marks, []) AS best_marks FROM ({NESTED_SQL}) n LEFT JOIN b USING (line_no)
"""

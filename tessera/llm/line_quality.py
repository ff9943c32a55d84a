"""Quality rules that clean documents line by line before judging them.

Each line is tested for navigation (menu separators between its words), for
punctuation (symbols, or marks piled up behind its words) and for boilerplate
(short legal and site notices, and repeats of an earlier line). Lines that fail
are removed, and a document that loses too much of its text goes as a whole.
Everything is a built-in column expression, so documents never leave the JVM and
nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Shares of a line's words, in percent.
MENU_PERCENT = 20
SYMBOL_PERCENT = 30
NOTICE_WORDS = 25
# A document stays if so much of its words is in lines that stay.
KEPT_PERCENT = 40

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WORD = r"[^\x20\x09-\x0D]+"
# Notices that sites put on every page.
NOTICE = (
    r"(?i)\b(licen[cs]ed under|released under the|all rights reserved|copyright|cookies?|terms of (use|service)"
    r"|privacy policy|enable javascript|sign up|log ?in|subscribe|click here|read more)\b"
)
# Two or more marks in a row behind a word, as in "sale!!" or "win$$$".
PILED = r"[^\s\p{L}\p{N}.]{2,}(?=\s|$)"


def _line_stays(line: Column) -> Column:
    """Whether a line passes the navigation, punctuation and boilerplate rules."""
    words = F.regexp_count(line, F.lit(WORD))
    menu = F.regexp_count(line, F.lit(r"(?<!\S)[|»›•>]+(?!\S)"))
    notice = (words <= NOTICE_WORDS) & line.rlike(NOTICE)
    return (
        (100 * menu < MENU_PERCENT * words)
        & (100 * F.regexp_count(line, F.lit(PILED)) < SYMBOL_PERCENT * words)
        & ~notice
    )


def _repeat_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of eight that occur twice or more in ``words``.

    Most texts have no such window, which the distinct window hashes tell. For the
    others, the windows are sorted by hash, those equal to a neighbour are put back
    in text order, and the words they cover are added up.
    """
    windows = f"transform(sequence(1, size(words) - {REPEAT_WINDOW - 1}), i -> xxhash64(slice(words, i, {REPEAT_WINDOW})))"
    hashed = rows.withColumn("hashes", F.expr(f"if(size(words) > {REPEAT_WINDOW}, {windows}, array())"))
    repeats = "size(array_distinct(hashes)) < size(hashes)"
    ordered = hashed.withColumn(
        "ordered", F.expr(f"if({repeats}, sort_array(transform(hashes, (h, i) -> struct(h, i))), null)")
    )
    next_one = "concat(slice(ordered, 2, size(ordered) - 1), array(null))"
    last_one = "concat(array(null), slice(ordered, 1, size(ordered) - 1))"
    marked = ordered.withColumn(
        "repeated",
        F.expr(
            f"""sort_array(filter(
                zip_with(
                    zip_with(ordered, {next_one}, (a, b) -> struct(a.h AS h, a.i AS i, a.h <=> b.h AS again)),
                    {last_one},
                    (a, b) -> if(a.again or a.h <=> b.h, a.i, null)),
                i -> i is not null))"""
        ),
    )
    covered = f"""aggregate(repeated, struct(0L AS words, 0L AS end),
        (s, i) -> struct(s.words + i + {REPEAT_WINDOW} - greatest(s.end, cast(i AS bigint)) AS words,
                         cast(i + {REPEAT_WINDOW} AS bigint) AS end),
        s -> s.words)"""
    return marked.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0).cast("long"))).drop(
        "hashes", "ordered", "repeated"
    )


def clean_lines(docs: DataFrame) -> DataFrame:
    """Quality counts, verdict and cleaned text of every row of ``docs`` (doc_id, text).

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, kept_words, clean_text``. A document fails the base rules
    with fewer than 20 words or with over 30% of them in repeated windows; it is
    kept if it passes and at least 40% of its words are in lines that stay. A
    null text counts as empty, and an empty text fails. Equal rows get equal results.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        "text",
        F.array_remove(F.split(F.translate("text", SPACES, " " * len(SPACES)), " "), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)).alias("lines"),
    )
    # Repeats of an earlier line go with the distinct lines alone.
    rows = _repeat_words(rows).withColumn("stay", F.filter(F.array_distinct("lines"), _line_stays))
    counted = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array_join("stay", "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        counted.withColumn("kept_words", F.regexp_count("clean_text", F.lit(WORD)).cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (100 * F.col("kept_words") >= KEPT_PERCENT * F.col("n_words")))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "kept_words", "clean_text",
        )
    )


def run_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of the ``documents`` table."""
    return clean_lines(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("clean_text")


# The counts and the base verdict; the verdict on lines is not restated here.
LINE_QUALITY_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
w AS (SELECT doc_id, text,
        list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words,
        list_filter(string_split(text, chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines
      FROM d),
windows AS (SELECT doc_id, i, list_slice(words, i, i + 7) AS win
            FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS i FROM w)),
twice AS (SELECT doc_id, i FROM windows
          QUALIFY count(*) OVER (PARTITION BY doc_id, win) > 1),
covered AS (SELECT doc_id, count(DISTINCT i + k) AS n FROM twice, range(8) t(k) GROUP BY doc_id)
SELECT w.doc_id,
       len(words)::BIGINT AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g'))::BIGINT AS word_chars,
       (length(text) - length(regexp_replace(text, '[#*$%&|<>]', '', 'g')))::BIGINT AS n_symbols,
       (len(lines) - len(list_distinct(lines)))::BIGINT AS n_dup_lines,
       coalesce(n, 0)::BIGINT AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(n, 0) > 30 * len(words) AS base_failed
FROM w LEFT JOIN covered USING (doc_id)
"""

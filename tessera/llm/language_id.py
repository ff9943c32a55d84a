"""Language identification by cross-parsing.

For each language, a suffix automaton holds every substring of a sample of
labelled text. A text is parsed against it greedily: each phrase is the longest
match that begins where the last one ended. Text of the sample's own language needs
few, long phrases, so the language with the fewest phrases per character wins.

Case is folded and everything but letters counts as one space. Texts are parsed in
blocks of 512 characters, all blocks of a batch side by side; a phrase ends with its
block, which adds the same to every language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import runs

# The sample that a language is learned from: so many pieces of so many characters,
# each from the middle of another document. This bounds the model whatever the input.
SAMPLE_PIECES = 60
PIECE_CHARS = 500
BLOCK_CHARS = 512
UNDETERMINED = "und"
# Documents whose checksum leaves this remainder are never learned from.
HOLD_OUT = (4, 2)

# Character classes: a skipped character, a space, a letter that no sample has, then the known letters.
_SKIP, _SPACE, _OTHER, _KNOWN = 0, 1, 2, 3
# If the samples have more letters than there are classes left, the rarest share this many.
SHARED_CLASSES = 64


class Model(NamedTuple):
    """``table[state, class]`` is twice the next state, plus one if a phrase begins with this character."""

    languages: list[str]
    roots: np.ndarray
    classes: np.ndarray
    table: np.ndarray


def _suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton of all substrings of ``codes``; state 0 is the root."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        state = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at != -1 and code not in steps[at]:
            steps[at][code] = state
            at = link[at]
        if at != -1:
            target = steps[at][code]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                clone = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at != -1 and steps[at].get(code) == target:
                    steps[at][code] = clone
                    at = link[at]
                link[target] = link[state] = clone
        last = state
    return steps


def _letter_classes(samples: dict[str, str]) -> np.ndarray:
    """Class of every code point, learned from the letters of the samples.

    Scripts of thousands of letters have more than there are classes. Then the most frequent
    letters have their own, and the others are dealt over shared ones, so that each still
    narrows down what it can be, and two in a row do so twice.
    """
    classes = np.full(0x110000, _OTHER, np.uint8)
    classes[:128] = _SPACE
    counts = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
    own, shared = 256 - _KNOWN, []
    if len(counts) > own:
        own -= SHARED_CLASSES
        shared = sorted(counts, key=lambda c: (-counts[c], c))[own:]
    class_of = {c: _KNOWN + own + k % SHARED_CLASSES for k, c in enumerate(sorted(shared))}
    class_of |= {c: k for k, c in enumerate(sorted(counts.keys() - class_of.keys()), _KNOWN)}
    for letter, found in class_of.items():
        classes[ord(letter)] = found
        if len(letter.upper()) == 1:
            classes[ord(letter.upper())] = found
    return classes


def _classes_of(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    found = classes[codes]
    found[1:][(found[1:] == _SPACE) & (found[:-1] == _SPACE)] = _SKIP
    return found


def build_model(samples: dict[str, str]) -> Model:
    """A model of the languages that ``samples`` maps to their texts."""
    languages = sorted(samples)
    classes = _letter_classes(samples)
    width = int(classes.max()) + 1
    tables, roots, first = [], [], 0
    for language in languages:
        codes = np.frombuffer(samples[language].encode("utf-32-le"), np.uint32)
        found = _classes_of(codes, classes)
        steps = _suffix_automaton(found[found != _SKIP].tolist())
        root = np.full(width, first * 2 + 1, np.int32)
        for code, state in steps[0].items():
            root[code] = (first + state) * 2 + 1
        table = np.tile(root, (len(steps), 1))
        # At the root every letter begins a phrase; a letter that the sample lacks is a phrase alone.
        for state, step in enumerate(steps[1:], 1):
            for code, target in step.items():
                table[state, code] = (first + target) * 2
        table[:, _SKIP] = (first + np.arange(len(steps))) * 2
        tables.append(table)
        roots.append(first)
        first += len(steps)
    joined = np.concatenate(tables) if tables else np.zeros((0, width), np.int32)
    return Model(languages, np.array(roots, np.int64), classes, joined)


def learn(docs: DataFrame) -> Model:
    """Learn every value of ``lang`` from a bounded sample of ``docs`` (doc_id, text, lang).

    Rows without text or lang are not used. The documents of a language are taken in
    the order of a hash, so the same table always gives the same model.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "lang"), "doc_id")
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - PIECE_CHARS) / 2).cast("int"))
    pieces = (
        docs.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
        .where("text is not null and lang is not null")
        .select("doc_id", "lang", F.substring("text", middle, F.lit(PIECE_CHARS)).alias("piece"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_PIECES)
        .orderBy("lang", "place")
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in pieces:
        samples.setdefault(row["lang"], []).append(row["piece"])
    return build_model({lang: "\n".join(texts) for lang, texts in samples.items()})


def _phrases(model: Model, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Phrases that each text needs in each language."""
    lengths = np.diff(bounds)
    blocks = -(-lengths // BLOCK_CHARS)
    ends = np.cumsum(blocks)
    grid = np.full((int(ends[-1]) if len(ends) else 0, BLOCK_CHARS), _SKIP, np.uint8)
    text = np.repeat(np.arange(len(lengths)), lengths)
    within = np.arange(len(found)) - bounds[text]
    grid.reshape(-1)[(ends - blocks)[text] * BLOCK_CHARS + within] = found
    width = model.table.shape[1]
    flat = model.table.reshape(-1)
    steps = np.ascontiguousarray(grid.T)
    totals = np.zeros((len(lengths), len(model.roots)), np.int64)
    block_text = np.repeat(np.arange(len(lengths)), blocks)
    for k, root in enumerate(model.roots):
        state = np.full(len(grid), root, np.int32)
        count = np.zeros(len(grid), np.int32)
        for column in steps:
            move = flat.take(state * width + column)
            count += move & 1
            state = move >> 1
        totals[:, k] = np.bincount(block_text, count, len(lengths))
    return totals


def identify(model: Model, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of every text of a column, and how far it leads, from 0 to 1."""
    names: list[str] = []
    scores: list[np.ndarray] = []
    for first, end, data, byte_bounds in runs(column):
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        bounds = starts[byte_bounds]
        found = _classes_of(codes, model.classes)
        best = np.zeros(end - first, np.int64)
        lead = np.zeros(end - first)
        if model.languages:
            phrases = _phrases(model, found, bounds)
            best = phrases.argmin(axis=1)
            if len(model.languages) > 1:
                two = np.partition(phrases, 1, axis=1)[:, :2]
                lead = 1 - two[:, 0] / np.maximum(two[:, 1], 1)
            else:
                lead = np.ones(end - first)
        known = np.concatenate(([0], np.cumsum(found >= _KNOWN)))
        for i in range(end - first):
            letters = known[bounds[i + 1]] > known[bounds[i]]
            # Letters of other scripts are told from signs one by one.
            if not letters:
                letters = any(chr(c).isalpha() for c in codes[bounds[i] : bounds[i + 1]])
            if letters and model.languages:
                names.append(model.languages[best[i]])
            else:
                names.append(UNDETERMINED)
                lead[i] = 0.0
        scores.append(lead)
    return names, np.concatenate(scores) if scores else np.empty(0)


def _held_out() -> Column:
    """Whether a document is kept out of learning, by the checksum of its id; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % HOLD_OUT[0] == HOLD_OUT[1]


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs`` (doc_id, text).

    A text without a letter, null texts included, is ``und`` with score 0, and so is
    every text if no language was learned. Of equally good languages, the first in
    alphabetical order is taken. Only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = identify(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores)],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    return docs.select(
        F.col("doc_id").cast("long"), _held_out().alias("held_out"), F.col("text").cast("string")
    ).mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return predict_languages(docs, learn(docs.where(~_held_out())))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` less those without any language; all stay if no language could be learned."""
    model = learn(docs.where(~_held_out()))
    if not model.languages:
        return docs
    shared = spark.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, _ = identify(shared.value, batch.column("text"))
            yield batch.filter(pa.array([name != UNDETERMINED for name in names], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

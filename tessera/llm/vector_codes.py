"""Compression of vectors: each part of a vector becomes the number of a codebook entry.

Codebooks are fitted by rounds of assigning every part to its nearest entry and moving
the entries to the means of their parts. All arithmetic is on integers, so the result
does not depend on how rows are dealt out. For every part, the grid cell that it lies in
is looked up. A cell remembers the entries that can be nearest to some point in it:
those whose least distance to the cell is no more than the smallest greatest distance of
any entry. Only these are measured against the part itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vectors import grid_vectors, matrix
from tessera.runtime import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Side of a grid cell, and how many cells a task remembers.
CELL = 16
KNOWN_CELLS = 200_000


class NearestEntry:
    """The nearest entry of one codebook, with the possible entries of the cells seen lately at hand."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.squares = (entries.astype(np.float64) ** 2).sum(1)
        # From the middle of a cell to its corners.
        self.reach = CELL / 2 * entries.shape[1] ** 0.5
        self.cells: dict[bytes, np.ndarray] = {}

    def _learn(self, keys: list[bytes]) -> None:
        middles = np.frombuffer(b"".join(keys), np.int64).reshape(len(keys), -1) * CELL + CELL // 2
        far = middles.astype(np.float64)
        apart = np.sqrt((far**2).sum(1)[:, None] - 2 * far @ self.entries.T + self.squares)
        # An entry is at least ``apart - reach`` and at most ``apart + reach`` from any point of the cell.
        possible = apart <= apart.min(1)[:, None] + 2 * self.reach + 1e-3
        owner, entry = np.nonzero(possible)
        found = np.split(entry, np.searchsorted(owner, np.arange(1, len(keys))))
        self.cells.update(zip(keys, found, strict=True))

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each row and its squared distance; the lower index wins a tie."""
        if len(self.cells) > KNOWN_CELLS:
            self.cells.clear()
        cells = np.ascontiguousarray(parts // CELL)
        keys = cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel().tolist()
        new = [k for k in dict.fromkeys(keys) if k not in self.cells]
        if new:
            self._learn(new)
        found = [self.cells[k] for k in keys]
        sizes = np.array([len(f) for f in found])
        entry = np.concatenate(found)
        squared = ((np.repeat(parts, sizes, axis=0) - self.entries[entry]) ** 2).sum(1)
        best = np.minimum.reduceat(squared * ENTRIES + entry, np.cumsum(sizes) - sizes)
        return best % ENTRIES, best // ENTRIES


def _first_codebooks(grid: DataFrame, parts: int) -> np.ndarray:
    """Parts of the vectors with the smallest ids; their ids are found first, without the vectors."""
    last = grid.select("vec_id").orderBy(F.asc_nulls_last("vec_id")).limit(ENTRIES).agg(F.max("vec_id"), F.count("vec_id")).first()
    within = F.col("vec_id") <= last[0] if last[1] == ENTRIES else F.lit(True)
    rows = grid.where(within).orderBy(F.asc_nulls_last("vec_id"), "x").limit(ENTRIES).select("x").collect()
    first = np.array([r["x"] for r in rows], np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components cannot be cut into {parts} equal parts")
    return np.stack(np.split(first, parts, axis=1))


def _next_codebooks(grid: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round; every task sends one row of sums for each entry that it used."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(book) for book in books]
        counts = np.zeros((parts, entries), np.int64)
        sums = np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for k, own in enumerate(np.split(matrix(batch.column("x")), parts, axis=1)):
                entry, _ = nearest[k].find(own)
                counts[k] += np.bincount(entry, minlength=entries)
                for j in range(width):
                    sums[k, :, j] += np.bincount(entry, own[:, j], entries).astype(np.int64)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"],
        )

    used = grid.select("x").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    means = used.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[j]) for j in range(width))).alias("sums"))
    moved = books.copy()
    # At most one row for each entry of the codebooks.
    for row in means.collect():
        moved[row["part"], row["entry"]] = [s // row["n"] for s in row["sums"]]
    return moved


def fit_codebooks(grid: DataFrame, parts: int = PARTS, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) of the vectors ``x`` of ``grid`` (vec_id, x).

    They begin as the parts of the 256 vectors with the smallest ids (of equal ids, the
    smaller vectors), fewer if there are fewer. An entry that is nearest to no part stays.
    """
    books = _first_codebooks(grid, parts)
    for _ in range(rounds):
        books = _next_codebooks(grid, books)
    return books


def encode_vectors(grid: DataFrame, books: np.ndarray) -> DataFrame:
    """The columns of ``grid`` without ``x``, and ``code`` (binary, one byte a part) and ``error`` (squared distance)."""
    kept = [c for c in grid.columns if c != "x"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(book) for book in books]
        for batch in batches:
            found = [n.find(own) for n, own in zip(nearest, np.split(matrix(batch.column("x")), len(books), axis=1), strict=True)]
            code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = pa.array(sum(squared for _, squared in found))
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([c.tobytes() for c in code]), error], names=[*kept, "code", "error"])

    fields = ", ".join(f"`{c}` {grid.schema[c].dataType.simpleString()}" for c in kept)
    return grid.mapInArrow(encode, f"{fields}, code binary, error long")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every whole vector of ``vectors`` (vec_id, embedding, label).

    ``code`` is in hexadecimal. ``label_error`` adds up the errors of all rows with the same
    label, null being one. :func:`~tessera.llm.vectors.grid_vectors` says which vectors are
    whole. Repeated rows each count and each have a row; without whole vectors there are none.
    """
    grid = grid_vectors(vectors, ["vec_id", "label"])
    if grid.isEmpty():
        books = np.zeros((PARTS, 0, 0), np.int64)
    else:
        books = fit_codebooks(grid)
    codes = materialize(encode_vectors(grid, books))
    totals = materialize(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table."""
    return compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

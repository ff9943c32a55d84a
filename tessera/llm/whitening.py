"""Whitened embeddings: the leading principal components, each scaled to variance one.

The covariance matrix is summed by Spark, exactly, on integer coordinates. Its leading
eigenvalues are told apart by counting: the signs of the pivots of an LDLᵀ factorisation
of ``V - s I`` say how many eigenvalues lie above s. Once an interval holds the wanted
eigenvalue alone, Rayleigh quotient iteration finishes it, and the counts at both sides
of the result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vectors import grid_vectors, matrix

COMPONENTS = 8
# So many rows of coordinates are multiplied at once; the products are exact in double precision.
_BLOCK = 256
# Eigenvalues closer than this share of the largest count as equal, and smaller ones as zero.
_EQUAL = 1e-13


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the pivots of an LDLᵀ factorisation.

    A pivot is one diagonal entry, or a block of two rows, which has one eigenvalue of
    each sign, where the greatest entry is far off the diagonal (Bunch and Parlett).
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        one = int(diagonal.argmax())
        row, column = np.unravel_index(np.abs(rest - np.diag(np.diag(rest))).argmax(), rest.shape)
        if diagonal[one] >= 0.64 * abs(rest[row, column]):
            if rest[one, one] == 0:
                break
            pivot, sign = [one], rest[one, one] > 0
        else:
            pivot, sign = [int(row), int(column)], 1
        above += int(sign)
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _polish(matrix: np.ndarray, low: float, high: float, found: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, at right angles to the vectors found before."""
    basis = np.array(found).reshape(-1, len(matrix))
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    shift, scale = (low + high) / 2, np.abs(matrix).max()
    best = (np.inf, shift, vector)
    for step in range(40):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += scale * 1e-15
            continue
        for _ in range(2):
            vector = vector - basis.T @ (basis @ vector)
        vector = vector / np.linalg.norm(vector)
        value = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - value * vector)
        if step > 3 and error >= best[0]:
            break
        if error < best[0]:
            best = (error, value, vector)
        # The first steps keep to the middle, so that the vector turns to the eigenvalue of this interval.
        if step >= 2:
            shift = value
    return best[1], best[2]


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows.

    At most ``most``, and none that is zero. Of equal eigenvalues any vectors at right
    angles are given.
    """
    top = float(np.abs(matrix).sum(1).max()) if len(matrix) else 0.0
    wanted = min(most, count_above(matrix, top * _EQUAL)) if top else 0
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(1, wanted + 1):
        # More than ``number - 1`` eigenvalues lie above ``low``, no more than that above ``high``.
        low, high = 0.0, top * (1 + 1e-12)
        while True:
            middle = (low + high) / 2
            n = count_above(matrix, middle)
            low, high = (middle, high) if n >= number else (low, middle)
            close = high - low <= top * _EQUAL
            if not close and (high - low > top / 64 or count_above(matrix, low) - count_above(matrix, high) > 1):
                continue
            value, vector = _polish(matrix, low, high, vectors)
            # Counts at both sides of the result certify its number.
            slack = top * _EQUAL * 4
            if close or count_above(matrix, value + slack) < number <= count_above(matrix, value - slack):
                break
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(wanted, len(matrix))


def _moments(grid: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, sum of ``x``, and its exact covariance matrix, in two passes: the sums, then centred products."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(width, np.int64), 0
        for batch in batches:
            total += matrix(batch.column("x")).sum(0)
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total], pa.list_(pa.int64()))], names=["n", "sums"])

    found = grid.select("x").mapInArrow(add_up, "n long, sums array<long>")
    first = found.agg(F.sum("n"), *(F.sum(F.col("sums")[j]) for j in range(width))).first()
    n, sums = first[0], list(first[1:])
    centre = np.array([round(s / n) for s in sums], np.int64)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width), np.int64)
        for batch in batches:
            near = (matrix(batch.column("x")) - centre).astype(np.float64)
            for at in range(0, len(near), _BLOCK):
                block = near[at : at + _BLOCK]
                products += (block.T @ block).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(products), pa.list_(pa.int64()))], names=["i", "row"])

    rows = grid.select("x").mapInArrow(multiply, "i long, row array<long>").groupBy("i")
    # One row a dimension.
    added = rows.agg(*(F.sum(F.col("row")[j].cast("decimal(20,0)")) for j in range(width))).orderBy("i").collect()
    # What is left of the mean after rounding, times n, is taken off exactly.
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    covariance = [[(n * int(row[j + 1]) - rest[row[0]] * rest[j]) / (n * n) for j in range(width)] for row in added]
    return n, sums, np.array(covariance)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum over the dimensions of ``(n x - sums)^2``, exact: in Python's integers where 64 bits are too few."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if largest**2 * x.shape[1] < 1 << 63:
        return pa.array(((n * x - np.array(sums, np.int64)) ** 2).sum(1)).cast(pa.decimal128(38, 0))
    found = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(1)
    return pa.array([Decimal(int(v)) for v in found], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` of every whole vector of ``vectors`` (vec_id, embedding).

    ``whitened`` and ``explained`` hold one number a component, in order of falling
    variance: the centred vector along the component in standard deviations, and the
    component's share of all variance. There are fewer than ``components`` if fewer have
    any variance. ``deviation`` is ``n²`` times the squared distance from the mean, on the
    grid of :func:`~tessera.llm.vectors.grid_vectors`, which also says which vectors are
    whole. ``identity_error`` is measured: the greatest entry by which the covariance of
    ``whitened`` over all rows differs from the identity. Repeated rows count and stay.
    """
    grid = grid_vectors(vectors, ["vec_id"])
    first = grid.select(F.size("x").alias("n")).first()
    width = first["n"] if first else 0
    n, sums, covariance = _moments(grid, width) if width else (0, [], np.zeros((0, 0)))
    values, axes = leading_components(covariance, components)
    scaled = axes.T / np.sqrt(values)
    centre = np.array([s / n for s in sums])
    k = len(values)
    explained = F.array(*(F.lit(float(v / covariance.trace())) for v in values)).cast("array<double>")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, total = np.zeros((k, k)), np.zeros(k)
        for batch in batches:
            own = (matrix(batch.column("x")) - centre) @ scaled
            products += own.T @ own
            total += own.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([np.append(products, total)], pa.list_(pa.float64()))], names=["sums"])

    error = 0.0
    if k:
        measured = grid.select("x").mapInArrow(measure, "sums array<double>")
        added = np.array(measured.agg(*(F.sum(F.col("sums")[j]) for j in range(k * k + k))).first()) / n
        error = float(np.abs(added[: k * k].reshape(k, k) - np.outer(added[k * k :], added[k * k :]) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            own = pa.array(list((x - centre) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _deviations(x, n, sums), own], names=["vec_id", "deviation", "whitened"])

    return grid.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    )


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row a vector and component of the ``embeddings`` table; a deviation beyond 64 bits is null."""
    found = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.select(
        "vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of"),
    ).select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")

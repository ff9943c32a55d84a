"""Embedding vectors as integer grid coordinates, on which sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import materialize

STEPS = 1024
# Coordinates stay within this distance of zero, so that sums of squares over some
# hundred dimensions are exact in double precision. It is a component of 4,096.
FARTHEST = 1 << 22


def grid_vectors(vectors: DataFrame, keep: list[str], vector: str = "embedding") -> DataFrame:
    """The columns ``keep`` of every row with a whole vector, and its coordinates ``x`` (array of long).

    A component c becomes ``floor(1024 * c)``, held within ±2^22. Left out are rows whose
    vector is null, empty, holds a null, NaN or infinite component, or has another length
    than most vectors (of equally frequent lengths the greater counts). The result is a
    written table, since its users read it several times.
    """
    parts = F.col(vector).cast("array<double>")
    whole = F.forall(parts, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    grid = F.transform(parts, lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST)))))
    found = materialize(vectors.where((F.size(vector) > 0) & whole).select(*keep, grid.alias("x")))
    lengths = found.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1)
    most = lengths.first()
    return found.where(F.size("x") == (most["n"] if most else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long lists without nulls as one row a list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

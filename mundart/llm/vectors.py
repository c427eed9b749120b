"""Read embedding columns in Arrow tasks and compare vectors in double precision."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and every component finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (as doubles) of the rows whose vector has a direction."""
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(usable(F.col("embedding")))


def by_length(batches: Iterator[pa.RecordBatch], column: str = "embedding"
              ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of rows whose vectors have the same number of components, with these as a matrix."""
    for batch in batches:
        vectors = batch.column(column)
        lengths = vectors.value_lengths().to_numpy()
        for n in np.unique(lengths):
            part = batch if (lengths == n).all() else batch.filter(pa.array(lengths == n))
            yield part, part.column(column).flatten().to_numpy().reshape(-1, n)


def units(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest component first, so that squares stay in range."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def packed(matrix: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix)], pa.binary())


def unpacked(column: pa.ChunkedArray | pa.Array, dtype: str) -> np.ndarray:
    """The matrix whose rows ``packed`` wrote."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)

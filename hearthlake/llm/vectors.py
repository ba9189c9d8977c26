"""Helpers for vector columns: validation, Arrow/NumPy conversion and batch-wise aggregation."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.ragged import Ragged


class VectorShape(NamedTuple):
    rows: int
    dimensions: int


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, infinite or NaN elements."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < float("inf"))


def most_common_shape(vectors: DataFrame) -> VectorShape:
    """Return the most common ``vector`` length with its row count. Ties go to the larger length."""
    dim_counts = vectors.groupBy(F.size("vector").alias("dimensions")).count()
    return VectorShape(
        *dim_counts.agg(F.max(F.struct("count", "dimensions"))).first()[0] or (0, 0)
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a float64 matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        lists.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(lists), width)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def sum_over_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to every batch and sum the results in a single pass.

    Partial sums are combined in a shuffle, so the driver collects only one array of ``shape``.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"cell": np.arange(len(partial_sum)), "value": partial_sum}
        )

    partial_sums = rows.mapInArrow(sum_partition, "cell bigint, value double")
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.put(cell_sums["cell"].to_numpy(), cell_sums["value"].to_numpy())
    return total

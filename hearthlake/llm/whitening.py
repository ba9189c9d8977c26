"""PCA whitening: project embeddings onto uncorrelated, unit-variance principal components.

The covariance matrix is never materialized. Each pass multiplies it by a thin block of vectors, so
the per-row cost and the data collected scale with the number of components rather than the squared
dimension. Rows are centered before multiplication to avoid precision loss when the mean is large.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.subspace_iteration import leading_eigenpairs
from hearthlake.llm.vectors import (
    is_finite,
    sum_over_batches,
    to_lists,
    to_matrix,
    most_common_shape,
)
from hearthlake.operators.frames import get_schema_ddl
from hearthlake.sources.scratch import materialize, scratch_scope

# Components below this fraction of the largest variance contain only rounding error.
MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct vectors with element-wise sum ``totals``.

    Attributes:
        axes: Unit eigenvectors of the covariance as columns, each with its largest entry positive.
        variances: The eigenvalues in descending order. Covariances are normalized by ``count``.
        total_variance: The trace of the covariance matrix.
        residual: The maximum ``|Vv - ev|`` over all axes, relative to the largest variance.
        identity_error: The maximum absolute element-wise difference between the whitened vectors'
            covariance and the identity matrix, measured on the data.
    """

    count: int
    totals: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    identity_error: float = 0.0

    def center(self, vectors: pa.Array) -> np.ndarray:
        return to_matrix(vectors, len(self.totals)) - self.totals / self.count

    def project(self, centered: np.ndarray) -> np.ndarray:
        return centered @ self.axes / np.sqrt(self.variances)


def fit_whitening(
    embeddings: DataFrame, components: int = 16, tolerance: float = 1e-13
) -> WhiteningModel:
    """Fit the top principal components of the ``embedding`` column, without sampling.

    Vectors are deduplicated first so that duplicates cannot bias the components. A vector is
    excluded if it is null or empty, contains a null or non-finite element, or does not have the
    most common length. Other columns are ignored. If the centered data has rank below
    ``components``, fewer components are returned; empty input or a single vector yields none.
    Components with equal variance form an arbitrary orthonormal basis of their eigenspace.

    Args:
        tolerance: Convergence threshold for ``residual``.
    """
    if components < 1:
        raise ValueError("components must be at least 1")
    vectors = embeddings.select(F.col("embedding").alias("vector"))
    with scratch_scope():
        distinct = materialize(vectors.filter(is_finite(F.col("vector"))).distinct())
        count, dim = most_common_shape(distinct)
        return _fit(
            distinct.filter(F.size("vector") == dim), count, dim, components, tolerance
        )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and a ``whitened`` array for each row with a valid vector.

    A vector is valid if all its elements are finite and its length matches the fitted dimension.
    Duplicate rows and null ids pass through, and other columns are ignored.
    """
    vector = F.col("embedding")
    valid_df = embeddings.filter(
        is_finite(vector) & (F.size(vector) == len(model.totals))
    )
    valid_df = valid_df.select("vec_id", "embedding")

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = model.project(model.center(batch["embedding"]))
            yield batch.append_column("whitened", to_lists(whitened))

    return valid_df.mapInArrow(
        transform, f"{get_schema_ddl(valid_df)}, whitened array<double>"
    )


def _fit(
    vectors: DataFrame, count: int, dim: int, components: int, tolerance: float
) -> WhiteningModel:
    totals = sum_over_batches(
        vectors, lambda batch: to_matrix(batch[0], dim).sum(axis=0), (dim,)
    )
    mean_model = WhiteningModel(count, totals, np.zeros((dim, 0)), np.zeros(0))

    def compute_mean(
        batch_fn: Callable[[np.ndarray], np.ndarray], *shape: int
    ) -> np.ndarray:
        sums = sum_over_batches(
            vectors, lambda batch: batch_fn(mean_model.center(batch[0])), shape
        )
        return sums / count

    def apply_covariance(block: np.ndarray) -> np.ndarray:
        return compute_mean(
            lambda centered: centered.T @ (centered @ block), *block.shape
        )

    trace = (
        compute_mean(lambda centered: np.square(centered).sum(), 1)[0]
        if count > 1
        else 0.0
    )
    if not trace:
        return mean_model
    variances, axes, residual = leading_eigenpairs(
        apply_covariance, dim, min(components, dim), tolerance
    )
    axes = axes * np.where(axes.max(axis=0) >= -axes.min(axis=0), 1, -1)
    keep_mask = variances > MIN_VARIANCE_RATIO * variances[0]
    model = WhiteningModel(
        count, totals, axes[:, keep_mask], variances[keep_mask], float(trace), residual
    )

    def sum_moments(centered: np.ndarray) -> np.ndarray:
        whitened = model.project(centered)
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    n_axes = len(model.variances)
    mean, *second_moments = compute_mean(sum_moments, n_axes + 1, n_axes)
    error = np.abs(
        np.array(second_moments) - np.outer(mean, mean) - np.eye(n_axes)
    ).max()
    return replace(model, identity_error=float(error))

"""Binary quantization of randomly rotated vectors, for distance estimation with bounded error.

Implements the RaBitQ quantizer of Gao and Long (2024). Each vector is represented by its residual
from the nearest centroid. The residual is randomly rotated and quantized to its sign bits. Two
scalars correct for the quantization loss: ``radius``, the residual's norm, and ``alignment``, the
cosine similarity between the residual and its code. The rotation makes the estimate unbiased and
its error bound valid for any data distribution.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_CLUSTERING_STEPS = 10

# Lookup table from byte value to its eight signs, in ``np.packbits`` bit order.
_BYTE_SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1


class BinaryCodes(NamedTuple):
    bits: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer with ``centers`` (cells x dimensions) and ``rotation`` (dimensions x bits)."""

    centers: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int, seed: int) -> "Quantizer":
        """Fit up to ``cells`` centroids with k-means. Codes are padded to a multiple of 64 bits."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        num_bits = -(-dimensions // 64) * 64
        rotation = np.linalg.qr(rng.standard_normal((num_bits, dimensions))).Q.T
        sample = np.unique(sample, axis=0)
        quantizer = cls(rng.permutation(sample)[:cells], rotation)
        for _ in range(_CLUSTERING_STEPS):
            assignments = quantizer.nearest_cells(sample)
            centroids = [
                sample[assignments == cell].mean(axis=0)
                for cell in np.unique(assignments)
            ]
            quantizer = cls(np.array(centroids), rotation)
        return quantizer

    @property
    def dimensions(self) -> int:
        return len(self.rotation)

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        return self._squared_distances(vectors).argmin(axis=1)

    def gaps_to_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each vector to any member of each cell.

        The bound is the distance to the bisecting hyperplane between the cell's centroid and the
        vector's nearest centroid.
        """
        sq_dists = self._squared_distances(vectors)
        nearest_centroids = self.centers[sq_dists.argmin(axis=1)]
        centroid_dists = np.sqrt(self._squared_distances(nearest_centroids).clip(min=0))
        margins = (
            sq_dists
            - sq_dists.min(axis=1, keepdims=True)
            - 1e-9 * sq_dists.max(initial=0)
        )
        return np.divide(
            margins,
            2 * centroid_dists,
            out=np.zeros_like(margins),
            where=centroid_dists > 0,
        )

    def encode(self, vectors: np.ndarray, cells: np.ndarray) -> BinaryCodes:
        """Quantize vectors. A vector equal to its centroid gets radius 0 and alignment 1."""
        rotated = (vectors - self.centers[cells]) @ self.rotation
        radius = np.linalg.norm(rotated, axis=1)
        projection = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        alignment = np.divide(
            projection, radius, out=np.ones_like(radius), where=radius > 0
        )
        return BinaryCodes(
            np.packbits(rotated > 0, axis=1), radius, alignment.clip(max=1)
        )

    def estimate(
        self, query: np.ndarray, cell: int, codes: BinaryCodes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated squared distance to each vector in a cell, and its standard error.

        Inner products are computed with per-byte lookup tables, so the codes stay packed.
        """
        rotated = (query - self.centers[cell]) @ self.rotation
        num_bits = len(rotated)
        query_norm = np.linalg.norm(rotated)
        lookup_tables = rotated.reshape(-1, 8) @ _BYTE_SIGNS.T / np.sqrt(num_bits)
        inner_products = sum(
            table.take(column) for table, column in zip(lookup_tables, codes.bits.T)
        )
        scale = 2 * codes.radius / codes.alignment
        std_error = (
            scale * query_norm * np.sqrt((1 - codes.alignment**2) / (num_bits - 1))
        )
        return codes.radius**2 + query_norm**2 - scale * inner_products, std_error

    def _squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        # Shift the origin to a centroid so an offset shared by all vectors causes no precision loss.
        points = vectors - self.centers[0]
        centroids = self.centers - self.centers[0]
        sq_norms = np.square(points).sum(axis=1, keepdims=True) + np.square(
            centroids
        ).sum(axis=1)
        return sq_norms - 2 * points @ centroids.T

"""Matrix-free computation of the leading eigenpairs of a covariance matrix.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). A block
of vectors is multiplied by a Chebyshev polynomial of the matrix, which is bounded by 1 on the
unwanted eigenvalues and grows as fast as any polynomial can above them. The block is then
orthonormalized by QR and rotated to its Ritz vectors. This repeats until their residuals are within
tolerance.

Each polynomial degree costs one matrix product, and therefore one pass over the data.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

type Product = Callable[[np.ndarray], np.ndarray]

MAX_DEGREE = 8

# Maximum amplification of any direction in the block, so QR does not lose the others to rounding.
_MAX_GAIN = 1e7

# If the block has not converged after this many filters, its boundary falls inside an eigenvalue
# cluster, so its width is doubled.
_FILTERS_PER_WIDTH = 10


class Eigenpairs(NamedTuple):
    """Descending ``values``, unit ``vectors`` as columns, and the largest relative ``residual``."""

    values: np.ndarray
    vectors: np.ndarray
    residual: float


class _MinEigenvalueEstimator:
    """Matrix product wrapper that estimates the smallest eigenvalue with one Lanczos step per call.

    The filter need not damp anything below this estimate, ``floor``. On a flat spectrum, which is
    typical of embeddings, that saves most of the passes.
    """

    def __init__(self, matmul: Product, start: np.ndarray):
        self.floor = 0.0
        self._multiply = matmul
        self._basis = (start / np.linalg.norm(start))[:, None]
        self._images = np.zeros((len(start), 0))

    def __call__(self, block: np.ndarray) -> np.ndarray:
        if self._images.shape == self._basis.shape:
            return self._multiply(block)
        images = self._multiply(np.column_stack([block, self._basis[:, -1]]))
        self._images = np.column_stack([self._images, images[:, -1]])
        values, _, _, residuals = _rayleigh_ritz(self._basis, self._images)
        self.floor = max(values[-1] - residuals[-1], 0.0) if len(values) > 3 else 0.0
        extended_basis = np.linalg.qr(np.column_stack([self._basis, images[:, -1]])).Q
        self._basis = np.column_stack([self._basis, extended_basis[:, len(values) :]])
        return images[:, :-1]


def leading_eigenpairs(
    matmul: Product, n_dims: int, k: int, tolerance: float = 1e-13, seed: int = 0
) -> Eigenpairs:
    """Return the ``k`` largest eigenpairs of a nonzero positive semi-definite matrix.

    Args:
        matmul: Multiplies the matrix by a block with ``n_dims`` rows.
        tolerance: Maximum residual ``|Av - ev|`` of each pair, relative to the largest ``e``.

    Raises:
        ArithmeticError: Rounding errors exceed the tolerance.
    """
    rng = np.random.default_rng(seed)
    operator = _MinEigenvalueEstimator(matmul, rng.standard_normal(n_dims))
    block = rng.standard_normal((n_dims, min(n_dims, max(2 * k, k + 8))))
    n_filters = 0
    while True:
        block = np.linalg.qr(block).Q
        values, block, images, residuals = _rayleigh_ritz(block, operator(block))
        residuals = residuals[:k] / values[0]
        if residuals.max() <= tolerance:
            return Eigenpairs(values[:k], block[:, :k], float(residuals.max()))

        # Lock converged vectors: the filter skips them and orthogonalizes the rest against them.
        n_locked = int(np.argmax(residuals > tolerance))
        radius = max((values[-1] - operator.floor) / 2, tolerance * values[0])
        center = values[-1] - radius
        growth_rates = np.arccosh(
            np.maximum((values[[n_locked, k - 1]] - center) / radius, 1 + 1e-9)
        )
        max_safe_degree, required_degree = (
            np.arccosh([_MAX_GAIN, 10 * residuals.max() / tolerance]) / growth_rates
        )
        degree = max(1, min(int(max_safe_degree), int(required_degree) + 1, MAX_DEGREE))
        block[:, n_locked:] = _apply_chebyshev_filter(
            operator, block, images, n_locked, center, radius, degree
        )

        if (n_filters := n_filters + 1) % _FILTERS_PER_WIDTH == 0:
            if len(values) == n_dims:
                raise ArithmeticError(f"The residual stays at {residuals.max():.1e}")
            block = np.column_stack([block, rng.standard_normal(block.shape)])[
                :, :n_dims
            ]


def _rayleigh_ritz(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return descending Ritz values, vectors, images and residuals for an orthonormal basis."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values = values[::-1]
    vectors = basis @ rotation[:, ::-1]
    images = images @ rotation[:, ::-1]
    return values, vectors, images, np.linalg.norm(images - vectors * values, axis=0)


def _apply_chebyshev_filter(
    matmul: Product,
    block: np.ndarray,
    images: np.ndarray,
    n_locked: int,
    center: float,
    radius: float,
    degree: int,
) -> np.ndarray:
    """Damp the eigenvalues within ``radius`` of ``center`` in the block's unlocked columns."""
    locked = block[:, :n_locked]

    def shift_and_deflate(vectors: np.ndarray, vector_images: np.ndarray) -> np.ndarray:
        shifted = (vector_images - center * vectors) / radius
        return shifted - locked @ (locked.T @ shifted)

    previous = block[:, n_locked:]
    current = shift_and_deflate(block[:, n_locked:], images[:, n_locked:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, matmul(current)) - previous,
        )
    return current

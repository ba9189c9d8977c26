"""Test whitening against a dense eigendecomposition of the covariance matrix."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthlake.llm import jobs
from hearthlake.llm.subspace_iteration import leading_eigenpairs
from hearthlake.llm.whitening import fit_whitening, whiten
from tests.llm.corpora import make_embeddings_df, make_invalid_vectors
from tests.support import assert_rows, rows

SPECTRA = {
    "flat": np.linspace(70, 58, 64),
    "flat under two spikes": np.r_[1e6, 400, np.linspace(70, 50, 62)],
    "flat above a hole": np.r_[np.linspace(70, 60, 99), 0],
    "steep": 0.3 ** np.arange(80),
    "wide": 1 / np.arange(1, 401),
    "low rank": np.r_[5, 3, 1, np.zeros(61)],
    "equal across the block's end": np.r_[np.ones(40), np.zeros(24)],
    "almost equal across it": np.r_[
        1 + 1e-7 * np.arange(45, 0, -1), np.linspace(0.5, 0, 60)
    ],
    "all equal": np.ones(64),
    "small": np.arange(16.0, 0, -1),
}


def run_eigensolver(spectrum: np.ndarray) -> tuple[np.ndarray, tuple, list[int]]:
    """Return a matrix with this spectrum, its 16 leading eigenpairs, and each product's block width."""
    basis = np.linalg.qr(
        np.random.default_rng(5).standard_normal((len(spectrum),) * 2)
    ).Q
    matrix = basis * spectrum @ basis.T
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    return matrix, leading_eigenpairs(multiply, len(spectrum), 16), block_widths


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_on_difficult_spectra(name):
    matrix, (eigenvalues, eigenvectors, _), _ = run_eigensolver(SPECTRA[name])
    assert np.abs(eigenvalues - SPECTRA[name][:16]).max() < 1e-12 * eigenvalues[0]
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-12 * eigenvalues[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(16)).max() < 1e-13


def test_filtered_iteration_converges_in_few_narrow_products_on_flat_spectrum():
    *_, block_widths = run_eigensolver(SPECTRA["flat"])
    assert len(block_widths) <= 35 and max(block_widths) == 33


def test_sample_embeddings_match_dense_eigendecomposition(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = ((vectors - vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-17:-1
    ]
    report = np.array(
        sorted(rows(jobs.whitening_report(spark, str(data_root / "sf0.01"))))
    )
    _, component, n, whitened, explained, error = report.reshape(len(vectors), 16, 6).T
    assert (component.T == np.arange(1, 17)).all() and (n == len(vectors)).all()
    assert (
        np.abs(whitened.T * np.sign(whitened.T[0] * expected[0]) - expected).max()
        < 1e-9
    )
    assert np.allclose(
        explained.T, eigenvalues[:-17:-1] / eigenvalues.sum(), rtol=1e-12, atol=0
    )
    assert error.max() < 1e-12


def test_edge_case_rows_with_large_mean_and_rank_deficient_covariance(spark):
    offset = 1e9
    corners = [[offset + x, offset + y, offset] for x in (-3, 3) for y in (-1, 1)]
    duplicates = [(0, corners[0]), (None, corners[0]), (4, corners[0])]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(corners), *duplicates, *make_invalid_vectors(3)]
    )
    whitening = fit_whitening(embeddings_df)
    assert (whitening.count, whitening.total_variance) == (4, 10)
    assert (
        whitening.variances == pytest.approx([9, 1])
        and whitening.identity_error < 1e-12
    )
    assert_rows(
        whiten(embeddings_df, whitening).selectExpr(
            "vec_id", "whitened[0]", "whitened[1]"
        ),
        [(vec_id, -1.0, -1.0) for vec_id in (0, 0, None, 4)]
        + [(1, -1.0, 1.0), (2, 1.0, -1.0), (3, 1.0, 1.0)],
    )


@pytest.mark.parametrize("values", [[], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_data_without_variance_has_no_components(spark, values):
    embeddings_df = make_embeddings_df(spark, values)
    whitening = fit_whitening(embeddings_df)
    assert rows(whiten(embeddings_df, whitening), "whitened") == [([],)] * len(values)
    assert rows(jobs.whitened_components(embeddings_df, whitening)) == []

"""Test nearest-neighbor search against brute force, and verify the quantizer's error bounds."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthlake.llm import jobs
from hearthlake.llm.bit_codes import Quantizer
from hearthlake.llm.neighbors import build_index, nearest_neighbors
from tests.llm.corpora import make_embeddings_df, make_invalid_vectors
from tests.support import assert_rows, rows


def brute_force_knn(vectors: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        neighbor_ids = [
            int(i) for i in distances.argsort(kind="stable") if i != query_id
        ][:k]
        results += [
            (query_id, rank, i, float(distances[i]))
            for rank, i in enumerate(neighbor_ids, 1)
        ]
    return results


def compute_recall(results: list[tuple], vectors: np.ndarray, query_ids) -> float:
    """Assert that scores and ranks are exact, then return recall@10."""
    by_query = defaultdict(list)
    for query_id, rank, neighbor_id, score in sorted(results):
        assert score == pytest.approx(
            np.linalg.norm(vectors[query_id] - vectors[neighbor_id]), rel=1e-12
        )
        by_query[query_id].append((score, neighbor_id))
        assert rank == len(by_query[query_id])
    assert list(by_query) == list(query_ids)
    assert all(
        neighbors == sorted(set(neighbors)) and len(neighbors) == 10
        for neighbors in by_query.values()
    )
    true_pairs = {
        (query_id, neighbor_id)
        for query_id, _, neighbor_id, _ in brute_force_knn(vectors, query_ids)
    }
    return len(
        true_pairs
        & {(query_id, neighbor_id) for query_id, _, neighbor_id, _ in results}
    ) / len(true_pairs)


def generate_clustered_vectors(count: int = 6000) -> np.ndarray:
    """Generate vectors far from the origin: a third each identical, near-duplicate and clustered."""
    rng = np.random.default_rng(1)
    vectors = 5 * rng.standard_normal((12, 40))[rng.integers(12, size=count)]
    vectors += rng.standard_normal(vectors.shape)
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[0] + 1e-4 * rng.standard_normal(vectors[1::3].shape)
    return vectors + 1000


def test_recall_on_sample_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = rows(jobs.neighbor_report(spark, str(data_root / "sf0.1"), every=20))
    assert compute_recall(results, vectors, range(0, len(vectors), 20)) >= 0.98


def test_recall_with_skewed_cells_split_into_blocks(spark):
    vectors = generate_clustered_vectors()
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    index = build_index(embeddings_df, max_sample=500)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    assert sum(index.cell_sizes.values()) == len(vectors) and len(index.cell_sizes) > 1
    results = rows(nearest_neighbors(index, queries_df, block_rows=150))
    assert compute_recall(results, vectors, range(0, len(vectors), 10)) >= 0.98


def test_error_bound_controls_candidate_pruning(spark):
    vectors = np.random.default_rng(2).standard_normal((3000, 64))
    query_ids = range(0, 3000, 50)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    index = build_index(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    assert_rows(
        nearest_neighbors(index, queries_df, confidence=8),
        brute_force_knn(vectors, query_ids),
    )
    assert (
        compute_recall(
            rows(nearest_neighbors(index, queries_df, confidence=0)), vectors, query_ids
        )
        < 0.95
    )


def test_distance_estimates_are_unbiased_and_rarely_exceed_error_bound():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((5000, 100)) * np.linspace(0.5, 2, 100) + 7
    quantizer = Quantizer.fit(vectors, cells=1, seed=0)
    codes = quantizer.encode(vectors[1:], np.zeros(4999, int))
    squared_distances, std_error = quantizer.estimate(vectors[0], 0, codes)
    z_scores = (
        squared_distances - np.square(vectors[1:] - vectors[0]).sum(axis=1)
    ) / std_error
    assert codes.bits.shape == (4999, 16)
    assert (
        abs(z_scores.mean()) < 0.05
        and 0.9 < z_scores.std() < 1.1
        and (z_scores > 2).mean() < 0.035
    )


def test_cell_gap_is_lower_bound_on_member_distances():
    vectors = generate_clustered_vectors(900)
    quantizer = Quantizer.fit(vectors, cells=10, seed=0)
    lower_bounds = quantizer.gaps_to_cells(vectors[:60])[
        :, quantizer.nearest_cells(vectors)
    ]
    distances = np.linalg.norm(vectors[:60, None] - vectors, axis=2)
    assert (lower_bounds <= distances).all() and (
        lower_bounds > distances / 4
    ).mean() > 0.3


def test_handles_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1, 0]), (2, [1, 3]), (2, [1, 3]), (4, [5, 0]), (3, [1, -4])]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (5, [0, -0.0]), (None, [1, 1]), *make_invalid_vectors(2)]
    )
    assert_rows(
        nearest_neighbors(
            build_index(embeddings_df), embeddings_df.filter("vec_id NOT IN (3, 4)")
        ),
        [(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 4.0), (1, 4, 4, 4.0)]
        + [(2, 1, 1, 3.0), (2, 2, 4, 5.0), (2, 3, 3, 7.0)],
    )


def test_returns_no_rows_for_empty_inputs_or_only_self_match(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [2.0])])
    for embeddings_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        neighbors_df = nearest_neighbors(build_index(embeddings_df), queries_df)
        assert (
            neighbors_df.columns == ["query_id", "rank", "vec_id", "score"]
            and rows(neighbors_df) == []
        )

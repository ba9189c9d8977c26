"""Test text statistics against a brute-force reference, and robust models on injected outliers."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthlake.llm.quality_rules import evaluate_quality
from hearthlake.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_models,
    squared_mahalanobis_distance,
)
from hearthlake.llm.text_statistics import text_statistics
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, make_df, rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_text_statistics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    chars = "".join(words)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    char_counts = sum(not c.isalpha() for c in chars), sum(
        c in "#*$%&|<>" for c in chars
    )
    char_counts += (sum(c.isdecimal() for c in chars),)
    length_stats = len(words), sum(len(word) <= 3 for word in words), len(chars)
    return (
        *length_stats,
        *char_counts,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "A\n", "\n", " \n", "\r\n", "# ", "<😀>", "\x0b"]
    values = EDGE_CASE_ROWS + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(100, 300)
    ]
    assert_rows(
        text_statistics(make_documents_df(spark, values), F.col("doc_id")),
        [(doc_id, *reference_text_statistics(text)) for doc_id, text, *_ in values],
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.3863, abs=1e-4)


def test_model_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([5, 5], covariance, (2, 2000))
    points_by_group = {
        "clean": inliers[0],
        "spoilt": [*inliers[1], *rng.normal([9, 1], 0.5, (1000, 2))],
    }
    values = [
        (group, list(point))
        for group, points in points_by_group.items()
        for point in points
    ]
    points_df = make_df(spark, "group string, point array<double>", values)
    models = rows(fit_robust_models(points_df))
    assert len(models) == 2
    for _, model in models:
        estimated_covariance = np.linalg.inv(np.reshape(model["precision"], (2, 2)))
        assert model["center"] == pytest.approx([5, 5], abs=0.1)
        assert estimated_covariance == pytest.approx(covariance, abs=0.2)
        assert model["log_det"] == pytest.approx(
            np.log(np.linalg.det(estimated_covariance))
        )


def test_fit_runs_few_spark_jobs_and_preserves_session_config(spark):
    points = np.random.default_rng(2).normal(size=(300, 2))
    values = [(i % 3, list(point)) for i, point in enumerate(points)]
    points_df = make_df(spark, "group int, point array<double>", values)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    original_conf = spark.conf.getAll
    initial_job_count = scheduler.numTotalJobs()
    # Only the first iteration can improve by this much, so the fit runs exactly two.
    models_df = fit_robust_models(points_df, tolerance=1e9)
    assert scheduler.numTotalJobs() - initial_job_count <= 12
    assert sorted(rows(models_df, "group")) == [(0,), (1,), (2,)]
    assert spark.conf.getAll == original_conf


def reference_squared_distances(points: np.ndarray) -> np.ndarray:
    """Return squared Mahalanobis distances of 2D points under a sort-based reweighted MCD fit."""

    def compute_squared_distances(support: np.ndarray, fraction: float) -> np.ndarray:
        consistency_factor = 1 + (1 - fraction) * np.log(1 - fraction) / fraction
        centered = points - support.mean(axis=0)
        covariance = np.cov(support.T) / consistency_factor
        return (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)

    squared_distances = np.square(points - np.median(points, axis=0)).sum(axis=1)
    for _ in range(50):
        squared_distances = compute_squared_distances(
            points[squared_distances.argsort()[: len(points) // 2]], 0.5
        )
    return compute_squared_distances(
        points[squared_distances <= -2 * np.log(0.025)], 0.975
    )


def test_distances_match_numpy_and_detect_multivariate_outlier(spark):
    points = np.random.default_rng(1).multivariate_normal(
        [0, 0], [[1, 0.95], [0.95, 1]], 4000
    )
    points[0] = [1, -1]
    values = [("all", i, list(point)) for i, point in enumerate(points)]
    points_df = make_df(spark, "group string, number int, point array<double>", values)
    joined_df = points_df.join(fit_robust_models(points_df), "group").orderBy("number")
    squared_distances = np.ravel(
        rows(joined_df.select(squared_mahalanobis_distance(2)))
    )
    assert np.sqrt(squared_distances) == pytest.approx(
        np.sqrt(reference_squared_distances(points)), rel=0.03, abs=0.03
    )
    assert (
        squared_distances.argmax() == 0
        and np.square(points[0] / points.std(axis=0)).sum() < 3
    )


def test_quality_is_evaluated_within_peer_groups(spark):
    def generate_long_word_text(seed) -> str:
        return generate_text(seed, 100, syllables=(4, 6))

    inliers = [
        (doc_id, generate_text(doc_id, 100), "en", "a") for doc_id in range(100, 140)
    ]
    inliers += [
        (doc_id, generate_long_word_text(doc_id), "de", f"small{doc_id % 9}")
        for doc_id in range(200, 240)
    ]
    inliers += [(300, generate_text(1, 50), None, "a"), *EDGE_CASE_ROWS[6:11]]
    # Synthetic low-quality text. Its duplicates outnumber the clean documents from the same source.
    outliers = [
        (doc_id, generate_text(2).replace(" ", "### "), "en", "a")
        for doc_id in range(400, 500)
    ]
    outliers += [
        (500, generate_text(3).replace(" ", " | "), "en", "a"),
        (501, generate_long_word_text(4), "en", "a"),
    ]
    outliers += [(502, generate_text(5), "de", "small1")]
    base_failures = [
        *EDGE_CASE_ROWS[:3],
        (600, generate_text(1, 49), "en", "a"),
        (601, generate_text(6, 40) * 2, "en", "a"),
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, inliers + outliers + base_failures)
    )
    assert_rows(
        quality_df.select("doc_id", "base_failed", "kept"),
        [(row[0], False, True) for row in inliers]
        + [(row[0], False, False) for row in outliers]
        + [(row[0], True, False) for row in base_failures],
    )


@pytest.mark.parametrize("values", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scores_and_keeps_valid_documents_in_tiny_corpus(spark, values):
    quality_df = evaluate_quality(make_documents_df(spark, values))
    assert_rows(
        quality_df.select("doc_id", "kept", F.col("distance").isNotNull()),
        [
            (doc_id, *[reference_text_statistics(text)[0] >= 50] * 2)
            for doc_id, text, *_ in values
        ],
    )

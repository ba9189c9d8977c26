"""Test that sampling rates meet their targets and the classifier generalizes to held-out data."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthlake.llm.documents import read_table
from hearthlake.llm.domains import fit_domain_classifier
from hearthlake.llm.jobs import MIX_WEIGHTS, fit_quality_classifier, mixing_report
from hearthlake.llm.mixing import fit_rates, mix_documents, compute_mixing_rates
from hearthlake.llm.rate_fitting import fit_rate_coefficients
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, make_df, rows


def compute_fitted_totals(
    spark, values: list[tuple], *args
) -> tuple[np.ndarray, np.ndarray]:
    posteriors_df = make_df(
        spark, "n_tokens bigint, posterior array<double>", values
    ).coalesce(2)
    token_counts, posteriors, rates = map(
        np.array, zip(*rows(fit_rates(posteriors_df, *args)))
    )
    return (token_counts * rates) @ posteriors, rates


def test_soft_assignments_meet_targets_with_bounded_rates(spark):
    rng = np.random.default_rng(0)
    values = list(
        zip(rng.integers(1, 500, 300).tolist(), rng.dirichlet([0.3] * 3, 300).tolist())
    )
    totals, rates = compute_fitted_totals(spark, values, [0.7, 0.2, 0.1], 50_000)
    assert totals == pytest.approx([35_000, 10_000, 5_000], rel=0.01)
    assert rates.min() == 0 and rates.max() <= 4


def compute_exact_totals(
    domain_tokens: np.ndarray, targets: np.ndarray, max_rate: float
) -> np.ndarray:
    """Return bounded least-squares totals by trying each rate at zero, at ``max_rate`` and free."""
    best_totals = np.zeros(len(targets))
    for fixed_rates in map(
        np.array, product([0, max_rate, np.nan], repeat=len(domain_tokens))
    ):
        is_free = np.isnan(fixed_rates)
        rates = np.nan_to_num(fixed_rates)
        rates[is_free] = np.linalg.lstsq(
            domain_tokens[is_free].T, targets - rates @ domain_tokens
        )[0]
        totals = rates.clip(0, max_rate) @ domain_tokens
        best_totals = min(
            best_totals,
            totals,
            key=lambda candidate: np.linalg.norm(candidate - targets),
        )
    return best_totals


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("reachable", [True, False])
def test_fit_matches_exact_bounded_solver(seed, reachable):
    rng = np.random.default_rng(seed)
    max_rate = [1.0, 4.0][seed % 2]
    token_counts = rng.integers(1, 500, 7)
    posteriors = rng.dirichlet([0.3] * 3, 7)
    domain_tokens = token_counts[:, None] * posteriors
    targets = np.array([0.96, 0.03, 0.01]) * token_counts.sum()
    if reachable:
        targets = rng.choice([0, 0.5, max_rate], 7) @ domain_tokens
    available_tokens = domain_tokens.sum(axis=0)
    fit = fit_rate_coefficients(
        lambda term, _: term(token_counts, posteriors),
        available_tokens,
        targets,
        max_rate,
        1e-4,
    )
    scales = np.sqrt(targets)
    expected = (
        compute_exact_totals(domain_tokens / scales, targets / scales, max_rate)
        * scales
    )
    assert fit.totals == pytest.approx(expected, rel=1e-3, abs=0.1)
    assert fit.passes <= 30


def test_each_domain_meets_target_on_sample_data(spark, data_root):
    report_df = mixing_report(spark, str(data_root / "sf0.01"))
    share_exprs = (
        f"sum(rate * n_tokens * p_{name}) / sum(rate * n_tokens)"
        for name in MIX_WEIGHTS
    )
    assert rows(report_df.selectExpr(*share_exprs))[0] == pytest.approx(
        list(MIX_WEIGHTS.values()), rel=1e-3
    )


def test_underrepresented_domain_is_capped_at_max_rate(spark, caplog):
    values = [(100, [1.0, 0.0])] * 9 + [(100, [0.0, 1.0])]
    totals, _ = compute_fitted_totals(spark, values, [1, 1], 1000, 2.0)
    assert totals == pytest.approx([500, 200], rel=0.01)
    assert "closest totals" in caplog.text


def test_classifier_generalizes_to_held_out_labels_and_mix_meets_targets(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    classifier = fit_quality_classifier(docs_df, labels_df.where(~is_held_out))
    rates_df = compute_mixing_rates(docs_df, classifier, MIX_WEIGHTS).join(
        labels_df.where(is_held_out), "doc_id", "left"
    )
    expected_tokens = np.zeros(3)
    sampled_tokens = np.zeros(3)
    correct_by_label = {name: [] for name in MIX_WEIGHTS}
    for _, num_tokens, posterior, rate, copies, quality, toxic in rows(rates_df):
        probabilities = dict(posterior)
        domain_tokens = (
            np.array([probabilities[name] for name in MIX_WEIGHTS]) * num_tokens
        )
        expected_tokens = expected_tokens + rate * domain_tokens
        sampled_tokens = sampled_tokens + copies * domain_tokens
        if quality is not None:
            true_label = "toxic" if toxic else "clean" if quality else "low_quality"
            correct_by_label[true_label].append(
                max(probabilities, key=probabilities.get) == true_label
            )
    assert (
        np.mean(correct_by_label["clean"]) > 0.98
        and min(map(np.mean, correct_by_label.values())) > 0.85
    )
    assert expected_tokens / expected_tokens.sum() == pytest.approx(
        list(MIX_WEIGHTS.values()), abs=0.003
    )
    assert sampled_tokens / sampled_tokens.sum() == pytest.approx(
        list(MIX_WEIGHTS.values()), abs=0.01
    )


def test_upsampling_replicates_full_rows_by_rate(spark):
    values = [
        (
            doc_id,
            f"{'zebra ' * 20}{doc_id}" if doc_id < 10 else generate_text(doc_id, 21),
        )
        for doc_id in range(40)
    ]
    docs_df = make_documents_df(spark, values * 2)
    labels = [(doc_id, "rare" if doc_id < 10 else "common") for doc_id in range(40)]
    labels += [(None, "x"), (3, None), (99, "y")]
    classifier = fit_domain_classifier(
        docs_df, make_df(spark, "doc_id bigint, domain string", labels)
    )
    mixed_df = mix_documents(docs_df, classifier, {"rare": 1, "y": 1}, total_tokens=420)
    assert_rows(mixed_df, rows(docs_df)[:10] * 2)


@pytest.mark.parametrize("values", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "labelled", [[], [(5, "only")]], ids=["unlabelled", "one domain"]
)
def test_samples_each_nonblank_text_once_with_at_most_one_domain(
    spark, values, labelled
):
    docs_df = make_documents_df(spark, values)
    classifier = fit_domain_classifier(
        docs_df, make_df(spark, "doc_id bigint, domain string", labelled)
    )
    word_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, *_ in values
    ]
    assert_rows(
        compute_mixing_rates(docs_df, classifier, {"only": 1}).select(
            "doc_id", "n_tokens", "copies"
        ),
        [(doc_id, count, min(count, 1)) for doc_id, count in word_counts],
    )


def test_fit_collects_only_model_weights_to_driver(spark, monkeypatch):
    docs_df = make_documents_df(
        spark, [(i, ["red apple", "blue whale"][i % 2]) for i in range(200)]
    )
    labels = [(i, ["fruit", "animal"][i % 2]) for i in range(200)]
    labels_df = make_df(spark, "doc_id bigint, domain string", labels)
    collected_row_counts = []

    def make_spy(action):
        def spy(df):
            collected_row_counts.append(len(result := action(df)))
            return result

        return spy

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(type(docs_df), name, make_spy(getattr(type(docs_df), name)))
    assert fit_domain_classifier(docs_df, labels_df).domains == ["animal", "fruit"]
    assert collected_row_counts == [2]

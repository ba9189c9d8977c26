"""Tests for the models, with predictive quality evaluated on holdout data."""

from datetime import date

import numpy as np
import pytest

from hearthlake.jobs import models
from tests.markets import generate_market
from tests.support import assert_rows, connect_duckdb, read_tables, rows


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def test_price_model_outperforms_median_baseline(spark, sample):
    homes = models.price_model(spark, sample).toPandas()
    priced = homes[homes.price > 0]
    holdout = priced[priced.is_holdout]
    median = priced[~priced.is_holdout].price.median()
    error = (abs(holdout.predicted_price - holdout.price) / holdout.price).median()
    assert error <= 0.6 * (abs(median - holdout.price) / holdout.price).median()
    assert homes.undervalued.equals(
        (homes.price > 0) & (homes.price < homes.predicted_price)
    )


def test_holdout_prices_do_not_affect_predictions(spark, folder):
    market = generate_market(7)
    before = rows(
        models.price_model(spark, folder(**market)), "property_id", "predicted_price"
    )
    assert all(0 < predicted < np.inf for _, predicted in before)
    for home in market["homes"][4::5]:
        home["price"] = 1e12
    after = models.price_model(spark, folder(**market))
    assert_rows(after.select("property_id", "predicted_price"), before)


def test_repeat_sales_index_matches_least_squares_fit(spark, sample):
    query = """
        SELECT lag(month) OVER resales AS earlier, month, ln(amount / lag(amount) OVER resales)
        FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM sale_transactions)
        WHERE property_id IS NOT NULL AND month IS NOT NULL AND amount > 0
        WINDOW resales AS (PARTITION BY property_id ORDER BY sale_date, transaction_id)
        QUALIFY earlier < month
    """
    earlier, later, log_returns = zip(*connect_duckdb(sample).execute(query).fetchall())
    months = sorted({*earlier, *later})
    design = np.array(
        [[(m == b) - (m == a) for m in months] for a, b in zip(earlier, later)]
    )
    log_index = dict(zip(months, np.linalg.lstsq(design, log_returns)[0]))
    index = sorted(rows(models.repeat_sales_index(spark, sample)))
    assert [(month, n) for month, _, n, _ in index] == list(
        zip(months, abs(design).sum(axis=0))
    )
    for month, base, _, value in index:
        assert value == pytest.approx(
            100 * np.exp(log_index[month] - log_index[base]), rel=1e-9
        )


def test_disconnected_months_have_separate_base_months(spark, folder):
    sales = [
        (1, 1, 100.0),
        (1, 3, 90.0),
        (1, 3, 0.0),
        (2, 2, 5.0),
        (2, 2, 10.0),
        (2, 4, 20.0),
    ]
    table = [
        (i, None, home, price, date(2024, m, 9))
        for i, (home, m, price) in enumerate(sales)
    ]
    jan, feb, mar, apr = (date(2024, month, 1) for month in range(1, 5))
    assert_rows(
        models.repeat_sales_index(spark, folder(sale_transactions=table)),
        [
            (jan, jan, 1, 100.0),
            (mar, jan, 1, 90.0),
            (feb, feb, 1, 100.0),
            (apr, feb, 1, 200.0),
        ],
    )


def test_conversion_model_meets_holdout_auc_threshold(spark, sample):
    inspections = models.inspection_conversion_model(spark, sample).toPandas()
    holdout = inspections[inspections.is_holdout]
    positives = holdout.bought.sum()
    negatives = (~holdout.bought).sum()
    u_statistic = (
        holdout.score.rank()[holdout.bought].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.7
    assert inspections.score.between(0, 1).all() and inspections.inspection_id.is_unique


def test_conversion_scores_ignore_case_and_holdout_labels(spark, folder):
    feedback = ["große Küche", "damp", "GROSSE KÜCHE", None, "Damp", ""]
    day = date(2024, 1, 1)
    inspections = [(i, 1, i, day, feedback[i % 6]) for i in range(36)]

    def compute_scores(buyers):
        sales = [(buyer, buyer, 1, 1.0, day) for buyer in buyers]
        data_dir = folder(inspections=inspections * 2, sale_transactions=sales)
        return models.inspection_conversion_model(spark, data_dir).select(
            "inspection_id", "score"
        )

    scores = dict(rows(compute_scores([2, 6, 8, 12])))
    assert scores[0] == scores[2] > scores[1] == scores[4] and scores[3] == scores[5]
    assert_rows(compute_scores([2, 6, 8, 12, 5, 10, 25]), scores.items())


def split_favorites(data_dir: str) -> tuple[set, set, set]:
    tables = read_tables(data_dir)
    buyers = {row["buyer_id"] for row in tables["buyers"]}
    homes = {row["property_id"] for row in tables["homes"]}
    pairs = {(row["buyer_id"], row["property_id"]) for row in tables["favorites"]}
    pairs = {
        (buyer, home) for buyer, home in pairs if buyer in buyers and home in homes
    }
    holdout = {pair for pair in pairs if sum(pair) % 5 == 0}
    return pairs - holdout, holdout, homes


def get_validated_recommendations(spark, data_dir: str) -> dict[int, list[int]]:
    training, _, homes = split_favorites(data_dir)
    favorites, recs_by_buyer = {}, {}
    for buyer, home in training:
        favorites.setdefault(buyer, set()).add(home)
    for buyer, *rec in sorted(rows(models.recommend_homes(spark, data_dir))):
        recs_by_buyer.setdefault(buyer, []).append(rec)
    assert recs_by_buyer.keys() == favorites.keys()
    for buyer, recs in recs_by_buyer.items():
        ranks, recommended, scores = map(list, zip(*recs))
        assert ranks == list(range(1, min(10, len(homes) - len(favorites[buyer])) + 1))
        assert len((set(recommended) & homes) - favorites[buyer]) == len(recommended)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return {
        buyer: [home for _, home, _ in recs] for buyer, recs in recs_by_buyer.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, sample):
    training, holdout, homes = split_favorites(sample)
    favorite_counts = dict.fromkeys(homes, 0)
    for _, home in training:
        favorite_counts[home] += 1
    popular = sorted(homes, key=lambda home: (-favorite_counts[home], home))[:300]
    model_hits = baseline_hits = 0
    for buyer, recommended in get_validated_recommendations(spark, sample).items():
        baseline_recs = [home for home in popular if (buyer, home) not in training][:10]
        model_hits += sum((buyer, home) in holdout for home in recommended)
        baseline_hits += sum((buyer, home) in holdout for home in baseline_recs)
    assert model_hits >= 1.25 * baseline_hits


def test_recommends_remaining_homes_when_most_are_favorited(spark, folder, at_scale):
    market = generate_market(8)
    market["favorites"] += [
        {"buyer_id": 1, "property_id": home} for home in range(1, 31)
    ]
    assert len(get_validated_recommendations(spark, folder(**market))[1]) == 6


def test_neighborhood_clusters_are_compact_and_converged(spark, sample):
    table = connect_duckdb(sample).execute("FROM neighborhoods").df()
    table = table.merge(models.neighborhood_segments(spark, sample).toPandas())
    features = table[["school_rating", "air_quality_index", "crime_float"]].astype(
        float
    )
    assert table.usable.equals(
        features.notna().all(axis=1) & features.school_rating.between(1, 10)
    )
    points, segments = features[table.usable].to_numpy(), table.segment[
        table.usable
    ].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {1, 2, 3, 4, 5}
    centroids = np.array([points[segments == k].mean(axis=0) for k in range(1, 6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), segments - 1]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 0.4 * (points**2).sum()


def test_few_distinct_feature_vectors_get_one_segment_each(spark, folder):
    features = [(5, 0.0, 1.0), (5, -0.0, 1.0), (5, 2.0, 1.0), (11, 1.0, 1.0)]
    neighborhoods = [(i, "", *values) for i, values in enumerate(features, start=1)]
    assert_rows(
        models.neighborhood_segments(spark, folder(neighborhoods=neighborhoods)),
        [(1, True, 1), (2, True, 1), (3, True, 2), (4, False, None)],
    )

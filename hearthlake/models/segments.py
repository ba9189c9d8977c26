"""Market segmentation: clustering neighborhoods by school rating, air quality and crime."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.models.scaling import standardize_features
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import number_rows
from hearthlake.schema import RATINGS
from hearthlake.sources.scratch import materialize

_FEATURE_COLUMNS = ["school_rating", "air_quality_index", "crime_float"]


def neighborhood_segments(db: Database, k: int = 5, restarts: int = 4) -> DataFrame:
    """Assign each neighborhood a segment from 1 to ``k`` using k-means on standardized features.

    A neighborhood is usable if all three features are present and its rating is in range. The
    best of several seeded runs is kept, since k-means can converge to a poor local optimum.
    """
    neighborhoods = db["neighborhoods"].select("neighborhood_id", *_FEATURE_COLUMNS)
    usable = neighborhoods.dropna().filter(F.col("school_rating").isin(*RATINGS))
    points = materialize(
        usable.groupBy(*_FEATURE_COLUMNS).agg(F.count("*").alias("weight"))
    )
    if points.count() <= k:
        segments = number_rows(points, _FEATURE_COLUMNS, "segment")
    else:
        z_scores = standardize_features(
            usable, {name: F.col(name) for name in _FEATURE_COLUMNS}
        )
        points = points.withColumn(
            "features", array_to_vector(F.array(*z_scores.values()))
        )
        clustered = _fit_best_kmeans(points, k, restarts).transform(points)
        segments = clustered.withColumn("segment", F.col("prediction") + 1)
    assigned = join_to_one(
        neighborhoods, segments.select(*_FEATURE_COLUMNS, "segment"), _FEATURE_COLUMNS
    )
    return assigned.select(
        "neighborhood_id",
        F.col("segment").isNotNull().alias("usable"),
        F.col("segment").cast("int"),
    )


def _fit_best_kmeans(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Fit one model per seed and select by fewest empty clusters, then lowest training cost."""
    fit_actions = {
        seed: partial(
            KMeans(k=k, seed=seed, initSteps=4, maxIter=100, weightCol="weight").fit,
            points,
        )
        for seed in range(restarts)
    }
    return min(
        run_concurrently(points.sparkSession, fit_actions).values(),
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )

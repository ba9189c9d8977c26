"""Numeric feature standardization."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardize_features(
    sample: DataFrame, features: Mapping[str, Column]
) -> dict[str, Column]:
    """Return z-score expressions fitted on ``sample``; nulls and constant features map to 0."""
    stats = sample.agg(
        *(
            F.struct(
                F.avg(value), F.stddev_pop(value), F.min(value) < F.max(value)
            ).alias(name)
            for name, value in features.items()
        )
    ).first()
    z_scores = {}
    for name, value in features.items():
        mean, stddev, has_variance = stats[name]
        z_score = (value - mean) / stddev if has_variance and stddev else F.lit(None)
        z_scores[name] = F.coalesce(z_score, F.lit(0.0))
    return z_scores

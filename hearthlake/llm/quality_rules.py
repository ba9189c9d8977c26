"""Filter out documents that are too short, too repetitive, or outliers in their peer group.

In addition to two fixed rules, each document's statistics are compared with a robust model of its
language and source. Traits typical of that group, such as long words, pass; multivariate outliers
fail. Only built-in Spark functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.documents import document_key, keep_documents
from hearthlake.llm.robust_covariance import (
    fit_robust_models,
    squared_mahalanobis_distance,
)
from hearthlake.llm.text_statistics import text_statistics
from hearthlake.operators.joins import join_to_one
from hearthlake.sources.scratch import frees_scratch, materialize

# Transformed statistics: word length, punctuation per letter (symbols count twice), and the
# fraction of short words. All vary across clean texts of any length. Symbol or repeat counts alone
# are unsuitable: they are 0 in most prose, so the model would reject any nonzero value.
FEATURES = (
    "ln(word_chars / n_words)",
    "sqrt((n_non_letters - n_digits + n_symbols + 1) / (word_chars - n_non_letters + 1))",
    "n_short_words / n_words",
)

# Columns that define the peer group hierarchy, from coarsest to finest.
PEER_GROUP_COLUMNS = ("lang", "source")


def evaluate_quality(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``distance`` and ``kept`` for each row.

    Null and empty texts have no words and fail the fixed rules; such rows have a null ``distance``
    and are excluded from model fitting. A null ``lang`` or ``source`` forms its own group.
    Documents with identical statistics get the same result and count once per model, so duplicates
    cannot dominate the fit. Texts are never truncated. Null ids are passed through, other columns
    are ignored, and empty input returns no rows.

    Options:
        min_words (50): Minimum word count; must be at least 1.
        max_repeat_percent (50): Maximum percentage of words in repeated windows.
        prior_documents (10): Weight of the prior, in documents; must be positive. Each source model
            is shrunk towards its language model, and each language model towards the corpus model.
        max_distance (15): Maximum Mahalanobis distance. The statistics of clean prose are
            heavy-tailed, so this is far higher than a normal distribution would need.
    """
    return _apply_quality_rules(docs, **options).drop("doc")


@frees_scratch
def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, deduplicated and with all columns."""
    return keep_documents(docs, _apply_quality_rules(docs, **options), F.col("kept"))


@frees_scratch
def _apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    prior_documents: float = 10,
    max_distance: float = 15,
) -> DataFrame:
    if min_words < 1 or prior_documents <= 0:
        raise ValueError("min_words and prior_documents must be positive")
    peer_key = F.array(*(F.col(column).cast("string") for column in PEER_GROUP_COLUMNS))
    stats = text_statistics(docs, document_key().alias("doc"), peer_key.alias("peers"))
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    feature_vector = F.when(~base_failed, F.array(*map(F.expr, FEATURES)))
    features = materialize(stats).withColumns(
        {"base_failed": base_failed, "point": feature_vector}
    )

    scored = join_to_one(
        features,
        _fit_peer_models(features.filter(~base_failed), prior_documents),
        "peers",
    )
    distance = F.round(F.sqrt(F.abs(squared_mahalanobis_distance(len(FEATURES)))), 6)
    return scored.select(
        "doc.doc_id",
        *stats.drop("peers").columns,
        "base_failed",
        distance.alias("distance"),
        (~F.col("base_failed") & (distance <= max_distance)).alias("kept"),
    )


def _fit_peer_models(features: DataFrame, prior_documents: float) -> DataFrame:
    """Fit a ``model`` for each ``peers`` key. Each ``group`` is a prefix of such a key."""
    prefixes = F.array(
        *(F.slice("peers", 1, depth) for depth in range(len(PEER_GROUP_COLUMNS) + 1))
    )
    points = materialize(
        features.select(F.explode(prefixes).alias("group"), "point").distinct()
    )
    models = fit_robust_models(points.filter(F.size("group") == 0))
    for depth in range(len(PEER_GROUP_COLUMNS)):
        level_points = points.filter(F.size("group") == depth + 1)
        groups = (
            level_points.select("group")
            .distinct()
            .withColumn("wider", F.slice("group", 1, depth))
        )
        priors = join_to_one(groups, models.toDF("wider", "prior"), "wider").drop(
            "wider"
        )
        models = fit_robust_models(level_points, priors, prior_documents)
    return models.withColumnRenamed("group", "peers")

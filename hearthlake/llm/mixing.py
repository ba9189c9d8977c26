"""Resample a corpus to target domain weights using soft domain assignments.

A classifier gives each document a posterior over the domains, and ``rate_fitting`` finds the
sampling rates whose expected token totals per domain are closest to the targets.
"""

import logging
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.documents import document_key, keep_documents, text_or_empty
from hearthlake.llm.domains import DomainClassifier, predict_domains
from hearthlake.llm.rate_fitting import fit_rate_coefficients
from hearthlake.llm.vectors import sum_over_batches, to_matrix
from hearthlake.sources.scratch import frees_scratch, materialize

logger = logging.getLogger(__name__)

# Log a warning when the relative error of a domain's token total exceeds this threshold.
MIX_ERROR_THRESHOLD = 0.01


def compute_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    **options,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, a ``posterior`` map, ``rate`` and ``copies`` for each row.

    ``copies`` is the rate stochastically rounded using a hash of the document, so it is unbiased
    and deterministic. Null or empty texts and null or negative token counts get 0 tokens and a
    rate of 0. Duplicate rows count as one document and get the same result. Texts are never
    truncated, and equal posteriors get equal rates. Null ids are passed through, other columns are
    ignored, and empty input returns no rows.

    A domain without a weight has a target of 0. Weights of domains unknown to the classifier are
    redistributed among the others; if no weight remains, documents keep a rate of 1. Infeasible
    targets get the least-squares fit, and a warning with the totals is logged.

    Options:
        total_tokens: Target token count of the mix. The default gives the highest-weighted domain
            one epoch.
        max_rate (4): Maximum number of copies of a document; 1 disables upsampling.
        tokens: Name of a token count column, e.g. from ``count_tokens``. Defaults to word counts.
        tolerance (1e-4): Convergence tolerance for each total, relative to its target.
        seed (0): Seed for the stochastic rounding.
    """
    rates = _compute_sampling_rates(docs, classifier, weights, **options)
    posterior = F.map_from_arrays(
        F.lit(classifier.domains).cast("array<string>"), "posterior"
    )
    return rates.select(
        "doc.doc_id", "n_tokens", posterior.alias("posterior"), "rate", "copies"
    )


@frees_scratch
def mix_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    **options,
) -> DataFrame:
    """Resample documents by the ``copies`` from ``compute_mixing_rates``, keeping all columns."""
    return keep_documents(
        docs,
        _compute_sampling_rates(docs, classifier, weights, **options),
        F.col("copies"),
    )


@frees_scratch
def _compute_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    tokens: str | None = None,
    seed: int = 0,
    **options,
) -> DataFrame:
    token_cols = [F.col(tokens).cast("bigint").alias("given")] if tokens else []
    text = text_or_empty().cast("binary").alias("text")
    scored = predict_domains(
        docs.select(document_key().alias("doc"), text, *token_cols), classifier
    )
    unique_docs = scored.groupBy("doc").agg(
        F.count("*").alias("rows"),
        F.greatest(F.max("given" if tokens else "n_words"), F.lit(0)).alias("n_tokens"),
        F.max("posterior").alias("posterior"),
    )
    domain_weights = [weights.get(domain, 0.0) for domain in classifier.domains]
    doc_rates = fit_rates(materialize(unique_docs), domain_weights, **options)
    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc", F.lit(seed)), 11) / 2.0**53
    row_rates = doc_rates.withColumn(
        "rows", F.explode(F.sequence(F.lit(1), "rows"))
    ).drop("rows")
    return row_rates.withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
    )


def fit_rates(
    docs: DataFrame,
    weights: list[float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add ``rate`` to rows with ``n_tokens`` and a ``posterior`` array ordered like ``weights``."""
    if min(weights, default=0) < 0 or max_rate <= 0 or tolerance <= 0:
        raise ValueError(
            "Weights must not be negative; max_rate and tolerance must be positive"
        )
    num_domains, raw_rate = len(weights), F.lit(1.0)

    def sum_over_docs(func: Callable[..., np.ndarray], shape: tuple) -> np.ndarray:
        def evaluate_batch(batch: pa.RecordBatch) -> np.ndarray:
            return func(
                batch["n_tokens"].to_numpy(), to_matrix(batch["posterior"], num_domains)
            )

        return sum_over_batches(
            docs.select("n_tokens", "posterior"), evaluate_batch, shape
        )

    if any(weights) and (base_totals := sum_over_docs(np.matmul, (num_domains,))).any():
        proportions = np.array(weights) / sum(weights)
        if total_tokens is None:
            total_tokens = base_totals[proportions.argmax()] / proportions.max()
        targets = proportions * total_tokens
        coefs, totals, passes = fit_rate_coefficients(
            sum_over_docs, base_totals, targets, max_rate, tolerance
        )
        targets_met = np.allclose(
            totals, targets, rtol=MIX_ERROR_THRESHOLD, atol=tolerance * total_tokens
        )
        log = logger.info if targets_met else logger.warning
        log("The closest totals to %s are %s (%d passes)", targets, totals, passes)
        raw_rate = sum(
            (F.col("posterior")[k] * float(coef) for k, coef in enumerate(coefs)),
            raw_rate,
        )
    upper_bound = F.when(F.col("n_tokens") > 0, float(max_rate)).otherwise(0.0)
    return docs.withColumn(
        "rate", F.round(F.least(F.greatest(raw_rate, F.lit(0.0)), upper_bound), 9)
    )

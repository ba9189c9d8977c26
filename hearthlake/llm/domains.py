"""A classifier trained on labelled documents to predict the domain probabilities of a text.

The model is a softmax regression over text shape features and hashed word counts. Each word
feature is scaled by how significantly it is over-represented in any domain, so thousands of noisy
words cannot outweigh the few informative ones. The model is fitted on a bounded sample and applied
to the full corpus. The sample stays on the executors; only the fitted weights are collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.documents import slice_batches, document_key, text_or_empty
from hearthlake.llm.ragged import Ragged, lengths_to_offsets
from hearthlake.llm.vectors import to_lists
from hearthlake.llm.word_features import (
    FEATURES,
    SHAPE_FEATURES,
    SparseRows,
    extract_text_features,
)
from hearthlake.operators.frames import get_schema_ddl
from hearthlake.operators.ordering import top_n_per_group

# Over-representation z-score at which a word feature is scaled by 0.5.
HALF_SCALE_SCORE = 3.5

_L2_PENALTY = 1e-4
_FIT_STEPS = 80
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9

# Feature extraction uses roughly 50 times the text size in memory.
_SLICE_BYTES = 1 << 18

# Training processes the sample in blocks of this many examples to limit memory overhead.
_BLOCK_EXAMPLES = 1000


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model whose ``weights`` have one row per feature and one column per domain."""

    domains: list[str]
    weights: np.ndarray


def predict_domains(texts: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Replace the binary ``text`` with ``n_words`` and ``posterior``, one probability per domain."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            word_counts, features = extract_text_features(
                Ragged.of_bytes(batch["text"])
            )
            probabilities = _softmax(features.times(classifier.weights))
            output = batch.append_column("n_words", pa.array(word_counts)).drop_columns(
                "text"
            )
            yield output.append_column("posterior", to_lists(probabilities))

    ddl = (
        f"{get_schema_ddl(texts.drop('text'))}, n_words bigint, posterior array<double>"
    )
    return texts.mapInArrow(predict, ddl)


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 10_000
) -> DomainClassifier:
    """Train a classifier on full texts, using ``labels`` to map ``doc_id`` to ``domain``.

    Labels with a null value or no matching document are ignored. A document with several labels
    yields one example per label. With no examples, the classifier has no domains.

    Args:
        max_examples: Maximum number of training examples, sampled by a hash of ``doc_id``.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            _, (offsets, columns, values) = extract_text_features(
                Ragged.of_bytes(batch["text"])
            )
            entries = {
                "columns": columns.astype(np.int32),
                "values": values.astype(np.float32),
            }
            feature_cols = {
                name: Ragged(flat, offsets).to_lists() for name, flat in entries.items()
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "domain")} | feature_cols
            )

    valid_labels = (
        labels.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
    )
    train_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    train_labels = train_labels.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(train_labels), "doc_id"
    )
    examples = top_n_per_group(texts, ["doc_id", "domain"], [document_key()])
    examples = examples.withColumn("text", F.col("text").cast("binary"))
    ddl = f"{get_schema_ddl(examples.drop('text'))}, columns array<int>, values array<float>"
    sample = examples.mapInArrow(featurize, ddl).repartition(1)
    weight_rows = sample.mapInArrow(
        _fit_sample, "domain string, weights binary"
    ).collect()
    if not weight_rows:
        return DomainClassifier([], np.zeros((FEATURES, 0)))
    weights = np.array(
        [np.frombuffer(row.weights, np.float32) for row in weight_rows]
    ).T
    return DomainClassifier([row.domain for row in weight_rows], weights)


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit on featurized examples and yield each ``domain``, sorted, with its float32 ``weights``."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    sample = pa.Table.from_batches(batches)
    order = pc.sort_indices(
        sample, [("doc_id", "ascending"), ("domain", "ascending")]
    ).to_numpy()
    domains, label_ids = np.unique(sample["domain"].to_numpy(), return_inverse=True)
    blocks = [
        (_sparse_rows(sample, rows), np.eye(len(domains))[label_ids[rows]])
        for rows in np.array_split(order, len(order) // _BLOCK_EXAMPLES + 1)
    ]
    for domain, weights in zip(domains, _fit_softmax(blocks).astype(np.float32).T):
        yield pa.record_batch({"domain": [domain], "weights": [weights.tobytes()]})


def _sparse_rows(sample: pa.Table, rows: np.ndarray) -> SparseRows:
    columns, values = (
        [sample[name][row].values.to_numpy() for row in rows]
        for name in ("columns", "values")
    )
    offsets = lengths_to_offsets(list(map(len, columns)))
    return SparseRows(offsets, np.concatenate(columns), np.concatenate(values))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax(blocks: list[tuple[SparseRows, np.ndarray]]) -> np.ndarray:
    """Fit L2-regularized softmax regression on the scaled features, using AdaGrad with momentum.

    Args:
        blocks: Pairs of sparse features and one-hot domain labels, one pair per block of examples.
    """
    class_counts = sum(y.sum(axis=0) for _, y in blocks)
    observed = sum(x._replace(values=1.0).transposed_times(y) for x, y in blocks)
    expected = observed.sum(axis=1, keepdims=True) * class_counts / class_counts.sum()
    significance = (
        ((observed - expected) / np.sqrt(expected + 1)).max(axis=1) / HALF_SCALE_SCORE
    ) ** 4
    scales = np.where(
        np.arange(FEATURES) < SHAPE_FEATURES, 1, significance / (1 + significance)
    )[:, None]

    weights = np.zeros_like(observed)
    velocity = 0.0
    grad_sq_sum = _L2_PENALTY**2
    for _ in range(_FIT_STEPS):
        scaled_weights = weights * scales
        block_gradients = (
            x.transposed_times(_softmax(x.times(scaled_weights)) - y) for x, y in blocks
        )
        gradient = (
            sum(block_gradients) * scales / class_counts.sum() + _L2_PENALTY * weights
        )
        velocity = _MOMENTUM * velocity + (1 - _MOMENTUM) * gradient
        grad_sq_sum = grad_sq_sum + gradient**2
        weights -= _LEARNING_RATE * velocity / np.sqrt(grad_sq_sum)
    return weights * scales

"""Near-duplicate detection using SimHash fingerprints, a trie join and connected components."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.documents import (
    slice_batches,
    document_key,
    keep_documents,
    text_or_empty,
)
from hearthlake.llm.hamming_trie import find_close_pairs
from hearthlake.operators.frames import get_schema_ddl
from hearthlake.operators.graphs import connected_components
from hearthlake.operators.joins import join_to_one
from hearthlake.sources.scratch import frees_scratch, materialize

# XXH64 seed, matching Spark's built-in xxhash64.
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint 0, which is
    matched like any other. Duplicate texts and rows share a fingerprint, which is joined only once
    regardless of their count. A null id is assigned to its component, but ``component_id`` is null
    only if all ids in the component are. Other columns are ignored; empty input returns no rows.
    """
    return _find_duplicate_components(docs, shingle_words, max_distance).select(
        "doc.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns."""
    components = _find_duplicate_components(docs, shingle_words, max_distance)
    return keep_documents(docs, components, F.col("doc") == F.col("first"))


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Only A-Z are lowercased. A text shorter than ``shingle_words`` is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    votes = np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts = (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(block)
    return int(np.packbits(votes > 0).view(np.int64)[0])


@frees_scratch
def _find_duplicate_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and component representative (``first``)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch.select(["doc"]).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("text")
    )
    output_schema = f"{get_schema_ddl(texts.select('doc'))}, fingerprint bigint"
    fingerprinted = materialize(texts.mapInArrow(add_fingerprints, output_schema))
    roots = connected_components(find_close_pairs(fingerprinted, max_distance))
    with_roots = join_to_one(
        fingerprinted, roots.selectExpr("node AS fingerprint", "root"), "fingerprint"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    nulls_last_key = F.struct(F.col("doc.doc_id").isNull(), "doc")
    representatives = with_roots.groupBy("root").agg(
        F.min(nulls_last_key)["doc"].alias("first")
    )
    return join_to_one(with_roots, representatives, "root", "inner")

"""Helpers for reading corpus tables, building document keys and applying filter decisions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlake.operators.bit_sets import BitSet, prefilter_by_hashes
from hearthlake.operators.frames import unique_column_name
from hearthlake.sources.scratch import frees_scratch, materialize

# Words are delimited by ASCII whitespace.
WHITE_SPACE = r"\x20\x09-\x0D"

# Approximate bytes of text that a Python UDF processes at a time, to bound its memory usage.
SLICE_BYTES = 2 << 20

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes texts with the same or a null ``doc_id``."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def with_decisions(docs: DataFrame, decisions: DataFrame, name: str) -> DataFrame:
    """Inner join ``docs`` to ``decisions`` on the ``doc`` key, adding ``decision`` as ``name``.

    Rows with the same id and text are deduplicated, keeping the row whose other columns sort first
    when serialized as JSON. Texts are shuffled once.
    """
    key_col, row_num_col = (
        unique_column_name(docs, f"{name}_{suffix}") for suffix in ("key", "place")
    )
    # Match the stored key's exact type so the join needs no cast and reuses the window's shuffle.
    keyed_docs = docs.withColumn(
        key_col, document_key().cast(decisions.schema["doc"].dataType)
    )
    # Unlike distinct(), a window limit drops heavily duplicated rows without comparing whole rows.
    other_cols = F.struct(
        *(f"`{column.replace('`', '``')}`" for column in docs.drop("text").columns)
    )
    tie_breaker = F.to_json(other_cols, _LOSSLESS_JSON_OPTIONS)
    row_num = F.row_number().over(Window.partitionBy(key_col).orderBy(tie_breaker))
    deduplicated = keyed_docs.withColumn(row_num_col, row_num).filter(
        F.col(row_num_col) == 1
    )
    return deduplicated.join(
        decisions.select("doc", "decision").toDF(key_col, name), key_col
    ).drop(key_col, row_num_col)


@frees_scratch
def keep_documents(docs: DataFrame, verdicts: DataFrame, copies: Column) -> DataFrame:
    """Filter or replicate each document by its maximum ``copies`` value, preserving all columns.

    To minimize shuffling, a Bloom filter tracks the documents to drop, deduplicate or replicate.
    Rows that miss the filter pass through without a shuffle. Of the rows that match, only those to
    be kept are joined on their exact key. If there are too many for a filter, all texts are
    shuffled once.

    Args:
        verdicts: One row per row of ``docs``, containing its ``doc`` key.
        copies: Expression over ``verdicts`` giving the number of copies, or a boolean keep flag.
    """
    hash_col = unique_column_name(docs, "key_hash")
    copies_col = unique_column_name(docs, "copies")
    decision = F.max(copies.cast("int")).alias("decision")
    decisions = verdicts.groupBy("doc").agg(decision, F.count("*").alias("rows"))
    decisions = materialize(decisions.withColumn(hash_col, F.xxhash64("doc")))
    affected_keys = decisions.filter((F.col("decision") != 1) | (F.col("rows") != 1))
    bloom_filter = BitSet.of(affected_keys, hash_col, affected_keys.count())
    keep_decisions = materialize(
        bloom_filter.thin(decisions.filter(F.col("decision") > 0), hash_col)
    )

    hashed_docs = docs.withColumn(hash_col, F.xxhash64(document_key()))
    matched_docs = with_decisions(
        prefilter_by_hashes(hashed_docs, keep_decisions.select(hash_col)),
        keep_decisions,
        copies_col,
    )
    replicated_docs = matched_docs.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), copies_col))
    ).drop(copies_col)
    return (
        bloom_filter.outside(hashed_docs, hash_col)
        .union(replicated_docs)
        .drop(hash_col)
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so ``column`` holds at most ``limit`` bytes or list elements, plus one row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)

"""Exact substring deduplication: remove long repeated spans from a corpus using suffix arrays.

The suffix array of a corpus does not fit on one machine, so the corpus is partitioned such that
all occurrences of a byte window land in the same shard:

1. Texts are split into segments, each with an anchor that identical windows share. A segment whose
   anchor occurs only once contains no repeats and is pruned.
2. Identical texts and segments are deduplicated with a copy count, so a passage that appears in a
   third of all documents costs no more than any other.
3. Segments are sharded by anchor. Those of a skewed anchor (one with too many distinct segments)
   are split again with longer n-grams, up to the full window, which eliminates the skew. A segment
   that shares its anchor with no other is colocated with its neighbors in the text, so their
   overlapping bytes are sorted only once.
4. Each shard's suffix array is built by external induced sorting. A window is repeated if the
   suffixes that start with it have a total copy count of at least two.

Texts and segments are keyed by 128 bits of their SHA-256, in the columns ``high`` and ``low``.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.disk_queue import MemoryBudget
from hearthlake.llm.documents import slice_batches, text_or_empty
from hearthlake.llm.induced_sorting import MAX_PREFIX
from hearthlake.llm.ragged import Ragged
from hearthlake.llm.segments import find_segments
from hearthlake.llm.shard_search import search_shards
from hearthlake.operators.bit_sets import BitSet
from hearthlake.operators.frames import (
    get_schema_ddl,
    get_shuffle_partitions,
    union_all,
)
from hearthlake.operators.joins import join_to_one
from hearthlake.session import temporary_settings
from hearthlake.sources.scratch import frees_scratch, materialize

_TEXT_KEY_COLUMNS = ["high", "low"]

# Every step is materialized, so its shuffle files can be deleted without waiting for GC.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_SHARDS_PER_TASK = 8

# A route is a group of segments that must share a shard, sized so that about this many fit in one.
_ROUTES_PER_SHARD = 64


@frees_scratch
def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    shard_bytes: int = 4 << 20,
    workspace: MemoryBudget = MemoryBudget(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it lies in a window of ``min_bytes`` that also occurs elsewhere, in the
    same text or another, overlapping or not; all occurrences are removed. Spans are maximal UTF-8
    byte ranges ``[start, end)`` and may split a character. Nothing is removed from null or empty
    texts or those shorter than ``min_bytes``; texts of any length are searched in full. Duplicate
    rows count as repeats. Ids are passed through, other columns are ignored, and empty input
    returns no rows.

    Args:
        shard_bytes: Bytes of text per suffix array, up to 512 MiB. Does not affect the result.
        workspace: Memory budget per task, regardless of shard size; the excess spills to disk.
    """
    if not 0 < min_bytes < MAX_PREFIX or not 0 < shard_bytes <= 1 << 29:
        raise ValueError(
            f"min_bytes must be below {MAX_PREFIX} and shard_bytes at most 512 MiB"
        )
    keyed_docs = docs.select("doc_id", text_or_empty().cast("binary").alias("bytes"))
    keyed_docs = keyed_docs.withColumn("digest", F.sha2("bytes", 256))
    keyed_docs = keyed_docs.select(
        "doc_id", "bytes", *_digest_to_key_columns(F.col("digest"))
    )
    grams = sorted({-(-min_bytes // 5), min_bytes - min_bytes // 12, min_bytes})
    with temporary_settings(docs.sparkSession, _SPARK_CONF):
        texts = keyed_docs.filter(F.length("bytes") >= min_bytes).withColumn(
            "copies", F.lit(1)
        )
        windows = _find_repeated_windows(texts, grams, shard_bytes, workspace)
        spans = materialize(_merge_spans(windows, min_bytes))
    # Join only the texts that may have spans to remove, to avoid shuffling the rest.
    affected_keys = BitSet.of(spans, "high", spans.count())
    output_cols = (
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.col("bytes").alias("kept"),
    )
    with_spans = join_to_one(
        affected_keys.thin(keyed_docs, "high"), spans, _TEXT_KEY_COLUMNS
    ).select(*output_cols)
    null_spans = F.lit(None).cast(spans.schema["spans"].dataType)
    unchanged = (
        affected_keys.outside(keyed_docs, "high")
        .withColumn("spans", null_spans)
        .select(*output_cols)
    )
    return with_spans.mapInArrow(_remove_spans, get_schema_ddl(with_spans)).union(
        unchanged
    )


@frees_scratch
def _find_repeated_windows(
    texts: DataFrame, grams: Sequence[int], shard_bytes: int, workspace: MemoryBudget
) -> DataFrame:
    """Return the runs of repeated windows for each text key, as ``[start, stop)`` ranges."""
    window = grams[-1]
    candidates = materialize(_find_candidate_segments(texts, window, grams[0]))
    segments = materialize(_deduplicate_segments(candidates))
    route_bytes = shard_bytes // _ROUTES_PER_SHARD + 1
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("count"), F.sum("size").alias("load")
    )
    is_skewed = (F.col("load") > route_bytes) & F.lit(len(grams) > 1)
    shared_anchors = materialize(
        anchor_stats.filter("count > 1").select("anchor", is_skewed.alias("is_crowded"))
    )
    origin_bucket = F.expr(f"origin div {route_bytes}")
    route = F.when(F.col("is_crowded").isNull(), origin_bucket).otherwise(
        F.col("anchor")
    )
    routes = join_to_one(segments, shared_anchors, "anchor").withColumn("route", route)
    contents = candidates.groupBy("segment").agg(F.first("bytes").alias("bytes"))

    results = []
    skewed_anchors = shared_anchors.filter("is_crowded")
    if skewed_count := skewed_anchors.count():
        skewed_segments = materialize(
            routes.filter("is_crowded").select("anchor", "segment", "copies")
        )
        prefiltered = BitSet.of(skewed_anchors, "anchor", skewed_count).thin(
            candidates, "anchor"
        )
        prefiltered = prefiltered.select("segment", "bytes").distinct()
        to_split = materialize(
            prefiltered.join(skewed_segments, "segment").select(
                "segment.*", "copies", "bytes"
            )
        )
        results.append(
            _find_repeated_windows(to_split, grams[1:], shard_bytes, workspace)
        )
    num_shards = (segments.agg(F.sum("size")).first()[0] or 0) // shard_bytes
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession), num_shards // _SHARDS_PER_TASK
    )
    sharded = (
        contents.join(routes.filter("is_crowded IS NOT TRUE").hint("merge"), "segment")
        .select("route", "origin", "segment.*", "copies", "bytes")
        .repartition(num_partitions, "route")
        .sortWithinPartitions("route", "origin")
    )
    search = partial(
        search_shards, window=window, shard_bytes=shard_bytes, workspace=workspace
    )
    results.append(
        sharded.mapInArrow(search, "high bigint, low bigint, start int, stop int")
    )

    # Merge before joining: a re-split segment yields many short runs that each occurrence inherits.
    merged = _merge_spans(union_all(results), window=1)
    segment_spans = materialize(
        merged.select(F.struct(*_TEXT_KEY_COLUMNS).alias("segment"), "spans")
    )
    occurrences = candidates.select(*_TEXT_KEY_COLUMNS, "offset", "segment")
    matched = join_to_one(occurrences, segment_spans, "segment", "inner")
    runs = matched.select(*_TEXT_KEY_COLUMNS, "offset", F.inline("spans"))
    return runs.selectExpr(
        *_TEXT_KEY_COLUMNS, "offset + start AS start", "offset + `end` AS stop"
    )


def _deduplicate_segments(candidates: DataFrame) -> DataFrame:
    """Return ``anchor``, ``size``, ``copies`` and ``origin`` per ``segment``, without its bytes.

    The origin is the segment's offset in one of its texts plus a base derived from that text's key.
    Segments that are adjacent in the same texts therefore have adjacent origins.
    """
    origin = F.min(F.shiftright("high", 1) + F.col("offset")).alias("origin")
    grouped = candidates.groupBy("segment", "anchor", F.length("bytes").alias("size"))
    return grouped.agg(F.sum("copies").alias("copies"), origin)


def _find_candidate_segments(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their bytes."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes"):
            segments = find_segments(
                Ragged.of_bytes(batch["bytes"]), window, gram
            )._asdict()
            yield _batch_with_parent_columns(batch, segments.pop("text"), **segments)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes"):
            data, singleton_starts = Ragged.of_bytes(batch["bytes"]), batch["lone"]
            parent_indices, starts, window_counts, anchors, _ = find_segments(
                data, window, gram
            )
            positions = data.offsets[parent_indices] + starts
            singleton_positions = (
                data.offsets[singleton_starts.value_parent_indices()]
                + singleton_starts.flatten().to_numpy()
            )
            mask = ~np.isin(positions, singleton_positions)
            byte_ranges = zip(
                positions[mask].tolist(),
                (positions + window_counts + window - 1)[mask].tolist(),
            )
            contents = [data.values[start:end].tobytes() for start, end in byte_ranges]
            yield _batch_with_parent_columns(
                batch,
                parent_indices[mask],
                offset=starts[mask],
                anchor=anchors[mask],
                segment=_compute_content_keys(contents),
                bytes=pa.array(contents, pa.binary()),
            )

    parent_ddl = "high bigint, low bigint, copies bigint"
    texts = texts.select(*_TEXT_KEY_COLUMNS, F.col("copies").cast("bigint"), "bytes")
    anchor_ddl = "start int, windows int, anchor bigint, recurs boolean"
    anchors = texts.mapInArrow(extract_anchors, f"{parent_ddl}, {anchor_ddl}")
    location_aggs = (
        F.first(column).alias(column)
        for column in (*_TEXT_KEY_COLUMNS, "start", "windows")
    )
    occurrences = F.expr("sum(copies + int(recurs)) AS occurrences")
    singletons = (
        anchors.groupBy("anchor")
        .agg(occurrences, *location_aggs)
        .filter("occurrences = 1")
    )
    singletons = singletons.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.collect_list("start").alias("lone"), F.sum("windows").alias("lone_windows")
    )
    unique_texts = texts.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.sum("copies").alias("copies"), F.first("bytes").alias("bytes")
    )
    all_singletons = F.col("lone_windows").eqNullSafe(F.length("bytes") - window + 1)
    candidate_texts = unique_texts.join(singletons, _TEXT_KEY_COLUMNS, "left").filter(
        ~all_singletons
    )
    segment_ddl = "offset int, anchor bigint, segment struct<high: bigint, low: bigint>, bytes binary"
    return candidate_texts.mapInArrow(
        extract_candidates, f"{parent_ddl}, {segment_ddl}"
    )


def _batch_with_parent_columns(
    texts: pa.RecordBatch, parent_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    parent_cols = {
        name: texts[name].take(parent_indices)
        for name in (*_TEXT_KEY_COLUMNS, "copies")
    }
    return pa.record_batch(parent_cols | columns)


def _digest_to_key_columns(digest: Column) -> list[Column]:
    halves = (F.conv(digest.substr(1 + 16 * half, 16), 16, -10) for half in range(2))
    return [
        half.cast("bigint").alias(name) for half, name in zip(halves, _TEXT_KEY_COLUMNS)
    ]


def _compute_content_keys(contents: list[bytes]) -> pa.StructArray:
    digests = b"".join(hashlib.sha256(content).digest() for content in contents)
    words = np.frombuffer(digests, ">i8").astype(np.int64)
    return pa.StructArray.from_arrays([words[0::4], words[1::4]], _TEXT_KEY_COLUMNS)


def _merge_spans(windows: DataFrame, window: int) -> DataFrame:
    """Merge each text's runs of windows into the maximal byte ``spans`` they cover."""
    byte_range = F.struct("start", (F.col("stop") + window - 1).alias("end"))
    runs = F.col("runs")

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(
            F.get(runs, index - 1)["end"] < F.get(runs, index)["start"], F.lit(True)
        )

    starts = F.filter(runs["start"], lambda _, index: has_gap_before(index))
    ends = F.filter(runs["end"], lambda _, index: has_gap_before(index + 1))
    spans = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    runs_by_text = windows.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(byte_range)).alias("runs")
    )
    return runs_by_text.select(*_TEXT_KEY_COLUMNS, spans.alias("spans"))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(s["end"] for s in spans)]
        ends = [*(s["start"] for s in spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    for batch in slice_batches(batches, "kept"):
        cleaned = map(
            strip_spans, batch["kept"].to_pylist(), batch["spans"].to_pylist()
        )
        yield batch.drop_columns("kept").append_column(
            "kept", pa.array(cleaned, pa.binary())
        )

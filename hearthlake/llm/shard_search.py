"""Find repeated windows within each shard of segments using the shard's suffix array."""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from hearthlake.llm.disk_queue import MemoryBudget
from hearthlake.llm.documents import slice_batches
from hearthlake.llm.induced_sorting import descending_suffixes

# Each byte is encoded as its value plus 1; 0 is the end-of-text sentinel.
_ALPHABET_SIZE = 257

# Minimum occurrences for a window to count as repeated. Copy counts are capped at this value.
_MIN_REPEAT_COUNT = 2


def search_shards(
    batches: Iterator[pa.RecordBatch],
    window: int,
    shard_bytes: int,
    workspace: MemoryBudget,
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of repeated windows in each segment as ``[start, stop)`` ranges.

    Args:
        batches: Segments sorted by ``route``, with ``high``, ``low``, ``copies`` and ``bytes``.
    """
    for _, shard in groupby(_assign_shard_numbers(batches, shard_bytes), itemgetter(0)):
        yield from _search_shard(map(itemgetter(1), shard), window, workspace)


def _assign_shard_numbers(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield slices of sorted segments with their shard number. A route never spans shards."""
    shard_number = 0
    current_bytes = 0
    last_route = None
    for batch in slice_batches(batches, "bytes", shard_bytes // 8 + 1):
        routes = batch["route"].to_numpy()
        if current_bytes >= shard_bytes and routes[-1] != last_route:
            split_index = routes.searchsorted(last_route, "right")
            yield shard_number, batch.slice(0, split_index)
            shard_number = shard_number + 1
            current_bytes = 0
            batch = batch.slice(split_index)
        yield shard_number, batch
        current_bytes = current_bytes + batch["bytes"].nbytes
        last_route = routes[-1]


def _search_shard(
    shard: Iterator[pa.RecordBatch], window: int, workspace: MemoryBudget
) -> Iterator[pa.RecordBatch]:
    segment_metadata = []

    def encode_segments() -> Iterator[np.ndarray]:
        for batch in filter(len, shard):
            segments = batch["bytes"].to_pylist()
            trimmed = _trim_overlaps(segments, window - 1)
            metadata_cols = [batch[column] for column in ("high", "low", "copies")]
            segment_metadata.append(
                np.column_stack(
                    [*metadata_cols, [*map(len, segments)], [*map(len, trimmed)]]
                )
            )
            yield np.frombuffer(b"".join(trimmed), np.uint8) + np.uint16(1)
        yield np.zeros(1, np.uint16)

    text = workspace.store(encode_segments())
    high, low, copies, lengths, trimmed_lengths = np.concatenate(segment_metadata).T
    starts = np.cumsum(trimmed_lengths) - lengths
    # Weight each position by its window's copy count, or 0 if no segment contains the window.
    weights = workspace.zeros(len(text), np.int8)
    for start, length, weight in zip(
        starts, lengths, np.minimum(copies, _MIN_REPEAT_COUNT)
    ):
        weights[start : start + length - window + 1] = weight
    suffixes = descending_suffixes(text, _ALPHABET_SIZE, window, workspace)
    is_repeated = workspace.zeros(len(text), bool)
    for positions in _find_repeated_positions(suffixes, weights, window):
        is_repeated[positions] = True
    runs = workspace.store(
        _find_run_boundaries(is_repeated, starts, workspace)
    ).reshape(-1, 2)
    for block in workspace.blocks(len(runs)):
        segment_ids = starts.searchsorted(runs[block, 0], "right") - 1
        start, stop = (runs[block].T - starts[segment_ids]).astype(np.int32)
        output_cols = {
            "high": high[segment_ids],
            "low": low[segment_ids],
            "start": start,
            "stop": stop,
        }
        yield pa.record_batch(output_cols)


def _trim_overlaps(segments: list[bytes], overlap: int) -> list[bytes]:
    """Drop each segment's first ``overlap`` bytes if the previous segment ends with them."""
    return [
        segment[overlap:] if previous.endswith(segment[:overlap]) else segment
        for previous, segment in pairwise([b"", *segments])
    ]


def _find_repeated_positions(
    suffixes: Iterator[np.ndarray], weights: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield the positions of windows whose total weight is at least ``_MIN_REPEAT_COUNT``.

    Suffixes that start with the same window form a contiguous group in the suffix array.
    """
    positions = np.zeros(0, np.int32)
    group_ids = np.zeros(0, np.int64)
    group_count = 0
    for block in suffixes:
        starts, lcp_lengths = block.T
        suffix_group_ids = np.cumsum(lcp_lengths < window) + group_count
        is_window = weights[starts] > 0
        # A group may span blocks. Carrying over one member is enough to detect the repeat.
        positions = np.concatenate([positions[-1:], starts[is_window]])
        group_ids = np.concatenate([group_ids[-1:], suffix_group_ids[is_window]])
        group_count = suffix_group_ids[-1]
        dense_ids = np.cumsum(np.diff(group_ids, prepend=-1) > 0)
        yield positions[
            np.bincount(dense_ids, weights[positions])[dense_ids] >= _MIN_REPEAT_COUNT
        ]


def _find_run_boundaries(
    is_repeated: np.ndarray, starts: np.ndarray, workspace: MemoryBudget
) -> Iterator[np.ndarray]:
    """Yield alternating start and stop positions of repeated runs, split at segment boundaries."""
    splits = starts[is_repeated[starts] & is_repeated[starts - 1]]
    for block in workspace.blocks(len(is_repeated)):
        edges = np.flatnonzero(
            np.diff(is_repeated[block], prepend=is_repeated[block.start - 1])
        )
        block_splits = splits[slice(*splits.searchsorted([block.start, block.stop]))]
        yield np.sort(np.concatenate([edges + block.start, block_splits, block_splits]))

"""Split texts into overlapping segments so identical byte windows can be routed to the same shard.

The *anchor* of a window is its minimizer: the minimum hash of the shorter n-grams it contains, so
identical windows have the same anchor. A *segment* is a run of consecutive windows with the same
anchor. Every window belongs to exactly one segment.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from hearthlake.llm.ragged import Ragged, lengths_to_offsets, flag_run_starts

# An odd multiplier with well mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Windows per block, sized so that their hashes fit in the CPU cache.
_BLOCK = 1 << 14


class Segments(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_segments(texts: Ragged, window: int, gram: int) -> Segments:
    """Return each segment's ``text`` index, ``start`` byte offset and number of ``windows``.

    When an anchor ``recurs``, as in periodic text, a segment may contain duplicate windows. Such
    runs are split so that no segment exceeds twice the window length. Splits fall on period
    boundaries so that the resulting segments are identical.
    """
    change_positions, anchors, recurs = _find_anchor_changes(texts.values, window, gram)
    stops = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    boundaries = np.unique(np.concatenate([change_positions, texts.offsets, stops]))
    text_ids = texts.offsets.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[text_ids]
    text_ids = text_ids[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]

    max_windows = window - gram + 1
    strides = np.where(
        ends - starts > max_windows,
        _round_down_to_period(recurs, starts, max_windows),
        max_windows,
    )
    segment_counts = -((starts - ends) // strides)
    run_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
    segment_starts = (
        starts[run_ids]
        + (np.arange(len(run_ids)) - lengths_to_offsets(segment_counts)[run_ids])
        * strides[run_ids]
    )
    return Segments(
        text_ids[run_ids],
        (segment_starts - texts.offsets[text_ids[run_ids]]).astype(np.int32),
        np.minimum(ends[run_ids] - segment_starts, strides[run_ids]).astype(np.int32),
        anchors[change_positions.searchsorted(segment_starts, "right") - 1].view(
            np.int64
        ),
        np.logical_or.reduceat(recurs, segment_starts),
    )


def _round_down_to_period(
    recurs: np.ndarray, starts: np.ndarray, max_windows: int
) -> np.ndarray:
    """Round ``max_windows`` down to a multiple of the next recurrence interval after each start."""
    positions = np.append(np.flatnonzero(recurs), len(recurs) + np.arange(2))
    periods = np.minimum(
        np.diff(positions)[positions.searchsorted(starts)], max_windows
    )
    return max_windows - max_windows % periods


def _find_anchor_changes(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the window positions where the anchor changes, and the new anchors.

    The third array flags each window whose anchor equals the hash of the next incoming n-gram.
    """

    def combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        return left * np.uint64(pow(_HASH_MULTIPLIER, step, 1 << 64)) + right

    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    recurs = np.zeros(len(data), bool)
    grams_per_window = window - gram + 1
    for start in range(0, len(data) - window + 1, _BLOCK):
        block = data[start : start + _BLOCK + window] * np.uint64(_HASH_MULTIPLIER)
        gram_hashes = _sliding_reduce(block, gram, combine_hashes)
        min_hashes = _sliding_reduce(
            gram_hashes,
            grams_per_window,
            lambda left, right, _: np.minimum(left, right),
        )
        recurs[start : start + len(min_hashes) - 1] = (
            gram_hashes[grams_per_window:] == min_hashes[:-1]
        )
        changed = np.flatnonzero(flag_run_starts(min_hashes))
        positions.append(changed + start)
        anchors.append(min_hashes[changed])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    changed = flag_run_starts(anchors)
    return positions[changed], anchors[changed], recurs


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered = covered + step
    return values

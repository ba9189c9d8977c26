"""Test external suffix sorting and repeated span removal against brute-force references."""

import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import chain
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from hearthlake.llm import repeated_spans
from hearthlake.llm.disk_queue import DiskPriorityQueue, MemoryBudget
from hearthlake.llm.induced_sorting import descending_suffixes, build_suffix_array
from hearthlake.llm.ragged import Ragged
from hearthlake.llm.repeated_spans import remove_repeated_spans
from hearthlake.llm.segments import find_segments
from hearthlake.llm.shard_search import search_shards
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows

# Small enough to force every array to spill to disk.
LOW_MEMORY_WORKSPACE = MemoryBudget(block_rows=5, spill_bytes=16)


def reference_span_removal(records: list[tuple], window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text, *_ in records]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    result = []
    for (doc_id, *_), text in zip(records, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"x" * window_size
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append((doc_id, len(text), spans, retained_bytes))
    return result


def reference_suffix_array(text: list[int], max_lcp: int) -> list[list[int]]:
    suffix_array = sorted(range(len(text)), key=lambda offset: text[offset:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    return [
        [offset, min(max_lcp, length)]
        for offset, length in zip(suffix_array, [0, *lcp_lengths])
    ]


def test_disk_queue_drains_in_order_across_generations():
    rng = np.random.default_rng(0)
    queue = DiskPriorityQueue(LOW_MEMORY_WORKSPACE)
    blocks = rng.permutation(4000).reshape(-1, 20, 1)
    for block in blocks:
        queue.push(block)
    assert np.concatenate(list(queue.drain())).ravel().tolist() == list(range(4000))


@pytest.mark.parametrize(
    "workspace", [LOW_MEMORY_WORKSPACE, MemoryBudget()], ids=["disk", "memory"]
)
def test_suffix_and_lcp_arrays_match_reference(workspace):
    rng = random.Random(1)
    for _ in range(80):
        num_symbols, max_lcp = rng.choice([1, 2, 3, 20]), rng.choice([1, 3, 200])
        pattern = [
            rng.randint(1, num_symbols) for _ in range(rng.choice([0, 1, 2, 5, 30, 90]))
        ]
        text = [*pattern * rng.randint(1, 4), *pattern[:7], 0]
        result = build_suffix_array(
            np.array(text, np.uint16), num_symbols + 1, max_lcp, workspace
        )
        assert result.tolist() == reference_suffix_array(text, max_lcp)


@pytest.mark.parametrize("block_rows", [7, 64, 1 << 15])
def test_single_symbol_runs_interleave_within_bucket(block_rows):
    rng = random.Random(block_rows)
    for _ in range(25):
        num_symbols, max_lcp = rng.choice([2, 5, 40]), rng.choice([1, 4, 200])
        runs = (
            [rng.randint(1, num_symbols)] * rng.choice([1, 1, 2, 3, 9, 30])
            for _ in range(50)
        )
        text = [*chain.from_iterable(runs), 0]
        result = build_suffix_array(
            np.array(text, np.uint16),
            num_symbols + 1,
            max_lcp,
            MemoryBudget(block_rows),
        )
        assert result.tolist() == reference_suffix_array(text, max_lcp)


def test_long_runs_are_sorted_in_batches():
    text = np.array([*[2] * 70_000, 3, *[2] * 70_000, 1, 0], np.uint16)
    blocks = list(descending_suffixes(text, 4, 200, MemoryBudget()))
    offsets, lcp_lengths = np.concatenate(blocks).T
    assert offsets.tolist() == [*range(70_000, -1, -1), *range(70_001, len(text))]
    assert set(lcp_lengths[300:-300]) == {200}
    assert len(blocks) < 1000


def test_sort_peak_memory_is_below_half_of_result_size():
    text = np.append(np.random.default_rng(0).integers(1, 5, 300_000), 0).astype(
        np.uint16
    )
    tracemalloc.start()
    result = build_suffix_array(
        text, 5, 200, MemoryBudget(block_rows=512, spill_bytes=8192)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < result.nbytes / 2
    text_bytes = text.astype(np.uint8).tobytes()
    prefixes = [text_bytes[offset : offset + 30] for offset in result[:, 0]]
    assert prefixes == sorted(set(prefixes))


def test_segments_cover_each_window_once_and_equal_windows_share_anchor(monkeypatch):
    monkeypatch.setattr("hearthlake.llm.segments._BLOCK", 16)
    rng, window_size = random.Random(2), 12
    texts = [
        bytes(rng.choices(b"ab", k=rng.randrange(30))) * rng.randint(1, 3)
        for _ in range(300)
    ]
    covered_offsets = [[] for _ in texts]
    anchor_by_window = {}
    segments = find_segments(Ragged.of_bytes(pa.array(texts)), window_size, gram=4)
    for text_index, start, count, anchor, may_repeat in zip(*segments):
        windows = {
            texts[text_index][offset : offset + window_size]
            for offset in range(start, start + count)
        }
        covered_offsets[text_index] += range(start, start + count)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(windows) == count
    assert covered_offsets == [
        list(range(len(text) - window_size + 1)) for text in texts
    ]


@pytest.mark.parametrize("period", [1, 6, 40, 150])
def test_periodic_text_splits_into_identical_segments(period):
    text = bytes(range(period)) * (5000 // period)
    segments = find_segments(Ragged.of_bytes(pa.array([text])), 200, gram=40)
    assert segments.windows.sum() == len(text) - 199
    assert (
        len(
            {
                text[start : start + count + 199]
                for start, count in zip(segments.start, segments.windows)
            }
        )
        <= 2
    )


@pytest.mark.parametrize("shard_bytes", [50, 2000, 10**6])
def test_shard_search_accounts_for_duplicate_segments(shard_bytes):
    rng = random.Random(3)
    window_size = 5
    segments = []
    window_counts = Counter()
    for segment_id, anchor in enumerate(sorted(rng.choices(range(100), k=250))):
        data = bytes(
            rng.choices([2 * anchor, 2 * anchor + 1], k=rng.randint(window_size, 9))
        )
        copy_count = rng.choice([1, 2, 70_000])
        segments.append(
            dict(route=anchor, high=segment_id, low=0, copies=copy_count, bytes=data)
        )
    windows = {
        (segment["high"], offset): segment["bytes"][offset : offset + window_size]
        for segment in segments
        for offset in range(len(segment["bytes"]) - window_size + 1)
    }
    for (segment_id, _), data in windows.items():
        window_counts[data] += segments[segment_id]["copies"]
    batches = search_shards(
        [pa.RecordBatch.from_pylist(segments)], window_size, shard_bytes, MemoryBudget()
    )
    runs = [run for batch in batches for run in batch.to_pylist()]
    repeated_positions = sorted(
        (run["high"], offset)
        for run in runs
        for offset in range(run["start"], run["stop"])
    )
    assert repeated_positions == [
        position for position, data in windows.items() if window_counts[data] > 1
    ]


@pytest.mark.parametrize(
    "workspace", [LOW_MEMORY_WORKSPACE, MemoryBudget()], ids=["disk", "memory"]
)
def test_shard_search_merges_overlapping_segments_and_derives_runs_from_suffix_sort(
    workspace,
):
    text = bytes(range(24))
    window_size = 5
    copy_counts = [2, 2, 1, 9, 2]
    segments = [
        dict(route=0, high=i, low=0, copies=count, bytes=text[4 * i : 4 * i + 8])
        for i, count in enumerate(copy_counts)
    ]

    def collect_runs() -> list[tuple]:
        batches = search_shards(
            [pa.RecordBatch.from_pylist(segments)], window_size, 10**6, workspace
        )
        return [
            (r["high"], r["start"], r["stop"])
            for batch in batches
            for r in batch.to_pylist()
        ]

    patch_target = "hearthlake.llm.shard_search.descending_suffixes"
    with patch(patch_target, wraps=descending_suffixes) as sort_spy:
        assert collect_runs() == [(segment_id, 0, 4) for segment_id in (0, 1, 3, 4)]
    assert sort_spy.call_args.args[0].tolist() == [*(byte + 1 for byte in text), 0]
    with patch(patch_target, return_value=[]):
        assert collect_runs() == []


def test_edge_case_rows_and_spans_near_length_threshold(spark):
    passage = "".join(filter(str.isascii, generate_text("passage")))
    texts = [
        f"<{passage[:200]}>",
        f"({passage[:200]})",
        f"[{passage[201:400]}]",
        passage[201:400],
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "é" * 400,
        f"x{LONG_TEXT[90_000:91_000]}y{LONG_TEXT[-300:]}",
    ]
    records = EDGE_CASE_ROWS + list(enumerate(texts, 20))
    assert_rows(
        remove_repeated_spans(make_documents_df(spark, records)),
        reference_span_removal(records, 200),
    )


def test_line_shared_by_all_documents_is_resegmented_across_shards(spark):
    line = "all rights are reserved"
    records = [
        (doc_id, f"{generate_text(doc_id, 5)}{line}{generate_text(-doc_id, 5)}")
        for doc_id in range(120)
    ]
    result_df = remove_repeated_spans(
        make_documents_df(spark, records),
        24,
        shard_bytes=600,
        workspace=MemoryBudget(256, 2048),
    )
    assert_rows(result_df, reference_span_removal(records, 24))


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeated_spans(make_documents_df(spark, [])), [])


def test_adjacent_runs_of_hot_segment_are_merged_before_join(spark):
    # Synthetic documents: one shared passage surrounded by random letters.
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh", k=150))
    paddings = ["".join(rng.choices("stuvwxyz", k=20)) for _ in range(30)]
    records = [(i, padding + passage + padding) for i, padding in enumerate(paddings)]
    original_join = repeated_spans.join_to_one
    shared_boundaries = []

    def recording_join(left_df, right_df, on, *args):
        if on == "segment":
            for _, runs in right_df.collect():
                shared_boundaries.append(
                    {start for start, _ in runs} & {stop for _, stop in runs}
                )
        return original_join(left_df, right_df, on, *args)

    with patch.object(repeated_spans, "join_to_one", recording_join):
        result_df = remove_repeated_spans(
            make_documents_df(spark, records), 40, shard_bytes=4096
        )
    assert sorted((row.doc_id, bytes(row.kept)) for row in result_df.collect()) == [
        (row[0], row[-1]) for row in reference_span_removal(records, 40)
    ]
    assert shared_boundaries and not any(shared_boundaries)

"""Test that shards are balanced, have contiguous slots and cluster documents by metadata."""

import math
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import xxhash

from hearthlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, rows


def test_shards_are_balanced_despite_source_skew_and_duplicates(spark):
    texts = [generate_text(pair, 10 + pair % 30) for pair in range(300)]
    records = [
        (doc_id, texts[doc_id // 2], "en", f"s{doc_id % 7 // 3}")
        for doc_id in range(600)
    ]
    records += [
        (doc_id, generate_text("flood", 25), "en", "s0") for doc_id in range(600, 900)
    ]
    sizes = [len(text.encode()) + 1 for _, text, *_ in records]
    assignments = rows(
        assign_shards(
            make_documents_df(spark, records), target_bytes=sum(sizes) // 5 + 1
        )
    )
    shards = defaultdict(list)
    for _, size, _, shard, slot in assignments:
        shards[shard].append((slot, size))
    assert sorted(shards) == [0, 1, 2, 3, 4]
    for members in shards.values():
        assert sorted(slot for slot, _ in members) == list(range(len(members)))
        assert abs(sum(size for _, size in members) - sum(sizes) / 5) <= 2 * max(sizes)
    shard_by_doc_id = {doc_id: shard for doc_id, _, _, shard, _ in assignments}
    assert all(
        shard_by_doc_id[doc_id] == shard_by_doc_id[doc_id + 1]
        for doc_id in range(0, 600, 2)
    )


def reference_shard_assignments(
    groups: list[tuple], axis_ranges: np.ndarray, first_shard: int, num_shards: int
) -> dict[str, int]:
    """Map each text to its shard, given groups of identical texts as (point, hash, bytes, text)."""
    if num_shards == 1 or not groups:
        return {text: first_shard for *_, text in groups}
    axis = np.argmax(np.ptp([point for point, *_ in groups], axis=0) / axis_ranges)
    groups, num_left = (
        sorted(groups, key=lambda group: (group[0][axis], group[1])),
        num_shards // 2,
    )
    sizes = np.array([size for _, _, size, _ in groups])
    split_index = np.count_nonzero(
        (sizes.cumsum() - sizes / 2) / sizes.sum() < num_left / num_shards
    )
    left_assignments = reference_shard_assignments(
        groups[:split_index], axis_ranges, first_shard, num_left
    )
    return left_assignments | reference_shard_assignments(
        groups[split_index:], axis_ranges, first_shard + num_left, num_shards - num_left
    )


def test_matches_reference_kd_tree_that_colocates_duplicates(spark):
    records, groups = [], []
    for group_id in range(60):
        text, copy_count = generate_text(group_id, 10 + group_id % 23), (
            12 if group_id % 4 == 0 else 1
        )
        lang, source, size = group_id % 3, group_id % 5, len(text.encode()) + 1
        records += [
            (100 * group_id + i, text, f"l{lang}", f"s{source}")
            for i in range(copy_count)
        ]
        tiebreaker = int.from_bytes(
            xxhash.xxh64(text.encode(), seed=42).digest(), signed=True
        )
        groups.append(
            ((lang, source, math.log1p(size)), tiebreaker, size * copy_count, text)
        )
    shard_by_text = reference_shard_assignments(
        groups, np.ptp([point for point, *_ in groups], axis=0), 0, 5
    )
    assignments_df = assign_shards(make_documents_df(spark, records), shards=5).select(
        "doc_id", "shard"
    )
    assert_rows(
        assignments_df, [(doc_id, shard_by_text[text]) for doc_id, text, *_ in records]
    )


def test_nodes_split_on_widest_dimension(spark, out):
    # The first split is by language. One language varies only in source, the other only in size.
    records = [(doc_id, f"{doc_id:030}", "de", "ab"[doc_id % 2]) for doc_id in range(8)]
    records += [(doc_id, f"{doc_id:030}", "en", "a") for doc_id in range(10, 14)]
    records += [(doc_id, f"{doc_id:061}", "en", "a") for doc_id in range(20, 22)]
    docs_df = make_documents_df(spark, records)
    write_shards(docs_df, out, shards=4)
    written_df = spark.read.parquet(out)
    expected_shards = [[0, 2, 4, 6], [1, 3, 5, 7], [10, 11, 12, 13], [20, 21]]
    assert_rows(
        written_df.select("shard_", "slot_", "doc_id"),
        [
            (shard, *slot_and_id)
            for shard, doc_ids in enumerate(expected_shards)
            for slot_and_id in enumerate(doc_ids)
        ],
    )
    assert_rows(written_df.drop("shard_", "slot_"), rows(docs_df))
    assert len(list(Path(out).rglob("*.parquet"))) == 4


def test_edge_case_rows_get_unique_slots(spark):
    assignments = rows(
        assign_shards(make_documents_df(spark, EDGE_CASE_ROWS), shards=2)
    )
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert sorted((row[:3] for row in assignments), key=repr) == sorted(
        expected, key=repr
    )
    assert len({row[3:] for row in assignments}) == len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    assert rows(assign_shards(make_documents_df(spark, []), shards=2)) == []

"""Find all pairs of 64-bit fingerprints within a Hamming distance by self-joining binary tries.

Two nodes of equal depth are traversed together, and the pair is pruned once its accumulated
distance exceeds the budget. Fingerprints within distance ``k`` match in at least one of ``k + 1``
bit blocks, so one trie is built per block with that block as the prefix. Traversal starts below the
prefix, with each node paired with itself. Large node pairs are expanded in Spark, which splits up
dense clusters of similar fingerprints; small pairs are searched in memory within a task.

In Spark, a node pair is represented by its member rows. Each row has the trie index ``turn``, the
rotated fingerprint ``key``, and ``flips``, a mask of the bits in which the two nodes differ.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.ragged import lengths_to_offsets, flag_run_starts
from hearthlake.operators.frames import (
    create_empty_df,
    get_shuffle_partitions,
    union_all,
)
from hearthlake.operators.joins import join_to_one
from hearthlake.sources.scratch import materialize

# Target number of member rows per task, and number of trie levels expanded per Spark iteration.
TASK_ROWS = 200_000
STRIDE = 4

_PAIR_BATCH_SIZE = 1 << 15
_NODE_PAIR_KEY = ["turn", "flips", "lower_node"]
_EDGE_SCHEMA = "a bigint, b bigint, distance int"


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, max_members: int = 20_000
) -> DataFrame:
    """Return one row (``a``, ``b``, ``distance``) per close pair of distinct ``fingerprint`` values.

    Args:
        max_members: Node pairs with more members are split further before the in-memory search.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    depth = block = 64 // (max_distance + 1)
    members = fingerprints.select("fingerprint").distinct()
    members = members.withColumn(
        "turn", F.explode(F.lit([*range(max_distance + 1)]))
    ).selectExpr(
        "turn",
        f"shiftleft(fingerprint, turn * {block})"
        f" | shiftrightunsigned(fingerprint, 64 - turn * {block}) AS key",
        "0L AS flips",
    )
    edge_dfs = [create_empty_df(fingerprints.sparkSession, _EDGE_SCHEMA)]
    while True:
        is_oversized = (F.col("members") > max_members) & F.lit(depth < 64)
        members = materialize(
            _prune_node_pairs(members, depth).withColumn("crowded", is_oversized)
        )
        row_counts = dict(members.groupBy("crowded").count().collect())
        if False in row_counts:
            num_partitions = max(
                get_shuffle_partitions(members.sparkSession),
                row_counts[False] // TASK_ROWS,
            )
            small_pairs = members.filter("NOT crowded").repartition(
                num_partitions, *_NODE_PAIR_KEY
            )
            search = partial(
                _search_partition, depth=depth, budget=max_distance, block=block
            )
            edge_dfs.append(
                small_pairs.select(*_NODE_PAIR_KEY, "key").mapInArrow(
                    search, _EDGE_SCHEMA
                )
            )
        if True not in row_counts:
            return union_all(edge_dfs)
        stride = min(STRIDE, 64 - depth)
        depth += stride
        members = _expand_node_pairs(
            members.filter("crowded"), depth, stride, max_distance
        )


def _prune_node_pairs(members: DataFrame, depth: int) -> DataFrame:
    """Drop node pairs that cannot produce an edge, and add each pair's row count as ``members``."""
    node = F.col("key").bitwiseAND(-1 << (64 - depth))
    members = members.withColumn(
        "lower_node", F.least(node, node.bitwiseXOR(F.col("flips")))
    )
    pair_sizes = members.groupBy(*_NODE_PAIR_KEY).agg(
        F.count("*").alias("members"),
        F.count_if(node == F.col("lower_node")).alias("lower"),
    )
    viable_pairs = pair_sizes.filter(
        "IF(flips = 0, members > 1, lower > 0 AND lower < members)"
    )
    return join_to_one(members, viable_pairs.drop("lower"), _NODE_PAIR_KEY, "inner")


def _expand_node_pairs(
    members: DataFrame, depth: int, stride: int, budget: int
) -> DataFrame:
    """Pair each member's node at ``depth`` with the other node's descendants within the budget."""
    flip_masks = [bits for bits in range(1 << stride) if bits.bit_count() <= budget]
    flips = F.col("flips").bitwiseOR(
        F.shiftleft(F.col("bits").cast("bigint"), 64 - depth)
    )
    children = members.withColumn("bits", F.explode(F.lit(flip_masks))).withColumn(
        "flips", flips
    )
    return children.filter(F.bit_count("flips") <= budget).select(
        "turn", "key", "flips"
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], depth: int, budget: int, block: int
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    columns = [column.to_numpy().astype(np.uint64) for column in table.columns]
    order = np.lexsort(columns[::-1])
    trie_ids, flips, lower_nodes, keys = (column[order] for column in columns)
    is_first = flag_run_starts(trie_ids, flips, lower_nodes)
    bounds = np.append(
        np.flatnonzero(is_first | flag_run_starts(keys >> (64 - depth))), len(keys)
    )
    left = np.flatnonzero(is_first[bounds[:-1]])
    mismatches = np.bitwise_count(flips[bounds[left]])
    right = left + (mismatches > 0)
    pairs = np.stack(
        [bounds[left], bounds[left + 1], bounds[right], bounds[right + 1], mismatches]
    )
    for i, j in _find_leaf_pairs(keys, pairs, depth, budget):
        rotation = trie_ids[i] * block
        a, b = (
            (keys[side] >> rotation) | (keys[side] << ((64 - rotation) % 64))
            for side in (i, j)
        )
        # Deduplicate: a pair that matches in several blocks is emitted only by the first one's trie.
        is_first_match = np.ones(len(a), bool)
        for trie_id in range(budget):
            block_diff = ((a ^ b) << (trie_id * block)) >> (64 - block)
            is_first_match &= (trie_ids[i] <= trie_id) | (block_diff != 0)
        distance = np.bitwise_count(a ^ b).astype(np.int32)
        edges = {"a": a.view(np.int64), "b": b.view(np.int64), "distance": distance}
        yield pa.record_batch(edges).filter(is_first_match)


def _find_leaf_pairs(
    keys: np.ndarray, root_pairs: np.ndarray, depth: int, budget: int
) -> Iterator[np.ndarray]:
    """Yield the matching leaf pairs under ``root_pairs``, depth first to keep the stack small.

    A node is a range of the sorted ``keys``; a pair is two ranges and their accumulated distance.
    """
    zero_prefix_sums = {}
    stack = [(depth, root_pairs)]
    while stack:
        depth, pairs = stack.pop()
        if depth == 64:
            yield pairs[[0, 2]]
            continue
        if depth not in zero_prefix_sums:
            zero_prefix_sums[depth] = lengths_to_offsets(
                ((keys >> (63 - depth)) & 1) == 0
            ).astype(np.int32)
        zeros = zero_prefix_sums[depth]
        a, a_end, b, b_end, mismatches = pairs
        a_split = a + zeros[a_end] - zeros[a]
        b_split = b + zeros[b_end] - zeros[b]
        children = np.hstack(
            [
                [a, a_split, b, b_split, mismatches],
                [a_split, a_end, b_split, b_end, mismatches],
                [a, a_split, b_split, b_end, mismatches + 1],
                [a_split, a_end, b, b_split, mismatches + 1],
            ]
        )
        a, a_end, b, b_end, mismatches = children
        has_pair = (a <= b) & (a < a_end) & (b < b_end) & (a + 1 < b_end)
        children = children[:, has_pair & (mismatches <= budget)]
        for start in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            stack.append((depth + 1, children[:, start : start + _PAIR_BATCH_SIZE]))

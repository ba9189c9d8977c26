"""Find all pairs of words at edit distance 1 using a trie of frequency vectors.

A word's frequency vector counts its letters in each of a few groups, and each level of the trie
branches on one count. An edit decrements at most one count and increments at most one, so a
depth-first search with a budget of one deficit and one surplus reaches the leaf of every neighbor.
The deficit is always spent first, so each pair is found in one direction only.

Nodes with too many words for one task form the upper trie, which is broadcast to every task. Each
word traverses the upper trie in its own partition and is then shuffled to every subtree it reaches,
where the search completes.

A node is encoded as an integer: a leading 1 followed by one digit per count on its path. A leaf
encodes a full frequency vector.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.ragged import Ragged
from hearthlake.operators.frames import get_schema_ddl, get_shuffle_partitions
from hearthlake.sources.scratch import frees_scratch, materialize

# A letter's group is its code point modulo this number.
LETTER_GROUPS = 16

# Counts saturate at MAX_COUNT. This can hide a difference between words, but never adds one.
DIGIT_BITS = 3
MAX_COUNT = (1 << DIGIT_BITS) - 1

# Maximum nodes per level of the upper trie. Bounds the broadcast size; subtrees grow instead.
MAX_UPPER_TRIE_WIDTH = 20_000

_ROOT = 1
_NOTHING_SPENT, _DEFICIT_SPENT = 0, 1
_SEARCH_BATCH_SIZE = 1 << 15
_QUERIES_PER_INDEXED_WORD = 4
_MAX_GAPS = 32
_CANDIDATE_SCHEMA = (
    "word string, n bigint, other string, other_n bigint, same_leaf boolean"
)


@frees_scratch
def near_pairs(words: DataFrame, subtree_words: int | None = None) -> DataFrame:
    """Return one row per pair at edit distance 1: ``word``, ``n``, ``other`` and ``other_n``.

    Args:
        words: Distinct, non-null ``word`` values, each with a bigint ``n`` that is passed through.
        subtree_words: Maximum words per subtree; does not affect the result. Defaults to half the
            average number of words per shuffle partition, clamped to between 1,000 and 50,000.
    """
    words = materialize(
        words.select("word", "n", _leaf_key(F.col("word")).alias("leaf"))
    )
    word_count = words.count()
    target_size = word_count // (2 * get_shuffle_partitions(words.sparkSession))
    limit = max(
        subtree_words or min(max(target_size, 1000), 50_000),
        word_count // MAX_UPPER_TRIE_WIDTH,
    )
    routed_words = materialize(_route_to_subtrees(words, limit))

    is_indexed = F.col("spent") == _NOTHING_SPENT
    subtrees = routed_words.groupBy("subtree").agg(
        (F.count_if(is_indexed) > limit).alias("is_crowded_leaf"),
        F.ceil(F.count("*") / (_QUERIES_PER_INDEXED_WORD * limit)).alias("pieces"),
    )
    subtrees = materialize(subtrees)
    oversized, regular = (
        routed_words.join(
            F.broadcast(subtrees.filter(F.col("is_crowded_leaf") == flag)), "subtree"
        )
        for flag in (True, False)
    )
    candidates = _search_subtrees(regular, regular.filter(is_indexed)).unionByName(
        _match_by_gaps(oversized, oversized.filter(is_indexed))
    )
    # Same-leaf pairs can match in both directions. Deduplicate by ordering on (length, word).
    word_key, other_key = (
        F.struct(F.length(name), F.col(name).alias("w")) for name in ("word", "other")
    )
    is_neighbor = F.levenshtein("word", "other", 1) == 1
    return candidates.filter(
        (~F.col("same_leaf") | (word_key > other_key)) & is_neighbor
    ).drop("same_leaf")


def _leaf_key(word: Column) -> Column:
    def increment_count(vector: Column, letter: Column) -> Column:
        bit_offset = (LETTER_GROUPS - 1 - F.ascii(letter) % LETTER_GROUPS) * DIGIT_BITS
        unit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
        is_saturated = vector.bitwiseAND(unit * MAX_COUNT) == unit * MAX_COUNT
        return F.when(is_saturated, vector).otherwise(vector + unit)

    zero_vector = F.lit(_ROOT << LETTER_GROUPS * DIGIT_BITS)
    return F.aggregate(
        F.array_remove(F.split(word, ""), ""), zero_vector, increment_count
    )


def _search_trie(
    leaves: np.ndarray,
    initial_spent: np.ndarray,
    start_node: int,
    nodes: np.ndarray,
    is_terminal: np.ndarray | None,
) -> Iterator[np.ndarray]:
    """Search from ``start_node`` for a batch of words, depth first to bound memory usage.

    Yields arrays with three rows: the word index, the node reached and the budget spent.

    Args:
        leaves, initial_spent: Each word's own leaf and the budget spent to reach ``start_node``.
        nodes: The sorted trie nodes.
        is_terminal: Mask of the nodes at which a search stops, in addition to the leaves.
    """
    initial_states = np.stack(
        [np.arange(len(leaves)), np.full(len(leaves), start_node), initial_spent]
    )
    stack = [(start_node.bit_length() // DIGIT_BITS, initial_states)]
    while stack:
        level, states = stack.pop()
        positions = nodes.searchsorted(states[1]).clip(max=len(nodes) - 1)
        is_active = nodes[positions] == states[1]
        if is_terminal is not None:
            yield states.compress(is_active & is_terminal[positions], axis=1)
            is_active &= ~is_terminal[positions]
        states = states.compress(is_active, axis=1)
        if level == LETTER_GROUPS:
            yield states
            continue
        word_idx, node, spent = states
        count = (
            leaves[word_idx] >> (LETTER_GROUPS - 1 - level) * DIGIT_BITS
        ) & MAX_COUNT
        states[1] = (node << DIGIT_BITS) + count
        deficits = states.compress((spent == _NOTHING_SPENT) & (count > 0), axis=1)
        surpluses = states.compress(
            (spent == _DEFICIT_SPENT) & (count < MAX_COUNT), axis=1
        )
        children = np.hstack(
            [states, deficits + [[0], [-1], [1]], surpluses + [[0], [1], [1]]]
        )
        for offset in range(0, children.shape[1], _SEARCH_BATCH_SIZE):
            stack.append((level + 1, children[:, offset : offset + _SEARCH_BATCH_SIZE]))


def _route_to_subtrees(words: DataFrame, max_words: int) -> DataFrame:
    """Return one row per word and reachable ``subtree``, with the budget ``spent`` to reach it."""
    path = F.array(
        *(F.shiftright("leaf", level * DIGIT_BITS) for level in range(LETTER_GROUPS))
    )
    oversized_nodes = (
        words.select(F.explode(path).alias("node"))
        .groupBy(F.shiftright("node", DIGIT_BITS).alias("parent"))
        .agg(
            F.count("*").alias("size"),
            F.expr(f"bit_or(1 << int(node & {MAX_COUNT})) AS digits"),
        )
        .filter(F.col("size") > max_words)
        .toArrow()
    )
    parents, digits = (
        oversized_nodes[name].to_numpy()[:, None] for name in ("parent", "digits")
    )
    counts = np.arange(MAX_COUNT + 1)
    children = ((parents << DIGIT_BITS) + counts)[(digits >> counts) % 2 == 1]
    nodes = np.sort(np.append(children, _ROOT))
    is_subtree = ~np.isin(nodes, parents)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            initial_spent = np.full(len(leaves), _NOTHING_SPENT)
            for word_idx, node, spent in _search_trie(
                leaves, initial_spent, _ROOT, nodes, is_subtree
            ):
                routed_batch = batch.take(word_idx).append_column(
                    "subtree", pa.array(node)
                )
                yield routed_batch.append_column("spent", pa.array(spent))

    return words.mapInArrow(
        route_batches, f"{get_schema_ddl(words)}, subtree bigint, spent bigint"
    )


def _hash_outside_gap(length: Column, gap: Column, num_gaps: Column) -> Column:
    """Hash the prefix and suffix of ``word`` around one of ``num_gaps`` equal spans of ``length``.

    An edit to a word of that length falls within one span, so the hash for that span is unchanged.
    """
    start, end = (
        F.floor(length.cast("bigint") * bound / num_gaps) for bound in (gap, gap + 1)
    )
    return F.xxhash64(gap, F.left("word", start), F.right("word", length - end))


def _search_subtrees(visitors: DataFrame, residents: DataFrame) -> DataFrame:
    """Return candidate pairs of query words (``visitors``) and indexed words (``residents``).

    To handle skew, a subtree with many queries is replicated and its queries are salted.
    """

    def hash_halves(length: Column) -> list[Column]:
        return [_hash_outside_gap(length, F.lit(gap), F.lit(2)) for gap in range(2)]

    length = F.length("word")
    num_salts = F.col("pieces")
    salted = visitors.withColumn("piece", F.pmod(F.xxhash64("word"), num_salts))
    salted = salted.drop("pieces", "is_crowded_leaf").repartition("subtree", "piece")
    replicated = residents.select(
        F.col("subtree").alias("home"),
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("copy"),
        F.col("word").alias("other"),
        F.col("n").alias("other_n"),
        F.col("leaf").alias("other_leaf"),
        F.array_distinct(F.array(*hash_halves(length), *hash_halves(length + 1))).alias(
            "other_halves"
        ),
    )
    groups = salted.withColumn("halves", F.array(*hash_halves(length))).groupBy(
        "subtree", "piece"
    )
    return groups.cogroup(replicated.groupBy("home", "copy")).applyInArrow(
        _search_subtree, _CANDIDATE_SCHEMA
    )


def _search_subtree(visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Pair each query word with indexed words in reachable leaves that share a half-word hash."""
    pair_batches = [np.zeros(0, np.int64)]
    if visitors.num_rows:
        leaves = residents["other_leaf"].to_numpy()
        nodes = np.unique(
            np.unique(leaves)[:, None] >> np.arange(LETTER_GROUPS + 1) * DIGIT_BITS
        )
        keys, postings = _index_by_halves(
            leaves, residents["other_halves"].combine_chunks()
        )
        query_leaves = visitors["leaf"].to_numpy()
        spent = visitors["spent"].to_numpy()
        half_hashes = (
            visitors["halves"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
        )
        for word_idx, leaf, _ in _search_trie(
            query_leaves, spent, visitors["subtree"][0].as_py(), nodes, None
        ):
            lookup_keys = (half_hashes[word_idx] ^ leaf[:, None]).ravel()
            positions = keys.searchsorted(lookup_keys).clip(max=len(keys) - 1)
            hits = np.flatnonzero(keys[positions] == lookup_keys)
            matches = postings.take(positions[hits])
            pairs = (
                np.repeat(word_idx[hits // 2], matches.lengths) * len(leaves)
                + matches.values
            )
            pair_batches.append(np.unique(pairs))
    left, right = np.divmod(np.concatenate(pair_batches), residents.num_rows)
    columns = {name: visitors[name].take(left) for name in ("word", "n")}
    columns |= {name: residents[name].take(right) for name in ("other", "other_n")}
    return pa.table(columns | {"same_leaf": query_leaves[left] == leaves[right]})


def _index_by_halves(
    leaves: np.ndarray, half_hashes: pa.ListArray
) -> tuple[np.ndarray, Ragged]:
    """Build an inverted index: sorted (leaf, half-word hash) keys and the word indices for each."""
    word_idx = half_hashes.value_parent_indices().to_numpy()
    combined_keys = half_hashes.flatten().to_numpy() ^ leaves[word_idx]
    order = combined_keys.argsort()
    keys, starts = np.unique(combined_keys[order], return_index=True)
    return keys, Ragged(word_idx[order], np.append(starts, len(order)))


def _match_by_gaps(visitors: DataFrame, residents: DataFrame) -> DataFrame:
    """Return candidate pairs for leaves too large for one task, such as large sets of anagrams.

    Words are joined when they are equal outside a gap, which is one letter wide except in very long
    words. The number of matches around a one-letter gap is bounded by the alphabet size, regardless
    of the leaf size.
    """

    def explode_gap_hashes(words: DataFrame) -> DataFrame:
        length = F.col("length")
        num_gaps = F.least("length", F.lit(_MAX_GAPS))
        exploded = words.filter(length > 0).withColumn(
            "at", F.explode(F.sequence(F.lit(0), num_gaps - 1))
        )
        gap_hash = _hash_outside_gap(length, F.col("at"), num_gaps).alias("gap")
        same_leaf = (F.col("spent") == _NOTHING_SPENT).alias("same_leaf")
        return exploded.select("subtree", gap_hash, "word", "n", same_leaf)

    word_length = F.length("word")
    indexed = explode_gap_hashes(
        residents.withColumn("length", F.explode(F.array(word_length, word_length + 1)))
    )
    indexed = indexed.drop("same_leaf").toDF("subtree", "gap", "other", "other_n")
    matches = explode_gap_hashes(visitors.withColumn("length", word_length)).join(
        indexed, ["subtree", "gap"]
    )
    return matches.filter("word != other").drop("subtree", "gap").distinct()

"""Byte-level BPE encoding and decoding, using segment trees to select merges.

Each pre-token has a tree whose leaves are the merge ranks of its adjacent pairs. A node stores the
minimum ``rank * width + position`` in its subtree, so the root identifies the leftmost
lowest-ranked merge. A merge updates three leaves, each in logarithmic time. Short pre-tokens are
vectorized, with their trees stored as rows of one matrix; long ones are processed individually.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthlake.llm.documents import slice_batches, text_or_empty
from hearthlake.llm.ragged import Ragged, lengths_to_offsets
from hearthlake.llm.vocabulary import Vocabulary
from hearthlake.operators.frames import get_schema_ddl

# Pre-tokens longer than the largest width are too rare to be worth batching.
MATRIX_WIDTHS = (4, 8, 16, 32, 64)

# Sentinel for a symbol that has been merged into its left neighbor.
_REMOVED_TOKEN = -1


def encode(
    docs: DataFrame, tokenizer: str | None = None, *, decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``token_ids`` and ``packed_ids`` in one shuffle-free pass.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, ready to write to a
    training file. Null and empty texts produce no tokens, and nothing is truncated. Special tokens
    are not added, but any that appear literally in a text are encoded as their ids. Document ids
    are passed through, including nulls and duplicates. Other columns are ignored, and empty input
    returns no rows.

    Args:
        tokenizer: Path to a byte-level BPE file on the submitting machine.
        decoded: Whether to also decode the ids into a ``decoded`` column.
    """
    vocabulary = Vocabulary(tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids = encode_texts(batch["text"].to_pylist(), vocabulary)
            columns = {"token_ids": ids.to_lists(), "packed_ids": ids.to_binary()}
            if decoded:
                columns["decoded"] = decode_ids(ids, vocabulary)
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    ddl = f"{get_schema_ddl(docs.select('doc_id'))}, token_ids array<int>, packed_ids binary"
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        encode_batches, f"{ddl}, decoded string" if decoded else ddl
    )


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null lists are treated as empty, and null or unknown ids are skipped. Invalid UTF-8, such as
    from a list truncated mid-character, is replaced with U+FFFD.
    """
    vocabulary = Vocabulary(tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids"):
            id_lists = batch["token_ids"]
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            ids = Ragged(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
            yield batch.select(["doc_id"]).append_column(
                "text", decode_ids(ids, vocabulary)
            )

    ddl = f"{get_schema_ddl(encoded.select('doc_id'))}, text string"
    return encoded.select("doc_id", "token_ids").mapInArrow(decode_batches, ddl)


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of each text, merging each distinct pre-token only once."""
    pre_tokens = vocabulary.pre_tokenize(texts)
    symbols = pre_tokens.symbols.values
    starts = pre_tokens.symbols.offsets
    lengths = pre_tokens.symbols.lengths
    for prev_width, width in zip((1, *MATRIX_WIDTHS), MATRIX_WIDTHS):
        bucket_indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        valid_mask = np.arange(width) < lengths[bucket_indices, None]
        positions = (starts[bucket_indices, None] + np.arange(width))[valid_mask]
        matrix = np.full(valid_mask.shape, _REMOVED_TOKEN, np.int32)
        matrix[valid_mask] = symbols[positions]
        symbols[positions] = _merge_rows(matrix, vocabulary)[valid_mask]
    for index in np.flatnonzero(lengths > MATRIX_WIDTHS[-1]):
        span = slice(starts[index], starts[index + 1])
        symbols[span] = _merge_sequence(symbols[span].tolist(), vocabulary)
    tokens = _filter_values(pre_tokens.symbols, symbols != _REMOVED_TOKEN).take(
        pre_tokens.texts.values
    )
    return Ragged(tokens.values, tokens.offsets[pre_tokens.texts.offsets])


def decode_ids(ids: Ragged, vocabulary: Vocabulary) -> pa.Array:
    valid_ids = _filter_values(ids, (ids.values >= 0) & (ids.values < len(vocabulary)))
    token_bytes = vocabulary.tokens.take(valid_ids.values)
    texts = Ragged(
        token_bytes.values, token_bytes.offsets[valid_ids.offsets]
    ).to_binary()
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _filter_values(sequences: Ragged, mask: np.ndarray) -> Ragged:
    return Ragged(sequences.values[mask], lengths_to_offsets(mask)[sequences.offsets])


def _merge_rows(matrix: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply all BPE merges to each row of a padded matrix, one merge per row per iteration."""
    num_rows, width = matrix.shape
    symbols = matrix.ravel()
    indices = np.arange(matrix.size)
    no_merge_key = vocabulary.no_merge * width
    last_col = width - 1
    prev_idx = indices - 1
    next_idx = np.where(
        np.roll(symbols, -1) != _REMOVED_TOKEN, indices + 1, _REMOVED_TOKEN
    )
    prev_idx[::width] = next_idx[last_col::width] = _REMOVED_TOKEN

    def compute_leaf_keys(left: np.ndarray) -> np.ndarray:
        right = next_idx[left]
        keys = vocabulary.ranks(symbols[left], symbols[right]) * width + (
            left & last_col
        )
        return np.where(right == _REMOVED_TOKEN, no_merge_key, keys).astype(np.int32)

    trees = np.full((num_rows, 2 * width), no_merge_key, np.int32)
    pair_starts = np.flatnonzero(next_idx != _REMOVED_TOKEN)
    trees[pair_starts // width, width + (pair_starts & last_col)] = compute_leaf_keys(
        pair_starts
    )
    for node in range(last_col, 0, -1):
        trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
    nodes = trees.ravel()

    def update_trees(left: np.ndarray, keys: np.ndarray | int) -> None:
        tree_offset = left // width * (2 * width)
        node = width + (left & last_col)
        for _ in range(last_col.bit_length()):
            flat_idx = tree_offset + node
            nodes[flat_idx] = keys
            keys = np.minimum(keys, nodes[flat_idx ^ 1])
            node = node >> 1
        nodes[tree_offset + 1] = keys

    active_rows = np.arange(num_rows)
    while len(active_rows := active_rows[trees[active_rows, 1] < no_merge_key]):
        rank, position = np.divmod(trees[active_rows, 1], width)
        left = active_rows * width + position
        right = next_idx[left]
        previous = prev_idx[left]
        following = next_idx[right]
        symbols[left], symbols[right], next_idx[left] = (
            vocabulary.merged[rank],
            _REMOVED_TOKEN,
            following,
        )
        prev_idx[following[following != _REMOVED_TOKEN]] = left[
            following != _REMOVED_TOKEN
        ]
        update_trees(right, no_merge_key)
        for changed in (left, previous[previous != _REMOVED_TOKEN]):
            update_trees(changed, compute_leaf_keys(changed))
    return matrix


def _merge_sequence(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply all BPE merges to a single sequence of any length."""
    width = 1 << len(symbols).bit_length()
    no_merge_key = vocabulary.no_merge * width
    prev_idx = [_REMOVED_TOKEN, *range(len(symbols) - 1)]
    next_idx = [*range(1, len(symbols)), _REMOVED_TOKEN]
    tree = [no_merge_key] * (2 * width)

    def update_tree(left: int) -> None:
        node, key = width + left, no_merge_key
        if next_idx[left] != _REMOVED_TOKEN:
            key = vocabulary.rank(symbols[left], symbols[next_idx[left]]) * width + left
        while node and tree[node] != key:
            tree[node] = key
            key, node = min(key, tree[node ^ 1]), node >> 1

    for position in range(len(symbols)):
        update_tree(position)
    while tree[1] < no_merge_key:
        rank, left = divmod(tree[1], width)
        right = next_idx[left]
        symbols[left], symbols[right] = int(vocabulary.merged[rank]), _REMOVED_TOKEN
        next_idx[left], next_idx[right] = next_idx[right], _REMOVED_TOKEN
        if next_idx[left] != _REMOVED_TOKEN:
            prev_idx[next_idx[left]] = left
        for changed in (right, left, prev_idx[left]):
            if changed != _REMOVED_TOKEN:
                update_tree(changed)
    return symbols

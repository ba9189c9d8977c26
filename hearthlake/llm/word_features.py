"""Text classification features: shape statistics and a hashed bag of words."""

import string
from typing import NamedTuple

import numpy as np

from hearthlake.llm.ragged import Ragged, lengths_to_offsets

SHAPE_FEATURES = 6
_HASH_BITS = 18
FEATURES = SHAPE_FEATURES + (1 << _HASH_BITS)

# Longer words also count toward a prefix of this length, so rare forms of a stem share a feature.
STEM_BYTES = 6

_LETTER, _SPACE, _MARK, _SYMBOL = range(4)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _SYMBOL
_BYTE_CLASSES[list(f"{string.digits}.,'-".encode())] = _MARK

# Case-insensitive tabulation hashing: sum one random value per (position, byte) in the word.
_HASH_POSITIONS = 32
_BYTE_HASHES = np.random.RandomState(0).randint(
    1 << 32, size=(_HASH_POSITIONS, 256), dtype=np.uint32
)
_BYTE_HASHES = _BYTE_HASHES[:, list(bytes(range(256)).lower())]


class SparseRows(NamedTuple):
    """A CSR sparse matrix in which row ``i`` starts at ``offsets[i]``. Rows must be non-empty."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        terms = (column[self.columns] * self.values for column in weights.T)
        sums = [np.add.reduceat(column, self.offsets[:-1]) for column in terms]
        return np.reshape(sums, (len(sums), len(self.offsets) - 1)).T

    def transposed_times(self, factors: np.ndarray) -> np.ndarray:
        terms = (
            np.repeat(column, np.diff(self.offsets)) * self.values
            for column in factors.T
        )
        return np.array(
            [np.bincount(self.columns, column, FEATURES) for column in terms]
        ).T


def extract_text_features(texts: Ragged) -> tuple[np.ndarray, SparseRows]:
    """Return whitespace-delimited word counts and a sparse feature matrix for UTF-8 texts.

    The leading features are a bias term, log length, inverse square root of length, lexical
    diversity, non-letter ratio and symbol ratio. The rest are log-scaled term frequencies per hash
    bucket, where a term is a run of letters or its stem.
    """
    n_texts = len(texts.lengths)
    padded_bytes = np.insert(texts.values, texts.offsets, ord(" "))
    padded = Ragged(padded_bytes, texts.offsets + np.arange(n_texts + 1))
    classes = _BYTE_CLASSES[padded.values]

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(positions.searchsorted(padded.offsets))

    starts, ends = np.flatnonzero(np.diff(classes == _LETTER)).reshape(-1, 2).T + 1
    text_idx = np.repeat(np.arange(n_texts), count_per_text(starts))
    is_long = ends - starts > STEM_BYTES
    word_hashes, stem_hashes = _hash_words(padded.cut(starts, ends - starts), is_long)
    flat_idx = np.append(
        text_idx * FEATURES + word_hashes, text_idx[is_long] * FEATURES + stem_hashes
    )
    shape_idx = np.add.outer(np.arange(n_texts) * FEATURES, np.arange(SHAPE_FEATURES))
    flat_idx, counts = np.unique(
        np.append(flat_idx + SHAPE_FEATURES, shape_idx), return_counts=True
    )
    offsets = flat_idx.searchsorted(np.arange(n_texts + 1) * FEATURES)
    values = np.log2(1 + counts)

    smoothed_len = count_per_text(starts) + 1
    diversity = (np.diff(offsets) - SHAPE_FEATURES) / (
        smoothed_len + count_per_text(starts[is_long])
    )
    non_letter_ratio, symbol_ratio = (
        count_per_text(np.flatnonzero(classes >= min_class)) / padded.lengths
        for min_class in (_MARK, _SYMBOL)
    )
    word_stats = np.log(smoothed_len) / 4 - 1, 8 / smoothed_len**0.5, 4 * diversity - 2
    shape_values = np.column_stack(
        [np.ones(n_texts), *word_stats, 16 * non_letter_ratio, 8 * symbol_ratio**0.5]
    )
    values[np.add.outer(offsets[:-1], np.arange(SHAPE_FEATURES))] = shape_values
    n_words = count_per_text(np.flatnonzero(np.diff(classes == _SPACE))) // 2
    return n_words, SparseRows(offsets, flat_idx % FEATURES, values)


def _hash_words(words: Ragged, is_long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the stem hash of every long word."""
    starts = words.offsets[:-1]
    positions = np.arange(len(words.values)) - np.repeat(starts, words.lengths)
    prefix_sums = lengths_to_offsets(
        _BYTE_HASHES[positions % _HASH_POSITIONS, words.values]
    )
    stem_hashes = (
        prefix_sums[starts[is_long] + STEM_BYTES] - prefix_sums[starts[is_long]]
    )
    return np.diff(prefix_sums[words.offsets]) % (1 << _HASH_BITS), stem_hashes % (
        1 << _HASH_BITS
    )

"""Ragged arrays: variable-length sequences stored in one flat array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        starts[1:] |= column[1:] != column[:-1]
    return starts


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes of a string or binary array without nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        return self.cut(starts, self.offsets[indices + 1] - starts)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Copy the given slices of ``values`` into a new ragged array."""
        offsets = lengths_to_offsets(lengths)
        indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        return Ragged(self.values[indices], offsets)

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Serialize each sequence as little-endian bytes."""
        values = np.ascontiguousarray(self.values, self.values.dtype.newbyteorder("<"))
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return packed.cast(pa.binary())

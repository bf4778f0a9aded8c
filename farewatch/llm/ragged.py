"""Variable-length rows stored as flat values and offsets, for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: Sequence[Sequence[int]], dtype: type) -> RaggedArray:
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(lists), dtype, lengths.sum()), lengths
        )

    @classmethod
    def of_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths
        )

    @classmethod
    def of_bytes(cls, rows: pa.Array, dtype: np.dtype) -> RaggedArray:
        """Deserialize rows produced by `to_bytes`."""
        rows = rows.cast(pa.large_binary())
        _, offsets_buffer, values_buffer = rows.buffers()
        offsets = (
            np.frombuffer(offsets_buffer, np.int64, rows.offset + len(rows) + 1)[
                rows.offset :
            ]
            // dtype.itemsize
        )
        return cls(
            np.frombuffer(values_buffer, dtype, offsets[-1])[offsets[0] :],
            offsets - offsets[0],
        )

    @classmethod
    def joined(cls, arrays: Iterable[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of the given arrays in order."""
        values, lengths = zip(*((array.values, array.lengths) for array in arrays))
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_bytes(self) -> pa.Array:
        """Serialize each numeric row as binary, which Arrow and Spark copy in bulk instead of value by value."""
        buffers = self.offsets.astype(
            np.int64
        ) * self.values.itemsize, np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self.offsets) - 1,
            [None, *map(pa.py_buffer, buffers)],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.lengths)

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build new rows from contiguous slices of the flat values."""
        indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        indices += np.arange(len(indices))
        return self.of_lengths(self.values[indices], lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order. Indices may repeat."""
        starts = self.offsets[indices]
        return self.slices(starts, self.offsets[1:][indices] - starts)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        return self.of_lengths(self.values[mask], self.sums(mask))

    def append(self, value: int) -> RaggedArray:
        """Return a copy with `value` appended to each row."""
        return self.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Sum `data`, which holds one scalar or vector per value, within each row. Empty rows sum to 0."""
        dtype = (
            data.dtype
            if data.dtype.kind == "f" or data.dtype == np.uint64
            else np.int64
        )
        totals = np.zeros((len(self.offsets) - 1, *data.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            data, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start

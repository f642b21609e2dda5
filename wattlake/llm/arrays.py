"""NumPy utilities for vectorized processing of row batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from wattlake.session import register_module_by_value

register_module_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices weighing at most ``limit``, excluding their last item. Empty input yields one empty slice."""
    slice_ids = sizes_to_offsets(weights)[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(weights)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


class RaggedArray(NamedTuple):
    """Variable-length lists stored in a flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def grouped(
        cls, values: np.ndarray, list_indices: np.ndarray, n_lists: int
    ) -> Self:
        """Group values by list index, preserving their order within each list."""
        return cls(
            values[np.argsort(list_indices, kind="stable")],
            sizes_to_offsets(np.bincount(list_indices, minlength=n_lists)),
        )

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> Self:
        return cls(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Self:
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False),
            sizes_to_offsets(lists.value_lengths().fill_null(0)),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that contains each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def lists(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def take(self, indices: np.ndarray) -> Self:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return type(self)(
            self.values[ranges(self.bounds[indices], sizes)], sizes_to_offsets(sizes)
        )

    def counted(self) -> tuple[Self, np.ndarray]:
        """Return the sorted distinct values of each list and their counts within that list."""
        ordered = self._replace(values=self.values.copy())
        for values in ordered.lists():
            values.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        np.not_equal(ordered.values[1:], ordered.values[:-1], out=is_run_start[1:-1])
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return type(self)(
            ordered.values[run_starts[:-1]], np.searchsorted(run_starts, self.bounds)
        ), np.diff(run_starts)

    def distinct(self) -> Self:
        return self.counted()[0]

    def reduced(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each list with ``ufunc``, returning 0 for empty lists."""
        non_empty = self.sizes > 0
        result = np.zeros((len(non_empty), *self.values.shape[1:]), self.values.dtype)
        result[non_empty] = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        return result


def rows_as_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of a matrix as a binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def binary_as_rows(values: pa.BinaryArray) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a byte matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )


class Vocabulary:
    """Maps 64-bit hashes to integer IDs. A lookup table on the leading bits rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        prefix_bits = min(len(self.hashes).bit_length() + 6, 25)
        self._shift = 64 - prefix_bits
        self._taken = np.zeros(1 << prefix_bits, bool)
        self._taken[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and IDs of the hashes that are in the vocabulary."""
        positions = np.flatnonzero(self._taken[(hashes >> self._shift).view(np.int64)])
        ids = np.minimum(np.searchsorted(self.hashes, hashes[positions]), len(self) - 1)
        is_match = self.hashes[ids] == hashes[positions]
        return positions[is_match], ids[is_match]

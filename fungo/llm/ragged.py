"""Ragged arrays: variable-length rows in one flat NumPy array, used by tasks to process texts, words and tokens."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array | Sequence[bytes]) -> Self:
        """Build from non-null binary values. The data of an Arrow array is not copied."""
        array = (
            array.cast(pa.large_binary())
            if isinstance(array, pa.Array)
            else pa.array(array, pa.large_binary())
        )
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, array: pa.Array) -> Self:
        """Build from an Arrow array of numeric lists, treating null lists as empty."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(
            array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Self:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.size), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, rows: np.ndarray) -> Self:
        return self.cut(self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Return a new array whose rows are the given slices of the flat values."""
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def chunks(self, max_size: int) -> Iterator[tuple[slice, Self]]:
        """Yield chunks of whole rows whose value count plus row count is at most ``max_size``.

        A row that exceeds the limit gets its own chunk.
        """
        cumulative_sizes = self.offsets + np.arange(self.size + 1)
        start = 0
        while start < self.size:
            end = max(
                start + 1,
                int(
                    np.searchsorted(
                        cumulative_sizes, cumulative_sizes[start] + max_size, "right"
                    )
                )
                - 1,
            )
            offsets = self.offsets[start : end + 1]
            yield slice(start, end), RaggedArray(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = end

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), self.size, [None, offsets, pa.py_buffer(self.values)]
        )

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous one in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last."""
    return np.append(np.flatnonzero(run_starts(*keys)), len(keys[0]))

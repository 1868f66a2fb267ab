"""Ragged arrays: variable-length rows in one flat array, so a task can vectorize over many texts with NumPy."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier for polynomial hashes, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + np.uint64(_BASE)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash for each span of ``hashes``, at a cost independent of span width."""
    powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), _INVERSE_BASE, np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first value and wherever a value differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def frequent_values(values: np.ndarray, threshold: int) -> np.ndarray:
    sorted_values = np.sort(values)
    frequent = sorted_values[threshold:][
        sorted_values[threshold:] == sorted_values[:-threshold]
    ]
    return frequent[run_start_mask(frequent)]


def find_indices(targets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of ``values`` that occur in ``targets``. Only ``targets`` is loaded into a hash table."""
    return np.flatnonzero(
        pc.is_in(pa.array(values), pa.array(targets)).to_numpy(zero_copy_only=False)
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]`` and every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def split_at(cls, values: np.ndarray, is_row_start: np.ndarray) -> "Ragged":
        return cls(values, np.append(np.flatnonzero(is_row_start), len(values)))

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build rows of consecutive integers with the given ``starts`` and ``sizes``."""
        shifts = starts - (np.cumsum(sizes) - sizes)
        return cls.of_sizes(np.arange(sizes.sum()) + np.repeat(shifts, sizes), sizes)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes of non-null strings."""
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        binary = texts.cast(pa.large_binary())
        _, offset_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: Sequence[Sequence[int]]) -> "Ragged":
        return cls.of_sizes(
            np.fromiter(chain.from_iterable(lists), np.int64),
            np.fromiter(map(len, lists), np.int64),
        )

    @classmethod
    def interleaved(
        cls,
        parts: Sequence["Ragged"],
        row_indices: Sequence[np.ndarray],
        dtype: np.dtype,
    ) -> "Ragged":
        """Merge the rows of all ``parts``, placing each at the position given by ``row_indices``."""
        values = np.concatenate([part.values for part in parts]).astype(dtype)
        concatenated = cls.of_sizes(
            values, np.concatenate([part.sizes for part in parts])
        )
        return concatenated.take(np.argsort(np.concatenate(row_indices)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @cached_property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.starts)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.sizes)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` by row with ``ufunc``. Empty rows yield 0, and booleans are treated as integers."""
        result = np.zeros(len(self), np.int64 if values.dtype == bool else values.dtype)
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(
            values, self.starts[non_empty], dtype=result.dtype
        )
        return result

    def sums(self, values: np.ndarray) -> np.ndarray:
        return self.reduce(np.add, values)

    def slice(self, start: int, stop: int) -> "Ragged":
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index array or boolean mask."""
        indices = Ragged.ranges(self.starts[rows], self.sizes[rows])
        return Ragged(self.values[indices.values], indices.offsets)

    def windows(self, width: int) -> "Ragged":
        """Return, for each row, the start indices in ``values`` of its sliding windows of length ``width``."""
        return Ragged.ranges(self.starts, np.maximum(self.sizes - width + 1, 0))

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, stop in zip(self.starts.tolist(), self.offsets[1:].tolist()):
            values[start:stop].sort()
        is_first = run_start_mask(values) | run_start_mask(self.rows)
        return Ragged.of_sizes(values[is_first], self.sums(is_first))

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.BinaryArray:
        """Return each row's raw in-memory bytes as an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )

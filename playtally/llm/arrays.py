"""NumPy helpers for the work inside one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard

Item = TypeVar("Item")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each part starts when parts of these lengths are laid end to end."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for every start and length."""
    shifts = np.repeat(starts - lengths_to_offsets(lengths), lengths)
    return shifts + np.arange(len(shifts))


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which all ``keys`` keep their values."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return find_runs_from_mask(is_start)


def find_runs_from_mask(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches that begin at the marks."""
    starts = is_start.nonzero()[0]
    return starts, np.concatenate((starts[1:], [len(is_start)]))[: len(starts)] - starts


class KeyGroups:
    """Items grouped by a key. Each method gives every item a figure on its whole group."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._firsts, self._sizes = find_runs(keys[self._order])
        self._group = np.empty(len(keys), int)
        self._group[self._order] = np.arange(len(self._sizes)).repeat(self._sizes)

    def sizes(self) -> np.ndarray:
        """The number of items."""
        return self._sizes[self._group]

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum of the items' values."""
        return self._reduced(np.add, values)

    def smallest(self, values: np.ndarray) -> np.ndarray:
        """The least of the items' values."""
        return self._reduced(np.minimum, values)

    def differ(self, values: np.ndarray) -> np.ndarray:
        """Whether the items have more than one value."""
        return self.smallest(values) != self._reduced(np.maximum, values)

    def _reduced(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values[self._order], self._firsts)[self._group]


def pack(values: np.ndarray) -> bytes:
    """Compress numbers or records for a shuffle, with the bytes of equal significance together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, dtype: np.dtype | type) -> np.ndarray:
    """The values that ``pack`` compressed."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.flatten().view(dtype)


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Bytes that lie end to end as an Arrow array of byte strings, without copying them."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the lengths of an Arrow array of byte strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, converted a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def iter_blocks(
    items: Iterable[Item], size_of: Callable[[Item], int], block_size: int
) -> Iterator[list[Item]]:
    """Consecutive items in lists, each ending with the item that fills ``block_size``."""
    block, size = [], 0
    for item in items:
        block.append(item)
        size += size_of(item)
        if size >= block_size:
            yield block
            block, size = [], 0
    if block:
        yield block


def iter_bounded_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices of items, each costing at most ``budget`` plus its last item."""
    starts, lengths = find_runs(lengths_to_offsets(costs) // budget)
    return map(slice, starts, starts + lengths)

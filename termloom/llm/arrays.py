"""NumPy and Arrow array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored as flat values plus offsets: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_text(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = whole(column.cast(pa.large_binary()).fill_null(b""))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from a numeric list column. Null lists become empty rows."""
        return cls.of_sizes(
            pc.list_flatten(column).to_numpy(),
            pc.list_value_length(column).fill_null(0).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def take(self, indices: np.ndarray) -> RaggedArray:
        sizes = self.sizes[indices]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.bounds[indices], sizes)], sizes
        )

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], sizes_to_offsets(mask)[self.bounds])

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def whole(column: pa.Array | pa.ChunkedArray | np.ndarray) -> pa.Array:
    """Convert a column to a single contiguous Arrow array."""
    return (
        column.combine_chunks()
        if isinstance(column, pa.ChunkedArray)
        else pa.array(column)
    )


def to_list_array(
    offsets: np.ndarray, values: pa.Array | pa.ChunkedArray | np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), whole(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside the spans."""
    edges = np.concatenate(
        [[0], np.column_stack(merge_spans(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy byte ranges, which may overlap, into a binary array."""
    views = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(data))
    return RaggedArray.of_sizes(views.flatten().to_numpy(), ends - starts).to_binary()


def factorize_rows(
    *columns: pa.Array | pa.ChunkedArray | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct rows in order of first appearance. Returns each row's code and each code's first row index."""
    codes = None
    for column in columns:
        encoded = whole(column).dictionary_encode()
        if codes is not None:
            encoded = pa.array(
                codes * len(encoded.dictionary) + encoded.indices.to_numpy()
            ).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
    return codes, run_bounds(np.maximum.accumulate(codes))[:-1]


def batch_by_bytes(
    texts: pa.Array, target_bytes: int, row_bytes: int = 16
) -> Iterator[slice]:
    """Split a column into slices of about ``target_bytes`` bytes. Individual texts are never split."""
    return batch_by_sizes(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes,
        target_bytes,
    )


def batch_by_sizes(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices whose sizes sum to about ``target_size``."""
    return (
        slice(*pair)
        for pair in pairwise(
            run_bounds(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
        )
    )

"""Vectorized word splitting, hashing and minimizer selection for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from termloom.llm.arrays import RaggedArray, concat_ranges, run_bounds

# Word delimiters used throughout the package.
WHITESPACE = " \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_CHUNK_ITEMS = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes in each range. Ranges must be non-empty."""
    chunks = sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_ranges = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    extra_chunks = (
        chunks[starts[range_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[range_idx] - offsets, 8)]
    )
    np.add.at(
        hashes,
        range_idx,
        mix64(extra_chunks + offsets.astype(np.uint64) * _GOLDEN_GAMMA),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Whitespace-delimited word spans for a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Words:
        texts = RaggedArray.of_text(column)
        in_word = (texts.values != 0x20) & (
            (texts.values < 0x09) | (texts.values > 0x0D)
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.bounds))

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the word n-gram starting at each word, truncating n-grams at the end of their text."""
        word_hashes = hash_ranges(self.texts.values, self.starts, self.ends)
        last_words = self.bounds[1:][np.diff(self.bounds) > 0] - 1
        ngram_hashes = mix64(word_hashes)
        for _ in range(n - 1):
            next_hashes = np.roll(ngram_hashes, -1)
            next_hashes[last_words] = 0
            ngram_hashes = mix64(word_hashes + next_hashes)
        return ngram_hashes


def find_minimizers(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Select a minimizer for each window of ``width`` keys, by content only, so identical windows select the same key.

    The minimizer is the smallest key in a pseudo-random order, the leftmost on ties; adjacent windows usually share it.
    Returns the first window that selects each minimizer, and the minimizer positions, both in ascending order.
    """
    first_windows = [np.zeros(0, np.int64)]
    positions = [np.zeros(0, np.int64)]
    for start in range(0, len(keys) - width + 1, _CHUNK_ITEMS):
        minima = keys[start : start + _CHUNK_ITEMS + width - 1] * _GOLDEN_GAMMA
        minima &= ~_LOW_BYTE_MASKS[4]
        minima |= np.arange(start, start + len(minima), dtype=np.uint64)
        span = 1
        while span < width:
            step = min(span, width - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        run_starts = run_bounds(minima)[:-1]
        first_windows.append(run_starts + start)
        positions.append((minima[run_starts] & _LOW_BYTE_MASKS[4]).astype(np.int64))
    first_windows = np.concatenate(first_windows)
    positions = np.concatenate(positions)
    run_starts = run_bounds(positions)[:-1]
    return first_windows[run_starts], positions[run_starts]


def split_window_runs(
    bounds: np.ndarray, window: int, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the windows that fit within a single text into runs, starting a new run at each split point.

    Returns the position of each run's first window and the number of windows in each run.
    """
    edges = np.sort(
        np.concatenate([split_points, bounds, bounds[1:] - window + 1]).clip(0),
        kind="stable",
    )
    starts, sizes = edges[:-1], np.diff(edges)
    starts = starts[sizes > 0]
    sizes = sizes[sizes > 0]
    within_text = (
        starts + window <= bounds[np.searchsorted(bounds, starts, side="right")]
    )
    return starts[within_text], sizes[within_text]

"""A compressed FM-index (Ferragina and Manzini, 2000) over one shard of texts, with batched pattern search."""

from dataclasses import dataclass

import numpy as np

from termloom.llm.arrays import RaggedArray, sizes_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self.words))

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self.words[word_idx] & _LOW_BIT_MASKS[positions & 63]
        )


@dataclass(frozen=True)
class _WaveletLevel:
    """The internal nodes at one depth. Node ``i`` has ``children`` at ``2 * i`` and ``2 * i + 1``; -1 marks a leaf."""

    bits: BitVector
    starts: np.ndarray
    ones_at_start: np.ndarray
    splits: np.ndarray
    children: np.ndarray


class WaveletTree:
    """Answers rank queries over a sequence, which must contain every symbol from 0 to its maximum.

    Each node splits its symbol range into halves of similar total frequency, so frequent symbols are near the root and
    the tree's size in bits is close to the sequence's entropy.
    """

    def __init__(self, symbols: np.ndarray):
        self.n_smaller = sizes_to_offsets(np.bincount(symbols))
        self.levels: list[_WaveletLevel] = []
        low = np.array([0])
        high = np.array([len(self.n_smaller) - 1])
        while np.any(high - low > 1):
            sizes = self.n_smaller[high] - self.n_smaller[low]
            splits = np.searchsorted(
                self.n_smaller, self.n_smaller[low] + sizes // 2
            ).clip(low + 1, high - 1)
            is_right = symbols >= np.repeat(splits, sizes)
            bits = BitVector(is_right)
            starts = sizes_to_offsets(sizes)[:-1]

            # The next level stores all left children followed by all right children, excluding leaves.
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            is_internal = high - low > 1
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
            symbols = symbols[
                np.repeat(is_internal, self.n_smaller[high] - self.n_smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]
            children = (
                np.where(is_internal, np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T.ravel()
            )
            self.levels.append(
                _WaveletLevel(bits, starts, bits.ones_before(starts), splits, children)
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        ranks = positions.copy()
        pending = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        for level in self.levels:
            is_right = symbols >= level.splits[nodes]
            ones = (
                level.bits.ones_before(level.starts[nodes] + positions)
                - level.ones_at_start[nodes]
            )
            positions = np.where(is_right, ones, positions - ones)
            nodes = level.children[2 * nodes + is_right]
            if len(finished := np.flatnonzero(nodes < 0)):
                ranks[:, pending[finished]] = positions.take(finished, axis=1)
                remaining = np.flatnonzero(nodes >= 0)
                pending = pending[remaining]
                nodes = nodes[remaining]
                symbols = symbols[remaining]
                positions = positions.take(remaining, axis=1)
        return ranks


class FMIndex:
    """An index of texts tagged with owner ids. The texts must use a contiguous alphabet starting at 1."""

    def __init__(self, texts: RaggedArray, owner_ids: np.ndarray):
        sequence = np.insert(texts.values.astype(np.int32), texts.bounds[1:], 0)
        suffix_array, self._shared = _build_suffix_and_lcp_arrays(sequence)
        self._tree = WaveletTree(sequence[suffix_array - 1])
        self._lower_before, self._lower_after = _find_nearest_smaller(
            self._shared, -1
        ), _find_nearest_smaller(self._shared, 1)
        self._least_owners = [np.repeat(owner_ids, texts.sizes + 1)[suffix_array]]
        while len(child_level := self._least_owners[-1]) > 1:
            self._least_owners.append(
                np.minimum.reduceat(child_level, np.arange(0, len(child_level), 2))
            )

    def matching_statistics(
        self, patterns: RaggedArray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each pattern.

        A pattern only matches texts whose owner id is less than its entry in ``owner_limits``. Backward search runs on
        all patterns at once. Each tracks the suffix array interval of its current match, and either extends the match
        by one symbol or shortens it to the parent interval (Ohlebusch, Gog and Kügel, 2010).
        """
        statistics = np.zeros(len(patterns.values), np.int64)
        root_interval = np.array([[0], [len(self._shared) - 1]])
        active = np.flatnonzero(patterns.sizes)
        positions = patterns.bounds[active + 1] - 1
        lengths = np.zeros(len(active), np.int64)
        interval = np.tile(root_interval, len(active))
        while len(active):
            symbols = patterns.values[positions]
            extended = self._tree.n_smaller[symbols] + self._tree.rank(
                symbols, interval
            )
            found = self._has_owner_before(*extended, owner_limits[active])
            should_advance = found | (lengths == 0)

            lcp = self._shared[interval]
            boundary = np.where(lcp[0] >= lcp[1], *interval)
            lengths = np.where(found, lengths + 1, lcp.max(axis=0, initial=0))
            parent = np.where(
                lengths == 0,
                root_interval,
                [self._lower_before[boundary], self._lower_after[boundary]],
            )
            interval = np.where(found, extended, parent)
            statistics[positions] = lengths

            positions = positions - should_advance
            remaining = np.flatnonzero(positions >= patterns.bounds[active])
            active = active[remaining]
            positions = positions[remaining]
            lengths = lengths[remaining]
            interval = interval.take(remaining, axis=1)
        return statistics

    def _has_owner_before(
        self, low: np.ndarray, high: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Check whether each suffix array interval has an owner id below its limit, using a min segment tree."""
        found = np.zeros(len(low), bool)
        pending = np.flatnonzero(low < high)
        low, high = low[pending], high[pending]
        for min_owners in self._least_owners:
            hit = (
                np.minimum(min_owners[low], min_owners[high - 1])
                < owner_limits[pending]
            )
            found[pending[hit]] = True
            low, high = (low + 1) >> 1, high >> 1
            remaining = np.flatnonzero(~hit & (low < high))
            pending = pending[remaining]
            low = low[remaining]
            high = high[remaining]
            if not len(pending):
                break
        return found


def _build_suffix_and_lcp_arrays(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the longest common prefix (LCP) array, the latter with -1 sentinels at both ends.

    Each 0 terminates a text and is treated as a unique symbol, so matches never cross text boundaries.
    """
    is_end = sequence == 0
    ranks = [
        np.where(is_end, np.cumsum(is_end), sequence + np.sum(is_end)).astype(np.int32)
        - 1
    ]
    while ranks[-1].max() < len(sequence) - 1:
        rank_pairs = ranks[-1].astype(np.int64) * len(sequence) + np.roll(
            ranks[-1], -(2 ** (len(ranks) - 1))
        )
        ranks.append(np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32))
    suffix_array = np.empty(len(sequence), np.int64)
    suffix_array[ranks.pop()] = np.arange(len(sequence))
    lcp = np.zeros(len(sequence) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        ) * 2**level
    return suffix_array, np.concatenate([[-1], lcp, [-1]]).astype(np.int32)


def _find_nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """For each positive value, return the index of the nearest smaller value in the direction of ``step``."""
    nearest = np.arange(len(values), dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    nearest[pending] += step
    pending = pending[values[pending] > 0]
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest

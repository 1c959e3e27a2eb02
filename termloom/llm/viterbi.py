"""Batched subword segmentation using a vectorized Viterbi search in NumPy."""

from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np

from termloom.llm.arrays import RaggedArray, run_bounds
from termloom.llm.hashing import mix64

UNKNOWN = -1

_SUFFIX_ONLY = -2
_CELLS_PER_BATCH = 1 << 18
_ENDS_PER_BATCH = 1 << 15
_LONG_WORD_LENGTH = 64
_CACHE_BITS = 20
_CODE_POINT_BITS = 21


class _SortedLookup:
    """A lookup table backed by binary search. For duplicate keys, the first value is kept."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        keys, first_indices = np.unique(keys, return_index=True)
        self._keys = np.append(keys, np.array([np.iinfo(keys.dtype).max], keys.dtype))
        self._values = np.append(
            values[first_indices], np.array([default], values.dtype)
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


class _MergeRule:
    """Checks whether two pieces can be adjacent in the output of byte-pair encoding (BPE).

    BPE merges the adjacent pair whose merged piece scores highest, taking the leftmost on ties. A segmentation is the
    BPE output if and only if every adjacent pair, encoded in isolation, yields the same two pieces. This holds unless a
    merge across their boundary precedes the next merge within either piece. ``whole`` flags the pieces that encode to
    themselves.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        piece_to_score = dict(zip(pieces, scores))
        shape = len(pieces), max(map(len, pieces))
        self._left_edge = np.zeros(shape, np.int32)
        self._right_edge = np.zeros(shape, np.int32)
        self._next_merge = np.full(shape, -np.inf, np.float32)
        self.whole = np.zeros(len(pieces), bool)
        pair_scores = {}
        for piece_id, piece in enumerate(pieces):
            parts = list(piece)
            for step in range(len(piece)):
                self._left_edge[piece_id, step], self._right_edge[piece_id, step] = (
                    piece_to_id[parts[0]],
                    piece_to_id[parts[-1]],
                )
                merge_scores = [
                    piece_to_score.get(a + b, -np.inf) for a, b in pairwise(parts)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._next_merge[piece_id, step], pos = best_score, merge_scores.index(
                    best_score
                )
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self.whole[piece_id] = len(parts) == 1
            for split in range(1, len(piece)):
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    pair_scores[
                        piece_to_id[piece[:split]] * len(pieces)
                        + piece_to_id[piece[split:]]
                    ] = scores[piece_id]
        self._joins = _SortedLookup(
            np.array(list(pair_scores), np.int64),
            np.array(list(pair_scores.values()), np.float32),
            -np.inf,
        )
        self._memo = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair can be adjacent. Recent results are cached, packed as ``2 * pair_id + result``."""
        if self._memo is None:
            self._memo = np.full(2**_CACHE_BITS, -2)
        pair_ids = self._pair_numbers(left, right)
        slots = (mix64(pair_ids) >> (64 - _CACHE_BITS)).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_ids)):
            entries[misses] = self._memo[slots[misses]] = 2 * pair_ids[
                misses
            ] + self._stay_apart(left[misses], right[misses])
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._next_merge.shape[1]
        right = right * self._next_merge.shape[1]
        while len(pending):
            left_score = self._next_merge.take(left)
            right_score = self._next_merge.take(right)
            boundary_score = self._joins[
                self._pair_numbers(
                    self._right_edge.take(left), self._left_edge.take(right)
                )
            ]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_allowed[pending[is_merged]] = False
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_allowed

    def _pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.whole) + right


class Segmenter:
    """Segments words into ``pieces``. Every character that occurs in a piece must also be a piece itself.

    With ``merges=False`` the scores are log probabilities, and the segmentation with the highest sum is chosen. With
    ``merges=True`` they are BPE merge priorities: transitions that BPE would never produce are excluded, which leaves
    the BPE segmentation as the only path with a finite score.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], merges: bool):
        self._rule = _MergeRule(pieces, scores) if merges else None
        self._scores = (
            np.where(self._rule.whole, 0.0, -np.inf)
            if merges
            else np.array(scores, float)
        )
        code_points = to_code_points(pieces)

        # Index every suffix of every piece, so that a backward scan can stop at the first suffix with no match.
        rows = np.arange(len(pieces))
        hashes = np.zeros(len(pieces), np.uint64)
        keys = []
        piece_ids = []
        for size in range(1, code_points.sizes.max() + 1):
            hashes = mix64(
                hashes + code_points.values[code_points.bounds[rows + 1] - size]
            )
            is_complete = code_points.sizes[rows] == size
            keys.append(hashes)
            piece_ids.append(np.where(is_complete, rows, _SUFFIX_ONLY))
            rows = rows[~is_complete]
            hashes = hashes[~is_complete]
        pieces_first = np.argsort(-np.concatenate(piece_ids))
        self._pieces = _SortedLookup(
            np.concatenate(keys)[pieces_first],
            np.concatenate(piece_ids)[pieces_first],
            UNKNOWN,
        )
        bigrams = np.delete(
            _bigram_keys(code_points.values), code_points.bounds[1:-1] - 1
        )
        self._may_touch = _SortedLookup(bigrams, np.ones(len(bigrams), bool), False)

    def cut(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset (in code points) and ID of each piece. Out-of-vocabulary characters get ``UNKNOWN``."""
        # First split the words at every character bigram that occurs in no piece.
        boundaries = np.ones(len(words.values) + 1, bool)
        boundaries[1:-1] = ~self._may_touch[_bigram_keys(words.values)]
        boundaries[words.bounds] = True
        boundaries = np.flatnonzero(boundaries)
        order = np.argsort(np.diff(boundaries), kind="stable")
        starts = boundaries[order]
        sizes = np.diff(boundaries)[order]

        is_start = np.zeros(len(words.values), bool)
        piece_ids = np.zeros(len(words.values), np.int64)
        for first, last in pairwise(run_bounds(sizes)):
            size = sizes[first]
            search, batch_size = (
                (self._search_alone, 1)
                if size > _LONG_WORD_LENGTH
                else (self._search, _CELLS_PER_BATCH // size)
            )
            for batch in np.split(
                starts[first:last], range(batch_size, last - first, batch_size)
            ):
                pieces, backpointers = search(
                    words.values[batch + np.arange(size)[:, None]]
                )
                rows = np.arange(len(batch))
                ends = np.full(len(batch), size)
                while len(rows):
                    prev_ends = backpointers[ends, rows]
                    (
                        is_start[batch[rows] + prev_ends],
                        piece_ids[batch[rows] + prev_ends],
                    ) = (True, pieces[ends, rows])
                    rows = rows[prev_ends > 0]
                    ends = prev_ends[prev_ends > 0]
        return np.flatnonzero(is_start), piece_ids[is_start]

    def _search(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi on equal-length words, one per column. Return each prefix's best last piece and its start."""
        size, n_words = code_points.shape
        best_scores = np.full((size + 1, n_words), -np.inf)
        best_scores[0] = 0
        pieces = np.full(best_scores.shape, UNKNOWN)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for end in range(1, size + 1):
            active = np.arange(n_words)
            hashes = np.zeros(n_words, np.uint64)
            for start in reversed(range(end)):
                hashes = mix64(hashes + code_points[start][active])
                matches = self._pieces[hashes]
                rows = active[matches >= 0]
                piece_ids = matches[matches >= 0]
                if len(rows):
                    scores = best_scores[start][rows] + self._scores[piece_ids]
                    is_better = scores >= best_scores[end][rows]
                    if self._rule and start:
                        is_better &= self._rule.allows(pieces[start][rows], piece_ids)
                    rows = rows[is_better]
                    (
                        best_scores[end][rows],
                        pieces[end][rows],
                        backpointers[end][rows],
                    ) = (scores[is_better], piece_ids[is_better], start)
                active = active[matches != UNKNOWN]
                hashes = hashes[matches != UNKNOWN]
                if not len(active):
                    break
        return pieces, backpointers

    def _search_alone(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi on a single long word. With no other words to vectorize over, only the lookups are batched."""
        size = len(code_points)
        best_scores = [0.0] + [-np.inf] * size
        pieces = [UNKNOWN] * (size + 1)
        backpointers = [0] * (size + 1)
        is_allowed = cache(
            lambda left, right: self._rule.allows(np.array([left]), np.array([right]))[
                0
            ]
        )
        for first in range(1, size + 1, _ENDS_PER_BATCH):
            edges = self._pieces_ending_at(
                code_points[:, 0],
                np.arange(first, min(first + _ENDS_PER_BATCH, size + 1)),
            )
            for end, start, piece_id, score in zip(
                *edges.tolist(), self._scores[edges[2]].tolist()
            ):
                if best_scores[start] + score >= best_scores[end] and (
                    not self._rule or not start or is_allowed(pieces[start], piece_id)
                ):
                    best_scores[end], pieces[end], backpointers[end] = (
                        best_scores[start] + score,
                        piece_id,
                        start,
                    )
        return np.array(pieces)[:, None], np.array(backpointers)[:, None]

    def _pieces_ending_at(
        self, code_points: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the lattice edges ending at ``ends`` as three rows (end, start, piece ID), sorted by end and length."""
        starts = ends - 1
        hashes = np.zeros(len(ends), np.uint64)
        edges = []
        while len(ends):
            hashes = mix64(hashes + code_points[starts])
            matches = self._pieces[hashes]
            edges.append(np.array([ends, starts, matches])[:, matches >= 0])
            is_active = (matches != UNKNOWN) & (starts > 0)
            ends = ends[is_active]
            starts = starts[is_active] - 1
            hashes = hashes[is_active]
        edges = np.hstack(edges)
        return edges[:, np.argsort(edges[0], kind="stable")]


def to_code_points(words: Sequence[str]) -> RaggedArray:
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    return RaggedArray.of_sizes(code_points, np.fromiter(map(len, words), np.int64))


def _bigram_keys(code_points: np.ndarray) -> np.ndarray:
    return code_points[:-1].astype(np.int64) << _CODE_POINT_BITS | code_points[1:]

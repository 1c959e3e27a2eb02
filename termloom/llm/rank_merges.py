"""Rank-based byte-pair encoding (BPE), vectorized over batches of text pieces."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.arrays import RaggedArray, batch_by_sizes, concat_ranges, run_bounds

# Pieces up to this size use the vectorized path, one merge per step. It is quadratic, so longer pieces use a heap.
_SHORT_PIECE_BYTES = 128
_NO_MERGE = 2**31 - 1
_INSIDE_TOKEN = -1
_SLOT_BITS = 20
# Small enough for each step's arrays to fit in the CPU cache.
_PIECES_PER_BATCH = 8192
# Decoding uses about 30 bytes per id, so a full batch of long texts would need hundreds of megabytes.
_IDS_PER_BATCH = 256 * 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class RankedVocabulary:
    """Byte-level BPE vocabulary in which a token's rank is its id. It must contain a token for every byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (2**63 - 1, _NO_MERGE)], np.int64
        ).T.copy()

    def encode(self, column: pa.Array) -> RaggedArray:
        """Encode each piece as ids. Unless it is already a token, merge its pairs by lowest rank, leftmost on ties."""
        pieces = RaggedArray.of_text(column)
        # Each token's id is stored at the position of its first byte.
        ids = self._byte_ids[pieces.values]
        starts, sizes = pieces.bounds[:-1], pieces.sizes
        vocab_ids = (
            pc.index_in(column.cast(pa.large_binary()), self._tokens)
            .fill_null(_INSIDE_TOKEN)
            .to_numpy()
        )
        is_token = (vocab_ids != _INSIDE_TOKEN) & (sizes > 0)
        ids[concat_ranges(starts[is_token], sizes[is_token])] = _INSIDE_TOKEN
        ids[starts[is_token]] = vocab_ids[is_token]

        is_short = sizes <= _SHORT_PIECE_BYTES
        for batch in np.array_split(
            np.flatnonzero(~is_token & is_short), len(sizes) // _PIECES_PER_BATCH + 1
        ):
            self._merge_together(ids, starts[batch], sizes[batch])
        for start, size in zip(
            starts[~is_token & ~is_short], sizes[~is_token & ~is_short]
        ):
            ids[start : start + size] = self._merge_by_heap(ids[start : start + size])
        return RaggedArray(ids, pieces.bounds).keep(ids != _INSIDE_TOKEN)

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Return null if the list is null or contains a null or unknown id."""
        batches = batch_by_sizes(
            pc.list_value_length(column).fill_null(0).to_numpy(), _IDS_PER_BATCH
        )
        return pa.chunked_array(
            [self._decode_part(column[batch]) for batch in batches], pa.binary()
        ).combine_chunks()

    def _decode_part(self, column: pa.Array) -> pa.Array:
        ids = RaggedArray.of_sizes(
            pc.list_flatten(column).fill_null(-1).to_numpy(),
            pc.list_value_length(column).fill_null(0).to_numpy(),
        )
        tokens = self._tokens.take(
            pa.array(
                ids.values, mask=(ids.values < 0) | (ids.values >= len(self._tokens))
            )
        )
        token_lists = pa.LargeListArray.from_arrays(
            ids.bounds, tokens, mask=column.is_null()
        )
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._slots[_hash_slot(pairs)]
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = np.searchsorted(self._pairs, pairs[collisions])
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)

    @cached_property
    def _slots(self) -> np.ndarray:
        """Hash table mapping each slot to the index of its only candidate pair, or -1 on a collision."""
        slots = np.zeros(2**_SLOT_BITS, np.int32)
        hashes = _hash_slot(self._pairs)
        slots[hashes] = np.arange(len(hashes))
        slots[np.bincount(hashes, minlength=len(slots)) > 1] = -1
        return slots

    def _merge_together(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge a batch of pieces in place. Each step merges every piece's best pair and drops finished pieces."""
        pos = concat_ranges(starts, sizes)
        piece_idx = np.repeat(np.arange(len(sizes)), sizes)
        ranks = np.full(len(pos), _NO_MERGE)
        changed = np.ones(len(pos), bool)
        while len(pos):
            stale_pairs = np.flatnonzero(
                (changed[:-1] | changed[1:]) & (piece_idx[:-1] == piece_idx[1:])
            )
            ranks[stale_pairs] = self._rank(
                ids[pos[stale_pairs]], ids[pos[stale_pairs + 1]]
            )
            bounds = run_bounds(piece_idx)
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(pos)), bounds[:-1])
            has_merge = best >> 32 != _NO_MERGE
            left = best[has_merge] & 0xFFFFFFFF
            ids[pos[left]], ids[pos[left + 1]] = ranks[left], _INSIDE_TOKEN
            changed = np.zeros(len(pos), bool)
            is_active = np.repeat(has_merge, np.diff(bounds))
            ranks[left], changed[left], is_active[left + 1] = _NO_MERGE, True, False
            active = np.flatnonzero(is_active)
            pos = pos[active]
            piece_idx = piece_idx[active]
            ranks = ranks[active]
            changed = changed[active]

    def _merge_by_heap(self, byte_ids: np.ndarray) -> list[int]:
        """Merge one long piece using a linked list of tokens and a min-heap of candidate pairs."""
        ids, size = byte_ids.tolist(), len(byte_ids)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self._rank(byte_ids[:-1], byte_ids[1:]).tolist(), _NO_MERGE]
        heap = sorted(
            rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )

        def push_candidate(pos: int) -> None:
            ranks[pos] = _NO_MERGE
            if next_pos[pos] < size:
                pair = ids[pos] << 32 | ids[next_pos[pos]]
                index = self._pairs.searchsorted(pair)
                if self._pairs.item(index) == pair:
                    ranks[pos] = self._merged.item(index)
                    heapq.heappush(heap, ranks[pos] << 32 | pos)

        while heap:
            rank, left = divmod(heapq.heappop(heap), 2**32)
            if ranks[left] == rank:
                right = next_pos[left]
                ids[left], ids[right], ranks[right] = rank, _INSIDE_TOKEN, _NO_MERGE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(left)
                if left:
                    push_candidate(prev_pos[left])
        return ids


def _hash_slot(pairs: np.ndarray) -> np.ndarray:
    return (
        pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - _SLOT_BITS
    ).view(np.int64)

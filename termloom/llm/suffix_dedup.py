"""Exact substring deduplication by distributed prefix doubling (Manber and Myers, 1993).

One row per byte would shuffle hundreds of times the corpus size, so Spark only sorts suffixes that start at
*anchors*: minimizers, about six per ``length`` bytes. Anchors are content-defined, so equal strings have them at the
same offsets. The text between two consecutive anchors is a *phrase*.

1. Each window (a substring of the given length) has a *core* of whole phrases and a short *flank* on each side.
   Core hashes are counted, and phrases that belong to no duplicate core are filtered out.
2. Spark sorts and ranks the phrases by their bytes. It then sorts and reranks pairs of ranks at offsets of 1, 2, 4, ...
   phrases. A suffix is dropped from later rounds once its rank is unique or its prefix reaches the length. In the
   latter case the prefix is a duplicate.
3. The boundaries of each duplicate are then refined to the exact byte. Two overlapping ranks identify any core, so
   windows that are not yet covered only need to compare their flanks with those of windows sharing the same core.

In periodic text nearly every byte is an anchor, so long periodic regions are first collapsed by whole periods.
Hashes only select candidates for comparison; equality is determined by ranks and bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from termloom.llm.arrays import (
    RaggedArray,
    span_mask,
    extract_byte_ranges,
    factorize_rows,
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
)
from termloom.llm.blocks import CROWDED_KEY, Block, PartitionedCorpus
from termloom.llm.hashing import (
    hash_ranges,
    find_minimizers,
    mix64,
    sliding_uint64,
    split_window_runs,
)
from termloom.llm.storage import save, save_with_metric

_MIN_LENGTH = 24
_WINDOWS_PER_BATCH = 1 << 16
_CORE_COLUMNS = ["n_phrases", "head", "tail"]
_CONTENT_COLUMNS = [*_CORE_COLUMNS, "n_left", "flanks"]
# A region is collapsed if its period divides one of these. The first collapses the most common periods more tightly.
_PERIODS = (12, 5040)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove duplicate substrings from the UTF-8 text of each document.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte is removed if it lies in a substring of ``length`` bytes (at least 24) that also occurs at another position,
    in the same document or a different one. All occurrences are removed, including overlapping ones. Spans are maximal,
    half-open and zero-based; they may split a multi-byte character.

    Null text is treated as empty. IDs are only labels and may be null; a duplicate row counts as another occurrence of
    its text. Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    if length < _MIN_LENGTH:
        raise ValueError(f"length must be at least {_MIN_LENGTH}")
    hot_key_threshold = CROWDED_KEY.get(docs.sparkSession)
    corpus = PartitionedCorpus(docs)

    core_counts = corpus.count(
        lambda block: (_PhraseParse.of(block, length).core_hashes(), None)
    )
    schema = "position int, phrase binary, block int"
    phrases = save(
        corpus.map(
            lambda block: _emit_shared_phrases(block, length), schema, core_counts
        )
    )
    ranks = save(_run_prefix_doubling(phrases, length))

    uncovered_counts = corpus.count(
        lambda block: _RankedCores.of(block, length).to_count(), ranks
    )
    shard_fn = partial(_shard_flanks, length=length, crowded=hot_key_threshold)
    boundary_spans = corpus.compare(
        shard_fn, partial(_compare_flanks, length=length), ranks, uncovered_counts
    )
    return corpus.map(
        lambda block: _remove_bytes(block, length),
        _RESULT_SCHEMA,
        ranks.filter("is_long"),
        boundary_spans,
    )


def _run_prefix_doubling(phrases: DataFrame, length: int) -> DataFrame:
    """Return the duplicate runs of ``2 ** level`` phrases, grouped by block, level and whether they reach ``length``.

    A run's position is encoded as the number of positions ``skipped`` before it, which rarely changes and therefore
    compresses well. Only runs shorter than ``length``, which can be part of a core, include their ``ranks``.
    """
    prefixes = phrases.select(
        "block", "position", octet_length("phrase").alias("n_bytes"), "phrase"
    )
    keys, level_dfs, n_extendable = ["phrase"], [], 1
    while n_extendable:
        offset = 2 ** len(level_dfs)
        lookahead = (
            Window.partitionBy("block").orderBy("position").rangeBetween(offset, offset)
        )
        paired = _rerank(prefixes, keys).withColumns(
            {
                "next_rank": F.max("rank").over(lookahead),
                "next_bytes": F.max("n_bytes").over(lookahead),
            }
        )
        is_extendable = (col("n_bytes") < length) & col("next_rank").isNotNull()
        paired, n_extendable = save_with_metric(paired, count_if(is_extendable))
        level_dfs.append(
            paired.select(
                "block",
                lit(len(level_dfs)).alias("level"),
                "position",
                "rank",
                "n_bytes",
            )
        )
        prefixes = paired.filter(is_extendable).selectExpr(
            "block",
            "position",
            "n_bytes + next_bytes AS n_bytes",
            "rank AS first_half",
            "next_rank AS second_half",
        )
        keys = ["first_half", "second_half"]
    grouped = reduce(DataFrame.union, level_dfs).groupBy(
        "block", "level", (col("n_bytes") >= length).alias("is_long")
    )
    runs = grouped.agg(
        sort_array(collect_list(struct("position", "rank"))).alias("runs")
    )
    skipped_expr = "transform(runs, (run, i) -> run.position - i) AS skipped"
    return runs.selectExpr(
        "block",
        "level",
        "is_long",
        skipped_expr,
        "IF(is_long, NULL, runs.rank) AS ranks",
    )


def _rerank(prefixes: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each prefix a ``rank`` in key order, and drop prefixes whose key is unique.

    Keys are deduplicated before the sort, and Spark's skew join handling splits the join on hot keys.
    """
    duplicate_keys = prefixes.groupBy(*keys).count().filter("count > 1")
    ranks = duplicate_keys.orderBy(*keys).select(
        *keys, monotonically_increasing_id().alias("rank")
    )
    return prefixes.join(ranks, keys).drop(*keys)


@dataclass(frozen=True)
class _CollapsedTexts:
    """A block's texts with long periodic regions collapsed, plus the cut positions and cumulative sizes per period.

    A collapsed region still contains each of its windows twice, so it is removed in full and the result is unchanged.
    """

    texts: RaggedArray
    cuts: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, block: Block, length: int) -> _CollapsedTexts:
        texts = RaggedArray.of_text(block.docs["text"])
        cuts = []
        for period in _PERIODS:
            starts, sizes = [], []
            for row in _find_periodic_candidates(texts, period, length + 2 * period):
                text = texts.values[texts.bounds[row] : texts.bounds[row + 1]]
                for start, end in _iter_long_runs(
                    text[period:] == text[:-period], length + 2 * period
                ):
                    starts.append(texts.bounds[row] + start + 1)
                    sizes.append((end - start - length - period) // period * period)
            if starts:
                starts = np.array(starts)
                n_removed = sizes_to_offsets(np.array(sizes))
                cuts.append((starts - n_removed[:-1], n_removed))
                segments = np.split(
                    texts.values, np.column_stack([starts, starts + sizes]).ravel()
                )[::2]
                texts = RaggedArray(
                    np.concatenate(segments),
                    texts.bounds - n_removed[np.searchsorted(starts, texts.bounds)],
                )
        return cls(texts, cuts)

    def restored(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in the collapsed texts back to positions in the original texts."""
        for cut_positions, n_removed in reversed(self.cuts):
            positions = positions + n_removed[np.searchsorted(cut_positions, positions)]
        return positions


def _find_periodic_candidates(
    texts: RaggedArray, period: int, min_length: int
) -> np.ndarray:
    """Return a superset of the rows in which ``min_length`` consecutive bytes recur one period later.

    Any such run fully covers an aligned tile of half that length, so only tiles are checked.
    """
    matches = texts.values[period:] == texts.values[:-period]
    tile_size = min_length // 2
    is_full_tile = (
        matches[: len(matches) // tile_size * tile_size]
        .reshape(-1, tile_size)
        .all(axis=1)
    )
    return np.unique(texts.row_at(np.flatnonzero(is_full_tile) * tile_size))


def _iter_long_runs(mask: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    mask_bytes, end = mask.tobytes() + b"\0", 0
    while (start := mask_bytes.find(b"\1" * min_length, end)) >= 0:
        yield start, (end := mask_bytes.index(0, start))


@dataclass(frozen=True)
class _PhraseParse:
    """A block's anchors, and its windows grouped into runs that share a core: the phrases in ``[first, last)``."""

    shortened: _CollapsedTexts
    anchors: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, block: Block, length: int) -> _PhraseParse:
        """Parse a block. A core spans from the minimizer of the window's first third to that of its last third."""
        collapsed = _CollapsedTexts.of(block, length)
        texts, third = collapsed.texts, length // 3
        change_points, anchors = find_minimizers(
            sliding_uint64(texts.values), third - 7
        )
        starts, n_windows = split_window_runs(
            texts.bounds,
            length,
            np.concatenate([change_points, change_points - (length - third)]),
        )
        first, last = (
            np.searchsorted(change_points, pos, side="right") - 1
            for pos in (starts, starts + length - third)
        )
        return cls(collapsed, anchors, starts, n_windows, first, last)

    @property
    def texts(self) -> RaggedArray:
        return self.shortened.texts

    def core_hashes(self) -> np.ndarray:
        phrase_hashes = hash_ranges(
            self.texts.values, self.anchors[:-1], self.anchors[1:]
        )
        prefix_sums = sizes_to_offsets(mix64(phrase_hashes).view(np.int64))
        return mix64(prefix_sums[self.last] - prefix_sums[self.first])


@dataclass(frozen=True)
class _RankedCores:
    """Window runs whose core may be a duplicate. ``is_open`` flags those not covered by a long repeat.

    A core is identified by its phrase count and the ranks of its longest power-of-two prefix (head) and suffix (tail).
    """

    parse: _PhraseParse
    runs: np.ndarray
    cores: np.ndarray
    is_open: np.ndarray

    @classmethod
    def of(cls, block: Block, length: int) -> _RankedCores:
        parse = _PhraseParse.of(block, length)
        starts, ends = _find_long_repeats(block, parse)
        levels, positions = _read_repeated_runs(block, is_long=False)
        n_phrases = parse.last - parse.first
        core_levels = np.frexp(n_phrases)[1] - 1
        ranks = np.full(
            (
                max(core_levels.max(initial=0), levels.max(initial=0)) + 1,
                len(parse.anchors),
            ),
            -1,
        )
        ranks[levels, positions] = block.received("ranks")
        cores = np.array(
            [
                n_phrases,
                ranks[core_levels, parse.first],
                ranks[core_levels, parse.last - 2**core_levels],
            ]
        )
        runs = np.flatnonzero(cores.min(axis=0) >= 0)

        covered_ends = np.append(0, ends)[
            np.searchsorted(starts, parse.starts[runs], side="right")
        ]
        is_open = covered_ends < (parse.starts + parse.n_windows)[runs] - 1 + length
        return cls(parse, runs, cores[:, runs], is_open)

    def hashes(self) -> np.ndarray:
        return reduce(
            lambda acc, x: mix64(acc + x), self.cores.astype(np.uint64), np.uint64(0)
        )

    def to_count(self) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and weights for two counts per core: all its runs, and those not covered by a long repeat."""
        hashes = self.hashes()
        return np.concatenate([hashes, mix64(hashes)]), np.concatenate(
            [np.ones(len(hashes)), self.is_open]
        )

    def items(
        self,
        indices: np.ndarray,
        starts: np.ndarray,
        n_windows: np.ndarray,
        length: int,
    ) -> pa.Table:
        """Return the core identifier and flank bytes for the given window range of each selected run."""
        parse, runs = self.parse, self.runs[indices]
        core_starts = parse.anchors[parse.first[runs]]
        core_ends = parse.anchors[parse.last[runs]]
        left = extract_byte_ranges(parse.texts.values, starts, core_starts)
        right = extract_byte_ranges(
            parse.texts.values, core_ends, starts + n_windows - 1 + length
        )
        flank_cols = {
            "n_left": core_starts - starts,
            "flanks": pc.binary_join_element_wise(left, right, b""),
        }
        return pa.table(
            {
                **dict(zip(_CORE_COLUMNS, self.cores[:, indices])),
                **flank_cols,
                "start": starts,
                "n_windows": n_windows,
            }
        )


def _read_repeated_runs(block: Block, is_long: bool) -> tuple[np.ndarray, np.ndarray]:
    """Decode the levels and positions from this block's ``_run_prefix_doubling`` output."""
    rows = block.mail.filter(pc.equal(block.mail["is_long"], is_long))
    skipped = RaggedArray.of_lists(rows["skipped"])
    return np.repeat(
        rows["level"].to_numpy(), skipped.sizes
    ), skipped.values + concat_ranges(0, skipped.sizes)


def _find_long_repeats(
    block: Block, parse: _PhraseParse
) -> tuple[np.ndarray, np.ndarray]:
    levels, positions = _read_repeated_runs(block, is_long=True)
    return merge_spans(parse.anchors[positions], parse.anchors[positions + 2**levels])


def _emit_shared_phrases(block: Block, length: int) -> pa.Table:
    parse = _PhraseParse.of(block, length)
    is_shared = block.totals(parse.core_hashes()) > 1
    positions = np.flatnonzero(
        span_mask(len(parse.anchors), parse.first[is_shared], parse.last[is_shared])
    )
    phrases = extract_byte_ranges(
        parse.texts.values, parse.anchors[positions], parse.anchors[positions + 1]
    )
    return block.sign(
        pa.table({"position": positions.astype(np.int32), "phrase": phrases})
    )


def _shard_flanks(block: Block, length: int, crowded: int) -> pa.Table:
    ranked = _RankedCores.of(block, length)
    starts = ranked.parse.starts[ranked.runs]
    n_windows = ranked.parse.n_windows[ranked.runs]
    n_runs, n_uncovered = np.split(block.totals(ranked.to_count()[0]), 2)
    is_candidate = (n_runs > 1) & (n_uncovered > 0)
    is_hot_key = n_runs > crowded

    # Covered runs only serve as matches for uncovered ones. Deduplicate them, as periodic text yields many copies.
    should_emit = is_candidate & ranked.is_open
    covered_runs = np.flatnonzero(is_candidate & ~ranked.is_open)
    for batch in np.split(
        covered_runs, range(_WINDOWS_PER_BATCH, len(covered_runs), _WINDOWS_PER_BATCH)
    ):
        items = ranked.items(batch, starts[batch], n_windows[batch], length)
        should_emit[
            batch[factorize_rows(*items.select(_CONTENT_COLUMNS).columns)[1]]
        ] = True

    n_items = np.where(is_hot_key, n_windows, 1) * should_emit
    run_idx = np.repeat(np.arange(len(n_items)), n_items)
    items = ranked.items(
        run_idx,
        starts[run_idx] + concat_ranges(0, n_items),
        np.where(is_hot_key, 1, n_windows)[run_idx],
        length,
    )
    keys = ranked.hashes()[run_idx]
    hot_flanks = RaggedArray.of_text(items["flanks"].filter(is_hot_key[run_idx]))
    keys[is_hot_key[run_idx]] += hash_ranges(
        hot_flanks.values, hot_flanks.bounds[:-1], hot_flanks.bounds[1:]
    )
    return block.to_shards(keys, items, _CONTENT_COLUMNS, holder="start")


def _compare_flanks(items: pa.Table, length: int) -> tuple[pa.Table, pa.Table]:
    """Find the first and last duplicate window in each run. Together they cover every window in between."""
    content_ids, first_indices = factorize_rows(*items.select(_CONTENT_COLUMNS).columns)
    distinct = items.take(first_indices)
    core_ids = factorize_rows(*distinct.select(_CORE_COLUMNS).columns)[0]
    flanks = RaggedArray.of_text(distinct["flanks"])
    n_left = distinct["n_left"].to_numpy()
    n_windows = distinct["n_windows"].to_numpy()
    has_duplicate = np.bincount(content_ids) > 1
    first = np.where(has_duplicate, 0, length)
    last = np.where(has_duplicate, n_windows - 1, -1)

    is_unresolved = (np.bincount(core_ids) > 1) & (
        np.bincount(core_ids, ~has_duplicate) > 0
    )
    batch_ids = (
        sizes_to_offsets(
            np.bincount(core_ids, n_windows).astype(np.int64) * is_unresolved
        )[:-1]
        // _WINDOWS_PER_BATCH
    )
    for batch_id in np.unique(batch_ids[is_unresolved]):
        runs = np.flatnonzero((is_unresolved & (batch_ids == batch_id))[core_ids])
        runs, offsets = np.repeat(runs, n_windows[runs]), concat_ranges(
            0, n_windows[runs]
        )
        ends = flanks.bounds[runs + 1] - (n_windows[runs] - 1 - offsets)
        window_flanks = extract_byte_ranges(
            flanks.values, flanks.bounds[runs] + offsets, ends
        )
        window_ids, _ = factorize_rows(
            core_ids[runs] * length + n_left[runs] - offsets, window_flanks
        )
        is_duplicate = np.bincount(window_ids)[window_ids] > 1
        np.minimum.at(first, runs[is_duplicate], offsets[is_duplicate])
        np.maximum.at(last, runs[is_duplicate], offsets[is_duplicate])

    starts = items["start"].to_numpy()
    spans = {
        "block": items["block"],
        "start": starts + first[content_ids],
        "end": starts + last[content_ids] + length,
    }
    return pa.table(spans).filter(last[content_ids] >= 0), distinct


def _remove_bytes(block: Block, length: int) -> pa.Table:
    parse = _PhraseParse.of(block, length)
    texts, (starts, ends) = parse.texts, _find_long_repeats(block, parse)
    starts, ends = map(np.append, (starts, ends), block.repeats())
    is_removed = span_mask(len(texts.values), starts, ends)
    continues_span = np.append(is_removed, False) & np.append(False, is_removed)
    continues_span[texts.bounds] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    to_original = parse.shortened.restored
    text_starts = to_original(texts.bounds[texts.row_at(starts)])
    spans = pa.StructArray.from_arrays(
        [to_original(starts) - text_starts, to_original(ends) - text_starts],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": block.docs["doc_id"],
            "n_bytes": np.diff(to_original(texts.bounds)),
            "spans": to_list_array(np.searchsorted(starts, texts.bounds), spans),
            "kept": texts.keep(~is_removed).to_binary(),
        }
    )

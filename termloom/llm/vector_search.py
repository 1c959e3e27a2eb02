"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott, 1998).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each candidate is shuffled
once. The task for a shard builds its approximation file (VA-file), then streams every query block against it. A search
scans only the quantised cells, which give a lower and an upper bound for each score. Exact vectors are then read in
descending order of upper bound (equivalently, ascending minimum distance) until the top k can no longer change.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from termloom import settings
from termloom.llm.arrays import RaggedArray, run_bounds

_INT64_INFO = np.iinfo(np.int64)
_FLOAT_TOLERANCE = 1e-12
_SCAN_BATCH_SIZE = 64
_MIN_SHARD_ROWS = 512

# Sentinel block ID for candidate rows, so that they sort before all query blocks within a shard.
_CANDIDATE_BLOCK = -1


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component ``x`` to ``floor(scale * x)``, clamped to int64, or to null if ``x`` is not finite."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


class ApproximationFile:
    """A VA-file: integer vectors and the cell index of each component, using equal-frequency cells per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bits: int):
        self.ids, self.vectors = ids, vectors
        self.n_read = 0
        self._marks = np.sort(vectors, axis=0)[
            np.linspace(0, len(ids) - 1, 2**bits + 1).astype(int)
        ]
        self._cells = np.zeros(vectors.shape, np.uint8)
        for dimension, boundaries in enumerate(self._marks.T):
            self._cells[:, dimension] = np.searchsorted(
                boundaries[1:-1], vectors[:, dimension], side="right"
            )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return (query ID, vector ID, score) rows for the top ``k`` matches of each query, excluding its own ID."""
        n_dims = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], [(0, 0), (0, max(n_dims - queries.shape[1], 0))]
        )
        low = np.take_along_axis(self._marks[:-1].astype(float), self._cells, axis=0)
        high = np.take_along_axis(self._marks[1:].astype(float), self._cells, axis=0)
        centres = (low + high) / 2
        radii = (high - low) / 2 + _FLOAT_TOLERANCE * (np.abs(low) + np.abs(high))
        results = []
        for start in range(0, len(queries), _SCAN_BATCH_SIZE):
            batch = queries[start : start + _SCAN_BATCH_SIZE]
            estimates = batch @ centres.T
            margins = np.abs(batch.astype(float)) @ radii.T
            for query_id, query, estimate, margin in zip(
                query_ids[start:], batch, estimates, margins
            ):
                rows = np.flatnonzero(self.ids != query_id)
                bounds = (
                    bound[rows].clip(_INT64_INFO.min, _INT64_INFO.max)
                    for bound in (estimate - margin, estimate + margin)
                )
                rows, scores = self._refine(query, rows, *bounds, k)
                results.append(
                    np.column_stack(
                        [np.full(len(rows), query_id), self.ids[rows], scores]
                    )
                )
        return np.concatenate(results)

    def _refine(
        self, query, rows, lower_bounds, upper_bounds, k
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > k:
            is_candidate = upper_bounds >= np.partition(lower_bounds, -k)[-k]
            rows = rows[is_candidate]
            upper_bounds = upper_bounds[is_candidate]
        order = np.argsort(-upper_bounds)
        top_rows = rows[:0]
        scores = np.zeros(0, np.int64)
        n_read = 0
        while n_read < len(rows) and (
            len(top_rows) < k or upper_bounds[order[n_read]] >= scores[-1]
        ):
            batch = rows[order[n_read : n_read + max(k, n_read // 2)]]
            top_rows = np.append(top_rows, batch)
            scores = np.append(scores, _inner_products(self.vectors[batch], query))
            top_idx = np.lexsort((self.ids[top_rows], ~scores))[:k]
            top_rows = top_rows[top_idx]
            scores = scores[top_idx]
            n_read = n_read + len(batch)
        self.n_read += n_read
        return top_rows, scores


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    bits: int = 6,
    shard_rows: int = 16384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` by inner product.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored. A query never matches
    its own ID, ties are broken by the smaller ID, and all candidates are returned if there are fewer than ``k``. Rows
    with a null ID, vector or component are dropped. Short vectors are zero-padded, and scores are clamped to the int64
    range. Rows are deduplicated by ID, keeping the lexicographically smallest vector. If either input is empty, the
    result is empty.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be at least 1, and bits between 1 and 8")
    n_candidates = candidates.count()
    min_parallelism = min(
        2 * settings.cores(candidates.sparkSession), n_candidates // _MIN_SHARD_ROWS
    )
    n_shards = max(1, math.ceil(n_candidates / shard_rows), min_parallelism)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_tasks = min(n_shards, 4 * settings.parallelism(candidates.sparkSession))

    shards = _assign_partitions(candidates, "shard", n_shards).withColumn(
        "block", lit(_CANDIDATE_BLOCK)
    )
    blocks = _assign_partitions(queries, "block", n_blocks).withColumn(
        "shard", expr(f"explode(sequence(0, {n_shards - 1}))")
    )
    rows = (
        shards.unionByName(blocks)
        .repartitionById(n_tasks, "shard")
        .sortWithinPartitions("shard", "block")
    )
    matches = rows.mapInArrow(
        partial(_search_shards, k=k, bits=bits),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_partitions(
    vectors: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    """Drop rows with nulls and assign a partition by hashing ``vec_id``, so that rows sharing an ID are co-located."""
    return vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).select(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<bigint>").alias("vector"),
        pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int").alias(partition_col),
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], k: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Search rows sorted by shard and block, holding one VA-file and one query block in memory at a time."""
    runs = (
        run
        for batch in batches
        for shard in _split_by_column(batch, "shard")
        for run in _split_by_column(shard, "block")
    )
    for _, shard_runs in groupby(runs, lambda run: run["shard"][0].as_py()):
        va_file = None
        for block_id, block_runs in groupby(
            shard_runs, lambda run: run["block"][0].as_py()
        ):
            ids, vectors = _to_ids_and_matrix(pa.Table.from_batches(block_runs))
            if block_id == _CANDIDATE_BLOCK:
                va_file = ApproximationFile(ids, vectors, bits)
            elif va_file:
                yield pa.record_batch(
                    list(va_file.search(ids, vectors, k).T),
                    ["query_id", "vec_id", "score"],
                )


def _split_by_column(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for start, end in pairwise(run_bounds(batch[column].to_numpy()))
    )


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.max(np.abs(vectors.astype(float)) @ np.abs(query.astype(float)))
        < _INT64_INFO.max / 2
    ):
        return vectors @ query
    return (
        (vectors.astype(object) @ query.astype(object))
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64)
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    vectors = RaggedArray.of_lists(table["vector"])
    n_dims = vectors.sizes.max()
    matrix = np.zeros((len(ids), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.sizes[:, None]] = vectors.values
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort([*matrix.T[::-1], ids])
        ids, first_indices = np.unique(ids[order], return_index=True)
        matrix = matrix[order[first_indices]]
    return ids, matrix

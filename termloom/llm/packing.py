"""Pack documents into bounded-length sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Documents are split into chunks, and packs are planned on the histogram of chunk lengths, whose size depends only on the
sequence length. The plan gives the number of packs for each pattern of lengths. Each chunk is ranked among the chunks
of the same length, and that rank determines its slot in the plan.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from termloom.llm.arrays import RaggedArray, batch_by_bytes, concat_ranges
from termloom.llm.byte_pairs import TextEncoder
from termloom.llm.memory import with_memory_release
from termloom.llm.storage import save
from termloom.llm.word_cache import SLICE_BYTES
from termloom.sources.scratch import local_table, measure, repartition_small_input

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, task int, rank_in_task long"
_SLOT_SCHEMA = "length long, first_rank long, n_ranks long, per_pack long, first_sequence long, first_offset long"


def plan_packs(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return ``(length pattern, pack count)`` pairs that together hold ``histogram[length]`` chunks of each length.

    Lengths are assigned in descending order to the packs with the most free space. New packs are opened when a chunk
    does not fit. Each length adds at most two patterns, so there are at most ``2 * capacity`` in total.
    """
    packs_by_free_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(
        list
    )

    def add_packs(pattern: tuple[int, ...], n_packs: int) -> None:
        if pattern and n_packs:
            packs_by_free_space[capacity - sum(pattern)].append((pattern, n_packs))

    for length, n_chunks in sorted(histogram.items(), reverse=True):
        while (
            n_chunks and (free_space := max(packs_by_free_space, default=0)) >= length
        ):
            pattern, n_packs = packs_by_free_space[free_space].pop()
            if not packs_by_free_space[free_space]:
                del packs_by_free_space[free_space]
            n_assigned = min(n_packs, n_chunks)
            add_packs(pattern, n_packs - n_assigned)
            add_packs((*pattern, length), n_assigned)
            n_chunks -= n_assigned
        n_packs, n_remaining = divmod(n_chunks, capacity // length)
        add_packs((length,) * (capacity // length), n_packs)
        add_packs((length,) * n_remaining, 1)
    return [
        packs
        for free_space in sorted(packs_by_free_space)
        for packs in packs_by_free_space[free_space]
    ]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize documents, split them into chunks, and assign each chunk a position in a sequence.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset``.

    Each document is encoded as its token ids followed by ``end_id``. It is split only if it exceeds ``capacity``, into
    full chunks and a remainder. ``ids`` holds little-endian uint32 values. Sequences are numbered from 0 and filled
    contiguously from offset 0. The placement of equal-length chunks depends on how the input is partitioned.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and rows with a null
    id. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    texts_df = repartition_small_input(
        docs.select(col("doc_id").cast("long"), col("text").cast("string")), "doc_id"
    )
    tokenize = with_memory_release(
        lambda batches: _tokenize_and_split(
            batches, TextEncoder(tokenizer_json), capacity, end_id
        )
    )
    # Materialize to keep the ranks stable: a recomputed task might read its rows in a different order.
    chunks_df = save(texts_df.mapInArrow(tokenize, _PIECE_SCHEMA))

    preceding_tasks = (
        Window.partitionBy("length")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = chunks_df.groupBy("length", "task").count()
    counts = measure(
        counts.withColumn(
            "ranks_before", zeroifnull(F.sum("count").over(preceding_tasks))
        )
    )
    histogram = dict(counts.frame.groupBy("length").agg(F.sum("count")).collect())
    slots_df = local_table(
        docs.sparkSession, _slots(plan_packs(histogram, capacity)), _SLOT_SCHEMA
    )

    ranked_df = chunks_df.join(
        broadcast(counts.frame) if counts.fits_broadcast else counts.frame,
        ["length", "task"],
    )
    slot_index = expr("ranks_before + rank_in_task - first_rank")
    candidates_df = ranked_df.join(broadcast(slots_df), "length").withColumn(
        "place", slot_index
    )
    return candidates_df.filter("place >= 0 AND place < n_ranks").selectExpr(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "first_sequence + place div per_pack AS sequence_id",
        "first_offset + place % per_pack * length AS offset",
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``pack_documents`` output into rows of ``sequence_id``, ``n_tokens`` (before padding) and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences_df = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    n_padding = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), n_padding))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences_df.select(
        "sequence_id", "n_tokens", concat(ids, padding).alias("ids")
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition's documents, split them into chunks, and rank the chunks within each length."""
    running_counts = np.zeros(capacity + 1, np.int64)
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_by_bytes(batch["text"], SLICE_BYTES)
    ):
        tokens = encoder.encode(docs["text"])
        ids = np.insert(tokens.values.astype("<u4"), tokens.bounds[1:], end_id)
        doc_tokens = tokens.sizes + 1
        n_chunks = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(docs)), n_chunks)
        starts = capacity * concat_ranges(0, n_chunks)
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        counts = np.bincount(lengths, minlength=capacity + 1)
        ranks = np.empty(len(lengths), np.int64)
        ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
            running_counts, counts
        )
        running_counts += counts
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": RaggedArray.of_sizes(ids, lengths).to_binary(),
                "doc_tokens": doc_tokens[doc_indices],
                "task": np.full(
                    len(lengths), TaskContext.get().partitionId(), np.int32
                ),
                "rank_in_task": ranks,
            }
        )


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> Iterator[tuple[int, ...]]:
    """Assign rank ranges to the patterns, yielding a ``_SLOT_SCHEMA`` row for each distinct length in each pattern."""
    next_rank: dict[int, int] = defaultdict(int)
    first_sequence = 0
    for pattern, n_packs in plan:
        offset = 0
        for length, group in groupby(pattern):
            per_pack = len(list(group))
            yield length, next_rank[
                length
            ], per_pack * n_packs, per_pack, first_sequence, offset
            next_rank[length] += per_pack * n_packs
            offset += per_pack * length
        first_sequence += n_packs

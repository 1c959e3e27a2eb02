"""Partition documents into bounded-size blocks for operators that make several passes over the same text.

The text is shuffled once. Each pass is a grouped map over the blocks, and within one query Spark reuses that shuffle
for all passes. Only keys, excerpts and positions are exchanged between passes, batched into *messages* with one row per
sender and receiver. With many blocks, messages are routed through relay nodes (see ``termloom.llm.network``), so that
they stay well filled and their count grows linearly rather than quadratically with the number of blocks.

A block's content and order depend only on the input rows, so positions within it are stable across passes and task
retries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from termloom import settings
from termloom.llm.arrays import RaggedArray, factorize_rows, to_list_array, run_bounds
from termloom.llm.hashing import mix64
from termloom.llm.memory import release_freed_memory
from termloom.llm.network import MESSAGE_SCHEMA, RoutingNetwork, deserialize_messages

# Bytes of text per block. A task needs about 40 times as much memory; larger blocks mean fewer relays.
BLOCK_BYTES = settings.Setting("spark.termloom.blockBytes", 4 * 1024 * 1024)

# Hot key threshold: if a key has more owners than this, its windows are partitioned individually by their content.
CROWDED_KEY = settings.Setting("spark.termloom.crowdedKey", 4096)

_SMALLEST_BLOCK_BYTES = 512 * 1024
_ROW_BYTES = 32
_BLOCKS_PER_TASK = range(4, 257)
_TASKS_PER_CORE = 16
# Determines the fan-out: one receiver per this many bytes of block size.
_BYTES_PER_RECEIVER = 8192
_SMALLEST_FAN_OUT = 8
_SHARDS_PER_BLOCK = 2
_LARGEST_COUNT = 2**31 - 1
_TOTALS = "block int, counter int, totals array<int>"


@dataclass(frozen=True)
class Block:
    """The input to a pass: one of ``n_blocks`` blocks, with its documents sorted by id and its incoming messages."""

    number: int
    n_blocks: int
    docs: pa.Table
    mail: pa.Table | None

    def received(self, column: str) -> np.ndarray:
        """Flatten a list column across all incoming messages that have it."""
        return pc.list_flatten(self.mail[column]).to_numpy().astype(np.int64)

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the duplicates that ``PartitionedCorpus.compare`` found in this block."""
        messages = self.mail["repeats"].drop_null()
        if not len(messages):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        duplicates = deserialize_messages(messages)
        return duplicates["start"].to_numpy(), duplicates["end"].to_numpy()

    def totals(self, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each key that this block passed to ``PartitionedCorpus.count``."""
        return _totals_by_slot(self.mail)[self.slots(keys)[1]]

    def slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map keys to count slots (a counter id plus 32 bits). Returns the distinct slots and each key's slot index."""
        return np.unique(keys % np.uint64(self.n_blocks << 32), return_inverse=True)

    def to_shards(
        self, keys: np.ndarray, items: pa.Table, content: list[str], holder: str
    ) -> pa.Table:
        """Assign items to shards by key hash, for ``PartitionedCorpus.compare``.

        Among items with equal ``content``, only those of the first owner (the ``holder`` column) go to the key's shard.
        They are also compared with the other duplicates in a shard salted by block number, so even a hot key's shard
        receives only one owner per block.
        """
        codes, first_rows = factorize_rows(*items.select(content).columns)
        owners = items[holder].to_numpy()
        is_primary = owners == owners[first_rows][codes]
        primary_rows = np.flatnonzero(is_primary)
        duplicate_rows = np.flatnonzero(np.bincount(codes, ~is_primary)[codes])
        hashes = np.concatenate(
            [
                mix64(keys[primary_rows]),
                mix64(keys[duplicate_rows] + np.uint64(self.number + 1)),
            ]
        )
        shards = hashes % np.uint64(self.n_blocks * _SHARDS_PER_BLOCK)
        return self.sign(
            items.take(np.concatenate([primary_rows, duplicate_rows]))
        ).append_column("to", [shards.astype(np.int32)])

    def sign(self, table: pa.Table) -> pa.Table:
        return table.append_column(
            "block", pa.array(np.full(len(table), self.number, np.int32))
        )


class PartitionedCorpus:
    """The ``doc_id``, ``text`` and ``extra_cols`` columns of ``docs``, hash-partitioned evenly into blocks."""

    def __init__(self, docs: DataFrame, *extra_cols: str):
        spark = docs.sparkSession
        docs = docs.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id",
            "CAST(text AS STRING) AS text",
            *extra_cols,
        )
        n_bytes = (
            docs.agg(
                F.sum(zeroifnull(octet_length("text")).cast("long") + _ROW_BYTES)
            ).first()[0]
            or 1
        )
        min_partitions = min(
            2 * settings.parallelism(spark), math.ceil(n_bytes / _SMALLEST_BLOCK_BYTES)
        )
        self.schema = docs.schema.toNullable().toDDL()
        self._block_bytes = BLOCK_BYTES.get(spark)
        self._n_blocks = max(math.ceil(n_bytes / self._block_bytes), min_partitions)
        self._fan_out = max(self._block_bytes // _BYTES_PER_RECEIVER, _SMALLEST_FAN_OUT)
        blocks_per_task = self._n_blocks // (
            _TASKS_PER_CORE * settings.parallelism(spark)
        )
        blocks_per_task = min(
            max(blocks_per_task, _BLOCKS_PER_TASK[0]), _BLOCKS_PER_TASK[-1]
        )
        self._n_tasks = max(math.ceil(self._n_blocks / blocks_per_task), min_partitions)
        self._rows = docs.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(self._n_blocks)).cast("int")
        )

    def map(
        self, func: Callable[[Block], pa.Table], schema: str, *message_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block, along with the rows of ``message_dfs`` whose ``block`` column matches it."""
        n_blocks = self._n_blocks

        def process_block(key, docs, messages):
            sorted_docs = docs.sort_by(
                [("doc_id", "ascending"), ("text", "ascending")]
            ).drop_columns("block")
            result = func(Block(key[0].as_py(), n_blocks, sorted_docs, messages))
            release_freed_memory()
            return result

        blocks = self._grouped(self._rows, "block")
        if not message_dfs:
            return blocks.applyInArrow(
                lambda key, docs: process_block(key, docs, None), schema
            )
        all_messages = message_dfs[0]
        for message_df in message_dfs[1:]:
            all_messages = all_messages.unionByName(
                message_df, allowMissingColumns=True
            )
        return blocks.cogroup(self._grouped(all_messages, "block")).applyInArrow(
            process_block, schema
        )

    def count(
        self,
        extract_keys: Callable[[Block], tuple[np.ndarray, np.ndarray | None]],
        *message_dfs: DataFrame,
    ) -> DataFrame:
        """Count 64-bit keys, with optional weights, across the corpus. Returns the messages for ``Block.totals``.

        Each block and each relay pre-aggregates its keys, so hot keys cause no skew. About one key in ten thousand
        collides with another in its slot, so a total may be an overcount; it is never an undercount, and it is the
        same wherever the key occurs.
        """
        network = RoutingNetwork.of(self._n_blocks, self._fan_out)

        def request_totals(block):
            keys, weights = extract_keys(block)
            slots, slot_indices = block.slots(keys)
            return _build_requests(
                network, 0, block.number, slots, np.bincount(slot_indices, weights)
            )

        return self._answered(
            self.map(request_totals, _request_schema(network, 0), *message_dfs),
            network,
            hop=1,
        )

    def compare(
        self,
        emit_items: Callable[[Block], pa.Table],
        find_duplicates: Callable[[pa.Table], tuple[pa.Table, pa.Table]],
        *message_dfs: DataFrame,
    ) -> DataFrame:
        """Find duplicates within each shard. Returns the messages for ``Block.repeats``.

        ``emit_items`` returns a block's items, addressed with ``Block.to_shards``. ``find_duplicates`` takes items and
        returns the duplicates (``block``, ``start``, ``end``) and the items of each distinct content's first owner. A
        shard larger than a block is processed incrementally, carrying over only those first-owner items.
        """
        network = RoutingNetwork.of(self._n_blocks * _SHARDS_PER_BLOCK, self._fan_out)
        block_bytes = self._block_bytes

        def build_replies(shard, duplicates):
            return network.post(
                0, shard, duplicates.rename_columns({"block": "to"})
            ).to_batches()

        def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffered, remaining_bytes = [], block_bytes
            for batch in batches:
                shard = batch["node"][0].as_py()
                if remaining_bytes < 0:
                    duplicates, distinct = find_duplicates(pa.concat_tables(buffered))
                    buffered = [distinct]
                    remaining_bytes = max(block_bytes, distinct.nbytes)
                    yield from build_replies(shard, duplicates)
                buffered.append(deserialize_messages(batch["items"]).drop_columns("to"))
                remaining_bytes -= buffered[-1].nbytes
            yield from build_replies(
                shard, find_duplicates(pa.concat_tables(buffered))[0]
            )
            release_freed_memory()

        requests = self.map(
            lambda block: network.post(0, block.number, emit_items(block)),
            MESSAGE_SCHEMA,
            *message_dfs,
        )
        responses = self._grouped(
            self._relayed(requests, network), "node"
        ).applyInArrow(search_shard, MESSAGE_SCHEMA)
        return self._relayed(responses, network).selectExpr(
            "node AS block", "items AS repeats"
        )

    def _relayed(
        self, messages: DataFrame, network: RoutingNetwork, hop: int = 1
    ) -> DataFrame:
        """Forward messages from ``hop`` onward until they are addressed to their items' final destinations."""

        def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from network.post(
                    hop, batch["node"][0].as_py(), deserialize_messages(batch["items"])
                ).to_batches()

        if hop == network.n_hops:
            return messages
        return self._relayed(
            self._grouped(messages, "node").applyInArrow(forward, MESSAGE_SCHEMA),
            network,
            hop + 1,
        )

    def _answered(
        self, requests_df: DataFrame, network: RoutingNetwork, hop: int
    ) -> DataFrame:
        """Return the totals for each request. Relays merge their senders' requests and route the responses back."""

        def sum_counts(requests):
            slot_indices, _ = factorize_rows(pc.list_flatten(requests["slots"]))
            return _build_responses(
                requests,
                _clip_counts(
                    np.bincount(
                        slot_indices, RaggedArray.of_lists(requests["counts"]).values
                    )
                )[slot_indices],
            )

        def forward_requests(key, requests):
            slots, slot_indices = np.unique(
                RaggedArray.of_lists(requests["slots"]).values, return_inverse=True
            )
            counts = np.bincount(
                slot_indices, RaggedArray.of_lists(requests["counts"]).values
            )
            return _build_requests(network, hop, key[0].as_py(), slots, counts)

        def route_responses(requests, responses):
            _, slot_indices = np.unique(
                RaggedArray.of_lists(requests["slots"]).values, return_inverse=True
            )
            return _build_responses(requests, _totals_by_slot(responses)[slot_indices])

        grouped_requests = self._grouped(requests_df, "counter")
        if hop == network.n_hops:
            return grouped_requests.applyInArrow(sum_counts, _TOTALS)
        responses_df = self._answered(
            grouped_requests.applyInArrow(
                forward_requests, _request_schema(network, hop)
            ),
            network,
            hop + 1,
        )
        return grouped_requests.cogroup(
            self._grouped(responses_df, "block")
        ).applyInArrow(route_responses, _TOTALS)

    def _grouped(self, df: DataFrame, key: str) -> GroupedData:
        """Assign groups to partitions round-robin. Hashing would leave some tasks empty and overload others."""
        return df.repartitionById(self._n_tasks, key).groupBy(key)


def _request_schema(network: RoutingNetwork, hop: int) -> str:
    slot_type = "int" if hop + 1 == network.n_hops else "bigint"
    return f"counter int, slots array<{slot_type}>, counts array<int>, block int"


def _build_requests(
    network: RoutingNetwork,
    hop: int,
    sender: int,
    slots: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Build one request per receiver from sorted slots. On the last hop, the receiver id implies the upper 32 bits."""
    receivers = network.next_nodes(hop, sender, slots >> 32)
    offsets = run_bounds(receivers)
    return pa.table(
        {
            "counter": receivers[offsets[:-1]],
            "slots": to_list_array(
                offsets,
                slots.astype(np.int32 if hop + 1 == network.n_hops else np.int64),
            ),
            "counts": to_list_array(offsets, _clip_counts(counts)),
            "block": np.full(len(offsets) - 1, sender, np.int32),
        }
    )


def _build_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    offsets = RaggedArray.of_lists(requests["counts"]).bounds
    return requests.select(["block", "counter"]).append_column(
        "totals", to_list_array(offsets, totals)
    )


def _totals_by_slot(responses: pa.Table) -> np.ndarray:
    return pc.list_flatten(
        responses.select(["counter", "totals"]).drop_null().sort_by("counter")["totals"]
    ).to_numpy()


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, _LARGEST_COUNT).astype(np.int32)

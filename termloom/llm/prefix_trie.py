"""Build a prefix trie over conversations to find shared turns and the storage saved by deduplicating them.

Each conversation is split into *blocks*: rows with one column for each of a few consecutive turn ids. A single ROLLUP
over these columns aggregates all prefixes at once, and the grouping id gives each prefix's length. Longer conversations
continue in further blocks, keyed by ``top``, the node where the previous block ended. All blocks go through the same
ROLLUP, so the number of jobs does not grow with the longest conversation.

A node's *owner* is the smallest ``conv_id`` that passes through it. A conversation owns its path from its branch point
(``fork``) onward and shares everything before it. The first ROLLUP finds the branch points. Every subtree metric is
then a simple sum over the conversations at the subtree's root, which the second ROLLUP computes. Both use partial
aggregation before the shuffle, so a common prefix produces only one row per task.

Turns and nodes are identified by SHA-256 hashes truncated to 128 bits. No text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    octet_length,
    size,
    zeroifnull,
)

from termloom.llm.storage import save, save_with_metric
from termloom.operators.joins import lookup_join

# Row limits per window partition or collected list. These bound skew from long conversations and from many
# conversations ending at the same node.
_TURNS_PER_WINDOW = 4096
_BLOCKS_PER_WINDOW = 64
_IDS_PER_LIST = 65_536

_ROWS_PER_BATCH = 10_000
# Limited by the 64-bit grouping id.
_WIDEST_BLOCK = 62


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    Attributes:
        nodes: ``node_id``; ``conv_id``, the smallest member id; ``depth``, 0 for the root; ``parent_conv_id``, null for
            the root; ``n_convs``; ``n_children``; and two totals over the subtree, including the node itself:
            ``n_leaves`` and ``saved_bytes`` (the UTF-8 size of each node's last text, times its member count minus 1).
        ends: Each ``conv_id`` with the ``node_id`` of its terminal node.
        turns: ``conv_id, depth, role, text`` for the last turn of each non-root node. This is all the text needed to
            reconstruct the conversations.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def end_digests(self) -> DataFrame:
        """Return ``node_id, ends_sha256``: the digest of the sorted, comma-separated ids that end at each node.

        The ids are sorted and serialized in bounded chunks, which are then hashed incrementally.
        """

        def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
            )
            for node_id, id_chunks in groupby(rows, itemgetter(0)):
                digest = hashlib.sha256(next(id_chunks)[1].encode())
                for _, ids in id_chunks:
                    digest.update(f",{ids}".encode())
                yield {"node_id": node_id, "ends_sha256": digest.hexdigest()}

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = compute_digests(batches)
            while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows)

        ids = expr(
            "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
        )
        id_chunks_df = self.ends.groupBy(
            "node_id", expr(f"conv_id DIV {_IDS_PER_LIST} AS list")
        ).agg(ids)
        sorted_df = id_chunks_df.repartition("node_id").sortWithinPartitions(
            "node_id", "list"
        )
        return sorted_df.mapInArrow(
            hash_partition, "node_id binary, ends_sha256 string"
        )


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 8
) -> PrefixTrie:
    """Build a trie from ``conv_id, turn, role, text`` rows. Ids found only in ``conversations`` have no turns.

    Two turns are equal if their role and full text match; a null role or text is treated as empty. Turns are ordered by
    ``turn`` (nulls first), with ties broken by role and then by the SHA-256 of the text. Duplicate rows count as
    separate turns, and rows with a null ``conv_id`` are dropped. Other columns are ignored. If there are no
    conversations, the trie has no nodes.
    """
    if not 1 <= block_turns <= _WIDEST_BLOCK:
        raise ValueError(f"a block holds 1 to {_WIDEST_BLOCK} turns")
    normalized_df = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    normalized_df = normalized_df.withColumn("text_id", expr(_digest("text")))
    metadata_df = save(
        normalized_df.withColumn("n_bytes", octet_length("text").cast("long")).drop(
            "text"
        )
    )
    conv_ids_df = metadata_df.select("conv_id")
    if conversations is not None:
        conv_ids_df = conv_ids_df.union(
            conversations.selectExpr("bigint(conv_id)")
        ).filter("conv_id IS NOT NULL")

    blocks = _build_blocks(
        number_turns(metadata_df, "role", "text_id"),
        conv_ids_df.distinct(),
        block_turns,
    )
    ends = blocks.filter(size("ids") < block_turns).selectExpr(
        "conv_id", f"{_node_id_sql('top', 'ids')} AS node_id", "bytes_to_end"
    )
    nodes = _build_nodes(
        lookup_join(
            blocks,
            _find_branch_points(blocks, ends, block_turns),
            "conv_id",
            salt_by="start",
        ),
        block_turns,
    )
    last_turns = number_turns(normalized_df, "role", "text_id").join(
        nodes, ["conv_id", "depth"], "left_semi"
    )
    return PrefixTrie(
        nodes,
        ends.drop("bytes_to_end"),
        last_turns.select("conv_id", "depth", "role", "text"),
    )


def number_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """Add each turn's 1-based ``depth``, ordering by ``turn`` (nulls first) and then by the ``ties`` columns.

    Long conversations are split across multiple window partitions.
    """
    turns = turns.withColumn(
        "stretch", expr(f"coalesce(turn DIV {_TURNS_PER_WINDOW}, {-(2**62)})")
    )
    offset = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("stretch")
    ) - col("count")
    offsets_df = (
        turns.groupBy("conv_id", "stretch")
        .count()
        .select("conv_id", "stretch", offset.alias("shift"))
    )
    joined_df = turns.join(
        offsets_df.filter("shift > 0"), ["conv_id", "stretch"], "left"
    )
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "stretch").orderBy("turn", *ties)
    )
    return joined_df.withColumn("depth", zeroifnull("shift") + row_number).drop(
        "stretch", "shift"
    )


def _build_blocks(
    turns: DataFrame, conversations: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per block: ``conv_id``, its root node ``top``, that node's depth ``start``, and its turn ``ids``.

    ``bytes_above`` holds the cumulative size of all preceding texts, for the block's root and for each turn. A full
    block is always followed by another, so every member of a ``top`` node has a block that starts there.
    """
    steps_df = turns.selectExpr(
        "conv_id", "depth", f"{_digest('text_id || binary(role)')} AS id", "n_bytes"
    )
    steps_df = steps_df.union(conversations.selectExpr("conv_id", "0L", "X''", "0L"))
    block_indices_sql = f"array_distinct(array(depth DIV {block_size}, greatest(depth - 1, 0) DIV {block_size}))"
    blocks = (
        steps_df.withColumn("place", expr(f"explode({block_indices_sql})"))
        .groupBy("conv_id", "place")
        .agg(expr("sort_array(collect_list(struct(depth, id, n_bytes))) AS steps"))
        .selectExpr(
            "conv_id",
            "place",
            f"slice(steps.id, 2, {block_size}) AS ids",
            "steps.n_bytes AS sizes",
        )
    )
    blocks, max_index = save_with_metric(blocks, F.max("place"))
    block_totals = {
        "digest": expr(_digest(_concat_sql("ids"))),
        "n_bytes": expr(_sum_sql(f"slice(sizes, 1, {block_size})")),
    }
    return save(
        _with_prefix_totals(
            blocks.withColumns(block_totals), max_index or 0
        ).selectExpr(
            "conv_id",
            "past AS top",
            f"place * {block_size} AS start",
            "ids",
            f"transform(sizes, (size, n) -> past_bytes + {_sum_sql('slice(sizes, 1, n)')}) AS bytes_above",
            f"past_bytes + {_sum_sql('sizes')} AS bytes_to_end",
        )
    )


def _with_prefix_totals(df: DataFrame, max_index: int) -> DataFrame:
    """Add ``past`` and ``past_bytes``: the combined ``digest`` and total ``n_bytes`` of a conversation's earlier rows.

    Rows are ordered by ``place``. Each row aggregates the preceding rows of its own window, and earlier windows are
    aggregated recursively, one level up.
    """
    df = df.withColumn("window", expr(f"place DIV {_BLOCKS_PER_WINDOW}"))
    if max_index < _BLOCKS_PER_WINDOW:
        df = df.selectExpr("*", "X'' AS outer", "0L AS outer_bytes")
    else:
        digest_sql = _digest(
            _concat_sql("sort_array(collect_list(struct(place, digest))).digest")
        )
        aggregates = expr(digest_sql).alias("digest"), F.sum("n_bytes").alias("n_bytes")
        window_totals_df = df.groupBy("conv_id", "window").agg(*aggregates)
        outer_df = _with_prefix_totals(
            window_totals_df.withColumnRenamed("window", "place"),
            max_index // _BLOCKS_PER_WINDOW,
        )
        outer_df = outer_df.selectExpr(
            "conv_id", "place AS window", "past AS outer", "past_bytes AS outer_bytes"
        )
        df = df.join(outer_df, ["conv_id", "window"])
    preceding_rows = (
        Window.partitionBy("conv_id", "window")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_bytes = col("outer_bytes") + zeroifnull(
        F.sum("n_bytes").over(preceding_rows)
    )
    df = df.withColumns(
        {
            "inner": collect_list("digest").over(preceding_rows),
            "past_bytes": prefix_bytes,
        }
    )
    prefix_digest = expr(
        f"IF(place = 0, X'', {_digest('`outer` || ' + _concat_sql('`inner`'))})"
    )
    return df.withColumn("past", prefix_digest).drop(
        "window", "outer", "outer_bytes", "inner"
    )


def _aggregate_prefixes(
    blocks: DataFrame, block_size: int, *aggregates: str, **level_aggregates: str
) -> DataFrame:
    """Return one row per block prefix: ``node_id, parent_id, level, depth``, its owner ``conv_id``, and the aggregates.

    Level 0 is the block's root. In ``level_aggregates``, ``{level}`` is a placeholder for the prefix's level.
    """
    turn_columns = [f"turn_{n}" for n in range(block_size)]
    wide_df = blocks.selectExpr(
        "*", *(f"get(ids, {n}) AS {name}" for n, name in enumerate(turn_columns))
    )
    level_sql = f"{block_size} - bit_count(grouping_id())"
    expanded_sql = {
        name: ", ".join(sql.format(level=n) for n in range(block_size + 1))
        for name, sql in level_aggregates.items()
    }
    level_exprs = (
        f"get(array({sql}), {level_sql}) AS {name}"
        for name, sql in expanded_sql.items()
    )
    agg_exprs = [
        f"{level_sql} AS level",
        "max(start) AS start",
        "min(conv_id) AS conv_id",
        *aggregates,
        *level_exprs,
    ]
    path_sql = f"array_compact(array({', '.join(turn_columns)}))"
    return (
        wide_df.rollup("top", *turn_columns)
        .agg(*map(expr, agg_exprs))
        # Spark pushes this filter below the aggregation, so the null padding of a short block is not shuffled.
        .filter(
            f"level = {' + '.join(f'int({name} IS NOT NULL)' for name in turn_columns)}"
        )
        .withColumn("depth", expr("start + level"))
        .withColumn("node_id", expr(_node_id_sql("top", path_sql)))
        .withColumn(
            "parent_id",
            expr(
                f"IF(level > 0, {_node_id_sql('top', f'slice({path_sql}, 1, level - 1)')}, NULL)"
            ),
        )
        .drop("top", "start", *turn_columns)
    )


def _find_branch_points(
    blocks: DataFrame, ends: DataFrame, block_size: int
) -> DataFrame:
    """Return each conversation's branch depth ``fork``, along with ``forks_from``, ``shared_bytes`` and ``owns_leaf``.

    ``forks_from`` is the conversation it branches from. ``fork`` is null if the entire conversation is a prefix of one
    with a smaller id.
    """
    level_aggregates = {"bytes_above": "max(get(bytes_above, {level}))"}
    prefixes_df = save(
        _aggregate_prefixes(
            blocks,
            block_size,
            "count(*) AS n_convs",
            "max(size(ids)) AS longest",
            **level_aggregates,
        )
    )
    branches_df = prefixes_df.groupBy("conv_id").agg(
        expr("min(depth) AS fork"),
        expr("min_by(parent_id, depth) FILTER (WHERE level > 0) AS node_id"),
        expr("min(bytes_above) AS bytes_above"),
        expr(f"bool_or(level = longest AND level < {block_size}) AS owns_leaf"),
    )
    shared_nodes_df = prefixes_df.filter(
        f"n_convs > 1 AND level < {block_size}"
    ).selectExpr("node_id", "conv_id AS forks_from")
    branches_df = lookup_join(
        branches_df, shared_nodes_df, "node_id", "left", salt_by="conv_id", costly=True
    ).drop("node_id")
    return ends.join(branches_df, "conv_id", "left").selectExpr(
        "conv_id",
        "fork",
        "forks_from",
        "coalesce(bytes_above, bytes_to_end) AS shared_bytes",
        "owns_leaf",
    )


def _build_nodes(blocks: DataFrame, block_size: int) -> DataFrame:
    """Build the node table from blocks joined with their conversation's branch point.

    Each child and leaf is counted once, through its owner. Every member except the owner adds the bytes it shares from
    that node onward to ``saved_bytes``.
    """
    prefixes_df = _aggregate_prefixes(
        blocks,
        block_size,
        "count(*) AS n_convs",
        "min(fork) AS fork",
        "min_by(forks_from, conv_id) AS forks_from",
        "count_if(owns_leaf) AS n_leaves",
        n_children="count_if(size(ids) > {level} AND fork <= start + {level} + 1)",
        saved_bytes="sum(greatest(shared_bytes - get(bytes_above, {level}), 0))",
    )
    parent_sql = "CASE WHEN depth > fork THEN conv_id WHEN depth > 0 THEN forks_from END AS parent_conv_id"
    metric_columns = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    return prefixes_df.filter(col("level") < block_size).selectExpr(
        "node_id", "conv_id", "depth", parent_sql, *metric_columns
    )


def _node_id_sql(block_root: str, ids: str) -> str:
    return _digest(f"{_digest(block_root)} || {_concat_sql(ids)}")


def _digest(value: str) -> str:
    return f"unhex(left(sha2({value}, 256), 32))"


def _concat_sql(values: str) -> str:
    return f"aggregate({values}, X'', (joined, value) -> joined || value)"


def _sum_sql(values: str) -> str:
    return f"aggregate({values}, 0L, (total, number) -> total + number)"

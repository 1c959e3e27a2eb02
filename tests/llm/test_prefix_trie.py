"""All chat turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from termloom.llm import prefix_trie
from termloom.llm.jobs import build_trie_report
from termloom.llm.prefix_trie import build_trie
from termloom.sources.scratch import local_table
from tests.event_log import capture_event_log
from tests.support import collect_sorted_rows


def make_turns_df(spark, rows):
    df = local_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.withColumns(
        {
            name: lit(name)
            for name in ("depth", "top", "ids", "stretch", "n_bytes", "turn_0")
        }
    )


def expand_conversations(rows, empty_conv_ids=()):
    def sort_key(row):
        return (
            row[1] is not None,
            row[1] or 0,
            row[2] or "",
            hashlib.sha256((row[3] or "").encode()).digest(),
        )

    conversations = defaultdict(tuple, dict.fromkeys(empty_conv_ids, ()))
    for conv_id, _, role, text in sorted(rows, key=sort_key):
        if conv_id is not None:
            conversations[conv_id] += ((role or "", text or ""),)
    return conversations


def brute_force_report(conversations):
    report = []

    def visit(conv_ids, depth, last_text, parent_conv_id):
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[conversations[conv_id][depth : depth + 1]].append(conv_id)
        terminal_hash = hashlib.sha256(
            ",".join(map(str, children.pop((), []))).encode()
        ).hexdigest()
        child_stats = [
            visit(group, depth + 1, text, conv_ids[0])
            for ((_, text),), group in children.items()
        ]
        n_leaves = sum(leaves for leaves, _ in child_stats) or 1
        bytes_saved = (len(conv_ids) - 1) * len(last_text.encode()) + sum(
            n_bytes for _, n_bytes in child_stats
        )
        report.append(
            (
                conv_ids[0],
                depth,
                parent_conv_id,
                len(conv_ids),
                len(children),
                n_leaves,
                bytes_saved,
                terminal_hash,
            )
        )
        return n_leaves, bytes_saved

    visit(sorted(conversations), 0, "", None)
    return sorted(report, key=repr)


def make_branching_conversations(seed):
    """Generate conversations with shared prefixes by truncating and extending earlier ones, plus edge-case rows."""
    rng, paths = random.Random(seed), [[]]
    turns = [
        (role, text)
        for role in ("user", "bot", None)
        for text in ("a", "", None, "süß", "user")
    ]
    for _ in range(60):
        source = rng.choice(paths)
        paths.append(
            source[: rng.choice([99, rng.randint(0, 30)])]
            + rng.choices(turns, k=rng.choice([0, 1, 4, 16]))
        )
    ids = rng.sample(range(-30, 200), len(paths))
    rows = [
        (conv_id, 3 * n - 9, *turn)
        for conv_id, path in zip(ids, paths)
        for n, turn in enumerate(path)
    ]
    tied_rows = [
        (conv_id, turn, "user", text)
        for conv_id in (300, 301)
        for turn in (None, 1)
        for text in "xyzz"
    ]
    return [
        *rows,
        *tied_rows,
        (None, 0, "user", "a"),
        *((n, 0, "user", "long " * 50_000) for n in (302, 303)),
    ]


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_matches_brute_force(any_spark, monkeypatch, block_turns):
    for limit_name in ("_TURNS_PER_WINDOW", "_BLOCKS_PER_WINDOW", "_IDS_PER_LIST"):
        monkeypatch.setattr(prefix_trie, limit_name, 5)
    rows = make_branching_conversations(block_turns)
    conv_ids_df = local_table(
        any_spark, [(-99,), (400,), (400,), (300,), (None,)], "conv_id long"
    )
    trie = build_trie(make_turns_df(any_spark, rows), conv_ids_df, block_turns)
    assert collect_sorted_rows(build_trie_report(trie)) == brute_force_report(
        expand_conversations(rows, [-99, 400])
    )


def test_conversations_can_be_reconstructed_from_trie(spark):
    rows = make_branching_conversations(0)
    trie = build_trie(make_turns_df(spark, rows))
    parents = {
        (row.conv_id, row.depth): row.parent_conv_id for row in trie.nodes.collect()
    }
    turns = {
        (row.conv_id, row.depth): (row.role, row.text) for row in trie.turns.collect()
    }

    def get_path(conv_id, depth):
        return (
            (*get_path(parents[conv_id, depth], depth - 1), turns[conv_id, depth])
            if depth
            else ()
        )

    terminals = (
        trie.ends.withColumnRenamed("conv_id", "member")
        .join(trie.nodes, "node_id")
        .collect()
    )
    assert {
        node.member: get_path(node.conv_id, node.depth) for node in terminals
    } == expand_conversations(rows)
    assert len(turns) == len(parents) - 1 < len(rows)


def test_long_conversation_and_hot_prefix_are_split_across_tasks(
    crowded_spark, tmp_path
):
    session = crowded_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    long_conv_df = session.range(60_000).selectExpr(
        "-1L AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    hot_prefix_df = session.range(60_000).selectExpr(
        "id AS conv_id", "0L AS turn", "'user' AS role", "'hi' AS text"
    )
    with capture_event_log(session, tmp_path) as log:
        nodes_df = (
            build_trie(long_conv_df.union(hot_prefix_df))
            .nodes.filter("depth IN (1, 60000)")
            .drop("node_id")
        )
        assert collect_sorted_rows(nodes_df) == [
            (-1, 1, -1, 60_001, 1, 1, 120_000),
            (-1, 60_000, -1, 1, 0, 1, 0),
        ]
        rows_read = [
            task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for task in log.take("TaskEnd")
        ]
    assert max(rows_read) < 40_000


def test_empty_input_and_invalid_block_size(spark):
    assert build_trie_report(build_trie(make_turns_df(spark, []))).collect() == []
    with pytest.raises(ValueError, match="block"):
        build_trie(make_turns_df(spark, []), block_turns=63)

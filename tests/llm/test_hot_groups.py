"""Data skew tests on synthetic texts: no task may read a whole duplicate group, even one that is a third of the corpus."""

import pytest

from termloom import settings
from termloom.llm.blocks import BLOCK_BYTES
from termloom.llm.components import connected_components
from termloom.llm.exact_dedup import find_duplicates
from termloom.llm.jaccard_join import find_near_duplicates
from tests.event_log import capture_event_log
from tests.support import collect_sorted_rows

GROUP_ROWS = 3000


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    """Return a session that disables broadcasts and partition coalescing and treats a few hundred rows as skew."""
    session = spark.newSession()
    options = {
        BLOCK_BYTES.key: 20_000,
        settings.BROADCAST_BYTES.key: -1,
        settings.KEY_ROWS_PER_TASK.key: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
    }
    for key, value in options.items():
        session.conf.set(key, str(value))
    return session


def measure_groups_and_max_task_rows(spark, log_dir, build_df, group_col):
    """Return the row count of each group and the maximum number of shuffle records read by any task."""
    with capture_event_log(spark, log_dir) as log:
        sizes = dict(collect_sorted_rows(build_df().groupBy(group_col).count()))
        tasks = log.take("TaskEnd")
    return sizes, max(
        task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
        for task in tasks
    )


def passage(word_prefix):
    return " ".join(f"{word_prefix}{n}" for n in range(60))


def test_edges_of_high_degree_node_are_distributed_across_tasks(
    shuffling_spark, tmp_path
):
    edges_df = shuffling_spark.range(1, GROUP_ROWS + 1, 1, 16).selectExpr(
        "id AS a", "IF(id = 1, 0L, 1L) AS b"
    )
    sizes, max_task_rows = measure_groups_and_max_task_rows(
        shuffling_spark, tmp_path, lambda: connected_components(edges_df), "component"
    )
    assert sizes == {0: GROUP_ROWS}
    assert max_task_rows < GROUP_ROWS / 2


def test_exact_duplicates_are_distributed_across_tasks(shuffling_spark, tmp_path):
    text_expr = "IF(id % 3 = 0, 'the same', 'own ' || id) AS text"
    docs = shuffling_spark.range(0, 3 * GROUP_ROWS, 1, 16).selectExpr(
        "id AS doc_id", text_expr
    )
    sizes, max_task_rows = measure_groups_and_max_task_rows(
        shuffling_spark, tmp_path, lambda: find_duplicates(docs), "group_size"
    )
    assert sizes == {1: 2 * GROUP_ROWS, GROUP_ROWS: GROUP_ROWS}
    assert max_task_rows < GROUP_ROWS / 2


def test_near_duplicates_are_distributed_across_tasks(shuffling_spark, tmp_path):
    """Cover three hot groups: identical shingle sets, many prefixes with shared shingles, and a single prefix.

    The last document falls just below the similarity threshold.
    """
    text_expr = f"""CASE WHEN id = {3 * GROUP_ROWS} THEN '{passage("b")} and five words of padding'
        WHEN id % 3 = 0 THEN '{passage("a")}'
        WHEN id % 3 = 1 THEN concat('{passage("b")} pair', id DIV 6, ' own', id)
        ELSE concat('{passage("c")} own', id) END AS text"""
    docs = shuffling_spark.range(0, 3 * GROUP_ROWS + 1, 1, 16).selectExpr(
        "id AS doc_id", text_expr
    )
    sizes, max_task_rows = measure_groups_and_max_task_rows(
        shuffling_spark,
        tmp_path,
        lambda: find_near_duplicates(docs, 3, 0.9),
        "component_id",
    )
    assert sizes == {0: GROUP_ROWS, 1: GROUP_ROWS, 2: GROUP_ROWS, 3 * GROUP_ROWS: 1}
    assert max_task_rows < GROUP_ROWS / 2

"""Test that the hits and requests sorted per task stay bounded as a search log grows, using synthetic data."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, spark_partition_id

from termloom import KeywordLog, ScanIndex, settings, styled_pages
from termloom.operators.joins import lookup_join
from termloom.sources.dataset import SCHEMAS
from termloom.spec import IndexSpec, Numeric, Text
from tests.event_log import capture_event_log

SPEC = IndexSpec("notes", (Text("body"), Numeric("year", sortable=True)))
TASK_ROWS = 500
N_NOTES = 20


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(settings.SORTED_ROWS_PER_TASK.key, TASK_ROWS)
    return session


@contextmanager
def assert_bounded_task_sizes(spark, folder):
    with capture_event_log(spark, folder / "events") as event_log:
        yield
        records_read = [
            task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for task in event_log.take("TaskEnd")
        ]
    assert max(records_read) <= 3 * TASK_ROWS


def make_high_fanout_log(spark):
    """Return an index, distinct two-word requests that each match every document, and the request count."""
    n_requests = 2 * TASK_ROWS * settings.cores(spark) // N_NOTES
    body = " ".join(
        [
            *(f"first{n}" for n in range(n_requests // 40 + 1)),
            *(f"second{n}" for n in range(40)),
        ]
    )
    notes_df = spark.range(N_NOTES).selectExpr(
        "printf('note:%02d', id) AS doc_key", f"'{body}' AS body", "id AS year"
    )
    requests_df = spark.range(n_requests).selectExpr(
        "id AS request_id",
        "concat('first', id DIV 40, ' second', id % 40) AS query_text",
        "1 AS page_offset",
        "2 AS page_size",
    )
    return ScanIndex(SPEC, notes_df), requests_df, n_requests


def test_log_ranking_has_bounded_task_sizes(session, tmp_path):
    index, requests_df, n_requests = make_high_fanout_log(session)
    with assert_bounded_task_sizes(session, tmp_path):
        rows = (
            KeywordLog(index, requests_df)
            .top(2)
            .select("request_id", "place", "doc_key", "total")
            .collect()
        )
    assert sorted(rows) == [
        (n, pos + 1, f"note:0{pos}", N_NOTES)
        for n in range(n_requests)
        for pos in (0, 1)
    ]


def test_styled_search_ranking_has_bounded_task_sizes(session, tmp_path):
    index, requests_df, n_requests = make_high_fanout_log(session)
    searches_df = session.createDataFrame([], SCHEMAS["styled_searches"]).unionByName(
        requests_df.selectExpr("request_id AS search_id", "query_text"),
        allowMissingColumns=True,
    )
    with assert_bounded_task_sizes(session, tmp_path):
        rows = (
            styled_pages(index, searches_df, ["body"], "year", size=1)
            .select("search_id", "doc_key")
            .collect()
        )
    assert sorted(rows) == [(n, f"note:{N_NOTES - 1}") for n in range(n_requests)]


def test_salted_join_sizes_partitions_by_bytes_for_long_texts(session):
    session.conf.set(settings.BROADCAST_BYTES.key, -1)
    n_rows = 100 * settings.cores(session)
    texts_df = session.range(n_rows).selectExpr("id", "repeat('x', 4096) AS text")
    joined_df = lookup_join(
        session.range(n_rows).selectExpr("id", "id AS request_id"),
        texts_df,
        "id",
        salt_by="request_id",
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        F.sum(length("text"))
    )
    sizes = [size for _, size in partition_sizes_df.collect()]
    assert sum(sizes) == 4096 * n_rows and max(sizes) <= 2 * 256 * TASK_ROWS


def test_result_fanout_to_repeated_requests_has_bounded_task_sizes(session, tmp_path):
    session.conf.set(settings.BROADCAST_BYTES.key, -1)
    index, requests_df, n_requests = make_high_fanout_log(session)
    repeated_df = requests_df.withColumn(
        "request_id", expr("explode(sequence(request_id * 20, request_id * 20 + 19))")
    )
    results_df = KeywordLog(index, repeated_df).best()
    with assert_bounded_task_sizes(session, tmp_path):
        rows = results_df.select("request_id", "total", "best_key").collect()
    assert sorted(rows) == [(n, N_NOTES, "note:00") for n in range(20 * n_requests)]


def test_log_pagination_has_bounded_task_sizes(session, tmp_path):
    index, requests_df, n_requests = make_high_fanout_log(session)
    with assert_bounded_task_sizes(session, tmp_path):
        rows = (
            KeywordLog(index, requests_df)
            .pages()
            .select("request_id", "place", "doc_key", "total")
            .collect()
        )
    assert sorted(rows) == [
        (n, pos + 1, f"note:0{pos}", N_NOTES)
        for n in range(n_requests)
        for pos in (1, 2)
    ]

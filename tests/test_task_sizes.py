"""Tests that rows per task stay bounded as the input grows, using synthetic documents."""

import pytest
from pyspark.sql.functions import spark_partition_id

from termloom import Catalog, ScanIndex, settings
from termloom.operators.joins import lookup_join
from termloom.operators.matching import ResolvedQueries, find_hits
from termloom.spec import IndexSpec, Text
from tests.event_log import capture_event_log

SPEC = IndexSpec("notes", (Text("body"),), content=False, positions=False)
TASK_ROWS = 500


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(settings.DOCS_PER_TERM_BUCKET.key, 40)
    session.conf.set(settings.POSTINGS_PER_TERM_BUCKET.key, TASK_ROWS)
    session.conf.set(settings.SORTED_ROWS_PER_TASK.key, TASK_ROWS)
    return session


def notes(spark, n_notes, n_words):
    body = " ".join(f"word{n:03d}" for n in range(n_words))
    return spark.range(n_notes).selectExpr(
        "concat('note:', id) AS doc_key", f"'{body}' AS body"
    )


def count_rows_per_partition(df):
    return [
        size
        for _, size in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]


def test_long_documents_get_more_buckets(session, tmp_path):
    index = Catalog(session, tmp_path).create(SPEC, notes(session, 50, 200))
    buckets_df = (
        index.postings()
        .selectExpr(f"pmod(hash(term), {index.n_buckets}) AS bucket")
        .groupBy("bucket")
        .count()
    )
    sizes = [size for _, size in buckets_df.collect()]
    assert sum(sizes) == 50 * 200 and max(sizes) <= 2 * TASK_ROWS


@pytest.mark.parametrize(("n_notes", "n_words"), [(50, 200), (3000, 1)])
def test_postings_written_per_task_are_bounded(session, tmp_path, n_notes, n_words):
    catalog = Catalog(session, tmp_path / "catalog")
    with capture_event_log(session, tmp_path / "events") as events:
        index = catalog.create(SPEC, notes(session, n_notes, n_words).repartition(8))
        reduced_index = catalog.save(index.without("field_identity", name="reduced"))
        records_written = [
            task["Task Metrics"]["Output Metrics"]["Records Written"]
            for task in events.take("TaskEnd")
        ]
    assert (
        reduced_index.postings().count() == n_notes * n_words
        and max(records_written) <= 2 * TASK_ROWS
    )


def test_large_query_log_matches_have_bounded_partition_sizes(session):
    n_notes = 25 * settings.cores(session)
    n_queries = 40
    index = ScanIndex(SPEC, notes(session, n_notes, 2))
    queries_df = session.range(n_queries).selectExpr(
        "id AS query_id", "'word000 word001' AS query_text"
    )
    sizes = count_rows_per_partition(
        find_hits(index, ResolvedQueries.of(index, queries_df))
    )
    assert sum(sizes) == n_notes * n_queries and max(sizes) <= TASK_ROWS


def test_large_lookup_join_has_bounded_partition_sizes(session):
    session.conf.set(settings.BROADCAST_BYTES.key, -1)
    n_rows = 3 * TASK_ROWS * settings.cores(session)
    sizes = count_rows_per_partition(
        lookup_join(session.range(n_rows), session.range(n_rows), "id")
    )
    assert sum(sizes) == n_rows and max(sizes) <= 2 * TASK_ROWS

"""Tests that a stream resumed after a crash between commits reaches the same state as an uninterrupted run."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from termloom import DocumentStore, Table
from termloom.jobs import streams, streams_sql
from termloom.sources.dataset import SCHEMAS
from termloom.sources.scratch import local_table
from termloom.sources.tables import VersionSnapshot
from termloom.streaming.runner import start
from termloom.streaming.sinks import WriteSink
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

# Each job crashes immediately after the given commit, partway through a micro-batch.
CRASH_POINTS = {
    "stream_documents": ("cities/versions", 3),
    "stream_index": ("stream_index/cells/versions", 3),
    "stream_skip_initial": ("stream_skip_initial/catalog/indexes/posts", 3),
    "stream_search_requests": ("answers/versions", 2),
    "stream_search_alerts": ("alerts/versions", 2),
}


def test_crashed_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_commit = VersionSnapshot.succeed_with

    def commit_then_crash(version, state):
        original_commit(version, state)
        if any(
            version.path.endswith(path) and version.number + 1 == n
            for path, n in CRASH_POINTS.values()
        ):
            raise RuntimeError("crash made up for the test")

    def crash_and_resume(name):
        job = getattr(streams, name)
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            job(spark, odd_dir, tmp_path / name)
        resumed_df = job(spark, odd_dir, tmp_path / name)
        assert_same_rows(
            resumed_df.toArrow(), run_sql(odd_dir, getattr(streams_sql, name.upper()))
        )

    monkeypatch.setattr(VersionSnapshot, "succeed_with", commit_then_crash)
    with ThreadPoolExecutor() as pool:
        list(pool.map(crash_and_resume, CRASH_POINTS))

    saved_df = Table(spark, tmp_path / "stream_documents/cities").read()
    assert_same_rows(saved_df.toArrow(), run_sql(odd_dir, streams_sql.STREAM_DOCUMENTS))
    for name, extra_reasons in (
        ("stream_documents", set()),
        ("stream_index", {"bad_op"}),
    ):
        rejects = Table(spark, tmp_path / name / "rejects").read().collect()
        assert {row.reason for row in rejects} == {
            "bad_key",
            "no_value",
            *extra_reasons,
        }
        assert len({row[0] for row in rejects}) == len(rejects)


def test_running_stream_orders_late_writes_by_seq(large_scale_spark, tmp_path):
    spark = large_scale_spark
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    store = DocumentStore(spark, tmp_path)
    stream_df = spark.readStream.schema(SCHEMAS["doc_writes"]).parquet(str(input_dir))
    query = start(
        stream_df,
        WriteSink(store, Table(spark, tmp_path / "rejects")),
        f"{tmp_path}/offsets",
        "1 second",
    )
    try:
        for seq, op, pairs in [
            (5, "delete", None),
            (7, "put", [("title", "first"), ("title", "kept")]),
            (6, "add", [("title", "stale"), ("year", "2020")]),
            (4, "put", [("body", "deleted before it arrived")]),
        ]:
            batch_df = local_table(
                spark,
                [(seq, "post:1", op, None, pairs, None, None)],
                SCHEMAS["doc_writes"],
            )
            batch_df.write.mode("append").parquet(str(input_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.fields()) == [
        ("post:1", "title", "kept"),
        ("post:1", "year", "2020"),
    ]

"""Tests for pools of small indexes, using synthetic users and notes."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest

from termloom import (
    DocumentStore,
    IndexPool,
    IndexSpec,
    ScanIndex,
    SearchRequest,
    Text,
    bm25,
    search,
)
from termloom.errors import IndexExists, InvalidDefinition, UnknownIndex
from termloom.sources.dataset import SCHEMAS
from termloom.sources.scratch import local_table
from tests.event_log import capture_event_log
from tests.support import assert_same_rows, collect_sorted_rows

SPEC = IndexSpec("notes", (Text("body"),))
START = datetime(2025, 3, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
NOTES = [
    ("ann:1", "tea and cake"),
    ("ann:2", "green tea tea"),
    ("anna:1", "tea"),
    ("bo:1", "coffee"),
    ("cy:1", "team"),
]


def make_members_df(spark, **prefixes):
    return local_table(
        spark, prefixes.items(), "index_name string, prefixes array<string>"
    )


def make_writes_df(spark, *rows):
    """Build a write log from ``(seq, doc_key, op, offset)`` tuples, with time offsets relative to ``START``."""
    writes = [
        (seq, key, op, None, [("body", "fresh tea")], None, START + offset)
        for seq, key, op, offset in rows
    ]
    return local_table(spark, writes, SCHEMAS["doc_writes"])


@pytest.fixture
def store(spark, tmp_path):
    store = DocumentStore(spark, tmp_path)
    store.put(local_table(spark, NOTES, "doc_key string, body string"))
    return store


def test_pooled_index_matches_standalone_ranking_and_drops_independently(spark, store):
    pool = IndexPool(store, SPEC)
    pool.create(
        make_members_df(
            spark,
            ann=["ann:"],
            a=["an", "ann"],
            others=["bo:", "cy:"],
            all=None,
            nobody=["zed:"],
        )
    )
    store.put(
        local_table(
            spark,
            [("ann:3", "tea at last"), ("bo:1", "tea")],
            "doc_key string, body string",
        )
    )
    request = SearchRequest("te*", scorer=bm25)
    for name, prefixes in (("ann", ("ann:",)), ("others", ("bo:", "cy:"))):
        standalone_index = ScanIndex(
            replace(SPEC, prefixes=prefixes), store.documents()
        )
        assert_same_rows(
            search(pool.open(name), request).toArrow(),
            search(standalone_index, request).toArrow(),
        )

    pool.drop("others")
    pool.drop("ann", purge=True)
    assert not pool.exists("ann") and pool.exists("a")
    assert collect_sorted_rows(pool.overview(SearchRequest("tea"))) == [
        ("a", 1, 1, 1),
        ("all", 3, 2, 2),
        ("nobody", 0, 0, 0),
    ]
    with pytest.raises(UnknownIndex):
        pool.open("others")
    with pytest.raises(IndexExists):
        pool.create(make_members_df(spark, a=["x"]))
    with pytest.raises(InvalidDefinition):
        pool.create(
            make_members_df(spark, b=["x"]).union(make_members_df(spark, b=["y"]))
        )


def test_only_puts_and_searches_reset_idle_timeout(spark, store):
    pool = IndexPool(store, SPEC)
    microsecond = timedelta(microseconds=1)
    names = ("punctual", "late", "deleting", "searched", "silent")
    pool.create(
        make_members_df(spark, **{name: [f"{name}:"] for name in names}),
        idle=HOUR,
        at=START,
    )
    pool.create(make_members_df(spark, permanent=["ann:"]))
    writes_df = make_writes_df(
        spark,
        (10, "punctual:1", "put", HOUR),
        (11, "punctual:2", "add", 2 * HOUR),
        (12, "late:1", "put", HOUR + microsecond),
        (13, "late:1", "put", 2 * HOUR),
        (14, "deleting:1", "delete", HOUR),
    )
    pool.note_searches(
        local_table(
            spark,
            [("searched", START + HOUR)],
            "index_name string, received_at timestamp",
        )
    )
    for _ in range(2):
        pool.apply(writes_df)
        pool.expire(at=START + 2 * HOUR)
    remaining = collect_sorted_rows(pool.overview(SearchRequest("fresh")))
    assert remaining == [
        ("permanent", 2, 3, 0),
        ("punctual", 2, 2, 2),
        ("searched", 0, 0, 0),
    ]
    assert store.documents().filter("doc_key = 'late:1'").count() == 1
    pool.expire()
    assert collect_sorted_rows(pool.definitions(), "index_name") == [("permanent",)]


def test_write_job_count_does_not_scale_with_pool_size(spark, tmp_path):
    job_counts = []
    for n_members in (3, 5000):
        pool = IndexPool(DocumentStore(spark, tmp_path / str(n_members)), SPEC)
        members_df = spark.range(n_members).selectExpr(
            "string(id) AS index_name", "array(id || ':') AS prefixes"
        )
        pool.create(members_df, idle=HOUR, at=START)
        with capture_event_log(spark, tmp_path / f"events-{n_members}") as event_log:
            pool.apply(
                make_writes_df(spark, *((n, f"{n}:1", "put", HOUR) for n in range(300)))
            )
            job_counts.append(len(event_log.take("JobStart")))
        assert pool.open("2").n_docs == 1
    assert job_counts[1] <= job_counts[0] + 2

"""Writes process only the affected indexes and changed documents, and each updated index matches a full rebuild."""

import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import collect_set

from termloom import Catalog, DocumentStore, IndexSpec, Numeric, ScanIndex, Tag, Text
from termloom.operators import changes, indexing
from termloom.sources.scratch import local_table
from tests.event_log import capture_event_log
from tests.support import collect_sorted_rows

FULL_SPEC = IndexSpec(
    "full",
    (Text("body"), Tag("tags"), Numeric("size", sortable=True)),
    rank_field="rank",
)
NO_CONTENT_SPEC = replace(FULL_SPEC, name="lean", content=False)
TEXT_ONLY_SPEC = IndexSpec("words", (Text("body"),), content=False)


def make_untyped_docs(spark, documents):
    rows = [(key, list(doc.items())) for key, doc in documents.items()]
    return local_table(spark, rows, "doc_key string, doc map<string, string>")


def assert_matches_full_rebuild(index, documents):
    rebuilt = ScanIndex(index.spec, documents)
    doc_columns = ["doc_key", "_rank", "_tag_0", "_numeric_0"]
    docs = collect_sorted_rows(rebuilt.docs, *doc_columns)
    postings = collect_sorted_rows(
        rebuilt.postings(), "tf", "term", "doc_key", "doc_rank"
    )
    assert collect_sorted_rows(index.docs, *doc_columns) == docs
    assert (
        collect_sorted_rows(index.postings(), "tf", "term", "doc_key", "doc_rank")
        == postings
    )
    assert collect_sorted_rows(
        index.vocabulary(), "term", "df", "tf"
    ) == collect_sorted_rows(rebuilt.vocabulary(), "term", "df", "tf")
    assert (index.n_docs, index.n_tokens) == (len(docs), sum(tf for tf, *_ in postings))


@pytest.mark.parametrize("n_keys", [0, 1, 6])
def test_affected_indexes_match_brute_force_prefix_check(spark, n_keys):
    rng = random.Random(n_keys)

    def make_random_strings(count, min_length):
        return tuple(
            "".join(rng.choices("a%'$🙂", k=rng.randint(min_length, 4)))
            for _ in range(count)
        )

    prefix_lists = [
        (),
        ("",),
        (None,),
        *(make_random_strings(rng.randint(1, 3), 1) for _ in range(2000)),
    ]
    specs = [
        replace(TEXT_ONLY_SPEC, name=f"index{n}", prefixes=prefixes)
        for n, prefixes in enumerate(prefix_lists)
    ]
    keys = make_random_strings(n_keys, 3)
    [matched_prefixes] = (
        local_table(spark, zip(keys), "doc_key string")
        .agg(collect_set(changes.longest_prefix(specs)))
        .first()
    )
    normalized_prefixes = [
        tuple(set(prefixes or ("",)) - {None}) for prefixes in prefix_lists
    ]
    expected = [
        spec
        for spec, prefixes in zip(specs, normalized_prefixes)
        if any(key.startswith(prefixes) for key in keys)
    ]
    assert changes.filter_affected_specs(specs, matched_prefixes) == expected


def test_write_runs_no_jobs_for_unaffected_indexes(spark, tmp_path):
    job_counts = []
    for n_indexes in (1, 40):
        store = DocumentStore(spark, tmp_path / str(n_indexes))
        store.create_indexes(
            [
                replace(TEXT_ONLY_SPEC, name=f"user{n}", prefixes=(f"user{n}:",))
                for n in range(n_indexes)
            ]
        )
        with capture_event_log(spark, tmp_path / f"events-{n_indexes}") as log:
            store.put(
                make_untyped_docs(
                    spark,
                    {"user0:note": {"body": "hello"}, "other": {"body": "unseen"}},
                )
            )
            job_counts.append(len(log.take("JobStart")))
        assert collect_sorted_rows(
            store.catalog.open("user0").postings(), "term", "doc_key"
        ) == [("hello", "user0:note")]
    assert job_counts[1] <= job_counts[0] + 1, job_counts


def test_write_reindexes_only_documents_with_changed_indexed_fields(spark, tmp_path):
    store = DocumentStore(spark, tmp_path / "store")
    store.put(
        make_untyped_docs(
            spark,
            {f"doc:{n}": {"body": f"five words of number{n} here"} for n in range(500)},
        )
    )
    store.create_indexes(
        [
            TEXT_ONLY_SPEC,
            IndexSpec("titles", (Text("title", sortable=True),), content=False),
        ]
    )
    updates = {f"doc:{n}": {"hits": "1"} for n in range(500)} | {
        "doc:7": {"body": "changed"}
    }
    with capture_event_log(spark, tmp_path / "events") as log:
        store.put(make_untyped_docs(spark, updates))
        records_written = sum(
            task["Task Metrics"]["Output Metrics"]["Records Written"]
            for task in log.take("TaskEnd")
        )
    assert len(updates) < records_written < len(updates) + 20

    index = store.catalog.open(TEXT_ONLY_SPEC.name)
    assert (index.n_segments, store.catalog.open("titles").n_segments) == (2, 1)
    doc_freqs = index.vocabulary().filter("term IN ('five', 'number7', 'changed')")
    assert collect_sorted_rows(doc_freqs, "term", "df") == [
        ("changed", 1),
        ("five", 499),
    ]


def test_indexes_match_full_rebuild_after_updates_and_noop_writes(
    either_spark, tmp_path
):
    rng = random.Random(3)
    values = {
        "body": ["red", "red fox"],
        "tags": ["a", "a,b"],
        "size": ["1", "x"],
        "rank": ["0.5", "1"],
    }
    values |= {"status": ["open", "closed"], "hits": ["1", "2"]}

    def make_random_batch(n_fields):
        keys = (f"doc:{n}" for n in rng.sample(range(90), 70))
        docs = {
            key: {
                name: rng.choice(values[name])
                for name in rng.sample(sorted(values), n_fields)
            }
            for key in keys
        }
        return make_untyped_docs(either_spark, docs)

    store = DocumentStore(either_spark, tmp_path)
    store.put(make_random_batch(6))
    store.create_index(FULL_SPEC)
    store.create_index(
        replace(NO_CONTENT_SPEC, filter="doc['status'] IS DISTINCT FROM 'closed'")
    )
    last_batch = make_random_batch(1)
    store.put(last_batch)
    before = store.catalog.root.children("data")
    store.put(last_batch)
    assert (
        store.catalog.root.children("data") == before
    ), "a replayed batch adds nothing"
    for name in ("full", "lean"):
        assert_matches_full_rebuild(store.catalog.open(name), store.documents())


def test_refresh_backfills_missing_digests(spark, tmp_path):
    catalog = Catalog(spark, tmp_path)
    documents = make_untyped_docs(spark, {"a": {"body": "red"}, "b": {"body": "fox"}})
    catalog.create(TEXT_ONLY_SPEC, documents)
    assert [
        catalog.refresh(TEXT_ONLY_SPEC.name, documents, documents).n_segments
        for _ in range(2)
    ] == [2, 2]
    assert collect_sorted_rows(
        catalog.compact(TEXT_ONLY_SPEC.name).vocabulary(), "term", "df"
    ) == [("fox", 1), ("red", 1)]
    assert catalog.refresh(TEXT_ONLY_SPEC.name, documents, documents).n_segments == 1


def test_compare_detects_minimal_content_changes(spark):
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    original = {
        "body": "a",
        "note": None,
        "at": noon,
        "score": float("nan"),
        "raw": b"\0",
    }
    edits = {
        "same": {},
        "emptied": {"note": ""},
        "moved": {"body": None, "note": "a"},
        "later": {"at": noon + timedelta(microseconds=1)},
        "unknown": {"score": None},
        "longer": {"raw": b"\0\0"},
    }
    spec = replace(TEXT_ONLY_SPEC, content=True)
    schema = "doc_key string, body string, note string, at timestamp, score double, raw binary"

    def make_docs(rows):
        return indexing.build_docs(local_table(spark, rows, schema), [spec])

    saved_df = make_docs([(key, *original.values()) for key in (*edits, "deleted")])
    current_df = make_docs(
        [
            (key, *(original | edit).values())
            for key, edit in (edits | {"added": {}}).items()
        ]
    )
    stale_df, upserts_df, n_stale, n_upserts = changes.compare(
        saved_df, current_df, spec
    )
    changed_keys = set(edits) - {"same"}
    assert {row.doc_key for row in stale_df.collect()} == changed_keys | {"deleted"}
    assert {row.doc_key for row in upserts_df.collect()} == changed_keys | {"added"}
    assert n_stale == n_upserts == len(changed_keys) + 1


def test_compare_ignores_field_order(spark):
    doc = {"body": "red", "tags": "a"}
    saved_df, current_df = (
        indexing.build_docs(make_untyped_docs(spark, {"a": d}), [FULL_SPEC])
        for d in (doc, dict(reversed(doc.items())))
    )
    assert changes.compare(saved_df, current_df, FULL_SPEC)[2:] == (0, 0)
    assert changes.compare(saved_df.limit(0), current_df.limit(0), FULL_SPEC)[2:] == (
        0,
        0,
    )

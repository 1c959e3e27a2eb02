"""Tests that store writes and index builds avoid redundant work and that their cost does not grow with write history."""

import random
import re
from functools import partial

import pytest

from termloom import DocumentStore, IndexSpec, ScanIndex, Text
from termloom.operators import keyspace
from termloom.session import run_concurrently
from termloom.sources.scratch import local_table
from tests.event_log import capture_event_log
from tests.support import collect_sorted_rows

NO_CONTENT_SPEC = IndexSpec("lean", (Text("body"),), content=False)


def make_docs_with_word(spark, word, n_docs):
    return spark.range(0, n_docs, 1, 2).selectExpr(
        "'doc:' || id AS doc_key", f"'{word}' AS body"
    )


def count_plan_nodes(plan, node_type):
    """Count the nodes of the given type in a physical plan from the event log."""
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


def test_job_count_is_bounded_and_scans_grow_linearly_with_segments(spark, tmp_path):
    store = DocumentStore(spark, tmp_path / "store")
    store.put(make_docs_with_word(spark, "first", 400))
    store.create_index(NO_CONTENT_SPEC)
    with capture_event_log(spark, tmp_path / "events") as log:
        job_counts = []
        for n_docs in (350, 340, 330, 320, 310):
            store.put(make_docs_with_word(spark, f"upto{n_docs}", n_docs))
            job_counts.append(len(log.take("JobStart")))
        index = store.catalog.open(NO_CONTENT_SPEC.name)
        term_counts = collect_sorted_rows(index.postings().groupBy("term").count())
        [(_, plan)] = log.take_plans()

    assert term_counts == [
        ("first", 50),
        ("upto310", 310),
        *((f"upto{n}", 10) for n in (320, 330, 340, 350)),
    ]
    assert collect_sorted_rows(index.vocabulary(), "term", "df") == term_counts
    assert job_counts[-1] <= job_counts[1], job_counts
    assert index.n_segments == 6 and count_plan_nodes(plan, "Scan parquet") == 6 + 5


def test_building_index_without_content_scans_keyspace_once(spark, tmp_path):
    store = DocumentStore(spark, tmp_path / "store")
    store.put(make_docs_with_word(spark, "word", 100))
    with capture_event_log(spark, tmp_path / "events") as log:
        store.create_index(NO_CONTENT_SPEC)
        assert (
            sum(
                bool(re.search("ReadSchema: .*field_name", plan))
                for _, plan in log.take_plans()
            )
            == 1
        )
    assert collect_sorted_rows(
        store.catalog.open(NO_CONTENT_SPEC.name).vocabulary(), "term", "df"
    ) == [("word", 100)]


@pytest.mark.parametrize("fields", [None, [], ["a"], ["c", "a", "a", "absent"]])
def test_cells_to_documents_matches_sequential_replay(spark, tmp_path, fields):
    rng = random.Random(0)
    cells = [
        (f"key{n}", name, None, 0, "stored")
        for n in range(30)
        for name in rng.sample("abc", 2)
    ]
    for seq in range(150):
        key, names = f"key{rng.randrange(10, 50)}", rng.choices(
            "abc", k=rng.randrange(3)
        )
        cells += [(key, None, seq, 0, None)] * (rng.random() < 0.4)
        cells += [
            (key, name, seq, pair_no, f"value{rng.randrange(9)}")
            for pair_no, name in enumerate(names)
        ]
    replayed = {}
    for key, name, _, _, value in cells:
        replayed[key] = {**replayed.get(key, {}), name: value} if name else {}
    selected_fields = "abc" if fields is None else fields
    expected = {
        key: {name: doc[name] for name in selected_fields if name in doc}
        for key, doc in replayed.items()
        if doc
    }

    cells_df = local_table(
        spark, rng.sample(cells * 2, 2 * len(cells)), keyspace.CELL_SCHEMA
    )
    with capture_event_log(spark, tmp_path) as log:
        assert dict(keyspace.cells_to_documents(cells_df, fields).collect()) == expected
        [(_, plan)] = log.take_plans()
    assert count_plan_nodes(plan, "Exchange") == (2 if fields is None else 1)


def test_token_count_is_computed_once_under_concurrent_access(spark, tmp_path):
    index = ScanIndex(NO_CONTENT_SPEC, make_docs_with_word(spark, "two words", 100))
    with capture_event_log(spark, tmp_path) as log:
        assert (
            run_concurrently(spark, [partial(getattr, index, "n_tokens")] * 3)
            == [200] * 3
        )
        assert len(log.take_plans()) == 1

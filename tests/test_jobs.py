"""Validate every job with an exact result against its reference SQL, on sample and edge-case tables."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from inspect import signature

import pytest

from termloom import Catalog, SearchRequest, Table, find
from termloom.jobs.common_sql import UPDATED_KEYSPACE_CTES
from termloom.jobs.registry import JOBS
from tests.event_log import capture_event_log
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

REFERENCE_SQL = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
ALLOWED_UDF_OPERATORS = {"rerank_with_model": {"EvalPython"}}

RECORD_REJECT_REASONS = {"bad_key", "no_value"}
RADIUS_REJECT_REASONS = {"bad_centre", "bad_radius", "bad_unit", "negative_paging"}
REJECT_REASONS = {
    **dict.fromkeys(
        ("put_merge", "put_replace", "doc_encode", "city_index_lifecycle"),
        RECORD_REJECT_REASONS,
    ),
    "browse_updated_index": RECORD_REJECT_REASONS,
    **dict.fromkeys(
        ("apply_changes", "catalog_purge_reclaim", "temporary_indexes"),
        {"bad_op", *RECORD_REJECT_REASONS},
    ),
    **dict.fromkeys(
        ("search_nearby_batch", "search_places_batch"), RADIUS_REJECT_REASONS
    ),
    "search_tolerant_log": RADIUS_REJECT_REASONS - {"negative_paging"},
    "search_batch": {"no_index_name", "negative_paging"},
    "search_boolean_batch": {"negative_paging"},
    "index_catalog_build": {"no_index_name"},
    "match_stemmed": {"unsupported_language"},
    "sort_by": {"unsortable_field"},
}


class ConcurrentJobRuns:
    """Track jobs that run concurrently because each spends most of its time waiting when tables are small."""

    def __init__(self, inputs, folder, event_log):
        self._inputs = inputs
        self._folder = folder
        self._log = event_log
        self._steps = defaultdict(list)
        self.started = {}

    def run(self, name, tables):
        spark, data_dir = self._inputs[tables]
        spark.sparkContext.setJobDescription(f"{name} on {tables}")
        job_kwargs = (
            {"out_dir": self._folder / tables / name}
            if "out_dir" in signature(JOBS[name]).parameters
            else {}
        )
        return JOBS[name](spark, data_dir, **job_kwargs).toArrow()

    def rows(self, name, tables):
        return self.started[name, tables].result()

    def out_dir(self, name, tables):
        self.rows(name, tables)
        return self._folder / tables / name

    def unscalable_steps(self, name, tables):
        """Return a list of unscalable operators for each query the job ran, including checkpoints and table writes."""
        for description, plan in self._log.take_plans():
            self._steps[description].append(
                [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
            )
        return self._steps[f"{name} on {tables}"]


@pytest.fixture(scope="module")
def inputs(spark, large_scale_spark, sample_dir, odd_dir):
    return {"sample": (spark, sample_dir), "odd": (large_scale_spark, odd_dir)}


@pytest.fixture(scope="module")
def runs(request, spark, inputs, tmp_path_factory):
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    folder = tmp_path_factory.mktemp("jobs")
    pool = ThreadPoolExecutor(6)
    with capture_event_log(spark, folder / "events") as event_log:
        runs = ConcurrentJobRuns(inputs, folder, event_log)
        for case in dict.fromkeys(
            (params["name"], params["tables"]) for params in selected_params
        ):
            runs.started[case] = pool.submit(runs.run, *case)
        yield runs
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", list(reversed(REFERENCE_SQL)))
def test_job_matches_reference_sql(runs, inputs, name, tables):
    actual = runs.rows(name, tables)
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(inputs[tables][1], REFERENCE_SQL[name]))
    ops_per_query = runs.unscalable_steps(name, tables)
    assert ops_per_query and {
        op for ops in ops_per_query for op in ops
    } == ALLOWED_UDF_OPERATORS.get(name, set())


@pytest.mark.parametrize(("name", "tables"), [(name, "odd") for name in REJECT_REASONS])
def test_rejected_rows_are_quarantined_once_with_reason(spark, runs, name, tables):
    rejects = Table(spark, runs.out_dir(name, tables) / "rejects").read().collect()
    assert {row.reason for row in rejects} == REJECT_REASONS[name]
    assert len({row[0] for row in rejects}) == len(rejects)


@pytest.mark.parametrize(
    ("name", "tables", "keyspace"),
    [
        ("index_catalog_build", "sample", "hash_fields"),
        ("index_refresh", "sample", "written"),
    ],
)
def test_saved_indexes_return_complete_documents(
    spark, runs, sample_dir, name, tables, keyspace
):
    expected_docs = defaultdict(dict)
    for field in run_sql(
        sample_dir, f"WITH {UPDATED_KEYSPACE_CTES} FROM {keyspace}"
    ).to_pylist():
        expected_docs[field["doc_key"]][field["field_name"]] = field["field_value"]
    catalog = Catalog(spark, runs.out_dir(name, tables) / "catalog")
    hits = [
        row
        for index_name in catalog.names()
        for row in find(catalog.open(index_name), SearchRequest(scorer=None)).collect()
    ]
    assert hits and all(row.doc == expected_docs[row.doc_key] for row in hits)


@pytest.mark.parametrize(("name", "tables"), [("catalog_purge_reclaim", "sample")])
def test_purge_reports_dropped_indexes_and_leaves_no_orphaned_data(
    spark, runs, name, tables
):
    out_dir = runs.out_dir(name, tables)
    assert collect_sorted_rows(Table(spark, out_dir / "dropped").read()) == [
        ("drafts", False),
        ("expired", False),
    ]
    assert (
        Catalog(spark, out_dir / "catalog").unused_folders()
        == Table(spark, out_dir / "cells").unused_folders()
        == []
    )


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert set(JOBS) - set(REFERENCE_SQL) == {
        "index_size_estimate",
        "learn_scorer",
        "match_phonetic",
        "search_query_log",
        "search_top_approx",
        "stop_word_candidates",
        "total_hits_estimate",
    }

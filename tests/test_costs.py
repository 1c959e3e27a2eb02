"""The number of records read and materialized must scale with the request, not with the collection size."""

import random
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc, expr, lit

from termloom import (
    Catalog,
    DocumentStore,
    Geo,
    IndexSpec,
    Numeric,
    Places,
    ScanIndex,
    SearchRequest,
    Text,
    run_searches,
    search,
)
from termloom.operators.ranking import Paginator
from termloom.sources.scratch import local_table
from tests.event_log import capture_event_log
from tests.support import collect_keys, collect_sorted_rows

SPEC = IndexSpec("docs", (Text("body"), Numeric("size", sortable=True)))


def make_numbered_docs(spark, n_docs):
    """Generate documents that all contain "common", with "even" in every second and "rare" in every hundredth."""
    body_expr = "concat_ws(' ', 'common', IF(id % 2 = 0, 'even', NULL), IF(id % 100 = 0, 'rare', NULL), 'own' || id) AS body"
    return spark.range(n_docs).selectExpr(
        "format_string('doc:%05d', id) AS doc_key", body_expr, "id AS size"
    )


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record every DataFrame checkpointed during the test."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpointed_dfs


def collect_checkpointed_keys(checkpoints):
    return [
        key for df in checkpoints if "doc_key" in df.columns for key in collect_keys(df)
    ]


@pytest.fixture(scope="module")
def catalog_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("catalog")
    Catalog(spark, folder).create(SPEC, make_numbered_docs(spark, 1000).repartition(3))
    return folder


def test_single_write_read_cost_is_stable_at_10x_store_size(spark, tmp_path):
    records_read = []
    for n_docs in (5_000, 50_000):
        store = DocumentStore(spark, tmp_path / str(n_docs))
        store.put(make_numbered_docs(spark, n_docs))
        store.create_index(SPEC)
        store.create_index(replace(SPEC, name="lean", content=False))
        with capture_event_log(spark, tmp_path / f"events-{n_docs}") as log:
            store.put(
                local_table(
                    spark, [("doc:00300", "changed")], "doc_key string, body string"
                )
            )
            records_read.append(log.take_records_read())
        for index in map(store.catalog.open, ("docs", "lean")):
            doc_freqs = index.vocabulary().filter(
                "term IN ('rare', 'own300', 'changed')"
            )
            assert collect_sorted_rows(doc_freqs, "term", "df") == [
                ("changed", 1),
                ("rare", n_docs // 100 - 1),
            ]
    assert (
        0 < records_read[1] < 2 * records_read[0] and records_read[1] < 5_000
    ), records_read


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    """Return stores keyed by size, each loaded with unsorted keys and indexed with and without stored content."""
    stores = {
        n_docs: DocumentStore(spark, tmp_path_factory.mktemp("store"))
        for n_docs in (20_000, 200_000)
    }
    for n_docs, store in stores.items():
        store.put(make_numbered_docs(spark, n_docs).repartition(5))
        store.create_index(SPEC)
        store.create_index(replace(SPEC, name="lean", content=False))
    return stores


@pytest.mark.parametrize("spacing", ["clustered", "scattered"])
def test_batch_write_read_cost_is_stable_at_10x_store_size(
    spark, stores, tmp_path, spacing
):
    records_read = []
    for n_docs, store in stores.items():
        doc_ids = (
            range(7000, 8000)
            if spacing == "clustered"
            else random.Random(0).sample(range(n_docs), 1000)
        )
        with capture_event_log(spark, tmp_path / f"events-{n_docs}") as log:
            store.put(
                local_table(
                    spark,
                    [(f"doc:{n:05d}", spacing) for n in doc_ids],
                    "doc_key string, body string",
                )
            )
            records_read.append(log.take_records_read())
        for index in map(store.catalog.open, ("docs", "lean")):
            doc_freqs = dict(
                index.vocabulary()
                .filter("NOT startswith(term, 'own')")
                .select("term", "df")
                .collect()
            )
            assert doc_freqs[spacing] == 1000
            assert (
                sum(
                    doc_freqs.get(term, 0)
                    for term in ("common", "clustered", "scattered")
                )
                == index.n_docs
                == n_docs
            )
    assert 0 < records_read[1] < 2 * records_read[0], records_read


def test_write_outside_index_prefix_adds_no_segment(spark, tmp_path):
    store = DocumentStore(spark, tmp_path)
    store.create_index(replace(SPEC, prefixes=("town:",)))
    store.put(make_numbered_docs(spark, 3))
    assert store.catalog.open(SPEC.name).n_segments == 1


@pytest.mark.parametrize("saved", [True, False])
def test_search_materializes_only_documents_with_all_required_terms(
    spark, catalog_folder, checkpoints, saved
):
    index = (
        Catalog(spark, catalog_folder).open(SPEC.name)
        if saved
        else ScanIndex(SPEC, make_numbered_docs(spark, 1000))
    )
    assert collect_keys(search(index, SearchRequest("even rare @size:[0 150]"))) == [
        "doc:00000",
        "doc:00100",
    ]
    assert all(key.endswith("00") for key in collect_checkpointed_keys(checkpoints))


def test_key_and_prefix_filters_are_pushed_down(
    spark, catalog_folder, checkpoints, tmp_path
):
    index = Catalog(spark, catalog_folder).open(SPEC.name)
    with capture_event_log(spark, tmp_path) as log:
        assert collect_keys(
            search(index, SearchRequest("comm*", in_keys=["doc:00007"]))
        ) == ["doc:00007"]
        pushed_filters = [
            line
            for _, plan in log.take_plans()
            for line in re.findall("PushedFilters: .*", plan)
        ]
    assert set(collect_checkpointed_keys(checkpoints)) == {"doc:00007"}
    assert any("StringStartsWith(term,comm)" in line for line in pushed_filters)
    assert any(
        "In(term" in line and "EqualTo(doc_key,doc:00007)" in line
        for line in pushed_filters
    )
    for file in index.docs.inputFiles():
        keys = pq.read_table(file)["doc_key"].to_pylist()
        assert keys == sorted(keys)


def test_large_index_search_starts_from_most_selective_term(
    large_scale_spark, catalog_folder, checkpoints
):
    index = Catalog(large_scale_spark, catalog_folder).open(SPEC.name)
    assert (
        search(
            index, SearchRequest("common rare -own0", verbatim=True, return_fields=())
        )
        .first()
        .total
        == 9
    )
    assert [df.count() for df in checkpoints if df.columns == ["doc_key"]] == [10]


def test_match_all_searches_materialize_only_requested_pages(
    spark, catalog_folder, checkpoints
):
    options = [
        "IF(id % 2 = 0, 'size', NULL) AS sort_field",
        "true AS sort_desc",
        "int(id % 7) AS page_offset",
    ]
    searches = spark.range(1000).selectExpr(
        "id AS query_id", "int(id) AS slop", "2 AS page_size", *options
    )
    pages = run_searches(
        Catalog(spark, catalog_folder).open(SPEC.name), searches, returnable=["body"]
    ).pages
    query_ranks = [(n, n % 7 + position) for n in range(1000) for position in (1, 2)]
    expected = [
        (n, rank, f"doc:{rank - 1 if n % 2 else 1000 - rank:05d}", 1000)
        for n, rank in query_ranks
    ]
    assert collect_sorted_rows(
        pages, "query_id", "place", "doc_key", "total"
    ) == sorted(expected, key=repr)
    n_distinct_page_rows = 2 * 7 * 2
    assert (
        len(collect_checkpointed_keys(checkpoints))
        == len(expected) + n_distinct_page_rows
    )


def test_exclusion_only_searches_share_one_document_scan(
    spark, catalog_folder, tmp_path
):
    options = [
        "'rare own' || id AS exclude_text",
        "IF(id % 2 = 0, 'size', NULL) AS sort_field",
        "true AS sort_desc",
    ]
    searches = spark.range(1000).selectExpr(
        "id AS query_id", "1 AS page_offset", "2 AS page_size", *options
    )
    with capture_event_log(spark, tmp_path) as log:
        pages = run_searches(
            Catalog(spark, catalog_folder).open(SPEC.name),
            searches,
            returnable=["body"],
        ).pages
        actual = collect_sorted_rows(pages, "query_id", "place", "doc_key", "total")
        task_metrics = [task["Task Metrics"] for task in log.take("TaskEnd")]
    expected = []
    for n in range(1000):
        hits = sorted(
            (doc_id for doc_id in range(1000) if doc_id != n and doc_id % 100),
            reverse=n % 2 == 0,
        )
        expected += [
            (n, rank, f"doc:{hits[rank - 1]:05d}", len(hits)) for rank in (2, 3)
        ]
    assert actual == sorted(expected, key=repr)
    records_read = (
        m["Input Metrics"]["Records Read"]
        + m["Shuffle Read Metrics"]["Total Records Read"]
        for m in task_metrics
    )
    assert sum(records_read) < 200_000


def test_deep_pagination_fully_sorts_only_the_affected_query(spark, checkpoints):
    hits = spark.range(40_000).selectExpr("id % 2 AS query_id", "id AS doc_key")
    requests = [(1, 0, 15_000, 1), (2, 1, 0, 1), (3, 1, 500, 1)]
    paginator = Paginator(
        local_table(
            spark,
            requests,
            "request_id int, query_id long, page_offset int, page_size int",
        )
    )
    pages_df = paginator.deal(paginator.rank(hits, [asc("doc_key")]))
    assert collect_sorted_rows(pages_df, "request_id", "doc_key", "total") == [
        (1, 30_000, 20_000),
        (2, 1, 20_000),
        (3, 1001, 20_000),
    ]
    assert {key for key in collect_checkpointed_keys(checkpoints) if key % 2} == {
        1,
        1001,
    }


def test_identical_radius_queries_are_deduplicated_and_use_one_grid_level(
    spark, checkpoints
):
    places = make_numbered_docs(spark, 300).withColumn(
        "spot", expr("'10,' || (50 + size / 1000)")
    )
    index = ScanIndex(replace(SPEC, fields=(*SPEC.fields, Geo("spot"))), places)
    geo_expr = "named_struct('lon', 10d, 'lat', 50d, 'radius', 1d, 'unit', 'km') AS geo"
    requests = spark.range(600).selectExpr(
        "id AS request_id", geo_expr, "int(id % 3) AS page_offset", "1 AS page_size"
    )
    pages = Places(index, "spot", "size").pages(
        requests.withColumn("least", lit(0)), "least"
    )
    assert collect_sorted_rows(pages.groupBy("doc_key", "total").count()) == [
        (f"doc:0000{n}", 9, 200) for n in (6, 7, 8)
    ]
    [grid_cells_df] = [df for df in checkpoints if "min_x" in df.columns]
    assert grid_cells_df.select("bits").distinct().count() == 1
    assert sum(df.count() for df in checkpoints if "action" in df.columns) <= 8

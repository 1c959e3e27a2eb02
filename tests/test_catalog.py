"""Tests for saved tables and indexes: atomic commits, refreshes and file layout."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from termloom import Catalog, ScanIndex, SearchRequest, Table, find
from termloom.errors import (
    ConcurrentWrite,
    IndexExists,
    InvalidRequest,
    UnknownIndex,
    UnknownTable,
)
from termloom.sources.files import Folder
from termloom.sources.selection import TermFilter
from termloom.sources.tables import VersionSnapshot, find_compaction_start
from tests.support import get_physical_plan, collect_sorted_rows
from tests.towns import PLAIN_SPEC, ROWS, SPEC, towns


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, tmp_path)


def with_failing_column(df, column):
    """Return the DataFrame with a column that raises an error when evaluated."""
    return df.repartition(2).withColumn(column, raise_error("stopped").cast("string"))


def collect_index_contents(index):
    postings = index.postings()
    return (
        collect_sorted_rows(index.docs, "doc_key", "size"),
        collect_sorted_rows(postings, *sorted(postings.columns)),
        collect_sorted_rows(index.vocabulary()),
        index.n_docs,
        index.n_tokens,
    )


def test_table_supports_self_overwrite_and_survives_failed_write(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(UnknownTable):
        table.read()
    initial_df = table.overwrite(spark.range(2))
    table.overwrite(initial_df.selectExpr("id + 10 AS id"))
    with pytest.raises(PySparkException):
        table.overwrite(with_failing_column(table.read(), "id"))
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]
    assert collect_sorted_rows(initial_df) == [(0,), (1,)]
    assert table.unused_folders()
    assert not any(
        folder in file
        for folder in table.unused_folders()
        for file in table.read().inputFiles()
    )


def test_append_is_idempotent_and_segments_are_compacted(large_scale_spark, tmp_path):
    table = Table(large_scale_spark, tmp_path)
    for start in (0, 2, 2, 4):
        table.append_new(large_scale_spark.range(start, start + 3), "id")
        table.tidy()
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(7)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_compaction_merges_small_segments_without_large_base():
    assert find_compaction_start([1000, 10, 10, 10]) == 1
    assert find_compaction_start([1000, 300, 10, 10]) == 2
    assert find_compaction_start([1000, 400, 100, 10]) == 0


def test_second_concurrent_commit_fails(spark, tmp_path):
    first = VersionSnapshot(Folder(spark, tmp_path), "versions")
    second = VersionSnapshot(Folder(spark, tmp_path), "versions")
    first.succeed_with({"by": "first"})
    with pytest.raises(ConcurrentWrite):
        second.succeed_with({"by": "second"})
    assert VersionSnapshot(Folder(spark, tmp_path), "versions").state == {"by": "first"}


def test_index_lifecycle(spark, catalog):
    assert not catalog.exists("towns")
    catalog.create(SPEC, towns(spark))
    assert catalog.open("towns").spec == SPEC
    assert collect_index_contents(catalog.open("towns")) == collect_index_contents(
        ScanIndex(SPEC, towns(spark))
    )
    with pytest.raises(IndexExists):
        catalog.create(SPEC, towns(spark))
    assert catalog.unused_folders() == []
    assert (
        catalog.create(replace(SPEC, prefixes=()), towns(spark), rebuild=True).n_docs
        == 5
    )

    catalog.drop("towns")
    assert catalog.names() == []
    for action in (catalog.open, catalog.drop):
        with pytest.raises(UnknownIndex):
            action("towns")
    with pytest.raises(InvalidRequest):
        catalog.open("")


def test_failed_rebuild_or_refresh_preserves_existing_index(spark, catalog):
    before = collect_index_contents(catalog.create(PLAIN_SPEC, towns(spark)))
    failing_df = with_failing_column(towns(spark), "about")
    with pytest.raises(PySparkException):
        catalog.create(replace(PLAIN_SPEC, content=False), failing_df, rebuild=True)
    with pytest.raises(PySparkException):
        catalog.refresh("plain", towns(spark), failing_df)
    assert collect_index_contents(catalog.open("plain")) == before


@pytest.mark.parametrize("details", [{}, {"frequencies": False, "content": False}])
def test_incremental_refreshes_match_full_rebuild(large_scale_spark, tmp_path, details):
    spark = large_scale_spark
    spec = replace(PLAIN_SPEC, filter="size IS NOT NULL", **details)
    catalog = Catalog(spark, tmp_path)
    rows_by_key = {row[0]: row for row in ROWS}
    rows_by_key.update(
        {
            f"town:n{n}": (f"town:n{n}", "Filler", f"word{n} " * 3, None, n, None, None)
            for n in range(300)
        }
    )
    catalog.create(spec, towns(spark, rows_by_key.values()))
    for changes in (
        {
            "town:1": ("Newport", "new new boats", 1),
            "town:9": ("Ninth", "old", 9),
            "farm:1": ("Barn", "hay", 1),
        },
        {
            "town:2": None,
            "town:9": ("Ninth", "left the filter", None),
            "town:unknown": None,
        },
        {
            "town:2": ("Back", "again", 2),
            "town:3": ("Highpass", "entered the filter", 3),
        },
    ):
        for key, change in changes.items():
            rows_by_key[key] = change and (
                key,
                change[0],
                change[1],
                None,
                change[2],
                None,
                None,
            )
        documents = towns(spark, filter(None, rows_by_key.values()))
        refreshed = catalog.refresh(
            spec.name, towns(spark, [(key, *[None] * 6) for key in changes]), documents
        )
    expected = collect_index_contents(ScanIndex(spec, documents))
    assert refreshed.n_segments <= 2
    assert collect_index_contents(catalog.open(spec.name)) == expected
    assert catalog.compact(spec.name).n_segments == 1
    assert collect_index_contents(catalog.open(spec.name)) == expected


def test_batch_built_indexes_match_individual_builds_and_drop_independently(
    spark, catalog
):
    farms_spec = replace(
        PLAIN_SPEC,
        name="farms/.. 100%",
        prefixes=("farm:",),
        fields=PLAIN_SPEC.fields[::-1],
    )
    specs = [SPEC, farms_spec, replace(SPEC, name="empty", prefixes=("city:",))]
    catalog.create_all(specs, towns(spark))
    catalog.drop("towns")
    assert catalog.names() == ["empty", farms_spec.name]
    for spec in specs[1:]:
        assert collect_index_contents(
            catalog.open(spec.name)
        ) == collect_index_contents(ScanIndex(spec, towns(spark)))
    hits = find(
        catalog.open(farms_spec.name), SearchRequest("@name:harbour @size:[5 5]")
    )
    assert collect_sorted_rows(hits, "name") == [("Harbour Farm",)]


def test_purge_deletes_index_and_its_documents(spark, catalog, tmp_path):
    catalog.create(PLAIN_SPEC, towns(spark))
    assert collect_sorted_rows(
        catalog.purge("plain", towns(spark), Table(spark, tmp_path / "left")), "doc_key"
    ) == [("farm:1",)]
    assert not catalog.exists("plain")


def test_reduced_index_does_not_persist_omitted_columns(spark, catalog):
    omitted = ("positions", "field_identity", "frequencies", "content")
    reduced_index = catalog.save(
        ScanIndex(PLAIN_SPEC, towns(spark)).without(*omitted, name="small")
    )
    assert not {"positions", "field_tf", "tf"} & set(
        spark.read.parquet(*reduced_index.postings().inputFiles()).columns
    )
    assert not {"name", "about"} & set(
        spark.read.parquet(*reduced_index.docs.inputFiles()).columns
    )
    assert collect_sorted_rows(
        find(reduced_index, SearchRequest("boats", scorer=None))
    ) == [("town:1", 900), ("town:2", 20_000)]


def test_term_filter_is_pushed_down_and_prunes_partitions(large_scale_spark, tmp_path):
    rows = [
        (f"town:{n}", f"name{n}", "harbour", None, n, None, None) for n in range(200)
    ]
    index = Catalog(large_scale_spark, tmp_path).create(
        PLAIN_SPEC, towns(large_scale_spark, rows)
    )
    postings = index.postings(TermFilter(listed=("name7", "ünknown"))).select("doc_key")
    plan = get_physical_plan(postings)
    assert "PushedFilters: [In(term" in plan
    assert len(postings.inputFiles()) <= 2 < len(index.postings().inputFiles())
    assert index.postings(TermFilter(listed=())).isEmpty()
    assert "positions" not in plan
    assert collect_sorted_rows(postings) == [("town:7",)]
    for file in index.postings().inputFiles():
        terms = pq.read_table(file)["term"].to_pylist()
        assert terms == sorted(terms)

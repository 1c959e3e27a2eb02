"""Tests for storage reclamation and the files it must preserve, using synthetic documents."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termloom import DocumentStore, IndexSpec, SearchRequest, Table, Text
from termloom.jobs.indexes import catalog_purge_reclaim
from termloom.jobs.indexes_sql import CATALOG_PURGE_RECLAIM
from termloom.sources import files
from termloom.sources.files import Folder
from termloom.sources.scratch import local_table
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def is_on_disk(word: str, folder: Path) -> bool:
    return any(
        word in str(pq.ParquetFile(file).read().to_pylist())
        for file in folder.rglob("*.parquet")
    )


def test_purged_content_is_deleted_after_grace_period(spark, tmp_path):
    store = DocumentStore(spark, tmp_path)
    store.put(
        local_table(
            spark,
            [("old:1", "obsolete"), ("new:1", "current")],
            "doc_key string, body string",
        )
    )
    store.create_indexes(
        [
            IndexSpec("all", (Text("body"),)),
            IndexSpec("old", (Text("body"),), prefixes=("old:",)),
        ]
    )
    reader = store.catalog.open("all")
    store.drop_index("old", purge=True)

    assert store.reclaim(timedelta(hours=1)) == ([], [])
    assert reader.docs.count() == 2 and is_on_disk("obsolete", tmp_path)

    removed, skipped = store.reclaim(timedelta(0))
    assert removed and not skipped and not is_on_disk("obsolete", tmp_path)
    assert collect_sorted_rows(store.fields()) == [("new:1", "body", "current")]
    assert collect_sorted_rows(
        store.search("all", SearchRequest("current | obsolete")).page, "doc"
    ) == [({"body": "current"},)]


def test_reclaim_removes_only_folders_from_current_run(spark, tmp_path):
    table = Table(spark, tmp_path)
    other_run_dir = tmp_path / "data" / "of-another-run"
    for n_rows in (1, 2):
        table.overwrite(spark.range(n_rows))
    other_run_dir.mkdir()
    removed, skipped = table.reclaim(timedelta(0))
    assert len(removed) == 1 and not Path(removed[0]).exists()
    assert skipped == [str(other_run_dir)] == table.unused_folders()
    assert not any(
        Folder(spark, tmp_path).remove_own(name)
        for name in ("versions", "data", "", "..")
    )
    assert table.read().count() == 2


def test_purge_resumed_by_new_process_reports_orphaned_folders(
    spark, odd_dir, tmp_path, monkeypatch
):
    def crash(store, grace):
        raise RuntimeError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(DocumentStore, "reclaim", crash)
        catalog_purge_reclaim(spark, odd_dir, tmp_path)
    # Simulate a restart: this set is the process's only record of the folders it owns.
    monkeypatch.setattr(files, "_OWN_FOLDERS", set())
    with pytest.warns(UserWarning, match="incomplete"):
        result_df = catalog_purge_reclaim(spark, odd_dir, tmp_path)
    assert_same_rows(result_df.toArrow(), run_sql(odd_dir, CATALOG_PURGE_RECLAIM))
    unused = DocumentStore(spark, tmp_path).unused_folders()
    reported = dict(Table(spark, tmp_path / "left_behind").read().collect())
    assert unused and reported == dict.fromkeys(unused, "other_run")

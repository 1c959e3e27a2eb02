"""Bulk index builds and writes avoid redundant work. Test data is synthetic."""

import pytest

from termloom import DocumentStore, settings
from termloom.operators import indexing
from termloom.sources.files import Folder
from termloom.sources.layout import TableFiles, SortLayout
from termloom.spec import IndexSpec, Text
from tests.event_log import capture_event_log
from tests.support import collect_sorted_rows

FIELDS = (Text("title"), Text("body"))


def make_seeded_store(spark, folder, n_docs, n_fields):
    store = DocumentStore(spark, folder / "store")
    store.seed(
        spark.range(n_docs * n_fields).selectExpr(
            f"concat('note:', id DIV {n_fields}) AS doc_key",
            f"IF(id % {n_fields} = 0, 'body', concat('field', id % {n_fields})) AS field_name",
            "'old words' AS field_value",
        )
    )
    return store


def test_creating_multiple_content_indexes_scans_keyspace_once(spark, tmp_path):
    store = make_seeded_store(spark, tmp_path, 20, 2)
    with capture_event_log(spark, tmp_path / "events") as log:
        store.create_indexes(
            [
                IndexSpec("first", FIELDS),
                IndexSpec("second", FIELDS, prefixes=("note:1",)),
            ]
        )
        n_scans = sum("pair_no" in plan for _, plan in log.take_plans())
    assert n_scans == 1 and [
        store.catalog.open(name).n_docs for name in ("first", "second")
    ] == [20, 11]


@pytest.mark.parametrize(
    "details",
    [{}, {"frequencies": False}, {"field_identity": False, "positions": False}],
)
def test_vocabulary_from_term_counts_matches_vocabulary_from_postings(spark, details):
    spec = IndexSpec("notes", FIELDS, language_field="lang", **details)
    rows = [
        ("a", "Red red the", "red Blue blue", None),
        ("b", None, "blue", "english"),
        ("c", None, None, None),
        ("d", "the", "", None),
        ("e", "山水山水", "山", "chinese"),
    ]
    source_df = spark.createDataFrame(
        rows, "doc_key string, title string, body string, lang string"
    )
    docs = indexing.build_docs(source_df, [spec])
    expected = indexing.build_vocabulary(indexing.build_postings(docs, [spec]), [spec])
    assert collect_sorted_rows(
        indexing.merge_vocabularies(
            indexing.count_terms_from_documents(docs, spec), [spec]
        )
    ) == collect_sorted_rows(expected)


def test_bulk_write_shuffles_documents_instead_of_field_rows(spark, tmp_path):
    session = spark.newSession()
    n_docs = 600
    n_fields = 100
    session.conf.set(settings.BROADCAST_BYTES.key, -1)
    store = make_seeded_store(session, tmp_path, n_docs, n_fields)
    store.create_index(IndexSpec("notes", FIELDS, content=False))
    updates_df = session.range(0, n_docs, 2).selectExpr(
        "concat('note:', id) AS doc_key", "'new words' AS body"
    )
    with capture_event_log(session, tmp_path / "events") as log:
        store.put(updates_df)
        shuffle_metrics = [
            task["Task Metrics"]["Shuffle Write Metrics"]
            for task in log.take("TaskEnd")
        ]
    doc_freqs = collect_sorted_rows(
        store.catalog.open("notes").vocabulary(), "term", "df"
    )
    assert doc_freqs == [("new", 300), ("old", 300), ("words", 600)]
    assert (
        sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)
        < n_docs * n_fields / 4
    )


def test_zone_map_is_built_without_sort_aggregate(large_scale_spark, tmp_path):
    root = Folder(large_scale_spark, str(tmp_path / "table"))
    df = large_scale_spark.range(200).selectExpr("concat('note:', id) AS doc_key")
    with capture_event_log(large_scale_spark, tmp_path / "events") as log:
        files, _ = TableFiles.write(
            root, df, SortLayout("doc_key", first_number=0), 200
        )
        assert not any("SortAggregate" in plan for _, plan in log.take_plans())
    zone_map = files.zone_map(root)
    for key, path in (
        files.read(root).select("doc_key", "_metadata.file_path").collect()
    ):
        [matched_file] = zone_map.touching([(key, key)]).files
        assert path.endswith(matched_file)

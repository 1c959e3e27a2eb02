"""Tests for document encoding, decoding and the document store, using synthetic town data."""

import pytest

from termloom import (
    DocumentStore,
    Highlight,
    IndexSpec,
    Numeric,
    SearchRequest,
    Table,
    Tag,
    Text,
)
from termloom.errors import InvalidDefinition, UnknownIndex
from termloom.jobs import documents
from termloom.operators.codec import decode_maps, decode_typed, encode_records
from termloom.sources.scratch import local_table
from tests.support import collect_keys, collect_sorted_rows, run_sql

KEYSPACE_SCHEMA = "doc_key string, field_name string, field_value string"


def test_decoding_applies_schema_and_ignores_extra_fields(spark):
    stored = {
        "name": "Ely",
        "founded": "673",
        "open": "true",
        "area": "59.25",
        "wards": "4",
        "extra": "0",
    }
    fields_df = local_table(
        spark, [("town:1", *field) for field in stored.items()], KEYSPACE_SCHEMA
    )
    schema = "name string, since long, open boolean, area float, wards array<int>, missing int, hidden string"
    field_mapping = {"since": "founded", "hidden": None}
    assert collect_sorted_rows(decode_maps(fields_df)) == [("town:1", stored)]
    assert collect_sorted_rows(decode_typed(fields_df, schema, field_mapping)) == [
        ("town:1", "Ely", 673, True, 59.25, None, 0, None)
    ]
    assert collect_sorted_rows(decode_typed(fields_df, "missing int", zeros=False)) == [
        ("town:1", None)
    ]


def test_codec_round_trips_all_supported_types(spark):
    schema = "a string, b boolean, c tinyint, d smallint, e int, f long, g float, h double, i decimal(20, 0)"
    record = """struct('' a, false b, -128y c, 1s d, 0 e, -9223372036854775808 f, 0.1f g, 1e300d h,
                       18446744073709551615 i, array(1) skipped) AS value"""
    records_df = spark.range(1).selectExpr("'k' AS doc_key", record)
    decoded_df = decode_typed(encode_records(records_df, "value"), schema, zeros=False)
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        records_df.select("doc_key", "value.*").drop("skipped")
    )


def test_codec_rejects_unsupported_document_types(spark):
    with pytest.raises(InvalidDefinition):
        encode_records(spark.range(1), "id")
    with pytest.raises(InvalidDefinition):
        decode_typed(local_table(spark, [], KEYSPACE_SCHEMA), "map<string, bigint>")


def test_store_updates_indexes_on_every_write(spark, tmp_path):
    store = DocumentStore(spark, tmp_path)
    fields = (Text("name", weight=2), Tag("tags"), Numeric("population", sortable=True))
    store.create_index(IndexSpec("towns", fields, prefixes=("town:",)))
    rows = [
        ("town:1", "Old Harbour", "sea,old", 900),
        ("farm:1", "Harbour Farm", None, 5),
        ("", "Keyless", None, 1),
    ]
    rejected_df = store.put(
        local_table(
            spark, rows, "doc_key string, name string, tags string, population long"
        )
    )
    assert collect_sorted_rows(rejected_df, "name") == [("Keyless",)]

    def make_untyped_df(key, **values):
        return local_table(
            spark,
            [(key, list(values.items()))],
            "doc_key string, doc map<string, string>",
        )

    store.put(make_untyped_df("town:1", population="901"))
    total, page_df = store.search(
        "towns",
        SearchRequest("harbours", highlight=Highlight()),
        "name string, population int",
    )
    assert (total, collect_sorted_rows(page_df, "doc_key", "doc")) == (
        1,
        [("town:1", ("Old <b>Harbour</b>", 901))],
    )

    store.put(make_untyped_df("town:1", name="Newport"), override=True)
    total, page_df = store.search(
        "towns", SearchRequest("newport -@tags:{sea}", offset=5)
    )
    assert (total, page_df.count()) == (1, 0)

    store.drop_index("towns", purge=True)
    assert not store.index_exists("towns")
    assert collect_keys(store.documents()) == ["farm:1"]
    with pytest.raises(UnknownIndex):
        store.drop_index("towns")
    store.delete(store.documents())
    assert store.fields().isEmpty()


def test_each_write_is_routed_to_exactly_one_table(spark, odd_dir, tmp_path):
    documents.write_rejects(spark, odd_dir, tmp_path)
    tables = [Table(spark, tmp_path / name) for name in ("valid_writes", "rejects")]
    output_seqs = [row.seq for table in tables for row in table.read().collect()]
    assert (
        sorted(output_seqs)
        == run_sql(odd_dir, "SELECT DISTINCT seq FROM doc_writes ORDER BY seq")[
            "seq"
        ].to_pylist()
    )


def test_rejects_null_document_without_deleting_existing_fields(spark, tmp_path):
    store = DocumentStore(spark, tmp_path)
    schema = "doc_key string, doc map<string, string>"
    store.put(local_table(spark, [("k", [("a", "1")])], schema))
    assert collect_sorted_rows(
        store.put(local_table(spark, [("k", None)], schema), override=True)
    ) == [("k", None)]
    assert collect_sorted_rows(store.fields()) == [("k", "a", "1")]

"""Upserts and deletes for typed document tables: one row per ``doc_key``, with null for absent fields.

Changes arrive as records ``(record_id, doc_key, <value struct>)``. ``record_id`` orders the records for a
key, so arrival order and duplicate rows do not affect the result. Records are reduced per key with partial
aggregation before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from termloom.functions.expressions import any_of, quote_identifier
from termloom.operators.rejects import ValidationResult, validate_rows, is_key_missing


def validate_records(records: DataFrame, value_col: str) -> ValidationResult:
    """Reject records without a key (``bad_key``) or without a value (``no_value``)."""
    return validate_rows(
        records,
        "record_id",
        {"bad_key": is_key_missing(), "no_value": col(value_col).isNull()},
    )


def merge_records(
    documents: DataFrame, records: DataFrame, value_col: str
) -> DataFrame:
    """Upsert field by field, taking each field's latest non-null value and preserving omitted fields."""
    versioned = documents_to_versioned(documents).unionByName(
        records_to_versioned(records, value_col, field_names(documents))
    )
    return versioned_to_documents(get_latest_fields(versioned)).drop("last_record_id")


def replace_records(
    documents: DataFrame, records: DataFrame, value_col: str
) -> DataFrame:
    """Upsert whole documents, replacing each stored document with the latest record for its key."""
    fields = field_names(documents)
    value_struct = struct(*(col(value_col)[name].alias(name) for name in fields))
    latest = records.groupBy("doc_key").agg(
        max_by(value_struct, "record_id").alias("given")
    )
    unchanged = documents.join(
        records.select("doc_key").distinct(), "doc_key", "left_anti"
    )
    return unchanged.unionByName(latest.select("doc_key", "given.*")).filter(
        _any_not_null(fields)
    )


def delete_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove all rows, typed or untyped, whose ``doc_key`` appears in ``keys``."""
    return documents.join(keys.select("doc_key").distinct(), "doc_key", "left_anti")


def field_names(documents: DataFrame) -> list[str]:
    return [
        name for name in documents.columns if name not in ("doc_key", "last_record_id")
    ]


def records_to_versioned(
    records: DataFrame, value_col: str, fields: Sequence[str]
) -> DataFrame:
    """Convert records to versioned rows, where each non-null field is a ``struct<record_id, value>``.

    Versioned rows can be unioned and reduced with ``get_latest_fields`` in any order and any number of times.
    """
    return _with_field_versions(
        records, col("record_id"), {name: col(value_col)[name] for name in fields}
    )


def documents_to_versioned(documents: DataFrame) -> DataFrame:
    """Convert stored documents to versioned rows with a null ``record_id``, which sorts before every record."""
    values = {name: col(quote_identifier(name)) for name in field_names(documents)}
    return _with_field_versions(documents, lit(None).cast("long"), values)


def get_latest_fields(versioned: DataFrame) -> DataFrame:
    """Return one versioned row per key with the latest value of each field."""
    columns = [name for name in versioned.columns if name != "doc_key"]
    return versioned.groupBy("doc_key").agg(
        *(F.max(quote_identifier(name)).alias(name) for name in columns)
    )


def versioned_to_documents(versioned: DataFrame) -> DataFrame:
    """Convert versioned rows to documents with ``last_record_id``, dropping rows whose fields are all null."""
    fields = field_names(versioned)
    values = [col(quote_identifier(name))["value"].alias(name) for name in fields]
    return versioned.select("doc_key", *values, "last_record_id").filter(
        _any_not_null(fields)
    )


def _with_field_versions(
    df: DataFrame, record_id: Column, values: dict[str, Column]
) -> DataFrame:
    versioned_cols = [
        when(
            value.isNotNull(),
            struct(record_id.alias("record_id"), value.alias("value")),
        ).alias(name)
        for name, value in values.items()
    ]
    return df.select("doc_key", *versioned_cols, record_id.alias("last_record_id"))


def _any_not_null(fields: Sequence[str]) -> Column:
    return any_of(col(quote_identifier(name)).isNotNull() for name in fields)

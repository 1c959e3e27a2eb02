"""Operators for the untyped keyspace, ``(doc_key, field_name, field_value)``, and its write log.

A write is ``(seq, doc_key, op, override, pairs)``. ``put`` (legacy alias ``add``) upserts its field-value pairs,
first clearing the document if ``override`` is true; ``delete`` removes the document. Writes are ordered by
``seq`` only.

Instead of being replayed key by key, writes are converted to *cells* ``(doc_key, field_name, seq, pair_no,
field_value)``, where a null ``field_name`` marks a document tombstone. A field takes the value of its latest
cell, unless the document has a later tombstone. This is a max per key and field, so map-side aggregation
handles hot keys, and the result does not depend on arrival order or duplicate writes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    struct,
    try_element_at,
    when,
)

from termloom.operators.rejects import ValidationResult, validate_rows, is_key_missing

CELL_SCHEMA = (
    "doc_key string, field_name string, seq bigint, pair_no int, field_value string"
)

_IS_PUT = "op IN ('put', 'add')"
_CELL_ARRAY_TYPE = (
    "array<struct<seq: bigint, pair_no: int, field_value: string, field_name: string>>"
)


def validate_writes(writes: DataFrame) -> ValidationResult:
    """Reject writes with an unknown op (``bad_op``), and puts without a key (``bad_key``) or pairs (``no_value``)."""
    reject_conditions = {
        "bad_op": expr(f"op IS NULL OR NOT ({_IS_PUT} OR op = 'delete')"),
        "bad_key": expr(_IS_PUT) & is_key_missing(),
        "no_value": expr(f"{_IS_PUT} AND pairs IS NULL"),
    }
    return validate_rows(writes, "seq", reject_conditions)


def puts(writes: DataFrame) -> DataFrame:
    """Filter the writes to ``put`` and ``add`` operations."""
    return writes.filter(_IS_PUT)


def get_written_value(field_name: str) -> Column:
    """Return the last non-null value that a write's pairs assign to the field."""
    matching_pairs = F.filter(
        "pairs",
        lambda pair: (pair["field_name"] == field_name)
        & pair["field_value"].isNotNull(),
    )
    return try_element_at(matching_pairs, lit(-1))["field_value"]


def get_written_keys(writes: DataFrame) -> DataFrame:
    """Return the distinct non-null document keys in the writes."""
    return writes.select("doc_key").filter("doc_key IS NOT NULL").distinct()


def apply_writes(keyspace: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply validated writes and return the updated keyspace."""
    return cells_to_keyspace(all_cells(keyspace, writes))


def all_cells(keyspace: DataFrame, writes: DataFrame) -> DataFrame:
    return keyspace_to_cells(keyspace).unionByName(writes_to_cells(writes))


def keyspace_to_cells(keyspace: DataFrame, seq: int | None = None) -> DataFrame:
    """Convert keyspace rows to cells. Without a ``seq``, they are treated as older than every write."""
    version_columns = [lit(seq).cast("long").alias("seq"), lit(0).alias("pair_no")]
    return keyspace.select("doc_key", "field_name", *version_columns, "field_value")


def build_tombstones(
    keys: DataFrame, seq: Column, *passthrough_columns: str
) -> DataFrame:
    """Build tombstone cells for the given document keys."""
    deleted_keys = keys.filter("doc_key IS NOT NULL").select(
        "doc_key", seq.cast("long").alias("seq"), *passthrough_columns
    )
    return deleted_keys.selectExpr(
        "doc_key",
        "string(NULL) AS field_name",
        "seq",
        "0 AS pair_no",
        "string(NULL) AS field_value",
        *passthrough_columns,
    )


def writes_to_cells(writes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert validated writes to cells, keeping ``passthrough_columns``. Pairs with a null name or value are ignored."""
    value_cells = (
        puts(writes)
        .selectExpr(
            "doc_key",
            "seq",
            "posexplode(pairs) AS (pair_no, pair)",
            *passthrough_columns,
        )
        .selectExpr(
            "doc_key",
            "pair.field_name",
            "seq",
            "pair_no",
            "pair.field_value",
            *passthrough_columns,
        )
        .filter("field_name IS NOT NULL AND field_value IS NOT NULL")
    )
    return value_cells.unionByName(
        build_tombstones(
            writes.filter("op = 'delete' OR override"), col("seq"), *passthrough_columns
        )
    )


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest cell for each document field and the latest tombstone for each document."""
    latest = expr("max(struct(seq, pair_no, field_value)) AS latest")
    return (
        cells.groupBy("doc_key", "field_name")
        .agg(latest)
        .select("doc_key", "field_name", "latest.*")
    )


def cells_to_keyspace(cells: DataFrame) -> DataFrame:
    """Resolve cells into the current keyspace."""
    return _drop_deleted_cells(cells).select("doc_key", "field_name", "field_value")


def cells_to_documents(
    cells: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Resolve cells into untyped documents, ``(doc_key, doc)``.

    If ``fields`` is given, only those fields are kept, which needs a single shuffle with one fixed-width row per
    document. Documents with none of these fields still get a row.
    """
    cell = struct("seq", "pair_no", "field_value", "field_name")
    if fields is None:
        cells = get_latest_cells(cells)
        cell_array = collect_list(cell)
    else:
        latest_per_field = (
            F.max(when(col("field_name") == name, cell)) for name in sorted(set(fields))
        )
        cell_array = array(*latest_per_field).cast(_CELL_ARRAY_TYPE)
    is_live_sql = "cell.field_value IS NOT NULL AND (cleared_at IS NULL OR cell.seq >= cleared_at)"
    return (
        cells.groupBy("doc_key")
        .agg(
            expr("max(seq) FILTER (WHERE field_name IS NULL) AS cleared_at"),
            expr("max(seq) FILTER (WHERE field_name IS NOT NULL) AS set_at"),
            cell_array.alias("held"),
        )
        .filter("cleared_at IS NULL OR set_at >= cleared_at")
        .selectExpr("doc_key", f"filter(held, cell -> {is_live_sql}) AS held")
        .selectExpr(
            "doc_key", "map_from_arrays(held.field_name, held.field_value) AS doc"
        )
    )


def compact_cells(cells: DataFrame) -> DataFrame:
    """Compact cells to a minimal equivalent set. The latest tombstones are kept to suppress late-arriving writes."""
    return _drop_deleted_cells(cells).unionByName(
        get_latest_cells(cells.filter("field_name IS NULL"))
    )


def _drop_deleted_cells(cells: DataFrame) -> DataFrame:
    tombstones = (
        cells.filter("field_name IS NULL")
        .groupBy("doc_key")
        .agg(F.max("seq").alias("cleared_at"))
    )
    value_cells = get_latest_cells(cells.filter("field_name IS NOT NULL")).join(
        tombstones, "doc_key", "left"
    )
    return value_cells.filter("cleared_at IS NULL OR seq >= cleared_at").drop(
        "cleared_at"
    )

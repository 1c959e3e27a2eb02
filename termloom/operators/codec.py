"""Convert between typed rows and the string fields of the untyped keyspace.

``stored_as`` maps a column to its stored field name, or to None to exclude the column. Unmapped
columns are stored under their own names. Only strings, booleans and numbers can be stored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType

from termloom.errors import InvalidDefinition
from termloom.functions.values import decode_value, is_storable, zero_value

FieldNameMapping = Mapping[str, str | None]


def encode_records(
    records: DataFrame, value_col: str, stored_as: FieldNameMapping | None = None
) -> DataFrame:
    """Flatten the struct or map column ``value_col`` into ``field_name`` and ``field_value`` rows.

    Nulls are dropped; empty strings, 0 and false are kept.
    """
    data_type = records.schema[value_col].dataType
    if isinstance(data_type, StructType):
        field_names = _resolve_field_names(data_type, stored_as)
        entries = [
            (lit(name), col(value_col)[column].cast("string"))
            for column, name in field_names.items()
        ]
        fields = create_map(*(part for entry in entries for part in entry))
    elif isinstance(data_type, MapType) and is_storable(data_type.valueType):
        fields = col(value_col)
    else:
        raise InvalidDefinition(
            f"cannot store a {data_type.simpleString()}: use a struct or a map of scalars"
        )
    pairs = explode(fields.cast("map<string, string>")).alias(
        "field_name", "field_value"
    )
    return records.select("*", pairs).drop(value_col).filter("field_value IS NOT NULL")


def decode_maps(keyspace: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Untyped documents, ``(doc_key, doc map<string, string>)``.

    Naming ``fields`` keeps the other values out of the shuffle; every document still gets a row.
    """
    entry = struct("field_name", "field_value")
    if fields is not None:
        entry = when(col("field_name").isin(list(fields)), entry)
    return keyspace.groupBy("doc_key").agg(
        map_from_entries(collect_list(entry)).alias("doc")
    )


def decode_typed(
    keyspace: DataFrame,
    schema: StructType | str,
    stored_as: FieldNameMapping | None = None,
    *,
    zeros: bool = True,
) -> DataFrame:
    """Return one row per document with the ``typed_columns`` of ``schema``. Other stored fields are ignored."""
    fields = list(_resolve_field_names(_require_struct(schema), stored_as).values())
    return decode_maps(keyspace, fields).select(
        "doc_key", *typed_columns(schema, stored_as, zeros=zeros)
    )


def typed_columns(
    schema: StructType | str,
    stored_as: FieldNameMapping | None = None,
    *,
    zeros: bool = True,
) -> list[Column]:
    """Build expressions that decode the columns of ``schema`` from the ``doc`` map.

    A missing or malformed value defaults to an empty string, 0 or false, or to null if ``zeros`` is False.
    Columns whose type cannot be stored are null.
    """
    schema = _require_struct(schema)
    field_names = _resolve_field_names(schema, stored_as)
    columns = []
    for field in schema:
        value = lit(None).cast(field.dataType)
        if field.name in field_names:
            value = decode_value(col("doc")[field_names[field.name]], field.dataType)
            value = coalesce(value, zero_value(field.dataType)) if zeros else value
        columns.append(value.alias(field.name))
    return columns


def _require_struct(schema: StructType | str) -> StructType:
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    if not isinstance(schema, StructType):
        raise InvalidDefinition(
            f"a model must be a struct, not {schema.simpleString()}"
        )
    return schema


def _resolve_field_names(
    schema: StructType, stored_as: FieldNameMapping | None
) -> dict[str, str]:
    field_names = {
        f.name: (stored_as or {}).get(f.name, f.name)
        for f in schema
        if is_storable(f.dataType)
    }
    return {column: name for column, name in field_names.items() if name}

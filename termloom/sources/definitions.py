"""Index definitions over an untyped keyspace, read from a table with one row per index."""

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from termloom.functions.expressions import sql_string_literal
from termloom.functions.text import Analyzer
from termloom.operators.coverage import KEY_FIELD
from termloom.operators.rejects import ValidationResult, validate_rows
from termloom.spec import FIELD_TYPES, Field, Geo, IndexSpec, Numeric, Tag, Text


def validate_definitions(definitions: DataFrame) -> ValidationResult:
    """Reject definitions with a null or empty name (``no_index_name``), since they cannot be saved."""
    return validate_rows(
        definitions,
        "index_name",
        {"no_index_name": expr("coalesce(index_name, '') = ''")},
    )


def read_definitions(
    definitions: DataFrame, analyzer: Analyzer = Analyzer(), batch_size: int = 64
) -> Iterator[list[IndexSpec]]:
    """Yield the valid rows of an ``index_specs`` table of any size as batches of specs small enough for one plan.

    The table is edited by hand, and one mistake should not block the other indexes: invalid options fall back to
    their defaults, and fields with a missing name or unknown type are skipped.
    """
    rows = validate_definitions(definitions).accepted.toLocalIterator()
    while specs := [_spec(row, analyzer) for row in islice(rows, batch_size)]:
        yield specs


def _spec(row: Row, analyzer: Analyzer) -> IndexSpec:
    valid_fields = [
        f
        for f in row.schema_fields or ()
        if f and f.field_name is not None and f.field_type in FIELD_TYPES
    ]
    fields: dict[tuple[str, str], Field] = {}
    for field in sorted(
        map(_field_from_row, valid_fields), key=lambda field: not field.indexed
    ):
        fields.setdefault((field.kind, field.name), field)
    return IndexSpec(
        row.index_name,
        tuple(fields.values()),
        prefixes=row.prefixes or (),
        filter=_build_filter_sql(row.filter_field, row.filter_value),
        analyzer=replace(
            analyzer, stop_words=row.custom_stop_words or analyzer.stop_words
        ),
        language=row.default_lang if analyzer.language(row.default_lang) else "english",
        language_field=row.lang_field,
        rank=min(row.default_score, 1.0) if (row.default_score or 0) > 0 else 1.0,
        rank_field=row.score_field,
    )


def _build_filter_sql(field: str | None, value: str | None) -> str | None:
    if field is None:
        return None
    column_sql = (
        "doc_key" if field == KEY_FIELD else f"doc[{sql_string_literal(field)}]"
    )
    return f"{column_sql} = {sql_string_literal(value)}"


def _field_from_row(row: Row) -> Field:
    indexed = not row.no_index
    sortable = bool(row.sortable)
    if row.field_type == Text.kind:
        weight = (
            row.weight if row.weight is not None and 0 <= row.weight < math.inf else 1.0
        )
        return Text(
            row.field_name,
            weight,
            stemmed=not row.no_stem,
            indexed=indexed,
            sortable=sortable,
        )
    if row.field_type == Tag.kind:
        separator = row.tag_separator if len(row.tag_separator or "") == 1 else ","
        return Tag(row.field_name, separator, indexed=indexed, sortable=sortable)
    if row.field_type == Numeric.kind:
        return Numeric(row.field_name, indexed=indexed, sortable=sortable)
    return Geo(row.field_name, indexed=indexed)

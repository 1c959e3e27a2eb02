"""Shared test helpers."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from termloom import settings
from termloom.sources.dataset import SCHEMAS

# Force small inputs to use the query plans intended for very large datasets.
LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES.key: -1,
    settings.PUSHDOWN_TERMS.key: 0,
    settings.KEY_ROWS_PER_TASK.key: 4,
    settings.CELL_POINTS.key: 2,
    settings.ORDERED_DOCS.key: 30,
    settings.DOCS_PER_TERM_BUCKET.key: 40,
    settings.MAX_SEGMENTS.key: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def open_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with open_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted by repr, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def collect_keys(df: DataFrame) -> list[str]:
    """Collect the `doc_key` values, preserving row order."""
    return [row.doc_key for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    for (exact, floats), (expected_exact, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        is_match = exact == expected_exact and all(
            map(_is_close, floats, expected_floats)
        )
        assert (
            is_match
        ), f"{exact} {floats} != {expected_exact} {expected_floats} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_rows(table: pa.Table) -> list[tuple[str, list]]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    map_columns = [field.name for field in table.schema if pa.types.is_map(field.type)]
    rows = []
    for row in table.to_pylist():
        float_values = [row.pop(name) for name in float_columns]
        row.update({name: sorted(row[name]) for name in map_columns})
        rows.append((repr(list(row.values())), float_values))
    return sorted(rows, key=lambda row: row[0])


def _is_close(a: float | None, b: float | None) -> bool:
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
        math.isnan(a) and math.isnan(b)
    )

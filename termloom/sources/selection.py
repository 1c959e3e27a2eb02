"""Scan filters that select rows of a stored table by values or ranges of a column.

A filter can be applied to any DataFrame. Given the zone map of a table sorted by the filter column, it opens only the
files that can contain matching rows, and pushes down a predicate that lets Parquet skip their non-matching pages.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from termloom import settings
from termloom.functions.expressions import any_of, sql_in
from termloom.operators.joins import lookup_join, bloom_prefilter, union_by_name
from termloom.session import IN_FILTER_THRESHOLD, configure_in_filter_pushdown
from termloom.sources.scratch import Measured, measure
from termloom.sources.zones import Span, ZoneMap

# A function that reads the named files.
Scan = Callable[[Sequence[str]], DataFrame]

_MAX_LISTED_VALUES = 200
_MAX_PUSHED_SPANS = 48

# Inlining more values than fit in one scan adds planning time, and only pays off if each skips enough rows.
_VALUES_PER_SCAN = 2048
_MIN_ROWS_SKIPPED_PER_VALUE = 256

_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class ValueFilter:
    """A filter on column values, held in ``listed`` if few, otherwise in ``table``. With neither, all rows match."""

    column: ClassVar[str]

    listed: tuple | None = None
    table: Measured | None = None

    @classmethod
    def of(cls, rows: DataFrame, **metrics: Column) -> Self:
        """Build a filter from the column's distinct non-null values. Any ``metrics`` on them are kept in ``table``."""
        return cls.among(
            measure(rows.select(cls.column).dropna().distinct(), **metrics)
        )

    @classmethod
    def among(cls, measured: Measured) -> Self:
        """Build a filter from already materialized rows. The column must not contain nulls."""
        table = measured.derive(measured.frame.select(cls.column))
        can_inline = table.n_rows <= min(
            _MAX_LISTED_VALUES, settings.PUSHDOWN_TERMS.get(table.frame.sparkSession)
        )
        return cls(_collect_sorted_values(table) if can_inline else None, table)

    def narrowed_to(self, rows: DataFrame, n_rows: int) -> Self:
        """Restrict the filter to a subset of its ``table``, given as ``n_rows`` materialized rows."""
        return (
            self
            if n_rows == self.table.n_rows
            else self.among(replace(self.table, frame=rows, n_rows=n_rows))
        )

    @property
    def wants_all(self) -> bool:
        return self.listed is None and self.table is None

    def apply(self, rows: DataFrame) -> DataFrame:
        """Drop as many non-matching rows as possible without a shuffle."""
        if self.listed is not None:
            return rows.filter(sql_in(self.column, self.listed))
        return rows if self.table is None else self._apply_table(rows)

    def seek(self, scan: Scan, zones: ZoneMap) -> DataFrame:
        """Apply the filter to a table sorted by the column, pruning files with the zone map.

        Sparse values read one page each: they are sorted and batched into scans, each with its own files.
        Values that are dense, or too numerous to inline, require scanning the files that may contain them.
        """
        values = self._values
        if values is None:
            return self.apply(
                scan(zones.holding(self.table.frame.select(self.column)).files)
            )
        zones = zones.touching(zip(values, values))
        if len(values) > max(
            _VALUES_PER_SCAN, zones.n_rows / _MIN_ROWS_SKIPPED_PER_VALUE
        ):
            return self.apply(
                scan(zones.files).filter(
                    col(self.column).between(values[0], values[-1])
                )
            )
        scans = (
            scan(zones.touching(zip(chunk, chunk)).files).filter(
                self._one_by_one(chunk)
            )
            for chunk in _split_into_chunks(values, _VALUES_PER_SCAN) or [()]
        )
        rows = union_by_name(scans)
        configure_in_filter_pushdown(rows.sparkSession)
        return rows

    def _apply_table(self, rows: DataFrame) -> DataFrame:
        if self.table.fits_broadcast:
            return lookup_join(rows, self.table, self.column, "left_semi")
        return bloom_prefilter(rows, self.table, [self.column])

    @cached_property
    def _values(self) -> Sequence | None:
        """The values in ascending order, or None if there are too many to collect to the driver."""
        if self.listed is not None:
            return sorted(set(self.listed))
        within_limit = self.table.n_rows <= settings.SEEK_VALUES.get(
            self.table.frame.sparkSession
        )
        return (
            _collect_sorted_values(self.table)
            if within_limit and self.table.fits_broadcast
            else None
        )

    def _one_by_one(self, values: Sequence) -> Column:
        return any_of(
            expr(sql_in(self.column, chunk))
            for chunk in _split_into_chunks(values, IN_FILTER_THRESHOLD)
        )


class TermFilter(ValueFilter):
    """A filter on the terms or tags that a search may need."""

    column = "term"


class FormFilter(ValueFilter):
    """A filter on the forms that a search uses to look up terms."""

    column = "form"


class DocNumberFilter(ValueFilter):
    """A filter that selects stored documents by document number."""

    column = "_doc_no"


class KeyFilter(ValueFilter):
    """An exact filter on the keys of changed documents, with no false positives."""

    column = "doc_key"

    def _apply_table(self, rows: DataFrame) -> DataFrame:
        return lookup_join(rows, self.table, self.column, "left_semi")


class KeyPruningHint(KeyFilter):
    """A key filter used only to skip files and pages, since a later join on the same keys filters the rows."""

    def _apply_table(self, rows: DataFrame) -> DataFrame:
        return rows


@dataclass(frozen=True)
class RangeFilter:
    """A filter on ranges of a column. ``spans`` are disjoint and in ascending order; None matches all values."""

    column: str
    spans: tuple[Span, ...] | None

    @classmethod
    def covering(cls, column: str, spans: Iterable[Span]) -> RangeFilter:
        """Build a filter by merging overlapping ranges. A range with ``low > high`` is treated as empty."""
        merged: list[Span] = []
        for low, high in sorted((low, high) for low, high in spans if low <= high):
            if merged and low <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(high, merged[-1][1])
            else:
                merged.append((low, high))
        return cls(column, tuple(merged))

    @classmethod
    def of(cls, column: str, spans: DataFrame) -> RangeFilter:
        """Build a filter from ``low, high`` rows. If there are too many to collect, it matches all values."""
        collected = _collect_if_small(spans.select("low", "high").dropna())
        return (
            cls(column, None) if collected is None else cls.covering(column, collected)
        )

    @classmethod
    def of_prefixes(cls, column: str, prefixes: DataFrame) -> RangeFilter:
        """Build a prefix filter from a single-column DataFrame. The filter may allow false positives."""
        collected = _collect_if_small(prefixes.dropna())
        spans = [(prefix, _prefix_upper_bound(prefix)) for (prefix,) in collected or ()]
        is_unbounded = collected is None or any(high is None for _, high in spans)
        return cls(column, None) if is_unbounded else cls.covering(column, spans)

    @property
    def wants_all(self) -> bool:
        return self.spans is None

    def apply(self, rows: DataFrame) -> DataFrame:
        """Drop most rows outside the ranges. With many ranges, adjacent ones are merged, so rows in the gaps pass."""
        if self.spans is None:
            return rows
        chunks = _split_into_chunks(
            self.spans, len(self.spans) // _MAX_PUSHED_SPANS + 1
        )
        return rows.filter(
            any_of(
                col(self.column).between(chunk[0][0], chunk[-1][1]) for chunk in chunks
            )
        )

    def seek(self, scan: Scan, zones: ZoneMap) -> DataFrame:
        """Apply the filter to a table sorted by the column, pruning files with the zone map."""
        return self.apply(scan(zones.touching(self.spans).files))


ScanFilter = ValueFilter | RangeFilter

ALL_TERMS = TermFilter()


def _collect_sorted_values(table: Measured) -> tuple:
    return tuple(sorted({row[0] for row in table.frame.collect()}))


def _collect_if_small(rows: DataFrame) -> list | None:
    max_rows = settings.SEEK_VALUES.get(rows.sparkSession)
    collected = rows.limit(max_rows + 1).collect()
    return collected if len(collected) <= max_rows else None


def _split_into_chunks(values: Sequence, size: int) -> list[Sequence]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _prefix_upper_bound(prefix: str) -> str | None:
    """Return the smallest string greater than every string with the prefix, or None if there is none."""
    trimmed = prefix.rstrip(chr(sys.maxunicode))
    if not trimmed:
        return None
    next_code_point = ord(trimmed[-1]) + 1
    return trimmed[:-1] + chr(
        _SURROGATES.stop if next_code_point in _SURROGATES else next_code_point
    )

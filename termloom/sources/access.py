"""Secondary access paths for a saved index: lookups by tag, numeric value, geographic point and term form.

Each path reads a table sorted for that lookup (see ``termloom.sources.segments``), so its cost scales with the number
of matches rather than the size of the index.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termloom.functions.cubes import z_order_ranges
from termloom.operators import bitsets
from termloom.operators.indexing import parsed_column
from termloom.operators.joins import union_by_name
from termloom.sources.files import Folder
from termloom.sources.layout import KEYS_PER_PAGE
from termloom.sources.scratch import measure
from termloom.sources.segments import (
    ORDER_VALUE,
    Segment,
    read_current_rows,
    read_current_sets,
    tag_term,
)
from termloom.sources.selection import (
    FormFilter,
    DocNumberFilter,
    RangeFilter,
    TermFilter,
)
from termloom.sources.zones import ZoneMap
from termloom.spec import Field, Geo, IndexSpec, Numeric, Tag

_EXPANSION_FACTOR = 4


class CandidateScan(NamedTuple):
    """A deferred scan of candidate documents: the estimated number of rows read, and a function that reads them."""

    cost: float
    rows: Callable[[], DataFrame]


@dataclass(frozen=True)
class AccessPaths:
    """The access paths of one version of a saved index."""

    root: Folder
    segments: Sequence[Segment]
    spec: IndexSpec
    n_docs: int

    def reach(self, field: Field, predicates: DataFrame) -> CandidateScan:
        """Plan a scan of all documents whose field matches a row of ``predicates``.

        Depending on the field type, each predicate is a normalized ``tag``, a range ``low, high``, or a valid circle
        ``lon, lat, metres``. The scan may return false positives but no duplicates. Each row has the document key,
        its parsed columns and its numeric sort keys.
        """
        if isinstance(field, Tag):
            return self._by_tag(field, predicates)
        ranges = RangeFilter.of(
            ORDER_VALUE,
            z_order_ranges(predicates) if isinstance(field, Geo) else predicates,
        )
        zone_map = None if ranges.wants_all else self._largest_zone_map(field)
        cost = (
            self.n_docs * zone_map.rows_within(ranges.spans) / zone_map.n_rows
            if zone_map
            else self.n_docs
        )
        return CandidateScan(
            cost,
            partial(
                read_current_rows,
                self.root,
                self.segments,
                parsed_column(self.spec, field),
                ranges,
            ),
        )

    def tag_term(self, field: Tag, tag: Column) -> Column:
        """Return the term that identifies a normalized tag in ``tag_sets``."""
        return tag_term(parsed_column(self.spec, field), tag)

    def tag_sets(self, terms: DataFrame) -> DataFrame:
        """Read the bitsets for the tags in the ``term`` column. The result may include other tags."""
        return read_current_sets(self.root, self.segments, "tags", TermFilter.of(terms))

    def term_sets(self, terms: TermFilter) -> DataFrame:
        """Read the bitsets for the given terms. Requires bitsets to be enabled in the index definition."""
        return read_current_sets(self.root, self.segments, "bitsets", terms)

    def count_tagged(self, queries: DataFrame) -> DataFrame:
        """Return hit counts (``query_id, total``) for ``clauses`` over tag terms without reading any documents."""
        return bitsets.count_hits(
            self.tag_sets(bitsets.extract_clause_terms(queries)), queries, self.n_docs
        )

    def forms(self, requested_forms: DataFrame) -> DataFrame:
        """Look up each ``form`` in the ``forms`` table. The result may include other forms and stale terms."""
        form_filter = FormFilter.of(requested_forms)
        return union_by_name(
            segment["forms"].read(self.root, form_filter) for segment in self.segments
        )

    def edges(
        self, field: Numeric, n_docs: float, *, descending: bool
    ) -> Iterator[float]:
        """Yield progressively wider bounds in a field's sort order. The first covers about ``n_docs`` or more rows.

        Stops once a bounded scan would save little over a full scan. Yields nothing for a small index.
        """
        zone_map = self._largest_zone_map(field)
        prev_bound = None
        while zone_map and (n_docs := max(n_docs, 1)) < zone_map.n_rows / 2:
            if (
                bound := zone_map.fence_after(n_docs, descending=descending)
            ) != prev_bound:
                yield bound
            n_docs = _EXPANSION_FACTOR * n_docs
            prev_bound = bound

    def quantiles(
        self, field: Numeric, probabilities: Sequence[float]
    ) -> list[float] | None:
        """Return approximate quantiles of a field, or None if the index is too small to have a zone map."""
        zone_map = self._largest_zone_map(field)
        return (
            [zone_map.fence_after(p * zone_map.n_rows) for p in probabilities]
            if zone_map
            else None
        )

    def _by_tag(self, field: Tag, tags: DataFrame) -> CandidateScan:
        tag_sets = self.tag_sets(
            tags.select(self.tag_term(field, col("tag")).alias("term"))
        )
        tag_sets = measure(tag_sets, n_docs=F.sum(bitsets.size()))
        cost = KEYS_PER_PAGE * (tag_sets.figures["n_docs"] or 0)
        read_docs = partial(read_current_rows, self.root, self.segments, "docs")
        if cost >= self.n_docs:
            # Nearly every page contains a match, so fall back to a full scan.
            return CandidateScan(self.n_docs, read_docs)
        return CandidateScan(
            cost,
            lambda: read_docs(
                DocNumberFilter.among(measure(bitsets.explode_bitsets(tag_sets.frame)))
            ),
        )

    def _largest_zone_map(self, field: Field) -> ZoneMap | None:
        zone_maps = (
            segment[parsed_column(self.spec, field)].zone_map(self.root)
            for segment in self.segments
        )
        return max(
            (zones for zones in zone_maps if zones and zones.n_rows),
            key=lambda zones: zones.n_rows,
            default=None,
        )

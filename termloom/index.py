"""Search indexes: a spec and its tables, either persisted or computed from documents on demand."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    size,
)
from pyspark.sql.types import IntegralType

from termloom.errors import InvalidDefinition, InvalidRequest
from termloom.functions.expressions import all_of, sql_in
from termloom.operators import bitsets, indexing
from termloom.operators.joins import lookup_join
from termloom.session import locked_cached_property
from termloom.sources.access import AccessPaths
from termloom.sources.scratch import materialize, measure, repartition_small_input
from termloom.sources.selection import (
    ALL_TERMS,
    KeyFilter,
    KeyPruningHint,
    TermFilter,
    ScanFilter,
)
from termloom.spec import Field, IndexSpec, Numeric, Text

_DETAIL_OPTIONS = (
    "positions",
    "highlights",
    "field_identity",
    "frequencies",
    "content",
)


class Index(ABC):
    """Base class for search indexes. The tables are described in ``termloom.operators.indexing``."""

    spec: IndexSpec
    docs: DataFrame
    # Whether the counts for a few terms can be looked up without reading their postings.
    keeps_vocabulary = False
    # Optional access paths for tag, numeric and geo lookups that avoid a full scan of ``docs``.
    paths: AccessPaths | None = None
    # Number of buckets in the postings table, which is bucketed by term.
    n_buckets = 1
    # Whether every posting's document is in ``docs``.
    _shows_all = True

    @abstractmethod
    def postings(self, terms: TermFilter = ALL_TERMS) -> DataFrame:
        """Return the postings that match a term filter."""

    @property
    @abstractmethod
    def n_docs(self) -> int:
        """The number of indexed documents, including those without text."""

    @property
    @abstractmethod
    def n_tokens(self) -> int:
        """The number of term occurrences in all documents."""

    def vocabulary(self, terms: TermFilter = ALL_TERMS) -> DataFrame:
        """Return the vocabulary rows that match a term filter."""
        return indexing.build_vocabulary(self.postings(terms), [self.spec])

    @property
    def terms(self) -> DataFrame:
        """The distinct ``term`` values in the index."""
        return self.vocabulary().select("term")

    def term_sets(self, terms: TermFilter) -> DataFrame:
        """Return document bitsets for the terms, computing them unless persisted; see ``termloom.operators.bitsets``."""
        if self.paths and self.spec.bitsets:
            return self.paths.term_sets(terms)
        term_docs = self.postings(terms).select("term", "doc_key")
        return bitsets.build_bitsets(
            bitsets.assign_doc_numbers(term_docs, self.n_docs), "term"
        )

    def docs_under(self, key_filter: ScanFilter) -> DataFrame:
        """Return the rows of ``docs`` that match a key filter."""
        return key_filter.apply(self.docs)

    def candidates(self, field: Field, lookups: DataFrame) -> DataFrame:
        """Return candidate documents for tag, numeric or geo lookups; see ``AccessPaths.reach``."""
        return self.paths.reach(field, lookups).rows() if self.paths else self.docs

    def join_in_buckets(self, join: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply an inner join on ``term`` to the postings, without shuffling those that are bucketed."""
        return join(self.postings())

    def pinned(self, terms: TermFilter = ALL_TERMS) -> Index:
        """Return an equivalent index in which the postings for these terms are cheap to read repeatedly."""
        return self

    def showing(self, keys: Sequence[str], conditions: Sequence[Column]) -> Index:
        """Return a view filtered by ``keys``, if any are given, and by ``conditions`` on ``docs``.

        The view keeps the statistics of the full index. Excluded documents may still have postings, but ``attach``
        drops them.
        """
        return _IndexView(self, self, keys, conditions)

    def without(self, *details: str, name: str) -> Index:
        """Derive a smaller index without ``"positions"``, ``"frequencies"`` or other details. No text is re-read."""
        if not set(details) <= set(_DETAIL_OPTIONS):
            raise InvalidDefinition(f"an index can only do without {_DETAIL_OPTIONS}")
        spec = replace(self.spec, name=name, **dict.fromkeys(details, False))
        return _DerivedIndex(
            self, spec, indexing.prune_posting_details(self.postings(), spec)
        )

    @property
    def spark(self) -> SparkSession:
        return self.docs.sparkSession

    def stored(self, name: str) -> Column:
        """Return a field's raw stored value as a column over ``docs``."""
        if name not in self.spec.sort_fields:
            self.spec.require("content")
        return indexing.stored(self.docs, name)

    def parsed(self, name: str, field_type: type[Field]) -> Column:
        """Return the parsed value of a searchable tag, numeric or geo field as a column over ``docs``."""
        return col(indexing.parsed_column(self.spec, self.spec.field(name, field_type)))

    def sort_key(self, name: str) -> Column:
        """Return a field's sort key over ``docs``: the number for a numeric field, otherwise the stored text."""
        field = self.spec.sort_fields.get(name)
        if field is None:
            raise InvalidRequest(f"index {self.spec.name!r} cannot sort by {name!r}")
        if not isinstance(field, Numeric):
            return self.stored(name).cast("string")
        # Distinct large integers can compare equal as doubles.
        is_integer = indexing.has_type(self.docs, name, IntegralType)
        return (
            self.stored(name)
            if is_integer
            else col(indexing.parsed_column(self.spec, field))
        )

    def attach(
        self, hits: DataFrame, columns: Mapping[str, Column], *, many: bool = False
    ) -> DataFrame:
        """Join named columns from ``docs`` onto ``hits`` by ``doc_key``.

        If the hits are small enough to broadcast, the documents are not shuffled, and a persisted index reads only
        the matching pages. The size check materializes the hits; pass ``many=True`` to skip it and join directly.
        """
        if not columns and self._shows_all:
            return hits
        projection = [
            "doc_key",
            *(column.alias(name) for name, column in columns.items()),
        ]
        if many:
            return hits.join(self.docs.select(*projection), "doc_key")
        measured = measure(hits)
        return lookup_join(
            self.docs_under(KeyPruningHint.among(measured)).select(*projection),
            measured,
            "doc_key",
        )


class ScanIndex(Index):
    """A non-persisted index: each search scans the documents and builds only the postings it needs.

    This is the cheapest way to run a single batch of searches. For repeated batches, save the index in a ``Catalog``.
    """

    def __init__(self, spec: IndexSpec, documents: DataFrame):
        self.spec = spec
        self.docs = indexing.build_docs(documents, [spec])

    @cached_property
    def _spread_docs(self) -> DataFrame:
        return repartition_small_input(self.docs, "doc_key")

    def showing(self, keys: Sequence[str], conditions: Sequence[Column]) -> Index:
        """Return a filtered view, applying the filters before any text is analyzed."""
        filtered_index = ScanIndex(
            self.spec, self.docs.filter(all_of([_doc_key_filter(keys), *conditions]))
        )
        return _IndexView(self, filtered_index, (), ())

    def postings(self, terms: TermFilter = ALL_TERMS) -> DataFrame:
        postings = indexing.build_postings(self._spread_docs, [self.spec], terms.listed)
        return terms.apply(postings) if terms.listed is None else postings

    @locked_cached_property
    def terms(self) -> DataFrame:
        return materialize(
            self._spread_docs.select(
                explode(self._document_terms()).alias("term")
            ).distinct()
        )

    @locked_cached_property
    def n_docs(self) -> int:
        return self.docs.count()

    @locked_cached_property
    def n_tokens(self) -> int:
        terms = self._document_terms()
        counted_terms = terms if self.spec.frequencies else array_distinct(terms)
        return self._spread_docs.agg(F.sum(size(counted_terms))).first()[0] or 0

    def pinned(self, terms: TermFilter = ALL_TERMS) -> Index:
        return _DerivedIndex(self, self.spec, materialize(self.postings(terms)), terms)

    def _document_terms(self) -> Column:
        texts = (
            indexing.stored(self.docs, field.name).cast("string")
            for field in self.spec.searchable(Text)
        )
        return self.spec.document_cutter().terms(concat_ws(" ", *texts))


class _SharedStatsIndex(Index):
    """An index that delegates its statistics to another index."""

    _origin: Index

    @property
    def n_docs(self) -> int:
        return self._origin.n_docs

    @property
    def n_tokens(self) -> int:
        return self._origin.n_tokens


class _DerivedIndex(_SharedStatsIndex):
    """An index that shares another index's documents but has its own postings."""

    def __init__(
        self,
        origin: Index,
        spec: IndexSpec,
        postings: DataFrame,
        applied_filter: TermFilter = ALL_TERMS,
    ):
        self.spec = spec
        self.docs = origin.docs
        self._origin = origin
        self._postings = postings
        self._applied = applied_filter

    def postings(self, terms: TermFilter = ALL_TERMS) -> DataFrame:
        return self._postings if terms is self._applied else terms.apply(self._postings)


class _IndexView(_SharedStatsIndex):
    """A filtered view of ``source`` that uses the vocabulary and access paths of ``origin``.

    The key filter is pushed down into both the document and postings scans.
    """

    def __init__(
        self,
        origin: Index,
        source: Index,
        keys: Sequence[str],
        conditions: Sequence[Column],
    ):
        self.spec = origin.spec
        self.keeps_vocabulary = origin.keeps_vocabulary
        self.paths = origin.paths
        self._origin = origin
        self._source = source
        self._keys = keys
        self._is_shown = all_of([_doc_key_filter(keys), *conditions])
        self._shows_all = not conditions

    @cached_property
    def docs(self) -> DataFrame:
        return self.docs_under(
            KeyFilter(tuple(key for key in self._keys if key is not None) or None)
        )

    @property
    def spark(self) -> SparkSession:
        return self._origin.spark

    def docs_under(self, key_filter: ScanFilter) -> DataFrame:
        return self._source.docs_under(key_filter).filter(self._is_shown)

    def postings(self, terms: TermFilter = ALL_TERMS) -> DataFrame:
        return self._source.postings(terms).filter(_doc_key_filter(self._keys))

    def vocabulary(self, terms: TermFilter = ALL_TERMS) -> DataFrame:
        return self._origin.vocabulary(terms)

    @property
    def terms(self) -> DataFrame:
        return self._origin.terms


def _doc_key_filter(keys: Sequence[str]) -> Column:
    return expr(sql_in("doc_key", keys)) if keys else lit(True)

"""Storage format of the tables in an index.

An index is a list of segments. Each has ``docs``, sorted by key and numbered in that order, ``postings``, bucketed by
term, and a ``vocabulary``, sorted by term. Depending on the index definition, it may also have:

``tags``, ``bitsets``
    The set of documents for each tag and each term. See ``termloom.operators.bitsets``.
``_numeric_0``, ``_geo_0`` and so on
    For each numeric or geo field, the documents that have a value, without their content, sorted by value or Z-order.
``forms``
    See ``termloom.operators.forms``.

In every segment but the first, ``replaces`` holds the key and number of each superseded document, and the vocabulary
holds deltas to the older counts. A document number is never reused while a segment could still reference it.

To compute those deltas, a refresh needs the previous terms of the changed documents. If the index stores no content to
reanalyze, a segment can list the terms in ``doc_terms``, sorted by key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    nvl,
    struct,
    transform,
)
from pyspark.sql.types import IntegralType

from termloom import settings
from termloom.functions.cubes import z_order
from termloom.functions.expressions import quote_identifier
from termloom.operators import bitsets, indexing
from termloom.operators.forms import build_forms, has_forms
from termloom.operators.indexing import INDEX_NUMBER
from termloom.operators.joins import union_by_name
from termloom.session import run_concurrently
from termloom.sources.files import Folder
from termloom.sources.layout import DOC_NUMBER, KEYS_PER_PAGE, TableFiles, SortLayout
from termloom.sources.selection import ALL_TERMS, ScanFilter
from termloom.spec import Field, Geo, IndexSpec, Numeric, Tag

Segment = dict[str, TableFiles]

# The sort column of the document copies written for numeric and geo fields.
ORDER_VALUE = "_order"

_COPY = "_copy"


class Written(NamedTuple):
    """A new segment of one index, with its document count, added token count and next unused document number."""

    segment: Segment
    n_docs: int
    n_tokens: int
    next_number: int


def tag_term(column: str, tag: Column) -> Column:
    """Build the term that identifies a tag of a parsed column in the ``tags`` table."""
    return concat(lit(f"{column}:"), tag)


def read_current_rows(
    root: Folder,
    segments: Sequence[Segment],
    table: str,
    wanted: ScanFilter = ALL_TERMS,
) -> DataFrame:
    """Read a table with a ``doc_key`` column from all segments, excluding rows replaced by a newer segment."""
    *older, latest = (segment[table].read(root, wanted) for segment in segments)
    if not older:
        return latest
    replaced = _read_replaced_keys(
        root, segments, wanted if wanted.column == "doc_key" else ALL_TERMS
    )
    return union_by_name([_exclude_replaced_rows(older, replaced), latest])


def join_current_postings(
    root: Folder, segments: Sequence[Segment], join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the inner join ``join_fn`` to each segment's bucketed postings, then exclude replaced documents."""
    joined = [join_fn(segment["postings"].read_buckets(root)) for segment in segments]
    return (
        _exclude_replaced_rows(joined, _read_replaced_keys(root, segments, ALL_TERMS))
        if len(joined) > 1
        else joined[0]
    )


def _exclude_replaced_rows(
    frames: Sequence[DataFrame], replaced: DataFrame
) -> DataFrame:
    """Union one DataFrame per segment, excluding rows whose keys were replaced by a newer segment.

    This uses an outer join because Spark would push an anti join down into every branch of the union. Each branch would
    then scan the keys of all newer segments separately, and the bucketed postings would be shuffled.
    """
    rows = union_by_name(
        frame.withColumn("_segment", lit(segment_number))
        for segment_number, frame in enumerate(frames)
    )
    joined = rows.join(replaced, expr("doc_key = _replaced AND _segment < _by"), "left")
    return joined.filter("_replaced IS NULL").drop("_segment", "_replaced", "_by")


def _read_replaced_keys(
    root: Folder, segments: Sequence[Segment], key_filter: ScanFilter
) -> DataFrame:
    return union_by_name(
        segment["replaces"]
        .read(root, key_filter)
        .selectExpr("doc_key AS _replaced", f"{segment_number} AS _by")
        for segment_number, segment in enumerate(segments[1:], start=1)
    )


def read_current_vocabulary(
    root: Folder,
    segments: Sequence[Segment],
    spec: IndexSpec,
    term_filter: ScanFilter = ALL_TERMS,
) -> DataFrame:
    vocabularies = [
        segment["vocabulary"].read(root, term_filter) for segment in segments
    ]
    return (
        indexing.merge_vocabularies(union_by_name(vocabularies), [spec])
        if len(vocabularies) > 1
        else vocabularies[0]
    )


def read_current_sets(
    root: Folder, segments: Sequence[Segment], table: str, term_filter: ScanFilter
) -> DataFrame:
    """Read the ``tags`` or ``bitsets`` table from all segments, excluding replaced documents."""
    doc_sets = union_by_name(
        segment[table].read(root, term_filter) for segment in segments
    )
    replaced = [segment["replaces"].read(root) for segment in segments[1:]]
    return bitsets.without(doc_sets, union_by_name(replaced)) if replaced else doc_sets


def postings_under(
    root: Folder, segments: Sequence[Segment], spec: IndexSpec, key_filter: ScanFilter
) -> DataFrame:
    """Read current postings by document key, for an index with no content to reanalyze. Positions may be omitted."""
    lookup_segments = [
        {**segment, "postings": segment.get("doc_terms", segment["postings"])}
        for segment in segments
    ]
    return indexing.prune_posting_details(
        read_current_rows(root, lookup_segments, "postings", key_filter), spec
    )


def merge_segments(
    root: Folder, segments: Sequence[Segment], spec: IndexSpec, first_number: int
) -> Written:
    """Compact consecutive segments into a single equivalent segment."""
    docs = read_current_rows(root, segments, "docs")
    replaced = None
    if "replaces" in segments[0]:
        # Only the oldest document number of each key can belong to a segment outside this merge.
        all_replaced = union_by_name(
            segment["replaces"].read(root) for segment in segments
        )
        replaced = all_replaced.groupBy("doc_key").agg(
            F.min(DOC_NUMBER).alias(DOC_NUMBER)
        )
    else:
        first_number = 0
    writer = SegmentWriter(
        root, [spec], first_number, for_refreshes="doc_terms" in segments[-1]
    )
    return writer.write(
        docs,
        docs.count(),
        postings=read_current_rows(root, segments, "postings"),
        vocabulary=read_current_vocabulary(root, segments, spec),
        replaced=replaced,
    )[0]


class SegmentWriter:
    """Writes one segment per index, sharing Spark jobs across indexes. Independent tables are written concurrently."""

    def __init__(
        self,
        root: Folder,
        specs: Sequence[IndexSpec],
        first_number: int = 0,
        *,
        for_refreshes: bool = False,
    ):
        self._root = root
        self._specs = specs
        self._spec = specs[0]
        self._first_number = first_number
        self._lists_doc_terms = for_refreshes and not self._spec.content
        self._owner = [INDEX_NUMBER] if len(specs) > 1 else []
        self._segments: list[Segment] = [{} for _ in specs]

    def write(
        self,
        docs: DataFrame,
        max_docs: int,
        *,
        postings: DataFrame | None = None,
        vocabulary: DataFrame | None = None,
        replaced: DataFrame | None = None,
        removed: DataFrame | None = None,
    ) -> list[Written]:
        """Write the documents and all derived tables. ``postings`` and ``vocabulary`` are built unless provided.

        For a refresh, ``replaced`` holds the superseded ``docs`` rows, and ``removed`` holds their term counts.
        """
        spec, specs = self._spec, self._specs
        docs_to_write = (
            docs if spec.content else indexing.drop_stored_fields(docs, specs)
        )
        layout = SortLayout(
            "doc_key", page_rows=KEYS_PER_PAGE, first_number=self._first_number
        )
        read_docs, metrics = self._save(
            "docs",
            docs_to_write,
            layout,
            max_docs,
            last=F.max(DOC_NUMBER),
            **self._sums("1"),
        )
        last_number = metrics.pop("last")
        n_docs = [count or 0 for count in metrics.values()]
        n_postings = 0
        if max(n_docs) >= settings.DOCS_PER_TERM_BUCKET.get(self._root.spark):
            docs_with_text = read_docs() if spec.content else docs
            n_postings = (
                indexing.estimate_postings(docs_with_text, specs)
                if postings is None
                else postings.count()
            )
        if postings is None:
            # Reading the documents back avoids recomputing them, but gives skewed splits with multiple indexes.
            postings = indexing.build_postings(
                read_docs() if spec.content and len(specs) == 1 else docs, specs
            )

        steps = [
            partial(
                self._write_terms, postings, vocabulary, removed, n_docs, n_postings
            )
        ]
        if self._columns(Tag):
            steps.append(partial(self._write_tags, read_docs(), sum(n_docs)))
        if self._columns(Numeric) or self._columns(Geo):
            steps.append(partial(self._write_ordered_copies, read_docs(), sum(n_docs)))
        if replaced is not None:
            replaced_keys = replaced.select("doc_key", DOC_NUMBER)
            key_layout = SortLayout("doc_key", page_rows=KEYS_PER_PAGE)
            steps.append(
                partial(self._save, "replaces", replaced_keys, key_layout, max_docs)
            )
        n_tokens, *_ = run_concurrently(self._root.spark, steps)

        # Round up to the next block boundary so that a bitset block never spans two segments.
        next_number = (
            (last_number or self._first_number) // bitsets.BLOCK_DOCS + 1
        ) * bitsets.BLOCK_DOCS
        return [
            Written(*index_result, next_number)
            for index_result in zip(self._segments, n_docs, n_tokens)
        ]

    def _write_terms(
        self,
        postings: DataFrame,
        vocabulary: DataFrame | None,
        removed: DataFrame | None,
        n_docs: list[int],
        n_postings: int,
    ) -> list[int]:
        """Write the postings and their derived tables. Return the number of tokens added to each index."""
        spec, specs = self._spec, self._specs
        postings_to_write = (
            postings if spec.frequencies else postings.drop("tf", "max_tf")
        )
        term_layout = SortLayout("term", ["doc_key"], self._owner)
        files = TableFiles.write_bucketed(
            self._root, postings_to_write, term_layout, max(n_docs), n_postings
        )
        self._note("postings", files)
        postings = files.read(self._root)
        if vocabulary is None:
            vocabulary = indexing.build_vocabulary(
                indexing.prune_posting_details(postings, spec), specs, removed
            )
        metrics = {"n_postings": F.sum(F.abs("df")), **self._sums("tf")}
        read_vocabulary, metrics = self._save(
            "vocabulary", vocabulary, SortLayout("term"), sum(n_docs), **metrics
        )
        terms_per_doc = (metrics.pop("n_postings") or 0) // max(sum(n_docs), 1) + 1

        steps = []
        if self._lists_doc_terms:
            doc_terms = postings.drop(
                "positions", "lang", "doc_rank", "n_tokens", "max_tf"
            )
            key_layout = SortLayout("doc_key", page_rows=KEYS_PER_PAGE * terms_per_doc)
            steps.append(
                partial(self._save, "doc_terms", doc_terms, key_layout, sum(n_docs))
            )
        if any(map(has_forms, specs)):
            steps.append(
                lambda: self._save(
                    "forms",
                    build_forms(read_vocabulary(), specs),
                    SortLayout("form"),
                    sum(n_docs),
                )
            )
        if spec.bitsets:
            steps.append(partial(self._write_bitsets, postings, sum(n_docs)))
        run_concurrently(self._root.spark, steps)
        return [count or 0 for count in metrics.values()]

    def _write_bitsets(self, postings: DataFrame, n_docs: int) -> None:
        doc_numbers = union_by_name(
            segment["docs"]
            .read(self._root)
            .select("doc_key", DOC_NUMBER, lit(index_number).alias(INDEX_NUMBER))
            for index_number, segment in enumerate(self._segments)
        )
        numbered_postings = postings.join(doc_numbers, [*self._owner, "doc_key"])
        self._save(
            "bitsets",
            bitsets.build_bitsets(numbered_postings, *self._owner, "term"),
            SortLayout("term"),
            n_docs,
        )

    def _write_tags(self, docs: DataFrame, n_docs: int) -> None:
        def build_tag_terms(column: str) -> Column:
            return transform(nvl(column, array()), lambda tag: tag_term(column, tag))

        doc_tags = docs.select(
            *self._owner,
            DOC_NUMBER,
            concat(*map(build_tag_terms, self._columns(Tag))).alias("term"),
        )
        tag_bitsets = bitsets.build_bitsets(
            doc_tags.withColumn("term", explode("term")), *self._owner, "term"
        )
        self._save(
            "tags", tag_bitsets, SortLayout("term", page_rows=4 * KEYS_PER_PAGE), n_docs
        )

    def _write_ordered_copies(self, docs: DataFrame, n_docs: int) -> None:
        """Save a sorted copy for each numeric and geo field of each index, in a single partitioned write."""
        sort_values = {name: col(name) + 0.0 for name in self._columns(Numeric)}
        sort_values |= {
            name: z_order(col(name)).cast("double") for name in self._columns(Geo)
        }
        index_column = col(INDEX_NUMBER) if self._owner else lit(0)
        copies = (
            struct(
                concat(index_column, lit(name)).alias(_COPY), value.alias(ORDER_VALUE)
            )
            for name, value in sort_values.items()
        )
        # Keep the original integer columns, since sorting by them uses the stored values.
        numeric_names = {
            field.name for spec in self._specs for field in spec.declared(Numeric)
        }
        integer_columns = [
            quote_identifier(name)
            for name in sorted(numeric_names)
            if indexing.has_type(docs, name, IntegralType)
        ]
        parsed_columns = [
            name
            for field_type in (Tag, Numeric, Geo)
            for name in self._columns(field_type, IndexSpec.declared)
        ]
        rows = docs.select(
            "doc_key", *parsed_columns, *integer_columns, inline(array(*copies))
        ).dropna(subset=[ORDER_VALUE])
        layout = SortLayout(
            ORDER_VALUE, ["doc_key"], [_COPY], page_rows=8 * KEYS_PER_PAGE
        )
        files, _ = TableFiles.write(self._root, rows, layout, n_docs)
        for index_number, (spec, segment) in enumerate(
            zip(self._specs, self._segments)
        ):
            for field in (*spec.searchable(Numeric), *spec.searchable(Geo)):
                name = indexing.parsed_column(spec, field)
                segment[name] = files.part(self._root, _COPY, f"{index_number}{name}")

    def _save(
        self,
        table: str,
        rows: DataFrame,
        layout: SortLayout,
        n_docs: int,
        **metrics: Column,
    ) -> tuple[Callable[[], DataFrame], dict]:
        """Write a sorted table. Return a function that reads it back, and the observed metrics."""
        files, observed = TableFiles.write(
            self._root, rows, replace(layout, parted_by=self._owner), n_docs, **metrics
        )
        self._note(table, files)
        return partial(files.read, self._root), {
            name: observed[name] for name in metrics
        }

    def _note(self, table: str, files: TableFiles) -> None:
        for index_number, segment in enumerate(self._segments):
            segment[table] = (
                files.part(self._root, INDEX_NUMBER, index_number)
                if self._owner
                else files
            )

    def _sums(self, expression: str) -> dict[str, Column]:
        """Build one aggregate per index that sums a SQL expression."""
        predicates = (
            [
                f"{INDEX_NUMBER} = {index_number}"
                for index_number in range(len(self._specs))
            ]
            if self._owner
            else ["true"]
        )
        return {
            f"sum_{n}": expr(f"sum(IF({predicate}, {expression}, 0))")
            for n, predicate in enumerate(predicates)
        }

    def _columns(
        self, field_type: type[Field], get_fields: Callable = IndexSpec.searchable
    ) -> list[str]:
        """Return the parsed column names for a field type across all indexes."""
        return sorted(
            {
                indexing.parsed_column(spec, field)
                for spec in self._specs
                for field in get_fields(spec, field_type)
            }
        )

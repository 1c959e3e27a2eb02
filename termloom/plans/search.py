"""Run a single request against one index: match, filter, rank, paginate, count and format."""

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    lit,
    when,
)

from termloom.errors import InvalidRequest
from termloom.functions.snippets import SnippetFormatter, Highlight, Summarize
from termloom.index import Index
from termloom.operators.indexing import is_untyped, stored_columns
from termloom.operators.ranking import DEFAULT_PAGE_SIZE, score_order, top_per_group
from termloom.operators.scoring import Hit, Scorer, tfidf
from termloom.plans.conditions import AllOf, Condition, Everything, InRange
from termloom.plans.evaluation import ConditionEvaluation, MatchOptions
from termloom.plans.field_access import count_hits_from_index
from termloom.plans.query_syntax import parse_query
from termloom.sources.scratch import Measured, measure, repartition_small_input
from termloom.spec import Numeric

# Returned fields that collide with these names are prefixed with "doc_".
_RESULT_COLUMNS = ("place", "score", "total", "hit_payload", "sort_key")


@dataclass(frozen=True)
class SortBy:
    """Order by a field instead of by score. Nulls sort last in both directions."""

    field: str
    descending: bool = False


@dataclass(frozen=True)
class SearchRequest(MatchOptions):
    """A search query and its options; see ``MatchOptions`` for the term matching options.

    Attributes:
        query: A condition, or a string in the syntax of ``termloom.plans.query_syntax``.
        filters: Additional conditions that a hit must satisfy.
        in_keys: Restrict hits to these document keys. Empty means no restriction.
        scorer: Computes the ``score``. If None, scoring is skipped and hits are ordered by key.
        payload: Bytes passed to the scorer.
        offset: Number of hits to skip.
        limit: Maximum number of hits to return.
        return_fields: The stored fields to return. None returns all fields; an empty list returns only the keys.
        with_payloads: Also return each document's payload as ``hit_payload``.
        with_sort_keys: Also return the ``sort_key``, which is needed to merge results downstream.
    """

    query: Condition | str = Everything()
    _: KW_ONLY
    filters: Sequence[Condition] = ()
    in_keys: Sequence[str] = ()
    scorer: Scorer | None = tfidf
    payload: bytes | None = None
    sort_by: SortBy | None = None
    offset: int = 0
    limit: int = DEFAULT_PAGE_SIZE
    return_fields: Sequence[str] | None = None
    highlight: Highlight | None = None
    summarize: Summarize | None = None
    with_payloads: bool = False
    with_sort_keys: bool = False

    def __post_init__(self):
        if isinstance(self.query, str):
            object.__setattr__(self, "query", parse_query(self.query))
        if self.offset < 0 or self.limit < 0:
            raise InvalidRequest("offset and limit cannot be negative")
        if self.with_sort_keys and self.sort_by is None:
            raise InvalidRequest("sort keys can only be returned by a sorted search")


def search(index: Index, request: SearchRequest) -> DataFrame:
    """Return the requested page in order, with 1-based ``place``, ``doc_key``, ``score``, the fields and ``total``.

    Content is fetched and formatted only for this page. If the page is empty, use ``count`` to get the total.
    """
    formatter = index.spec.formatter(request.highlight, request.summarize)
    if request.sort_by:
        direction = desc_nulls_last if request.sort_by.descending else asc_nulls_last
        order = [direction("sort_key"), asc("doc_key")]
    else:
        order = score_order() if request.scorer else [asc("doc_key")]
    hits, total = _get_top_hits(index, request)
    ranked = top_per_group(
        hits.frame.withColumn("query_id", lit(0)), "query_id", order, _page_end(request)
    )
    page = _format_hits(
        index, request, formatter, ranked.filter(col("place") > request.offset)
    )
    return (
        page.withColumn("total", lit(total).cast("long"))
        .orderBy("place")
        .limit(request.limit)
    )


def find(index: Index, request: SearchRequest) -> DataFrame:
    """Return all hits, unordered and unpaginated, for export or further processing."""
    formatter = index.spec.formatter(request.highlight, request.summarize)
    return _format_hits(index, request, formatter, _hits(index, request))


def count(index: Index, request: SearchRequest) -> int:
    """Return the total number of hits, ignoring pagination."""
    if (total := _count_request_hits_from_index(index, request)) is not None:
        return total
    return _hits(
        index, replace(request, scorer=None, sort_by=None, with_sort_keys=False)
    ).count()


def explain_matches(
    index: Index,
    query: Condition,
    conditions: Mapping[str, Condition],
    options: MatchOptions = MatchOptions(),
) -> DataFrame:
    """Return the ``doc_key`` of each hit of ``query``, with a Boolean match column per named condition."""
    evaluation = ConditionEvaluation(index, [query], list(conditions.values()), options)
    flags = [
        coalesce(predicate, lit(False)).alias(name)
        for name, predicate in zip(conditions, evaluation.tests)
    ]
    return evaluation.rows(Hit(index), {}).select("doc_key", *flags)


def match_named_queries(
    index: Index,
    queries: Mapping[str, Condition],
    options: MatchOptions = MatchOptions(),
    return_fields: Sequence[str] = (),
) -> DataFrame:
    """Evaluate named queries in one pass over the index, returning ``request, doc_key`` and fields for each hit."""
    evaluation = ConditionEvaluation(index, [], list(queries.values()), options)
    names = array(
        *(when(matched, name) for name, matched in zip(queries, evaluation.tests))
    ).cast("array<string>")
    doc_columns = {
        f"_field_{i}": index.stored(name) for i, name in enumerate(return_fields)
    }
    df = evaluation.rows(Hit(index), doc_columns)
    fields = [
        col(column).alias(name) for column, name in zip(doc_columns, return_fields)
    ]
    return df.select(explode(names).alias("request"), "doc_key", *fields).filter(
        "request IS NOT NULL"
    )


def _page_end(request: SearchRequest) -> int:
    return request.offset + request.limit


def _count_request_hits_from_index(index: Index, request: SearchRequest) -> int | None:
    return (
        None
        if request.in_keys
        else count_hits_from_index(index, AllOf((request.query, *request.filters)))
    )


def _get_top_hits(index: Index, request: SearchRequest) -> tuple[Measured, int]:
    """Return at least the hits up to the end of the requested page, and the total hit count.

    If the sort field is numeric and the total is known, scan progressively wider ranges of that field in sort order
    until the page is full.
    """
    field = (
        index.spec.sort_fields.get(request.sort_by.field) if request.sort_by else None
    )
    if field in index.spec.searchable(Numeric) and (
        total := _count_request_hits_from_index(index, request)
    ):
        descending = request.sort_by.descending
        for bound in index.paths.edges(
            field, 2 * _page_end(request) * index.n_docs / total, descending=descending
        ):
            range_filter = (
                InRange(field.name, low=bound)
                if descending
                else InRange(field.name, high=bound)
            )
            hits = measure(
                _hits(index, replace(request, filters=[*request.filters, range_filter]))
            )
            if hits.n_rows >= min(_page_end(request), total):
                return hits, total
    hits = measure(_hits(index, request))
    return hits, hits.n_rows


def _hits(index: Index, request: SearchRequest) -> DataFrame:
    """Return ``doc_key`` and ``matched_terms`` for every hit, plus ``score`` and ``sort_key`` where applicable."""
    sort_key = (
        {"sort_key": index.sort_key(request.sort_by.field)} if request.sort_by else {}
    )
    evaluation = ConditionEvaluation(
        index, [request.query, *request.filters], [], request
    )
    hit = Hit(index)
    score = [request.scorer(hit).alias("score")] if request.scorer else []
    if sort_key and isinstance(index.spec.sort_fields[request.sort_by.field], Numeric):
        df = evaluation.rows(hit, {}, request.in_keys, **sort_key)
    else:
        df = evaluation.rows(hit, sort_key, request.in_keys)
    df = df.withColumn("query_payload", lit(request.payload).cast("binary"))
    return df.select("doc_key", "matched_terms", *score, *sort_key)


def _format_hits(
    index: Index, request: SearchRequest, formatter: SnippetFormatter, hits: DataFrame
) -> DataFrame:
    """Fetch and format hit content. Untyped documents are returned as a ``doc`` map unless fields are specified."""
    as_map = request.return_fields is None and is_untyped(index.docs)
    names = (
        stored_columns(index.docs)
        if request.return_fields is None
        else request.return_fields
    )
    fields = (
        {}
        if as_map
        else {f"_field_{i}": name for i, name in enumerate(dict.fromkeys(names))}
    )
    terms = col("matched_terms")

    doc_columns = {column: index.stored(name) for column, name in fields.items()}
    formatted = {
        column: formatter.field(name, col(column), terms)
        for column, name in fields.items()
    }
    if as_map:
        doc_columns["doc"], formatted["doc"] = col("doc"), formatter.fields(
            col("doc"), terms
        )
    if request.with_payloads:
        doc_columns["hit_payload"] = col("_payload")
    if request.highlight or request.summarize:
        doc_columns["_lang"] = col("_lang")
    df = index.attach(hits, doc_columns)
    df = (
        repartition_small_input(df, "doc_key")
        if request.highlight or request.summarize
        else df
    ).withColumns(formatted)

    projection = [
        col(name)
        for name in ("place", "doc_key", "score", "hit_payload", "doc")
        if name in df.columns
    ]
    if request.with_sort_keys:
        projection.append(col("sort_key"))
    for column, name in fields.items():
        output_name = f"doc_{name}" if name in _RESULT_COLUMNS else name
        projection.append(col(column)["text"].alias(output_name))
        if formatter.summarizes(name):
            projection.append(
                col(column)["n_fragments"].alias(f"{output_name}_fragments")
            )
    return df.select(*projection)

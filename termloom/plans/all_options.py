"""Run a batch of searches from a DataFrame, applying every option that each search sets."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    nvl,
    sort_array,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from termloom.functions.expressions import fingerprint, is_non_empty, sql_in
from termloom.functions.snippets import Highlight, Summarize, format_with_row_options
from termloom.functions.values import normalize_tags
from termloom.index import Index
from termloom.operators import filters
from termloom.operators.expansion import default_expanders, conditional_expander
from termloom.operators.joins import union_by_name
from termloom.operators.matching import (
    Expander,
    ResolvedQueries,
    find_hits,
    locations,
    matched_terms,
    min_phrase_slop,
    phrase_slots,
)
from termloom.operators.ranking import (
    Paginator,
    take_top_ranked,
    has_negative_paging,
    top_per_group,
)
from termloom.operators.rejects import validate_rows
from termloom.operators.scoring import SCORERS, Hit, Scorer, tfidf
from termloom.plans import search_table
from termloom.plans.search_table import (
    PerSearchSortOrder,
    has_flag,
    has_no_query,
    query_language,
)
from termloom.session import run_concurrently
from termloom.sources.dataset import SEARCH_OPTIONS, STYLE_OPTIONS
from termloom.sources.scratch import materialize, measure, repartition_small_input
from termloom.spec import Tag, Text

# A search with no query terms gets its candidates from the first of these options that is set.
_FILTER_OPTIONS = ("in_keys", "any_tags", "filters")

# Searches with equal values for these options return the same hits in the same order.
# The first group only affects query term matching.
_WORD_OPTIONS = ("query_text", "words", "lang", "expander", "in_fields", "slop")
_ORDER_OPTIONS = ("scorer", "payload", "sort_field", "sort_desc")
_HIT_OPTIONS = (*_WORD_OPTIONS, *_FILTER_OPTIONS, "exclude_text", *_ORDER_OPTIONS)


class SearchBatchResult(NamedTuple):
    """The result pages and the rejected searches, each with a rejection ``reason``."""

    pages: DataFrame
    rejected: DataFrame


def run_searches(
    index: Index,
    searches: DataFrame,
    *,
    returnable: list[str],
    tag_field: str = "tags",
    expanders: Mapping[str, Expander] | None = None,
    scorers: Mapping[str, Scorer] = SCORERS,
    highlight: Highlight | None = None,
    summarize: Summarize | None = None,
) -> SearchBatchResult:
    """Run a batch of searches. Each row has a ``query_id`` and any of the columns in ``SEARCH_OPTIONS``.

    Unless the search is ``VERBATIM``, query terms are expanded by the named ``expander``, or by stemming and
    phonetic matching by default. An empty query starts from all documents. Hits must also satisfy the slop, have one
    of ``any_tags`` in ``tag_field``, pass the filters, be in ``in_keys`` and contain no excluded term. They are
    ordered by ``sort_field`` if it is set, and otherwise by the named ``scorer`` (TF-IDF by default).

    Result pages have ``query_id, place, doc_key, score, total`` and ``content``, a map of the ``returnable``
    fields that the search requests. ``highlight`` and ``summarize`` apply to all searches. For per-search
    formatting, set the columns with the same names in ``STYLE_OPTIONS``.
    """
    spec, expanders = index.spec, expanders or {}
    formatter = spec.formatter(highlight, summarize)
    style_columns = {"highlight", "summarize"} & set(searches.columns)
    if style_columns:
        spec.require("highlights")
    options_schema = StructType.fromDDL(f"{SEARCH_OPTIONS}, {STYLE_OPTIONS}")
    missing_fields = [
        field for field in options_schema if field.name not in searches.columns
    ]
    searches = searches.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    rejection_rules = {
        "unsupported_language": query_language(spec).isNull(),
        "unknown_expander": ~expr(sql_in("expander", ["", *expanders])),
        "unknown_scorer": ~expr(sql_in("scorer", ["", *scorers])),
        "unsortable_field": search_table.has_invalid_sort_field(spec),
        "negative_paging": has_negative_paging(),
    }
    accepted, rejected = validate_rows(searches, "query_id", rejection_rules)

    columns = ["query_id", "place", "doc_key", "score", "total"]
    pages = (
        _SearchBatch(index, accepted, tag_field, expanders, scorers)
        .pages()
        .select(*columns, "matched_terms")
    )
    pages = search_table.add_content(
        index, pages, accepted, returnable, "highlight", "summarize"
    )
    content = formatter.fields(col("content"), col("matched_terms"))
    if style_columns:
        content = transform_values(
            content, lambda name, value: _format_field_value(index, name, value)
        )
    pages = (
        repartition_small_input(pages, "doc_key")
        if highlight or summarize or style_columns
        else pages
    )
    return SearchBatchResult(pages.select(*columns, content.alias("content")), rejected)


def _format_field_value(index: Index, name: Column, value: Column) -> Column:
    formatted = format_with_row_options(
        name, value, col("matched_terms"), index.spec.document_cutter()
    )
    return when(
        name.isin([field.name for field in index.spec.searchable(Text)]), formatted
    ).otherwise(value)


class _SearchBatch:
    """A batch of valid searches, deduplicated so that each runs once. Unused options are left out of the plan."""

    def __init__(
        self,
        index: Index,
        searches: DataFrame,
        tag_field: str,
        expanders: Mapping[str, Expander],
        scorers: Mapping[str, Scorer],
    ):
        self._index, self._tag_field = index, tag_field
        # An empty name selects the default.
        self._expanders = [
            *(("", expander) for expander in default_expanders(index.spec)),
            *expanders.items(),
        ]
        self._scorers = {"": tfidf, **scorers}

        language = query_language(index.spec)
        normalized_options = {
            "words": search_table.tokenize_query(index.spec, language),
            "lang": language,
            "any_tags": normalize_tags(col("any_tags")),
            "expander": when(~has_flag("VERBATIM"), expr("coalesce(expander, '')")),
            "scorer": expr("coalesce(scorer, '')"),
            "payload": expr("IF(scorer != '', payload, NULL)"),
            "sort_desc": expr("sort_field IS NOT NULL AND sort_desc IS TRUE"),
            "exclude_text": expr("nullif(exclude_text, '')"),
        }
        filter_sources = (
            when(is_non_empty(col(name)), name) for name in _FILTER_OPTIONS
        )
        candidate_source = coalesce(
            *filter_sources, expr("nvl2(exclude_text, 'exclude_text', 'nothing')")
        )
        measured_requests = measure(
            searches.withColumns(normalized_options)
            .withColumn("source", when(has_no_query(), candidate_source))
            .withColumns(
                {name: when(~has_no_query(), col(name)) for name in _WORD_OPTIONS}
            )
            .withColumnRenamed("query_id", "request_id")
            .withColumn("query_id", fingerprint(*_HIT_OPTIONS)),
            **{
                name: sort_array(collect_set(name))
                for name in ("expander", "scorer", "sort_field", "source")
            },
            **{
                name: bool_or(is_non_empty(col(name)))
                for name in ("in_fields", *_FILTER_OPTIONS)
            },
            slop=count("slop") > 0,
            exclude_text=expr(
                "bool_or(exclude_text IS NOT NULL AND source IS DISTINCT FROM 'exclude_text')"
            ),
        )
        self._used = measured_requests.figures
        self._pages = Paginator(
            measured_requests.frame.select(
                "request_id", "query_id", "page_offset", "page_size"
            )
        )
        self._searches = materialize(
            measured_requests.frame.select(
                "query_id", "source", *_HIT_OPTIONS
            ).distinct()
        )

    def pages(self) -> DataFrame:
        sorting = PerSearchSortOrder(self._index, self._used["sort_field"])
        relevance = expr("IF(sort_field IS NULL, round(score, 6), NULL) AS relevance")
        columns = ["query_id", "doc_key", "score", relevance, *sorting.keys()]
        order = [*sorting.order(), desc("relevance"), asc("doc_key")]
        source_rankers = {
            "nothing": self._all_ranked,
            "exclude_text": self._all_but_excluded,
        }
        rankers = [
            self._found,
            *(
                rank
                for source, rank in source_rankers.items()
                if source in self._used["source"]
            ),
        ]
        ranked = run_concurrently(
            self._index.spark,
            [partial(rank, sorting, columns, order) for rank in rankers],
        )
        ranked = union_by_name(ranked).select(
            "query_id", "place", "doc_key", "score", "total", "matched_terms"
        )
        pages = self._pages.deal(ranked)
        return pages.withColumns(
            {
                "query_id": col("request_id"),
                "matched_terms": nvl("matched_terms", array()),
            }
        )

    def _found(
        self, sorting: PerSearchSortOrder, columns: list, order: list[Column]
    ) -> DataFrame:
        """Return the top hits and total counts for searches that filter by terms, keys, tags or ranges."""
        hits = self._hits(sorting).select(*columns, "matched_terms")
        if self._used["in_keys"]:
            hits = filters.keep_listed_keys(hits, self._searches)
        if self._used["exclude_text"]:
            hits = search_table.filter_excluded_hits(self._index, hits, self._searches)
        return self._pages.rank(hits, order)

    def _all_ranked(
        self, sorting: PerSearchSortOrder, columns: list, order: list[Column]
    ) -> DataFrame:
        """Return the top hits and total counts for match-all searches."""
        docs = self._all_documents(
            sorting, self._searches.filter("source = 'nothing'")
        ).select(*columns)
        return self._pages.rank(docs, order, with_total=False).withColumn(
            "total", lit(self._index.n_docs)
        )

    def _all_but_excluded(
        self, sorting: PerSearchSortOrder, columns: list, order: list[Column]
    ) -> DataFrame:
        """Return the top hits and total counts for searches that only exclude terms.

        Documents are ranked once per distinct sort order. Each search takes the top N, where N is its paging depth
        plus the number of documents it excludes.
        """
        index = self._index
        searches = self._searches.filter("source = 'exclude_text'")
        exclusion_queries = ResolvedQueries.of(
            index, searches.selectExpr("query_id", "exclude_text AS query_text")
        )
        excluded = materialize(
            find_hits(index, exclusion_queries, any_word=True).select(
                "query_id", "doc_key"
            )
        )
        search_counts = searches.join(self._pages.depths(), "query_id")
        search_counts = search_counts.join(
            excluded.groupBy("query_id").count(), "query_id", "left"
        ).fillna({"count": 0})
        limit_columns = {
            "order_id": fingerprint(*_ORDER_OPTIONS),
            "n_hits": index.n_docs - col("count"),
            "n_places": expr(f"least(depth + count, {index.n_docs})"),
        }
        limits = measure(
            search_counts.withColumns(limit_columns), most=F.max("n_places")
        )

        sort_orders = limits.frame.groupBy(
            col("order_id").alias("query_id"), *_ORDER_OPTIONS
        )
        docs = self._all_documents(
            sorting, sort_orders.agg(F.max("n_places").alias("depth")), "depth"
        )
        max_depth = limits.figures["most"] or 0
        top_docs = top_per_group(
            docs.select(*columns, "depth"),
            "query_id",
            order,
            max_depth,
            own_depth="depth",
        )
        top_docs = top_docs.selectExpr(
            "query_id AS order_id", "place", "doc_key", "score"
        )
        candidates = take_top_ranked(
            limits.frame.select("query_id", *limit_columns), top_docs, "order_id"
        )
        hits = candidates.join(
            excluded, ["query_id", "doc_key"], "left_anti"
        ).withColumnRenamed("place", "among_all")
        return self._pages.rank(
            hits, [asc("among_all")], with_total=False
        ).withColumnRenamed("n_hits", "total")

    def _all_documents(
        self, sorting: PerSearchSortOrder, sort_orders: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Score every document once for each distinct sort order in ``sort_orders``."""
        hit = Hit(self._index)
        score = self._score(hit)
        sort_orders = sort_orders.select(*_order_option_columns(), *extra_columns)
        docs = filters.match_everything(
            self._index, sort_orders, sorting.doc_columns() | hit.doc_columns
        )
        return docs.withColumns(hit.without_matches()).withColumn("score", score)

    def _hits(self, sorting: PerSearchSortOrder) -> DataFrame:
        """Return the scored documents that match each search's terms, slop, tags and ranges."""
        index, spec = self._index, self._index.spec
        option_columns = _order_option_columns()
        aggregates = [matched_terms()]
        columns = sorting.doc_columns()
        predicate = lit(True)
        if self._used["filters"]:
            option_columns += filters.range_bounds(spec)
            columns |= filters.range_values(index)
            predicate &= filters.in_ranges(spec)
        if self._used["any_tags"]:
            option_columns.append("any_tags")
            columns["tags"] = index.parsed(self._tag_field, Tag)
            predicate &= expr("size(any_tags) = 0 OR arrays_overlap(any_tags, tags)")
        if self._used["slop"]:
            option_columns += ["slop", phrase_slots(col("words")).alias("phrase")]
            aggregates.append(locations(spec))
            predicate &= expr("slop IS NULL OR size(phrase) = 0") | (
                min_phrase_slop(col("phrase")) <= col("slop")
            )
        return find_hits(
            index,
            self._queries(),
            *aggregates,
            scorer=self._score,
            columns=columns,
            options=self._searches.select(*option_columns),
            also=self._wordless_candidates(),
            many=True,
        ).filter(predicate)

    def _queries(self) -> ResolvedQueries:
        columns = ["query_id", "query_text", "words", "lang", "expander"]
        columns += ["in_fields"] if self._used["in_fields"] else []
        expanders = [
            conditional_expander(col("expander") == name, expander)
            for name, expander in self._expanders
            if name in self._used["expander"]
        ]
        return ResolvedQueries.of(
            self._index, self._searches.select(*columns), *expanders
        )

    def _score(self, hit: Hit) -> Column:
        score = lit(None).cast("double")
        for name in self._used["scorer"]:
            score = when(col("scorer") == name, self._scorers[name](hit)).otherwise(
                score
            )
        return score

    def _wordless_candidates(self) -> DataFrame | None:
        index = self._index
        sources = {
            "in_keys": lambda searches: filters.listed_keys(searches).join(
                index.docs, "doc_key", "left_semi"
            ),
            "any_tags": lambda searches: filters.match_tags(
                index, self._tag_field, searches
            ).drop("n_tags"),
            "filters": lambda searches: filters.match_ranges(index, searches),
        }
        used = [name for name in sources if name in self._used["source"]]
        return (
            union_by_name(
                sources[name](self._searches.filter(col("source") == name))
                for name in used
            )
            if used
            else None
        )


def _order_option_columns() -> list[str | Column]:
    return [
        "query_id",
        "scorer",
        "sort_field",
        "sort_desc",
        col("payload").alias("query_payload"),
    ]

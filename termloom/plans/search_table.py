"""Evaluate a table of searches in one pass over an index, one option type at a time.

Each search has a ``query_id`` and a subset of the columns in ``termloom.sources.dataset.SEARCH_OPTIONS``.
``termloom.plans.all_options`` applies all options at once.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    size,
    transform,
    when,
)

from termloom.functions.expressions import is_non_empty, sql_in
from termloom.index import Index
from termloom.operators import bitsets, filters
from termloom.operators.expansion import DEFAULT_QUERY_LANGUAGE
from termloom.operators.joins import lookup_join, union_by_name
from termloom.operators.matching import (
    ResolvedQueries,
    find_hits,
    locations,
    match_pairs,
    min_phrase_slop,
    count_phrase_occurrences,
    phrase_slots,
)
from termloom.operators.ranking import score_order, rank_in_groups, top_per_group
from termloom.operators.scoring import Scorer, tfidf
from termloom.sources.scratch import materialize
from termloom.sources.selection import TermFilter
from termloom.spec import IndexSpec, Numeric


class PerSearchSortOrder:
    """A shared sort order for searches that each set their own ``sort_field`` (one of ``fields``) and ``sort_desc``."""

    def __init__(self, index: Index, fields: Iterable[str]):
        self._index = index
        self._fields = {f"sort_{i}": name for i, name in enumerate(fields)}

    def doc_columns(self) -> dict[str, Column]:
        """Return the column expressions over ``docs`` that ``keys`` requires."""
        return {
            column: self._index.sort_key(name) for column, name in self._fields.items()
        }

    def keys(self) -> list[Column]:
        """Return the three sort key columns that ``order`` requires. Keys that a search does not use are null."""
        numeric_keys = [lit(None).cast("double")]
        text_keys = [lit(None).cast("string")]
        for column, name in self._fields.items():
            is_numeric = isinstance(self._index.spec.sort_fields[name], Numeric)
            (numeric_keys if is_numeric else text_keys).append(
                when(col("sort_field") == name, col(column))
            )
        numeric_key = coalesce(*numeric_keys)
        text_key = coalesce(*text_keys)
        is_desc = expr("sort_desc IS TRUE")
        return [
            when(is_desc, -numeric_key).otherwise(numeric_key).alias("rising_number"),
            when(~is_desc, text_key).alias("rising_text"),
            when(is_desc, text_key).alias("falling_text"),
        ]

    @staticmethod
    def order() -> list[Column]:
        return [
            asc_nulls_last("rising_number"),
            asc_nulls_last("rising_text"),
            desc_nulls_last("falling_text"),
        ]


def has_no_query() -> Column:
    return expr("coalesce(query_text, '') = ''")


def has_flag(name: str) -> Column:
    return coalesce(array_contains("flags", name), lit(False))


def tokenize_query(spec: IndexSpec, language_name: Column | None = None) -> Column:
    """Tokenize ``query_text``, removing stop words unless the ``NOSTOPWORDS`` flag is set."""
    tokenizer = spec.query_cutter(language_name)
    text = col("query_text")
    return when(has_flag("NOSTOPWORDS"), tokenizer.words(text)).otherwise(
        tokenizer.terms(text)
    )


def query_language(spec: IndexSpec) -> Column:
    """Resolve ``lang`` to a language name: English if it is null or blank, and null if it is unsupported."""
    language_name = spec.analyzer.language_name(col("lang"))
    return when(
        expr("trim(coalesce(lang, '')) = ''"), DEFAULT_QUERY_LANGUAGE
    ).otherwise(language_name)


def has_invalid_sort_field(spec: IndexSpec) -> Column:
    return col("sort_field").isNotNull() & ~expr(sql_in("sort_field", spec.sort_fields))


def match_phrases(index: Index, searches: DataFrame) -> DataFrame:
    """Return hits that contain their query as an exact phrase, with the occurrence count in ``n_matches``."""
    hits = _find_hits_with_positions(index, searches).withColumn(
        "n_matches", count_phrase_occurrences(col("phrase"))
    )
    return hits.filter("n_matches > 0")


def match_within_slop(index: Index, searches: DataFrame) -> DataFrame:
    """Return hits whose terms occur in order with a ``min_gap`` of at most ``slop``. A null slop skips the check."""
    gap = when(col("slop").isNotNull(), min_phrase_slop(col("phrase")))
    return (
        _find_hits_with_positions(index, searches, "slop")
        .withColumn("min_gap", gap)
        .filter("slop IS NULL OR min_gap <= slop")
    )


def match_excluding(index: Index, searches: DataFrame) -> DataFrame:
    """Return verbatim hits that contain no term of ``exclude_text``. An empty query matches all documents."""
    hits = find_hits(
        index, ResolvedQueries.of(index, searches.select("query_id", "query_text"))
    )
    match_all_hits = filters.match_everything(
        index, searches.filter(has_no_query()).select("query_id")
    )
    return filter_excluded_hits(
        index, hits.select("query_id", "doc_key").unionByName(match_all_hits), searches
    )


def count_matches(index: Index, searches: DataFrame) -> DataFrame:
    """Return ``query_id, total`` for every search, using bitsets to avoid producing a row per hit.

    A hit contains all terms of ``query_text`` verbatim (at least one if ``any_word`` is set) and no term of
    ``exclude_text``. An empty query matches all documents.
    """
    query_terms, excluded_terms = (
        index.spec.analyzer.terms(col(name)) for name in ("query_text", "exclude_text")
    )
    include_clauses = (
        when(has_no_query(), array())
        .when(
            col("any_word") | (size(query_terms) == 0),
            array(bitsets.clause(query_terms)),
        )
        .otherwise(transform(query_terms, lambda term: bitsets.clause(array(term))))
    )
    exclude_clauses = transform(
        excluded_terms, lambda term: bitsets.clause(lacks=array(term))
    )
    queries = searches.select(
        "query_id", array_union(include_clauses, exclude_clauses).alias("clauses")
    )
    return bitsets.count_hits(
        index.term_sets(TermFilter.of(bitsets.extract_clause_terms(queries))),
        queries,
        index.n_docs,
    )


def filter_excluded_hits(
    index: Index, hits: DataFrame, searches: DataFrame
) -> DataFrame:
    """Drop hits that contain any term of their search's ``exclude_text``.

    The lookup is restricted to the given hits, so excluding a common term costs no more than excluding a rare one.
    """
    exclusion_queries = ResolvedQueries.of(
        index, searches.selectExpr("query_id", "exclude_text AS query_text")
    )
    hits = materialize(hits)
    join_keys = ["query_id", "doc_key"]
    return lookup_join(
        hits,
        match_pairs(index, exclusion_queries, hits).select(*join_keys),
        join_keys,
        "left_anti",
    )


def diff_hits(before: Index, after: Index, searches: DataFrame) -> DataFrame:
    """Return verbatim hits found in only one of two index snapshots; ``change_kind`` is ``entered`` or ``left``."""
    queries = ResolvedQueries.of(before, searches)
    signed_hits = union_by_name(
        find_hits(index, queries).select("query_id", "doc_key", lit(sign).alias("sign"))
        for index, sign in ((before, -1), (after, 1))
    )
    changes = (
        signed_hits.groupBy("query_id", "doc_key")
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0")
    )
    return changes.selectExpr(
        "query_id", "doc_key", "IF(net > 0, 'entered', 'left') AS change_kind"
    )


def sort_hits(index: Index, queries: ResolvedQueries, searches: DataFrame) -> DataFrame:
    """Return ``query_id, place, doc_key`` for all hits, ranked by each search's ``sort_field`` and ``sort_desc``."""
    options = searches.select("query_id", "sort_field", "sort_desc")
    sort_order = PerSearchSortOrder(index, index.spec.sort_fields)
    hits = find_hits(index, queries, columns=sort_order.doc_columns(), options=options)
    keyed = hits.select("query_id", "doc_key", *sort_order.keys())
    ranked = rank_in_groups(keyed, ["query_id"], [*sort_order.order(), asc("doc_key")])
    return ranked.select("query_id", "place", "doc_key")


def add_content(
    index: Index, hits: DataFrame, searches: DataFrame, fields: list[str], *options: str
) -> DataFrame:
    """Add a ``content`` map of the ``fields`` listed in ``return_fields``, or of all ``fields`` if it is empty.

    Also adds the document's ``_lang`` and the search columns named in ``options``.
    """
    values = array(*(index.stored(name).cast("string") for name in fields))
    search_options = searches.select("query_id", "return_fields", *options)
    joined = lookup_join(
        hits, search_options, "query_id", salt_by="doc_key", costly=True
    )
    enriched = index.attach(
        joined, {"content": map_from_arrays(lit(fields), values), "_lang": col("_lang")}
    )

    def should_return(name: Column, value: Column) -> Column:
        return value.isNotNull() & (
            ~is_non_empty(col("return_fields")) | array_contains("return_fields", name)
        )

    return enriched.withColumn("content", map_filter("content", should_return)).drop(
        "return_fields"
    )


def search_across_indexes(
    indexes: list[Index], searches: DataFrame, top_k: int, scorer: Scorer = tfidf
) -> DataFrame:
    """Return the top verbatim hits across several indexes, scoring each hit with its own index's statistics."""
    hits = union_by_name(
        find_hits(index, ResolvedQueries.of(index, searches), scorer=scorer).select(
            "query_id", lit(index.spec.name).alias("index_name"), "doc_key", "score"
        )
        for index in indexes
    )
    return top_per_group(
        hits, "query_id", score_order("index_name", "doc_key"), top_k, with_total=True
    )


def _find_hits_with_positions(
    index: Index, searches: DataFrame, *options: str
) -> DataFrame:
    searches = searches.withColumn(
        "words", index.spec.query_cutter().terms(col("query_text"))
    )
    phrases = searches.select(
        "query_id", phrase_slots(col("words")).alias("phrase"), *options
    )
    return find_hits(
        index,
        ResolvedQueries.of(index, searches),
        locations(index.spec),
        options=phrases,
    )

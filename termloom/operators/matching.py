"""Match a batch of queries against an index in one pass.

The words of a query are numbered by ``slot``. A word always matches the identical term, and *expanders* map it
to additional index terms, such as those with the same stem. Each word-to-term mapping is a *route*, with a
``cost`` (edit distance or synonym hops) and optional constraints: the text ``fields`` that it applies to, and
the ``stem`` that the term must have in the document's language.

Joining the query terms with the postings produces *matches*, one per query, document and term. These are
aggregated into *hits*, one per query and document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    exists,
    expr,
    flatten,
    forall,
    lit,
    struct,
    transform,
    when,
)

from termloom import settings
from termloom.functions.expressions import is_non_empty
from termloom.functions.positions import field_index_of, phrase_count, min_phrase_gap
from termloom.index import Index
from termloom.operators.joins import lookup_join, union_by_name
from termloom.operators.postings_join import join_postings
from termloom.operators.scoring import Hit, Scorer
from termloom.sources.scratch import (
    Measured,
    repartition_for_shuffle,
    materialize_with_metrics,
    measure,
)
from termloom.sources.selection import TermFilter
from termloom.spec import IndexSpec, Text

# Takes rows with a ``word`` column and returns one row for each additional ``term`` that the word expands to.
# It may add ``cost`` and ``stem``, and add or restrict ``fields``.
Expander = Callable[[Index, DataFrame], DataFrame]

_ROUTE_DEFAULTS = {
    "cost": "0",
    "fields": "CAST(NULL AS array<int>)",
    "stem": "string(NULL)",
}

# If more queries than this share a term, conjunctive (AND) queries are matched starting from their rarest word.
_MAX_SHARING = 32

# Queries with more terms than this use a regular join on every term instead of rarest-word lookups.
_MAX_LOOKUPS = 256


class ResolvedQueries:
    """A table of queries resolved to index terms.

    Attributes:
        table: One row per query and term: ``query_id, n_words, term, routes``.
        terms: The filter that selects the postings for these terms.
        crowded: Whether many queries may share a term.
        han_phrases: ``query_id`` and the term slots of each long Han word, or None if no query has one.
    """

    han_phrases: Measured | None = None

    def __init__(
        self,
        index: Index,
        words: DataFrame,
        *expanders: Expander,
        repeats: bool = False,
    ):
        """Resolve ``query_id, n_words, slot, word`` rows. Set ``repeats`` if a query may contain duplicate words."""
        routes = union_by_name(
            [
                words.withColumn("term", col("word")),
                *(expand(index, words) for expand in expanders),
            ]
        )
        self.limits = {"fields", "stem"} & set(routes.columns)
        self.one_route_each = not (expanders or repeats)

        route_exprs = [
            name if name in routes.columns else f"{sql} AS {name}"
            for name, sql in _ROUTE_DEFAULTS.items()
        ]
        route_sql = f"struct(slot, {', '.join(route_exprs)})"
        if self.one_route_each:
            query_terms = routes.selectExpr(
                "query_id", "n_words", "term", f"array({route_sql}) AS routes"
            )
        else:
            query_terms = routes.groupBy("query_id", "n_words", "term").agg(
                expr(f"collect_set({route_sql}) AS routes")
            )
        self.table = measure(query_terms)

        terms = self.table.frame.select("term")
        if (
            self.table.fits_broadcast
            and self.table.n_rows <= settings.PUSHDOWN_TERMS.get(index.spark)
        ):
            queries_per_term = Counter(row.term for row in terms.collect())
            self.terms = TermFilter(listed=tuple(sorted(queries_per_term)))
            self.crowded = max(queries_per_term.values(), default=0) > _MAX_SHARING
        else:
            counts = measure(terms.groupBy("term").count(), sharing=F.max("count"))
            self.terms = TermFilter(
                table=counts.derive(counts.frame.select("term"), extra_numbers=-1)
            )
            self.crowded = (
                not self.table.fits_broadcast
                or (counts.figures["sharing"] or 0) > _MAX_SHARING
            )

    @classmethod
    def of(
        cls, index: Index, searches: DataFrame, *expanders: Expander
    ) -> ResolvedQueries:
        """Resolve a table with one row per query: ``query_id`` and either ``query_text`` or pre-tokenized ``words``.

        Optional columns are ``lang``, the name of the query's language, and ``in_fields``, the names of
        the text fields to search (null or empty means all fields).
        """
        tokenizer = index.spec.query_cutter(
            col("lang") if "lang" in searches.columns else None
        )
        if "words" not in searches.columns:
            searches = searches.withColumn("words", tokenizer.terms(col("query_text")))
        if "in_fields" in searches.columns:
            searches = searches.withColumn(
                "fields", _field_numbers(index.spec, col("in_fields"))
            )
        words = searches.selectExpr(
            "* EXCEPT (words)",
            "size(array_distinct(words)) AS n_words",
            "posexplode(array_distinct(words)) AS (slot, word)",
        )
        queries = cls(index, words, *expanders)
        if tokenizer.segments is not False and "query_text" in searches.columns:
            slots = transform(
                tokenizer.han_phrases(col("query_text")),
                lambda terms: _slots(terms, col("words")),
            )
            phrases = measure(
                searches.select("query_id", slots.alias("han_phrases")).filter(
                    "size(han_phrases) > 0"
                )
            )
            queries.han_phrases = phrases if phrases.n_rows else None
        return queries

    def n_matched(self) -> Column:
        """Return an aggregate that counts the query words matched by a hit."""
        if self.one_route_each:
            return expr("int(count(*)) AS n_matched")
        return expr(
            "size(array_distinct(flatten(collect_list(routes.slot)))) AS n_matched"
        )


class CountedRows(NamedTuple):
    """Matches or hits, with an upper bound on the number of hits (0 if unknown)."""

    frame: DataFrame
    most_hits: int


def find_hits(
    index: Index, queries: ResolvedQueries, *aggregates: Column, **options: Any
) -> DataFrame:
    """Return the hits without their count. See ``find_hits_with_count`` for the arguments."""
    return find_hits_with_count(index, queries, *aggregates, **options).frame


def find_hits_with_count(
    index: Index,
    queries: ResolvedQueries,
    *aggregates: Column,
    any_word: bool = False,
    scorer: Scorer | None = None,
    columns: Mapping[str, Column] | None = None,
    options: DataFrame | None = None,
    also: DataFrame | None = None,
    many: bool = False,
    hit: Hit | None = None,
) -> CountedRows:
    """Return one row per query and document that matches all query words, or at least one with ``any_word``.

    A query with no words matches nothing. Rows contain ``query_id, doc_key, n_matched`` plus any requested columns.

    Args:
        aggregates: Aggregates over each hit's matches, such as ``matched_terms()``.
        scorer: Computes the ``score`` column.
        columns: Named expressions over the index's ``docs`` table.
        options: Additional columns keyed by ``query_id``, such as ``query_payload`` for the scorer.
        also: ``query_id, doc_key`` rows to include as hits without matching any word.
        many: Join the hits to ``docs`` without materializing them. Set this if many will be discarded.
        hit: The ``Hit`` to pass to the scorer, if a downstream step has already requested statistics from it.
    """
    hit = hit or Hit(index)
    score = scorer(hit) if scorer else None
    matches, max_hits = _match_terms_with_count(
        index, queries, with_df=hit.uses_df, all_words=not any_word
    )
    han_phrases = None if any_word else queries.han_phrases
    if han_phrases:
        aggregates = (*aggregates, locations(index.spec, "han_locations"))
    hits = matches.groupBy("query_id", "n_words", "doc_key").agg(
        queries.n_matched(), *aggregates, *hit.aggregates()
    )
    if not any_word:
        hits = hits.filter("n_matched = n_words")
    if han_phrases:
        all_phrases_match = forall(
            "han_phrases",
            lambda slots: phrase_count(_word_positions(slots, "han_locations")) > 0,
        )
        hits = lookup_join(
            hits, han_phrases, "query_id", "left", salt_by="doc_key", costly=True
        )
        hits = hits.filter(coalesce(all_phrases_match, lit(True))).drop(
            "han_phrases", "han_locations"
        )
    if also is not None:
        hits = union_by_name([hits, also])
    hits = index.attach(hits, {**(columns or {}), **hit.doc_columns}, many=many)
    if options is not None:
        hits = lookup_join(hits, options, "query_id", salt_by="doc_key", costly=True)
    return CountedRows(
        hits if score is None else hits.withColumn("score", score),
        max_hits if also is None else 0,
    )


def score_pairs(
    index: Index, queries: ResolvedQueries, pairs: DataFrame, scorer: Scorer
) -> DataFrame:
    """Add a ``score`` column to distinct ``query_id, doc_key`` pairs, whether or not the document matches."""
    hit = Hit(index)
    score = scorer(hit)
    match_stats = (
        match_pairs(index, queries, pairs, with_df=hit.uses_df)
        .groupBy("query_id", "doc_key")
        .agg(F.max("n_words").alias("n_words"), queries.n_matched(), *hit.aggregates())
    )
    pairs_with_stats = pairs.join(match_stats, ["query_id", "doc_key"], "left")
    return index.attach(pairs_with_stats, hit.doc_columns).withColumn("score", score)


def match_terms(
    index: Index,
    queries: ResolvedQueries,
    *,
    with_df: bool = False,
    all_words: bool = False,
) -> DataFrame:
    """Join the postings with ``queries.table``, adding the document frequency ``df`` if ``with_df`` is set.

    With ``all_words``, matches may be omitted for documents that do not contain every query word.
    """
    return _match_terms_with_count(
        index, queries, with_df=with_df, all_words=all_words
    ).frame


def _match_terms_with_count(
    index: Index, queries: ResolvedQueries, *, with_df: bool, all_words: bool
) -> CountedRows:
    if all_words and queries.crowded:
        matches, max_hits = _match_from_rarest_word(
            index.pinned(queries.terms), queries
        )
    else:
        # Computing document frequencies, or detecting hot terms for a large join, scans the postings a second time.
        index = (
            index.pinned(queries.terms)
            if with_df or not queries.table.fits_broadcast
            else index
        )
        query_terms = _with_doc_frequency(index, queries) if with_df else queries.table
        matches = join_postings(index, queries.terms, query_terms)
        max_hits = 0
    return CountedRows(_apply_route_constraints(index.spec, queries, matches), max_hits)


def match_pairs(
    index: Index, queries: ResolvedQueries, pairs: DataFrame, *, with_df: bool = False
) -> DataFrame:
    """Look up the matches for distinct ``query_id, doc_key`` pairs by key."""
    index = index.pinned(queries.terms) if with_df else index
    query_terms = _with_doc_frequency(index, queries) if with_df else queries.table
    probes = lookup_join(
        pairs.select("query_id", "doc_key"), query_terms, "query_id", salt_by="doc_key"
    )
    return _apply_route_constraints(
        index.spec, queries, join_postings(index, queries.terms, measure(probes))
    )


def matched_terms() -> Column:
    """Return an aggregate that lists the document's distinct matching terms in byte order."""
    return expr("sort_array(collect_list(term)) AS matched_terms")


def field_counts(spec: IndexSpec) -> Column:
    """Return an aggregate that maps each text field to its number of matching term occurrences."""
    spec.require("field_identity")
    counts = [
        (lit(field.name), expr(f"sum(field_tf[{n}])"))
        for n, field in enumerate(spec.searchable(Text))
    ]
    return create_map(*(column for entry in counts for column in entry)).alias(
        "field_counts"
    )


def word_costs() -> Column:
    """Return an aggregate that lists the minimum route cost for each matched word."""
    routes_sql = "flatten(collect_list(routes))"
    min_cost_sql = f"array_min(filter({routes_sql}, route -> route.slot = slot).cost)"
    return expr(
        f"transform(array_distinct({routes_sql}.slot), slot -> {min_cost_sql}) AS word_costs"
    )


def locations(spec: IndexSpec, alias: str = "locations") -> Column:
    """Return an aggregate that collects match positions for ``count_phrase_occurrences`` and ``min_phrase_slop``."""
    spec.require("positions")
    return expr(f"collect_list(struct(routes, positions)) AS {alias}")


def phrase_slots(words: Column) -> Column:
    """Return the slot of each query word, preserving order and duplicates."""
    return _slots(words, words)


def count_phrase_occurrences(slots: Column) -> Column:
    """Count how often the words in ``slots`` occur in a hit as an exact phrase."""
    return phrase_count(_word_positions(slots)).cast("long")


def min_phrase_slop(slots: Column) -> Column:
    """Return the minimum slop at which a hit matches the words in ``slots`` in order, or null if it never does."""
    return min_phrase_gap(_word_positions(slots))


def _slots(phrase_words: Column, words: Column) -> Column:
    return transform(
        phrase_words,
        lambda word: (array_position(array_distinct(words), word) - 1).cast("int"),
    )


def _word_positions(slots: Column, locations_column: str = "locations") -> Column:
    """Return the positions of all terms matching each slot, restricted to the fields that its routes allow."""

    def positions_for_slot(slot: Column, location: Column) -> Column:
        def route_matches(route: Column, position: Column) -> Column:
            is_field_allowed = route["fields"].isNull() | array_contains(
                route["fields"], field_index_of(position)
            )
            return (route["slot"] == slot) & is_field_allowed

        return F.filter(
            location["positions"],
            lambda pos: exists(location["routes"], lambda r: route_matches(r, pos)),
        )

    return transform(
        slots,
        lambda slot: flatten(
            transform(locations_column, lambda loc: positions_for_slot(slot, loc))
        ),
    )


def _field_numbers(spec: IndexSpec, field_names: Column) -> Column:
    spec.require("field_identity")
    field_numbers = [
        when(array_contains(field_names, field.name), n)
        for n, field in enumerate(spec.searchable(Text))
    ]
    return when(
        is_non_empty(field_names),
        array_compact(array(*field_numbers).cast("array<int>")),
    )


def _with_doc_frequency(index: Index, queries: ResolvedQueries) -> Measured:
    """Add the document frequency ``df`` to each query term."""
    doc_frequencies = index.vocabulary(queries.terms).select("term", "df")
    if queries.terms.listed is not None:
        # There is at most one row per query term, so derive the size instead of measuring it again.
        doc_frequencies = queries.table.derive(doc_frequencies, extra_numbers=1)
    query_terms = lookup_join(
        queries.table.frame, doc_frequencies, "term", "left", salt_by="query_id"
    ).fillna({"df": 0})
    return queries.table.derive(query_terms, extra_numbers=1)


def _match_from_rarest_word(index: Index, queries: ResolvedQueries) -> CountedRows:
    """Match conjunctive (AND) queries at a cost that scales with each query's rarest word.

    Joining every query with all postings of a common word costs O(queries * documents). Instead, the rarest
    word is joined to find candidate documents, and the other terms are looked up by key in those candidates.
    Terms with no more postings than the rarest word are also joined directly, so a word that expands to many rare
    terms costs no more than their postings.
    """
    query_terms = _with_doc_frequency(index, queries).frame
    partition_keys = ["query_id"]
    if not queries.one_route_each:
        large_queries = (
            queries.table.frame.groupBy("query_id")
            .count()
            .filter(col("count") > _MAX_LOOKUPS)
        )
        query_terms = lookup_join(
            query_terms, large_queries, "query_id", "left", salt_by="term"
        )
        # Each term of a large query gets its own window partition and becomes a lead term, giving a regular join.
        query_terms = query_terms.withColumn(
            "part", expr("IF(count IS NULL, '', term)")
        )
        partition_keys.append("part")
    query_window = Window.partitionBy(*partition_keys)
    word_doc_frequency = F.sum("df").over(
        query_window.orderBy("slot").rangeBetween(Window.currentRow, Window.currentRow)
    )
    lead_terms = measure(
        repartition_for_shuffle(query_terms, partition_keys, queries.table.n_rows)
        .withColumn("slot", expr("array_min(routes.slot)"))
        .withColumn("word_df", word_doc_frequency)
        .withColumn("rarest", F.min(struct("word_df", "slot")).over(query_window))
        .withColumn("leads", expr("array_contains(routes.slot, rarest.slot)"))
        .withColumn(
            "joined", col("df") <= expr("sum(IF(leads, df, 0))").over(query_window)
        )
        .withColumn(
            "others",
            expr("collect_list(IF(joined, NULL, struct(term, df, routes)))").over(
                query_window
            ),
        )
        .filter("joined AND df > 0")
        .selectExpr(
            "query_id",
            "n_words",
            "term",
            "df",
            "routes",
            "IF(leads, others, array()) AS others",
        )
    )
    lead_matches, metrics = materialize_with_metrics(
        join_postings(index, queries.terms, lead_terms), n_rows=count("*")
    )
    candidates = lead_matches.filter("size(others) > 0").select(
        "query_id", "n_words", "doc_key", "others"
    )
    candidates = candidates if queries.one_route_each else candidates.distinct()
    probes = measure(
        candidates.selectExpr("query_id", "n_words", "doc_key", "inline(others)")
    )
    matches = lead_matches.drop("others").unionByName(
        join_postings(index, queries.terms, probes)
    )
    matches = repartition_for_shuffle(
        matches, ["query_id", "doc_key"], metrics["n_rows"] + probes.n_rows
    )
    return CountedRows(matches, metrics["n_rows"])


def _apply_route_constraints(
    spec: IndexSpec, queries: ResolvedQueries, matches: DataFrame
) -> DataFrame:
    """Filter each match's routes by their stem and field constraints, and count the term only in allowed fields."""
    if "stem" in queries.limits:
        stem = spec.analyzer.stem(col("term"), col("lang"))
        valid_routes = F.filter(
            "routes", lambda route: route["stem"].isNull() | (route["stem"] == stem)
        )
        matches = matches.withColumn("routes", valid_routes)
    if "fields" in queries.limits:
        occurs_in_fields_sql = (
            "route.fields IS NULL OR exists(route.fields, field -> field_tf[field] > 0)"
        )
        field_allowed_sql = "exists(routes, route -> route.fields IS NULL OR array_contains(route.fields, field))"
        matches = (
            matches.withColumn(
                "routes", expr(f"filter(routes, route -> {occurs_in_fields_sql})")
            )
            .withColumn(
                "field_tf",
                expr(
                    f"transform(field_tf, (n, field) -> IF({field_allowed_sql}, n, 0))"
                ),
            )
            .withColumn(
                "tf", expr("least(tf, aggregate(field_tf, 0, (total, n) -> total + n))")
            )
        )
    return matches.filter("size(routes) > 0") if queries.limits else matches

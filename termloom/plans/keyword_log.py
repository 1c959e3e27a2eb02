"""Batch evaluation of a keyword request log.

Requests with the same set of terms map to one query, regardless of case, order and punctuation. Each query is
evaluated once and its results are joined back to its requests, so a popular query costs no more than a rare one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    sort_array,
    transform,
    when,
)

from termloom.functions.snippets import Highlight, first_excerpt, locate_words
from termloom.functions.text import WordTokenizer
from termloom.index import Index
from termloom.operators import bitsets
from termloom.operators.estimates import estimate_any_word_hits
from termloom.operators.joins import lookup_join
from termloom.operators.matching import (
    Expander,
    ResolvedQueries,
    find_hits_with_count,
    find_hits,
)
from termloom.operators.pruning import approximate_top_k
from termloom.operators.ranking import (
    Paginator,
    score_order,
    has_negative_paging,
    top_per_group,
    with_page_defaults,
)
from termloom.operators.rejects import ValidationResult, validate_rows
from termloom.operators.reranking import RerankModel, rerank
from termloom.operators.scoring import Scorer, tfidf
from termloom.sources.scratch import (
    measure,
    repartition_for_output,
    repartition_small_input,
)
from termloom.spec import IndexSpec

_TERMS_PER_EXPANDED_QUERY = 20


def validate_requests(requests: DataFrame) -> ValidationResult:
    """Reject requests without an index name (``no_index_name``) or with ``negative_paging``."""
    reject_rules = {
        "no_index_name": expr("coalesce(index_name, '') = ''"),
        "negative_paging": has_negative_paging(),
    }
    return validate_rows(requests, "request_id", reject_rules)


def canonical_query_id(spec: IndexSpec, text: Column) -> Column:
    """Build a canonical ``query_id``: the distinct terms in byte order, joined by spaces."""
    return array_join(
        sort_array(array_distinct(WordTokenizer(spec.analyzer.stop_words).terms(text))),
        " ",
    )


def build_distinct_queries(index: Index, df: DataFrame) -> ResolvedQueries:
    """Deduplicate and resolve the queries in ``df``, whose ``query_id`` must come from ``canonical_query_id``."""
    return ResolvedQueries.of(
        index,
        df.select("query_id").distinct().withColumn("query_text", col("query_id")),
    )


class KeywordLog:
    """A batch of requests (``request_id, query_text, page_offset, page_size``) against one index.

    Duplicate rows are dropped. Unless a method says otherwise, a hit must match every term of its request, either
    directly or through an expansion.
    """

    def __init__(self, index: Index, requests: DataFrame, *expanders: Expander):
        self._index = index
        keyed = with_page_defaults(requests).withColumn(
            "query_id", canonical_query_id(index.spec, col("query_text"))
        )
        measured = measure(
            keyed.select(
                "request_id", "query_id", "page_offset", "page_size"
            ).distinct()
        )
        self._requests = measured.frame
        self._n_requests = measured.n_rows
        self._distinct = (
            self._requests.filter("query_id != ''")
            .groupBy("query_id")
            .agg(count("*").alias("n_requests"))
            .withColumn("words", index.spec.query_cutter().terms(col("query_id")))
        )
        queries = self._distinct.selectExpr(
            "query_id", "query_id AS query_text", "words"
        )
        if expanders:
            queries = repartition_for_output(
                queries, "query_id", measured.n_rows * _TERMS_PER_EXPANDED_QUERY
            )
        self._queries = ResolvedQueries.of(index, queries, *expanders)

    def pages(self, scorer: Scorer = tfidf) -> DataFrame:
        """Return ``request_id, place, doc_key, score, total`` for each requested page."""
        hits, max_hits = self._scored(scorer)
        pager = Paginator(self._requests, n_requests=self._n_requests, n_hits=max_hits)
        return pager.deal(pager.rank(hits, score_order())).select(
            "request_id", "place", "doc_key", "score", "total"
        )

    def top(self, depth: int, scorer: Scorer = tfidf) -> DataFrame:
        """Return ``request_id, place, doc_key, score, total`` for each request's top hits, ignoring pagination."""
        return self._deal(self._ranked(depth, scorer)).select(
            "request_id", "place", "doc_key", "score", "total"
        )

    def reranked(
        self,
        model: RerankModel,
        n_rescored: int | None,
        depth: int,
        scorer: Scorer = tfidf,
    ) -> DataFrame:
        """Return ``request_id, place, doc_key, first_place, score, total`` after two-phase ranking; see ``rerank``."""
        ranked = rerank(self._index, self._queries, model, n_rescored, depth, scorer)
        return self._deal(ranked).select(
            "request_id", "place", "doc_key", "first_place", "score", "total"
        )

    def best(self, scorer: Scorer = tfidf) -> DataFrame:
        """Return ``request_id, total, best_key, best_score`` for every request, including those without hits."""
        return self._deal(self._ranked(1, scorer), "left").selectExpr(
            "request_id",
            "coalesce(total, 0) AS total",
            "doc_key AS best_key",
            "score AS best_score",
        )

    def totals(self) -> DataFrame:
        """Return ``request_id, total, page_rows``: each request's hit count, overall and on the requested page."""
        index, queries = self._index, self._queries
        if queries.one_route_each and not queries.han_phrases:
            clauses = transform(
                "words", lambda word: bitsets.clause(array(word))
            ).alias("clauses")
            query_clauses = self._distinct.filter("size(words) > 0").select(
                "query_id", clauses
            )
            totals = bitsets.count_hits(
                index.term_sets(queries.terms), query_clauses, index.n_docs
            )
        else:
            totals = (
                find_hits(index, queries)
                .groupBy("query_id")
                .agg(count("*").alias("total"))
            )
        n_page_hits = expr("least(greatest(total - page_offset, 0), page_size)")
        page_rows = (
            when(has_negative_paging(), 0).otherwise(n_page_hits).alias("page_rows")
        )
        return (
            self._deal(totals, "left")
            .fillna({"total": 0})
            .select("request_id", "total", page_rows)
        )

    def any_word_estimates(self) -> DataFrame:
        """Estimate how many documents match any term of each request, as ``request_id, n_query_terms, estimate``."""
        return self._deal(
            estimate_any_word_hits(self._index, self._queries), "left"
        ).selectExpr(
            "request_id",
            "regexp_count(query_id, '[^ ]+') AS n_query_terms",
            "coalesce(estimate, 0) AS estimate",
        )

    def any_word_top(self, depth: int, quality: float) -> DataFrame:
        """Return ``request_id, place, doc_key, score`` for approximate top any-word hits; see ``approximate_top_k``."""
        top_hits = approximate_top_k(self._index, self._queries, depth, quality)
        return self._deal(top_hits).select("request_id", "place", "doc_key", "score")

    def cards(self, depth: int, *, newest_by: str, title: str, body: str) -> DataFrame:
        """Return ``request_id, place, doc_key, title, snippet`` for the latest hits, with query terms highlighted."""
        index = self._index
        tokenizer = self._index.spec.query_cutter()
        index.spec.require("highlights")
        hits = find_hits(index, self._queries).select("query_id", "doc_key")
        dated_hits = index.attach(hits, {"date": index.sort_key(newest_by)})
        latest = top_per_group(
            dated_hits, "query_id", [desc_nulls_last("date"), asc("doc_key")], depth
        )
        latest = measure(
            latest.select(
                "query_id",
                "place",
                "doc_key",
                tokenizer.terms(col("query_id")).alias("words"),
            )
        )

        # A long document can appear in the results of many queries, so analyze each body only once.
        text_columns = {"title": index.stored(title), "body": index.stored(body)}
        docs = repartition_small_input(
            index.attach(latest.frame.select("doc_key").distinct(), text_columns),
            "doc_key",
        )
        docs = docs.withColumn("body", locate_words(col("body"), tokenizer))
        words = col("words")
        highlight = Highlight().apply
        cards = lookup_join(docs, latest, "doc_key").select(
            *("query_id", "place", "doc_key"),
            highlight(col("title"), words, tokenizer).alias("title"),
            highlight(first_excerpt(col("body"), words), words, tokenizer).alias(
                "snippet"
            ),
        )
        return self._deal(cards).select(
            "request_id", "place", "doc_key", "title", "snippet"
        )

    def unanswered(self) -> DataFrame:
        """Return ``query_terms, n_requests`` for zero-hit queries, with their out-of-vocabulary ``unknown_terms``."""
        index = self._index.pinned(self._queries.terms)
        matched_queries = find_hits(index, self._queries).select("query_id").distinct()
        terms = self._distinct.join(
            matched_queries, "query_id", "left_anti"
        ).withColumn("term", explode("words"))
        vocabulary = index.vocabulary(self._queries.terms).select("term", "df")
        return (
            lookup_join(terms, vocabulary, "term", "left", salt_by="query_id")
            .groupBy(col("query_id").alias("query_terms"), "n_requests")
            .agg(
                expr(
                    "sort_array(collect_list(IF(df IS NULL, term, NULL))) AS unknown_terms"
                )
            )
        )

    def _ranked(self, depth: int, scorer: Scorer) -> DataFrame:
        hits, max_hits = self._scored(scorer)
        return top_per_group(
            hits, "query_id", score_order(), depth, with_total=True, n_rows=max_hits
        )

    def _scored(self, scorer: Scorer) -> tuple[DataFrame, int]:
        hits, max_hits = find_hits_with_count(self._index, self._queries, scorer=scorer)
        return hits.select("query_id", "doc_key", "score"), max_hits

    def _deal(self, results: DataFrame, how: str = "inner") -> DataFrame:
        return lookup_join(
            self._requests,
            results,
            "query_id",
            how,
            salt_by="request_id",
            n_rows=self._n_requests,
        )

"""Query expansions derived from the corpus: pseudo-relevance feedback and term co-occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sha2,
    size,
    when,
    zip_with,
)

from termloom.functions.expressions import let
from termloom.functions.text import Analyzer
from termloom.index import Index
from termloom.operators.joins import lookup_join, union_by_name
from termloom.operators.matching import ResolvedQueries, find_hits
from termloom.operators.ranking import score_order, top_per_group
from termloom.operators.scoring import Hit, inverse_document_frequency, tfidf
from termloom.sources.scratch import materialize, measure, repartition_small_input


def select_feedback_terms(
    index: Index, queries: DataFrame, n_rounds: int = 3, top_k: int = 10
) -> DataFrame:
    """Run pseudo-relevance feedback and return ``query_id, round_no, added_term, weight``.

    Each round takes a query's ``top_k`` any-word hits by TF-IDF and adds their highest-weighted new term to the
    query. Expansion stops when a query has no hits or its hits contain no new terms.
    """
    index = index.pinned()
    hit = Hit(index)
    normalized_tf = index.postings().select(
        "doc_key", "term", (hit.weighted_tf / hit.max_tf).alias("share")
    )
    idf = measure(
        index.vocabulary().select(
            "term", inverse_document_frequency(index.n_docs, col("df")).alias("idf")
        )
    )
    active_queries = queries.select(
        "query_id", index.spec.analyzer.terms(col("query_text")).alias("words")
    )
    added_terms = []
    for round_no in range(1, n_rounds + 1):
        hits = find_hits(
            index,
            ResolvedQueries.of(index, active_queries),
            any_word=True,
            scorer=tfidf,
        )
        top_hits = top_per_group(hits, "query_id", score_order(), top_k).select(
            "query_id", "doc_key"
        )
        candidates = (
            lookup_join(normalized_tf, top_hits, "doc_key")
            .join(active_queries, "query_id")
            .filter("NOT array_contains(words, term)")
            .groupBy("query_id", "words", "term")
            .agg(F.sum("share").alias("share"))
        )
        scored = lookup_join(candidates, idf, "term", salt_by="query_id").withColumn(
            "score", expr("share * idf")
        )
        selected = materialize(
            top_per_group(scored, "query_id", score_order("term"), 1, shard_by="term")
        )
        added_terms.append(
            selected.selectExpr(
                "query_id",
                f"{round_no} AS round_no",
                "term AS added_term",
                "score AS weight",
            )
        )
        active_queries = selected.selectExpr(
            "query_id", "array_append(words, term) AS words"
        )
    return union_by_name(added_terms)


def find_cooccurring_terms(
    documents: DataFrame,
    text: Column,
    analyzer: Analyzer,
    *,
    window: int = 2,
    min_docs: int = 3,
    min_strength: float = 0.1,
    top_k: int = 5,
) -> DataFrame:
    """Build an expansion table of co-occurring terms: ``term, place, expansion, n_docs, strength``.

    Two terms co-occur in a document if they are at most ``window`` positions apart, so the number of pairs
    is linear rather than quadratic in the text length. ``strength`` is their normalized pointwise mutual
    information over documents (Bouma, 2009): 1 if they only occur together, and at most 0 if they co-occur
    no more often than by chance. Duplicate texts are counted once to avoid spurious associations.
    """

    def append_term_pairs(terms: Column) -> Column:
        def build_pair_key(left: Column, right: Column) -> Column:
            return when(
                left != right,
                concat(least(left, right), lit(" "), greatest(left, right)),
            )

        shifted_arrays = (
            F.slice(terms, offset + 1, size(terms)) for offset in range(1, window + 1)
        )
        return array_distinct(
            concat(
                terms,
                *(
                    zip_with(terms, shifted, build_pair_key)
                    for shifted in shifted_arrays
                ),
            )
        )

    # Deduplicate without shuffling the text: count every document, then subtract duplicates using negative weights.
    texts = documents.select("doc_key", coalesce(text, lit("")).alias("text"))
    hash_counts = texts.groupBy(sha2("text", 256)).agg(
        F.min("doc_key").alias("doc_key"), count("*").alias("n")
    )
    duplicates = measure(
        hash_counts.filter("n > 1").selectExpr("doc_key", "1 - n AS times"),
        surplus=F.sum("times"),
    )
    n_texts = documents.count() + (duplicates.figures["surplus"] or 0)
    weighted_texts = union_by_name(
        [
            repartition_small_input(texts, "doc_key").withColumn("times", lit(1)),
            lookup_join(texts, duplicates, "doc_key"),
        ]
    )

    # Count single terms and pairs in one pass; only pairs contain a space.
    items = weighted_texts.select(
        explode(let(analyzer.terms(col("text")), append_term_pairs)).alias("item"),
        "times",
    )
    counts = (
        items.filter("item IS NOT NULL")
        .groupBy("item")
        .agg(F.sum("times").alias("n_docs"))
    )
    counts = materialize(counts.filter(col("n_docs") >= min_docs))
    term_counts = measure(counts.filter("NOT contains(item, ' ')"))
    pairs = counts.filter("contains(item, ' ')").selectExpr(
        "split(item, ' ') AS both", "n_docs"
    )
    pairs = pairs.selectExpr(
        "stack(2, both[0], both[1], both[1], both[0]) AS (term, expansion)", "n_docs"
    )
    for join_key, salt_col in (("term", "expansion"), ("expansion", "term")):
        doc_freqs = term_counts.derive(
            term_counts.frame.selectExpr(
                f"item AS {join_key}", f"n_docs AS {join_key}_df"
            )
        )
        pairs = lookup_join(pairs, doc_freqs, join_key, salt_by=salt_col)
    pmi = f"ln(n_docs / term_df * {n_texts} / expansion_df)"
    npmi = expr(f"coalesce(try_divide({pmi}, ln({n_texts} / n_docs)), 1d)")
    strong_pairs = pairs.withColumn("score", npmi).filter(col("score") >= min_strength)
    top_pairs = top_per_group(
        strong_pairs, "term", score_order("expansion"), top_k, shard_by="expansion"
    )
    return top_pairs.selectExpr(
        "term", "int(place) AS place", "expansion", "n_docs", "score AS strength"
    )

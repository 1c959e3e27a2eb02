"""Stems, spelling suggestions and prefix completions derived from an index's vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
)

from termloom.index import Index
from termloom.operators.edit_distance import find_closest_terms
from termloom.operators.ranking import top_per_group
from termloom.sources.scratch import materialize


def group_terms_by_stem(index: Index) -> DataFrame:
    """Group terms by their stem in the index's language, returning ``stem, terms, df``.

    ``df`` counts documents containing any of the terms. A stem has at most one term per suffix, so ``terms`` stays small.
    """
    stem = (
        index.spec.analyzer.language(index.spec.language)
        .stem(col("term"))
        .alias("stem")
    )
    terms = expr("sort_array(collect_set(term)) AS terms")
    return (
        index.postings().groupBy(stem).agg(terms, count_distinct("doc_key").alias("df"))
    )


def stems_by_language(index: Index) -> DataFrame:
    """Return ``lang, term, stem, df`` for each document language's vocabulary, stemmed in that language."""
    doc_freqs = index.postings().groupBy("lang", "term").agg(count("*").alias("df"))
    return doc_freqs.select(
        "lang",
        "term",
        index.spec.analyzer.stem(col("term"), col("lang")).alias("stem"),
        "df",
    )


def spelling_suggestions(
    index: Index, queries: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return ``term, suggestion, distance, df`` for each distinct out-of-vocabulary term in ``query_text``.

    The suggestion is the closest indexed term by edit distance, with ties broken by highest document frequency, then
    byte order. It is null if no term is within ``max_distance``.
    """
    vocabulary = materialize(index.vocabulary().select("term", "df"))
    query_terms = queries.select(
        explode(index.spec.analyzer.terms(col("query_text"))).alias("term")
    ).distinct()
    unknown_terms = materialize(
        query_terms.join(vocabulary, "term", "left_anti").withColumnRenamed(
            "term", "word"
        )
    )
    suggestions = unknown_terms.join(
        find_closest_terms(unknown_terms, vocabulary, max_distance), "word", "left"
    )
    return suggestions.selectExpr(
        "word AS term", "term AS suggestion", "distance", "df"
    )


def prefix_completions(
    index: Index, prefix_lengths: Sequence[int] = (2, 3, 4), k: int = 5
) -> DataFrame:
    """Return ``prefix, place, term, df, n_terms`` for each prefix's top ``k`` completions by document frequency."""
    prefixes = (
        index.vocabulary()
        .select("term", "df", explode(lit(list(prefix_lengths))).alias("size"))
        .filter("size <= length(term)")
        .selectExpr("left(term, size) AS prefix", "term", "df")
    )
    top_terms = top_per_group(
        prefixes,
        "prefix",
        [desc("df"), asc("term")],
        k,
        with_total=True,
        shard_by="term",
    )
    return top_terms.selectExpr(
        "prefix", "int(place) AS place", "term", "df", "total AS n_terms"
    )

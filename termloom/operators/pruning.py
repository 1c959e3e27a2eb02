"""Approximate top-k retrieval for OR queries, without scoring every document that contains a common term.

Implements MaxScore pruning (Turtle and Flood, 1995) on top of champion lists for a batch of queries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr

from termloom.errors import InvalidRequest
from termloom.index import Index
from termloom.operators.joins import lookup_join
from termloom.operators.matching import ResolvedQueries, score_pairs
from termloom.operators.ranking import top_per_group
from termloom.operators.scoring import Hit, inverse_document_frequency, tfidf
from termloom.sources.scratch import materialize, measure


def approximate_top_k(
    index: Index, queries: ResolvedQueries, k: int = 10, quality: float = 0.9
) -> DataFrame:
    """Return ``query_id, place, doc_key, score`` for ``k`` hits per verbatim query, with exact TF-IDF scores.

    The score at each rank is at least ``quality`` times that of the exact ranking; a quality of 1 is exact.

    Each term's top ``k`` documents (its champion list) are always scored, and the lowest champion score of a
    query's strongest term is a lower bound on the k-th score. A term contributes no more to any other document
    than to its lowest-scoring champion. The most frequent terms can therefore be skipped as long as their combined
    upper bounds do not exceed lower bound / quality. Only the remaining terms generate further candidates.
    """
    if not 0 < quality <= 1 or not queries.one_route_each or queries.limits:
        raise InvalidRequest(
            "pruning needs verbatim queries over all fields, and a quality above 0 and up to 1"
        )
    index = index.pinned(queries.terms)
    hit = Hit(index)
    impact = (hit.doc_rank * hit.weighted_tf / hit.max_tf).alias("impact")
    impacts = index.postings(queries.terms).select("term", "doc_key", impact)
    champions = materialize(
        top_per_group(
            impacts, "term", [desc("impact"), asc("doc_key")], k, with_total=True
        )
    )

    term_stats = champions.groupBy("term").agg(
        F.min("impact").alias("weakest"), F.max("total").alias("df")
    )
    query_window = Window.partitionBy("query_id")
    term_bounds = (
        lookup_join(
            queries.table.frame.select("query_id", "term"),
            term_stats,
            "term",
            salt_by="query_id",
        )
        .withColumn("idf", inverse_document_frequency(index.n_docs, col("df")))
        .withColumn("ceiling", expr(f"IF(df > {k}, idf * weakest, 0d)"))
        .withColumn("target", F.max("ceiling").over(query_window) / quality)
        .withColumn(
            "skipped",
            F.sum("ceiling").over(query_window.orderBy(desc("df"), "term"))
            <= col("target"),
        )
        .withColumn(
            "needed",
            col("target") - expr("sum(IF(skipped, ceiling, 0d))").over(query_window),
        )
    )
    essential_terms = measure(
        term_bounds.filter(f"NOT skipped AND df > {k}").select(
            "query_id", "term", "idf", "needed"
        )
    )
    candidate_pairs = (
        lookup_join(impacts, essential_terms, "term", salt_by="doc_key")
        .groupBy("query_id", "doc_key")
        .agg(expr("sum(idf * impact) > max(needed) AS contends"))
        .filter("contends")
    )
    champion_pairs = lookup_join(
        queries.table.frame,
        champions.select("term", "doc_key"),
        "term",
        salt_by="query_id",
    )
    pairs = champion_pairs.select("query_id", "doc_key").unionByName(
        candidate_pairs.select("query_id", "doc_key")
    )
    scored = score_pairs(index, queries, materialize(pairs.distinct()), tfidf)
    top_hits = top_per_group(scored, "query_id", [desc("score"), asc("doc_key")], k)
    return top_hits.select("query_id", "place", "doc_key", "score")

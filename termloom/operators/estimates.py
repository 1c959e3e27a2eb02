"""Sketch-based size estimates. Sketches are merged before the shuffle, so a hot key costs only one row per task."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode_outer,
    xxhash64,
)

from termloom.index import Index
from termloom.operators.joins import lookup_join
from termloom.operators.matching import ResolvedQueries

# HyperLogLog with 2^13 registers has a standard error of 1.15%, and is nearly exact for small sets.
_HLL_BITS = 13


def estimate_any_word_hits(index: Index, queries: ResolvedQueries) -> DataFrame:
    """Estimate how many documents contain any query term, as ``query_id, estimate``. Queries without hits are omitted.

    One sketch is built per term, so each query only needs to union the sketches of its terms.
    """
    sketch = hll_sketch_agg(xxhash64("doc_key"), _HLL_BITS).alias("sketch")
    term_sketches = index.postings(queries.terms).groupBy("term").agg(sketch)
    per_term = lookup_join(
        queries.table.frame, term_sketches, "term", salt_by="query_id"
    )
    return per_term.groupBy("query_id").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate")
    )


def estimate_index_sizes(
    documents: DataFrame, group_col: str, terms: Column
) -> DataFrame:
    """Return exact ``n_docs`` and ``n_tokens`` and a ``vocabulary_estimate`` for each group, as if indexed separately."""
    tokens = documents.select(group_col, posexplode_outer(terms).alias("at", "term"))
    return tokens.groupBy(group_col).agg(
        expr("count_if(at IS NULL OR at = 0) AS n_docs"),
        expr("count(term) AS n_tokens"),
        expr(
            f"hll_sketch_estimate(hll_sketch_agg(term, {_HLL_BITS})) AS vocabulary_estimate"
        ),
    )


def estimate_frequent_terms(
    documents: DataFrame,
    group_col: str,
    terms: Column,
    min_share: float,
    tolerance: float,
) -> DataFrame:
    """Return ``term, share_estimate`` for the terms that make up at least ``min_share`` of each group's tokens.

    No term below ``min_share - tolerance`` is reported, and the estimation error is at most half the tolerance.
    This follows from the frequent-items sketch's deterministic error bound: 3.5 divided by its number of counters.
    """
    cutoff = min_share - tolerance / 2
    top_k = math.ceil(2 / cutoff)
    n_counters = math.ceil(4 * 3.5 / (tolerance / 2))
    tokens = documents.select(group_col, explode(terms).alias("term"))
    top_terms = tokens.groupBy(group_col).agg(
        expr(f"approx_top_k(term, {top_k}, {n_counters}) AS frequent"),
        expr("count(*) AS n_tokens"),
    )
    estimates = top_terms.selectExpr(group_col, "n_tokens", "inline(frequent)")
    return estimates.selectExpr(
        group_col, "item AS term", "count / n_tokens AS share_estimate"
    ).filter(col("share_estimate") >= cutoff)

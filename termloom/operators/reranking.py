"""Two-phase ranking: a cheap scorer selects each query's top candidates, and an expensive model reranks them.

A model is a function of a ``Hit`` and the first-phase score. It can use plain Spark expressions, or any Python code
that operates on a batch of rows::

    def forest_model(hit, first_score):
        return predicted_by(forest.predict, score=first_score, length=hit.n_tokens, year=hit.field("pub_year"))

The model's match statistics are computed with those of the first phase, in the same pass over the postings.
Document field lookups and Python code run only for the selected candidates.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pandas_udf, struct

from termloom.errors import InvalidRequest
from termloom.index import Index
from termloom.operators.matching import ResolvedQueries, find_hits
from termloom.operators.ranking import score_order, rank_in_groups, top_per_group
from termloom.operators.scoring import Hit, Scorer, tfidf

RerankModel = Callable[[Hit, Column], Column]


def predicted_by(
    predict: Callable[[pd.DataFrame], Sequence[float]], **features: Column
) -> Column:
    """Apply ``predict`` to the named features, passed as one pandas DataFrame per Arrow batch. NaN becomes null."""

    @pandas_udf("double")
    def predict_batch(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(np.asarray(predict(batch), dtype=float))

    return predict_batch(
        struct(*(feature.alias(name) for name, feature in features.items()))
    )


def rerank(
    index: Index,
    queries: ResolvedQueries,
    model: RerankModel,
    n_rescored: int | None,
    depth: int,
    base_scorer: Scorer = tfidf,
) -> DataFrame:
    """Return ``query_id, place, doc_key, first_place, score, total`` for each query's top ``depth`` hits by model score.

    The model rescores the top ``n_rescored`` hits from ``base_scorer``, or all hits if ``n_rescored`` is None. Null
    scores sort last.
    """
    if n_rescored is not None and n_rescored < 0:
        raise InvalidRequest("the number of hits to rescore cannot be negative")
    hit = Hit(index)
    rerank_hit = hit.for_later_phase()
    score = model(rerank_hit, col("first_score"))

    hits = find_hits(index, queries, scorer=base_scorer, hit=hit).drop(*hit.doc_columns)
    if n_rescored is None:
        candidates = rank_in_groups(hits, ["query_id"], score_order())
    else:
        candidates = top_per_group(
            hits, "query_id", score_order(), n_rescored, with_total=True
        )
    candidates = candidates.withColumnsRenamed(
        {"score": "first_score", "place": "first_place", "total": "n_hits"}
    )
    rescored = index.attach(candidates, rerank_hit.doc_columns).withColumn(
        "score", score
    )
    columns = ["doc_key", "first_place", "score"]
    ranked = top_per_group(
        rescored.select("query_id", *columns, "n_hits"),
        "query_id",
        score_order(),
        depth,
    )
    return ranked.selectExpr("query_id", "place", *columns, "n_hits AS total")

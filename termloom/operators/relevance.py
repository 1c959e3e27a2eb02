"""Scorer evaluation and training using relevance labels with columns ``label_id, query_id, doc_key, grade``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    desc,
    greatest,
    least,
    lit,
    log1p,
)

from termloom.index import Index
from termloom.operators.joins import lookup_join
from termloom.operators.matching import ResolvedQueries, score_pairs
from termloom.operators.ranking import score_order, top_per_group
from termloom.operators.scoring import Hit, Scorer, tfidf
from termloom.sources.scratch import local_table, materialize
from termloom.sources.tables import Table

# Grades range from irrelevant to perfectly relevant.
MIN_GRADE, MAX_GRADE = 0, 3

# Features count as linearly dependent if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-10

Features = Callable[[Hit], Mapping[str, Column]]


def filter_valid_labels(
    labels: DataFrame, searches: DataFrame, index: Index
) -> DataFrame:
    """Return labels that have a valid grade and reference an existing search and document."""
    valid_labels = labels.filter(col("grade").between(MIN_GRADE, MAX_GRADE))
    valid_labels = lookup_join(
        valid_labels,
        searches.select("query_id"),
        "query_id",
        "left_semi",
        salt_by="label_id",
    )
    indexed_keys = (
        labels.select("doc_key")
        .distinct()
        .join(index.docs.select("doc_key"), "doc_key")
    )
    return lookup_join(
        valid_labels, indexed_keys, "doc_key", "left_semi", salt_by="label_id"
    )


def score_labels(
    index: Index, queries: ResolvedQueries, labels: DataFrame, scorer: Scorer
) -> DataFrame:
    """Add a ``score`` to each label, computed once per distinct query-document pair."""
    join_keys = ["query_id", "doc_key"]
    scores = score_pairs(index, queries, labels.select(*join_keys).distinct(), scorer)
    return lookup_join(
        labels, scores.select(*join_keys, "score"), join_keys, salt_by="label_id"
    )


def ndcg(
    index: Index,
    queries: ResolvedQueries,
    labels: DataFrame,
    scorer: Scorer = tfidf,
    k: int = 10,
) -> DataFrame:
    """Compute the scorer's NDCG@k over each query's labelled documents, returning ``query_id, n_judged, ndcg``.

    A document's gain is its mean grade. ``ndcg`` is null if all of the query's documents have zero gain.
    """
    gains = materialize(
        labels.groupBy("query_id", "doc_key").agg(avg("grade").alias("gain"))
    )
    dcg = F.expr("sum(gain / log2(place + 1))")
    ranked = top_per_group(
        score_pairs(index, queries, gains, scorer), "query_id", score_order(), k
    )
    ideal = top_per_group(
        gains, "query_id", [desc("gain"), asc("doc_key")], k, with_total=True
    )
    actual_dcg = ranked.groupBy("query_id").agg(dcg.alias("reached"))
    ideal_dcg = ideal.groupBy("query_id").agg(
        dcg.alias("possible"), F.max("total").alias("n_judged")
    )
    joined = actual_dcg.join(ideal_dcg, "query_id")
    return joined.selectExpr(
        "query_id", "n_judged", "try_divide(reached, possible) AS ndcg"
    )


def field_match_features(*fields: str) -> Features:
    """Build one feature per text field: ln(1 + the number of query term occurrences in the field)."""
    return lambda hit: {name: log1p(hit.sum(hit.field_tf(name))) for name in fields}


@dataclass(frozen=True)
class LinearModel:
    """Predicts a grade as ``intercept`` plus weighted features. ``unique`` is false if the fit is rank-deficient."""

    intercept: float
    weights: Mapping[str, float]
    n_examples: int
    unique: bool

    @classmethod
    def fit(
        cls,
        index: Index,
        queries: ResolvedQueries,
        labels: DataFrame,
        features: Features,
    ) -> LinearModel:
        """Fit by least squares with one training example per label. With no labels, the model predicts 0.

        Spark aggregates the examples into means and covariances, so the driver only has to solve one
        equation per feature.
        """
        feature_names = list(features(Hit(index)))
        examples = score_labels(
            index, queries, labels, lambda hit: array(*features(hit).values())
        )
        exprs = [*(f"score[{i}]" for i in range(len(feature_names))), "double(grade)"]
        index_pairs = list(combinations_with_replacement(range(len(exprs)), 2))
        n_examples, means, covariances = examples.selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({expr})' for expr in exprs)})",
            f"array({', '.join(f'covar_pop({exprs[i]}, {exprs[j]})' for i, j in index_pairs)})",
        ).first()
        if not n_examples:
            return cls(0.0, dict.fromkeys(feature_names, 0.0), 0, unique=False)

        covariance = np.zeros((len(exprs), len(exprs)))
        for (i, j), value in zip(index_pairs, covariances):
            covariance[i, j] = covariance[j, i] = value
        stddev = np.sqrt(np.diag(covariance)[:-1])
        scale = np.divide(
            1, stddev, out=np.zeros_like(stddev), where=stddev > _RANK_TOLERANCE
        )
        correlation = covariance[:-1, :-1] * np.outer(scale, scale)
        solution, _, rank, _ = np.linalg.lstsq(
            correlation, covariance[:-1, -1] * scale, rcond=_RANK_TOLERANCE
        )
        weights = solution * scale
        intercept = float(means[-1] - weights @ means[:-1])
        return cls(
            intercept,
            dict(zip(feature_names, weights.tolist())),
            n_examples,
            unique=bool(rank == len(feature_names)),
        )

    def scorer(self, features: Features) -> Scorer:
        """Return a custom scorer that outputs the predicted grade, clamped to the valid grade range."""

        def predict(hit: Hit) -> Column:
            feature_cols = features(hit)
            grade = sum(
                (weight * feature_cols[name] for name, weight in self.weights.items()),
                lit(self.intercept),
            )
            return least(lit(float(MAX_GRADE)), greatest(lit(float(MIN_GRADE)), grade))

        return predict

    def save(self, table: Table) -> None:
        row = (
            self.intercept,
            sorted(self.weights.items()),
            self.n_examples,
            self.unique,
        )
        schema = "intercept double, weights map<string, double>, n_examples bigint, `unique` boolean"
        table.overwrite(local_table(table.spark, [row], schema))

    @classmethod
    def load(cls, table: Table) -> LinearModel:
        return cls(**table.read().first().asDict())

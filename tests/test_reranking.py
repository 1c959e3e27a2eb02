"""Test two-phase ranking against a pure Python reference implementation, using synthetic documents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from termloom import IndexSpec, KeywordLog, ScanIndex, Text, predicted_by
from termloom.operators.matching import ResolvedQueries
from termloom.operators.reranking import rerank
from termloom.sources.scratch import local_table
from tests.support import get_physical_plan

SPEC = IndexSpec("docs", (Text("body"),))
QUERIES = {1: "sea", 2: "salt SEA", 3: "sea salt", 4: "wind unknown", 5: None}

RNG = random.Random(0)
DOCS = [
    (
        f"doc:{n}",
        " ".join(RNG.choices(["sea", "salt", "wind", "sand"], k=RNG.randint(0, 9))),
        RNG.choice([None, n % 7]),
    )
    for n in range(60)
]


def keyword_log(spark):
    index = ScanIndex(
        SPEC, local_table(spark, DOCS, "doc_key string, body string, stars int")
    )
    requests_df = local_table(
        spark, QUERIES.items(), "request_id int, query_text string"
    )
    return KeywordLog(
        index, requests_df.withColumns({"page_offset": lit(0), "page_size": lit(1)})
    )


def model(hit, first_score):
    def predict(batch):
        return (
            batch["first"] / batch["length"]
            + batch["stars"]
            - batch["occurrences"] / 100
        )

    features = {
        "length": hit.n_tokens,
        "stars": hit.field("stars"),
        "occurrences": hit.sum(hit.tf),
    }
    return predicted_by(predict, first=first_score, **features)


def brute_force_rerank(n_rescored, top_k):
    term_freqs = {key: Counter(body.split()) for key, body, _ in DOCS}
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    stars = {key: n for key, _, n in DOCS}
    for request_id, text in QUERIES.items():
        terms = set((text or "").lower().split())
        first_scores = {
            key: sum(
                tf[term] * math.log2(1 + len(DOCS) / doc_freqs[term]) for term in terms
            )
            / max(tf.values())
            for key, tf in term_freqs.items()
            if terms and terms <= tf.keys()
        }
        rescored = []
        for rank, key in enumerate(
            sorted(first_scores, key=lambda key: (-round(first_scores[key], 6), key))[
                :n_rescored
            ],
            start=1,
        ):
            text_score = (
                first_scores[key] / term_freqs[key].total()
                - sum(term_freqs[key][term] for term in terms) / 100
            )
            score = None if stars[key] is None else stars[key] + text_score
            rescored.append(
                (math.inf if score is None else -round(score, 6), key, rank, score)
            )
        for rank, (_, key, first_rank, score) in enumerate(
            sorted(rescored)[:top_k], start=1
        ):
            yield request_id, rank, key, first_rank, pytest.approx(score), len(
                first_scores
            )


@pytest.mark.parametrize("n_rescored", [0, 8, None])
def test_reranking_matches_brute_force(either_spark, n_rescored):
    pages_df = keyword_log(either_spark).reranked(model, n_rescored, depth=6)
    assert sorted(map(tuple, pages_df.collect())) == list(
        brute_force_rerank(n_rescored, 6)
    )


def test_python_udf_scores_only_top_candidates(spark):
    scored_row_count = spark.sparkContext.accumulator(0)

    def counting_model(hit, first_score):
        def predict(batch):
            scored_row_count.add(len(batch))
            return batch["first"]

        return predicted_by(predict, first=first_score)

    index = ScanIndex(
        SPEC, local_table(spark, DOCS, "doc_key string, body string, stars int")
    )
    queries = ResolvedQueries.of(
        index, local_table(spark, QUERIES.items(), "query_id int, query_text string")
    )
    ranked_df = rerank(index, queries, counting_model, n_rescored=3, depth=2)
    plan = get_physical_plan(ranked_df)
    assert plan.count("ArrowEvalPython") == 1 and plan.index(
        "ArrowEvalPython"
    ) < plan.index("<= 3)")
    assert len(ranked_df.collect()) == 6 and scored_row_count.value == 9

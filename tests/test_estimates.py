"""Validate jobs that have no reference SQL against exact values, brute-force results and held-out labels."""

from collections import defaultdict

import numpy as np
import pytest

from termloom.jobs import common_sql, logs, logs_sql, matching, tuning, tuning_sql
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "odd"])
def tables(request, spark, large_scale_spark, sample_dir, odd_dir):
    return (
        (spark, sample_dir)
        if request.param == "sample"
        else (large_scale_spark, odd_dir)
    )


def exact(tables, sql):
    return run_sql(tables[1], sql).to_pylist()


def assert_close_counts(pairs):
    """Assert at least 95% of estimates are within 5% and all are within 15%, ignoring absolute errors up to 2."""
    errors = [
        abs(estimate - expected) / expected if abs(estimate - expected) > 2 else 0
        for estimate, expected in pairs
    ]
    assert max(errors) <= 0.15
    assert sum(error <= 0.05 for error in errors) >= 0.95 * len(errors)
    assert all(estimate == 0 for estimate, expected in pairs if expected == 0)


def test_total_hit_estimates_are_within_tolerance_and_consistent_per_query(tables):
    estimates = {
        row.request_id: row for row in logs.total_hits_estimate(*tables).collect()
    }
    expected = exact(tables, logs_sql.EXACT_ANY_WORD_TOTALS)
    assert {key: row.n_query_terms for key, row in estimates.items()} == {
        row["request_id"]: row["n_query_terms"] for row in expected
    }
    query_counts = {
        (row["terms"], estimates[row["request_id"]].estimate, row["total"])
        for row in expected
    }
    assert len(query_counts) == len({row["terms"] for row in expected})
    assert_close_counts([pair for _, *pair in query_counts])


def test_index_sizes_are_exact_except_vocabulary_estimate(tables):
    sizes = {
        row.publisher: row for row in tuning.index_size_estimate(*tables).collect()
    }
    expected = exact(tables, tuning_sql.EXACT_INDEX_SIZES)
    assert {row[:3] for row in sizes.values()} == {
        (r["publisher"], r["n_docs"], r["n_tokens"]) for r in expected
    }
    assert_close_counts(
        [
            (sizes[row["publisher"]].vocabulary_estimate, row["n_terms"])
            for row in expected
        ]
    )


def test_stop_word_candidates_include_frequent_terms_and_exclude_rare_terms(tables):
    estimates = {
        (lang, term): share
        for lang, term, share in tuning.stop_word_candidates(*tables).collect()
    }
    expected = {
        (row["lang"], row["term"]): row["share"]
        for row in exact(tables, tuning_sql.EXACT_TERM_SHARES)
    }
    assert {key for key, share in expected.items() if share >= 0.01} <= set(estimates)
    assert all(
        expected[key] >= 0.008 and abs(share - expected[key]) <= 0.002
        for key, share in estimates.items()
    )


@pytest.mark.parametrize("quality", [0.9, 1.0])
def test_approximate_top_k_has_exact_scores_and_meets_quality_bound(tables, quality):
    exact_scores = defaultdict(dict)
    results = defaultdict(list)
    for row in exact(tables, logs_sql.EXACT_ANY_WORD_SCORES):
        exact_scores[row["request_id"]][row["doc_key"]] = row["score"]
    for row in sorted(logs.search_top_approx(*tables, quality=quality).collect()):
        results[row.request_id].append(row)

    assert set(results) == set(exact_scores)
    for request_id, scores in exact_scores.items():
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [row.place for row in results[request_id]] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({row.doc_key for row in results[request_id]}) == len(top_scores)
        for row, optimal_score in zip(results[request_id], top_scores):
            assert row.score == pytest.approx(scores[row.doc_key], rel=1e-9)
            assert row.score >= quality * optimal_score - 1e-9


def test_phonetic_hits_match_brute_force_with_reference_encoder(spark, tables):
    encoder = spark._jvm.org.apache.commons.codec.language.DoubleMetaphone()
    terms_by_doc = defaultdict(set)
    terms_by_search = defaultdict(set)
    for row in exact(tables, f"FROM {common_sql.tokens(fields='author')}"):
        terms_by_doc[row["doc_key"]].add(row["term"])
    for row in exact(tables, f"FROM {common_sql.query_terms()}"):
        terms_by_search[row["search_id"]].add(row["term"])
    terms = set().union(*terms_by_doc.values(), *terms_by_search.values())
    codes = {
        term: encoder.encode(term)
        for term in terms
        if term.isascii() and term.isalpha()
    }
    match_keys = {
        term: ("code", codes[term]) if codes.get(term) else ("term", term)
        for term in terms
    }

    expected = []
    for search_id, words in terms_by_search.items():
        query_keys = {match_keys[word] for word in words}
        for doc_key, names in terms_by_doc.items():
            if query_keys <= {match_keys[name] for name in names}:
                expected.append(
                    (
                        search_id,
                        doc_key,
                        sorted(
                            name for name in names if match_keys[name] in query_keys
                        ),
                    )
                )
    assert expected
    assert collect_sorted_rows(matching.match_phonetic(*tables)) == sorted(
        expected, key=repr
    )


def test_learned_scorer_holdout_mse_is_comparable_to_field_count_baseline(
    spark, sample_dir
):
    examples = (
        run_sql(sample_dir, tuning_sql.LABELLED_EXAMPLES).to_pandas().assign(one=1.0)
    )
    train = examples[examples.is_earlier]
    holdout = examples[~examples.is_earlier]
    features = ["one", "title", "body"]
    weights = np.linalg.lstsq(train[features], train.grade)[0]
    baseline_mse = np.mean((holdout[features] @ weights - holdout.grade) ** 2)

    predictions = tuning.learn_scorer(spark, sample_dir).toArrow().to_pandas()
    assert sorted(predictions.judgment_id) == sorted(holdout.judgment_id)
    assert predictions.predicted_grade.between(0, 3).all()
    assert (
        predictions.groupby(["search_id", "doc_key"]).predicted_grade.nunique().max()
        == 1
    )
    assert (
        np.mean((predictions.predicted_grade - predictions.grade) ** 2)
        <= 1.05 * baseline_mse
    )


def test_learned_scorer_has_no_holdout_label_leakage(spark, odd_dir, tmp_path):
    rows = generate_edge_case_rows()
    for label in rows["judgments"]:
        if label["judged_at"].day >= 25 and label["grade"] in range(4):
            label["grade"] = 3 - label["grade"]
    before, after = (
        dict(
            collect_sorted_rows(
                tuning.learn_scorer(spark, data_dir), "judgment_id", "predicted_grade"
            )
        )
        for data_dir in (odd_dir, write_tables(tmp_path, rows))
    )
    assert after == pytest.approx(before)


def test_training_handles_insufficient_labels(spark, tmp_path):
    rows = generate_edge_case_rows()
    holdout_label = next(
        label for label in rows["judgments"] if label["judged_at"].day >= 25
    )
    rows["judgments"] = [
        {**holdout_label, "search_id": 3, "doc_key": "reprint:0", "grade": 2}
    ]
    data_dir = write_tables(tmp_path, rows)
    assert collect_sorted_rows(
        tuning.learn_scorer(spark, data_dir), "grade", "predicted_grade"
    ) == [(2, 0.0)]
    assert collect_sorted_rows(tuning.learn_field_weights(spark, data_dir)) == [
        (1, None, None, None)
    ]


def test_learned_expansions_increase_recall(spark, tmp_path):
    texts = (
        [f"kettle teapot filler{n}" for n in range(4)]
        + ["teapot"]
        + [f"other{n} words{n}" for n in range(20)]
    )
    rows = {
        "articles": [
            {"doc_key": f"a{n}", "body": text} for n, text in enumerate(texts)
        ],
        "saved_searches": [{"search_id": 1, "query_text": "kettle"}],
    }
    data_dir = write_tables(tmp_path, rows)
    expansions_df = tuning.learn_expansions(spark, data_dir)
    assert collect_sorted_rows(expansions_df, "term", "expansion") == [
        ("kettle", "teapot"),
        ("teapot", "kettle"),
    ]
    assert ("a4", ["teapot"]) in collect_sorted_rows(
        matching.custom_expander(spark, data_dir, expansions_df),
        "doc_key",
        "matched_terms",
    )

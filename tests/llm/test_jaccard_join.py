import random
from fractions import Fraction
from itertools import combinations

from termloom.llm import jaccard_join
from termloom.llm.components import connected_components
from termloom.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from termloom.sources.scratch import local_table
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_words,
    make_corpus_with_duplicates,
)
from tests.support import collect_sorted_rows


def connected_component_labels(ids, edges):
    labels = {node: node for node in ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_equals_brute_force(spark, rows, shingle_size, threshold):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if set_a and len(set_a & set_b) >= Fraction(str(threshold)) * len(set_a | set_b)
    ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in connected_component_labels(
            shingle_sets, edges
        ).items()
    ]
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), shingle_size, threshold)
    ) == sorted(expected, key=repr)


def test_matches_brute_force(crowded_spark):
    assert_equals_brute_force(
        crowded_spark, make_corpus_with_duplicates(3, 200), 3, 0.9
    )


def test_hot_group_of_mostly_dissimilar_documents_misses_no_matches(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_GROWTH", 6)
    rng = random.Random(4)
    texts = [random_words(rng, 60)]
    while len(texts) < 250:
        texts.append(apply_random_edits(rng, rng.choice(texts[:40]), rng.randint(1, 5)))
    assert_equals_brute_force(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts[10:])],
        5,
        0.8,
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    letters = "a b c d e f g h i j k l"
    rows = [
        (1, letters),
        (2, letters[:-2].upper()),
        (3, letters[4:]),
        (4, "É x"),
        (5, "é x"),
        (6, "é\nX"),
        (6, "é\nX"),
    ]
    rows += [(7, None), (8, " "), (9, " "), (None, letters)]
    docs = documents(spark, rows)
    assert collect_sorted_rows(find_near_duplicates(docs, 3, 0.9)) == [
        *[(1, 10, 1), (2, 9, 1), (3, 8, 3), (4, 1, 4), (5, 1, 5), (6, 1, 5), (6, 1, 5)],
        *[(7, 0, 7), (8, 0, 8), (9, 0, 9), (None, 10, None)],
    ]


def test_compares_very_long_texts_without_truncation(spark):
    words = [f"w{n}" for n in range(60_000)]
    texts = [
        words,
        words[:57_000],
        words[:50_000] + words[:50_000:-1],
        ["x" * 300_000],
        ["x" * 300_000 + "y"],
    ]
    assert_equals_brute_force(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)], 3, 0.9
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.count() == 0


def test_connected_components_of_long_chains(spark):
    rng = random.Random(5)
    ids = rng.sample(range(1000), 90)
    edges = [
        *zip(ids[:59], ids[1:60]),
        *((rng.choice(ids[60:]), rng.choice(ids[60:])) for _ in range(20)),
    ]
    expected = [
        pair
        for pair in connected_component_labels(ids, edges).items()
        if pair[0] != pair[1]
    ]
    assert collect_sorted_rows(
        connected_components(local_table(spark, edges, "a long, b long"))
    ) == sorted(expected, key=repr)

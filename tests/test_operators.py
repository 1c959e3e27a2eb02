"""Test skew-handling operators against brute-force results on inputs with a hot key."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import asc, desc, spark_partition_id

from termloom.functions.geo import EARTH_RADIUS_M
from termloom.operators.edit_distance import find_closest_terms, find_terms_within
from termloom.operators.joins import lookup_join, bloom_prefilter
from termloom.operators.ranking import rank_in_groups, top_per_group
from termloom.sources.scratch import local_table, measure
from tests.support import get_physical_plan, collect_sorted_rows

PLACE_SCHEMA = "doc_key string, point struct<lon: double, lat: double>, size long"


def make_skewed_df(spark, n_rows=600):
    return spark.range(n_rows).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS k", "id AS doc_key", "hash(id) % 7 AS v"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(either_spark, how):
    df = make_skewed_df(either_spark)
    lookup_df = either_spark.range(40).selectExpr("id % 30 AS k", "id AS extra")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "k", how, salt_by="doc_key")
    ) == collect_sorted_rows(df.join(lookup_df, "k", how))


def test_lookup_join_broadcasts_small_tables_and_otherwise_salts_hot_key(
    spark, large_scale_spark
):
    def build_join(session):
        return lookup_join(
            make_skewed_df(session), session.range(50).toDF("k"), "k", salt_by="doc_key"
        )

    assert "SortMergeJoin" not in get_physical_plan(build_join(spark))
    session = large_scale_spark.newSession()
    for key, value in large_scale_spark.conf.getAll.items():
        if key.startswith("spark.termloom"):
            session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert "SortMergeJoin" in get_physical_plan(build_join(session))
    hot_key_counts = Counter(
        partition_id
        for key, partition_id in build_join(session)
        .select("k", spark_partition_id())
        .collect()
        if key == 0
    )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    lookup_keys = measure(spark.range(0, 50_000, 100))
    candidate_ids = {
        row.id
        for row in bloom_prefilter(spark.range(50_000), lookup_keys, ["id"]).collect()
    }
    assert candidate_ids >= set(range(0, 50_000, 100))
    assert len(candidate_ids) < 50_000 / 10


def test_ranking_matches_python_sort(either_spark):
    df = make_skewed_df(either_spark)
    order_by = [desc("v"), asc("doc_key")]
    columns = ("k", "doc_key", "place", "total")
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.v, row.doc_key))
    totals = Counter(row.k for row in sorted_rows)
    ranks = Counter()
    expected = []
    for row in sorted_rows:
        ranks[row.k] += 1
        expected.append((row.k, row.doc_key, ranks[row.k], totals[row.k]))
    expected.sort(key=repr)

    assert (
        collect_sorted_rows(rank_in_groups(df, ["k"], order_by), *columns) == expected
    )
    for top_k in (0, 3, 2**40):
        top_df = top_per_group(df, "k", order_by, top_k, with_total=True)
        assert collect_sorted_rows(top_df, *columns) == [
            row for row in expected if row[2] <= top_k
        ]


def test_small_top_k_applies_partial_limit_before_shuffle(spark):
    assert (
        "Partial"
        in get_physical_plan(
            top_per_group(make_skewed_df(spark), "k", [asc("doc_key")], 3)
        ).split("Exchange")[1]
    )


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        previous, row = row, [i]
        for j, right in enumerate(b, start=1):
            row.append(
                min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (left != right))
            )
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_edit_distance_joins_match_brute_force_for_short_and_long_words(
    spark, distance
):
    rng = random.Random(distance)

    def mutate(word):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "a", "é", "𝔞"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word or "a"

    seeds = [
        "".join(rng.choices("abé𝔞", k=size))
        for size in (1, 2, 3, 5, 22, 24, 25, 27, 60)
    ]
    words = {mutate(seed) for seed in seeds * 3}
    doc_freqs = {mutate(seed): rng.randint(1, 3) for seed in seeds * 12}
    matches = [
        (w, t, d)
        for w in words
        for t in doc_freqs
        if (d := levenshtein(w, t)) <= distance
    ]
    words_df = local_table(spark, [(word,) for word in words], "word string")
    vocabulary_df = local_table(spark, doc_freqs.items(), "term string, df long")

    assert collect_sorted_rows(
        find_terms_within(words_df, vocabulary_df, distance)
    ) == sorted(matches, key=repr)
    worst_first = sorted(
        matches,
        key=lambda match: (match[2], -doc_freqs[match[1]], match[1]),
        reverse=True,
    )
    closest = {
        word: (word, term, edits, doc_freqs[term]) for word, term, edits in worst_first
    }
    assert collect_sorted_rows(
        find_closest_terms(words_df, vocabulary_df, distance)
    ) == sorted(closest.values(), key=repr)


def haversine(a, b):
    (lon1, lat1), (lon2, lat2) = map(math.radians, a), map(math.radians, b)
    h = (
        math.sin((lat1 - lat2) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))

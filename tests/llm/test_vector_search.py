import math

import numpy as np
from pyspark.sql.functions import col, lit

from termloom.llm.vector_search import ApproximationFile, to_fixed_point, top_k
from termloom.sources.scratch import local_table
from tests.event_log import capture_event_log
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, vector array<bigint>"


def test_matches_brute_force_across_shards_and_blocks(any_spark):
    vectors = np.random.default_rng(0).integers(-9, 10, (300, 6))
    vectors[::3] = vectors[0]
    vectors[7] = 2**29
    df = local_table(any_spark, enumerate(vectors.tolist()), SCHEMA)
    df = df.withColumns({"rank": lit(0), "shard": lit(0)})
    expected = []
    for query in range(0, 300, 7):
        scores = sorted(
            (-int(vectors[query] @ vectors[vec_id]), vec_id)
            for vec_id in range(300)
            if vec_id != query
        )
        expected += [
            (query, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:5], start=1)
        ]
    result_df = top_k(
        df.filter("vec_id % 7 = 0"), df, k=5, bits=2, shard_rows=70, block_rows=16
    )
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)


def test_candidates_are_shuffled_once_regardless_of_block_count(spark, tmp_path):
    df = spark.range(0, 900, 1, 2).selectExpr(
        "id AS vec_id", "array(id % 7, id % 11) AS vector"
    )
    with capture_event_log(spark, tmp_path) as log:
        assert (
            len(
                top_k(
                    df.filter("vec_id < 20"), df, k=1, shard_rows=300, block_rows=2
                ).collect()
            )
            == 20
        )
        shuffle_metrics = [
            task["Task Metrics"]["Shuffle Write Metrics"]
            for task in log.take("TaskEnd")
        ]
    assert (
        900
        < sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)
        < 1100
    )


def test_handles_mismatched_dimensions_and_empty_shards(spark):
    queries_df = local_table(
        spark, [(10, [2]), (11, [1, 1, 1, 9]), (11, [1, 1, 2]), (12, [])], SCHEMA
    )
    candidates_df = local_table(
        spark, [(1, [3]), (2, [1, 2, 4]), (3, []), *[(4, None)] * 9], SCHEMA
    )
    result_df = top_k(queries_df, candidates_df, k=1, shard_rows=1, block_rows=1)
    assert collect_sorted_rows(result_df) == [
        (10, 1, 1, 6),
        (11, 1, 2, 7),
        (12, 1, 1, 0),
    ]


def test_search_prunes_most_exact_vector_reads():
    vectors = np.random.default_rng(1).normal(0, 128, (5000, 32)).astype(np.int64)
    index = ApproximationFile(np.arange(5000), vectors, bits=6)
    neighbors = index.search(np.array([-1]), vectors[:1], 10)
    assert neighbors[:, 2].tolist() == sorted(vectors @ vectors[0], reverse=True)[:10]
    assert index.n_read < 250


def test_handles_invalid_empty_and_duplicate_vectors(spark):
    invalid = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1.0, -math.inf]]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (None, [1.0, 1.0]),
        *enumerate(invalid, start=3),
    ]
    df = local_table(spark, rows, "vec_id long, vector array<float>")
    df = df.withColumn("vector", to_fixed_point(col("vector"), 1024))
    assert df.filter("vec_id = 0").first().vector == [1024, -2]
    assert collect_sorted_rows(top_k(df, df)) == [
        *[(0, 1, 1, 1024 * 512), (0, 2, 2, 0), (1, 1, 0, 1024 * 512), (1, 2, 2, 0)],
        *[(2, 1, 0, 0), (2, 2, 1, 0)],
    ]


def test_scores_saturate_on_int64_overflow(spark):
    df = local_table(
        spark,
        enumerate([[3e38], [-3e38], [2.0**30], [2.0**-10]]),
        "vec_id long, vector array<float>",
    )
    df = df.withColumn("vector", to_fixed_point(col("vector"), 1024))
    result_df = top_k(df.filter("vec_id = 2"), df)
    assert collect_sorted_rows(result_df) == [
        (2, 1, 0, 2**63 - 1),
        (2, 2, 3, 2**40),
        (2, 3, 1, -(2**63)),
    ]


def test_empty_inputs(spark):
    empty_df = local_table(spark, [], SCHEMA)
    single_df = local_table(spark, [(1, [1])], SCHEMA)
    assert (
        top_k(empty_df, single_df).collect()
        == top_k(single_df, empty_df).collect()
        == top_k(single_df, single_df).collect()
        == []
    )

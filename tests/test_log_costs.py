"""Test that search log shuffle volume is proportional to request and document counts, using synthetic data."""

import pytest

from termloom import ScanIndex
from termloom.operators.expansion import completions
from termloom.operators.matching import ResolvedQueries, find_hits, matched_terms
from termloom.spec import Geo, IndexSpec, Text
from tests.event_log import capture_event_log

SPEC = IndexSpec("towns", (Text("name"), Geo("spot")))
REQUEST_SCHEMA = "request_id int, query_string string, page_offset int, page_size int"


def build_towns_index(spark, n_towns, name_expr):
    """Build an index of towns 0.001 degrees apart on the equator. ``name_expr`` is a SQL expression over ``id``."""
    columns = (
        "format_string('town:%05d', id) AS doc_key",
        f"{name_expr} AS name",
        "concat(id / 1000, ',0') AS spot",
    )
    return ScanIndex(SPEC, spark.range(n_towns).selectExpr(*columns))


def count_shuffled_rows(event_log):
    return sum(
        task.get("Task Metrics", {})
        .get("Shuffle Write Metrics", {})
        .get("Shuffle Records Written", 0)
        for task in event_log.take("TaskEnd")
    )


def test_rare_prefix_expansions_are_not_joined_to_every_candidate(spark, tmp_path):
    n_towns, n_queries, n_terms = 200, 40, 100
    index = build_towns_index(
        spark, n_towns, f"concat('x', id % {n_terms}, ' y', id % {n_terms})"
    )
    queries = ResolvedQueries.of(
        index,
        spark.range(n_queries).selectExpr("id AS query_id", "'x y' AS query_text"),
        completions,
    )
    assert queries.crowded
    with capture_event_log(spark, tmp_path) as event_log:
        hits = (
            find_hits(index, queries, matched_terms())
            .select("query_id", "doc_key", "matched_terms")
            .collect()
        )
        assert count_shuffled_rows(event_log) < n_towns * n_queries * n_terms / 8
    assert sorted(map(tuple, hits)) == [
        (query_id, f"town:{n:05d}", [f"x{n % n_terms}", f"y{n % n_terms}"])
        for query_id in range(n_queries)
        for n in range(n_towns)
    ]

"""Batch searches return the same results as running each request individually. Test data is synthetic."""

from datetime import UTC, datetime

import pytest

from termloom import (
    Catalog,
    Highlight,
    IndexSpec,
    Near,
    SearchRequest,
    SortBy,
    Summarize,
    Text,
    Words,
)
from termloom.plans.all_options import run_searches
from termloom.plans.history import answers_on_arrival
from termloom.plans.radius_log import pages_by_relevance
from termloom.plans.search import search
from termloom.plans.styled import styled_pages
from termloom.sources.dataset import SCHEMAS
from termloom.sources.scratch import local_table
from tests.support import collect_sorted_rows
from tests.towns import SPEC, towns


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return Catalog(spark, tmp_path_factory.mktemp("catalog")).create(SPEC, towns(spark))


def assert_same_pages(index, pages, queries):
    actual = sorted(map(tuple, pages.collect()))
    options = {"verbatim": True, "limit": 3, "return_fields": ()}
    expected = [
        (request_id, row.place, row.doc_key, pytest.approx(row.score), row.total)
        for request_id, (query, offset) in enumerate(queries)
        for row in search(
            index, SearchRequest(query, offset=offset, **options)
        ).collect()
    ]
    assert actual == expected and {row[0] for row in actual} == set(range(len(queries)))


def test_batch_keyword_radius_search_matches_individual_searches(spark, index):
    cases = [
        ("old", (10.0, 50.0, 10.0, "km"), 0),
        ("Old harbour", (11.0, 50.0, 99.0, "mi"), 1),
        ("old", None, 1),
    ]
    rows = [
        (n, None, None, text, geo, offset, 3, None)
        for n, (text, geo, offset) in enumerate(cases)
    ]
    pages = pages_by_relevance(
        index, "spot", local_table(spark, rows, SCHEMAS["compound_requests"])
    )
    queries = [
        (Words(text) & Near("spot", *geo) if geo else Words(text), offset)
        for text, geo, offset in cases
    ]
    assert_same_pages(index, pages, queries)


def test_highlight_and_summarize_options_apply_per_search(spark, index):
    cases = [
        ((["name"], "[", "]"), None, {"highlight": Highlight(("name",), ("[", "]"))}),
        (
            (None, "[", None),
            (None, 1, 2, None),
            {"highlight": Highlight(), "summarize": Summarize((), 1, 2)},
        ),
    ]
    rows = [(search_id, "harbour", *case[:2]) for search_id, case in enumerate(cases)]
    searches = local_table(spark, rows, SCHEMAS["styled_searches"])
    expected = []
    for search_id, (_, _, style) in enumerate(cases):
        page = search(
            index,
            SearchRequest(
                "harbour", verbatim=True, sort_by=SortBy("size", True), **style
            ),
        )
        expected += [
            (search_id, *row)
            for row in collect_sorted_rows(page, "place", "doc_key", "name", "about")
        ]
    assert expected[2] == (1, 1, "town:1", "Old <b>Harbour</b>", "the <b>harbour</b>.")
    assert (
        collect_sorted_rows(
            styled_pages(index, searches, ["name", "about"], newest_by="size")
        )
        == expected
    )

    options = [
        "search_id AS query_id",
        "array('VERBATIM') AS flags",
        "'size' AS sort_field",
        "true AS sort_desc",
    ]
    pages = run_searches(
        index, searches.selectExpr("*", *options), returnable=["name", "about"]
    ).pages
    assert (
        collect_sorted_rows(
            pages, "query_id", "place", "doc_key", "content.name", "content.about"
        )
        == expected
    )


def test_point_in_time_search_applies_received_writes_in_sequence_order(spark):
    def make_timestamp(minute):
        return datetime(2025, 3, 1, 0, minute, tzinfo=UTC)

    initial_df = local_table(
        spark, [("b", "title", "sea"), ("c", "title", "old")], SCHEMAS["hash_fields"]
    )
    writes = [
        (5, "a", "put", None, [("title", "sea")], None, make_timestamp(10)),
        (9, "b", "delete", None, None, None, make_timestamp(20)),
        (
            7,
            "b",
            "put",
            None,
            [("body", "sea, but deleted before it arrived")],
            None,
            make_timestamp(30),
        ),
        (8, "c", "put", None, [("body", "sea")], None, make_timestamp(30)),
        (6, "a", "put", True, [("year", "2025")], None, make_timestamp(40)),
    ]
    requests = [
        (minute, "sea", make_timestamp(minute)) for minute in (9, 10, 25, 30, 45)
    ] + [(50, "old sea", make_timestamp(50))]
    results_df = answers_on_arrival(
        IndexSpec("posts", (Text("title"), Text("body"))),
        initial_df,
        local_table(spark, writes, SCHEMAS["doc_writes"]),
        local_table(
            spark,
            [*requests, (51, None, make_timestamp(50))],
            "request_id int, query_text string, received_at timestamp",
        ),
    )
    assert sorted(map(tuple, results_df.collect())) == [
        *[(9, 1, "b"), (10, 2, "a"), (25, 1, "a"), (30, 2, "a"), (45, 1, "c")],
        *[(50, 1, "c"), (51, 0, None)],
    ]

"""Tests for individual search requests against a persisted index."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, length, lit

from termloom import (
    Catalog,
    Highlight,
    IndexSpec,
    ScanIndex,
    Summarize,
    Text,
    bm25,
    hamming,
)
from termloom.errors import InvalidRequest, UnknownField
from termloom.operators.expansion import shared_form_expander, synonyms
from termloom.plans.search import SearchRequest, SortBy, count, find, search
from termloom.sources.scratch import local_table, materialize
from tests.support import collect_keys, collect_sorted_rows
from tests.towns import PLAIN_SPEC, SPEC, towns


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return Catalog(spark, tmp_path_factory.mktemp("catalog")).create(SPEC, towns(spark))


def search_town_ids(index, query, **options):
    """Return the sorted IDs of the towns that match the query."""
    request = SearchRequest(
        query, **{"scorer": None, "return_fields": (), "verbatim": True, **options}
    )
    return sorted(
        int(key.removeprefix("town:")) for key in collect_keys(find(index, request))
    )


@pytest.mark.parametrize(
    ("query", "options", "expected"),
    [
        ("HARBOUR", {}, [1, 3]),
        ("harbour", {"verbatim": False}, [1, 2, 3]),
        ("harbouren", {"verbatim": False, "language": "de"}, [1, 2, 3]),
        ("smythfeld", {"verbatim": False}, [2]),
        ("kwiet", {"verbatim": False}, []),
        ("the harbour", {}, [1, 3]),
        ("the harbour", {"keep_stop_words": True}, []),
        ("the", {}, []),
        ("old", {"in_fields": ["about"]}, [2, 3]),
        ("old", {"in_keys": ["town:2", "town:4", "unknown"]}, [2]),
        ('"old harbour"', {}, [1]),
        ('"lighthouse harbour" the', {}, [1]),
        ('"harbour boats"', {}, []),
        ("old harbour", {"slop": 1, "verbatim": False}, [1, 2]),
        ("old harbour", {"slop": 2}, [1, 3]),
        ("harbour old", {"slop": 2**31 - 1}, []),
        ("boat* | %qiet%", {}, [1, 2, 3]),
        ("-old", {}, [4]),
        ("*", {}, [1, 2, 3, 4]),
        ("market | @size:[0 (900]", {}, [2, 4]),
        ("-@size:[900 inf] -@tags:{sea}", {}, [3, 4]),
        ("@tags:{ SEA | market}", {}, [1, 2]),
        ("@spot:[10 50 5 mi]", {}, [1, 2]),
        ("@spot:[10 50 0 m]", {}, [1]),
    ],
)
def test_query_matches_expected_documents(index, query, options, expected):
    assert search_town_ids(index, query, **options) == expected


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("the*", [1]),
        ("for*", [3]),
        ("old the*", [1]),
        ("old -the*", [2]),
        ("%%of%%", [1, 2]),
    ],
)
def test_prefix_and_fuzzy_terms_are_not_dropped_as_stop_words(spark, query, expected):
    rows = [("town:1", "old theatre"), ("town:2", "old harbour"), ("town:3", "forest")]
    documents_df = local_table(spark, rows, "doc_key string, name string")
    assert (
        search_town_ids(
            ScanIndex(IndexSpec("towns", (Text("name"),)), documents_df), query
        )
        == expected
    )


def test_expander_replaces_stemmer(spark, index):
    synonyms_df = local_table(
        spark, [("Boat", "HILLS"), ("hills", "market")], "term string, expansion string"
    )
    assert search_town_ids(
        index, "boat", verbatim=False, expander=synonyms(synonyms_df)
    ) == [3]
    dictionary_df = local_table(
        spark,
        [("mart", "m"), ("market", "m"), ("hills", "h")],
        "term string, form string",
    )
    assert search_town_ids(
        index, "mart", verbatim=False, expander=shared_form_expander(dictionary_df)
    ) == [2]


def test_default_scorer_uses_field_weights_and_idf(index):
    page = search(
        index, SearchRequest("harbour", verbatim=True, return_fields=())
    ).collect()
    idf = math.log2(1 + 4 / 2)
    assert page == [
        (1, "town:1", pytest.approx((2 + 1) * idf / 2), 2),
        (2, "town:3", pytest.approx(idf), 2),
    ]


def test_optional_terms_boost_score_and_negated_terms_do_not(index):
    def get_scores(query):
        return dict(
            collect_sorted_rows(
                find(
                    index,
                    SearchRequest(query, verbatim=True, scorer=bm25, return_fields=()),
                )
            )
        )

    baseline = get_scores("old")
    assert get_scores("old -(quiet boats)") == pytest.approx(baseline)
    assert {
        key for key, score in get_scores("old ~quiet").items() if score > baseline[key]
    } == {"town:3"}


def test_scorers_read_payloads_and_fields(index):
    request = SearchRequest(
        "old",
        verbatim=True,
        scorer=hamming,
        payload=b"\x03",
        return_fields=(),
        with_payloads=True,
    )
    assert search(index, request).drop("place", "total").collect() == [
        ("town:2", 1.0, b"\x03"),
        ("town:3", 1 / 2, b"\x01"),
        ("town:1", 1 / 3, b"\x00"),
    ]
    name_length_request = replace(
        request, scorer=lambda hit: hit.sum(hit.tf) * length(hit.field("name"))
    )
    assert collect_keys(search(index, name_length_request)) == [
        "town:1",
        "town:2",
        "town:3",
    ]


def test_pages_are_contiguous_and_nulls_sort_last(index):
    request = SearchRequest(
        sort_by=SortBy("size", descending=True),
        limit=3,
        return_fields=(),
        with_sort_keys=True,
    )
    rows = [
        row
        for offset in (0, 3, 6)
        for row in search(index, replace(request, offset=offset)).collect()
    ]
    assert [(row.place, row.sort_key, row.total) for row in rows] == [
        (1, 20_000, 4),
        (2, 900, 4),
        (3, 50, 4),
        (4, None, 4),
    ]
    assert collect_keys(search(index, replace(request, sort_by=SortBy("name")))) == [
        "town:3",
        "town:1",
        "town:2",
    ]
    assert count(index, replace(request, limit=0)) == 4


def test_summaries_highlight_expanded_terms(index):
    request = SearchRequest(
        "boat",
        highlight=Highlight(tags=("[", "]")),
        summarize=Summarize(("about",), length=2),
    )
    assert collect_sorted_rows(
        search(index, request), "name", "about", "about_fragments", "size"
    ) == [
        ("Old Harbour", "[Boats] and", 1, 900),
        ("Smithfield", "harbours; [boating] too.", 1, 20_000),
    ]


@pytest.mark.parametrize(
    ("without", "request_"),
    [
        ("positions", SearchRequest('"old harbour"')),
        ("positions", SearchRequest("old harbour", slop=1)),
        ("positions", SearchRequest("old", highlight=Highlight())),
        ("highlights", SearchRequest("old", summarize=Summarize())),
        ("field_identity", SearchRequest("old", in_fields=["name"])),
        ("field_identity", SearchRequest("@name:old")),
        ("frequencies", SearchRequest("old", scorer=bm25)),
        ("content", SearchRequest("old", return_fields=["name"])),
        ("content", SearchRequest("old", sort_by=SortBy("name"))),
    ],
)
def test_rejects_requests_requiring_disabled_index_features(spark, without, request_):
    with pytest.raises(InvalidRequest):
        search(
            ScanIndex(replace(PLAIN_SPEC, **{without: False}), towns(spark)), request_
        )


def test_rejects_invalid_fields_and_unknown_languages(spark, index):
    for request in (
        SearchRequest("@colour:red"),
        SearchRequest("@name:[1 2]"),
        SearchRequest(language="elvish"),
    ):
        with pytest.raises(InvalidRequest):
            search(index, request)
    with pytest.raises(UnknownField):
        find(index, SearchRequest(return_fields=["colour"]))
    stored_only_index = ScanIndex(
        IndexSpec("hidden", (Text("name", indexed=False),)), towns(spark)
    )
    with pytest.raises(InvalidRequest):
        search(stored_only_index, SearchRequest(sort_by=SortBy("name")))


def test_long_text_is_searched_without_truncation(spark):
    text = expr(
        "concat(repeat('la ', 60000), array_join(sequence(1, 60000), ' '), ' la finale')"
    )
    documents_df = spark.range(1).select(
        lit("town:1").alias("doc_key"), text.alias("about")
    )
    index = ScanIndex(IndexSpec("long", (Text("about"),)), materialize(documents_df))
    request = SearchRequest(
        "la la finale",
        slop=60_000,
        summarize=Summarize(length=0),
        highlight=Highlight(),
    )
    assert collect_sorted_rows(find(index, request), "about") == [
        ("<b>la</b>...<b>la</b>...<b>la</b>",)
    ]
    assert search_town_ids(index, "la la finale", slop=59_999) == []

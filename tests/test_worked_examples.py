"""Tests for jobs with library-defined output, using synthetic tables small enough to verify by hand."""

import math

import pytest

from termloom import Table
from termloom.jobs import matching, requests, tuning
from tests.odd_tables import write_tables
from tests.support import collect_sorted_rows

ARTICLES = [
    {
        "doc_key": "a",
        "title": "Old boats",
        "body": "A boat in the theatre",
        "tags": "sea",
        "pub_year": 2001,
    },
    {
        "doc_key": "b",
        "title": "Harbour",
        "body": "An old boat",
        "tags": "Sea, town",
        "pub_year": 2020,
    },
    {"doc_key": "c", "body": "我们在北京大学读书", "lang": "zh", "pub_year": 2010},
    {"doc_key": "d", "body": "北京很大，南京大桥，大学", "lang": "zh"},
]


def write_dataset(folder, *searches, **tables):
    search_rows = [
        {"search_id": search_id, **search} for search_id, search in enumerate(searches)
    ]
    return write_tables(
        folder, {"articles": ARTICLES, "saved_searches": search_rows, **tables}
    )


def test_all_options(spark, tmp_path):
    year_filters = [
        {"field_name": "pub_year", "min_value": 2010.0, "is_exclusive": True}
    ]
    folder = write_dataset(
        tmp_path,
        {"query_text": "boats", "return_fields": ["title"]},
        {"query_text": "boats", "flags": ["VERBATIM"]},
        {
            "query_text": "old boat",
            "exclude_text": "theatre",
            "any_tags": ["SEA"],
            "slop": 0,
        },
        {"sort_field": "pub_year", "sort_desc": True, "page_offset": 1, "page_size": 1},
        {"filters": year_filters},
        {"query_text": "北京大学", "lang": "chinese"},
        {"query_text": "boat", "lang": "elvish"},
    )
    rows = sorted(requests.search_all_options(spark, folder).collect())
    assert [(row.search_id, row.place, row.doc_key, row.total) for row in rows] == [
        *[(0, 1, "a", 2), (0, 2, "b", 2), (1, 1, "a", 1), (2, 1, "b", 1)],
        *[(3, 2, "c", 4), (4, 1, "b", 1), (5, 1, "c", 1)],
    ]
    assert rows[0].score == pytest.approx(
        2 * math.log2(1 + 4 / 1) + math.log2(1 + 4 / 2)
    )
    assert rows[0].content == {"title": "Old boats"}


def test_snippets_for_term_and_empty_queries(spark, tmp_path):
    rows = collect_sorted_rows(
        requests.search_snippets(
            spark, write_dataset(tmp_path, {"query_text": "boat"}, {"query_text": ""})
        )
    )
    assert rows[:3] == [
        (0, 1, "a", "Old <b>boats</b>", "A <b>boat</b> in the theatre"),
        (0, 2, "b", "Harbour", "An old <b>boat</b>"),
        (1, 1, "a", "Old boats", "A boat in the theatre"),
    ]
    assert [row[2] for row in rows[3:]] == ["b", "c", "d"]


def test_query_strings(spark, tmp_path):
    or_query = '@body:"old boat" | @pub_year:[2010 2010]'
    expected = {"old the*": "a", "old -the*": "b", or_query: "bc", "-@tags:{sea}": "cd"}
    hits_df = requests.search_query_syntax(
        spark, write_dataset(tmp_path), queries=list(expected)
    )
    assert set(collect_sorted_rows(hits_df)) == {
        (query, key) for query, keys in expected.items() for key in keys
    }


def test_chinese_searches(spark, tmp_path):
    folder = write_dataset(
        tmp_path,
        {"query_text": "北京大学"},
        chinese_searches=[{"search_id": 7, "query_text": "桥 北京"}],
    )
    assert collect_sorted_rows(
        matching.search_chinese(spark, folder), "search_table", "search_id", "doc_key"
    ) == [
        ("chinese_searches", 7, "d"),
        ("saved_searches", 0, "c"),
    ]


def test_chinese_searches_cover_all_articles_and_reject_unknown_languages(
    spark, tmp_path
):
    searches = {"query_text": "harbour", "lang": " EN "}, {
        "query_text": "harbour",
        "lang": "elvish",
    }
    (tmp_path / "tables").mkdir()
    hits_df = matching.search_chinese(
        spark, write_dataset(tmp_path / "tables", *searches), tmp_path
    )
    assert collect_sorted_rows(hits_df, "search_id", "doc_key") == [(0, "b")]
    assert collect_sorted_rows(
        Table(spark, tmp_path / "rejects").read(), "search_id", "reason"
    ) == [(1, "unsupported_language")]


def test_large_stop_word_list(spark, tmp_path):
    stop_words = [
        {"word": word} for word in ("old", *(f"stop{i}" for i in range(10_000)))
    ]
    folder = write_dataset(
        tmp_path,
        {"query_text": "old"},
        {"query_text": "stop9999 harbour"},
        stop_words=stop_words,
    )
    assert collect_sorted_rows(
        matching.match_and(spark, folder), "search_id", "doc_key"
    ) == [(1, "b")]


def test_expansions_are_learned_from_deduplicated_texts(spark, tmp_path):
    bodies = [
        "sea salt 1",
        "sea salt 2",
        "3 salt of the sea",
        "sea",
        "land",
        *["hot news"] * 5,
    ]
    articles = [{"doc_key": str(i), "body": body} for i, body in enumerate(bodies)]
    expected_npmi = pytest.approx(math.log((3 / 6) / (4 / 6 * 3 / 6)) / math.log(6 / 3))
    expansions_df = tuning.learn_expansions(
        spark, write_dataset(tmp_path, articles=articles)
    )
    assert collect_sorted_rows(expansions_df) == [
        ("salt", 1, "sea", 3, expected_npmi),
        ("sea", 1, "salt", 3, expected_npmi),
    ]


def test_offers_are_deserialized_into_model(spark, tmp_path):
    stored_rows = [
        ("offer:1", "status", "live"),
        ("offer:1", "price", "dear"),
        ("offer:2", "price", "2.5"),
    ]
    fields = [
        dict(zip(("doc_key", "field_name", "field_value"), row)) for row in stored_rows
    ]
    pairs = [
        {"field_name": "status", "field_value": "LIVE"},
        {"field_name": "active", "field_value": "true"},
    ]
    writes = [{"seq": 1, "doc_key": "offer:2", "op": "put", "pairs": pairs}]
    page_df = requests.search_into_model(
        spark, write_dataset(tmp_path, hash_fields=fields, doc_writes=writes)
    )
    assert collect_sorted_rows(page_df) == [
        (1, "offer:2", "", 2.5, True, 2),
        (2, "offer:1", "", 0.0, False, 2),
    ]

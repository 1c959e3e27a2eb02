"""Chinese words match within sentences only where their characters are contiguous. Test data is synthetic."""

import pytest

from termloom import (
    Catalog,
    Highlight,
    IndexSpec,
    KeywordLog,
    ScanIndex,
    SearchRequest,
    Text,
    find,
    run_searches,
)
from termloom.errors import InvalidRequest
from termloom.sources.scratch import local_table
from tests.support import collect_sorted_rows

ROWS = [
    ("a", "我们在北京大学读书", "zh"),
    ("b", "北京很大，南京大桥，大学", "Chinese"),
    ("c", "Tom的大学 is old", "zh"),
    ("d", "An old sign says 北京大学", "en"),
]

EXPECTED_HITS = {
    "京": "ab",
    "北京": "ab",
    "大学": "abc",
    "京大学": "a",
    "北京大学": "a",
    "大学 北京": "ab",
    "tom大学": "c",
    "学北": "",
}


def documents(spark):
    return local_table(spark, ROWS, "doc_key string, body string, lang string")


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    spec = IndexSpec("mixed", (Text("body"),), language_field="lang")
    return Catalog(spark, tmp_path_factory.mktemp("catalog")).create(
        spec, documents(spark)
    )


def keys(index, query, **options):
    return "".join(
        key
        for key, in collect_sorted_rows(
            find(index, SearchRequest(query, scorer=None, return_fields=(), **options))
        )
    )


@pytest.mark.parametrize("query", EXPECTED_HITS)
def test_matches_words_of_any_length(mixed, query):
    assert keys(mixed, query, language="zh") == EXPECTED_HITS[query]


def test_other_languages_are_not_segmented(mixed):
    assert keys(mixed, "北京大学") == "d"
    assert keys(mixed, "old") == keys(mixed, "old", language="zh") == "cd"


def test_highlights_word_within_sentence(mixed):
    request = SearchRequest(
        "读书", language="zh", scorer=None, highlight=Highlight(tags=("[", "]"))
    )
    assert collect_sorted_rows(find(mixed, request), "body") == [
        ("我们在北京大学[读][书]",)
    ]


def test_batch_search_uses_per_query_language(spark, mixed):
    rows = [
        *((query, query, "zh") for query in EXPECTED_HITS),
        ("in English", "北京大学", None),
    ]
    searches = local_table(
        spark, rows, "query_id string, query_text string, lang string"
    )
    expected = [
        (query, key)
        for query, hits in {**EXPECTED_HITS, "in English": "d"}.items()
        for key in hits
    ]
    pages = run_searches(mixed, searches, returnable=["body"]).pages
    assert collect_sorted_rows(pages, "query_id", "doc_key") == sorted(
        expected, key=repr
    )


def test_chinese_index_segments_all_documents_and_queries(spark):
    index = ScanIndex(
        IndexSpec("chinese", (Text("body"),), language="chinese"), documents(spark)
    )
    assert keys(index, "北京") == "abd"
    requests = local_table(
        spark,
        [(1, "北京大学", 0, 9)],
        "request_id int, query_text string, page_offset int, page_size int",
    )
    assert collect_sorted_rows(KeywordLog(index, requests).pages(), "doc_key") == [
        ("a",),
        ("d",),
    ]
    with pytest.raises(InvalidRequest):
        keys(index.without("positions", name="small"), "北京大学")

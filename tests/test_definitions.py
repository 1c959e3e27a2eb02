"""Tests for index definitions, conditions and query parsing. No Spark session is required."""

import json
import math

import pytest

from termloom.errors import InvalidDefinition, InvalidRequest
from termloom.functions.text import Analyzer
from termloom.operators.indexing import get_required_fields
from termloom.plans.conditions import (
    AllOf,
    Everything,
    Fuzzy,
    HasTag,
    InRange,
    Near,
    Phrase,
    Prefix,
    Words,
)
from termloom.plans.query_syntax import parse_query
from termloom.plans.search import SearchRequest
from termloom.spec import Geo, IndexSpec, Numeric, Tag, Text


def test_index_spec_json_round_trip():
    fields = (
        Text("name", 2, phonetic="dm:fr"),
        Tag("tags", "|"),
        Numeric("size", sortable=True),
        Geo("spot"),
    )
    spec = IndexSpec(
        "towns",
        fields,
        prefixes=("town:",),
        analyzer=Analyzer(("Le",)),
        language="fr",
        positions=False,
    )
    assert IndexSpec.from_dict(json.loads(json.dumps(spec.to_dict()))) == spec
    assert (spec.language, spec.analyzer.stop_words) == ("french", ("le",))


def test_required_fields_include_filter_fields():
    def get_fields(condition):
        return get_required_fields(
            [IndexSpec("posts", (Text("title"),), rank_field="score", filter=condition)]
        )

    assert get_fields("doc['status'] = 'live' AND doc_key != 'x'") == [
        "score",
        "status",
        "title",
    ]
    assert get_fields("size(doc) > 3") is None
    assert get_fields(r"doc['it\'s'] = 'so'") is None


@pytest.mark.parametrize(
    "changes",
    [
        {"name": ""},
        {"language": "elvish"},
        {"rank": 1.5},
        {"prefixes": "town:"},
        {"colour": "red"},
        {"fields": [{"type": "VECTOR", "name": "a"}]},
        {"fields": [{"type": "TEXT", "name": "a"}] * 2},
        {"fields": [{"type": "TEXT", "name": "a", "weight": -1}]},
        {"fields": [{"type": "TEXT", "name": "a", "phonetic": "soundex"}]},
        {
            "fields": [{"type": "TEXT", "name": "a", "weight": 2}],
            "field_identity": False,
        },
        {"fields": [{"type": "TAG", "name": "a", "separator": "||"}]},
        {"fields": [{"type": "NUMERIC", "name": "a", "weight": 2}]},
        {"fields": [{"type": "GEO", "name": "a", "sortable": True}]},
    ],
)
def test_rejects_invalid_definitions(changes):
    with pytest.raises(InvalidDefinition):
        IndexSpec.from_dict(
            {"name": "towns", "fields": [{"type": "TEXT", "name": "name"}], **changes}
        )


@pytest.mark.parametrize(
    "make",
    [
        lambda: Near("spot", 0, 0, 1, "leagues"),
        lambda: Near("spot", 0, 91, 1),
        lambda: Near("spot", 0, 0, -1),
        lambda: InRange("size", math.nan),
        lambda: SearchRequest(offset=-1),
        lambda: SearchRequest(with_sort_keys=True),
    ],
)
def test_rejects_invalid_requests(make):
    with pytest.raises(InvalidRequest):
        make()


@pytest.mark.parametrize(
    ("text", "condition"),
    [
        ("old light-house", Words("old light-house")),
        ("  ", Words("")),
        ("*", Everything()),
        (
            '"old town" harb* %%harbor%%',
            AllOf((Phrase("old town"), Prefix("harb"), Fuzzy("harbor", 2))),
        ),
        ("a b | c", Words("a b") | Words("c")),
        ("a -(b|c)", Words("a") & ~(Words("b") | Words("c"))),
        ("a ~b", Words("a") & (Words("b") | Everything())),
        ("@title|body:(a b) c", Words("a b", fields=("title", "body")) & Words("c")),
        (r"@tags:{sea|old\ town}", HasTag("tags", ("sea", "old town"))),
        ("@year:[(1990 +inf]", InRange("year", 1990, exclude_low=True)),
        ("-@spot:[21.5 -38 5 km]", ~Near("spot", 21.5, -38, 5, "km")),
    ],
)
def test_parses_query_strings_into_conditions(text, condition):
    assert parse_query(text) == condition


@pytest.mark.parametrize(
    "text",
    ["(a", "a)", "a |", '"a', "{a}", "@y:[1]", "@y:[a b]", "@p:[0 0 1 yd]", "@t:", "-"],
)
def test_rejects_malformed_query_strings(text):
    with pytest.raises(InvalidRequest):
        parse_query(text)

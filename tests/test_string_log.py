"""Tests that batch query log results match individual searches. The towns and malformed queries are synthetic."""

from collections import defaultdict

import pytest

from termloom import Catalog, Table
from termloom.errors import InvalidRequest
from termloom.jobs.logs import search_query_log
from termloom.plans.query_syntax import parse_query
from termloom.plans.search import match_named_queries, search
from termloom.sources.dataset import Dataset
from termloom.sources.scratch import local_table
from tests.towns import towns

EXPECTED_TOWNS = {
    "harbours": {1, 2, 3},
    '"harbours"': {2},
    '"old harbour"': {1},
    '@about:"old harbour"': set(),
    '"market of the harbours"': {2},
    "the": set(),
    "-the": set(),
    "the quiet | the": {3},
    "to*": {2},
    "smithfeeld": {2},
    "old -boat": {3},
    "-old": {4},
    "-nowhere": {1, 2, 3, 4},
    "-quiet -market": {1, 4},
    "quiet | -harbour": {3, 4},
    "market old|quiet hills": {2, 3},
    "@name:(old | @about:hills)": {1, 3},
    "-(-old | (boat -market))": {2, 3},
    "@tags:{ SEA | market}": {1, 2},
    "-@tags:{old}": {2, 4},
    "@size:[50 900]": {1, 4},
    "@size:[(50 (20000]": {1},
    "@size:[900 50]": set(),
    "-@size:[-inf +inf]": {3},
    " old  @size:[(900 inf] | @tags:{sea} ": {1, 2},
    "%harbor%": {1, 3},
    "%%harbor%% -%quit%": {1, 2},
    "@name|about:%%%lightmoosy%%%": {1},
    "%to%": {2},
    "market ~quiet": {2},
    "~quiet": {1, 2, 3, 4},
    "~the": {1, 2, 3, 4},
    "old ~(quiet hills)": {1, 2, 3},
    "*": {1, 2, 3, 4},
    "@spot:[10 50 10 km]": {1, 2},
    "@spot:[1.0E1 +50. 0 m] | quiet": {1, 3},
    "-@spot:[10 50 1 mi]": {2, 3, 4},
    "old @spot:[10 50 900 km] @spot:[11 50 1000 ft]": {3},
    "-(-old | -@spot:[10 50 10 km]) @tags:{market}": {2},
    "@size:[1e3 1e5]": {2},
    "": set(),
    "  ": set(),
    None: set(),
}
MALFORMED_QUERIES = [
    '"old',
    "(old",
    "old)",
    ")old(",
    "()",
    "old |",
    "| old",
    "old || boat",
    "old -",
    "old ~",
    "@mayor:old",
]
MALFORMED_QUERIES += [
    "@name:",
    "@tags:{old",
    "@tags:old",
    "@name:{old}",
    "@size:[1]",
    "@size:[1 many]",
    "old-boat",
]
MALFORMED_QUERIES += [
    "%old",
    "%%%%old%%%%",
    "@spot:[181 0 1 m]",
    "@spot:[0 0 -1 m]",
    "@spot:[0 0 1 yd]",
    "@size:[0 0 1 m]",
]


def make_requests_df(spark, queries):
    rows = [(request_id, query, None, None) for request_id, query in enumerate(queries)]
    return local_table(
        spark,
        rows + rows[:1],
        "request_id int, query_string string, page_offset int, page_size int",
    )


def test_sample_log_totals_match_individual_searches(spark, sample_dir, tmp_path):
    pages = defaultdict(list)
    for row in search_query_log(spark, sample_dir, tmp_path).collect():
        pages[row.request_id].append(row)
    rejected = {
        row.query_string for row in Table(spark, tmp_path / "rejects").read().collect()
    }
    request_ids = {
        row.query_string: row.request_id
        for row in Dataset(spark, sample_dir)["query_log"].collect()
    }
    index = Catalog(spark, tmp_path / "catalog").open("articles")
    for query in rejected:
        with pytest.raises(InvalidRequest):
            match_named_queries(index, {query: parse_query(query)})

    # The query plan grows with the number of individual searches, so sample every twelfth query, ordered by length.
    sampled_queries = sorted(
        request_ids.keys() - rejected - {None}, key=lambda query: (-len(query), query)
    )[::12]
    hits = defaultdict(set)
    for row in match_named_queries(
        index, {query: parse_query(query) for query in sampled_queries}
    ).collect():
        hits[row.request].add(row.doc_key)
    assert rejected and hits
    for query in sampled_queries:
        page = pages[request_ids[query]]
        assert len(page) == min(10, len(hits[query])), query
        assert all(
            row.doc_key in hits[query] and row.total == len(hits[query]) for row in page
        ), query

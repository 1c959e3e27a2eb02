"""Tag, numeric, geo and term lookups on a saved index read in proportion to their matches. Test data is synthetic."""

import math
import random
import re
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col, desc, expr, when

from termloom import (
    Catalog,
    Geo,
    IndexSpec,
    KeywordLog,
    Near,
    Numeric,
    Places,
    ScanIndex,
    SearchRequest,
    SortBy,
    Tag,
    Text,
    count,
    find,
    search,
    settings,
    tag_pages,
)
from termloom.functions.geo import EARTH_RADIUS_M
from termloom.operators import expansion
from termloom.plans.search_table import count_matches
from termloom.session import run_concurrently
from termloom.sources.scratch import local_table
from tests.event_log import capture_event_log
from tests.support import assert_same_rows, collect_keys, collect_sorted_rows

N_DOCS = 60_000
FIELDS = (
    Text("body"),
    Text("name", phonetic="dm:en"),
    Tag("tags"),
    Numeric("size", sortable=True),
    Geo("spot"),
)
SPEC = IndexSpec("places", FIELDS, typos=1, bitsets=True)


def places(ids_df):
    """Generate places distributed uniformly over the globe, with no field correlated with key order."""
    lon = "pmod(hash(id, 1), 36000) / 100 - 180"
    lat = "degrees(asin(pmod(hash(id, 2), 200001) / 100000 - 1))"
    return ids_df.selectExpr(
        "format_string('place:%05d', id) AS doc_key",
        "concat_ws(' ', 'common', 'half' || id % 2, 'third' || id % 3, 'w' || left(md5(string(id)), 7)) AS body",
        "IF(id = 7, 'Smith', 'k' || translate(string(id), '0123456789', 'bdfglmnprt')) AS name",
        "concat_ws(',', 'Half' || id % 2, 'third' || id % 3, 'rare' || id % 3000) AS tags",
        "IF(id % 50 = 0, NULL, pmod(hash(id), 10000)) AS size",
        f"({lon}) || ',' || {lat} AS spot",
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return the path of a catalog whose index has been refreshed with deletes, updates and inserts."""
    folder = tmp_path_factory.mktemp("paths")
    initial_df = places(spark.range(N_DOCS))
    affected_df = places(spark.range(6, N_DOCS + 3000, 600))
    updates = {
        "tags": "'rare5, moved'",
        "size": "-size",
        "spot": "'179.99,0'",
        "name": "'Smyth'",
        "body": "'novel'",
    }
    upserts_df = affected_df.filter("hash(doc_key) % 3 != 0").withColumns(
        {k: expr(v) for k, v in updates.items()}
    )
    initial_df.join(affected_df, "doc_key", "left_anti").union(
        upserts_df
    ).write.parquet(f"{folder}/current")
    Catalog(spark, folder).create(SPEC, initial_df)
    Catalog(spark, folder).refresh(SPEC.name, affected_df, upserts_df)
    return folder


@pytest.fixture(scope="module")
def saved(spark, folder):
    return Catalog(spark, folder).open(SPEC.name)


@pytest.fixture(scope="module")
def scanned(spark, folder):
    return ScanIndex(SPEC, spark.read.parquet(f"{folder}/current"))


@pytest.fixture
def log(spark, saved, tmp_path):
    with capture_event_log(spark, tmp_path / "events") as log:
        yield log


def measure_rows_read(log, run_query, saved, scanned):
    """Return the number of records read from the saved index, asserting that its result matches a full scan."""
    result = run_query(saved)
    records_read = log.take_records_read()
    assert result and result == run_query(scanned)
    return records_read


@pytest.mark.parametrize(
    ("query", "options"),
    [
        ("@tags:{RARE8}", {}),
        ("@tags:{rare5} | @tags:{rare6}", {"sort_by": SortBy("name")}),
        ("@tags:{rare9} @size:[0 9000] -@tags:{third1}", {"scorer": None}),
        ("@size:[(4000 4100]", {}),
        ("@size:[4000 inf] @size:[-inf 4100] @tags:{half0}", {}),
        ("@size:[-inf 20] | @size:[9990 inf]", {"sort_by": SortBy("size")}),
        ("*", {"sort_by": SortBy("size")}),
        ("*", {"sort_by": SortBy("size", descending=True), "offset": 300}),
        ("@tags:{half1} -@tags:{third0}", {"sort_by": SortBy("size", descending=True)}),
        ("@spot:[10 50 200 km]", {}),
    ],
)
def test_search_reads_small_fraction_of_records(log, saved, scanned, query, options):
    request = SearchRequest(query, **options)
    assert (
        measure_rows_read(
            log, lambda index: search(index, request).collect(), saved, scanned
        )
        < 0.1 * N_DOCS
    )


def test_sorted_page_returns_nulls_last(saved, scanned):
    request = SearchRequest(
        "@tags:{rare50 | rare51}",
        sort_by=SortBy("size"),
        offset=15,
        return_fields=["size"],
    )
    page = search(saved, request).collect()
    assert page == search(scanned, request).collect()
    assert [row.size is None for row in page] == [False] * 5 + [True] * 5


@pytest.mark.parametrize(
    "query",
    [
        "*",
        "@tags:{half0|moved}",
        "-@tags:{half0|third1}",
        "@tags:{rare6}|-@tags:{half0}",
    ],
)
def test_tag_count_avoids_document_scan(log, saved, scanned, query):
    assert (
        measure_rows_read(
            log, lambda index: count(index, SearchRequest(query)), saved, scanned
        )
        < 0.03 * N_DOCS
    )


def haversine_metres(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    hav = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(hav)))


@pytest.mark.parametrize("centre", [(0, 90), (77, -89.5), (180, 0), (-179.9, 45)])
def test_radius_search_handles_poles_and_antimeridian(log, saved, scanned, centre):
    hits = collect_keys(
        find(saved, SearchRequest(Near("spot", *centre, 300, "km"), return_fields=()))
    )
    assert log.take_records_read() < 0.03 * N_DOCS
    points = scanned.docs.select("doc_key", "spot").collect()
    expected = [
        key
        for key, point in points
        if haversine_metres(centre, map(float, point.split(","))) <= 300_000
    ]
    assert hits and sorted(hits) == sorted(expected)


def test_tag_pages_avoid_reading_all_documents_or_hits(spark, log, saved, scanned):
    tag_filters = [
        ["half0"],
        ["third1", " HALF1"],
        ["rare6"],
        ["rare5", "moved", "rare50"],
        ["nothing"],
        [],
        None,
    ]
    searches = local_table(
        spark,
        [*enumerate(tag_filters), (0, tag_filters[0])],
        "request_id int, any_tags array<string>",
    )
    pages = collect_sorted_rows(tag_pages(saved, "tags", "size", searches, depth=30))
    assert log.take_records_read() < 0.15 * N_DOCS

    docs = (
        scanned.docs.orderBy(desc("size"), "doc_key")
        .select("doc_key", scanned.parsed("tags", Tag))
        .collect()
    )
    expected = []
    for request_id, tags in enumerate(tag_filters):
        hits = [
            key
            for key, doc_tags in docs
            if any(tag.strip().lower() in doc_tags for tag in tags or ())
        ]
        expected += [
            (request_id, rank, key, len(hits))
            for rank, key in enumerate(hits[:30], start=1)
        ]
    assert pages == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("word", "expander", "terms"),
    [
        ("smithe", "sounds", {"smith", "smyth"}),
        ("w8f14e5", "misspellings", {"w8f14e45"}),
        ("navel", "misspellings", {"novel"}),
        ("w8f14e", "completions", {"w8f14e45"}),
        ("nov", "completions", {"novel"}),
    ],
)
def test_term_expansion_reads_only_matching_forms(
    spark, log, saved, word, expander, terms
):
    expand = (
        expansion.misspellings(1)
        if expander == "misspellings"
        else getattr(expansion, expander)
    )
    expansions_df = expand(
        saved, local_table(spark, [(0, word)], "query_id int, word string")
    )
    assert {row.term for row in expansions_df.collect()} == terms
    assert log.take_records_read() < 0.1 * N_DOCS


def test_boolean_counts_shuffle_blocks_instead_of_hits(spark, log, saved, scanned):
    rows = [
        (0, "common half0", None, False),
        (1, "half0 third1", "half1", True),
        (2, None, "third0 third1", False),
        (3, "novel unknown", "unknown", True),
        (4, "the", None, False),
    ]
    searches = local_table(
        spark,
        rows,
        "query_id int, query_text string, exclude_text string, any_word boolean",
    )
    totals = dict(count_matches(saved, searches).collect())
    tasks = log.take("TaskEnd")
    records_shuffled = sum(
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in tasks
    )
    queries = [
        "common half0",
        "(half0 | third1) -half1",
        "-third0 -third1",
        "novel",
        "the",
    ]
    count_jobs = [
        partial(count, scanned, SearchRequest(query, verbatim=True))
        for query in queries
    ]
    assert (
        totals
        == dict(enumerate(run_concurrently(spark, count_jobs)))
        == dict(count_matches(scanned, searches).collect())
    )
    assert records_shuffled < sum(totals.values()) / 25


def test_postings_use_bucketed_join_except_for_skewed_terms(spark, tmp_path):
    session = spark.newSession()
    options = {
        settings.BROADCAST_BYTES.key: -1,
        settings.DOCS_PER_TERM_BUCKET.key: 2000,
        settings.KEY_ROWS_PER_TASK.key: 5000,
    }
    for key, value in {**options, "spark.sql.autoBroadcastJoinThreshold": -1}.items():
        session.conf.set(key, str(value))
    body_expr = "'hot ' || array_join(transform(sequence(1, 60), n -> 'w' || (id * 7 + n * n) % 3000), ' ') AS body"
    docs = session.range(6000).selectExpr("string(id) AS doc_key", body_expr)
    spec = IndexSpec("words", (Text("body"),))
    catalog = Catalog(session, tmp_path)
    catalog.create(
        spec, docs.withColumn("body", expr("IF(doc_key = '0', 'w1 w5', body)"))
    )
    index = catalog.refresh(spec.name, docs.filter("doc_key = '0'"), docs)
    query_expr = "concat_ws(' ', 'w' || id, 'w' || (id + 3), IF(id = 1, 'hot', NULL)) AS query_text"
    columns = ["id AS request_id", query_expr, "0 AS page_offset", "3 AS page_size"]

    with capture_event_log(session, tmp_path / "events") as log:
        pages = (
            KeywordLog(index, session.range(40).selectExpr(*columns)).pages().toArrow()
        )
        plans = [plan for _, plan in log.take_plans() if "Bucketed: true" in plan]
    scan_index = ScanIndex(
        spec, spark.range(6000).selectExpr("string(id) AS doc_key", body_expr)
    )
    assert_same_rows(
        pages,
        KeywordLog(scan_index, spark.range(40).selectExpr(*columns)).pages().toArrow(),
    )
    no_shuffle_pattern = r"Join Inner.*\n(?:.*(?:Project|Filter|Sort) \(.*\n)*.*Scan parquet spark_catalog"
    assert len(plans) == 2 and all(
        re.search(no_shuffle_pattern, plan) for plan in plans
    )
    assert session.catalog.listTables() == []


def test_segment_merge_keeps_all_access_paths_up_to_date(large_scale_spark, tmp_path):
    spark = large_scale_spark
    spec = replace(SPEC, content=False)
    catalog = Catalog(spark, tmp_path)
    docs = places(spark.range(200))
    catalog.create_all(
        [replace(spec, name="other", fields=FIELDS[::-1]), spec],
        docs,
        for_refreshes=True,
    )
    for doc_id, name in ((3, "Smyth"), (3, "Jones"), (7, "Smithe")):
        is_changed = col("doc_key") == f"place:{doc_id:05d}"
        changes = {
            "name": name,
            "tags": name,
            "size": -doc_id,
            "spot": f"{len(name)},0",
        }
        docs = docs.withColumns(
            {k: when(is_changed, v).otherwise(col(k)) for k, v in changes.items()}
        )
        index = catalog.refresh(spec.name, docs.filter(is_changed), docs)
    assert index.n_segments == 2
    expected = {
        "smith": [7],
        "%jonas%": [3],
        "smy*": [],
        "@tags:{smyth|rare3|rare7|smithe}": [7],
        "@size:[-5 -1]": [3],
    }
    expected["@spot:[5 0 1 km]"] = [3]

    def find_doc_ids(query):
        keys = collect_keys(
            find(index, SearchRequest(query, scorer=None, return_fields=()))
        )
        return [int(key.removeprefix("place:")) for key in keys]

    assert run_concurrently(
        spark, [partial(find_doc_ids, query) for query in expected]
    ) == list(expected.values())
    assert count(index, SearchRequest("@tags:{half1|smyth|jones}")) == 99

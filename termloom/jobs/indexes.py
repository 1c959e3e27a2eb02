"""Jobs that build, update and inspect indexes."""

import warnings
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from termloom.functions.text import Analyzer
from termloom.functions.values import parse_number
from termloom.index import ScanIndex
from termloom.jobs.common import (
    ARTICLE_FIELDS,
    FIELD_COUNT_OPTIONS,
    PRESENCE_ONLY_OPTIONS,
    TITLE_AND_BODY,
    Output,
    validate_city_records,
    analyzer,
    build_articles_index,
    articles_spec,
    load_keyspace_documents,
    load_logged_requests,
    posts_spec,
)
from termloom.operators import (
    audit,
    codec,
    coverage,
    indexing,
    keyspace,
    records,
    vocabulary,
)
from termloom.operators.filters import tag_postings
from termloom.operators.joins import union_by_name
from termloom.operators.ranking import DEFAULT_PAGE_SIZE
from termloom.plans.radius_log import Places, validate_radius_requests
from termloom.plans.search import SearchRequest, find
from termloom.plans.tag_log import tag_pages
from termloom.pool import IndexPool
from termloom.session import run_concurrently
from termloom.sources.dataset import Dataset
from termloom.sources.definitions import validate_definitions, read_definitions
from termloom.sources.scratch import local_table, materialize
from termloom.sources.selection import KeyFilter
from termloom.spec import Geo, IndexSpec, Numeric, Tag, Text
from termloom.store import DocumentStore
from termloom.streaming.sinks import WriteSink

NUMERIC_FIELDS = ["year", "score", "price", "seats", "hits"]

LIVE_AND_RECENT = r"""
    doc['status'] = 'live'
    AND NOT startswith(doc_key, 'post:draft:')
    AND (doc['price'] IS NOT NULL OR (doc['year'] RLIKE r'\A[0-9]{4}\z' AND doc['year'] >= '2015'))
"""


def city_index_lifecycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full index lifecycle: create the index, upsert records, search by city name, and drop it.

    Writes the merged documents to ``cities`` and invalid records to ``rejects``.
    """
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    fields = (
        Text("city_name", weight=2),
        Tag("tags"),
        Numeric("population", sortable=True),
    )
    spec = IndexSpec("cities", fields, prefixes=("city:",))
    out.catalog.create(spec, data["cities"], rebuild=True)

    valid_df = validate_city_records(data, out)
    cities_df = out.table("cities").overwrite(
        records.merge_records(data["cities"], valid_df, "city")
    )
    index = out.catalog.refresh(spec.name, valid_df, cities_df)

    hits_df = find(
        index,
        SearchRequest(
            "Velmar", scorer=None, return_fields=[field.name for field in fields]
        ),
    )
    out.catalog.drop(spec.name)
    return hits_df.fillna({"tags": "", "population": 0})


def index_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Build the articles index, save it in ``catalog``, and return its vocabulary."""
    data = Dataset(spark, data_dir)
    catalog = Output(spark, out_dir).catalog
    index = catalog.create(
        articles_spec(data, ARTICLE_FIELDS), data["articles"], rebuild=rebuild
    )
    return index.vocabulary().selectExpr(
        "term", "df", "field_tf[0] AS title_count", "field_tf[1] AS body_count"
    )


def index_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild a saved index with different fields and stop words, and return per-document size statistics."""
    data = Dataset(spark, data_dir)
    catalog = Output(spark, out_dir).catalog
    old_spec = articles_spec(data, content=False)
    if not catalog.exists(old_spec.name):
        catalog.create(old_spec, data["articles"])
    new_spec = replace(
        old_spec,
        fields=(Text("title"), Text("author")),
        analyzer=Analyzer(("the", "of", "staff")),
    )
    return audit.document_sizes(
        catalog.create(new_spec, data["articles"], rebuild=True)
    )


def index_catalog_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Build and save all defined keyspace indexes in batches, one pass per batch, and return their sizes.

    Definitions without a name are written to ``rejects``.
    """
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    out.table("rejects").overwrite(validate_definitions(data["index_specs"]).rejected)
    size_dfs = [audit.index_sizes(spark, [])]
    for specs in read_definitions(data["index_specs"], analyzer(data)):
        indexes = out.catalog.create_all(
            specs, load_keyspace_documents(data, *specs), rebuild=rebuild
        )
        size_dfs.append(materialize(audit.index_sizes(spark, indexes)))
    return union_by_name(size_dfs)


def catalog_purge_reclaim(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grace: timedelta = timedelta(0),
) -> DataFrame:
    """Apply the write log to all defined indexes, drop one, purge another, and reclaim unused storage.

    Returns the documents of the remaining indexes. Writes invalid writes to ``rejects`` and definitions without a name
    to ``rejected_definitions``. The ``dropped`` table records whether each of the two indexes still exists.

    Folders newer than ``grace``, or written by an earlier run, are not removed and may still contain purged documents.
    In that case the purge is incomplete: the job emits a warning and lists them in ``left_behind`` with a reason.
    """
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    store = DocumentStore(spark, out.folder)
    store.seed(data["hash_fields"])
    out.table("rejected_definitions").overwrite(
        validate_definitions(data["index_specs"]).rejected
    )
    for specs in read_definitions(data["index_specs"], analyzer(data)):
        store.create_indexes(
            [spec for spec in specs if not store.index_exists(spec.name)]
        )
    WriteSink(store, out.table("rejects"))(data["doc_writes"])

    purge_by_index = {"drafts": False, "expired": True}
    for name in filter(store.index_exists, purge_by_index):
        store.drop_index(name, purge=purge_by_index[name])
    status_rows = [(name, store.index_exists(name)) for name in purge_by_index]
    out.table("dropped").overwrite(
        local_table(spark, status_rows, "index_name string, is_present boolean")
    )
    other_run_folders = store.reclaim(grace).left
    unreclaimed = [
        (path, "other_run" if path in other_run_folders else "grace")
        for path in store.unused_folders()
    ]
    out.table("left_behind").overwrite(
        local_table(spark, unreclaimed, "folder string, reason string")
    )
    if unreclaimed:
        warnings.warn(
            f"the purge is incomplete: see the {len(unreclaimed)} folders in {out.folder}/left_behind",
            stacklevel=2,
        )

    empty_df = local_table(
        spark, [], "index_name string, doc_key string, doc map<string, string>"
    )
    doc_dfs = (
        store.catalog.open(name).docs.withColumn("index_name", lit(name))
        for name in store.catalog.names()
    )
    return union_by_name([empty_df, *(df.select(*empty_df.columns) for df in doc_dfs)])


def index_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the posts index, refresh it incrementally from the write log, and compare vocabularies before and after."""
    data = Dataset(spark, data_dir)
    catalog = Output(spark, out_dir).catalog
    spec = posts_spec(data)
    old_index = catalog.create(spec, load_keyspace_documents(data, spec), rebuild=True)

    writes_df = keyspace.validate_writes(data["doc_writes"]).accepted
    key_filter = KeyFilter.of(writes_df.filter(indexing.has_prefix(spec)))
    cells_df = keyspace.all_cells(key_filter.apply(data["hash_fields"]), writes_df)
    new_index = catalog.refresh_keys(
        spec.name, key_filter, keyspace.cells_to_documents(cells_df)
    )

    old_vocab_df = old_index.vocabulary().selectExpr("term", "df AS df_before")
    return old_vocab_df.join(
        new_index.vocabulary().selectExpr("term", "df AS df_after"), "term", "full"
    ).fillna(0)


def browse_updated_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the cities' tag, numeric and geo fields, upsert the city records, and run filter-only searches.

    Saved searches filter by tag; logged requests filter by radius and minimum population. Each returns its top ten hits
    by population. Writes results to ``pages``, invalid records to ``rejects``, and requests with an invalid geo filter
    to ``rejected_requests``.
    """
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    spec = IndexSpec(
        "cities",
        (Tag("tags"), Numeric("population", sortable=True), Geo("lon_lat")),
        content=False,
    )
    out.catalog.create(spec, data["cities"], rebuild=True)
    valid_df = validate_city_records(data, out)
    key_filter = KeyFilter.of(valid_df)
    index = out.catalog.refresh_keys(
        spec.name,
        key_filter,
        records.merge_records(key_filter.apply(data["cities"]), valid_df, "city"),
    )

    searches_df = data["saved_searches"].selectExpr(
        "search_id AS request_id", "any_tags"
    )
    requests_df, rejected_df = validate_radius_requests(
        load_logged_requests(data, spec.name), paged=False
    )
    out.table("rejected_requests").overwrite(rejected_df)
    requests_df = requests_df.withColumns(
        {"page_offset": lit(0), "page_size": lit(DEFAULT_PAGE_SIZE)}
    )
    search_tasks = {
        "saved_searches": lambda: tag_pages(index, "tags", "population", searches_df),
        "search_requests": lambda: Places(index, "lon_lat", "population").pages(
            requests_df, min_size="min_population"
        ),
    }
    columns = ["request_id AS search_id", "int(place) AS place", "doc_key", "total"]
    pages = zip(search_tasks, run_concurrently(spark, list(search_tasks.values())))
    pages = union_by_name(
        df.selectExpr(f"'{table}' AS search_table", *columns) for table, df in pages
    )
    return out.table("pages").overwrite(pages)


def temporary_indexes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    definitions: DataFrame | None = None,
    idle: timedelta = timedelta(hours=168),
    query: str = "velmar",
) -> DataFrame:
    """Apply the write log to a pool of small indexes, expire the idle ones, and search the rest.

    ``definitions`` has the columns ``index_name, prefixes``. By default, each stored key minus its last two characters
    is used as both the name and the prefix of an index. Indexes are created at the log's earliest timestamp. Writes
    invalid writes to ``rejects``, and the names of indexes that no longer exist at the end of the log to ``expired``.
    """
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    if definitions is None:
        names_df = (
            data["hash_fields"]
            .selectExpr("left(doc_key, length(doc_key) - 2) AS index_name")
            .distinct()
        )
        definitions = names_df.filter("index_name != ''").withColumn(
            "prefixes", array("index_name")
        )
    time_range = data["doc_writes"].selectExpr(
        "min(received_at) AS first", "max(received_at) AS last"
    )
    [time_range] = time_range.toArrow().to_pylist()

    store = DocumentStore(spark, out.folder)
    store.seed(data["hash_fields"])
    pool = IndexPool(
        store,
        IndexSpec("temporary", TITLE_AND_BODY, analyzer=analyzer(data), content=False),
    )
    if not pool.is_started:
        pool.create(definitions, idle, at=time_range["first"])
    valid_df, rejected_df = keyspace.validate_writes(data["doc_writes"])
    out.table("rejects").overwrite(rejected_df)
    pool.apply(valid_df)
    pool.expire(at=time_range["last"])

    expired_df = (
        definitions.select("index_name")
        .distinct()
        .join(pool.definitions(), "index_name", "left_anti")
    )
    out.table("expired").overwrite(expired_df)
    return pool.overview(SearchRequest(query, verbatim=True))


def index_reduced(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save three index variants that successively drop offsets, fields and frequencies; return per-term statistics."""
    data = Dataset(spark, data_dir)
    catalog = Output(spark, out_dir).catalog
    spec = replace(
        articles_spec(data, content=False, **FIELD_COUNT_OPTIONS), name="no_offsets"
    )
    no_offsets = catalog.create(spec, data["articles"], rebuild=True)
    no_fields = catalog.save(
        no_offsets.without("field_identity", name="no_fields"), rebuild=True
    )
    no_freqs = catalog.save(
        no_fields.without("frequencies", name="no_freqs"), rebuild=True
    )
    return union_by_name(
        audit.term_sizes(index).select(lit(index.spec.name).alias("variant"), "*")
        for index in (no_offsets, no_fields, no_freqs)
    )


def index_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign keyspace documents to the defined indexes by key prefix only."""
    data = Dataset(spark, data_dir)
    return coverage.by_prefix(data["hash_fields"], data["index_specs"])


def index_filter(
    spark: SparkSession, data_dir: str, condition: str = LIVE_AND_RECENT
) -> DataFrame:
    """List the documents covered by a filtered index: by default, live documents that have a price or are recent."""
    spec = IndexSpec("filtered", (Text("title"),), filter=condition)
    index = ScanIndex(
        spec,
        codec.decode_maps(
            Dataset(spark, data_dir)["hash_fields"],
            indexing.get_required_fields([spec]),
        ),
    )
    return index.docs.select("doc_key", index.stored("title").alias("title"))


def index_doc_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's language and rank in every defined index that covers it."""
    data = Dataset(spark, data_dir)
    return coverage.document_attributes(
        data["hash_fields"], data["index_specs"], Analyzer(languages=data.languages)
    )


def index_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, malformed and missing values in the numeric and geo fields of each defined index."""
    data = Dataset(spark, data_dir)
    return coverage.field_audit(data["hash_fields"], data["index_specs"])


def index_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the positional inverted index of the articles' titles and bodies."""
    return audit.field_postings(build_articles_index(Dataset(spark, data_dir)))


def index_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact-match index of the articles' tags and sections."""
    spec = IndexSpec("articles", (Tag("tags"), Tag("sections", separator="|")))
    return tag_postings(ScanIndex(spec, Dataset(spark, data_dir)["articles"]))


def index_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the keyspace's numeric fields with the same rules as indexing; malformed values become null."""
    numeric_df = Dataset(spark, data_dir)["hash_fields"].filter(
        col("field_name").isin(NUMERIC_FIELDS)
    )
    return numeric_df.select(
        "doc_key", "field_name", parse_number(col("field_value")).alias("num_value")
    )


def index_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each city's location into a geo point; malformed locations become null."""
    index = ScanIndex(
        IndexSpec("cities", (Geo("lon_lat"),)), Dataset(spark, data_dir)["cities"]
    )
    return index.docs.select(
        "doc_key", index.parsed("lon_lat", Geo).alias("point")
    ).select("doc_key", "point.*")


def index_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the articles' vocabulary by English stem."""
    data = Dataset(spark, data_dir)
    return vocabulary.group_terms_by_stem(
        build_articles_index(
            data, analyzer=analyzer(data, stemming=True), **PRESENCE_ONLY_OPTIONS
        )
    )


def index_language_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem each article's terms using the language in its ``lang`` field."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data,
        analyzer=analyzer(data, stemming=True),
        language_field="lang",
        **PRESENCE_ONLY_OPTIONS,
    )
    return vocabulary.stems_by_language(index)

"""Jobs that filter documents by tag, range, radius and key, and select which fields to return."""

from pyspark.sql import DataFrame, SparkSession

from termloom.index import ScanIndex
from termloom.jobs.common import (
    NO_STOP_WORDS,
    PRESENCE_ONLY_OPTIONS,
    RETURNABLE_FIELDS,
    TITLE_AND_BODY,
    Output,
    build_articles_index,
    articles_spec,
    select_with_search_id,
    saved_searches,
)
from termloom.operators import filters
from termloom.operators.matching import ResolvedQueries, find_hits
from termloom.plans.conditions import Near
from termloom.plans.search import SearchRequest, find, match_named_queries
from termloom.plans.search_table import add_content
from termloom.sources.dataset import Dataset
from termloom.spec import Geo, IndexSpec, Numeric, Tag

_FILTERABLE = IndexSpec(
    "articles", (Tag("tags"), Numeric("pub_year"), Numeric("rating"))
)


def filter_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, find the articles that match any of its tags."""
    data = Dataset(spark, data_dir)
    hits_df = filters.match_tags(
        ScanIndex(_FILTERABLE, data["articles"]),
        "tags",
        saved_searches(data, "any_tags"),
    )
    return select_with_search_id(hits_df, "doc_key", "n_tags")


def filter_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, find the articles that match all of its range filters, treating bounds as inclusive."""
    data = Dataset(spark, data_dir)
    index = ScanIndex(_FILTERABLE, data["articles"])
    return select_with_search_id(
        filters.match_ranges(index, saved_searches(data, "filters"), closed=True),
        "doc_key",
    )


def filter_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles that match each saved search's range filters, and those excluded only by exclusive bounds."""
    data = Dataset(spark, data_dir)
    counts_df = filters.count_ranges(
        ScanIndex(_FILTERABLE, data["articles"]), saved_searches(data, "filters")
    )
    return select_with_search_id(counts_df, "total", "n_on_bound")


def filter_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four radius queries on the cities from the same center point, one per distance unit."""
    index = ScanIndex(
        IndexSpec("cities", (Geo("lon_lat"),)), Dataset(spark, data_dir)["cities"]
    )
    radii = [(300, "km"), (120, "mi"), (500_000, "ft"), (250_000, None)]
    queries = [Near("lon_lat", 21.5, 38.25, radius, unit) for radius, unit in radii]
    hits_df = match_named_queries(
        index, {query.unit: query for query in queries}, return_fields=["city_name"]
    )
    return hits_df.withColumnRenamed("request", "unit")


def in_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each saved search's hits to the keys in its ``in_keys`` list, if it has any."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **PRESENCE_ONLY_OPTIONS)
    hits_df = find_hits(index, ResolvedQueries.of(index, saved_searches(data)))
    return select_with_search_id(
        filters.keep_listed_keys(hits_df, saved_searches(data, "in_keys")), "doc_key"
    )


def return_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each hit to the stored fields requested by its saved search."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **PRESENCE_ONLY_OPTIONS)
    hits_df = find_hits(index, ResolvedQueries.of(index, saved_searches(data))).select(
        "query_id", "doc_key"
    )
    enriched_df = add_content(
        index, hits_df, saved_searches(data, "return_fields"), RETURNABLE_FIELDS
    )
    return select_with_search_id(
        enriched_df, "doc_key", "explode(content) AS (field_name, field_value)"
    )


def return_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    query: str = "kelsut Drumal",
) -> DataFrame:
    """Return the document keys that match a query, using a saved index that stores no document content."""
    data = Dataset(spark, data_dir)
    spec = articles_spec(
        data, analyzer=NO_STOP_WORDS, content=False, **PRESENCE_ONLY_OPTIONS
    )
    index = Output(spark, out_dir).catalog.create(spec, data["articles"], rebuild=True)
    return find(
        index, SearchRequest(query, verbatim=True, scorer=None, return_fields=())
    )


def search_tag_counts(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Compute facet counts for the ``top`` most frequent tags among each saved search's hits."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data, [*TITLE_AND_BODY, Tag("tags")], **PRESENCE_ONLY_OPTIONS
    )
    counts_df = filters.tag_counts(
        index,
        "tags",
        find_hits(index, ResolvedQueries.of(index, saved_searches(data))),
        top,
    )
    return select_with_search_id(
        counts_df, "int(place) AS place", "tag", "n_hits", "total"
    )

"""Jobs that score, sort and paginate saved search results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    desc_nulls_last,
    greatest,
    lit,
    sqrt,
)

from termloom.index import ScanIndex
from termloom.jobs.common import (
    TERM_COUNT_OPTIONS,
    FIELD_COUNT_OPTIONS,
    PRESENCE_ONLY_OPTIONS,
    TITLE_AND_BODY,
    Output,
    build_articles_index,
    load_keyspace_documents,
    select_with_search_id,
    posts_spec,
    saved_searches,
)
from termloom.operators.matching import ResolvedQueries, find_hits
from termloom.operators.ranking import (
    DEFAULT_PAGE_SIZE,
    Paginator,
    score_order,
    top_per_group,
)
from termloom.operators.rejects import validate_rows
from termloom.operators.scoring import Hit, Scorer, bm25, payload_distance, tfidf
from termloom.plans import search_table
from termloom.sources.dataset import Dataset
from termloom.spec import Numeric, Tag, Text


def recency_scorer(hit: Hit, this_year: int = 2025, unknown_age: int = 50) -> Column:
    """Score a hit by sublinear term frequency with an age decay that halves the score at ten years."""
    age = greatest(
        coalesce(this_year - hit.field("pub_year").cast("long"), lit(unknown_age)),
        lit(0),
    )
    return hit.sum(sqrt(hit.tf)) / (1 + age / 10)


def score_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all saved search hits with TF-IDF, the default scorer."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **TERM_COUNT_OPTIONS)
    return select_with_search_id(
        find_hits(index, ResolvedQueries.of(index, saved_searches(data)), scorer=tfidf),
        "doc_key",
        "score",
    )


def score_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles matching any term of each saved search by BM25."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **TERM_COUNT_OPTIONS)
    hits = find_hits(
        index,
        ResolvedQueries.of(index, saved_searches(data)),
        any_word=True,
        scorer=bm25,
    )
    return _select_first_page(hits, score_order(), "score")


def score_field_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hits by TF-IDF with field weights of 2 for title and 0.5 for author."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data,
        [Text("title", weight=2), Text("body"), Text("author", weight=0.5)],
        **FIELD_COUNT_OPTIONS
    )
    return _select_first_page(
        find_hits(index, ResolvedQueries.of(index, saved_searches(data)), scorer=tfidf),
        score_order(),
        "score",
    )


def score_doc_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hits by TF-IDF multiplied by each article's owner-assigned ``doc_rank``."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, rank_field="doc_rank", **TERM_COUNT_OPTIONS)
    hits = find_hits(
        index, ResolvedQueries.of(index, saved_searches(data)), scorer=tfidf
    )
    return _select_first_page(hits, score_order(), "doc_rank AS used_rank", "score")


def custom_scorer(
    spark: SparkSession, data_dir: str, scorer: Scorer = recency_scorer
) -> DataFrame:
    """Rank hits with a user-defined scorer. The default favours recent articles."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **TERM_COUNT_OPTIONS)
    return _select_first_page(
        find_hits(
            index, ResolvedQueries.of(index, saved_searches(data)), scorer=scorer
        ),
        score_order(),
        "score",
    )


def payload_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hits by the Hamming distance between query and article payloads, skipping searches with no payload."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, payload_field="payload", **PRESENCE_ONLY_OPTIONS)
    searches = saved_searches(data, "payload AS query_payload").filter(
        "length(query_payload) > 0"
    )
    hits = find_hits(
        index,
        ResolvedQueries.of(index, searches),
        scorer=payload_distance,
        options=searches.drop("query_text"),
    )
    return _select_first_page(
        hits, [asc_nulls_last("score"), asc("doc_key")], "score AS distance"
    )


def sort_by(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sort all hits of each saved search by its ``sort_field``.

    Searches whose sort field is not sortable are written to ``rejects``.
    """
    data = Dataset(spark, data_dir)
    fields = [
        Text("title", sortable=True),
        Text("body"),
        Tag("publisher", sortable=True),
        Numeric("pub_year", sortable=True),
        Numeric("rating", sortable=True),
    ]
    index = build_articles_index(data, fields, content=False, **PRESENCE_ONLY_OPTIONS)
    searches_with_sort = saved_searches(data, "sort_field", "sort_desc").filter(
        "sort_field IS NOT NULL"
    )
    reject_conditions = {
        "unsortable_field": search_table.has_invalid_sort_field(index.spec)
    }
    searches, rejected = validate_rows(
        searches_with_sort, "query_id", reject_conditions
    )
    Output(spark, out_dir).table("rejects").overwrite(
        select_with_search_id(rejected, "sort_field", "reason")
    )
    return select_with_search_id(
        search_table.sort_hits(index, ResolvedQueries.of(index, searches), searches),
        "place",
        "doc_key",
    )


def index_noindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search only the body field and sort hits by title, which is sortable but not indexed."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data,
        [Text("title", indexed=False, sortable=True), Text("body")],
        **PRESENCE_ONLY_OPTIONS
    )
    hits = find_hits(
        index,
        ResolvedQueries.of(index, saved_searches(data)),
        columns={"title": index.sort_key("title")},
    )
    return _select_first_page(hits, [asc_nulls_last("title"), asc("doc_key")], "title")


def limit_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of each saved search, newest first, with the total hit count."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data,
        [*TITLE_AND_BODY, Numeric("pub_year", sortable=True)],
        **PRESENCE_ONLY_OPTIONS
    )
    hits = find_hits(
        index,
        ResolvedQueries.of(index, saved_searches(data)),
        columns={"year": index.sort_key("pub_year")},
    )
    paginator = Paginator(saved_searches(data, "page_offset", "page_size"))
    pages = paginator.cut(
        paginator.rank(hits, [desc_nulls_last("year"), asc("doc_key")])
    )
    return select_with_search_id(pages, "place - 1 AS hit_offset", "doc_key", "total")


def return_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's oldest hits with score, payload and sort key for downstream merging."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **TERM_COUNT_OPTIONS)
    columns = {"sort_key": index.stored("pub_year"), "payload": index.stored("payload")}
    hits = find_hits(
        index,
        ResolvedQueries.of(index, saved_searches(data)),
        scorer=tfidf,
        columns=columns,
    )
    order_by = [asc_nulls_last("sort_key"), asc("doc_key")]
    return _select_first_page(
        hits, order_by, "score", "lower(hex(payload)) AS payload_hex", "sort_key"
    )


def search_federated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search against the articles and posts indexes and merge the hits by score."""
    data = Dataset(spark, data_dir)
    spec = posts_spec(data, **TERM_COUNT_OPTIONS)
    posts_index = ScanIndex(spec, load_keyspace_documents(data, spec))
    top_hits = search_table.search_across_indexes(
        [build_articles_index(data, **TERM_COUNT_OPTIONS), posts_index],
        saved_searches(data),
        DEFAULT_PAGE_SIZE,
    )
    return select_with_search_id(
        top_hits, "int(place) AS place", "index_name", "doc_key", "score", "total"
    )


def _select_first_page(
    hits: DataFrame, order_by: Sequence[Column], *columns: str
) -> DataFrame:
    top_hits = top_per_group(hits, "query_id", order_by, DEFAULT_PAGE_SIZE)
    return select_with_search_id(top_hits, "int(place) AS place", "doc_key", *columns)

"""Batch jobs that run or analyze an entire log of search requests or records."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from termloom.functions.geo import parse_point
from termloom.functions.text import Analyzer
from termloom.index import ScanIndex
from termloom.jobs.common import (
    ARTICLE_FIELDS,
    TERM_COUNT_OPTIONS,
    FIELD_COUNT_OPTIONS,
    PRESENCE_ONLY_OPTIONS,
    TITLE_AND_BODY,
    Output,
    analyzer,
    build_articles_index,
    articles_spec,
    load_logged_requests,
    posts_spec,
)
from termloom.operators.expansion import expand_stems
from termloom.operators.keyspace import validate_writes
from termloom.operators.ranking import DEFAULT_PAGE_SIZE
from termloom.operators.reranking import RerankModel, predicted_by
from termloom.operators.scoring import Hit
from termloom.operators.vocabulary import spelling_suggestions
from termloom.plans.boolean_log import boolean_pages
from termloom.plans.history import answers_on_arrival
from termloom.plans.keyword_log import KeywordLog, validate_requests
from termloom.plans.radius_log import (
    Places,
    validate_radius_requests,
    pages_by_relevance,
)
from termloom.plans.string_log import (
    by_optional_words,
    check_strings,
    string_pages,
    tolerant_string,
)
from termloom.sources.dataset import Dataset
from termloom.spec import Geo, IndexSpec, Numeric, Text


def search_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the result page and hit count for each logged keyword request. Writes ``pages`` and ``rejects``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    accepted, rejected = validate_requests(data["search_requests"])
    out.table("rejects").overwrite(rejected)
    index = out.catalog.create(
        articles_spec(data, content=False, **TERM_COUNT_OPTIONS),
        data["articles"],
        rebuild=True,
    )
    keyword_log = KeywordLog(
        index, accepted.where(col("index_name") == index.spec.name)
    )
    return out.table("pages").overwrite(keyword_log.pages())


def search_with_defaults(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each logged query with default options: stemming, relevance ranking, top 10 hits. Writes ``pages``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    spec = articles_spec(
        data,
        analyzer=analyzer(data, stemming=True),
        content=False,
        **TERM_COUNT_OPTIONS,
    )
    index = out.catalog.create(spec, data["articles"], rebuild=True)
    pages = KeywordLog(index, load_logged_requests(data, spec.name), expand_stems).top(
        DEFAULT_PAGE_SIZE
    )
    return out.table("pages").overwrite(_cast_place_to_int(pages))


def search_boolean_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the ranked page and hit count for each logged Boolean request. Writes ``pages`` and ``rejects``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    accepted, rejected = validate_requests(
        data["compound_requests"].where("index_name = 'articles'")
    )
    out.table("rejects").overwrite(rejected)
    spec = articles_spec(data, content=False, field_identity=False)
    index = out.catalog.create(spec, data["articles"], rebuild=True)
    return out.table("pages").overwrite(boolean_pages(index, accepted))


def search_query_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top 10 hits and hit count for each logged query string. Writes ``pages`` and ``rejects``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    spec = articles_spec(
        data, ARTICLE_FIELDS, analyzer=analyzer(data, stemming=True), content=False
    )
    out.table("rejects").overwrite(check_strings(spec, data["query_log"]).rejected)
    index = out.catalog.create(spec, data["articles"], rebuild=True)
    return out.table("pages").overwrite(
        string_pages(index, _with_default_paging(data["query_log"]))
    )


def search_tolerant_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each logged city request with fuzzy matching on the first term, treating the other terms as optional.

    Each request is converted to a query string, including its radius filter if present. Returns the top 10 hits by
    number of optional terms matched. Writes ``pages``; requests with an invalid radius filter go to ``rejects``.
    """
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    requests = data["compound_requests"].where("index_name = 'cities'")
    accepted, rejected = validate_radius_requests(requests, paged=False, optional=True)
    out.table("rejects").overwrite(rejected)
    spec = IndexSpec(
        "cities",
        (Text("city_name"), Geo("lon_lat")),
        analyzer=analyzer(data),
        content=False,
        typos=1,
    )
    index = out.catalog.create(spec, data["cities"], rebuild=True)
    queries = accepted.withColumn(
        "query_string", tolerant_string(spec, col("query_text"), "lon_lat", col("geo"))
    )
    pages = string_pages(
        index, _with_default_paging(queries), verbatim=True, score=by_optional_words
    )
    pages = pages.selectExpr(
        "request_id",
        "int(place) AS place",
        "doc_key",
        "int(score) AS n_optional",
        "total",
    )
    return out.table("pages").overwrite(pages)


def rank_and_title_model(hit: Hit, first_score: Column) -> Column:
    """Example reranker: log-scaled relevance times document rank, plus the fraction of query terms in the title."""

    def predict(features: pd.DataFrame) -> pd.Series:
        return (
            features["doc_rank"].fillna(1).clip(0, 1) * np.log1p(features["relevance"])
            + features["in_title"]
        )

    title_coverage = hit.sum((hit.field_tf("title") > 0).cast("double")) / hit.n_words
    return predicted_by(
        predict,
        relevance=first_score,
        doc_rank=hit.field("doc_rank"),
        in_title=title_coverage,
    )


def rerank_with_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: RerankModel = rank_and_title_model,
    n_rescored: int | None = 100,
) -> DataFrame:
    """Rerank the top ``n_rescored`` hits (all if None) of each logged keyword request. Writes ``pages``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    index = out.catalog.create(
        articles_spec(data, **FIELD_COUNT_OPTIONS), data["articles"], rebuild=True
    )
    pages = KeywordLog(index, load_logged_requests(data, index.spec.name)).reranked(
        model, n_rescored, DEFAULT_PAGE_SIZE
    )
    return out.table("pages").overwrite(
        _cast_place_to_int(pages).withColumn("first_place", expr("int(first_place)"))
    )


def search_places_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each logged city name search within its radius, ranked by relevance. Writes ``pages`` and ``rejects``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    accepted, rejected = validate_radius_requests(
        data["compound_requests"].where("index_name = 'cities'"), optional=True
    )
    out.table("rejects").overwrite(rejected)
    spec = IndexSpec(
        "cities",
        (Text("city_name"), Geo("lon_lat")),
        analyzer=analyzer(data),
        content=False,
        **TERM_COUNT_OPTIONS,
    )
    index = out.catalog.create(spec, data["cities"], rebuild=True)
    return out.table("pages").overwrite(pages_by_relevance(index, "lon_lat", accepted))


def search_point_in_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the posts matching each logged keyword request as of its arrival time. Writes ``answers``."""
    data = Dataset(spark, data_dir)
    writes = validate_writes(data["doc_writes"]).accepted
    requests = load_logged_requests(data, "articles")
    hit_counts = answers_on_arrival(
        posts_spec(data, **PRESENCE_ONLY_OPTIONS), data["hash_fields"], writes, requests
    )
    return Output(spark, out_dir).table("answers").overwrite(hit_counts)


def total_hits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the total hits and page rows for each logged keyword request, using persisted bitsets."""
    data = Dataset(spark, data_dir)
    catalog = Output(spark, out_dir).catalog
    index = catalog.create(
        articles_spec(data, content=False, bitsets=True, **PRESENCE_ONLY_OPTIONS),
        data["articles"],
        rebuild=True,
    )
    return KeywordLog(index, load_logged_requests(data, index.spec.name)).totals()


def total_hits_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many articles contain any query term, for each logged keyword request."""
    return _build_keyword_log(
        Dataset(spark, data_dir), PRESENCE_ONLY_OPTIONS
    ).any_word_estimates()


def search_top_approx(
    spark: SparkSession, data_dir: str, quality: float = 0.9
) -> DataFrame:
    """Return the approximate top 10 hits for each logged request, matching any query term.

    Each hit scores at least ``quality`` times the best possible score.
    """
    return _cast_place_to_int(
        _build_keyword_log(Dataset(spark, data_dir), TERM_COUNT_OPTIONS).any_word_top(
            DEFAULT_PAGE_SIZE, quality
        )
    )


def search_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the three most recent hits for each logged request with a highlighted title and snippet."""
    keyword_log = _build_keyword_log(Dataset(spark, data_dir), PRESENCE_ONLY_OPTIONS)
    return _cast_place_to_int(
        keyword_log.cards(3, newest_by="pub_year", title="title", body="body")
    )


def zero_hit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged queries with no hits, along with their out-of-vocabulary terms."""
    return _build_keyword_log(
        Dataset(spark, data_dir), PRESENCE_ONLY_OPTIONS
    ).unanswered()


def suggest_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest indexed term for each out-of-vocabulary term in the logged queries."""
    data = Dataset(spark, data_dir)
    return spelling_suggestions(
        build_articles_index(data, **PRESENCE_ONLY_OPTIONS),
        load_logged_requests(data, "articles"),
    )


def search_nearby_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each logged radius request, sorting cities by descending population. Writes ``pages`` and ``rejects``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    accepted, rejected = validate_radius_requests(load_logged_requests(data, "cities"))
    out.table("rejects").overwrite(rejected)
    return out.table("pages").overwrite(
        _build_city_places(data).pages(accepted, min_size="min_population")
    )


def search_widening_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the radius of each logged request until it matches a full page of cities or covers the globe."""
    data = Dataset(spark, data_dir)
    accepted = validate_radius_requests(
        load_logged_requests(data, "cities"), paged=False
    ).accepted
    return _build_city_places(data).widen(accepted, DEFAULT_PAGE_SIZE)


def lookup_records_batch(
    spark: SparkSession, data_dir: str, metres: float = 10_000
) -> DataFrame:
    """Check each incoming city record for an existing city with a matching name within ``metres``."""
    data = Dataset(spark, data_dir)
    point = parse_point(col("city.lon_lat")).alias("point")
    requests = data["city_records"].select(
        expr("record_id AS request_id"), expr("city.city_name AS name"), point
    )
    return (
        _build_city_places(data, analyzer(data))
        .look_up(requests, metres)
        .withColumnRenamed("request_id", "record_id")
    )


def _build_keyword_log(data: Dataset, index_options: dict[str, bool]) -> KeywordLog:
    index = build_articles_index(
        data, [*TITLE_AND_BODY, Numeric("pub_year", sortable=True)], **index_options
    )
    return KeywordLog(index, load_logged_requests(data, index.spec.name))


def _build_city_places(data: Dataset, name_analyzer: Analyzer = Analyzer()) -> Places:
    fields = (Text("city_name"), Geo("lon_lat"), Numeric("population", sortable=True))
    index = ScanIndex(
        IndexSpec("cities", fields, analyzer=name_analyzer, **PRESENCE_ONLY_OPTIONS),
        data["cities"],
    )
    return Places(index, geo_field="lon_lat", size_field="population")


def _with_default_paging(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {"page_offset": lit(0), "page_size": lit(DEFAULT_PAGE_SIZE)}
    )


def _cast_place_to_int(df: DataFrame) -> DataFrame:
    return df.withColumn("place", col("place").cast("int"))

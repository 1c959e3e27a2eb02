"""Jobs that run search requests end to end, from matching to result formatting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termloom.functions.snippets import Highlight, Summarize
from termloom.index import ScanIndex
from termloom.jobs.common import (
    ARTICLE_FIELDS,
    TERM_COUNT_OPTIONS,
    NO_STOP_WORDS,
    PRESENCE_ONLY_OPTIONS,
    RETURNABLE_FIELDS,
    TITLE_AND_BODY,
    Output,
    analyzer,
    build_articles_index,
    articles_spec,
    select_with_search_id,
    saved_searches,
)
from termloom.operators.expansion import synonyms
from termloom.plans import search as plans
from termloom.plans.all_options import run_searches
from termloom.plans.conditions import HasTag, InRange, Phrase, Prefix, Words
from termloom.plans.evaluation import MatchOptions
from termloom.plans.query_syntax import parse_query
from termloom.plans.search import SearchRequest, SortBy
from termloom.plans.styled import styled_pages
from termloom.sources.dataset import Dataset
from termloom.spec import IndexSpec, Numeric, Tag, Text
from termloom.store import DocumentStore
from termloom.streaming.sinks import WriteSink

EXAMPLE_QUERIES = (
    '"velmar torvin"',
    "velmar torvin -kelsut",
    "kelsut drumal | osprin farnok",
    "@title:velmar @body:(torvin | kelsut)",
    "@title:kels* @tags:{brenna | sulto}",
    "%velmer% @pub_year:[(2015 +inf] -@tags:{brenna}",
    "@rating:[4.5 5] -(velmar | torvin)",
)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten English documents of 500 to 5000 characters that contain both query terms."""
    data = Dataset(spark, data_dir)
    spec = IndexSpec(
        "documents",
        (Text("text"), Tag("lang"), Numeric("n_chars")),
        analyzer=analyzer(data),
        **TERM_COUNT_OPTIONS
    )
    index = ScanIndex(
        spec, data["documents"].selectExpr("concat('doc:', doc_id) AS doc_key", "*")
    )
    filters = [HasTag("lang", "en"), InRange("n_chars", 500, 5000)]
    page = plans.search(
        index,
        SearchRequest("thing erin", verbatim=True, filters=filters, return_fields=()),
    )
    return page.selectExpr("int(place) AS place", "doc_key", "score", "total")


def search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the articles index and run one request against it: match, filter, rank, count and highlight."""
    data = Dataset(spark, data_dir)
    catalog = Output(spark, out_dir).catalog
    catalog.create(articles_spec(data, ARTICLE_FIELDS), data["articles"], rebuild=True)
    request = SearchRequest(
        "Velmar torvin",
        verbatim=True,
        filters=[InRange("pub_year", 2000, 2025), HasTag("tags", ("brenna", "sulto"))],
        return_fields=["title"],
        highlight=Highlight(),
    )
    page = plans.search(catalog.open("articles"), request)
    return page.selectExpr("int(place) AS place", "doc_key", "score", "title", "total")


def search_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a nested boolean query of phrase, prefix, field, tag and range conditions, and explain each match."""
    index = build_articles_index(Dataset(spark, data_dir), ARTICLE_FIELDS)
    by_phrase = Phrase("velmar torvin")
    by_prefix = Prefix("kels", fields=("title",)) & Words("drumal")
    exclusion = Words("osprin") & ~HasTag("tags", "brenna") | InRange(
        "pub_year", high=2000, exclude_high=True
    )
    named_conditions = {"by_phrase": by_phrase, "by_prefix": by_prefix}
    return plans.explain_matches(
        index,
        (by_phrase | by_prefix) & ~exclusion,
        named_conditions,
        MatchOptions(verbatim=True),
    )


def search_query_syntax(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = EXAMPLE_QUERIES
) -> DataFrame:
    """Parse the query strings and find their hits in a single pass over the articles."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data, ARTICLE_FIELDS, analyzer=analyzer(data, stemming=True)
    )
    hits = plans.match_named_queries(
        index, {query: parse_query(query) for query in queries}
    )
    return hits.withColumnRenamed("request", "query_text")


def search_all_options(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every saved search with all of its options. Invalid searches are written to ``rejects``."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data,
        [*ARTICLE_FIELDS, Tag("publisher", sortable=True)],
        analyzer=analyzer(data, stemming=True, segmenting=True),
        language_field="lang",
        rank_field="doc_rank",
        payload_field="payload",
    )
    pages, rejected = run_searches(
        index,
        data["saved_searches"].withColumnRenamed("search_id", "query_id"),
        returnable=RETURNABLE_FIELDS,
        expanders={"synonyms": synonyms(data["synonyms"])},
    )
    Output(spark, out_dir).table("rejects").overwrite(
        rejected.withColumnRenamed("query_id", "search_id")
    )
    return pages.withColumnRenamed("query_id", "search_id")


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each saved search, using stemming, with a highlighted title and summary.

    An empty query matches all articles.
    """
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data, ARTICLE_FIELDS, analyzer=analyzer(data, stemming=True)
    )
    snippet_options = {"highlight": Highlight(), "summarize": Summarize(("body",))}
    pages = run_searches(
        index, saved_searches(data), returnable=["title", "body"], **snippet_options
    ).pages
    return select_with_search_id(
        pages,
        "place",
        "doc_key",
        "content['title'] AS title",
        "content['body'] AS summary",
    )


def search_styled_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each styled search's ten newest hits to ``pages``, applying its highlight and summary options."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    spec = articles_spec(
        data,
        [*TITLE_AND_BODY, Numeric("pub_year", sortable=True)],
        **PRESENCE_ONLY_OPTIONS
    )
    index = out.catalog.create(spec, data["articles"], rebuild=True)
    pages = styled_pages(
        index, data["styled_searches"], ["title", "body"], newest_by="pub_year"
    )
    return out.table("pages").overwrite(
        pages.withColumn("place", col("place").cast("int"))
    )


def search_into_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the keyspace into a store, apply the writes, and return the highest-priced live offers as typed rows."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    store = DocumentStore(spark, out.folder)
    store.seed(data["hash_fields"])
    WriteSink(store, out.table("rejects"))(data["doc_writes"])
    fields = (Text("title"), Tag("status"), Numeric("price", sortable=True))
    store.create_index(IndexSpec("offers", fields, prefixes=("offer:",)), rebuild=True)

    request = SearchRequest(
        "@status:{live}", scorer=None, sort_by=SortBy("price", descending=True)
    )
    total, page = store.search(
        "offers", request, model="title string, price double, active boolean"
    )
    return page.select(
        "place", "doc_key", "doc.*", lit(total).cast("long").alias("total")
    )


def highlight(
    spark: SparkSession,
    data_dir: str,
    query: str = "velmar",
    style: Highlight = Highlight(("title", "body")),
) -> DataFrame:
    """Wrap each hit's matched terms in highlight tags, including stemmed matches."""
    index = build_articles_index(Dataset(spark, data_dir), analyzer=NO_STOP_WORDS)
    return plans.find(
        index,
        SearchRequest(
            query, scorer=None, return_fields=["title", "body"], highlight=style
        ),
    )


def summarize(
    spark: SparkSession,
    data_dir: str,
    query: str = "velmar | torvin",
    style: Summarize = Summarize(("body",)),
) -> DataFrame:
    """Summarize each hit as short text fragments around its matches."""
    index = build_articles_index(Dataset(spark, data_dir), analyzer=NO_STOP_WORDS)
    request = SearchRequest(
        query,
        verbatim=True,
        scorer=None,
        return_fields=style.fields or None,
        summarize=style,
    )
    return plans.find(index, request).withColumnsRenamed(
        {"body": "summary", "body_fragments": "n_fragments"}
    )

"""Jobs that match queries to documents. Unless stated otherwise, a hit must contain all query terms verbatim."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, struct

from termloom.functions.text import CHINESE, Analyzer
from termloom.index import ScanIndex
from termloom.jobs.common import (
    TERM_COUNT_OPTIONS,
    FIELD_COUNT_OPTIONS,
    NO_STOP_WORDS,
    PRESENCE_ONLY_OPTIONS,
    Output,
    analyzer,
    build_articles_index,
    articles_spec,
    select_with_search_id,
    posts_spec,
    saved_searches,
)
from termloom.operators import expansion, keyspace
from termloom.operators.codec import decode_maps
from termloom.operators.joins import union_by_name
from termloom.operators.matching import (
    ResolvedQueries,
    field_counts,
    find_hits,
    matched_terms,
    word_costs,
)
from termloom.operators.rejects import validate_rows
from termloom.operators.scoring import tfidf
from termloom.plans import search_table
from termloom.sources.dataset import Dataset
from termloom.sources.scratch import local_table
from termloom.spec import Text

CUSTOM_STOP_WORDS = ("the", "lu", "dé", "dar", "unt", "ol", "da", "torvin")

_COUNT_COLUMNS = (
    "field_counts['title'] AS title_count",
    "field_counts['body'] AS body_count",
)


def match_term(spark: SparkSession, data_dir: str, word: str = "Velmar") -> DataFrame:
    """Find the articles that contain ``word``, with its term frequency in the title and body."""
    index = build_articles_index(
        Dataset(spark, data_dir), analyzer=NO_STOP_WORDS, **FIELD_COUNT_OPTIONS
    )
    queries = ResolvedQueries.of(
        index, local_table(spark, [(0, word)], "query_id int, query_text string")
    )
    return find_hits(index, queries, field_counts(index.spec)).selectExpr(
        "doc_key", *_COUNT_COLUMNS
    )


def match_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles that contain all terms of each saved search."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **TERM_COUNT_OPTIONS)
    hits = find_hits(
        index,
        ResolvedQueries.of(index, saved_searches(data)),
        F.sum("tf").alias("n_occurrences"),
    )
    return select_with_search_id(hits, "doc_key", "n_occurrences")


def match_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles that contain any term of each saved search."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **PRESENCE_ONLY_OPTIONS)
    hits = find_hits(
        index, ResolvedQueries.of(index, saved_searches(data)), any_word=True
    )
    return select_with_search_id(hits, "doc_key", "n_matched")


def match_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out articles with excluded terms from a search's hits, or from all articles if its query is empty."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **PRESENCE_ONLY_OPTIONS)
    has_excluded_terms = size(index.spec.analyzer.terms(col("exclude_text"))) > 0
    hits = search_table.match_excluding(
        index, saved_searches(data, "exclude_text").filter(has_excluded_terms)
    )
    return select_with_search_id(hits, "doc_key")


def match_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each saved search's hits in both AND and OR mode, after exclusions, using persisted bitsets."""
    data = Dataset(spark, data_dir)
    catalog = Output(spark, out_dir).catalog
    index = catalog.create(
        articles_spec(data, content=False, bitsets=True, **PRESENCE_ONLY_OPTIONS),
        data["articles"],
        rebuild=True,
    )
    searches_by_mode = saved_searches(
        data, "exclude_text", "explode(array(false, true)) AS any_word"
    )
    totals = search_table.count_matches(
        index, searches_by_mode.withColumn("query_id", struct("query_id", "any_word"))
    )
    return select_with_search_id(
        totals.select("query_id.*", "total"), "any_word", "total"
    )


def match_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles that contain each saved query as an exact phrase, and count its occurrences."""
    data = Dataset(spark, data_dir)
    hits = search_table.match_phrases(build_articles_index(data), saved_searches(data))
    return select_with_search_id(hits, "doc_key", "n_matches")


def match_slop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles that contain each saved query's terms in order, within the search's slop."""
    data = Dataset(spark, data_dir)
    hits = search_table.match_within_slop(
        build_articles_index(data), saved_searches(data, "slop")
    )
    return select_with_search_id(hits, "doc_key", "min_gap")


def match_stemmed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match by stem, stemming each query and each article in its own language.

    Searches in an unsupported language are written to ``rejects``.
    """
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data,
        analyzer=analyzer(data, stemming=True),
        language_field="lang",
        **PRESENCE_ONLY_OPTIONS,
    )
    language = search_table.query_language(index.spec)
    reject_conditions = {"unsupported_language": language.isNull()}
    searches, rejected = validate_rows(
        saved_searches(data, "lang"), "query_id", reject_conditions
    )
    Output(spark, out_dir).table("rejects").overwrite(
        select_with_search_id(rejected, "lang", "reason")
    )
    queries = ResolvedQueries.of(
        index, searches.withColumn("lang", language), expansion.expand_stems
    )
    return select_with_search_id(
        find_hits(index, queries, matched_terms()), "doc_key", "matched_terms"
    )


def match_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match by English stem, except for searches with the ``VERBATIM`` flag."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data, analyzer=analyzer(data, stemming=True), **PRESENCE_ONLY_OPTIONS
    )
    searches = saved_searches(data, "flags").withColumn(
        "is_verbatim", search_table.has_flag("VERBATIM")
    )
    queries = ResolvedQueries.of(
        index,
        searches,
        expansion.conditional_expander("NOT is_verbatim", expansion.expand_stems),
    )
    hits = find_hits(index, queries, options=searches.select("query_id", "is_verbatim"))
    return select_with_search_id(hits, "doc_key", "is_verbatim")


def match_nostopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's terms and hits. ``NOSTOPWORDS`` keeps stop words in the query; they never match."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **PRESENCE_ONLY_OPTIONS)
    searches = saved_searches(data, "flags").withColumn(
        "words", search_table.tokenize_query(index.spec)
    )
    totals = (
        find_hits(index, ResolvedQueries.of(index, searches))
        .groupBy("query_id")
        .count()
    )
    searches_with_totals = searches.join(totals, "query_id", "left")
    return select_with_search_id(
        searches_with_totals,
        "size(array_distinct(words)) AS n_query_terms",
        "coalesce(count, 0) AS total",
    )


def match_phonetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles whose author name is a phonetic match for each saved query."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data, [Text("author", phonetic="dm:en")], **FIELD_COUNT_OPTIONS
    )
    queries = ResolvedQueries.of(index, saved_searches(data), expansion.sounds)
    return select_with_search_id(
        find_hits(index, queries, matched_terms()), "doc_key", "matched_terms"
    )


def match_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles that contain a prefix match for every term of a saved query."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **PRESENCE_ONLY_OPTIONS)
    queries = ResolvedQueries.of(index, saved_searches(data), expansion.completions)
    return select_with_search_id(
        find_hits(index, queries, matched_terms()), "doc_key", "matched_terms"
    )


def match_fuzzy(spark: SparkSession, data_dir: str, distance: int = 1) -> DataFrame:
    """Fuzzy-match each saved search against the articles, and return the total edit distance per hit."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **PRESENCE_ONLY_OPTIONS)
    queries = ResolvedQueries.of(
        index, saved_searches(data), expansion.misspellings(distance)
    )
    hits = find_hits(index, queries, matched_terms(), word_costs())
    return select_with_search_id(
        hits,
        "doc_key",
        "matched_terms",
        "aggregate(word_costs, 0, (sum, n) -> sum + n) AS n_edits",
    )


def in_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restrict each saved search to its specified text fields, and list the fields that matched."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **FIELD_COUNT_OPTIONS)
    hits = find_hits(
        index,
        ResolvedQueries.of(index, saved_searches(data, "in_fields")),
        field_counts(index.spec),
    )
    matched_fields_expr = "sort_array(map_keys(map_filter(field_counts, (name, n) -> n > 0))) AS matched_fields"
    return select_with_search_id(hits, "doc_key", matched_fields_expr)


def index_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and search with a custom stop word list instead of the default."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data, analyzer=Analyzer(CUSTOM_STOP_WORDS), **PRESENCE_ONLY_OPTIONS
    )
    hits = find_hits(
        index,
        ResolvedQueries.of(index, saved_searches(data)),
        expr("bigint(max(n_tokens)) AS n_tokens"),
    )
    return select_with_search_id(hits, "doc_key", "n_tokens")


def index_nostem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search an index with English stemming enabled for the body field and disabled for the title."""
    data = Dataset(spark, data_dir)
    fields = [Text("title", stemmed=False), Text("body")]
    index = build_articles_index(
        data, fields, analyzer=analyzer(data, stemming=True), **FIELD_COUNT_OPTIONS
    )
    hits = find_hits(
        index,
        ResolvedQueries.of(index, saved_searches(data), expansion.expand_stems),
        field_counts(index.spec),
    )
    return select_with_search_id(hits, "doc_key", *_COUNT_COLUMNS)


def custom_expander(
    spark: SparkSession, data_dir: str, expansions: DataFrame | None = None
) -> DataFrame:
    """Expand query terms using a ``term, expansion`` lookup table (``synonyms`` by default) instead of stemming."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **PRESENCE_ONLY_OPTIONS)
    expander = expansion.synonyms(
        data["synonyms"] if expansions is None else expansions
    )
    hits = find_hits(
        index,
        ResolvedQueries.of(index, saved_searches(data), expander),
        matched_terms(),
    )
    return select_with_search_id(hits, "doc_key", "matched_terms")


def expand_synonym_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search with transitive synonym expansion, and return each hit's maximum hop count across query terms."""
    data = Dataset(spark, data_dir)
    index = build_articles_index(data, **PRESENCE_ONLY_OPTIONS)
    queries = ResolvedQueries.of(
        index,
        saved_searches(data),
        expansion.transitive_synonym_expander(data["synonyms"]),
    )
    return select_with_search_id(
        find_hits(index, queries, word_costs()),
        "doc_key",
        "array_max(word_costs) AS n_links",
    )


def search_chinese(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index all articles with Chinese word segmentation, and run ``saved_searches`` and ``chinese_searches``.

    A hit must contain each run of Han characters in the query contiguously, and all other terms verbatim. Searches in
    an unsupported language are written to ``rejects``.
    """
    data = Dataset(spark, data_dir)
    index = build_articles_index(
        data, analyzer=analyzer(data, stemming=True, segmenting=True), language=CHINESE
    )
    searches = union_by_name(
        data[table].selectExpr(
            f"struct('{table}' AS search_table, search_id) AS query_id",
            "query_text",
            "lang",
        )
        for table in ("saved_searches", "chinese_searches")
    )
    reject_conditions = {
        "unsupported_language": search_table.query_language(index.spec).isNull()
    }
    searches, rejected = validate_rows(searches, "query_id", reject_conditions)
    Output(spark, out_dir).table("rejects").overwrite(
        rejected.select("query_id.*", "lang", "reason")
    )
    hits = find_hits(
        index, ResolvedQueries.of(index, searches), matched_terms(), scorer=tfidf
    )
    return hits.select("query_id.*", "doc_key", "matched_terms", "score")


def hit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts added to or removed from each saved search's results after applying the write log.

    Only documents in the write log can change, so only those are searched.
    """
    data = Dataset(spark, data_dir)
    spec = posts_spec(data, **PRESENCE_ONLY_OPTIONS)
    writes = keyspace.validate_writes(data["doc_writes"]).accepted
    old_fields = data["hash_fields"].join(
        keyspace.get_written_keys(writes), "doc_key", "left_semi"
    )
    is_text_field = col("field_name").isin([field.name for field in spec.fields])
    old_index, new_index = (
        ScanIndex(spec, decode_maps(fields.filter(is_text_field)))
        for fields in (old_fields, keyspace.apply_writes(old_fields, writes))
    )
    return select_with_search_id(
        search_table.diff_hits(old_index, new_index, saved_searches(data)),
        "doc_key",
        "change_kind",
    )

"""Input tables for the built-in jobs, each read from ``<folder>/<name>.parquet`` with an explicit schema."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.text import Language
from termloom.sources.scratch import collect_config_rows

# Option columns of a search table. Null means that an option is not set.
SEARCH_OPTIONS = """query_text string, exclude_text string, any_tags array<string>,
    filters array<struct<field_name: string, min_value: double, max_value: double, is_exclusive: boolean>>,
    in_keys array<string>, in_fields array<string>, return_fields array<string>, slop int, lang string,
    flags array<string>, expander string, scorer string, payload binary, sort_field string, sort_desc boolean,
    page_offset int, page_size int"""

# Hit formatting columns of a search table; see ``termloom.functions.snippets.format_with_row_options``.
STYLE_OPTIONS = """highlight struct<field_names: array<string>, open_tag: string, close_tag: string>,
    summarize struct<field_names: array<string>, max_fragments: int, context_words: int, separator: string>"""

SCHEMAS = {
    # Typed document collections, one row per document.
    "articles": """doc_key string, publisher string, title string, body string, author string, tags string,
        sections string, lang string, pub_year int, rating double, doc_rank double, payload binary""",
    "cities": """doc_key string, city_name string, tags string, population bigint, lon_lat string,
        capital boolean""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Records to upsert into cities, ordered within each key by record_id.
    "city_records": """record_id bigint, doc_key string,
        city struct<city_name: string, tags: string, population: bigint, lon_lat: string, capital: boolean,
                    aliases: array<string>, memo: string>,
        received_at timestamp""",
    # The untyped keyspace, one row per document and field, and its write log, ordered by seq.
    "hash_fields": "doc_key string, field_name string, field_value string",
    "doc_writes": """seq bigint, doc_key string, op string, override boolean,
        pairs array<struct<field_name: string, field_value: string>>,
        written_at timestamp, received_at timestamp""",
    # The log of keyword and radius requests.
    "search_requests": """request_id bigint, index_name string, query_text string,
        geo struct<lon: double, lat: double, radius: double, unit: string>, min_population bigint,
        page_offset int, page_size int, requested_at timestamp, received_at timestamp""",
    # The log of article searches that use query operators.
    "query_log": "request_id bigint, query_string string, received_at timestamp",
    # Compound requests: Boolean conditions on articles, and a name plus a radius filter on cities.
    "compound_requests": """request_id bigint, index_name string,
        conditions array<struct<clause_no: int, kind: string, operand: string, negated: boolean>>,
        query_text string, geo struct<lon: double, lat: double, radius: double, unit: string>,
        page_offset int, page_size int, received_at timestamp""",
    # Saved article searches and their relevance labels.
    "saved_searches": f"search_id bigint, {SEARCH_OPTIONS}",
    "styled_searches": f"search_id bigint, query_text string, {STYLE_OPTIONS}",
    "chinese_searches": "search_id bigint, query_text string, lang string",
    "judgments": "judgment_id bigint, search_id bigint, doc_key string, grade int, judged_at timestamp",
    # Definitions: indexes over the keyspace, query expansions, languages and the default stop list.
    "index_specs": """index_name string, prefixes array<string>, filter_field string, filter_value string,
        default_lang string, lang_field string, default_score double, score_field string,
        custom_stop_words array<string>,
        schema_fields array<struct<field_name: string, field_type: string, weight: double,
                                   tag_separator: string, sortable: boolean, no_stem: boolean,
                                   no_index: boolean>>""",
    "synonyms": "term string, expansion string",
    "stem_rules": "lang string, iso_code string, suffixes array<string>",
    "stop_words": "word string",
}


class Dataset:
    """Reads the tables in a folder by name: ``Dataset(spark, folder)["articles"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        return tuple(
            row.word for row in collect_config_rows(self["stop_words"], "the stop list")
        )

    @cached_property
    def languages(self) -> tuple[Language, ...]:
        rows = collect_config_rows(self["stem_rules"], "the list of languages")
        return tuple(
            Language(row.lang, row.iso_code, row.suffixes) for row in sorted(rows)
        )

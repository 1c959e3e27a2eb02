"""Shared helpers for the built-in jobs."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termloom.functions.text import DEFAULT_LANGUAGES, Analyzer
from termloom.index import ScanIndex
from termloom.operators.codec import decode_maps
from termloom.operators.indexing import get_persisted_fields
from termloom.operators.records import validate_records
from termloom.sources.catalog import Catalog
from termloom.sources.dataset import Dataset
from termloom.sources.scratch import resolve_output_folder
from termloom.sources.tables import Table
from termloom.spec import Field, IndexSpec, Numeric, Tag, Text

TITLE_AND_BODY = (Text("title"), Text("body"))

# The fields of the full articles index.
ARTICLE_FIELDS = (
    Text("title", weight=2),
    Text("body"),
    Tag("tags"),
    Numeric("pub_year", sortable=True),
    Numeric("rating", sortable=True),
)

RETURNABLE_FIELDS = ["publisher", "title", "body", "author", "tags", "sections", "lang"]

NO_STOP_WORDS = Analyzer(stop_words=())

# Levels of detail stored in the postings. Each job uses the lowest level it needs.
PRESENCE_ONLY_OPTIONS = {
    "positions": False,
    "field_identity": False,
    "frequencies": False,
}
TERM_COUNT_OPTIONS = {"positions": False, "field_identity": False}
FIELD_COUNT_OPTIONS = {"positions": False}


class Output:
    """A job's output directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, out_dir)
        self.catalog = Catalog(spark, f"{self.folder}/catalog")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")


def analyzer(
    data: Dataset, *, stemming: bool = False, segmenting: bool = False
) -> Analyzer:
    """Build an analyzer with the dataset's stop words and, optionally, its stemming rules and Chinese segmentation."""
    return Analyzer(
        data.stop_words,
        data.languages if stemming else DEFAULT_LANGUAGES,
        None if segmenting else False,
    )


def articles_spec(
    data: Dataset, fields: Sequence[Field] = TITLE_AND_BODY, **options: Any
) -> IndexSpec:
    if "analyzer" not in options:
        options["analyzer"] = analyzer(data)
    return IndexSpec("articles", tuple(fields), **options)


def build_articles_index(
    data: Dataset, fields: Sequence[Field] = TITLE_AND_BODY, **options: Any
) -> ScanIndex:
    """Build a non-persisted index over all articles."""
    return ScanIndex(articles_spec(data, fields, **options), data["articles"])


def posts_spec(data: Dataset, **options: Any) -> IndexSpec:
    """Return the spec for indexing the title and body of the posts in the keyspace."""
    return IndexSpec(
        "posts", TITLE_AND_BODY, prefixes=("post:",), analyzer=analyzer(data), **options
    )


def load_keyspace_documents(data: Dataset, *specs: IndexSpec) -> DataFrame:
    """Load all keyspace documents with the fields the specs read, or with every field if any spec stores content."""
    return decode_maps(data["hash_fields"], get_persisted_fields(specs))


def saved_searches(data: Dataset, *options: str) -> DataFrame:
    """Load the saved searches as ``query_id, query_text`` plus the given option columns. Other options are ignored."""
    return data["saved_searches"].selectExpr(
        "search_id AS query_id", "query_text", *options
    )


def select_with_search_id(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``query_id`` as ``search_id``, followed by the given SQL expressions."""
    return df.selectExpr("query_id AS search_id", *columns)


def load_logged_requests(data: Dataset, index_name: str) -> DataFrame:
    return data["search_requests"].filter(col("index_name") == index_name)


def validate_city_records(data: Dataset, output: Output) -> DataFrame:
    """Return the valid city records and write the invalid ones to ``rejects`` with a reason."""
    accepted, rejected = validate_records(data["city_records"], "city")
    output.table("rejects").overwrite(rejected)
    return accepted

"""First-page results for a table of searches with per-search highlight and summary options."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc_nulls_last

from termloom.functions.expressions import fingerprint
from termloom.functions.snippets import format_with_row_options
from termloom.index import Index
from termloom.operators.joins import lookup_join
from termloom.operators.matching import find_hits_with_count
from termloom.operators.ranking import DEFAULT_PAGE_SIZE, top_per_group
from termloom.plans.keyword_log import build_distinct_queries, canonical_query_id
from termloom.sources.scratch import measure, repartition_for_output


def styled_pages(
    index: Index,
    searches: DataFrame,
    fields: Sequence[str],
    newest_by: str,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return ``search_id, place, doc_key`` and formatted ``fields`` for the latest hits that match all terms verbatim.

    Each search has ``search_id, query_text, highlight, summarize``; see ``format_with_row_options`` for the options.
    Each distinct query is evaluated once and formatted once per style.
    """
    spec = index.spec
    spec.require("highlights", "content")
    style_columns = ["query_id", "highlight", "summarize"]
    keyed = searches.withColumn("query_id", canonical_query_id(spec, col("query_text")))
    keyed = measure(
        keyed.select(
            "search_id", fingerprint(*style_columns).alias("style_id"), *style_columns
        )
    )

    queries = build_distinct_queries(index, keyed.frame)
    hits, max_hits = find_hits_with_count(
        index, queries, columns={"date": index.sort_key(newest_by)}
    )
    latest = top_per_group(
        hits,
        "query_id",
        [desc_nulls_last("date"), asc("doc_key")],
        size,
        n_rows=max_hits,
    )
    styles = (
        keyed.frame.drop("search_id")
        .distinct()
        .withColumn("terms", spec.query_cutter().terms(col("query_id")))
    )
    joined = lookup_join(
        styles,
        latest.select("query_id", "place", "doc_key"),
        "query_id",
        salt_by="style_id",
    )

    aliases = {f"_field_{i}": name for i, name in enumerate(fields)}
    enriched = index.attach(
        joined,
        {
            "_lang": col("_lang"),
            **{c: index.stored(name) for c, name in aliases.items()},
        },
    )
    formatted = (
        format_with_row_options(
            name, col(c), col("terms"), spec.document_cutter()
        ).alias(c)
        for c, name in aliases.items()
    )
    pages = repartition_for_output(enriched, "style_id", keyed.n_rows * size).select(
        "style_id", "place", "doc_key", *formatted
    )
    results = lookup_join(keyed.frame, pages, "style_id", salt_by="search_id")
    return results.select(
        "search_id",
        "place",
        "doc_key",
        *(col(c).alias(name) for c, name in aliases.items()),
    )

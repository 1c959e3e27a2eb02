"""Compute hit counts and top hits by size for a table of tag searches, using the access paths of a saved index.

Searches are never joined to all of their hits. Totals come from the tag bitsets. A search's top hits are a subset of
its tags' top hits, which are computed once per tag: from the top of the size-sorted copy for common tags, and from the
tag's bitset for rare ones.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc_nulls_last,
    explode,
    sort_array,
    transform,
)

from termloom.functions.expressions import fingerprint
from termloom.functions.values import normalize_tags
from termloom.operators import bitsets
from termloom.operators.joins import lookup_join, union_by_name
from termloom.operators.ranking import DEFAULT_PAGE_SIZE, top_per_group
from termloom.sources.catalog import SavedIndex
from termloom.sources.scratch import local_table, materialize
from termloom.spec import Numeric, Tag


def tag_pages(
    index: SavedIndex,
    tag_field: str,
    size_field: str,
    searches: DataFrame,
    depth: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return ``request_id, place, doc_key, total`` for searches with columns ``request_id, any_tags``.

    Duplicate rows are dropped. A hit matches at least one of the tags. The top ``depth`` hits are ranked by descending
    size, nulls last, and then by key.
    """
    field = index.spec.field(tag_field, Tag)
    batch = searches.select(
        "request_id", sort_array(normalize_tags(col("any_tags"))).alias("tags")
    )
    batch = materialize(
        batch.filter("size(tags) > 0")
        .withColumn("query_id", fingerprint("tags"))
        .distinct()
    )
    queries = batch.select("query_id", "tags").distinct()

    terms = transform("tags", lambda tag: index.paths.tag_term(field, tag))
    totals = index.paths.count_tagged(
        queries.select("query_id", array(bitsets.clause(terms)).alias("clauses"))
    )
    query_tags = queries.select("query_id", explode("tags").alias("tag"))
    top_docs = _get_top_docs_per_tag(
        index,
        field,
        index.spec.field(size_field, Numeric),
        query_tags.select("tag").distinct(),
        depth,
    )
    hits = (
        lookup_join(query_tags, top_docs, "tag", salt_by="query_id")
        .select("query_id", "doc_key", "size")
        .distinct()
    )
    pages = _top_by_size(hits, "query_id", depth).join(totals, "query_id")
    return lookup_join(batch, pages, "query_id", salt_by="request_id").select(
        "request_id", "place", "doc_key", "total"
    )


def _get_top_docs_per_tag(
    index: SavedIndex, field: Tag, size_field: Numeric, tags: DataFrame, depth: int
) -> DataFrame:
    """Return ``tag, doc_key, size`` for at least the top ``depth`` documents by size for each tag."""

    def rank_per_tag(docs: DataFrame, target_tags: DataFrame) -> DataFrame:
        tag = explode(index.parsed(field.name, Tag)).alias("tag")
        doc_tags = docs.select(
            tag, "doc_key", index.sort_key(size_field.name).alias("size")
        )
        return _top_by_size(
            lookup_join(doc_tags, target_tags, "tag", "left_semi", salt_by="doc_key"),
            "tag",
            depth,
        )

    # After scanning the largest sqrt(depth * n_docs) documents, only tags with up to roughly that many
    # documents still need a bitset lookup.
    min_size = next(
        index.paths.edges(size_field, math.sqrt(depth * index.n_docs), descending=True),
        None,
    )
    if min_size is None:
        return rank_per_tag(index.candidates(field, tags), tags)
    top_docs = index.candidates(
        size_field,
        local_table(index.spark, [(min_size, math.inf)], "low double, high double"),
    )
    ranked = materialize(rank_per_tag(top_docs, tags))
    remaining_tags = materialize(
        tags.join(ranked.filter(col("place") == depth), "tag", "left_anti")
    )
    return union_by_name(
        [ranked, rank_per_tag(index.candidates(field, remaining_tags), remaining_tags)]
    )


def _top_by_size(df: DataFrame, group_key: str, depth: int) -> DataFrame:
    return top_per_group(
        df, group_key, [desc_nulls_last("size"), asc("doc_key")], depth
    )

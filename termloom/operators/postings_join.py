"""Join the postings of an index with a lookup table of terms that may be too large to broadcast.

Only the lookup is shuffled, to match the bucketing of the postings. The exception is *hot* terms, whose join output
(postings times lookup rows) is too large for one task: their postings are read separately and spread across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from termloom import settings
from termloom.functions.expressions import sql_in
from termloom.index import Index
from termloom.operators.joins import lookup_join
from termloom.sources.scratch import Measured
from termloom.sources.selection import TermFilter

# Maximum lookup size per bucket for a shuffle hash join, which avoids sorting the postings.
_MAX_HASH_JOIN_BYTES = 32 * 1024 * 1024


def join_postings(index: Index, term_filter: TermFilter, lookup: Measured) -> DataFrame:
    """Join the postings with ``lookup`` on ``term``, and also on ``doc_key`` if the lookup has that column.

    ``term_filter`` must accept every term in the lookup.
    """
    has_doc_key = "doc_key" in lookup.frame.columns
    join_keys, salt_by = (
        (["term", "doc_key"], None) if has_doc_key else (["term"], "doc_key")
    )
    if lookup.fits_broadcast or index.n_buckets == 1:
        return lookup_join(
            index.postings(term_filter), lookup, join_keys, salt_by=salt_by
        )

    term_stats = index.vocabulary(term_filter).join(
        lookup.frame.groupBy("term").count(), "term"
    )
    hot_terms = TermFilter.of(
        term_stats.filter(
            col("df") > settings.KEY_ROWS_PER_TASK.get(index.spark) / col("count")
        )
    )
    if not hot_terms.table.n_rows:
        return _bucketed_join(index, lookup, skipped=())

    hot_matches = lookup_join(
        index.postings(hot_terms),
        lookup.part(_filter_by_hot_terms(lookup, hot_terms, True)),
        join_keys,
        salt_by=salt_by,
    )
    return _bucketed_join(
        index,
        lookup.derive(_filter_by_hot_terms(lookup, hot_terms, False)),
        skipped=hot_terms.listed or (),
    ).unionByName(hot_matches)


def _filter_by_hot_terms(
    lookup: Measured, hot_terms: TermFilter, keep_hot: bool
) -> DataFrame:
    if hot_terms.listed is not None:
        return lookup.frame.filter(expr(sql_in("term", hot_terms.listed)) == keep_hot)
    return lookup_join(
        lookup.frame,
        hot_terms.table,
        "term",
        "left_semi" if keep_hot else "left_anti",
        salt_by="query_id",
    )


def _bucketed_join(
    index: Index, lookup: Measured, skipped: tuple[str, ...]
) -> DataFrame:
    right = lookup.frame.withColumnRenamed("doc_key", "_wanted")
    right = right.hint(
        "shuffle_hash"
        if lookup.n_bytes <= _MAX_HASH_JOIN_BYTES * index.n_buckets
        else "merge"
    )

    def join_with_lookup(postings: DataFrame) -> DataFrame:
        joined = postings.filter(f"NOT {sql_in('term', skipped)}").join(right, "term")
        if "_wanted" not in right.columns:
            return joined
        # An equality predicate would shuffle both sides by term and key. Non-hot terms have few pairs to compare.
        return joined.filter("doc_key <= _wanted AND doc_key >= _wanted").drop(
            "_wanted"
        )

    return index.join_in_buckets(join_with_lookup)

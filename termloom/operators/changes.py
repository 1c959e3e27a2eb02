"""Change detection: determine which indexes and documents a batch of writes affects.

Many writes are no-ops for an index: they target another part of the keyspace, set a field the index does not read, or
repeat the stored value, as every write in a replayed batch does. Those documents are not re-analyzed or rewritten.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from termloom.functions.expressions import sql_in
from termloom.operators import indexing
from termloom.operators.indexing import DIGEST
from termloom.operators.joins import union_by_name
from termloom.sources.scratch import materialize_with_metrics
from termloom.spec import IndexSpec


class DocumentChanges(NamedTuple):
    """The materialized ``docs`` rows to remove (``stale``) and to insert (``fresh``), with their row counts."""

    stale: DataFrame
    fresh: DataFrame
    n_stale: int
    n_fresh: int


def compare(stored: DataFrame, current: DataFrame, spec: IndexSpec) -> DocumentChanges:
    """Diff the ``stored`` rows of ``docs`` for a set of keys against the ``current`` rows.

    Rows with the same key and digest on both sides are unchanged. A stored row with neither content nor digest is stale.
    """
    if spec.content:
        digests = [indexing.digest(docs, [spec]) for docs in (stored, current)]
    else:
        current = current.withColumn(DIGEST, indexing.digest(current, [spec]))
        digests = [
            col(DIGEST) if DIGEST in stored.columns else lit(None).cast("binary"),
            col(DIGEST),
        ]
    signed_rows = union_by_name(
        docs.select(
            "doc_key",
            digest.alias("digest"),
            lit(sign).alias("sign"),
            struct("*").alias(side),
        )
        for docs, digest, sign, side in zip(
            (stored, current), digests, (-1, 1), ("stale", "fresh")
        )
    )
    net_change = F.sum("sign").over(Window.partitionBy("doc_key", "digest"))
    changed_rows, counts = materialize_with_metrics(
        signed_rows.withColumn("balance", net_change)
        .filter("balance != 0")
        .select("stale", "fresh"),
        n_stale=count("stale"),
        n_fresh=count("fresh"),
    )
    stale, fresh = (
        changed_rows.filter(f"{side} IS NOT NULL").select(f"{side}.*")
        for side in ("stale", "fresh")
    )
    return DocumentChanges(stale, fresh, **counts)


def longest_prefix(specs: Sequence[IndexSpec]) -> Column:
    """Return the longest spec prefix that matches ``doc_key``, or null. A spec without prefixes uses the empty prefix.

    Each key needs one lookup per distinct prefix length, regardless of the number of specs.
    """
    by_length = defaultdict(set)
    for spec in specs:
        for prefix in _prefixes(spec):
            by_length[len(prefix)].add(prefix)
    prefix_exprs = {
        length: f"left(doc_key, {length})" for length in sorted(by_length, reverse=True)
    }
    matches = (
        F.expr(f"IF({sql_in(expr, sorted(by_length[n]))}, {expr}, NULL)")
        for n, expr in prefix_exprs.items()
    )
    return coalesce(*matches, lit(None).cast("string"))


def filter_affected_specs(
    specs: Sequence[IndexSpec], matched_prefixes: Iterable[str]
) -> list[IndexSpec]:
    """Return the specs whose prefixes match at least one key, given the observed ``longest_prefix`` values."""
    all_prefixes = {
        longest[:length]
        for longest in matched_prefixes
        for length in range(len(longest) + 1)
    }
    return [spec for spec in specs if not all_prefixes.isdisjoint(_prefixes(spec))]


def _prefixes(spec: IndexSpec) -> list[str]:
    return [prefix for prefix in spec.prefixes or ("",) if prefix is not None]

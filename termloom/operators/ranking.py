"""Per-group ranking and pagination that never sort an entire group in a single task.

Group columns must be non-null, and the sort order must have no ties within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
)

from termloom import settings
from termloom.operators.joins import lookup_join
from termloom.sources.scratch import (
    fits_one_task_per_core,
    repartition_for_shuffle,
    materialize,
    measure,
)

DEFAULT_PAGE_SIZE = 10

# Below this depth, Spark applies a filter on row_number() in every task before the shuffle.
_PARTIAL_LIMIT_DEPTH = 1000

# Most pages end before this rank. Only queries that page deeper need a per-query depth lookup.
_TYPICAL_DEPTH = 100

_MIN_SHARDS = 16
_RANKS_PER_BUCKET = 1024
_PAGE_COLUMNS = ["query_id", "page_offset", "page_size"]


def score_order(*tiebreakers: str) -> list[Column]:
    """Return a descending score order, rounded to six decimals so that summation order does not affect ranking."""
    return [F.round("score", 6).desc(), *map(asc, tiebreakers or ("doc_key",))]


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    depth: int,
    *,
    with_total: bool = False,
    shard_by: str = "doc_key",
    own_depth: str | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Return the top ``depth`` rows per group with a 1-based rank ``place`` and, optionally, the group size ``total``.

    Each group is sharded on ``shard_by`` and ranked per shard; only each shard's top rows are merged in one task.
    ``own_depth`` names a column of per-group limits (at most ``depth``), so shallow groups avoid the cost of deeper
    ones. ``n_rows`` is an approximate upper bound on the row count, used to scale the task count instead of task size.
    """
    parallelism = settings.parallelism(df.sparkSession)
    rows_per_task = settings.KEY_ROWS_PER_TASK.get(df.sparkSession)
    limit = col(own_depth) if own_depth else lit(depth)
    shard_limit = rows_per_task // min(parallelism, _MIN_SHARDS)
    if depth > shard_limit:
        deep_df = rank_in_groups(
            df.filter(limit > shard_limit), [group_col], order_by
        ).filter(col("place") <= limit)
        deep_df = deep_df if with_total else deep_df.drop("total")
        if not (own_depth and shard_limit):
            return deep_df
        options = {
            "with_total": with_total,
            "shard_by": shard_by,
            "own_depth": own_depth,
            "n_rows": n_rows,
        }
        return top_per_group(
            df.filter(limit <= shard_limit), group_col, order_by, shard_limit, **options
        ).unionByName(deep_df)

    n_shards = min(parallelism, rows_per_task // max(depth, 1))
    group_window = Window.partitionBy(group_col)
    if (
        with_total
        or depth >= _PARTIAL_LIMIT_DEPTH
        or not fits_one_task_per_core(df.sparkSession, n_rows)
    ):
        shard_window = Window.partitionBy(group_col, "_shard")
        df = df.withColumn("_shard", pmod(F.hash(shard_by), lit(n_shards)))
        df = (
            repartition_for_shuffle(df, [group_col, "_shard"], n_rows)
            .withColumn(
                "_shard_place", row_number().over(shard_window.orderBy(*order_by))
            )
            .withColumn("_shard_rows", count("*").over(shard_window))
            .filter(col("_shard_place") <= limit)
        )
        df = repartition_for_shuffle(df, [group_col], n_rows)
        if with_total:
            df = df.withColumn(
                "total",
                expr("sum(IF(_shard_place = 1, _shard_rows, 0))").over(group_window),
            )
    ranked = df.withColumn("place", row_number().over(group_window.orderBy(*order_by)))
    ranked = ranked.filter((col("place") <= depth) & (col("place") <= limit))
    return ranked.withColumn("place", col("place").cast("long")).drop(
        "_shard", "_shard_place", "_shard_rows"
    )


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    weight: Column | None = None,
) -> DataFrame:
    """Add each row's 1-based rank ``place`` and its group size ``total``, for groups of any size.

    Rows are range-partitioned by group and sort order. Each partition is numbered independently, then offset by the
    size of the preceding partitions. With a ``weight``, ``place`` is its running sum and ``total`` its group sum.
    """
    df = materialize(df.withColumn("_weight", lit(1) if weight is None else weight))
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(F.sum("_weight").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_slice")) - col("_size"),
        )
        .withColumn("total", F.sum("_size").over(group_window))
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets.hint("shuffle_hash"), [*group_cols, "_slice"])
        .withColumn("place", col("_before") + F.sum("_weight").over(running_window))
        .drop("_weight", "_slice", "_size", "_before")
    )


def take_top_ranked(limits: DataFrame, ranked: DataFrame, *join_keys: str) -> DataFrame:
    """Join each ``query_id, n_places`` row to the top ``n_places`` rows of a global or per-``join_keys`` ranking."""
    buckets = limits.withColumn(
        "_band", expr(f"explode(sequence(0, n_places DIV {_RANKS_PER_BUCKET}))")
    )
    ranked = ranked.withColumn("_band", expr(f"place DIV {_RANKS_PER_BUCKET}"))
    return (
        lookup_join(buckets, ranked, [*join_keys, "_band"], salt_by="query_id")
        .filter("place <= n_places")
        .drop("_band")
    )


def with_page_defaults(requests: DataFrame) -> DataFrame:
    """Default ``page_offset`` to 0 and ``page_size`` to 10, cast to long so that their sum cannot overflow."""
    return requests.withColumns(
        {
            "page_offset": expr("bigint(coalesce(page_offset, 0))"),
            "page_size": expr(f"bigint(coalesce(page_size, {DEFAULT_PAGE_SIZE}))"),
        }
    )


def has_negative_paging() -> Column:
    return expr("page_offset < 0 OR page_size < 0")


class Paginator:
    """Paginates query hits for requests with columns ``query_id, page_offset, page_size``.

    Offsets are 0-based, and a negative offset or size yields an empty page. Duplicate pages are computed once.
    ``n_requests`` and ``n_hits`` are optional approximate upper bounds used to size tasks.
    """

    def __init__(self, requests: DataFrame, *, n_requests: int = 0, n_hits: int = 0):
        self._requests = with_page_defaults(requests)
        self._n_requests = n_requests
        self._n_hits = n_hits
        # Join pages to hits by rank bucket to avoid quadratic cost when paging through a large result set.
        buckets = sequence(
            _rank_bucket("page_offset + 1"), _rank_bucket("page_offset + page_size")
        )
        pages = (
            self._requests.filter("page_offset >= 0 AND page_size > 0")
            .select(*_PAGE_COLUMNS)
            .distinct()
        )
        self._wanted = measure(
            pages.withColumn("_band", explode(buckets)), depth=_max_page_depth()
        )

    def depths(self) -> DataFrame:
        """Return each ``query_id`` with its maximum requested rank as ``depth``."""
        return self._wanted.frame.groupBy("query_id").agg(
            _max_page_depth().alias("depth")
        )

    def rank(
        self, hits: DataFrame, order_by: Sequence[Column], *, with_total: bool = True
    ) -> DataFrame:
        """Return each query's hits with ``place`` and ``total``, at least through its last requested page."""
        max_depth = self._wanted.figures["depth"] or 0
        options = {"with_total": with_total, "n_rows": self._n_hits}
        if max_depth <= _TYPICAL_DEPTH:
            return top_per_group(hits, "query_id", order_by, max_depth, **options)
        deep_queries = self._wanted.part(
            self.depths().filter(col("depth") > _TYPICAL_DEPTH)
        )
        hits = lookup_join(
            hits,
            deep_queries,
            "query_id",
            "left",
            salt_by="doc_key",
            costly=True,
            n_rows=self._n_hits,
        )
        hits = hits.withColumn("depth", coalesce("depth", lit(_TYPICAL_DEPTH)))
        return top_per_group(
            hits, "query_id", order_by, max_depth, own_depth="depth", **options
        ).drop("depth")

    def cut(self, ranked: DataFrame) -> DataFrame:
        """Return the ranked hits on each requested page, with that page's ``page_offset`` and ``page_size``."""
        bucketed = ranked.withColumn("_band", _rank_bucket("place"))
        join_keys = ["query_id", "_band"]
        paged = lookup_join(
            bucketed,
            self._wanted,
            join_keys,
            salt_by="place",
            costly=True,
            n_rows=self._n_hits,
        )
        return paged.filter(
            "place > page_offset AND place <= page_offset + page_size"
        ).drop("_band")

    def deal(self, ranked: DataFrame) -> DataFrame:
        """Join each request to the ranked hits on its page. Requests must have a ``request_id``."""
        return lookup_join(
            self._requests,
            self.cut(ranked),
            _PAGE_COLUMNS,
            salt_by="request_id",
            n_rows=self._n_requests,
        )


def _max_page_depth() -> Column:
    return expr("max(page_offset + page_size)")


def _rank_bucket(rank_expr: str) -> Column:
    """Map a rank to a log-scale bucket. Early buckets span 64 ranks; later ones, about 10% of the preceding ranks."""
    return expr(f"floor(8 * log2(1 + ({rank_expr}) DIV 64))")

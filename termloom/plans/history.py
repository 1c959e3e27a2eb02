"""Point-in-time search: evaluate a whole request log in one batch, each request as of its arrival time.

Writes are not replayed sequentially. Time is measured in *ticks*, one per distinct request timestamp. Each document
state is a *version* valid for a range of ticks, and all versions are searched together. The validity ranges of a
query's hits are then joined to its requests through a segment tree, which needs only aggregations and equi-joins
regardless of how frequent the query is.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from termloom import settings
from termloom.errors import InvalidDefinition
from termloom.index import ScanIndex
from termloom.operators import keyspace
from termloom.operators.indexing import (
    belongs_to_index,
    get_required_fields,
    has_prefix,
)
from termloom.operators.joins import lookup_join, union_by_name
from termloom.operators.matching import find_hits
from termloom.operators.ranking import rank_in_groups
from termloom.plans.keyword_log import build_distinct_queries, canonical_query_id
from termloom.sources.scratch import materialize, measure
from termloom.spec import IndexSpec


def answers_on_arrival(
    spec: IndexSpec, fields: DataFrame, writes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``request_id, total, first_key`` for the hits of each request (``request_id, query_text, received_at``).

    Each request sees the keyspace ``fields`` with the accepted ``writes`` received at or before its arrival applied
    in ``seq`` order. A hit is covered by ``spec`` and contains all query terms verbatim. Duplicate rows count once.
    """
    query_id = canonical_query_id(spec, col("query_text")).alias("query_id")
    measured_requests = measure(
        requests.select("request_id", "received_at", query_id).distinct()
    )
    n_levels = measured_requests.n_rows.bit_length()
    n_leaves = 2**n_levels

    write_cells = keyspace.writes_to_cells(
        writes.filter(has_prefix(spec)), "received_at"
    )
    ticks = _build_arrival_ticks(measured_requests.frame, write_cells)
    write_cells = write_cells.join(ticks.filter("NOT is_request"), "received_at")
    snapshot_cells = keyspace.keyspace_to_cells(
        fields.filter(has_prefix(spec))
    ).withColumn("tick", lit(0))
    versions = _build_document_versions(
        spec, union_by_name([snapshot_cells, write_cells]), n_leaves
    ).filter(belongs_to_index(spec))
    versions = versions.select(
        struct("doc_key", "since", "until").alias("doc_key"), "doc"
    )
    index = ScanIndex(replace(spec, prefixes=(), filter=None), versions)

    hits = find_hits(
        index, build_distinct_queries(index, measured_requests.frame)
    ).select("query_id", "doc_key.*")
    hit_nodes = hits.withColumn("node", explode(_covering_nodes(n_levels))).groupBy(
        "query_id", "node"
    )
    hit_nodes = hit_nodes.agg(
        count("*").alias("n_hits"), F.min("doc_key").alias("first_key")
    )
    request_ticks = measured_requests.frame.join(
        ticks.filter("is_request"), "received_at"
    )
    path_to_root = (
        f"transform(sequence(0, {n_levels}), up -> shiftright(tick + {n_leaves}L, up))"
    )
    request_nodes = request_ticks.withColumn("node", explode(expr(path_to_root)))
    by_request = lookup_join(
        request_nodes, hit_nodes, ["query_id", "node"], "left", salt_by="request_id"
    ).groupBy("request_id")
    return by_request.agg(
        zeroifnull(F.sum("n_hits")).alias("total"),
        F.min("first_key").alias("first_key"),
    )


def _build_arrival_ticks(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Map each ``received_at`` to its ``tick``, the number of distinct request timestamps before it."""
    sources = ((requests, "true"), (writes, "false"))
    events = union_by_name(
        df.selectExpr("0 AS all", "received_at", f"{flag} AS is_request")
        for df, flag in sources
    )
    order = [asc("received_at"), asc("is_request")]
    ranked = rank_in_groups(
        events.distinct(), ["all"], order, weight=expr("int(is_request)")
    )
    return materialize(
        ranked.selectExpr(
            "received_at", "is_request", "place - int(is_request) AS tick"
        )
    )


def _build_document_versions(
    spec: IndexSpec, cells: DataFrame, end_tick: int
) -> DataFrame:
    """Return one row per document version, valid from tick ``since`` (inclusive) to ``until`` (exclusive).

    Each row has ``doc_key`` and ``doc``, a map of the fields that the index reads. The latest cell of each field is
    a running maximum, computed within bounded tick buckets (``era``) and then across buckets. This avoids skew, as
    no single task processes the full history of a hot document.
    """
    field_names = get_required_fields([spec])
    if field_names is None:
        raise InvalidDefinition(
            "to search its history, an index's filter must name the fields that it reads"
        )
    cell = struct("seq", "pair_no", "field_value")
    state_columns = {
        f"field_{i}": when(col("field_name") == name, cell)
        for i, name in enumerate(field_names)
    }
    value_exprs = [
        f"IF(cleared IS NULL OR {column}.seq >= cleared, {column}.field_value, NULL)"
        for column in state_columns
    ]
    state_columns["cleared"] = when(col("field_name").isNull(), col("seq"))

    changes = cells.filter(
        col("field_name").isNull() | col("field_name").isin(field_names)
    ).groupBy("doc_key", "tick")
    changes = changes.agg(
        *(F.max(value).alias(column) for column, value in state_columns.items())
    )
    changes = materialize(
        changes.withColumn(
            "era",
            expr(f"tick DIV {settings.KEY_ROWS_PER_TASK.get(cells.sparkSession)}"),
        )
    )
    buckets = changes.groupBy("doc_key", "era").agg(
        F.min("tick").alias("tick"), *(F.max(c).alias(c) for c in state_columns)
    )
    doc_window = Window.partitionBy("doc_key").orderBy("era")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_state = (
        F.max(column).over(preceding_window).alias(f"earlier_{column}")
        for column in state_columns
    )
    buckets = buckets.select(
        "doc_key",
        "era",
        lead("tick", 1, end_tick).over(doc_window).alias("next_era"),
        *prior_state,
    )

    bucket_window = Window.partitionBy("doc_key", "era").orderBy("tick")
    current_state = (
        greatest(F.max(column).over(bucket_window), f"earlier_{column}").alias(column)
        for column in state_columns
    )
    until = coalesce(lead("tick").over(bucket_window), "next_era").alias("until")
    versions = changes.join(buckets, ["doc_key", "era"]).select(
        "doc_key", col("tick").alias("since"), until, *current_state
    )
    doc = map_from_arrays(lit(field_names), array(*map(expr, value_exprs)))
    return versions.select("doc_key", "since", "until", doc.alias("doc"))


def _covering_nodes(n_levels: int) -> Column:
    """Return the minimal set of segment tree nodes covering ``[since, until)``. Node n has children 2n and 2n + 1."""
    low = f"(shiftright(since + {2**n_levels - 1}L, up) + 1)"
    high = f"shiftright(until + {2**n_levels}L, up)"
    boundary_nodes = f"IF({low} < {high}, array(IF({low} % 2 = 1, {low}, NULL), IF({high} % 2 = 1, {high} - 1, NULL)), array())"
    return expr(
        f"array_compact(flatten(transform(sequence(0, {n_levels}), up -> {boundary_nodes})))"
    )

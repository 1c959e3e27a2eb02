"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from termloom.operators.joins import lookup_join
from termloom.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each vertex's ``id`` and ``component``, the smallest id connected to it. Component roots are omitted.

    ``edge_list`` has two columns of vertex ids. Alternating large-star and small-star steps (Kiveris et al., 2014)
    attach each vertex to progressively smaller ids, and converge in a logarithmic number of iterations in practice.
    Each step is a per-vertex minimum and a salted join, so no single task collects all edges of a vertex.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("id"), least(src, dst).alias("component")
    )
    edges = materialize(edges.filter("id != component").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _with_min_neighbour(edges: DataFrame, vertex_col: str, salt_col: str) -> DataFrame:
    """Add ``least``, the minimum id among the vertex in ``vertex_col`` and its neighbours."""
    min_neighbours = edges.groupBy(col("id").alias(vertex_col)).agg(
        F.min("component").alias("least")
    )
    return lookup_join(
        edges, min_neighbours, vertex_col, "left", salt_by=salt_col
    ).withColumn("least", coalesce("least", vertex_col))


def _large_star(edges: DataFrame) -> DataFrame:
    return materialize(
        _with_min_neighbour(edges, "component", "id")
        .selectExpr("id", "least AS component")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    relink_exprs = "if(component = least, id, component) AS id", "least AS component"
    return materialize(
        _with_min_neighbour(edges, "id", "component")
        .selectExpr(*relink_exprs)
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex that has a parent has no other edge."""
    endpoints = edges.selectExpr("stack(2, id, true, component, false) AS (id, hangs)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(hangs) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )

"""Batch evaluation of a radius request log.

A request has ``request_id, geo struct<lon, lat, radius, unit>`` plus its options. Duplicate rows are dropped.
Each distinct circle is evaluated once, regardless of how many requests use it or which pages they select.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from termloom.functions.expressions import fingerprint
from termloom.functions.geo import is_valid_lon_lat, radius_in_metres
from termloom.index import Index
from termloom.operators.joins import lookup_join
from termloom.operators.matching import find_hits
from termloom.operators.nearby import PlaceGrid
from termloom.operators.ranking import Paginator, score_order, has_negative_paging
from termloom.operators.rejects import ValidationResult, validate_rows
from termloom.operators.scoring import Scorer, tfidf
from termloom.plans.keyword_log import build_distinct_queries, canonical_query_id
from termloom.sources.scratch import materialize
from termloom.spec import Geo

_CIRCLE_COLUMNS = ("lon", "lat", "metres")
_PAGING_COLUMNS = ("page_offset", "page_size")


def validate_radius_requests(
    requests: DataFrame, *, paged: bool = True, optional: bool = False
) -> ValidationResult:
    """Reject requests with a ``bad_centre``, ``bad_radius`` or ``bad_unit``, or with ``negative_paging``.

    If ``optional`` is true, a null ``geo`` is valid.
    """
    reject_rules = {
        "bad_centre": ~coalesce(
            is_valid_lon_lat(col("geo.lon"), col("geo.lat")), lit(False)
        ),
        "bad_radius": expr(
            "(geo.radius >= 0 AND geo.radius < double('inf')) IS NOT TRUE"
        ),
        "bad_unit": _radius_metres().isNull(),
    }
    if optional:
        reject_rules = {
            reason: col("geo").isNotNull() & predicate
            for reason, predicate in reject_rules.items()
        }
    if paged:
        reject_rules["negative_paging"] = has_negative_paging()
    return validate_rows(requests, "request_id", reject_rules)


@dataclass(frozen=True)
class Places:
    """Geospatial view of an index, with documents located by ``geo_field`` and ranked by descending ``size_field``."""

    index: Index
    geo_field: str
    size_field: str

    def pages(self, requests: DataFrame, min_size: str) -> DataFrame:
        """Return ``request_id, place, doc_key, total`` for the page of each valid request.

        ``min_size`` names the request column with the minimum size of a hit. A null value means no minimum.
        """
        batch = requests.select(
            "request_id",
            *_circle_columns(),
            col(min_size).alias("min_size"),
            *_PAGING_COLUMNS
        )
        batch, circles = _deduplicate_circles(batch, "min_size")
        pager = Paginator(
            batch.selectExpr("request_id", "circle_id AS query_id", *_PAGING_COLUMNS)
        )
        candidates = self.index.candidates(
            self.index.spec.field(self.geo_field, Geo), circles
        )
        ranked = _ranked(self._grid(candidates), circles, pager)
        return pager.deal(ranked).select("request_id", "place", "doc_key", "total")

    def widen(self, requests: DataFrame, min_hits: int) -> DataFrame:
        """Double each positive radius until it contains at least ``min_hits`` places.

        Returns ``request_id, n_doublings, radius_m, total``.
        """
        batch, circles = _deduplicate_circles(
            requests.filter("geo.radius > 0").select("request_id", *_circle_columns())
        )
        expanded = (
            self._grid(self.index.docs)
            .widen(circles, min_hits)
            .withColumnRenamed("metres", "radius_m")
        )
        results = lookup_join(batch, expanded, "circle_id", salt_by="request_id")
        return results.select("request_id", "n_doublings", "radius_m", "total")

    def look_up(self, requests: DataFrame, radius_m: float) -> DataFrame:
        """Return ``request_id, best_key, total`` for places near ``point`` that match all terms of ``name``.

        Rows without terms or without a point are dropped. Each distinct name is searched once and its hits get
        a separate grid scope, which avoids a join explosion for common names and dense areas.
        """
        scope = canonical_query_id(self.index.spec, col("name")).alias("scope")
        batch = requests.select(
            "request_id", scope, "point.*", lit(float(radius_m)).alias("metres")
        )
        batch, circles = (
            df.filter("scope != '' AND lon IS NOT NULL")
            for df in _deduplicate_circles(batch, "scope")
        )
        queries = build_distinct_queries(
            self.index, batch.selectExpr("scope AS query_id")
        )
        name_hits = find_hits(self.index, queries).selectExpr(
            "query_id AS scope", "doc_key"
        )
        matches = PlaceGrid(self.index.attach(name_hits, self._columns())).search(
            circles.withColumn("depth", lit(1))
        )
        top_hits = matches.totals().join(matches.largest(), "circle_id")
        results = lookup_join(
            batch, top_hits, "circle_id", "left", salt_by="request_id"
        )
        return results.selectExpr(
            "request_id", "doc_key AS best_key", "coalesce(total, 0) AS total"
        )

    def _columns(self) -> dict[str, Column]:
        return {
            "point": self.index.parsed(self.geo_field, Geo),
            "size": self.index.sort_key(self.size_field),
        }

    def _grid(self, docs: DataFrame) -> PlaceGrid:
        return PlaceGrid(
            docs.select(
                "doc_key",
                *(column.alias(name) for name, column in self._columns().items())
            )
        )


def pages_by_relevance(
    index: Index, geo_field: str, requests: DataFrame, scorer: Scorer = tfidf
) -> DataFrame:
    """Return ``request_id, place, doc_key, score, total`` for valid requests that also have ``query_text``.

    A hit must match all terms verbatim and, unless ``geo`` is null, lie within the circle. Each distinct query is
    searched and scored once. Its hits get a separate grid scope, with the score used as ``size``.
    """
    scope = canonical_query_id(index.spec, col("query_text")).alias("scope")
    batch, circles = _deduplicate_circles(
        requests.select("request_id", scope, *_circle_columns(), *_PAGING_COLUMNS),
        "scope",
    )
    queries = build_distinct_queries(index, batch.selectExpr("scope AS query_id"))
    hits = find_hits(
        index,
        queries,
        scorer=scorer,
        columns={"point": index.parsed(geo_field, Geo)},
        many=True,
    )
    hits = materialize(
        hits.selectExpr(
            "query_id AS scope", "doc_key", "point", "score", "round(score, 6) AS size"
        )
    )
    scores = hits.select("scope", "doc_key", "score")

    pager = Paginator(
        batch.selectExpr("request_id", "circle_id AS query_id", *_PAGING_COLUMNS)
    )
    geo_hits = _ranked(
        PlaceGrid(hits), circles.filter("metres IS NOT NULL"), pager, "scope"
    )
    geo_hits = lookup_join(scores, geo_hits, ["scope", "doc_key"])
    unbounded_queries = circles.filter("metres IS NULL").selectExpr(
        "scope", "circle_id AS query_id"
    )
    unbounded_hits = pager.rank(
        lookup_join(scores, unbounded_queries, "scope", salt_by="doc_key"),
        score_order(),
    )
    return pager.deal(geo_hits.unionByName(unbounded_hits)).select(
        "request_id", "place", "doc_key", "score", "total"
    )


def _deduplicate_circles(
    requests: DataFrame, *extra_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct requests and the distinct circles, linked by a ``circle_id`` fingerprint."""
    keyed = materialize(
        requests.distinct().withColumn(
            "circle_id", fingerprint(*_CIRCLE_COLUMNS, *extra_keys)
        )
    )
    return keyed, keyed.select("circle_id", *_CIRCLE_COLUMNS, *extra_keys).distinct()


def _ranked(
    grid: PlaceGrid, circles: DataFrame, pager: Paginator, *extra_cols: str
) -> DataFrame:
    """Return ``query_id, place, doc_key, total`` per circle, using ``circle_id`` as the paginator's ``query_id``."""
    hits = grid.search(
        circles.join(
            pager.depths().withColumnRenamed("query_id", "circle_id"), "circle_id"
        )
    )
    totals = (
        hits.totals().join(circles.select("circle_id", *extra_cols), "circle_id")
        if extra_cols
        else hits.totals()
    )
    return (
        hits.largest()
        .join(totals, "circle_id")
        .withColumnRenamed("circle_id", "query_id")
    )


def _radius_metres() -> Column:
    return radius_in_metres(col("geo.radius"), col("geo.unit"))


def _circle_columns() -> list[Column]:
    return [col("geo.lon"), col("geo.lat"), _radius_metres().alias("metres")]

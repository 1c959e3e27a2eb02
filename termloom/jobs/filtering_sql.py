"""DuckDB SQL equivalents of the jobs in ``termloom.jobs.filtering``."""

from termloom.jobs.common_sql import (
    CITY_POINTS_CTE,
    NO_STOP_WORDS_SQL,
    SAVED_SEARCH_HITS_CTES,
    counts,
    haversine_distance,
    normalized_tags,
    passes_filters,
    returned_fields,
    tags,
)

FILTER_TAG = f"""
SELECT search_id, doc_key, count(*)::INT AS n_tags
FROM (SELECT search_id, unnest({normalized_tags("any_tags")}) AS tag FROM saved_searches)
JOIN (SELECT doc_key, unnest({tags("tags")}) AS tag FROM articles) USING (tag) GROUP BY ALL
"""

FILTER_NUMERIC = f"""
SELECT search_id, doc_key FROM saved_searches, articles WHERE len(filters) > 0 AND {passes_filters(closed=True)}
"""

FILTER_EXCLUSIVE = f"""
SELECT search_id, count(doc_key) FILTER ({passes_filters()}) AS total,
       count(doc_key) FILTER ({passes_filters(closed=True)}) - total AS n_on_bound
FROM saved_searches LEFT JOIN articles ON true WHERE len(filters) > 0 GROUP BY search_id
"""

FILTER_GEO = f"""
WITH {CITY_POINTS_CTE},
circles AS (SELECT 21.5::DOUBLE AS lon, 38.25::DOUBLE AS lat, *
            FROM (VALUES ('km', 300e3), ('mi', 120 * 1609.344), ('ft', 500e3 * 0.3048), ('m', 250e3)) t(unit, radius))
SELECT unit, doc_key, city_name FROM circles, places WHERE {haversine_distance("circles", "places")} <= radius
"""

IN_KEYS = f"""
WITH {SAVED_SEARCH_HITS_CTES}
SELECT search_id, doc_key FROM hits JOIN saved_searches USING (search_id)
WHERE coalesce(len(in_keys), 0) = 0 OR list_contains(in_keys, doc_key)
"""

RETURN_FIELDS = f"""
WITH {SAVED_SEARCH_HITS_CTES}
SELECT search_id, doc_key, field.key AS field_name, field.value AS field_value
FROM (SELECT search_id, doc_key, unnest({returned_fields("a")}) AS field
      FROM hits JOIN saved_searches USING (search_id) JOIN articles a USING (doc_key))
"""

RETURN_KEYS = f"""
SELECT doc_key FROM {counts(stop=NO_STOP_WORDS_SQL)} WHERE term IN ('kelsut', 'drumal') GROUP BY doc_key HAVING count(*) = 2
"""

SEARCH_TAG_COUNTS = f"""
WITH {SAVED_SEARCH_HITS_CTES},
tagged AS (SELECT search_id, total, unnest({tags("tags")}) AS tag
           FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS total FROM hits) JOIN articles USING (doc_key))
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY count(*) DESC, tag))::INT AS place, tag,
       count(*) AS n_hits, total
FROM tagged GROUP BY search_id, tag, total QUALIFY place <= 10
"""

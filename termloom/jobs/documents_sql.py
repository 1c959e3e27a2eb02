"""DuckDB SQL equivalents of the jobs in ``termloom.jobs.documents``."""

from termloom.jobs.common_sql import (
    CITY_FIELDS,
    HAS_CITY_FIELD,
    MERGED_CITIES_CTES,
    NUMERAL_PATTERN,
    UPDATED_KEYSPACE_CTES,
)

PUT_MERGE = f"WITH {MERGED_CITIES_CTES} SELECT * EXCLUDE (last_record_id) FROM merged"

PUT_REPLACE = f"""
WITH {MERGED_CITIES_CTES}
FROM (SELECT doc_key, {", ".join(f"city.{name}" for name in CITY_FIELDS)} FROM accepted
      QUALIFY record_id = max(record_id) OVER (PARTITION BY doc_key)
      UNION ALL BY NAME
      FROM cities WHERE doc_key NOT IN (SELECT doc_key FROM accepted))
WHERE {HAS_CITY_FIELD}
"""

DOC_ENCODE = f"""
WITH {MERGED_CITIES_CTES}
FROM (SELECT record_id, doc_key, unnest(['name', 'location', 'tags', 'population', 'capital']) AS field_name,
             unnest([city.city_name, city.lon_lat, city.tags, city.population::TEXT, city.capital::TEXT]) AS field_value
      FROM accepted)
WHERE field_value IS NOT NULL
"""

APPLY_CHANGES = f"WITH {UPDATED_KEYSPACE_CTES} FROM written"

WRITE_REJECTS = """
SELECT DISTINCT seq, doc_key, op,
       CASE WHEN op IS NULL OR op NOT IN ('put', 'add', 'delete') THEN 'bad_op'
            WHEN op = 'delete' THEN NULL
            WHEN coalesce(doc_key, '') = '' THEN 'bad_key'
            WHEN pairs IS NULL THEN 'no_value' END AS reason
FROM doc_writes WHERE reason IS NOT NULL
"""

DELETE_KEYS = "FROM hash_fields f WHERE NOT EXISTS (FROM doc_writes w WHERE op = 'delete' AND w.doc_key = f.doc_key)"

PURGE_INDEXED = """
FROM hash_fields WHERE doc_key NOT IN (
    SELECT doc_key FROM hash_fields WHERE field_name = 'status' AND field_value = 'expired'
    AND (starts_with(doc_key, 'offer:') OR starts_with(doc_key, 'venue:')))
"""

DECODE_MAP = """
SELECT doc_key, map_from_entries(list((field_name, field_value) ORDER BY field_name)) AS doc, count(*) AS n_fields
FROM hash_fields GROUP BY doc_key
"""

DECODE_TYPED = f"""
WITH stored AS (
    SELECT doc_key, max(field_value) FILTER (field_name = 'title') AS t,
           max(field_value) FILTER (field_name = 'year') AS y, max(field_value) FILTER (field_name = 'active') AS a,
           max(field_value) FILTER (field_name = 'score') AS s
    FROM hash_fields GROUP BY doc_key)
SELECT doc_key, coalesce(t, '') AS title,
       CASE WHEN regexp_full_match(y, '[+-]?[0-9]+')
            THEN coalesce(try_cast(y AS BIGINT), if(y[1] = '-', -9223372036854775808, 9223372036854775807))
            ELSE 0 END::BIGINT AS pub_year,
       coalesce(a[1] IN ('t', '1'), false) AS active,
       CASE WHEN regexp_full_match(lower(s), '{NUMERAL_PATTERN}|nan|[+-]?inf(inity)?')
            THEN coalesce(try_cast(s AS FLOAT), if(s[1] = '-', '-inf', 'inf')::FLOAT)
            ELSE 0 END::FLOAT AS score
FROM stored
"""

"""DuckDB SQL equivalents of the jobs in ``termloom.jobs.indexes``."""

from termloom.jobs.common_sql import (
    ARTICLE_LANGUAGES_CTE,
    ENGLISH_SUFFIXES_CTE,
    MERGED_CITIES_CTES,
    RADIUS_METRES,
    NUMERAL_PATTERN,
    UPDATED_KEYSPACE_CTES,
    counts,
    index_coverage_ctes,
    language,
    haversine_distance,
    normalized_tags,
    point,
    postings,
    posts,
    stem,
    tags,
    tokens,
    words,
)

_INDEX_COVERAGE_CTES = index_coverage_ctes("hash_fields")

_IS_NUMBER = f"regexp_full_match(field_value, '{NUMERAL_PATTERN}') AND isfinite(try_cast(field_value AS DOUBLE))"

CITY_INDEX_LIFECYCLE = f"""
WITH {MERGED_CITIES_CTES}
SELECT doc_key, city_name, coalesce(tags, '') AS tags, coalesce(population, 0) AS population FROM merged
WHERE starts_with(doc_key, 'city:')
  AND list_has_any({words("city_name")}, ['velmar', 'velmaring', 'velmared', 'velmarly', 'velmares', 'velmars'])
"""

BROWSE_UPDATED_INDEX = f"""
WITH {MERGED_CITIES_CTES},
places AS (FROM (SELECT doc_key, population, {point("lon_lat")} AS p FROM merged) WHERE p IS NOT NULL),
circles AS (SELECT DISTINCT request_id, geo, min_population FROM search_requests
            WHERE index_name = 'cities' AND abs(geo.lon) <= 180 AND abs(geo.lat) <= 90 AND isfinite(geo.radius)),
found AS (
    SELECT 'saved_searches' AS search_table, search_id, doc_key, population FROM saved_searches, merged
    WHERE list_has_any({normalized_tags("any_tags")}, {tags("tags")})
    UNION ALL
    SELECT 'search_requests', request_id, doc_key, population FROM circles, places
    WHERE {haversine_distance("geo", "p")} <= {RADIUS_METRES} AND (min_population IS NULL OR population >= min_population))
SELECT search_table, search_id, (row_number() OVER (search ORDER BY population DESC NULLS LAST, doc_key))::INT AS place,
       doc_key, count(*) OVER search AS total
FROM found WINDOW search AS (PARTITION BY search_table, search_id) QUALIFY place <= 10
"""

TEMPORARY_INDEXES = f"""
WITH {UPDATED_KEYSPACE_CTES},
names AS (SELECT DISTINCT left(doc_key, length(doc_key) - 2) AS index_name FROM hash_fields WHERE length(doc_key) > 2),
uses AS (SELECT index_name, epoch_us(received_at) AS moment FROM names, doc_writes
         WHERE starts_with(doc_key, index_name) AND op IN ('put', 'add') AND pairs IS NOT NULL
         UNION ALL
         FROM names, (SELECT epoch_us(unnest([min(received_at), max(received_at)])) FROM doc_writes)),
expired AS (FROM uses QUALIFY moment - lag(moment) OVER (PARTITION BY index_name ORDER BY moment) > 168 * 3600e6),
docs AS (SELECT doc_key, max(field_value) FILTER (field_name = 'title') AS title,
                max(field_value) FILTER (field_name = 'body') AS body FROM written GROUP BY doc_key)
SELECT index_name, count(DISTINCT doc_key) AS n_docs, count(DISTINCT term) AS n_terms,
       count(DISTINCT doc_key) FILTER (term = 'velmar') AS total
FROM (FROM names ANTI JOIN expired USING (index_name)) LEFT JOIN docs ON starts_with(doc_key, index_name)
LEFT JOIN {tokens("docs")} USING (doc_key) GROUP BY index_name
"""

INDEX_BUILD = f"""
SELECT term, count(*) AS df, sum(in_title)::BIGINT AS title_count, sum(in_body)::BIGINT AS body_count
FROM {counts()} GROUP BY term
"""

INDEX_REBUILD = f"""
SELECT doc_key, coalesce(sum(tf), 0)::BIGINT AS n_tokens, count(term) AS n_terms, coalesce(max(tf), 0) AS max_tf
FROM articles LEFT JOIN {counts(fields="title author", stop="'the', 'of', 'staff'")} USING (doc_key) GROUP BY doc_key
"""

INDEX_CATALOG_BUILD = f"""
WITH {_INDEX_COVERAGE_CTES},
occurrences AS (
    SELECT index_name, doc_key, field_name, custom_stop_words, unnest({words("field_value")}) AS term
    FROM covered JOIN hash_fields h USING (doc_key)
    WHERE len(list_filter(schema_fields,
        lambda f: f.field_name = h.field_name AND f.field_type = 'TEXT' AND f.no_index IS NOT TRUE)) > 0),
sizes AS (
    SELECT index_name, count(DISTINCT term) AS n_terms, count(DISTINCT (term, doc_key, field_name)) AS n_postings,
           count(*) AS n_tokens
    FROM occurrences
    WHERE NOT if(len(custom_stop_words) > 0, list_contains(list_transform(custom_stop_words, lambda w: lower(w)), term),
                 term IN (SELECT word FROM stop_words))
    GROUP BY index_name)
SELECT index_name, (SELECT count(*) FROM covered c WHERE c.index_name = s.index_name) AS n_docs,
       coalesce(n_terms, 0) AS n_terms, coalesce(n_postings, 0) AS n_postings, coalesce(n_tokens, 0) AS n_tokens
FROM index_specs s LEFT JOIN sizes USING (index_name) WHERE index_name <> ''
"""

CATALOG_PURGE_RECLAIM = f"""
WITH {UPDATED_KEYSPACE_CTES}, {index_coverage_ctes("written")}
SELECT index_name, doc_key, map(list(field_name), list(field_value)) AS doc
FROM covered JOIN written USING (doc_key) ANTI JOIN (FROM covered WHERE index_name = 'expired') USING (doc_key)
WHERE index_name NOT IN ('', 'drafts') GROUP BY index_name, doc_key
"""

INDEX_REFRESH = f"""
WITH {UPDATED_KEYSPACE_CTES}, old_posts AS {posts("hash_fields")}, new_posts AS {posts("written")}
SELECT term, coalesce(b.df, 0) AS df_before, coalesce(a.df, 0) AS df_after
FROM (SELECT DISTINCT term, df FROM {counts("old_posts")}) b
FULL JOIN (SELECT DISTINCT term, df FROM {counts("new_posts")}) a USING (term)
"""

INDEX_REDUCED = f"""
WITH counts AS {counts()}
SELECT 'no_offsets' AS variant, term, sum(sign(in_title) + sign(in_body))::BIGINT AS n_postings,
       sum(tf)::BIGINT AS tf_sum
FROM counts GROUP BY term
UNION ALL SELECT 'no_fields', term, count(*), sum(tf)::BIGINT FROM counts GROUP BY term
UNION ALL SELECT 'no_freqs', term, count(*), count(*) FROM counts GROUP BY term
"""

INDEX_PREFIX = f"WITH {_INDEX_COVERAGE_CTES} SELECT index_name, doc_key FROM keyed"

INDEX_FILTER = """
SELECT doc_key, max(field_value) FILTER (field_name = 'title') AS title
FROM hash_fields WHERE NOT starts_with(doc_key, 'post:draft:') GROUP BY doc_key
HAVING bool_or(field_name = 'status' AND field_value = 'live')
   AND bool_or(field_name = 'price' OR field_name = 'year' AND regexp_full_match(field_value, '[0-9]{4}')
               AND try_cast(field_value AS INT) >= 2015)
"""

INDEX_DOC_ATTRIBUTES = f"""
WITH {_INDEX_COVERAGE_CTES}
SELECT index_name, c.doc_key, coalesce({language("l.field_value")}, {language("default_lang")}, 'english') AS lang,
       least(1, greatest(0, CASE WHEN regexp_full_match(s.field_value, '{NUMERAL_PATTERN}') THEN s.field_value::DOUBLE
                                 WHEN default_score > 0 AND NOT isnan(default_score) THEN default_score
                                 ELSE 1 END)) AS doc_rank
FROM covered c
LEFT JOIN hash_fields l ON l.doc_key = c.doc_key AND l.field_name = lang_field
LEFT JOIN hash_fields s ON s.doc_key = c.doc_key AND s.field_name = score_field
"""

INDEX_FIELD_AUDIT = f"""
WITH {_INDEX_COVERAGE_CTES},
fields AS (SELECT DISTINCT index_name, f.field_name, f.field_type
           FROM (SELECT index_name, unnest(schema_fields) AS f FROM index_specs)
           WHERE f.field_name IS NOT NULL AND f.field_type IN ('NUMERIC', 'GEO')),
checked AS (SELECT *, if(field_type = 'GEO', {point("field_value")} IS NOT NULL, {_IS_NUMBER}) IS TRUE AS valid
            FROM fields LEFT JOIN covered USING (index_name) LEFT JOIN hash_fields USING (doc_key, field_name))
SELECT index_name, field_name, field_type, count(*) FILTER (valid) AS n_valid,
       count(field_value) FILTER (NOT valid) AS n_invalid, count(doc_key) - count(field_value) AS n_missing
FROM checked GROUP BY ALL
"""

INDEX_TEXT = postings("articles")

INDEX_TAG = f"""
SELECT 'tags' AS field_name, unnest({tags("tags")}) AS tag, doc_key FROM articles
UNION ALL SELECT 'sections', unnest({tags("sections", "|")}), doc_key FROM articles
"""

INDEX_NUMERIC = f"""
SELECT doc_key, field_name, CASE WHEN {_IS_NUMBER} THEN try_cast(field_value AS DOUBLE) END AS num_value
FROM hash_fields WHERE field_name IN ('year', 'score', 'price', 'seats', 'hits')
"""

INDEX_GEO = f"SELECT doc_key, p.lon, p.lat FROM (SELECT doc_key, {point('lon_lat')} AS p FROM cities)"

INDEX_STEMS = f"""
WITH {ENGLISH_SUFFIXES_CTE}
SELECT stem, list_sort(list(DISTINCT term)) AS terms, count(DISTINCT doc_key) AS df
FROM (SELECT {stem("term", "suffixes")} AS stem, term, doc_key FROM {counts()}, english) GROUP BY stem
"""

INDEX_LANGUAGE_FIELD = f"""
WITH {ARTICLE_LANGUAGES_CTE}
SELECT lang, term, {stem("term", "suffixes")} AS stem, df
FROM (SELECT lang, suffixes, term, count(*) AS df FROM {counts()} JOIN languages USING (doc_key) GROUP BY ALL)
"""

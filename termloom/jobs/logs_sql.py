"""DuckDB reference queries for ``termloom.jobs.logs``, including exact baselines for its approximate jobs."""

from termloom.jobs.common_sql import (
    SCORE_ORDER,
    CITY_POINTS_CTE,
    ENGLISH_SUFFIXES_CTE,
    LOGGED_HITS_CTES,
    RADIUS_METRES,
    STOP_WORDS_SQL,
    UPDATED_KEYSPACE_CTES,
    counts,
    edit_distance,
    highlight_terms,
    hits,
    haversine_distance,
    point,
    query_terms,
    split_on_whitespace,
    stem,
    tokens,
    words,
)

_PAGING_COLUMNS = "coalesce(page_offset, 0)::BIGINT AS page_offset, coalesce(page_size, 10) AS page_size"

# Rank and paginate the ``found`` CTE, which must have the columns ``request_id, doc_key, score``.
_PAGES_QUERY = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {SCORE_ORDER}) AS place, doc_key, score,
       count(*) OVER (PARTITION BY request_id) AS total
FROM found JOIN requests USING (request_id)
QUALIFY page_offset >= 0 AND place > page_offset AND place <= page_offset + page_size"""

_CIRCLES_CTES = f"""{CITY_POINTS_CTE},
    circles AS (
        SELECT DISTINCT request_id, geo.lon, geo.lat, min_population, {_PAGING_COLUMNS}, {RADIUS_METRES} AS metres
        FROM search_requests
        WHERE index_name = 'cities' AND abs(geo.lon) <= 180 AND abs(geo.lat) <= 90
          AND isfinite(geo.radius) AND metres >= 0),
    distances AS (SELECT request_id, doc_key, population, {haversine_distance("circles", "places")} AS distance
                  FROM circles, places)"""

SEARCH_BATCH = f"""
WITH {LOGGED_HITS_CTES}
SELECT request_id, place, doc_key, score, total FROM ranked JOIN requests USING (request_id)
WHERE page_offset >= 0 AND place > page_offset AND place <= page_offset + page_size
"""

SEARCH_BOOLEAN_BATCH = f"""
WITH counts AS {counts()},
requests AS (SELECT DISTINCT request_id, conditions, {_PAGING_COLUMNS} FROM compound_requests WHERE index_name = 'articles'),
parts AS (SELECT request_id, c.clause_no, c.kind, c.operand, c.negated IS TRUE AS negated
          FROM (SELECT request_id, unnest(conditions) AS c FROM requests)),
tests AS (SELECT *, list_filter({words("operand")}, lambda w: NOT list_contains(stops, w)) AS terms
          FROM (SELECT DISTINCT kind, operand FROM parts), (SELECT list(word) AS stops FROM ({STOP_WORDS_SQL}))),
fields AS (SELECT doc_key, list(term ORDER BY pos) AS held FROM {tokens()} GROUP BY doc_key, field_name),
texts AS (SELECT doc_key, flatten(list(held)) AS held, string_agg(' ' || array_to_string(held, ' ') || ' ', '|') AS line
          FROM fields GROUP BY doc_key),
truths AS (
    FROM (SELECT kind, operand, doc_key,
                 CASE WHEN kind = 'words' AND list_has_all(held, terms) THEN terms
                      WHEN kind = 'phrase' AND contains(line, ' ' || array_to_string(terms, ' ') || ' ') THEN terms
                      WHEN kind = 'prefix' AND operand <> ''
                      THEN list_filter(held, lambda t: starts_with(t, lower(operand))) END AS matched
          FROM tests, texts)
    WHERE len(matched) > 0),
clauses AS (SELECT request_id, doc_key, clause_no, bool_or((matched IS NOT NULL) <> negated) AS holds,
                   flatten(list(if(negated OR matched IS NULL, [], matched))) AS counted
            FROM (FROM parts, (SELECT doc_key FROM articles)) LEFT JOIN truths USING (kind, operand, doc_key)
            GROUP BY ALL),
passing AS (SELECT request_id, doc_key, list_distinct(flatten(list(counted))) AS counted
            FROM clauses GROUP BY ALL HAVING bool_and(holds)),
found AS (SELECT request_id, doc_key, coalesce(sum(weight), 0) AS score
          FROM (SELECT request_id, doc_key, unnest(list_append(counted, '')) AS term FROM passing)
          LEFT JOIN counts USING (doc_key, term) GROUP BY ALL)
{_PAGES_QUERY}
"""

SEARCH_PLACES_BATCH = f"""
WITH {CITY_POINTS_CTE},
requests AS (SELECT DISTINCT request_id, query_text, geo, {_PAGING_COLUMNS} FROM compound_requests WHERE index_name = 'cities'),
asked AS {query_terms("requests", "request_id")},
found AS (SELECT request_id, doc_key, score FROM {hits(counts("cities", "city_name"), "request_id")}
          JOIN requests USING (request_id) LEFT JOIN places USING (doc_key)
          WHERE CASE WHEN abs(geo.lon) <= 180 AND abs(geo.lat) <= 90 AND isfinite(geo.radius) AND places.lon IS NOT NULL
                     THEN {haversine_distance("geo", "places")} <= {RADIUS_METRES} ELSE geo IS NULL END)
{_PAGES_QUERY}
"""

SEARCH_TOLERANT_LOG = f"""
WITH {CITY_POINTS_CTE}, names AS {counts("cities", "city_name")},
requests AS (SELECT DISTINCT request_id, query_text, geo FROM compound_requests WHERE index_name = 'cities'),
asked AS (SELECT request_id, term AS word, pos FROM {tokens("requests", "query_text", key="request_id")}),
alike AS (FROM (SELECT DISTINCT word FROM asked WHERE pos = 0), (SELECT DISTINCT term FROM names)
          WHERE CASE WHEN abs(length(word) - length(term)) <= 1 THEN {edit_distance("word", "term")} <= 1 END),
found AS (SELECT DISTINCT request_id, doc_key FROM asked JOIN alike USING (word) JOIN names USING (term)
          JOIN requests USING (request_id) LEFT JOIN places USING (doc_key)
          WHERE pos = 0 AND
                CASE WHEN abs(geo.lon) <= 180 AND abs(geo.lat) <= 90 AND isfinite(geo.radius) AND places.lon IS NOT NULL
                     THEN {haversine_distance("geo", "places")} <= {RADIUS_METRES} ELSE geo IS NULL END),
extras AS (SELECT request_id, doc_key, count(DISTINCT term) AS n FROM asked JOIN names ON word = term
           WHERE pos > 0 GROUP BY ALL)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY n DESC NULLS LAST, doc_key))::INT AS place,
       doc_key, coalesce(n, 0)::INT AS n_optional, count(*) OVER (PARTITION BY request_id) AS total
FROM found LEFT JOIN extras USING (request_id, doc_key) QUALIFY place <= 10
"""

RERANK_WITH_MODEL = f"""
WITH {LOGGED_HITS_CTES},
rescored AS (
    SELECT request_id, doc_key, place::INT AS first_place, total,
           if(isnan(doc_rank), 1, least(1, greatest(0, coalesce(doc_rank, 1)))) * ln(1 + score) + share AS score
    FROM (SELECT request_id, doc_key, place, total, score, avg((in_title > 0)::INT) AS share
          FROM ranked JOIN asked USING (request_id) JOIN counts USING (doc_key, term) WHERE place <= 100 GROUP BY ALL)
    JOIN articles USING (doc_key))
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY {SCORE_ORDER}))::INT AS place, doc_key,
       first_place, score, total
FROM rescored QUALIFY place <= 10
"""

SEARCH_POINT_IN_TIME = f"""
WITH {UPDATED_KEYSPACE_CTES}, arrivals AS (SELECT DISTINCT seq, received_at AS arrived FROM doc_writes),
requests AS (SELECT DISTINCT request_id, query_text, received_at FROM search_requests WHERE index_name = 'articles'),
asked AS {query_terms("requests", "request_id")},
history AS (
    FROM (FROM given UNION ALL BY NAME FROM hash_fields
          UNION ALL BY NAME SELECT *, 0 AS n, unnest(['title', 'body']) AS field_name FROM clears)
    LEFT JOIN arrivals USING (seq) WHERE starts_with(doc_key, 'post:') AND field_name IN ('title', 'body')),
seen AS (SELECT request_id, doc_key, first(field_value ORDER BY seq DESC NULLS LAST, n DESC) AS field_value
         FROM requests JOIN history ON arrived IS NULL OR arrived <= received_at
         GROUP BY request_id, doc_key, field_name),
held AS (SELECT field_value, unnest({words("field_value")}) AS term FROM (SELECT DISTINCT field_value FROM history)),
found AS (SELECT request_id, doc_key FROM asked JOIN held USING (term) JOIN seen USING (request_id, field_value)
          GROUP BY request_id, doc_key, n_terms HAVING count(DISTINCT term) = n_terms)
SELECT request_id, count(doc_key) AS total, min(doc_key) AS first_key
FROM requests LEFT JOIN found USING (request_id) GROUP BY request_id
"""

SEARCH_WITH_DEFAULTS = f"""
WITH {LOGGED_HITS_CTES}, {ENGLISH_SUFFIXES_CTE},
q AS (SELECT *, count(*) OVER (PARTITION BY request_id) AS n_stems
      FROM (SELECT DISTINCT request_id, {stem("term", "suffixes")} AS stem FROM asked, english)),
c AS (SELECT *, {stem("term", "suffixes")} AS stem FROM counts, english)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY {SCORE_ORDER}))::INT AS place, doc_key, score,
       count(*) OVER (PARTITION BY request_id) AS total
FROM (SELECT request_id, doc_key, sum(weight) AS score FROM q JOIN c USING (stem)
      GROUP BY request_id, doc_key, n_stems HAVING count(DISTINCT stem) = n_stems)
QUALIFY place <= 10
"""

TOTAL_HITS = f"""
WITH {LOGGED_HITS_CTES}
SELECT request_id, count(place) AS total,
       count(*) FILTER (page_offset >= 0 AND place > page_offset AND place <= page_offset + page_size) AS page_rows
FROM requests LEFT JOIN ranked USING (request_id) GROUP BY request_id
"""

EXACT_ANY_WORD_TOTALS = f"""
WITH {LOGGED_HITS_CTES}
SELECT request_id, coalesce(string_agg(DISTINCT term, ' ' ORDER BY term), '') AS terms,
       count(DISTINCT term) AS n_query_terms, count(DISTINCT doc_key) AS total
FROM requests LEFT JOIN asked USING (request_id) LEFT JOIN counts USING (term) GROUP BY request_id
"""

EXACT_ANY_WORD_SCORES = f"""
WITH {LOGGED_HITS_CTES} SELECT request_id, doc_key, sum(weight) AS score FROM asked JOIN counts USING (term) GROUP BY ALL
"""

SEARCH_RESULT_CARDS = f"""
WITH {LOGGED_HITS_CTES},
newest AS (
    SELECT request_id, doc_key, title, {split_on_whitespace("body")} AS ws, terms, place::INT AS place
    FROM (SELECT request_id, doc_key,
                 row_number() OVER (PARTITION BY request_id ORDER BY pub_year DESC NULLS LAST, doc_key) AS place
          FROM hits JOIN articles USING (doc_key) QUALIFY place <= 3)
    JOIN articles USING (doc_key)
    JOIN (SELECT request_id, list(term) AS terms FROM asked GROUP BY ALL) USING (request_id)),
located AS (SELECT *, list_position(list_transform(ws, lambda w: list_has_any({words("w")}, terms)), true) AS p
            FROM newest),
cut AS (SELECT *, if(len(ws) = 0, '', array_to_string(ws[greatest(p - 10, 1):coalesce(p + 10, 20)], ' ')) AS excerpt
        FROM located)
SELECT request_id, place, doc_key, {highlight_terms("title", "terms")} AS title,
       {highlight_terms("excerpt", "terms")} AS snippet
FROM cut
"""

ZERO_HIT_QUERIES = f"""
WITH {LOGGED_HITS_CTES}
SELECT query_terms, count(*) AS n_requests, unknown_terms
FROM (SELECT string_agg(term, ' ' ORDER BY term) AS query_terms,
             coalesce(list(term ORDER BY term) FILTER (term NOT IN (SELECT term FROM counts)), []) AS unknown_terms
      FROM asked ANTI JOIN hits USING (request_id) GROUP BY request_id)
GROUP BY ALL
"""

SUGGEST_SPELLING = f"""
WITH {LOGGED_HITS_CTES}, known AS (SELECT DISTINCT term AS suggestion, df FROM counts),
missing AS (SELECT DISTINCT term FROM asked ANTI JOIN counts USING (term)),
near AS (SELECT *, {edit_distance("term", "suggestion")}::INT AS distance FROM missing, known
         WHERE abs(length(term) - length(suggestion)) <= 2)
SELECT term, suggestion, distance, df FROM missing LEFT JOIN (FROM near WHERE distance <= 2) USING (term)
QUALIFY row_number() OVER (PARTITION BY term ORDER BY distance, df DESC, suggestion) = 1
"""

SEARCH_NEARBY_BATCH = f"""
WITH {_CIRCLES_CTES}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY population DESC NULLS LAST, doc_key) AS place,
       doc_key, count(*) OVER (PARTITION BY request_id) AS total
FROM circles JOIN distances USING (request_id)
WHERE distance <= metres AND (min_population IS NULL OR population >= min_population) AND page_offset >= 0
QUALIFY place > page_offset AND place <= page_offset + page_size
"""

SEARCH_WIDENING_RADIUS = f"""
WITH RECURSIVE {_CIRCLES_CTES},
tenth AS (SELECT request_id, min(distance, 10)[10] AS needed FROM distances GROUP BY request_id),
tries AS (SELECT request_id, 0 AS n_doublings, metres AS radius_m, least(needed, 20016e3) AS goal
          FROM circles LEFT JOIN tenth USING (request_id) WHERE metres > 0
          UNION ALL SELECT request_id, n_doublings + 1, 2 * radius_m, goal FROM tries WHERE radius_m < goal)
SELECT request_id, n_doublings, radius_m, count(*) FILTER (distance <= radius_m) AS total
FROM tries LEFT JOIN distances USING (request_id) WHERE radius_m >= goal GROUP BY ALL
"""

LOOKUP_RECORDS_BATCH = f"""
WITH {CITY_POINTS_CTE},
records AS (SELECT DISTINCT record_id, query_text, p.lon, p.lat
            FROM (SELECT record_id, city.city_name AS query_text, {point("city.lon_lat")} AS p FROM city_records)
            WHERE p IS NOT NULL),
asked AS {query_terms("records", "record_id")},
near AS (SELECT record_id, doc_key, population
         FROM {hits(counts("cities", "city_name"), "record_id")}
         JOIN records USING (record_id) JOIN places USING (doc_key)
         WHERE {haversine_distance("records", "places")} <= 10000)
SELECT record_id, first(doc_key ORDER BY population DESC NULLS LAST, doc_key) AS best_key, count(doc_key) AS total
FROM (SELECT DISTINCT record_id FROM asked) LEFT JOIN near USING (record_id) GROUP BY record_id
"""

"""DuckDB reference queries for ``termloom.jobs.ranking``."""

from termloom.jobs.common_sql import (
    SCORE_ORDER,
    SAVED_SEARCH_HITS_CTES,
    hamming_distance,
    counts,
    hits,
    posts,
)

_HAVING_ALL_TERMS = "GROUP BY search_id, doc_key, n_terms HAVING count(*) = n_terms"


def _first_page_query(
    subquery: str, columns: str = "score", order_by: str = SCORE_ORDER
) -> str:
    return f"""
WITH {SAVED_SEARCH_HITS_CTES}
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY {order_by}))::INT AS place, doc_key, {columns}
FROM ({subquery}) QUALIFY place <= 10
"""


SCORE_TFIDF = f"WITH {SAVED_SEARCH_HITS_CTES} FROM hits"

SCORE_BM25 = _first_page_query("""
    SELECT search_id, doc_key,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_len / mean))) AS score
    FROM asked JOIN counts USING (term), (SELECT count(*) AS n, (SELECT sum(tf) FROM counts) / n AS mean FROM articles)
    GROUP BY ALL""")

SCORE_FIELD_WEIGHT = _first_page_query(
    f"""
    SELECT search_id, doc_key, sum((2 * in_title + in_body + (tf - in_title - in_body) / 2) * idf / maxtf) AS score
    FROM asked JOIN {counts(fields="title body author")} USING (term) {_HAVING_ALL_TERMS}"""
)

SCORE_DOC_RANK = _first_page_query(
    """SELECT search_id, doc_key, if(isnan(doc_rank), 1, least(1, greatest(0, coalesce(doc_rank, 1)))) AS used_rank,
              used_rank * score AS score
       FROM hits JOIN articles USING (doc_key)""",
    "used_rank, score",
)

CUSTOM_SCORER = _first_page_query(
    f"""
    SELECT search_id, doc_key, sum(sqrt(tf) / (1 + greatest(coalesce(2025 - pub_year::BIGINT, 50), 0) / 10)) AS score
    FROM asked JOIN counts USING (term) JOIN articles USING (doc_key) {_HAVING_ALL_TERMS}"""
)

PAYLOAD_SCORER = _first_page_query(
    f"""SELECT search_id, doc_key, {hamming_distance("s.payload", "a.payload")} AS distance
        FROM hits JOIN saved_searches s USING (search_id) JOIN articles a USING (doc_key)
        WHERE octet_length(s.payload) > 0""",
    "distance",
    "distance NULLS LAST, doc_key",
)

SORT_BY = f"""
WITH {SAVED_SEARCH_HITS_CTES},
keyed AS (
    SELECT search_id, doc_key, sort_desc IS TRUE AS down,
           CASE WHEN sort_field = 'pub_year' THEN pub_year
                WHEN sort_field = 'rating' AND NOT isnan(rating) THEN rating END AS num,
           CASE sort_field WHEN 'title' THEN title WHEN 'publisher' THEN publisher END AS txt
    FROM hits JOIN saved_searches USING (search_id) JOIN articles USING (doc_key)
    WHERE sort_field IN ('pub_year', 'rating', 'title', 'publisher'))
SELECT search_id,
       if(down, row_number() OVER (PARTITION BY search_id ORDER BY num DESC NULLS LAST, txt DESC NULLS LAST, doc_key),
          row_number() OVER (PARTITION BY search_id ORDER BY num NULLS LAST, txt NULLS LAST, doc_key)) AS place,
       doc_key
FROM keyed
"""

INDEX_NOINDEX = _first_page_query(
    f"SELECT search_id, doc_key, title FROM {hits(counts(fields='body'))} JOIN articles USING (doc_key)",
    "title",
    "title NULLS LAST, doc_key",
)

LIMIT_OFFSET = f"""
WITH {SAVED_SEARCH_HITS_CTES}
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY pub_year DESC NULLS LAST, doc_key) - 1 AS hit_offset,
       doc_key, count(*) OVER (PARTITION BY search_id) AS total
FROM hits JOIN saved_searches USING (search_id) JOIN articles USING (doc_key)
WHERE coalesce(page_offset, 0) >= 0
QUALIFY hit_offset >= coalesce(page_offset, 0) AND hit_offset - coalesce(page_offset, 0) < coalesce(page_size, 10)
"""

RETURN_METADATA = _first_page_query(
    "FROM hits JOIN articles USING (doc_key)",
    "score, lower(hex(payload)) AS payload_hex, pub_year AS sort_key",
    "pub_year NULLS LAST, doc_key",
)

SEARCH_FEDERATED = f"""
WITH {SAVED_SEARCH_HITS_CTES}, posts AS {posts("hash_fields")}
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, index_name, doc_key))::INT AS place,
       index_name, doc_key, score, count(*) OVER (PARTITION BY search_id) AS total
FROM (SELECT 'articles' AS index_name, * FROM hits UNION ALL SELECT 'posts', * FROM {hits(counts("posts"))})
QUALIFY place <= 10
"""

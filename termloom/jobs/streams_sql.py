"""DuckDB reference queries that compute the final results of ``termloom.jobs.streams`` in a single batch."""

from termloom.jobs.common_sql import (
    LOGGED_HITS_CTES,
    MERGED_CITIES_CTES,
    UPDATED_KEYSPACE_CTES,
    counts,
    hits,
    postings,
    posts,
    query_terms,
)

STREAM_DOCUMENTS = f"WITH {MERGED_CITIES_CTES} FROM merged"

STREAM_INDEX = (
    f"WITH {UPDATED_KEYSPACE_CTES}, posts AS {posts('written')} {postings('posts')}"
)

STREAM_SKIP_INITIAL = f"""
WITH {UPDATED_KEYSPACE_CTES}, posts AS {posts("written")}
SELECT doc_key, coalesce(sum(tf), 0)::BIGINT AS n_tokens, count(term) AS n_terms
FROM posts SEMI JOIN puts USING (doc_key) LEFT JOIN {counts("posts")} USING (doc_key) GROUP BY doc_key
"""

STREAM_SEARCH_REQUESTS = f"""
WITH {LOGGED_HITS_CTES}
SELECT request_id, coalesce(total, 0) AS total, doc_key AS best_key, score AS best_score
FROM requests LEFT JOIN (FROM ranked WHERE place = 1) USING (request_id)
"""

STREAM_SEARCH_ALERTS = f"""
WITH {UPDATED_KEYSPACE_CTES}, asked AS {query_terms()},
texts AS (SELECT seq AS doc_key, arg_max(field_value, n) FILTER (field_name = 'title') AS title,
                 arg_max(field_value, n) FILTER (field_name = 'body') AS body
          FROM given GROUP BY seq)
SELECT seq, search_id, puts.doc_key FROM {hits(counts("texts"))} h JOIN puts ON seq = h.doc_key
"""

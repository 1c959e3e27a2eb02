"""DuckDB SQL equivalents of ``termloom.jobs.tuning``, plus exact reference values for its approximate results."""

from termloom.jobs.common_sql import (
    ARTICLE_LANGUAGES_CTE,
    SCORE_ORDER,
    SAVED_SEARCH_HITS_CTES,
    counts,
    tokens,
)

_LABELS_CTES = f"""{SAVED_SEARCH_HITS_CTES},
    graded AS (FROM judgments SEMI JOIN saved_searches USING (search_id) SEMI JOIN articles USING (doc_key)
               WHERE grade BETWEEN 0 AND 3),
    matches AS (SELECT search_id, doc_key, sum(weight) AS score, sum(in_title) AS in_title, sum(in_body) AS in_body
                FROM asked JOIN counts USING (term) GROUP BY ALL)"""

SUGGEST_COMPLETIONS = f"""
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY df DESC, term))::INT AS place, term, df,
       count(*) OVER (PARTITION BY prefix) AS n_terms
FROM (SELECT DISTINCT left(term, n) AS prefix, term, df FROM {counts()}, range(2, 5) t(n) WHERE n <= length(term))
QUALIFY place <= 5
"""

EXACT_INDEX_SIZES = f"""
SELECT coalesce(publisher, '') AS publisher, count(DISTINCT doc_key) AS n_docs,
       coalesce(sum(tf), 0)::BIGINT AS n_tokens, count(DISTINCT term) AS n_terms
FROM articles LEFT JOIN {counts()} USING (doc_key) GROUP BY 1
"""

EXACT_TERM_SHARES = f"""
WITH {ARTICLE_LANGUAGES_CTE}
SELECT lang, term, sum(tf) / sum(sum(tf)) OVER (PARTITION BY lang) AS share
FROM {counts()} JOIN languages USING (doc_key) GROUP BY lang, term
"""

LEARN_EXPANSIONS = f"""
WITH joined AS (SELECT doc_key, concat_ws(' ', title, body) AS text FROM articles),
texts AS (SELECT terms, min(doc_key) AS doc_key
          FROM (SELECT doc_key, text, list(term ORDER BY pos) AS terms
                FROM joined LEFT JOIN {tokens("joined", "text")} USING (doc_key) GROUP BY doc_key, text)
          GROUP BY text, terms),
occurrences AS (SELECT doc_key, unnest(terms) AS term, generate_subscripts(terms, 1) AS pos FROM texts),
singles AS (SELECT term, count(DISTINCT doc_key) AS df FROM occurrences GROUP BY term),
pairs AS (SELECT a.term, b.term AS expansion, count(DISTINCT a.doc_key) AS n_docs
          FROM (SELECT *, pos + unnest([-2, -1, 1, 2]) AS near FROM occurrences) a
          JOIN occurrences b ON a.doc_key = b.doc_key AND b.pos = near AND a.term <> b.term
          GROUP BY ALL HAVING n_docs >= 3),
rated AS (SELECT p.*, if(n_docs = n, 1, ln(n_docs * n / (a.df * b.df)) / ln(n / n_docs)) AS strength
          FROM pairs p JOIN singles a ON a.term = p.term JOIN singles b ON b.term = expansion,
               (SELECT count(*) AS n FROM texts))
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY round(strength, 6) DESC, expansion))::INT AS place,
       expansion, n_docs, strength
FROM rated WHERE strength >= 0.1 QUALIFY place <= 5
"""


def _feedback_round_ctes(round_no: int) -> str:
    return f"""
    best{round_no} AS (
        SELECT search_id, doc_key, sum(weight) AS score FROM query{round_no - 1} JOIN counts USING (term)
        GROUP BY search_id, doc_key QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY {SCORE_ORDER}) <= 10),
    added{round_no} AS (
        SELECT search_id, {round_no} AS round_no, term, sum(weight) AS score
        FROM (SELECT search_id, doc_key FROM best{round_no}) JOIN counts USING (doc_key)
        ANTI JOIN query{round_no - 1} USING (search_id, term) GROUP BY search_id, term
        QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, term) = 1),
    query{round_no} AS (FROM query{round_no - 1} UNION ALL SELECT search_id, term FROM added{round_no})"""


SEARCH_FEEDBACK_ROUNDS = f"""
WITH {SAVED_SEARCH_HITS_CTES}, query0 AS (SELECT search_id, term FROM asked), {_feedback_round_ctes(1)}, {_feedback_round_ctes(2)}, {_feedback_round_ctes(3)}
SELECT search_id, round_no, term AS added_term, score AS weight
FROM (FROM added1 UNION ALL FROM added2 UNION ALL FROM added3)
"""

RANKING_QUALITY = f"""
WITH {_LABELS_CTES},
pairs AS (SELECT search_id, doc_key, avg(grade) AS gain, coalesce(any_value(score), 0) AS score
          FROM graded LEFT JOIN matches USING (search_id, doc_key) GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY {SCORE_ORDER}) AS place,
                  row_number() OVER (PARTITION BY search_id ORDER BY gain DESC) AS ideal FROM pairs)
SELECT search_id, count(*) AS n_judged,
       sum(gain / log2(place + 1)) FILTER (place <= 10) / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0)
       AS ndcg
FROM placed GROUP BY search_id
"""

LABELLED_EXAMPLES = f"""
WITH {_LABELS_CTES}
SELECT judgment_id, search_id, doc_key, grade, judged_at < TIMESTAMPTZ '2025-03-25 00:00:00+00' AS is_earlier,
       ln(1 + coalesce(in_title, 0)) AS title, ln(1 + coalesce(in_body, 0)) AS body
FROM graded LEFT JOIN matches USING (search_id, doc_key)
"""

LEARN_FIELD_WEIGHTS = f"""
WITH moments AS (
    SELECT count(*) AS n_examples, avg(title) AS mt, avg(body) AS mb, avg(grade) AS mg, var_pop(title) AS tt,
           var_pop(body) AS bb, covar_pop(title, body) AS tb, covar_pop(title, grade) AS tg,
           covar_pop(body, grade) AS bg
    FROM ({LABELLED_EXAMPLES})),
solved AS (
    SELECT *, if(tt * bb - tb * tb > 1e-10 * tt * bb, tt * bb - tb * tb, NULL) AS det,
           (tg * bb - bg * tb) / det AS title_weight, (bg * tt - tg * tb) / det AS body_weight
    FROM moments)
SELECT n_examples, mg - title_weight * mt - body_weight * mb AS intercept, title_weight, body_weight FROM solved
"""

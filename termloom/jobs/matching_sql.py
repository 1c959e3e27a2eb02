"""DuckDB reference queries for ``termloom.jobs.matching``, except ``match_phonetic`` (DuckDB lacks phonetic codes)."""

from termloom.jobs.common_sql import (
    ARTICLE_LANGUAGES_CTE,
    ENGLISH_SUFFIXES_CTE,
    NO_STOP_WORDS_SQL,
    SAVED_SEARCH_HITS_CTES,
    UPDATED_KEYSPACE_CTES,
    counts,
    edit_distance,
    hits,
    contains_han_runs,
    language,
    posts,
    query_terms,
    segment_han,
    stem,
    tokens,
)

_CUSTOM_STOP_WORDS_SQL = "'the', 'lu', 'dé', 'dar', 'unt', 'ol', 'da', 'torvin'"

# Fragments for queries that join query terms (alias q) to their matching document terms (alias c).
_MATCHED_TERMS = "list_sort(list(DISTINCT c.term)) AS matched_terms"
_HAVING_ALL_TERMS = (
    "GROUP BY search_id, doc_key, n_terms HAVING count(DISTINCT q.term) = n_terms"
)

_ENGLISH_STEMS_CTES = f"""{SAVED_SEARCH_HITS_CTES}, {ENGLISH_SUFFIXES_CTE},
    q AS (SELECT *, {stem("term", "suffixes")} AS stem FROM asked, english),
    c AS (SELECT *, {stem("term", "suffixes")} AS stem FROM counts, english)"""

# For each occurrence of a phrase's first term, find the earliest in-order match of the remaining terms.
_ALIGNMENTS_CTES = f"""
    positions AS {tokens()},
    phrases AS (SELECT search_id, term, pos AS word_no, count(*) OVER (PARTITION BY search_id) AS k
                FROM {tokens("saved_searches", "query_text", key="search_id")}),
    steps AS (
        SELECT search_id, doc_key, field_name, k, word_no, pos AS first_pos, pos AS last_pos
        FROM phrases JOIN positions USING (term) WHERE word_no = 0
        UNION ALL
        SELECT s.search_id, s.doc_key, s.field_name, s.k, w.word_no, s.first_pos, min(p.pos)
        FROM steps s JOIN phrases w ON w.search_id = s.search_id AND w.word_no = s.word_no + 1
        JOIN positions p ON p.doc_key = s.doc_key AND p.field_name = s.field_name AND p.term = w.term
        WHERE p.pos > s.last_pos GROUP BY ALL),
    alignments AS (SELECT search_id, doc_key, last_pos - first_pos - (k - 1) AS gap FROM steps WHERE word_no = k - 1)"""

MATCH_TERM = f"""
SELECT doc_key, in_title AS title_count, in_body AS body_count FROM {counts(stop=NO_STOP_WORDS_SQL)} WHERE term = 'velmar'
"""

MATCH_AND = f"""
WITH {SAVED_SEARCH_HITS_CTES}
SELECT search_id, doc_key, sum(tf)::BIGINT AS n_occurrences FROM asked q JOIN counts c USING (term) {_HAVING_ALL_TERMS}
"""

MATCH_OR = f"""
WITH {SAVED_SEARCH_HITS_CTES}
SELECT search_id, doc_key, count(*)::INT AS n_matched FROM asked JOIN counts USING (term) GROUP BY ALL
"""

MATCH_NOT = f"""
WITH {SAVED_SEARCH_HITS_CTES}, unwanted AS {tokens("saved_searches", "exclude_text", key="search_id")}
FROM (SELECT search_id, doc_key FROM hits
      UNION ALL SELECT search_id, doc_key FROM saved_searches, articles WHERE coalesce(query_text, '') = '')
WHERE search_id IN (SELECT search_id FROM unwanted)
EXCEPT SELECT search_id, doc_key FROM unwanted JOIN counts USING (term)
"""

MATCH_PHRASE = f"""
WITH RECURSIVE {_ALIGNMENTS_CTES}
SELECT search_id, doc_key, count(*) AS n_matches FROM alignments WHERE gap = 0 GROUP BY ALL
"""

MATCH_SLOP = f"""
WITH RECURSIVE {SAVED_SEARCH_HITS_CTES}, {_ALIGNMENTS_CTES}
SELECT search_id, doc_key, min(gap)::INT AS min_gap
FROM alignments JOIN saved_searches USING (search_id) WHERE gap <= slop GROUP BY ALL
UNION ALL SELECT search_id, doc_key, NULL FROM hits JOIN saved_searches USING (search_id) WHERE slop IS NULL
"""

MATCH_STEMMED = f"""
WITH {SAVED_SEARCH_HITS_CTES}, {ARTICLE_LANGUAGES_CTE},
spoken AS (SELECT search_id, if(trim(coalesce(s.lang, ''), ' ') = '', 'english', {language("s.lang")}) AS lang
           FROM saved_searches s),
q AS (SELECT *, {stem("term", "suffixes")} AS stem
      FROM asked JOIN spoken USING (search_id) JOIN stem_rules USING (lang)),
c AS (SELECT *, {stem("term", "suffixes")} AS stem FROM counts JOIN languages USING (doc_key))
SELECT search_id, doc_key, {_MATCHED_TERMS} FROM q JOIN c ON q.term = c.term OR q.stem = c.stem {_HAVING_ALL_TERMS}
"""

MATCH_VERBATIM = f"""
WITH {_ENGLISH_STEMS_CTES},
flagged AS (SELECT search_id, list_contains(flags, 'VERBATIM') IS TRUE AS verbatim FROM saved_searches)
SELECT search_id, doc_key, any_value(verbatim) AS is_verbatim
FROM q JOIN flagged USING (search_id) JOIN c USING (stem) WHERE q.term = c.term OR NOT verbatim {_HAVING_ALL_TERMS}
"""

MATCH_NOSTOPWORDS = f"""
WITH counts AS {counts()},
asked AS (SELECT search_id, term, count(*) OVER (PARTITION BY search_id) AS n_terms
          FROM {query_terms(stop=NO_STOP_WORDS_SQL)} JOIN saved_searches USING (search_id)
          WHERE list_contains(flags, 'NOSTOPWORDS') OR term NOT IN (SELECT word FROM stop_words)),
hits AS {hits()}
SELECT search_id, (SELECT count(*) FROM asked a WHERE a.search_id = s.search_id)::INT AS n_query_terms,
       (SELECT count(*) FROM hits h WHERE h.search_id = s.search_id) AS total
FROM saved_searches s
"""

MATCH_PREFIX = f"""
WITH {SAVED_SEARCH_HITS_CTES}
SELECT search_id, doc_key, {_MATCHED_TERMS} FROM asked q JOIN counts c ON starts_with(c.term, q.term) {_HAVING_ALL_TERMS}
"""

MATCH_FUZZY = f"""
WITH {SAVED_SEARCH_HITS_CTES},
near AS (SELECT q.term AS word, c.term, {edit_distance("q.term", "c.term")} AS edits
         FROM (SELECT DISTINCT term FROM asked) q, (SELECT DISTINCT term FROM counts) c
         WHERE abs(length(q.term) - length(c.term)) <= 1),
per_word AS (SELECT search_id, doc_key, n_terms, word, min(edits) AS edits, list(c.term) AS terms
             FROM asked q JOIN near ON word = q.term AND edits <= 1 JOIN counts c ON c.term = near.term GROUP BY ALL)
SELECT search_id, doc_key, list_sort(list_distinct(flatten(list(terms)))) AS matched_terms, sum(edits)::INT AS n_edits
FROM per_word GROUP BY search_id, doc_key, n_terms HAVING count(*) = n_terms
"""

IN_FIELDS = f"""
WITH {SAVED_SEARCH_HITS_CTES}
SELECT search_id, doc_key, list_sort(list(DISTINCT field_name)) AS matched_fields
FROM asked q JOIN saved_searches USING (search_id) JOIN {tokens()} c USING (term)
WHERE coalesce(len(in_fields), 0) = 0 OR list_contains(in_fields, field_name) {_HAVING_ALL_TERMS}
"""

INDEX_STOPWORDS = f"""
SELECT search_id, doc_key, any_value(doc_len) AS n_tokens
FROM {query_terms(stop=_CUSTOM_STOP_WORDS_SQL)} q JOIN {counts(stop=_CUSTOM_STOP_WORDS_SQL)} c USING (term) {_HAVING_ALL_TERMS}
"""

INDEX_NOSTEM = f"""
WITH {_ENGLISH_STEMS_CTES}
SELECT search_id, doc_key, sum(as_written)::BIGINT AS title_count, sum(in_body)::BIGINT AS body_count
FROM (SELECT search_id, doc_key, n_terms, c.term, in_body, max(if(q.term = c.term, in_title, 0)) AS as_written,
             list(q.term) AS words
      FROM q JOIN c USING (stem) WHERE q.term = c.term OR in_body > 0 GROUP BY ALL)
GROUP BY search_id, doc_key, n_terms HAVING list_unique(flatten(list(words))) = n_terms
"""

_SYNONYM_LINKS_CTE = (
    "links AS (SELECT lower(term) AS source, lower(expansion) AS target FROM synonyms)"
)

CUSTOM_EXPANDER = f"""
WITH {SAVED_SEARCH_HITS_CTES}, {_SYNONYM_LINKS_CTE},
q AS (SELECT *, term AS target FROM asked UNION SELECT asked.*, target FROM asked JOIN links ON source = term)
SELECT search_id, doc_key, {_MATCHED_TERMS} FROM q JOIN counts c ON c.term = target {_HAVING_ALL_TERMS}
"""

EXPAND_SYNONYM_CHAINS = f"""
WITH RECURSIVE {SAVED_SEARCH_HITS_CTES}, {_SYNONYM_LINKS_CTE},
chains AS (SELECT DISTINCT term AS word, [term] AS path FROM asked
           UNION SELECT word, list_append(path, target) FROM chains JOIN links ON source = path[-1]
                 WHERE NOT list_contains(path, target)),
per_word AS (SELECT search_id, doc_key, n_terms, word, min(len(path) - 1) AS n
             FROM asked q JOIN chains ON word = q.term JOIN counts c ON c.term = path[-1] GROUP BY ALL)
SELECT search_id, doc_key, max(n)::INT AS n_links
FROM per_word GROUP BY search_id, doc_key, n_terms HAVING count(*) = n_terms
"""

MATCH_TOTALS = f"""
WITH counts AS {counts()}, asked AS {query_terms()},
unwanted AS {query_terms("(SELECT search_id, exclude_text AS query_text FROM saved_searches)")},
matched AS (SELECT search_id, doc_key, count(*) = n_terms AS has_all FROM asked JOIN counts USING (term)
            GROUP BY search_id, doc_key, n_terms
            UNION ALL
            SELECT search_id, doc_key, true FROM saved_searches, articles WHERE coalesce(query_text, '') = ''),
kept AS (FROM matched ANTI JOIN (FROM unwanted JOIN counts USING (term)) USING (search_id, doc_key))
SELECT search_id, any_word, count(doc_key) FILTER (any_word OR has_all) AS total
FROM (SELECT search_id, unnest([false, true]) AS any_word FROM saved_searches) LEFT JOIN kept USING (search_id)
GROUP BY ALL
"""

SEARCH_CHINESE = f"""
WITH chinese AS (SELECT doc_key, {segment_han("title")} AS title, {segment_han("body")} AS body FROM articles),
searches AS (SELECT (search_table, search_id) AS id, search_table, search_id, query_text AS typed,
                    {segment_han("s.query_text")} AS query_text
             FROM (SELECT 'saved_searches' AS search_table, search_id, query_text, lang FROM saved_searches
                   UNION ALL SELECT 'chinese_searches', search_id, query_text, lang FROM chinese_searches) s
             WHERE trim(coalesce(s.lang, ''), ' ') = '' OR {language("s.lang")} IS NOT NULL)
SELECT search_table, search_id, doc_key, matched_terms, score
FROM (SELECT id, doc_key, list(term ORDER BY term) AS matched_terms, sum(weight) AS score
      FROM {query_terms("searches", "id")} JOIN {counts("chinese")} USING (term)
      GROUP BY id, doc_key, n_terms HAVING count(*) = n_terms)
JOIN searches USING (id) JOIN articles USING (doc_key) WHERE {contains_han_runs("concat_ws(' ', title, body)", "typed")}
"""

HIT_CHANGES = f"""
WITH {UPDATED_KEYSPACE_CTES}, old_posts AS {posts("hash_fields")}, new_posts AS {posts("written")}, asked AS {query_terms()}
SELECT search_id, doc_key, if(b.score IS NULL, 'entered', 'left') AS change_kind
FROM {hits(counts("old_posts"))} b FULL JOIN {hits(counts("new_posts"))} a USING (search_id, doc_key)
WHERE b.score IS NULL OR a.score IS NULL
"""

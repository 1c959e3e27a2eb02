"""DuckDB reference queries for ``termloom.jobs.requests``."""

from termloom.jobs.common_sql import (
    ARTICLE_LANGUAGES_CTE,
    SCORE_ORDER,
    ENGLISH_SUFFIXES_CTE,
    NO_STOP_WORDS_SQL,
    NUMERAL_PATTERN,
    UPDATED_KEYSPACE_CTES,
    hamming_distance,
    counts,
    edit_distance,
    highlight_terms,
    hits,
    contains_han_runs,
    language,
    normalized_tags,
    passes_filters,
    query_terms,
    returned_fields,
    segment_han,
    split_on_whitespace,
    stem,
    tags,
    tokens,
    words,
)

_VELMAR_FORMS = "['velmar', 'velmaring', 'velmared', 'velmarly', 'velmares', 'velmars']"

# Articles left-joined to their tokens, each paired with the next term in the same field.
_ARTICLE_TOKENS_CTES = f"""
    occurrences AS (SELECT *, lead(term) OVER (PARTITION BY doc_key, field_name ORDER BY pos) AS next_term
                    FROM (SELECT doc_key, pub_year, rating, {tags("tags")} AS labels FROM articles)
                    LEFT JOIN {tokens()} USING (doc_key))"""

SEARCH_DOCUMENTS = f"""
WITH docs AS (SELECT 'doc:' || doc_id AS doc_key, * FROM documents)
SELECT (row_number() OVER (ORDER BY {SCORE_ORDER}))::INT AS place, doc_key, score, count(*) OVER () AS total
FROM (SELECT doc_key, sum(weight) AS score FROM {counts("docs", "text")} WHERE term IN ('thing', 'erin')
      GROUP BY doc_key HAVING count(*) = 2)
JOIN docs USING (doc_key) WHERE n_chars BETWEEN 500 AND 5000 AND list_contains({tags("lang")}, 'en')
QUALIFY place <= 10
"""

SEARCH = f"""
SELECT (row_number() OVER (ORDER BY {SCORE_ORDER}))::INT AS place, doc_key, score,
       {highlight_terms("title", "['velmar', 'torvin']")} AS title, count(*) OVER () AS total
FROM (SELECT doc_key, sum((2 * in_title + in_body) * idf / maxtf) AS score FROM {counts()}
      WHERE term IN ('velmar', 'torvin') GROUP BY doc_key HAVING count(*) = 2)
JOIN articles USING (doc_key) WHERE pub_year BETWEEN 2000 AND 2025 AND list_has_any({tags("tags")}, ['brenna', 'sulto'])
QUALIFY place <= 10
"""

SEARCH_BOOLEAN = f"""
WITH {_ARTICLE_TOKENS_CTES}
SELECT doc_key, bool_or(term = 'velmar' AND next_term = 'torvin') IS TRUE AS by_phrase,
       (bool_or(field_name = 'title' AND starts_with(term, 'kels')) AND bool_or(term = 'drumal')) IS TRUE AS by_prefix
FROM occurrences GROUP BY doc_key, pub_year, labels
HAVING (by_phrase OR by_prefix)
   AND (bool_or(term = 'osprin') AND NOT list_contains(labels, 'brenna') OR pub_year < 2000) IS NOT TRUE
"""

SEARCH_QUERY_SYNTAX = f"""
WITH {_ARTICLE_TOKENS_CTES}, {ENGLISH_SUFFIXES_CTE},
stemmed AS (SELECT *, {stem("term", "suffixes")} AS stem, field_name = 'title' AS in_title FROM occurrences, english),
tested AS (
    SELECT doc_key, unnest(map_entries(MAP {{
        '"velmar torvin"': bool_or(term = 'velmar' AND next_term = 'torvin'),
        'velmar torvin -kelsut': bool_or(stem = 'velmar') AND bool_or(stem = 'torvin') AND NOT bool_or(stem = 'kelsut'),
        'kelsut drumal | osprin farnok':
            bool_or(stem = 'kelsut') AND bool_or(stem = 'drumal')
            OR bool_or(stem = 'osprin') AND bool_or(stem = 'farnok'),
        '@title:velmar @body:(torvin | kelsut)':
            bool_or(in_title AND stem = 'velmar') AND bool_or(NOT in_title AND stem IN ('torvin', 'kelsut')),
        '@title:kels* @tags:{{brenna | sulto}}':
            bool_or(in_title AND starts_with(term, 'kels')) AND list_has_any(labels, ['brenna', 'sulto']),
        '%velmer% @pub_year:[(2015 +inf] -@tags:{{brenna}}':
            bool_or({edit_distance("term", "'velmer'")} <= 1)
            AND pub_year > 2015 AND NOT list_contains(labels, 'brenna'),
        '@rating:[4.5 5] -(velmar | torvin)':
            rating BETWEEN 4.5 AND 5 AND bool_or(stem IN ('velmar', 'torvin')) IS NOT TRUE
    }})) AS test
    FROM stemmed GROUP BY doc_key, pub_year, rating, labels)
SELECT test.key AS query_text, doc_key FROM tested WHERE test.value
"""

_SEARCHED_TEXTS = ", ".join(
    f"if(coalesce(len(in_fields), 0) = 0 OR list_contains(in_fields, '{name}'), {name}, '')"
    for name in ("title", "body")
)

SEARCH_ALL_OPTIONS = f"""
WITH RECURSIVE {ARTICLE_LANGUAGES_CTE},
texts AS (SELECT doc_key, if(l.lang = 'chinese', {segment_han("a.title")}, a.title) AS title,
                 if(l.lang = 'chinese', {segment_han("a.body")}, a.body) AS body
          FROM articles a JOIN languages l USING (doc_key)),
counts AS {counts("texts")},
searches AS (
    SELECT s.*, suffixes, list_contains(flags, 'VERBATIM') IS TRUE AS verbatim, l.lang = 'chinese' AS in_chinese,
           if(in_chinese, {segment_han("query_text")}, query_text) AS cut_text
    FROM saved_searches s
    JOIN stem_rules l ON l.lang = if(trim(coalesce(s.lang, ''), ' ') = '', 'english', {language("s.lang")})
    WHERE coalesce(expander, '') IN ('', 'synonyms') AND coalesce(scorer, '') IN ('', 'tfidf', 'bm25', 'hamming')
      AND coalesce(sort_field, 'title') IN ('title', 'body', 'tags', 'publisher', 'pub_year', 'rating')
      AND coalesce(page_offset, 0) >= 0 AND coalesce(page_size, 0) >= 0),
asked AS (
    SELECT search_id, verbatim, expander, term AS word, {stem("term", "suffixes")} AS stem,
           row_number() OVER (PARTITION BY search_id ORDER BY pos) AS word_no,
           count(*) OVER (PARTITION BY search_id) AS k
    FROM {tokens("searches", "cut_text", NO_STOP_WORDS_SQL, "search_id")} JOIN searches USING (search_id)
    WHERE list_contains(flags, 'NOSTOPWORDS') OR term NOT IN (SELECT word FROM stop_words)),
occurrences AS (SELECT t.*, {stem("term", "suffixes")} AS doc_stem
                FROM {tokens("texts")} t JOIN languages USING (doc_key)),
found AS (
    SELECT DISTINCT search_id, word_no, k, doc_key, field_name, term, pos
    FROM (SELECT a.*, o.* FROM asked a JOIN occurrences o ON term = word
          UNION ALL SELECT a.*, o.* FROM asked a JOIN occurrences o ON doc_stem = stem
                    WHERE NOT verbatim AND coalesce(expander, '') = ''
          UNION ALL SELECT a.*, o.* FROM asked a JOIN synonyms y ON lower(y.term) = word
                    JOIN occurrences o ON o.term = lower(expansion) WHERE NOT verbatim AND expander = 'synonyms')
    JOIN searches USING (search_id) WHERE coalesce(len(in_fields), 0) = 0 OR list_contains(in_fields, field_name)),
steps AS (
    SELECT search_id, doc_key, field_name, k, word_no, pos AS first_pos, pos AS last_pos FROM found WHERE word_no = 1
    UNION ALL
    SELECT search_id, doc_key, field_name, s.k, f.word_no, first_pos, min(f.pos)
    FROM steps s JOIN found f USING (search_id, doc_key, field_name)
    WHERE f.word_no = s.word_no + 1 AND f.pos > last_pos GROUP BY ALL),
gaps AS (SELECT search_id, doc_key, min(last_pos - first_pos - (k - 1)) AS gap
         FROM steps WHERE word_no = k GROUP BY ALL),
relevance AS (
    SELECT search_id, doc_key, sum(wtf * idf / maxtf) AS tfidf,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * wtf * 2.2 / (wtf + 1.2 * (0.25 + 0.75 * doc_len / mean))) AS bm25
    FROM (SELECT search_id, doc_key, term, sum(if(field_name = 'title', 2, 1))::DOUBLE AS wtf
          FROM (SELECT DISTINCT search_id, doc_key, field_name, term, pos FROM found) GROUP BY ALL)
    JOIN counts USING (doc_key, term), (SELECT count(*) AS n, (SELECT sum(tf) FROM counts) / n AS mean FROM articles)
    GROUP BY ALL),
matching AS (
    SELECT search_id, doc_key FROM found GROUP BY search_id, doc_key, k HAVING count(DISTINCT word_no) = k
    UNION ALL SELECT search_id, doc_key FROM searches, articles WHERE coalesce(query_text, '') = ''),
excluded AS (SELECT search_id, doc_key
             FROM {tokens("searches", "exclude_text", key="search_id")} JOIN counts USING (term)),
hits AS (
    SELECT search_id, doc_key, sort_desc IS TRUE AS down, coalesce(page_offset, 0) AS skipped,
           coalesce(page_size, 10) AS wanted, map_from_entries({returned_fields("a")}) AS content,
           if(isnan(doc_rank), 1, least(1, greatest(0, coalesce(doc_rank, 1)))) AS used_rank,
           coalesce(CASE scorer WHEN 'hamming' THEN 1 / (1 + {hamming_distance("s.payload", "a.payload")})
                                WHEN 'bm25' THEN used_rank * bm25 ELSE used_rank * tfidf END, 0) AS score,
           CASE WHEN sort_field = 'pub_year' THEN pub_year
                WHEN sort_field = 'rating' AND NOT isnan(rating) THEN rating
                WHEN sort_field IS NULL THEN round(score, 6) * if(down, 1, -1) END AS num,
           CASE sort_field WHEN 'title' THEN title WHEN 'body' THEN body WHEN 'tags' THEN tags
                           WHEN 'publisher' THEN publisher END AS txt
    FROM matching ANTI JOIN excluded USING (search_id, doc_key)
    JOIN searches s USING (search_id) JOIN articles a USING (doc_key)
    LEFT JOIN gaps USING (search_id, doc_key) LEFT JOIN relevance USING (search_id, doc_key)
    WHERE (slop IS NULL OR coalesce(query_text, '') = '' OR gap <= slop) AND {passes_filters()}
      AND (len({normalized_tags("any_tags")}) = 0 OR list_has_any({normalized_tags("any_tags")}, {tags("tags")}))
      AND (NOT in_chinese OR {contains_han_runs(f"concat_ws(' ', {_SEARCHED_TEXTS})", "query_text")})
      AND (coalesce(len(in_keys), 0) = 0 OR list_contains(in_keys, doc_key)))
SELECT search_id,
       if(down, row_number() OVER (PARTITION BY search_id ORDER BY num DESC NULLS LAST, txt DESC NULLS LAST, doc_key),
          row_number() OVER (PARTITION BY search_id ORDER BY num NULLS LAST, txt NULLS LAST, doc_key)) AS place,
       doc_key, score, count(*) OVER (PARTITION BY search_id) AS total, content
FROM hits QUALIFY place > skipped AND place - skipped <= wanted
"""

HIGHLIGHT = f"""
SELECT doc_key, {highlight_terms("title", _VELMAR_FORMS)} AS title, {highlight_terms("body", _VELMAR_FORMS)} AS body
FROM articles a WHERE list_has_any({words("concat_ws(' ', a.title, a.body)")}, {_VELMAR_FORMS})
"""


def _summary_ctes(source: str) -> str:
    """Return CTEs that add ``summary`` and ``n_fragments`` to a relation with ``body`` and ``terms`` columns."""
    return f"""
    located AS (SELECT *, list_filter(range(1, len(ws) + 1), lambda i: list_has_any({words("ws[i]")}, terms)) AS spots
                FROM (SELECT *, {split_on_whitespace("body")} AS ws FROM {source})),
    one AS (SELECT *, spots[1] AS p1 FROM located),
    two AS (SELECT *, list_filter(spots, lambda p: p > p1 + 10)[1] AS p2 FROM one),
    three AS (SELECT *, list_filter(spots, lambda p: p > p2 + 10)[1] AS p3 FROM two),
    summaries AS (
        SELECT *, list_count([p1, p2, p3])::INT AS n_fragments,
               CASE WHEN ws IS NULL THEN NULL
                    WHEN p1 IS NULL THEN coalesce(array_to_string(ws[1:20], ' '), '')
                    ELSE concat_ws('...', array_to_string(ws[greatest(p1 - 10, 1):p1 + 10], ' '),
                                   array_to_string(ws[greatest(p2 - 10, p1 + 11):p2 + 10], ' '),
                                   array_to_string(ws[greatest(p3 - 10, p2 + 11):p3 + 10], ' ')) END AS summary
        FROM three)"""


SUMMARIZE = f"""
WITH hits AS (SELECT doc_key, body, ['velmar', 'torvin'] AS terms FROM articles
              WHERE list_has_any({words("concat_ws(' ', title, body)")}, terms)),
{_summary_ctes("hits")}
SELECT doc_key, summary, n_fragments FROM summaries
"""

SEARCH_SNIPPETS = f"""
WITH {ENGLISH_SUFFIXES_CTE},
q AS (SELECT *, count(*) OVER (PARTITION BY search_id) AS n_stems
      FROM (SELECT DISTINCT search_id, {stem("term", "suffixes")} AS stem FROM {query_terms()}, english)),
c AS (SELECT *, {stem("term", "suffixes")} AS stem FROM {counts()}, english),
hits AS (SELECT search_id, doc_key, list(term) AS terms, sum((2 * in_title + in_body) * idf / maxtf) AS score
         FROM q JOIN c USING (stem) GROUP BY search_id, doc_key, n_stems HAVING count(DISTINCT stem) = n_stems
         UNION ALL SELECT search_id, doc_key, [], 0 FROM saved_searches, articles WHERE coalesce(query_text, '') = ''),
pages AS (FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY {SCORE_ORDER}) AS place FROM hits)
          JOIN articles USING (doc_key) WHERE place <= 10),
{_summary_ctes("pages")}
SELECT search_id, place, doc_key, {highlight_terms("title", "terms")} AS title, {highlight_terms("summary", "terms")} AS summary
FROM summaries
"""

SEARCH_STYLED_BATCH = f"""
WITH RECURSIVE counts AS {counts()}, asked AS {query_terms("styled_searches")},
pages AS (SELECT search_id, doc_key,
                 (row_number() OVER (PARTITION BY search_id ORDER BY pub_year DESC NULLS LAST, doc_key))::INT AS place
          FROM {hits()} JOIN articles USING (doc_key) QUALIFY place <= 10),
analyzed AS MATERIALIZED (
    SELECT *, list_transform(ws, lambda w: {words("w")}) AS held
    FROM (SELECT *, {split_on_whitespace("text")} AS ws
          FROM (SELECT doc_key, unnest(['title', 'body']) AS name, unnest([title, body]) AS text FROM articles))),
spotted AS (
    SELECT search_id, doc_key, name, list(DISTINCT spot ORDER BY spot) AS spots
    FROM (SELECT doc_key, name, spot, unnest(terms) AS term
          FROM (SELECT doc_key, name, unnest(held) AS terms, generate_subscripts(held, 1) AS spot FROM analyzed))
    JOIN asked USING (term) JOIN pages USING (search_id, doc_key) GROUP BY ALL),
texts AS MATERIALIZED (
    SELECT *, if(cut.max_fragments > 0, cut.max_fragments, 3) AS most,
           if(cut.context_words > 0, cut.context_words, 20)::BIGINT AS context,
           if(mark.open_tag <> '' AND mark.close_tag <> '', [mark.open_tag, mark.close_tag], ['<b>', '</b>']) AS marks
    FROM pages JOIN analyzed USING (doc_key) LEFT JOIN spotted USING (search_id, doc_key, name)
    JOIN (SELECT search_id, highlight AS mark, "summarize" AS cut FROM styled_searches) USING (search_id)
    JOIN (SELECT search_id, list(term) AS terms FROM asked GROUP BY ALL) USING (search_id)),
fragments AS (
    SELECT search_id, place, name, 0 AS n, 0::BIGINT AS first_word, 0::BIGINT AS last_word FROM texts
    UNION ALL
    SELECT search_id, place, name, n + 1, greatest(spot - context // 2, last_word + 1), spot + context // 2
    FROM (SELECT *, list_filter(spots, lambda p: p > last_word)[1] AS spot
          FROM fragments JOIN texts USING (search_id, place, name))
    WHERE n < most AND spot IS NOT NULL),
shortened AS (
    SELECT *, list_transform(spans, lambda span: array_to_string(ws[span[1]:span[2]], ' ')) AS excerpts,
           CASE WHEN text IS NULL OR cut IS NULL THEN text
                WHEN len(cut.field_names) > 0 AND NOT list_contains(cut.field_names, name) THEN text
                WHEN spans IS NULL THEN coalesce(array_to_string(ws[1:context], ' '), '')
                ELSE list_reduce(excerpts, lambda a, b: a || if(cut.separator <> '', cut.separator, '...') || b)
           END AS short
    FROM texts LEFT JOIN (SELECT search_id, place, name, list([first_word, last_word] ORDER BY n) AS spans
                          FROM fragments WHERE n > 0 GROUP BY ALL) USING (search_id, place, name)),
shown AS (
    SELECT *, if(mark IS NULL OR (len(mark.field_names) > 0 AND NOT list_contains(mark.field_names, name)), short,
                 {highlight_terms("short", "terms", "marks[1]", "marks[2]")}) AS result
    FROM shortened)
SELECT search_id, place, doc_key, max(result) FILTER (name = 'title') AS title,
       max(result) FILTER (name = 'body') AS body
FROM shown GROUP BY ALL
"""

SEARCH_INTO_MODEL = f"""
WITH {UPDATED_KEYSPACE_CTES},
offers AS (SELECT doc_key, map(list(field_name), list(field_value)) AS doc, try_cast(doc['price'] AS DOUBLE) AS number
           FROM written WHERE starts_with(doc_key, 'offer:') GROUP BY doc_key),
live AS (SELECT *, if(regexp_full_match(doc['price'], '{NUMERAL_PATTERN}') AND isfinite(number), number, NULL) AS sort_key
         FROM offers WHERE list_contains({tags("doc['status']")}, 'live'))
SELECT row_number() OVER (ORDER BY sort_key DESC NULLS LAST, doc_key) AS place, doc_key,
       coalesce(doc['title'], '') AS title,
       if(regexp_full_match(lower(doc['price']), '{NUMERAL_PATTERN}|nan|[+-]?inf(inity)?'), number, 0) AS price,
       coalesce(doc['active'][1] IN ('t', '1'), false) AS active, count(*) OVER () AS total
FROM live QUALIFY place <= 10
"""

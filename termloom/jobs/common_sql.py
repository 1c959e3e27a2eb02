"""DuckDB SQL fragments shared by the reference queries.

The SQL is deliberately naive, relying on brute-force cross joins, and shares no logic with the jobs.
"""

STOP_WORDS_SQL = "SELECT word FROM stop_words"
NO_STOP_WORDS_SQL = "''"

NUMERAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

SCORE_ORDER = "round(score, 6) DESC, doc_key"

# The radius of a request's ``geo`` filter, converted to metres.
RADIUS_METRES = """geo.radius * CASE coalesce(geo.unit, '') WHEN '' THEN 1 WHEN 'm' THEN 1 WHEN 'km' THEN 1000
                                                    WHEN 'mi' THEN 1609.344 WHEN 'ft' THEN 0.3048 END"""


def words(text: str) -> str:
    return (
        rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{M}}\p{{N}}_]+')"
    )


def segment_han(text: str) -> str:
    """Return SQL that expands each run of Han characters in the text into unigrams and bigrams."""
    ngram = "run[i] || if(i < length(run), ' ' || run[i:i + 1], '')"
    ngrams = f"list_transform(range(1, length(run) + 1), lambda i: {ngram})"
    runs = rf"regexp_extract_all(array_to_string({words(text)}, ' '), '\p{{Han}}+|[^\p{{Han}} ]+')"
    segment_run = rf"lambda run: if(regexp_matches(run, '\p{{Han}}'), array_to_string({ngrams}, ' '), run)"
    return f"array_to_string(list_transform({runs}, {segment_run}), ' ')"


def contains_han_runs(text: str, query: str) -> str:
    runs = rf"regexp_extract_all(coalesce({query}, ''), '\p{{Han}}{{3,}}')"
    return f"len(list_filter({runs}, lambda run: NOT contains({text}, run))) = 0"


def tags(text: str, separator: str = ",") -> str:
    return normalized_tags(f"string_split({text}, '{separator}')")


def normalized_tags(tag_list: str) -> str:
    cleaned = f"list_transform(coalesce({tag_list}, []), lambda t: lower(trim(t, ' ')))"
    return f"list_distinct(list_filter({cleaned}, lambda t: t <> ''))"


def tokens(
    source: str = "articles",
    fields: str = "title body",
    stop: str = STOP_WORDS_SQL,
    key: str = "doc_key",
) -> str:
    """Return a subquery of ``key, field_name, term, pos``."""
    field_words = " UNION ALL ".join(
        f"SELECT {key}, '{field}' AS field_name, {words(field)} AS words FROM {source}"
        for field in fields.split()
    )
    return f"""(
        SELECT {key}, field_name, term, row_number() OVER (PARTITION BY {key}, field_name ORDER BY n) - 1 AS pos
        FROM (SELECT {key}, field_name, unnest(words) AS term, generate_subscripts(words, 1) AS n FROM ({field_words}))
        WHERE term NOT IN ({stop}))"""


def counts(
    source: str = "articles", fields: str = "title body", stop: str = STOP_WORDS_SQL
) -> str:
    """Return a subquery of counts, ``df``, ``maxtf``, ``idf`` and TF-IDF ``weight`` per document and term."""
    return f"""(
        SELECT *, log2(1 + n_docs / df) AS idf, tf * idf / maxtf AS weight
        FROM (
            SELECT doc_key, term, count(*) AS tf, (SELECT count(*) FROM {source}) AS n_docs,
                   count(*) FILTER (field_name = 'title') AS in_title,
                   count(*) FILTER (field_name = 'body') AS in_body,
                   count(*) OVER (PARTITION BY term) AS df,
                   max(count(*)) OVER (PARTITION BY doc_key) AS maxtf,
                   sum(count(*)) OVER (PARTITION BY doc_key)::BIGINT AS doc_len
            FROM {tokens(source, fields, stop)} GROUP BY doc_key, term))"""


def query_terms(
    source: str = "saved_searches", key: str = "search_id", stop: str = STOP_WORDS_SQL
) -> str:
    """Return a subquery of ``key, term, n_terms`` for the distinct terms of each ``query_text``."""
    return f"""(
        SELECT {key}, term, count(*) OVER (PARTITION BY {key}) AS n_terms
        FROM {tokens(source, "query_text", stop, key)} GROUP BY {key}, term)"""


def hits(counts_table: str = "counts", key: str = "search_id") -> str:
    """Return a subquery of ``key, doc_key, score`` for documents containing all of a query's terms in ``asked``."""
    return f"""(
        SELECT {key}, doc_key, sum(weight) AS score FROM asked JOIN {counts_table} USING (term)
        GROUP BY {key}, doc_key, n_terms HAVING count(*) = n_terms)"""


def stem(term: str, suffixes: str) -> str:
    matches = f"list_filter({suffixes}, lambda s: ends_with({term}, s) AND length({term}) - length(s) >= 3)"
    return f"left({term}, length({term}) - coalesce(list_max(list_transform({matches}, lambda s: length(s))), 0))"


def language(label: str) -> str:
    return f"(SELECT r.lang FROM stem_rules r WHERE lower(trim({label}, ' ')) IN (r.lang, r.iso_code))"


def edit_distance(a: str, b: str) -> str:
    """Return SQL for Levenshtein distance in code points. DuckDB counts bytes, so text is mapped to ASCII first."""
    alphabet = (
        f"array_to_string(list_sort(list_distinct(string_split({a} || {b}, ''))), '')"
    )
    ascii_chars = (
        "array_to_string(list_transform(range(1, 128), lambda n: chr(n::INT)), '')"
    )
    return f"""CASE WHEN strlen({a} || {b}) = length({a} || {b}) THEN levenshtein({a}, {b})
        ELSE levenshtein(translate({a}, {alphabet}, {ascii_chars}), translate({b}, {alphabet}, {ascii_chars})) END"""


def hamming_distance(a: str, b: str) -> str:
    return f"""CASE WHEN {a} = {b} THEN 0
        WHEN octet_length({a}) = octet_length({b}) THEN bit_count(xor({a}::BIT, {b}::BIT))::INT END"""


def highlight_terms(
    text: str, terms: str, open_tag: str = "'<b>'", close_tag: str = "'</b>'"
) -> str:
    parts = rf"regexp_extract_all({text}, '[\p{{L}}\p{{M}}\p{{N}}_]+|[^\p{{L}}\p{{M}}\p{{N}}_]+')"
    tagged_part = f"{open_tag} || p || {close_tag}"
    highlighted = f"list_transform({parts}, lambda p: if(list_contains({terms}, lower(p)), {tagged_part}, p))"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce(array_to_string({highlighted}, ''), '') END"


def split_on_whitespace(text: str) -> str:
    return rf"regexp_extract_all({text}, '[^ \t\n\v\f\r]+')"


def point(text: str) -> str:
    """Return SQL that parses text into a struct of ``lon`` and ``lat``, or null if it is invalid."""
    lon, lat = (
        f"try_cast(trim(split_part({text}, ',', {n})) AS DOUBLE)" for n in (1, 2)
    )
    return f"""CASE WHEN regexp_full_match({text}, ' *{NUMERAL_PATTERN} *, *{NUMERAL_PATTERN} *')
        AND abs({lon}) <= 180 AND abs({lat}) <= 90 THEN {{'lon': {lon}, 'lat': {lat}}} END"""


def haversine_distance(a: str, b: str) -> str:
    """Return SQL for the haversine distance in metres between two rows or structs with ``lon`` and ``lat``."""
    return f"""(2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians({a}.lat - {b}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({a}.lon - {b}.lon) / 2), 2)))))"""


def passes_filters(closed: bool = False) -> str:
    """Return a predicate that is true if an article passes all ``filters`` of a saved search."""
    value = (
        "CASE f.field_name WHEN 'pub_year' THEN pub_year WHEN 'rating' THEN rating END"
    )
    low = "coalesce(f.min_value, '-inf'::DOUBLE)"
    high = "coalesce(f.max_value, 'inf'::DOUBLE)"
    in_range = f"""NOT (isnan({value}) OR isnan({low}) OR isnan({high})) AND {value} BETWEEN {low} AND {high}
        AND ({closed} OR f.is_exclusive IS NOT TRUE OR {value} NOT IN ({low}, {high}))"""
    return f"coalesce(len(list_filter(filters, lambda f: ({in_range}) IS NOT TRUE)), 0) = 0"


def returned_fields(article: str) -> str:
    """Return SQL for the key-value entries of the article fields selected by a saved search's ``return_fields``."""
    names = ("author", "body", "lang", "publisher", "sections", "tags", "title")
    entries = ", ".join(
        f"{{'key': '{name}', 'value': {article}.{name}}}" for name in names
    )
    is_requested = (
        "coalesce(len(return_fields), 0) = 0 OR list_contains(return_fields, e.key)"
    )
    return (
        f"list_filter([{entries}], lambda e: e.value IS NOT NULL AND ({is_requested}))"
    )


def posts(fields: str) -> str:
    """Return a subquery of ``doc_key, title, body`` for the posts in a keyspace."""
    return f"""(
        SELECT doc_key, max(field_value) FILTER (field_name = 'title') AS title,
               max(field_value) FILTER (field_name = 'body') AS body
        FROM {fields} WHERE starts_with(doc_key, 'post:') GROUP BY doc_key)"""


def postings(source: str) -> str:
    return f"""
        SELECT term, doc_key, field_name, count(*) AS tf, list(pos::INT ORDER BY pos) AS positions
        FROM {tokens(source)} GROUP BY ALL"""


# Common table expressions for use in a WITH clause.

SAVED_SEARCH_HITS_CTES = (
    f"counts AS {counts()}, asked AS {query_terms()}, hits AS {hits()}"
)

LOGGED_HITS_CTES = f"""
    requests AS (SELECT DISTINCT request_id, query_text, coalesce(page_offset, 0)::BIGINT AS page_offset,
                        coalesce(page_size, 10)::BIGINT AS page_size
                 FROM search_requests WHERE index_name = 'articles'),
    counts AS {counts()}, asked AS {query_terms("requests", "request_id")}, hits AS {hits(key="request_id")},
    ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {SCORE_ORDER}) AS place,
                      count(*) OVER (PARTITION BY request_id) AS total FROM hits)"""

ENGLISH_SUFFIXES_CTE = (
    "english AS (SELECT suffixes FROM stem_rules WHERE lang = 'english')"
)

ARTICLE_LANGUAGES_CTE = f"""
    languages AS (SELECT doc_key, lang, suffixes
                  FROM (SELECT doc_key, coalesce({language("a.lang")}, 'english') AS lang FROM articles a)
                  JOIN stem_rules USING (lang))"""

CITY_POINTS_CTE = f"""
    places AS (SELECT *, p.lon, p.lat FROM (SELECT *, {point("lon_lat")} AS p FROM cities) WHERE p IS NOT NULL)"""


def index_coverage_ctes(fields: str) -> str:
    """Return CTEs that pair index specs with the documents of a keyspace.

    ``keyed`` matches on key prefixes only; ``covered`` also applies each spec's field filter.
    """
    return f"""
    keyed AS (SELECT s.*, doc_key FROM index_specs s, (SELECT DISTINCT doc_key FROM {fields})
              WHERE coalesce(len(prefixes), 0) = 0
                 OR len(list_filter(prefixes, lambda p: starts_with(doc_key, p))) > 0),
    covered AS (SELECT k.* FROM keyed k LEFT JOIN {fields} f ON f.doc_key = k.doc_key AND f.field_name = filter_field
                WHERE filter_field IS NULL OR if(filter_field = '__key', k.doc_key, f.field_value) = filter_value)"""


UPDATED_KEYSPACE_CTES = """
    puts AS (SELECT DISTINCT seq, doc_key, override, pairs FROM doc_writes
             WHERE op IN ('put', 'add') AND doc_key <> '' AND pairs IS NOT NULL),
    clears AS (SELECT seq, doc_key FROM doc_writes WHERE op = 'delete'
               UNION SELECT seq, doc_key FROM puts WHERE override),
    given AS (SELECT seq, n, doc_key, pair.field_name, pair.field_value
              FROM (SELECT seq, doc_key, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS n FROM puts)
              WHERE pair.field_name IS NOT NULL AND pair.field_value IS NOT NULL),
    written AS (
        SELECT doc_key, field_name, field_value
        FROM (FROM (FROM given UNION ALL BY NAME FROM hash_fields)
              QUALIFY row_number() OVER (PARTITION BY doc_key, field_name ORDER BY seq DESC NULLS LAST, n DESC) = 1) f
        WHERE NOT EXISTS (FROM clears c WHERE c.doc_key = f.doc_key AND (f.seq IS NULL OR c.seq > f.seq)))"""

CITY_FIELDS = ("city_name", "tags", "population", "lon_lat", "capital")
HAS_CITY_FIELD = " OR ".join(f"{name} IS NOT NULL" for name in CITY_FIELDS)

MERGED_CITIES_CTES = f"""
    accepted AS (SELECT DISTINCT record_id, doc_key, city FROM city_records WHERE doc_key <> '' AND city IS NOT NULL),
    latest AS (SELECT doc_key, max(record_id) AS last_record_id,
                      {", ".join(f"arg_max(city.{name}, record_id) AS {name}" for name in CITY_FIELDS)}
               FROM accepted GROUP BY doc_key),
    merged AS (FROM (SELECT doc_key, {", ".join(f"coalesce(l.{name}, c.{name}) AS {name}" for name in CITY_FIELDS)},
                            last_record_id
                     FROM cities c FULL JOIN latest l USING (doc_key))
               WHERE {HAS_CITY_FIELD})"""

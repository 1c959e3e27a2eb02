"""Query expanders, which map a query word to additional index terms. The number of expansions is never capped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
)

from termloom.functions.expressions import any_of
from termloom.index import Index
from termloom.operators.edit_distance import lookup_terms_within, find_terms_within
from termloom.operators.forms import build_phonetic_forms, with_phonetic_codes
from termloom.operators.joins import lookup_join, union_by_name
from termloom.operators.matching import Expander
from termloom.sources.scratch import measure
from termloom.sources.selection import RangeFilter
from termloom.spec import IndexSpec, Text

DEFAULT_QUERY_LANGUAGE = "english"

# Number of hops between checkpoints when traversing the synonym graph.
_HOPS_PER_STEP = 4

# Maximum number of prefixes to push down to the vocabulary scan.
_PUSHDOWN_PREFIXES = 32


def default_expanders(spec: IndexSpec) -> list[Expander]:
    """Return the expanders for a non-verbatim search: stemming, plus phonetic matching if any field is phonetic."""
    return (
        [expand_stems, sounds]
        if any(field.phonetic for field in spec.searchable(Text))
        else [expand_stems]
    )


def conditional_expander(condition: str | Column, expander: Expander) -> Expander:
    """Apply an expander only to the query words that satisfy ``condition``."""
    return lambda index, words: expander(index, words.filter(condition))


def expand_stems(index: Index, words: DataFrame) -> DataFrame:
    """Expand each word to terms whose stem in the document's language equals the word's stem in the query's language.

    Any such term is the stem plus a known suffix, so the candidates are generated without reading
    the vocabulary and can be pushed down to the postings scan.
    """
    spec, analyzer = index.spec, index.spec.analyzer
    query_language = (
        col("lang") if "lang" in words.columns else lit(DEFAULT_QUERY_LANGUAGE)
    )
    languages = (
        analyzer.languages
        if spec.language_field
        else [analyzer.language(spec.language)]
    )
    suffixes = sorted(
        {"", *(suffix for language in languages for suffix in language.suffixes)}
    )
    candidates = (
        words.withColumn("stem", analyzer.stem(col("word"), query_language))
        .withColumn("term", explode(lit(suffixes)))
        .withColumn("term", concat("stem", "term"))
    )
    if len(languages) == 1:
        candidates = candidates.filter(
            languages[0].stem(col("term")) == col("stem")
        ).drop("stem")
    return _restrict_to_fields(
        candidates, [field.stemmed for field in spec.searchable(Text)]
    )


def sounds(index: Index, words: DataFrame) -> DataFrame:
    """Expand each word to terms with the same Double Metaphone code, restricted to phonetic fields."""
    phonetic_mask = [bool(field.phonetic) for field in index.spec.searchable(Text)]
    word_codes = with_phonetic_codes(_distinct_words(words), "word")
    if index.paths and any(phonetic_mask):
        terms = index.paths.forms(word_codes)
    else:
        terms = build_phonetic_forms(index.vocabulary(), [index.spec])
    matches = lookup_join(terms, word_codes, ["form", "sound"], salt_by="term")
    return _restrict_to_fields(
        _expand(words, matches.select("word", "term")), phonetic_mask
    )


def completions(index: Index, words: DataFrame) -> DataFrame:
    """Expand each word to terms that start with it. Terms are truncated to each word length to allow an equi-join."""
    prefixes = measure(_distinct_words(words), lengths=collect_set(length("word")))
    lengths = lit(sorted(prefixes.figures["lengths"])).cast("array<int>")
    terms = (
        index.vocabulary(RangeFilter.of_prefixes("term", prefixes.frame))
        if index.paths
        else index.terms
    )
    if prefixes.n_rows <= _PUSHDOWN_PREFIXES:
        terms = terms.filter(
            any_of(col("term").startswith(row.word) for row in prefixes.frame.collect())
        )
    term_prefixes = (
        terms.withColumn("size", explode(lengths))
        .filter("size < length(term)")
        .selectExpr("left(term, size) AS word", "term")
    )
    return _expand(
        words, lookup_join(term_prefixes, prefixes, "word", "left_semi", salt_by="term")
    )


def misspellings(max_distance: int = 1) -> Expander:
    """Build a fuzzy expander for terms within ``max_distance`` of the word. The cost is the Levenshtein distance."""

    def expand(index: Index, words: DataFrame) -> DataFrame:
        if index.paths and 0 < max_distance <= index.spec.typos:
            matches = lookup_terms_within(
                words, index.paths.forms, index.spec.typos, max_distance
            )
        else:
            matches = find_terms_within(words, index.terms, max_distance)
        return _expand(words, matches.withColumnRenamed("distance", "cost"))

    return expand


def synonyms(table: DataFrame) -> Expander:
    """Build a single-hop, one-way synonym expander from a ``term, expansion`` table."""
    return lambda _, words: _expand(
        words,
        _build_edges(table).selectExpr(
            "term AS word", "expansion AS term", "1 AS cost"
        ),
    )


def transitive_synonym_expander(table: DataFrame) -> Expander:
    """Build an expander for all terms reachable through a ``term, expansion`` table. The cost is the minimum hop count."""
    return lambda _, words: _expand(
        words, _find_reachable_terms(_distinct_words(words), _build_edges(table))
    )


def shared_form_expander(table: DataFrame) -> Expander:
    """Build an expander for terms that share a form with the word in a ``term, form`` table, such as a stem dictionary."""

    def expand(_: Index, words: DataFrame) -> DataFrame:
        forms = table.selectExpr("lower(term) AS term", "form")
        word_forms = forms.withColumnRenamed("term", "word").join(
            _distinct_words(words), "word", "left_semi"
        )
        return _expand(
            words, lookup_join(forms, word_forms, "form", salt_by="term").drop("form")
        )

    return expand


def _distinct_words(words: DataFrame) -> DataFrame:
    return words.select("word").distinct()


def _expand(words: DataFrame, expansions: DataFrame) -> DataFrame:
    return lookup_join(words, expansions, "word", salt_by="query_id")


def _restrict_to_fields(expansions: DataFrame, field_mask: Sequence[bool]) -> DataFrame:
    if all(field_mask):
        return expansions
    fields = lit([i for i, is_allowed in enumerate(field_mask) if is_allowed]).cast(
        "array<int>"
    )
    if "fields" in expansions.columns:
        fields = array_intersect(coalesce("fields", fields), fields)
    return expansions.withColumn("fields", fields)


def _build_edges(table: DataFrame) -> DataFrame:
    edges = table.selectExpr("lower(term) AS term", "lower(expansion) AS expansion")
    return edges.filter("term != expansion").distinct()


def _find_reachable_terms(words: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from all words at once, until the frontier is empty."""
    edges = measure(edges)
    visited = words.selectExpr("word", "word AS term", "0 AS cost")
    depth = 0
    while True:
        frontiers = [visited.filter(col("cost") == depth)]
        for _ in range(_HOPS_PER_STEP):
            neighbors = lookup_join(frontiers[-1], edges, "term", salt_by="word")
            frontiers.append(
                neighbors.selectExpr(
                    "word", "expansion AS term", "cost + 1 AS cost"
                ).distinct()
            )
        depth += _HOPS_PER_STEP
        min_costs = (
            union_by_name([visited, *frontiers[1:]])
            .groupBy("word", "term")
            .agg(F.min("cost").alias("cost"))
        )
        checkpoint = measure(min_costs, farthest=F.max("cost"))
        visited = checkpoint.frame
        if checkpoint.figures["farthest"] != depth:
            return visited

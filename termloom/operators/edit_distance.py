"""Find the vocabulary terms within a Levenshtein distance of a batch of words, using equi-joins.

Two strings within distance d become equal after at most d deletions from each, so short strings are joined
on their deletion variants (symmetric delete). A long word has too many variants, so it is split into d + 1
segments instead: d edits must leave one segment intact and shifted by at most d. Neither strategy produces
false negatives, and every candidate pair is then verified.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length, levenshtein, xxhash64

from termloom.errors import InvalidRequest
from termloom.operators.joins import lookup_join, bloom_prefilter
from termloom.sources.scratch import measure, repartition_for_output
from termloom.spec import MAX_TYPOS

_MAX_SHORT_WORD_LENGTH = 24
_KEYS_PER_EDIT = 7


def find_terms_within(
    words: DataFrame, vocabulary: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``word, term, distance`` for every pair within ``max_distance``, measured in code points."""
    candidates = lookup_join(
        build_term_keys(vocabulary.select("term"), max_distance),
        _build_word_keys(words, max_distance),
        "key",
        salt_by="term",
    )
    return (
        _filter_by_distance(candidates, max_distance)
        .select("word", "term", "distance")
        .distinct()
    )


def lookup_terms_within(
    words: DataFrame,
    read_forms: Callable[[DataFrame], DataFrame],
    indexed_distance: int,
    max_distance: int,
) -> DataFrame:
    """Like ``find_terms_within``, but use precomputed ``build_term_keys`` rows that ``read_forms`` looks up by ``form``.

    ``indexed_distance`` is the distance the keys were built for and must be at least ``max_distance``.
    """
    word_keys = measure(
        _build_word_keys(words, indexed_distance).withColumnRenamed("key", "form")
    )
    candidates = lookup_join(
        read_forms(word_keys.frame), word_keys, "form", salt_by="term"
    )
    return (
        _filter_by_distance(candidates, max_distance)
        .select("word", "term", "distance")
        .distinct()
    )


def find_closest_terms(
    words: DataFrame, vocabulary: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``word, term, distance, df`` for each word's closest term, if any, breaking ties by highest ``df``.

    Terms that yield the same variant by deletions at the same positions align with a word in the same way, so only
    the most frequent one is compared. This bounds the work per word regardless of vocabulary density.
    """
    word_keys = measure(_build_word_keys(words, max_distance))
    term_keys = build_term_keys(vocabulary.select("term", "df"), max_distance)
    top_terms = (
        bloom_prefilter(term_keys, word_keys, ["key"])
        .groupBy("key", "places")
        .agg(expr("min(struct(-df AS rarity, term, df)) AS best"))
        .select("key", "best.*")
    )
    candidates = _filter_by_distance(
        lookup_join(top_terms, word_keys, "key", salt_by="term", costly=True),
        max_distance,
    )
    closest = candidates.groupBy("word").agg(
        expr("min(struct(distance, rarity, term, df)) AS best")
    )
    return closest.select("word", "best.term", "best.distance", "best.df")


def _filter_by_distance(candidates: DataFrame, max_distance: int) -> DataFrame:
    return candidates.withColumn(
        "distance", levenshtein("word", "term", max_distance)
    ).filter("distance >= 0")


def _build_word_keys(words: DataFrame, max_distance: int) -> DataFrame:
    words = words.select("word").distinct().withColumn("size", length("word"))
    deletion_keys = _generate_deletions(
        words.filter(f"size <= {_MAX_SHORT_WORD_LENGTH}"), "word", max_distance
    )
    segment_keys = _segments(
        words.filter(f"size > {_MAX_SHORT_WORD_LENGTH}"), "word", max_distance, slack=0
    )
    return deletion_keys.select("key", "word").unionByName(
        segment_keys.select("key", "word")
    )


def build_term_keys(vocabulary: DataFrame, max_distance: int) -> DataFrame:
    """Explode each row into every join ``key`` that its ``term`` can share with a word within ``max_distance``."""
    if not 0 <= max_distance <= MAX_TYPOS:
        raise InvalidRequest(f"the edit distance must lie from 0 to {MAX_TYPOS}")
    terms = repartition_for_output(
        vocabulary, "term", vocabulary.count() * _KEYS_PER_EDIT**max_distance
    )
    deletion_keys = _generate_deletions(
        terms.filter(f"length(term) <= {_MAX_SHORT_WORD_LENGTH + max_distance}"),
        "term",
        max_distance,
    )
    word_lengths = expr(
        f"explode(sequence(length(term) - {max_distance}, length(term) + {max_distance}))"
    )
    segment_keys = terms.filter(
        f"length(term) > {_MAX_SHORT_WORD_LENGTH - max_distance}"
    ).withColumn("size", word_lengths)
    segment_keys = _segments(
        segment_keys, "term", max_distance, slack=max_distance
    ).withColumn("places", xxhash64("term"))
    columns = ["key", "places", *vocabulary.columns]
    return deletion_keys.select(*columns).unionByName(segment_keys.select(*columns))


def _generate_deletions(df: DataFrame, text_col: str, max_deletions: int) -> DataFrame:
    """Generate one row per combination of up to ``max_deletions`` deletions, right to left; ``cut`` 0 is a no-op."""
    df = df.selectExpr(
        "*", f"{text_col} AS rest", f"length({text_col}) + 1 AS cut", "0L AS places"
    )
    for _ in range(max_deletions):
        df = df.withColumn(
            "cut", expr("explode(sequence(0, greatest(cut - 1, 0)))")
        ).withColumns(
            {
                "rest": expr(
                    "IF(cut = 0, rest, overlay(rest PLACING '' FROM cut FOR 1))"
                ),
                "places": expr("places * 64 + cut"),
            }
        )
    return df.withColumn("key", xxhash64("rest"))


def _segments(df: DataFrame, text_col: str, max_distance: int, slack: int) -> DataFrame:
    """Generate one row per segment of a ``size``-character word, read from ``text_col`` at each shift up to ``slack``."""
    start, stop = (
        f"int({part} * size DIV {max_distance + 1})" for part in ("part", "(part + 1)")
    )
    return (
        df.withColumn("part", expr(f"explode(sequence(0, {max_distance}))"))
        .withColumn("shift", expr(f"explode(sequence({-slack}, {slack}))"))
        .filter(f"{start} + shift >= 0")
        .withColumn(
            "key",
            expr(
                f"xxhash64(size, part, substr({text_col}, {start} + shift + 1, {stop} - {start}))"
            ),
        )
    )

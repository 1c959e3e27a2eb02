"""Text analysis: tokenization, stop words, languages and stemming. Documents and queries share one analyzer."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    try_element_at,
    when,
)

from termloom.functions.expressions import regex_literal, sql_in, sql_string_literal

# Unicode letters, marks and numbers, and the underscore.
_WORD_CHARS = r"\p{L}\p{M}\p{N}_"
_HAN = r"\p{IsHan}"
_MIN_STEM_LENGTH = 3

CHINESE = "chinese"

# English stop words, used unless an index defines its own list.
DEFAULT_STOP_WORDS = tuple(
    """a an and are as at be but by for if in into is it no not of on or such that the their then there
    these they this to was will with""".split()
)


@dataclass(frozen=True)
class Language:
    """A language's name, ISO 639-1 code, and the suffixes removed by stemming."""

    name: str
    code: str
    suffixes: tuple[str, ...] = ()

    def __post_init__(self):
        object.__setattr__(
            self, "suffixes", tuple(suffix for suffix in self.suffixes if suffix)
        )

    def stem(self, term: Column) -> Column:
        """Strip the longest suffix that leaves a stem of at least three characters."""
        if not self.suffixes:
            return term
        suffix_pattern = "|".join(map(regex_literal, self.suffixes))
        return regexp_replace(
            term, rf"\A(.{{{_MIN_STEM_LENGTH},}}?)(?:{suffix_pattern})\z", "$1"
        )


# Supported languages. Stemming is a no-op for those without suffixes.
DEFAULT_LANGUAGES = (
    Language("arabic", "ar"),
    Language("basque", "eu"),
    Language("catalan", "ca"),
    Language("danish", "da"),
    Language("dutch", "nl"),
    Language("english", "en", ("ing", "ed", "ly", "es", "s")),
    Language("finnish", "fi"),
    Language("french", "fr", ("ement", "ment", "es", "s", "e")),
    Language("german", "de", ("ungen", "ung", "heit", "keit", "en", "er", "e")),
    Language("greek", "el"),
    Language("hungarian", "hu"),
    Language("indonesian", "id"),
    Language("irish", "ga"),
    Language("italian", "it"),
    Language("lithuanian", "lt"),
    Language("nepali", "ne"),
    Language("norwegian", "no"),
    Language("portuguese", "pt"),
    Language("romanian", "ro"),
    Language("russian", "ru"),
    Language("spanish", "es", ("mente", "ción", "es", "os", "as", "s")),
    Language("swedish", "sv"),
    Language("tamil", "ta"),
    Language("turkish", "tr"),
    Language("chinese", "zh"),
)


@dataclass(frozen=True, eq=False)
class WordTokenizer:
    """Tokenizes text as described in ``Analyzer``. ``segments`` enables Han segmentation and may vary per row."""

    stop_words: tuple[str, ...]
    segments: bool | Column = False

    def words(self, text: Column) -> Column:
        """Return all words in order, including stop words. Null text yields an empty array."""
        lowered = lower(coalesce(text, lit("")))
        segmented = self._either(
            regexp_replace(lowered, f"(?=({_HAN}{{2}})?)({_HAN})", " $2 $1 "), lowered
        )
        return regexp_extract_all(segmented, lit(f"[{_WORD_CHARS}]++"), 0)

    def terms(self, text: Column) -> Column:
        """Return the words in order, excluding stop words."""
        return self.without_stop_words(self.words(text))

    def without_stop_words(self, words: Column) -> Column:
        is_term = expr(f"_word -> NOT {sql_in('_word', self.stop_words)}")
        return call_function("filter", words, is_term) if self.stop_words else words

    def han_phrases(self, text: Column) -> Column:
        """Return the terms of each Han run that is too long to be a single term. Hits must match them as a phrase."""
        runs = regexp_extract_all(coalesce(text, lit("")), lit(f"{_HAN}{{3,}}+"), 0)
        return transform(
            self._either(runs, array().cast("array<string>")),
            lambda run: self.terms(run),
        )

    def pieces(self, text: Column) -> Column:
        """Split text into words and delimiters, preserving case. Concatenating them restores the text."""
        patterns = f"{_HAN}|[{_WORD_CHARS}&&[^{_HAN}]]++", f"[{_WORD_CHARS}]++"
        return self._either(
            *(
                regexp_extract_all(text, lit(f"{p}|[^{_WORD_CHARS}]++"), 0)
                for p in patterns
            )
        )

    def _either(self, segmented: Column, unsegmented: Column) -> Column:
        if isinstance(self.segments, Column):
            return when(self.segments, segmented).otherwise(unsegmented)
        return segmented if self.segments else unsegmented


@dataclass(frozen=True)
class Analyzer:
    """Converts text into terms.

    A word is a maximal run of letters, marks, numbers and underscores in the lower-cased text. Accents
    are kept and Unicode is not normalized. A term is a word that is not in ``stop_words``.

    Chinese is written without spaces, so in Chinese documents and queries each run of Han characters is segmented
    into unigrams and bigrams, in reading order. A word of any length can then be matched as a phrase of those
    n-grams, without a dictionary. ``segment_chinese`` forces segmentation on or off for all languages.
    """

    stop_words: tuple[str, ...] = DEFAULT_STOP_WORDS
    languages: tuple[Language, ...] = DEFAULT_LANGUAGES
    segment_chinese: bool | None = None

    def __post_init__(self):
        lowered = {word.lower() for word in self.stop_words if word is not None}
        object.__setattr__(self, "stop_words", tuple(sorted(lowered)))
        object.__setattr__(self, "languages", tuple(self.languages))

    def cutter(self, language_name: str | Column | None = None) -> WordTokenizer:
        """Return the tokenizer for a language."""
        by_language = self.segment_chinese is None
        return WordTokenizer(
            self.stop_words,
            language_name == CHINESE if by_language else self.segment_chinese,
        )

    def words(self, text: Column) -> Column:
        """Return all words of a text whose language is unspecified."""
        return self.cutter().words(text)

    def terms(self, text: Column) -> Column:
        """Return the terms of a text whose language is unspecified."""
        return self.cutter().terms(text)

    def language(self, label: str | None) -> Language | None:
        """Look up a language by name or code, ignoring case and surrounding spaces. Return None if unknown."""
        label = (label or "").strip(" ").lower()
        return next(
            (lang for lang in self.languages if label in (lang.name, lang.code)), None
        )

    def language_name(self, label: Column) -> Column:
        """Resolve a column of names or codes to language names, matching as ``language`` does; null if unknown."""
        name_by_label = {
            key: lang.name for lang in self.languages for key in (lang.code, lang.name)
        }
        entries = ", ".join(
            sql_string_literal(text)
            for entry in name_by_label.items()
            for text in entry
        )
        return try_element_at(expr(f"map({entries})"), lower(trim(label)))

    def stem(self, term: Column, language_name: Column) -> Column:
        """Stem a term using the language in the ``language_name`` column."""
        stem = term
        for lang in self.languages:
            if lang.suffixes:
                stem = when(language_name == lang.name, lang.stem(term)).otherwise(stem)
        return stem

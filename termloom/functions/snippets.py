"""Highlighting and summarization of text based on matched query terms."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from termloom.errors import InvalidRequest
from termloom.functions.expressions import is_non_empty, let
from termloom.functions.text import WordTokenizer


@dataclass(frozen=True)
class Highlight:
    """Options for wrapping matched words in tags. ``fields`` defaults to all returned text fields."""

    fields: tuple[str, ...] = ()
    tags: tuple[str, str] = ("<b>", "</b>")

    def __post_init__(self):
        if len(self.tags) != 2 or not all(self.tags):
            raise InvalidRequest("highlighting needs an opening and a closing tag")

    def apply(self, text: Column, terms: Column, tokenizer: WordTokenizer) -> Column:
        """Wrap each word of ``text`` that is in the array ``terms``. Removing the tags restores the text."""
        return _highlight_terms(text, terms, tokenizer, *map(lit, self.tags))


@dataclass(frozen=True)
class Summarize:
    """Options for reducing text to at most ``fragments`` excerpts, each a match with ``length`` words of context."""

    fields: tuple[str, ...] = ()
    fragments: int = 3
    length: int = 20
    separator: str = "..."

    def __post_init__(self):
        if self.fragments < 1 or self.length < 0:
            raise InvalidRequest(
                "a summary needs at least one fragment and a length of at least 0"
            )

    def apply(
        self,
        text: Column,
        terms: Column,
        tokenizer: WordTokenizer,
        format_fragment: Callable[[Column], Column] = lambda fragment: fragment,
    ) -> Column:
        """Summarize ``text`` as ``struct<text, n_fragments>``, applying ``format_fragment`` to each fragment.

        Words are split on ASCII whitespace, so line breaks are lost. Scanning left to right, each match outside
        the previous fragments starts a new one. If nothing matches, the leading words of the text are returned.
        """
        settings = map(lit, (self.fragments, self.length, self.separator))
        return _summarize_text(text, terms, tokenizer, *settings, format_fragment)


@dataclass(frozen=True)
class SnippetFormatter:
    """Summarizes, then highlights, the fields of a hit. Options that name no fields apply to ``text_fields``."""

    cutter: WordTokenizer
    text_fields: tuple[str, ...]
    highlight: Highlight | None = None
    summarize: Summarize | None = None

    def summarizes(self, name: str) -> bool:
        return name in self._targets(self.summarize)

    def field(self, name: str, value: Column, terms: Column) -> Column:
        """Format one field as a struct of ``text`` and, if the field is summarized, ``n_fragments``."""

        def apply_highlight(text: Column) -> Column:
            return (
                self.highlight.apply(text, terms, self.cutter)
                if name in self._targets(self.highlight)
                else text
            )

        if self.summarizes(name):
            return self.summarize.apply(value, terms, self.cutter, apply_highlight)
        return struct(apply_highlight(value).alias("text"))

    def fields(self, values: Column, terms: Column) -> Column:
        """Format the values of a map of fields."""
        names = sorted({*self._targets(self.highlight), *self._targets(self.summarize)})

        def format_value(key: Column, value: Column) -> Column:
            return coalesce(
                *(
                    when(key == name, self.field(name, value, terms)["text"])
                    for name in names
                ),
                value,
            )

        return transform_values(values, format_value) if names else values

    def _targets(self, option: Highlight | Summarize | None) -> tuple[str, ...]:
        return (option.fields or self.text_fields) if option else ()


def format_with_row_options(
    name: str | Column, text: Column, terms: Column, tokenizer: WordTokenizer
) -> Column:
    """Summarize the field ``name``, then highlight the result (separators included), using per-row options.

    The options come from two columns: ``summarize``, a ``struct<field_names, max_fragments, context_words,
    separator>``, and ``highlight``, a ``struct<field_names, open_tag, close_tag>``. A null struct disables that step,
    and null or empty ``field_names`` selects all fields. Null, empty or non-positive settings fall back to their
    defaults. Custom tags are used only if both are set.
    """

    def is_enabled(option: str) -> Column:
        names = col(f"{option}.field_names")
        return col(option).isNotNull() & (
            ~is_non_empty(names) | array_contains(names, name)
        )

    def get_setting(path: str, condition_template: str, default: int | str) -> Column:
        return when(expr(condition_template.format(path)), col(path)).otherwise(default)

    max_fragments = get_setting(
        "summarize.max_fragments", "{} > 0", Summarize.fragments
    )
    length = get_setting("summarize.context_words", "{} > 0", Summarize.length)
    separator = get_setting("summarize.separator", "{} != ''", Summarize.separator)
    has_tags = "highlight.open_tag != '' AND highlight.close_tag != ''"
    tags = [
        get_setting(f"highlight.{side}_tag", has_tags, tag)
        for side, tag in zip(("open", "close"), Highlight.tags)
    ]

    def apply_highlight(value: Column) -> Column:
        return when(
            is_enabled("highlight"), _highlight_terms(value, terms, tokenizer, *tags)
        ).otherwise(value)

    summary = _summarize_text(
        text,
        terms,
        tokenizer,
        max_fragments,
        length,
        separator,
        lambda fragment: fragment,
    )
    return let(
        when(is_enabled("summarize"), summary["text"]).otherwise(text), apply_highlight
    )


def locate_words(text: Column, tokenizer: WordTokenizer) -> Column:
    """Tokenize text once for reuse across ``first_excerpt`` calls.

    The result is a struct of the whitespace-delimited ``words``, their ``terms``, and each term's word index
    (``word_of``).
    """

    def build_struct(words: Column, terms: Column) -> Column:
        indices = transform(
            terms, lambda word_terms, i: array_repeat(i, array_size(word_terms))
        )
        return struct(
            words.alias("words"),
            flatten(terms).alias("terms"),
            flatten(indices).alias("word_of"),
        )

    def tokenize_words(words: Column) -> Column:
        return let(
            transform(words, lambda word: tokenizer.words(word)),
            lambda terms: build_struct(words, terms),
        )

    return let(_split_on_whitespace(text), tokenize_words)


def first_excerpt(
    tokenized: Column, terms: Column, length: int = Summarize.length
) -> Column:
    """Return a single-fragment summary from the output of ``locate_words``. Much cheaper than ``Summarize``."""
    positions = array_remove(
        transform(terms, lambda term: array_position(tokenized["terms"], term)), 0
    )

    def extract_context(word_index: Column) -> Column:
        start = greatest(word_index - length // 2, lit(0))
        stop = coalesce(word_index + (length // 2 + 1), lit(length))
        return array_join(F.slice(tokenized["words"], start + 1, stop - start), " ")

    return let(
        get(tokenized["word_of"], array_min(positions).cast("int") - 1), extract_context
    )


def _highlight_terms(
    text: Column,
    terms: Column,
    tokenizer: WordTokenizer,
    open_tag: Column,
    close_tag: Column,
) -> Column:
    def highlight_token(token: Column) -> Column:
        is_match = array_contains(terms, lower(token))
        return when(is_match, concat(open_tag, token, close_tag)).otherwise(token)

    return array_join(transform(tokenizer.pieces(text), highlight_token), "")


def _summarize_text(
    text: Column,
    terms: Column,
    tokenizer: WordTokenizer,
    max_fragments: Column,
    length: Column,
    separator: Column,
    format_fragment: Callable[[Column], Column],
) -> Column:
    half_length = shiftright(length, 1)

    def add_span(spans: Column, pos: Column) -> Column:
        prev_stop = coalesce(try_element_at(spans, lit(-1))["stop"], lit(0))
        span = struct(
            greatest(pos - half_length, prev_stop).alias("start"),
            (pos + half_length + 1).alias("stop"),
        )
        starts_fragment = (pos >= prev_stop) & (array_size(spans) < max_fragments)
        return when(starts_fragment, array_append(spans, span)).otherwise(spans)

    def build_summary(words: Column) -> Column:
        def render_span(span: Column) -> Column:
            span_words = F.slice(
                words,
                span["start"] + 1,
                least(span["stop"], array_size(words)) - span["start"],
            )
            return format_fragment(array_join(span_words, " "))

        def render_summary(spans: Column) -> Column:
            fallback = array(struct(lit(0).alias("start"), length.alias("stop")))
            selected = when(array_size(spans) > 0, spans).otherwise(fallback)
            joined = when(
                words.isNotNull(),
                call_function(
                    "array_join", transform(selected, render_span), separator
                ),
            )
            return struct(joined.alias("text"), array_size(spans).alias("n_fragments"))

        positions = transform(
            words, lambda word, i: when(arrays_overlap(tokenizer.words(word), terms), i)
        )
        empty_spans = expr("CAST(array() AS array<struct<start: int, stop: int>>)")
        return aggregate(
            coalesce(array_compact(positions), array()),
            empty_spans,
            add_span,
            render_summary,
        )

    return let(_split_on_whitespace(text), build_summary)


def _split_on_whitespace(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S++"), 0)

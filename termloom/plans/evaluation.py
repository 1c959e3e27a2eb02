"""Evaluate conditions against an index.

Regardless of nesting, the postings for all query words are read once and grouped by document. Each condition
then compiles to one Boolean column over those rows and the document fields. Required predicates are applied
as early as possible: key and field filters are pushed down to the scans, and text filters run right after grouping.
A search with no required word starts from the cheapest access path of a saved index, if one covers all its hits.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    size,
    when,
)

from termloom import settings
from termloom.errors import InvalidRequest
from termloom.functions.expressions import all_of, any_of
from termloom.functions.geo import within
from termloom.functions.values import normalize_tags
from termloom.index import Index
from termloom.operators import expansion
from termloom.operators.joins import lookup_join
from termloom.operators.matching import (
    Expander,
    ResolvedQueries,
    locations,
    match_terms,
    min_phrase_slop,
    count_phrase_occurrences,
)
from termloom.operators.scoring import Hit
from termloom.plans import field_access
from termloom.plans.conditions import (
    AllOf,
    AnyOf,
    Condition,
    Everything,
    Fuzzy,
    HasTag,
    InRange,
    Near,
    Not,
    Phrase,
    Prefix,
    TextCondition,
    Words,
)
from termloom.sources.scratch import local_table
from termloom.spec import Geo, Numeric, Tag, Text

# Prefilter on a required word if it accounts for less than this fraction of the postings for all query words.
_RARE_FRACTION = 1 / 8


@dataclass(frozen=True, kw_only=True)
class MatchOptions:
    """Options that control how query words are matched.

    Attributes:
        in_fields: Restrict matches to these text fields. If empty, search all text fields.
        slop: Require plain words to appear in order, with at most this many intervening words.
        language: The query language, used for stemming. Defaults to English.
        verbatim: Match plain words exactly, without stemming, phonetic matching or the expander.
        keep_stop_words: Keep stop words in the query. A stop word dropped at index time then matches nothing.
        expander: The expander to use for plain words instead of the stemmer.
    """

    in_fields: Sequence[str] = ()
    slop: int | None = None
    language: str | None = None
    verbatim: bool = False
    keep_stop_words: bool = False
    expander: Expander | None = None


class _Word(NamedTuple):
    slot: int
    word: str
    fields: list[int] | None
    how: str
    wanted: bool


class _Test(NamedTuple):
    """A condition compiled to a predicate.

    Attributes:
        column: The predicate as a Boolean column over ``ConditionEvaluation.rows``.
        without_words: Its possible values for a document that matches no query word.
        reads: The named columns over ``docs`` that ``column`` depends on.
        over_docs: The same predicate as a column over ``docs``, if it involves no query words.
        parts: Its child predicates, if it is a conjunction.
        slots: The slots of the query words that it directly requires.
    """

    column: Column
    without_words: frozenset[bool]
    reads: Mapping[str, Column] = {}
    over_docs: Column | None = None
    parts: Sequence["_Test"] = ()
    slots: Sequence[int] = ()

    def conjuncts(self) -> list["_Test"]:
        return [conjunct for part in self.parts for conjunct in part.conjuncts()] or [
            self
        ]


class ConditionEvaluation:
    """Compile conditions against an index. ``required`` conditions filter rows; ``others`` are reported per row.

    Attributes:
        tests: One Boolean column over ``rows()`` for each condition in ``others``.
    """

    def __init__(
        self,
        index: Index,
        required: Sequence[Condition],
        others: Sequence[Condition],
        options: MatchOptions,
    ):
        self._index = index
        self._spec = index.spec
        self._options = options
        self._language = self._spec.analyzer.language(
            options.language or expansion.DEFAULT_QUERY_LANGUAGE
        )
        if self._language is None:
            raise InvalidRequest(f"unsupported language {options.language!r}")
        self._words: list[_Word] = []
        self._expanders: dict[str, list[Expander]] = {}
        self._measures: list[Column] = []
        self._n_field_tests = 0
        self._cuts = self._analyze(
            {
                leaf.text
                for root in (*required, *others)
                for leaf in _iter_text_conditions(root)
            }
        )

        match_none = _Test(lit(False), frozenset({False}))
        self._required = [
            part
            for root in required
            for part in (self._test(root, True) or match_none).conjuncts()
        ]
        self._others = [
            self._test(condition, wanted=True) or match_none for condition in others
        ]
        self.tests = [pred.column for pred in self._others]
        self._whole = AllOf(tuple(required)) if required else AnyOf(tuple(others))

    def rows(
        self,
        hit: Hit,
        columns: Mapping[str, Column],
        keys: Sequence[str] = (),
        **numeric_columns: Column,
    ) -> DataFrame:
        """Return documents with ``matched_terms``, the named columns over ``docs``, and the scorer's inputs.

        Results satisfy the required conditions and are restricted to ``keys``, if given. With no required
        conditions, documents that match no condition may be omitted. ``numeric_columns`` are additional columns that
        depend only on numeric fields, so an access path can supply them.
        """
        pushdown_filters = [
            pred.over_docs for pred in self._required if pred.over_docs is not None
        ]
        index = self._index.showing(keys, pushdown_filters)
        residual = [pred for pred in self._required if pred.over_docs is None]
        content, parsed = {**columns, **hit.doc_columns}, dict(numeric_columns)
        for pred in (*residual, *self._others):
            parsed |= pred.reads

        matched = self._matched_documents(index, hit)
        words_optional = [
            True in pred.without_words for pred in self._required or self._others
        ]
        if not (all(words_optional) if self._required else any(words_optional)):
            matched = matched.filter(
                all_of(pred.column for pred in residual if not pred.reads)
            )
            return index.attach(matched, content | parsed).filter(
                all_of(pred.column for pred in residual if pred.reads)
            )
        docs = None if keys else field_access.candidates(self._index, self._whole)
        if docs is None:
            docs, content, parsed = index.docs, {}, content | parsed
        docs = docs.filter(all_of(pushdown_filters)).select(
            "doc_key", *(column.alias(name) for name, column in parsed.items())
        )
        if self._words:
            docs = lookup_join(docs, matched, "doc_key", "left")
        else:
            # Spark optimizes this join into a projection of null columns.
            docs = docs.join(matched.limit(0), "doc_key", "left")
        return self._index.attach(
            docs.filter(all_of(pred.column for pred in residual)), content
        )

    def _matched_documents(self, index: Index, hit: Hit) -> DataFrame:
        queries = self._queries(index, self._words)
        matches = match_terms(index, queries, with_df=hit.uses_df)
        if rare_word := self._rare_word(index, queries):
            candidate_keys = match_terms(
                index, self._queries(index, [rare_word])
            ).select("doc_key")
            matches = lookup_join(matches, candidate_keys, "doc_key", "left_semi")

        # Negated words affect matching, but are neither scored nor highlighted.
        positive_slots = lit([word.slot for word in self._words if word.wanted]).cast(
            "array<int>"
        )
        is_scored = arrays_overlap("routes.slot", positive_slots)
        return (
            matches.groupBy("doc_key", "n_words")
            .agg(
                expr("flatten(collect_list(routes.slot)) AS slots"),
                collect_list(when(is_scored, col("term"))).alias("matched_terms"),
                *self._measures,
                *hit.aggregates(is_scored),
            )
            .withColumn("n_matched", size(array_intersect("slots", positive_slots)))
        )

    def _queries(self, index: Index, words: Sequence[_Word]) -> ResolvedQueries:
        schema = "slot int, word string, fields array<int>, how string, wanted boolean"
        constants = {
            "query_id": 0,
            "n_words": sum(word.wanted for word in words),
            "lang": self._language.name,
        }
        words_df = local_table(index.spark, words, schema).withColumns(
            {k: lit(v) for k, v in constants.items()}
        )
        if all(word.fields is None for word in words):
            words_df = words_df.drop("fields")
        expanders = [
            expansion.conditional_expander(col("how") == expansion_mode, expander)
            for expansion_mode in dict.fromkeys(word.how for word in words)
            for expander in self._expanders[expansion_mode]
        ]
        return ResolvedQueries(index, words_df, *expanders, repeats=True)

    def _rare_word(self, index: Index, queries: ResolvedQueries) -> _Word | None:
        """Return the rarest required word, if the index size and the word's selectivity justify prefiltering on it."""
        required_slots = [slot for pred in self._required for slot in pred.slots]
        can_prefilter = (
            required_slots and len(self._words) > 1 and index.keeps_vocabulary
        )
        if not can_prefilter or index.n_docs <= settings.KEY_ROWS_PER_TASK.get(
            index.spark
        ):
            return None
        term_stats = lookup_join(index.vocabulary(queries.terms), queries.table, "term")
        by_slot = (
            term_stats.selectExpr("explode(array_distinct(routes.slot)) AS slot", "df")
            .groupBy("slot")
            .sum("df")
        )
        posting_counts = Counter(dict(by_slot.collect()))
        rarest = min(required_slots, key=posting_counts.__getitem__)
        return (
            self._words[rarest]
            if posting_counts[rarest] < _RARE_FRACTION * posting_counts.total()
            else None
        )

    def _analyze(self, texts: set[str]) -> dict[str, Row]:
        """Tokenize the query texts with the same expressions used to tokenize documents."""
        tokenizer = self._spec.query_cutter(self._language.name)
        text = col("text")
        texts_df = local_table(
            self._index.spark, [(query_text,) for query_text in texts], "text string"
        )
        tokens_df = texts_df.select(
            text,
            tokenizer.words(text).alias("words"),
            tokenizer.han_phrases(text).alias("han_phrases"),
        )
        return {row.text: row for row in tokens_df.collect()}

    def _test(self, condition: Condition, wanted: bool) -> _Test | None:
        """Compile a condition to a predicate, or return None if it has no terms and should be ignored."""
        match condition:
            case Everything():
                return _Test(lit(True), frozenset({True}))
            case Not(part):
                pred = self._test(part, not wanted)
                if pred is None:
                    return None
                doc_filter = (
                    None
                    if pred.over_docs is None
                    else _is_false_or_null(pred.over_docs)
                )
                return _Test(
                    _is_false_or_null(pred.column),
                    frozenset(not v for v in pred.without_words),
                    pred.reads,
                    doc_filter,
                )
            case AllOf(parts) | AnyOf(parts):
                predicates = [
                    pred
                    for part in parts
                    if (pred := self._test(part, wanted)) is not None
                ]
                return (
                    _combine_tests(predicates, needs_all=isinstance(condition, AllOf))
                    if predicates
                    else None
                )
            case TextCondition():
                return self._text_test(condition, wanted)
        name = f"_test_{self._n_field_tests}"
        doc_filter = self._field_test(condition)
        self._n_field_tests += 1
        return _Test(
            col(name), frozenset({False, True}), {name: doc_filter}, doc_filter
        )

    def _field_test(self, condition: Condition) -> Column:
        match condition:
            case HasTag(field, tags):
                query_tags = normalize_tags(lit(list(tags)).cast("array<string>"))
                return arrays_overlap(self._index.parsed(field, Tag), query_tags)
            case InRange(field, low, high):
                value = self._index.parsed(field, Numeric)
                meets_lower_bound = (
                    value > low if condition.exclude_low else value >= low
                )
                return meets_lower_bound & (
                    value < high if condition.exclude_high else value <= high
                )
            case Near(field, lon, lat):
                return within(
                    self._index.parsed(field, Geo), lon, lat, condition.metres
                )
        raise InvalidRequest(f"{condition!r} is not a condition")

    def _text_test(self, condition: TextCondition, wanted: bool) -> _Test | None:
        expansion_mode, expanders, slop = self._reading(condition)
        fields = self._field_numbers(condition)
        _, words, han_phrases = self._cuts[condition.text]
        # Prefix and fuzzy words expand to other terms, so keep them even if they are stop words.
        if not (self._options.keep_stop_words or isinstance(condition, Prefix | Fuzzy)):
            words = [
                word for word in words if word not in self._spec.analyzer.stop_words
            ]
        if slop is not None or han_phrases:
            self._measures = [locations(self._spec)]
        if not words:
            return None
        self._expanders[expansion_mode] = expanders
        slots = list(range(len(self._words), len(self._words) + len(words)))
        self._words += [
            _Word(slot, word, fields, expansion_mode, wanted)
            for slot, word in zip(slots, words)
        ]
        is_match = size(array_except(lit(slots), "slots")) == 0
        if slop is not None:
            is_match &= min_phrase_slop(lit(slots)) <= slop
        for terms in filter(None, han_phrases):
            is_match &= (
                count_phrase_occurrences(
                    lit([slots[words.index(term)] for term in terms])
                )
                > 0
            )
        return _Test(is_match, frozenset({False}), slots=slots)

    def _reading(
        self, condition: TextCondition
    ) -> tuple[str, list[Expander], int | None]:
        """Return the expansion mode, expanders and slop for a text condition."""
        options = self._options
        match condition:
            case Phrase():
                return "exact", [], condition.slop
            case Prefix():
                return "prefix", [expansion.completions], None
            case Fuzzy():
                return (
                    f"fuzzy {condition.distance}",
                    [expansion.misspellings(condition.distance)],
                    None,
                )
            case Words() if not options.verbatim:
                expanders = (
                    [options.expander]
                    if options.expander
                    else expansion.default_expanders(self._spec)
                )
                return "expanded", expanders, options.slop
        return "exact", [], options.slop

    def _field_numbers(self, condition: TextCondition) -> list[int] | None:
        restrictions = [
            names for names in (condition.fields, self._options.in_fields) if names
        ]
        if not restrictions:
            return None
        self._spec.require("field_identity")
        allowed = set.intersection(
            *(
                {self._spec.field(name, Text) for name in names}
                for names in restrictions
            )
        )
        return [
            number
            for number, field in enumerate(self._spec.searchable(Text))
            if field in allowed
        ]


def _is_false_or_null(column: Column) -> Column:
    return ~coalesce(column, lit(False))


def _combine_tests(predicates: Sequence[_Test], *, needs_all: bool) -> _Test:
    combine_columns, combine_bools = (all_of, all) if needs_all else (any_of, any)
    can_push_down = all(pred.over_docs is not None for pred in predicates)
    return _Test(
        combine_columns(pred.column for pred in predicates),
        frozenset(
            combine_bools(bound(pred.without_words) for pred in predicates)
            for bound in (min, max)
        ),
        {name: column for pred in predicates for name, column in pred.reads.items()},
        (
            combine_columns(pred.over_docs for pred in predicates)
            if can_push_down
            else None
        ),
        predicates if needs_all else (),
    )


def _iter_text_conditions(condition: Condition) -> Iterator[TextCondition]:
    match condition:
        case TextCondition():
            yield condition
        case Not(part):
            yield from _iter_text_conditions(part)
        case AllOf(parts) | AnyOf(parts):
            for part in parts:
                yield from _iter_text_conditions(part)

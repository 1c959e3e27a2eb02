"""Build the three index tables from documents.

Documents are either typed (one column per field) or untyped (a ``doc`` map column). Both have one row per
``doc_key``.

``docs``
    The indexed documents, with ``_lang``, ``_rank``, ``_payload`` and a parsed column for each tag, numeric and
    geo field. A persisted document can store a ``_digest`` of the indexed values instead of its content.
``postings``
    One row per term and document: ``term, doc_key, tf, field_tf, positions``. ``field_tf`` has one element per
    text field; see ``termloom.functions.positions`` for the encoding of ``positions``. The document-level columns
    ``lang, doc_rank, n_tokens, max_tf`` are denormalized so that ranking needs no join.
``vocabulary``
    One row per term: document frequency ``df``, total term frequency ``tf`` and per-field frequency ``field_tf``.

Postings are computed within each document's row, so indexing shuffles no text and is not skewed by frequent terms.
Functions take a list of index specs and process them all in one pass. With multiple specs, the ``_index``
column identifies the index that each row belongs to.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from functools import partial
from itertools import zip_longest
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    map_entries,
    map_filter,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, MapType, NumericType

from termloom.errors import UnknownField
from termloom.functions.counting import max_term_frequency, term_counts, term_positions
from termloom.functions.expressions import any_of, let, sql_in, quote_identifier
from termloom.functions.geo import parse_point
from termloom.functions.positions import count_in_field, assign_term_positions
from termloom.functions.text import Analyzer, WordTokenizer
from termloom.functions.values import (
    nan_to_null,
    parse_number,
    parse_numeral,
    split_tags,
)
from termloom.spec import Field, Geo, IndexSpec, Numeric, Tag, Text

INDEX_NUMBER = "_index"
DIGEST = "_digest"

_DERIVED_COLUMN = re.compile(
    r"_(index|doc_no|digest|lang|rank|payload|(tag|numeric|geo)_[0-9]+)"
)
_NAMED_FIELD = re.compile(r"\bdoc\['([^'\\]*)'\]")

# Above this many substrings, prefiltering a text costs more than analyzing it.
_MAX_PREFILTER_TERMS = 16

_DIGEST_BYTES = 16
_TEXT_BYTES_PER_POSTING = 8

# The default JSON formats truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def has_type(documents: DataFrame, column: str, data_type: type[DataType]) -> bool:
    return column in documents.columns and isinstance(
        documents.schema[column].dataType, data_type
    )


def is_untyped(documents: DataFrame) -> bool:
    return has_type(documents, "doc", MapType)


def stored(documents: DataFrame, name: str | None) -> Column:
    """Return the stored value of a field, or null if ``name`` is None."""
    if name is None:
        return lit(None).cast("string")
    if is_untyped(documents):
        return col("doc")[name]
    if name not in documents.columns:
        raise UnknownField(f"the documents have no field {name!r}")
    return col(quote_identifier(name))


def stored_columns(docs: DataFrame) -> list[str]:
    """Return the source columns of ``docs``, excluding ``doc_key`` and derived columns."""
    return [
        name
        for name in docs.columns
        if name != "doc_key" and not _DERIVED_COLUMN.fullmatch(name)
    ]


def parsed_column(spec: IndexSpec, field: Field) -> str:
    """Return the name of the ``docs`` column that holds a parsed tag, numeric or geo field."""
    return _parsed_column_name(type(field), spec.declared(type(field)).index(field))


def get_required_fields(specs: Sequence[IndexSpec]) -> list[str] | None:
    """Return the fields that the indexes read from untyped documents, or None if a filter may read any field."""
    names = set()
    for spec in specs:
        if re.search(r"(?i)\bdoc\b", _NAMED_FIELD.sub("", spec.filter or "")):
            return None
        names |= {
            *_declared_field_names(spec),
            *_NAMED_FIELD.findall(spec.filter or ""),
        }
    return sorted(names)


def get_persisted_fields(specs: Sequence[IndexSpec]) -> list[str] | None:
    """Return the fields to persist, or None for all. An index that stores content needs every field."""
    return None if any(spec.content for spec in specs) else get_required_fields(specs)


def has_prefix(spec: IndexSpec) -> Column:
    """Return whether ``doc_key`` starts with one of the index's prefixes; always true if it has none."""
    if not spec.prefixes:
        return lit(True)
    return any_of(
        col("doc_key").startswith(prefix)
        for prefix in spec.prefixes
        if prefix is not None
    )


def belongs_to_index(spec: IndexSpec) -> Column:
    """Return whether a document matches the index's key prefixes and filter."""
    return has_prefix(spec) & expr(spec.filter) if spec.filter else has_prefix(spec)


def assign(documents: DataFrame, specs: Sequence[IndexSpec]) -> DataFrame:
    """Return one row per document and matching index, tagged with the index number."""
    index_numbers = array(
        *(when(belongs_to_index(spec), i) for i, spec in enumerate(specs))
    ).cast("array<int>")
    return documents.withColumn(INDEX_NUMBER, explode(index_numbers)).filter(
        col(INDEX_NUMBER).isNotNull()
    )


def build_docs(documents: DataFrame, specs: Sequence[IndexSpec]) -> DataFrame:
    """Build the ``docs`` table. Malformed values become null, and the rest of the document is still indexed."""
    language_configs = [
        (s.analyzer.languages, s.language_field, s.language) for s in specs
    ]
    rank_configs = [(s.rank_field, s.rank) for s in specs]
    derived_columns = {
        "_lang": _per_index(
            language_configs, lambda config: _language(documents, *config)
        ).cast("string"),
        "_rank": _per_index(
            rank_configs, lambda config: _rank(documents, *config)
        ).cast("double"),
        "_payload": _per_index(
            [s.payload_field for s in specs], partial(stored, documents)
        ).cast("binary"),
    }
    for field_type in (Tag, Numeric, Geo):
        for position, fields in enumerate(
            zip_longest(*(s.declared(field_type) for s in specs))
        ):
            derived_columns[_parsed_column_name(field_type, position)] = _per_index(
                fields, partial(parse_field, documents)
            )
    indexed_docs = (
        documents.filter(belongs_to_index(specs[0]))
        if len(specs) == 1
        else assign(documents, specs)
    )
    return indexed_docs.withColumns(derived_columns)


def digest(docs: DataFrame, specs: Sequence[IndexSpec]) -> Column:
    """Return 128 bits of SHA-256 over a row's content, or over its declared fields if its index stores no content."""

    def hash_fields(names: tuple[str, ...] | None) -> Column:
        if names is None:
            values = {
                name: col(quote_identifier(name))
                for name in sorted(stored_columns(docs))
            }
            values |= (
                {"doc": sort_array(map_entries("doc"))} if is_untyped(docs) else {}
            )
        else:
            values = {
                name: stored(docs, name)
                for name in names
                if is_untyped(docs) or name in docs.columns
            }
        serialized = to_json(
            struct(*(value.alias(name) for name, value in values.items())),
            _TIMESTAMP_FORMAT_OPTIONS,
        )
        return substring(unhex(sha2(serialized, 256)), 1, _DIGEST_BYTES)

    return _per_index(
        [None if spec.content else _declared_field_names(spec) for spec in specs],
        hash_fields,
    )


def parse_field(documents: DataFrame, field: Field | None) -> Column:
    """Parse a tag field as an array, a numeric field as a double, or a geo field as a point."""
    if isinstance(field, Tag):
        return split_tags(stored(documents, field.name).cast("string"), field.separator)
    if isinstance(field, Numeric):
        return _parse_number(documents, field.name, parse_number)
    if isinstance(field, Geo):
        return parse_point(stored(documents, field.name).cast("string"))
    return lit(None)


def drop_stored_fields(docs: DataFrame, specs: Sequence[IndexSpec]) -> DataFrame:
    """Drop all stored fields from the ``docs`` table except the sort fields."""
    sort_fields = sorted({name for spec in specs for name in spec.sort_fields})
    if is_untyped(docs):
        return docs.withColumn(
            "doc", map_filter("doc", lambda name, _: name.isin(sort_fields))
        )
    return docs.drop(
        *(name for name in stored_columns(docs) if name not in sort_fields)
    )


def build_postings(
    docs: DataFrame,
    specs: Sequence[IndexSpec],
    include_terms: Sequence[str] | None = None,
) -> DataFrame:
    """Build the ``postings`` table. For a single index, ``include_terms`` restricts it to the given terms.

    Stop words do not occupy positions. The first spec determines which posting details are stored.
    """
    spec = specs[0]
    fields = _text_fields(docs, specs)
    texts = array(*fields)
    if include_terms is not None:
        docs = docs.filter(_may_contain_terms(texts, include_terms))
    key_columns = [*_index_number_columns(docs), "doc_key"]
    analyzed = _analyze_texts(
        docs.select(*key_columns, "_lang", "_rank", texts.alias("texts")), specs
    )
    postings = (
        _with_term_counts(analyzed, spec, include_terms)
        # With inline(), Spark would infer a filter on the array and analyze every text twice.
        .selectExpr(
            "inline_outer(entries)",
            *key_columns,
            "_lang AS lang",
            "_rank AS doc_rank",
            "n_tokens",
            "max_tf",
        ).filter("term IS NOT NULL")
    )
    if spec.field_identity:
        field_counts = (
            count_in_field(col("positions"), field_index)
            for field_index in range(len(fields))
        )
        postings = postings.withColumn("field_tf", array(*field_counts))
    return prune_posting_details(postings, spec)


def estimate_postings(docs: DataFrame, specs: Sequence[IndexSpec]) -> int:
    """Estimate the number of postings in the largest index from its text size, without analyzing the text."""
    n_bytes = sum(
        zeroifnull(octet_length(text)).cast("long")
        for text in _text_fields(docs, specs)
    )
    sizes = (
        docs.groupBy(*_index_number_columns(docs))
        .agg(F.sum(n_bytes).alias("n_bytes"))
        .collect()
    )
    return max((size.n_bytes for size in sizes), default=0) // _TEXT_BYTES_PER_POSTING


def prune_posting_details(postings: DataFrame, spec: IndexSpec) -> DataFrame:
    """Remove positions, per-field counts and frequencies from the postings where the spec disables them."""
    if not spec.positions:
        postings = postings.drop("positions")
    if not spec.field_identity:
        postings = postings.drop("field_tf")
    if not spec.frequencies:
        postings = postings.withColumns({"tf": lit(1), "max_tf": lit(1)})
        if spec.field_identity:
            postings = postings.withColumn(
                "field_tf", expr("transform(field_tf, n -> least(n, 1))")
            )
    return postings


def build_vocabulary(
    postings: DataFrame,
    specs: Sequence[IndexSpec],
    removed_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the ``vocabulary`` table from postings. With ``removed_counts``, return the net change in each count."""
    signed_counts = count_terms_from_postings(postings).withColumn("sign", lit(1))
    if removed_counts is not None:
        signed_counts = signed_counts.unionByName(
            removed_counts.withColumn("sign", lit(-1)), allowMissingColumns=True
        )
    return merge_vocabularies(signed_counts, specs, sign="sign")


def count_terms_from_postings(postings: DataFrame) -> DataFrame:
    """Convert postings to partial term counts, which ``merge_vocabularies`` aggregates into a vocabulary."""
    return postings.withColumn("df", lit(1))


def count_terms_from_documents(docs: DataFrame, spec: IndexSpec) -> DataFrame:
    """Compute partial term counts directly from text, skipping the sorting and positions that postings need."""
    fields = _text_fields(docs, [spec])
    analyzed = _analyze_texts(
        docs.select("_lang", array(*fields).alias("texts")), [spec]
    )
    # List 0 holds the document's distinct terms; the remaining lists hold the terms to count for each field.
    field_terms_sql = (
        "terms"
        if spec.frequencies
        else "transform(terms, field -> array_distinct(field))"
    )
    term_lists_sql = f"posexplode_outer(concat(array(array_distinct(flatten(terms))), {field_terms_sql})) AS (list, listed)"
    count_exprs = [
        "int(list = 0) AS df",
        "int(list > 0) AS tf" if spec.frequencies else "int(list = 0) AS tf",
    ]
    if spec.field_identity:
        count_exprs.append(
            f"array({', '.join(f'int(list = {n + 1})' for n in range(len(fields)))}) AS field_tf"
        )
    return analyzed.selectExpr(term_lists_sql).selectExpr(
        "explode(listed) AS term", *count_exprs
    )


def merge_vocabularies(
    counts: DataFrame, specs: Sequence[IndexSpec], sign: str = "1"
) -> DataFrame:
    """Sum vocabulary rows by term, dropping terms whose counts all sum to zero."""
    sum_exprs = [f"sum({sign} * df) AS df", f"sum({sign} * tf) AS tf"]
    nonzero_sql = "df != 0 OR tf != 0"
    if specs[0].field_identity:
        n_fields = max(len(spec.searchable(Text)) or 1 for spec in specs)
        sum_exprs.append(
            f"array({', '.join(f'sum({sign} * field_tf[{n}])' for n in range(n_fields))}) AS field_tf"
        )
        nonzero_sql += " OR array_max(field_tf) != 0"
    return (
        counts.groupBy(*_index_number_columns(counts), "term")
        .agg(*map(expr, sum_exprs))
        .filter(nonzero_sql)
    )


def _declared_field_names(spec: IndexSpec) -> tuple[str, ...]:
    names = {field.name for field in spec.fields} | {
        spec.language_field,
        spec.rank_field,
        spec.payload_field,
    }
    return tuple(sorted(names - {None}))


def _text_fields(docs: DataFrame, specs: Sequence[IndexSpec]) -> list[Column]:
    names_by_position = zip_longest(
        *([field.name for field in spec.searchable(Text)] or [None] for spec in specs)
    )
    return [
        _per_index(names, partial(stored, docs)).cast("string")
        for names in names_by_position
    ]


def _may_contain_terms(texts: Column, terms: Sequence[str]) -> Column:
    """Build a cheap substring prefilter, with no false negatives, to avoid analyzing texts that cannot match."""
    substrings: list[str] = []
    for term in sorted(terms):
        if not (substrings and term.startswith(substrings[-1])):
            substrings.append(term)
    if len(substrings) > _MAX_PREFILTER_TERMS:
        return lit(True)
    return let(
        lower(concat_ws(" ", texts)),
        lambda text: any_of(map(text.contains, substrings)),
    )


def _analyze_texts(docs: DataFrame, specs: Sequence[IndexSpec]) -> DataFrame:
    """Tokenize each element of ``texts``, adding ``words`` (all tokens) and ``terms`` (stop words removed)."""

    configs = [
        (spec.analyzer, spec.language_field is None and spec.language) for spec in specs
    ]
    tokenizers = {
        config: spec.document_cutter() for config, spec in zip(configs, specs)
    }

    def transform_fields(
        column: str, func: Callable[[WordTokenizer, Column], Column]
    ) -> Column:
        return transform(
            column,
            lambda value: _per_index(
                configs, lambda config: func(tokenizers[config], value)
            ),
        )

    docs = docs.withColumn("words", transform_fields("texts", WordTokenizer.words))
    return docs.withColumn(
        "terms", transform_fields("words", WordTokenizer.without_stop_words)
    )


def _with_term_counts(
    docs: DataFrame, spec: IndexSpec, include_terms: Sequence[str] | None
) -> DataFrame:
    """Add ``entries`` (one per distinct term), ``n_tokens`` and ``max_tf``, computing only what the spec requires."""
    terms_sql = "flatten(terms)"
    occurrences_sql = "arrays_zip(term, position)"
    if include_terms is not None:
        target_terms = sorted(set(include_terms) - set(spec.analyzer.stop_words))
        terms_sql = f"filter(flatten(words), word -> {sql_in('word', target_terms)})"
        occurrences_sql = f"filter({occurrences_sql}, occurrence -> {sql_in('occurrence.term', target_terms)})"

    if spec.positions or spec.field_identity:
        docs = docs.withColumns(
            {"term": flatten("terms"), "position": assign_term_positions(col("terms"))}
        )
        entries = term_positions(expr(occurrences_sql))
    elif spec.frequencies:
        entries = term_counts(expr(terms_sql))
    else:
        entries = expr(f"transform(array_distinct({terms_sql}), term -> struct(term))")

    if not spec.frequencies:
        max_tf = lit(1)
    elif include_terms is None:
        max_tf = array_max("entries.tf")
    else:
        max_tf = when(expr("size(entries) > 0"), max_term_frequency(flatten("terms")))
    return docs.withColumn("entries", entries).withColumns(
        {"n_tokens": F.size(flatten("terms")), "max_tf": max_tf}
    )


def _language(
    documents: DataFrame, languages: tuple, field: str | None, default: str
) -> Column:
    if field is None:
        return lit(default)
    return coalesce(
        Analyzer(languages=languages).language_name(stored(documents, field)),
        lit(default),
    )


def _rank(documents: DataFrame, field: str | None, default: float) -> Column:
    default_rank = lit(float(default))
    if field is None:
        return default_rank
    rank = coalesce(_parse_number(documents, field, parse_numeral), default_rank)
    return least(lit(1.0), greatest(lit(0.0), rank))


def _parse_number(
    documents: DataFrame, name: str, parse: Callable[[Column], Column]
) -> Column:
    value = stored(documents, name)
    return (
        nan_to_null(value)
        if has_type(documents, name, NumericType)
        else parse(value.cast("string"))
    )


def _per_index(
    configs: Sequence[Hashable], build_expr: Callable[[Any], Column]
) -> Column:
    """Return ``build_expr(config)`` for each row's index. Indexes with equal configs share one expression."""
    indexes_by_config = defaultdict(list)
    for index_number, config in enumerate(configs):
        indexes_by_config[config].append(index_number)
    if len(indexes_by_config) == 1:
        return build_expr(configs[0])
    column = when(lit(False), None)
    for config, index_numbers in indexes_by_config.items():
        column = column.when(col(INDEX_NUMBER).isin(index_numbers), build_expr(config))
    return column


def _parsed_column_name(field_type: type[Field], position: int) -> str:
    return f"_{field_type.kind.lower()}_{position}"


def _index_number_columns(frame: DataFrame) -> list[str]:
    return [INDEX_NUMBER] if INDEX_NUMBER in frame.columns else []

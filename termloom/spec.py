"""Index definitions: which documents an index covers, and how their fields are searched."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import KW_ONLY, asdict, dataclass
from typing import Any, ClassVar, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col

from termloom.errors import InvalidDefinition, InvalidRequest
from termloom.functions.phonetic import MATCHERS
from termloom.functions.snippets import SnippetFormatter, Highlight, Summarize
from termloom.functions.text import CHINESE, Analyzer, WordTokenizer, Language

# Maximum edit distance for fuzzy matching.
MAX_TYPOS = 3


@dataclass(frozen=True)
class Field:
    """A document field in an index. With ``indexed=False`` it cannot be searched, but may be ``sortable``."""

    kind: ClassVar[str]

    name: str
    _: KW_ONLY
    sortable: bool = False
    indexed: bool = True

    def __post_init__(self):
        if not isinstance(self.name, str):
            raise InvalidDefinition(f"a field name must be text, not {self.name!r}")


@dataclass(frozen=True)
class Text(Field):
    """A full-text field. ``weight`` scales its score contribution; ``phonetic`` selects a phonetic matcher."""

    kind = "TEXT"

    weight: float = 1.0
    stemmed: bool = True
    phonetic: str | None = None

    def __post_init__(self):
        super().__post_init__()
        if not 0 <= self.weight < math.inf:
            raise InvalidDefinition(
                f"the weight of {self.name!r} must be finite and not negative"
            )
        if self.phonetic not in (None, *MATCHERS):
            raise InvalidDefinition(
                f"unknown phonetic matcher {self.phonetic!r}; use one of {MATCHERS}"
            )


@dataclass(frozen=True)
class Tag(Field):
    """A list of tags, split on a single-character separator and matched as whole values."""

    kind = "TAG"

    separator: str = ","

    def __post_init__(self):
        super().__post_init__()
        if len(self.separator) != 1:
            raise InvalidDefinition(
                f"the separator of {self.name!r} must be a single character"
            )


@dataclass(frozen=True)
class Numeric(Field):
    """A numeric field that supports range queries."""

    kind = "NUMERIC"


@dataclass(frozen=True)
class Geo(Field):
    """A geographic point, stored as ``"lon,lat"``, that supports radius queries."""

    kind = "GEO"

    def __post_init__(self):
        super().__post_init__()
        if self.sortable:
            raise InvalidDefinition(f"the point {self.name!r} cannot be sortable")


FIELD_TYPES: dict[str, type[Field]] = {
    cls.kind: cls for cls in (Text, Tag, Numeric, Geo)
}

AnyField = TypeVar("AnyField", bound=Field)


@dataclass(frozen=True)
class IndexSpec:
    """An index definition, validated at construction time before any job runs.

    Attributes:
        name: The index name in the catalog.
        fields: The fields to index. A document need not have them all.
        prefixes: Key prefixes to index. If empty, all keys are indexed.
        filter: An additional Spark SQL predicate that documents must satisfy. It can reference ``doc_key`` and
            the document's columns, or ``doc['name']`` for untyped documents.
        analyzer: The stop word, language and tokenization settings.
        language: The default language, used when ``language_field`` does not provide one.
        rank: The default document rank (0 to 1), used when ``rank_field`` does not provide one. Scales scores.
        payload_field: A field whose bytes are passed to custom scorers.
        positions: Store token positions. Required for phrases, slop, highlights and summaries.
        highlights: Allow highlights and summaries.
        field_identity: Store each term's source field. Required for field weights and field restrictions.
        frequencies: Store term frequencies; otherwise each term counts once per document.
        content: Store a copy of the documents for retrieval; otherwise store only their keys and sort values.
        typos: Precompute fuzzy variants up to this edit distance. Otherwise fuzzy matching scans the whole vocabulary.
        bitsets: Also store each term's documents as bitmaps, to count Boolean query hits without reading postings.
    """

    name: str
    fields: tuple[Field, ...]
    _: KW_ONLY
    prefixes: tuple[str, ...] = ()
    filter: str | None = None
    analyzer: Analyzer = Analyzer()
    language: str = "english"
    language_field: str | None = None
    rank: float = 1.0
    rank_field: str | None = None
    payload_field: str | None = None
    positions: bool = True
    highlights: bool = True
    field_identity: bool = True
    frequencies: bool = True
    content: bool = True
    typos: int = 0
    bitsets: bool = False

    def __post_init__(self):
        if not isinstance(self.name, str) or not self.name:
            raise InvalidDefinition("an index needs a name")
        if isinstance(self.prefixes, str):
            raise InvalidDefinition("prefixes must be a list, not a single string")
        language = self.analyzer.language(self.language)
        if language is None:
            raise InvalidDefinition(f"unsupported language {self.language!r}")
        if not 0 <= self.rank <= 1:
            raise InvalidDefinition("the default rank must lie from 0 to 1")
        if self.typos not in range(MAX_TYPOS + 1):
            raise InvalidDefinition(
                f"forms can be saved for 0 to {MAX_TYPOS} typing errors"
            )
        object.__setattr__(self, "language", language.name)
        object.__setattr__(self, "fields", tuple(self.fields))
        object.__setattr__(self, "prefixes", tuple(self.prefixes))
        self._check_fields()

    def _check_fields(self) -> None:
        if not all(type(field) in FIELD_TYPES.values() for field in self.fields):
            raise InvalidDefinition("every field must be a Text, Tag, Numeric or Geo")
        if len({(field.kind, field.name) for field in self.fields}) < len(self.fields):
            raise InvalidDefinition("a field is declared twice")
        uses_text_defaults = all(
            f.weight == 1 and f.stemmed and not f.phonetic
            for f in self.searchable(Text)
        )
        if not (self.field_identity or uses_text_defaults):
            raise InvalidDefinition(
                "weights, unstemmed fields and phonetic fields need field identity"
            )

    def declared(self, field_type: type[AnyField]) -> tuple[AnyField, ...]:
        """Return the fields of the given type in declaration order."""
        return tuple(field for field in self.fields if isinstance(field, field_type))

    def searchable(self, field_type: type[AnyField]) -> tuple[AnyField, ...]:
        """Return the indexed fields of a type in declaration order, which postings use to number text fields."""
        return tuple(field for field in self.declared(field_type) if field.indexed)

    def field(self, name: str, field_type: type[AnyField]) -> AnyField:
        """Return the indexed field with the given name and type."""
        for field in self.searchable(field_type):
            if field.name == name:
                return field
        raise InvalidRequest(
            f"index {self.name!r} has no searchable {field_type.kind} field {name!r}"
        )

    @property
    def sort_fields(self) -> dict[str, Field]:
        """The fields available for sorting: those marked sortable, plus indexed non-geo fields if content is stored."""
        return {
            field.name: field
            for field in self.fields
            if field.sortable
            or (field.indexed and self.content and not isinstance(field, Geo))
        }

    def require(self, *features: str) -> None:
        """Raise ``InvalidRequest`` if the index was built without a required feature, such as ``"positions"``."""
        for feature in features:
            if not getattr(self, feature):
                raise InvalidRequest(
                    f"index {self.name!r} was built without {feature.replace('_', ' ')}"
                )

    def document_cutter(self) -> WordTokenizer:
        """Return the document tokenizer. If ``language_field`` is set, it reads the language from ``_lang``."""
        return self.analyzer.cutter(
            col("_lang") if self.language_field else self.language
        )

    def query_cutter(self, language_name: str | Column | None = None) -> WordTokenizer:
        """Return the query tokenizer for a language. A Chinese index always tokenizes queries as Chinese."""
        return self.analyzer.cutter(
            CHINESE if self.language == CHINESE else language_name
        )

    def formatter(
        self, highlight: Highlight | None = None, summarize: Summarize | None = None
    ) -> SnippetFormatter:
        """Return a formatter for search hits. Raise if highlights or summaries are requested but unsupported."""
        if highlight or summarize:
            self.require("positions", "highlights", "content")
        text_fields = tuple(field.name for field in self.searchable(Text))
        return SnippetFormatter(
            self.document_cutter(), text_fields, highlight, summarize
        )

    def to_dict(self) -> dict[str, Any]:
        """Return the definition as a JSON-serializable dict."""
        return {
            **asdict(self),
            "fields": [{"type": field.kind, **asdict(field)} for field in self.fields],
        }

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> IndexSpec:
        """Build a definition from the output of ``to_dict``, using defaults for omitted options."""
        try:
            analyzer_options = dict(values.get("analyzer", {}))
            if "languages" in analyzer_options:
                analyzer_options["languages"] = [
                    Language(**language) for language in analyzer_options["languages"]
                ]
            fields = [_field_from_dict(**field) for field in values.get("fields", ())]
            return cls(
                **{**values, "fields": fields, "analyzer": Analyzer(**analyzer_options)}
            )
        except TypeError as error:
            raise InvalidDefinition(f"malformed index definition: {error}") from error


def _field_from_dict(**options: Any) -> Field:
    kind = options.pop("type", None)
    if kind not in FIELD_TYPES:
        raise InvalidDefinition(
            f"unknown field type {kind!r}; use one of {tuple(FIELD_TYPES)}"
        )
    return FIELD_TYPES[kind](**options)

"""Conditions for building a search request. Combine them with ``&``, ``|`` and ``~``::

    (Phrase("old harbour") | Prefix("light", fields=("title",))) & ~InRange("pub_year", high=1999)

A condition on a missing field is false. A text condition searches its ``fields``, or all text fields by default.
"""

from __future__ import annotations

import math
from dataclasses import KW_ONLY, dataclass

from termloom.errors import InvalidRequest
from termloom.functions.geo import METRES_PER_UNIT


class Condition:
    """Base class for predicates on documents."""

    def __and__(self, other: Condition) -> Condition:
        return AllOf((self, other))

    def __or__(self, other: Condition) -> Condition:
        return AnyOf((self, other))

    def __invert__(self) -> Condition:
        return Not(self)


@dataclass(frozen=True)
class Everything(Condition):
    """Match all documents."""


@dataclass(frozen=True)
class AllOf(Condition):
    parts: tuple[Condition, ...]


@dataclass(frozen=True)
class AnyOf(Condition):
    parts: tuple[Condition, ...]


@dataclass(frozen=True)
class Not(Condition):
    part: Condition


@dataclass(frozen=True)
class TextCondition(Condition):
    """A condition on the terms in ``text``. With no terms, it is ignored when combined and matches nothing alone."""

    text: str
    _: KW_ONLY
    fields: tuple[str, ...] = ()


@dataclass(frozen=True)
class Words(TextCondition):
    """Match documents that contain every word, using the request's query expansion and its slop, if set."""


@dataclass(frozen=True)
class Phrase(TextCondition):
    """Match the exact words in order within one field, with at most ``slop`` intervening words."""

    slop: int = 0


@dataclass(frozen=True)
class Prefix(TextCondition):
    """Match documents in which every query word is a prefix of some term."""


@dataclass(frozen=True)
class Fuzzy(TextCondition):
    """Match documents in which every query word is within Levenshtein ``distance`` of some term."""

    distance: int = 1


@dataclass(frozen=True)
class HasTag(Condition):
    """Match documents whose tag field contains any of the ``tags``."""

    field: str
    tags: tuple[str, ...]

    def __post_init__(self):
        object.__setattr__(
            self,
            "tags",
            (self.tags,) if isinstance(self.tags, str) else tuple(self.tags),
        )


@dataclass(frozen=True)
class InRange(Condition):
    """Match documents whose numeric field is between ``low`` and ``high``. Either bound can be made exclusive."""

    field: str
    low: float = -math.inf
    high: float = math.inf
    _: KW_ONLY
    exclude_low: bool = False
    exclude_high: bool = False

    def __post_init__(self):
        if math.isnan(self.low) or math.isnan(self.high):
            raise InvalidRequest(f"a bound on {self.field!r} is NaN")


@dataclass(frozen=True)
class Near(Condition):
    """Match documents whose geo field is within ``radius`` of a point, inclusive. The unit defaults to metres."""

    field: str
    lon: float
    lat: float
    radius: float
    unit: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "unit", self.unit or "m")
        if self.unit not in METRES_PER_UNIT:
            raise InvalidRequest(
                f"unknown unit {self.unit!r}; use one of {tuple(METRES_PER_UNIT)}"
            )
        if not (
            abs(self.lon) <= 180 and abs(self.lat) <= 90 and 0 <= self.radius < math.inf
        ):
            raise InvalidRequest(
                "a radius search needs a point on the globe and a finite radius of at least 0"
            )

    @property
    def metres(self) -> float:
        return self.radius * METRES_PER_UNIT[self.unit]

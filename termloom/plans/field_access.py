"""Use a saved index's access paths to find candidates or count hits for a single search with no query terms."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, transform

from termloom.functions.values import normalize_tags
from termloom.index import Index
from termloom.operators import bitsets
from termloom.plans.conditions import (
    AllOf,
    AnyOf,
    Condition,
    Everything,
    HasTag,
    InRange,
    Near,
    Not,
)
from termloom.sources.scratch import local_table
from termloom.spec import Field, Geo, Numeric, Tag


class _FieldConstraint(NamedTuple):
    """A constraint that a field must match at least one of the given tags, ranges or geo circles."""

    field: Field
    choices: list[tuple]


def candidates(index: Index, condition: Condition) -> DataFrame | None:
    """Return a superset of the matching documents via the cheapest access path, or None if no path covers them all."""
    scans = [
        index.paths.reach(c.field, _table(index, c))
        for c in _extract_constraints(index, condition)
        if index.paths
    ]
    return min(scans, key=lambda scan: scan.cost).rows() if scans else None


def count_hits_from_index(index: Index, condition: Condition) -> int | None:
    """Count hits for a match-all or tag-only condition without reading documents. Return None if not possible."""
    conjuncts = [
        part for part in _flatten_conditions(condition, AllOf) if part != Everything()
    ]
    if not index.paths or not all(map(_is_tag_clause, conjuncts)):
        return None
    if not conjuncts:
        return index.n_docs

    def build_tag_terms(tag_conditions: Sequence[HasTag]) -> Column:
        def encode_tags(tag_condition: HasTag) -> Column:
            field = index.spec.field(tag_condition.field, Tag)
            tags = lit(list(tag_condition.tags)).cast("array<string>")
            return transform(
                normalize_tags(tags), lambda tag: index.paths.tag_term(field, tag)
            )

        return concat(array().cast("array<string>"), *map(encode_tags, tag_conditions))

    def build_clauses(conjunct: Condition) -> Column:
        if isinstance(conjunct, Not):
            return transform(
                build_tag_terms([conjunct.part]),
                lambda term: bitsets.clause(lacks=array(term)),
            )
        positive = [
            disjunct
            for disjunct in _flatten_conditions(conjunct, AnyOf)
            if isinstance(disjunct, HasTag)
        ]
        negated = [
            disjunct.part
            for disjunct in _flatten_conditions(conjunct, AnyOf)
            if isinstance(disjunct, Not)
        ]
        return array(
            bitsets.clause(build_tag_terms(positive), build_tag_terms(negated))
        )

    query = local_table(index.spark, [(0,)], "query_id int").withColumn(
        "clauses", concat(*map(build_clauses, conjuncts))
    )
    return index.paths.count_tagged(query).first().total


def _is_tag_clause(condition: Condition, among_others: bool = False) -> bool:
    match condition:
        case HasTag():
            return True
        case Not(HasTag(_, tags)):
            # Negating several tags yields a conjunction, which cannot be part of an OR clause.
            return (
                len(tags) == 1 and bool(tags[0] and tags[0].strip())
                if among_others
                else True
            )
        case AnyOf(parts) if parts:
            return all(_is_tag_clause(part, among_others=True) for part in parts)
    return False


def _extract_constraints(index: Index, condition: Condition) -> list[_FieldConstraint]:
    """Return field constraints that every hit must satisfy."""
    match condition:
        case HasTag(name, tags):
            return [_FieldConstraint(index.spec.field(name, Tag), [(list(tags),)])]
        case InRange(name, low, high):
            return [
                _FieldConstraint(
                    index.spec.field(name, Numeric), [(float(low), float(high))]
                )
            ]
        case Near(name, lon, lat):
            return [
                _FieldConstraint(
                    index.spec.field(name, Geo),
                    [(float(lon), float(lat), float(condition.metres))],
                )
            ]
        case AllOf(parts):
            return _intersect_ranges(
                [
                    constraint
                    for part in parts
                    for constraint in _extract_constraints(index, part)
                ]
            )
        case AnyOf(parts) if parts:
            branches = [dict(_extract_constraints(index, part)) for part in parts]
            common_fields = [
                field
                for field in branches[0]
                if all(field in branch for branch in branches)
            ]
            return [
                _FieldConstraint(
                    field, [choice for branch in branches for choice in branch[field]]
                )
                for field in common_fields
            ]
    return []


def _intersect_ranges(constraints: list[_FieldConstraint]) -> list[_FieldConstraint]:
    ranges_by_field, others = defaultdict(list), []
    for constraint in constraints:
        if isinstance(constraint.field, Numeric) and len(constraint.choices) == 1:
            ranges_by_field[constraint.field] += constraint.choices
        else:
            others.append(constraint)
    bounds = {field: tuple(zip(*ranges)) for field, ranges in ranges_by_field.items()}
    return [
        *(
            _FieldConstraint(field, [(max(lows), min(highs))])
            for field, (lows, highs) in bounds.items()
        ),
        *others,
    ]


def _table(index: Index, constraint: _FieldConstraint) -> DataFrame:
    if isinstance(constraint.field, Tag):
        tags_df = local_table(index.spark, constraint.choices, "tags array<string>")
        return tags_df.select(explode(normalize_tags(col("tags"))).alias("tag"))
    schema = (
        "lon double, lat double, metres double"
        if isinstance(constraint.field, Geo)
        else "low double, high double"
    )
    return local_table(index.spark, constraint.choices, schema)


def _flatten_conditions(
    condition: Condition, operator_type: type[AllOf | AnyOf]
) -> Iterator[Condition]:
    if isinstance(condition, operator_type) and condition.parts:
        for part in condition.parts:
            yield from _flatten_conditions(part, operator_type)
    else:
        yield condition

"""Term position encoding, and phrase and proximity matching.

A position is packed into one long: the text field's index in the high 32 bits, and the term's zero-based offset
within that field in the low 32 bits. This spaces fields far enough apart that no phrase or slop can span two.

The matching functions take ``array<array<bigint>>``: the positions of each word of a phrase, in phrase order.
Neither builds a cross product of positions, so a word repeated throughout a long text stays cheap to match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    array_size,
    concat,
    element_at,
    flatten,
    get,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from termloom.functions.expressions import let

_OFFSET_BITS = 32
_MAX_FIELD_LENGTH = 2**31 - 1
_UNALIGNED = -1


def assign_term_positions(fields: Column) -> Column:
    """Return the positions of all terms in an array of fields, where each field is an array of terms."""

    def build_field_positions(terms: Column, field_index: Column) -> Column:
        first = shiftleft(field_index.cast("long"), _OFFSET_BITS)
        return F.slice(sequence(first, first + array_size(terms)), 1, array_size(terms))

    return flatten(transform(fields, build_field_positions))


def field_index_of(position: Column) -> Column:
    return shiftright(position, _OFFSET_BITS).cast("int")


def count_in_field(positions: Column, field_index: int) -> Column:
    """Count the ascending positions in a field. Skips the array scan in the common case that all share one field."""
    first = field_index_of(get(positions, 0))
    last = field_index_of(element_at(positions, -1))
    scan_count = array_size(
        F.filter(positions, lambda position: field_index_of(position) == field_index)
    )
    return (
        when(first != last, scan_count)
        .when(first == field_index, array_size(positions))
        .otherwise(0)
    )


def offsets_in_field(positions: Column, field_index: Column) -> Column:
    """Return the offsets of the positions that belong to a field."""
    field_positions = F.filter(
        positions, lambda position: field_index_of(position) == field_index
    )
    return transform(
        field_positions,
        lambda position: position.bitwiseAND(_MAX_FIELD_LENGTH).cast("int"),
    )


def _array_tail(values: Column) -> Column:
    return F.slice(values, 2, array_size(values))


def phrase_count(positions: Column) -> Column:
    """Count exact phrase matches (words at consecutive positions), including overlapping ones."""

    def extend_matches(match_ends: Column, next_positions: Column) -> Column:
        return array_intersect(
            transform(match_ends, lambda position: position + 1), next_positions
        )

    return let(
        positions,
        lambda lists: array_size(
            aggregate(_array_tail(lists), get(lists, 0), extend_matches)
        ),
    )


def min_phrase_gap(positions: Column) -> Column:
    """Return the minimum slop needed to match the words in order within one field, or null if there is no match.

    Partial alignments are ``(at, start)`` pairs. To add a word, its positions are merged with the alignments into
    one sorted array. Each position extends the alignment immediately before it, which has the latest start of all
    candidates, so no other can give a smaller gap.
    """

    def make_alignment(end: Column, start: Column) -> Column:
        return struct(end.alias("at"), start.alias("start"))

    def link_to_previous(merged: Column) -> Column:
        def inherit_start(item: Column, i: Column) -> Column:
            return make_alignment(
                item["at"],
                when(item["start"] == _UNALIGNED, get(merged, i - 1)["start"]),
            )

        return F.filter(
            transform(merged, inherit_start), lambda item: item["start"] != _UNALIGNED
        )

    def extend_alignments(alignments: Column, next_positions: Column) -> Column:
        unaligned = transform(
            next_positions,
            lambda position: make_alignment(position, lit(_UNALIGNED).cast("long")),
        )
        return let(sort_array(concat(alignments, unaligned)), link_to_previous)

    def compute_min_gap(position_lists: Column) -> Column:
        initial = transform(
            get(position_lists, 0), lambda position: make_alignment(position, position)
        )
        complete = aggregate(_array_tail(position_lists), initial, extend_alignments)
        spans = transform(
            complete, lambda item: (item["at"] - item["start"]).try_cast("int")
        )
        return array_min(spans) - (array_size(position_lists) - 1)

    return let(positions, compute_min_gap)

"""Per-row term frequencies, computed by sorting a document's terms and run-length encoding them."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    equal_null,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from termloom.functions.expressions import let


def term_counts(terms: Column) -> Column:
    """Return a ``struct<term, tf>`` for each distinct term in an array."""

    def build_entries(sorted_terms: Column) -> Column:
        return _map_runs(
            sorted_terms,
            lambda start, length: struct(
                sorted_terms[start].alias("term"), length.alias("tf")
            ),
        )

    return let(sort_array(terms), build_entries)


def term_positions(occurrences: Column) -> Column:
    """Return a ``struct<term, tf, positions>`` for each distinct term in an array of ``struct<term, position>``."""

    def build_entries(terms: Column, positions: Column) -> Column:
        def build_entry(start: Column, length: Column) -> Column:
            run_positions = F.slice(positions, start + 1, length)
            return struct(
                terms[start].alias("term"),
                length.alias("tf"),
                run_positions.alias("positions"),
            )

        return _map_runs(terms, build_entry)

    def group_by_term(pairs: Column) -> Column:
        return let(
            pairs["term"],
            lambda terms: let(
                pairs["position"], lambda positions: build_entries(terms, positions)
            ),
        )

    return let(sort_array(occurrences), group_by_term)


def max_term_frequency(terms: Column) -> Column:
    """Return the count of the most frequent term in an array."""
    return array_max(
        let(
            sort_array(terms),
            lambda sorted_terms: _map_runs(sorted_terms, lambda _, length: length),
        )
    )


def _map_runs(
    sorted_values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, length)`` to each run of equal values in a sorted array."""
    indices = sequence(lit(0), size(sorted_values))
    boundaries = F.filter(
        indices, lambda i: ~equal_null(get(sorted_values, i - 1), get(sorted_values, i))
    )

    def apply_to_runs(bounds: Column) -> Column:
        stops = F.slice(bounds, 2, size(bounds))
        return transform(
            stops, lambda stop, i: func(get(bounds, i), stop - get(bounds, i))
        )

    return let(boundaries, apply_to_runs)

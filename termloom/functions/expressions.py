"""Small helpers for building expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    get,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Without this, an expression used inside an array lambda is re-evaluated for every element, which
    makes processing long texts quadratic.
    """
    return get(transform(array(value), body), 0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def is_non_empty(values: Column) -> Column:
    """Check that an array, such as a list-valued option, is neither null nor empty."""
    return coalesce(array_size(values), lit(0)) > 0


def fingerprint(*columns: str) -> Column:
    """Return a null-safe hash of the given columns: SHA-256 truncated to 128 bits."""
    return substring(sha2(to_json(struct(*columns)), 256), 1, 32)


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str | None) -> str:
    """Format text as a Spark SQL literal. Dollar signs are escaped to prevent variable substitution."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_in(expr: str, constants: Iterable[str | int]) -> str:
    """Build a SQL ``IN`` predicate over strings or longs. For long lists it is faster to build than ``isin``."""
    literals = ", ".join(
        f"{value}L" if isinstance(value, int) else sql_string_literal(value)
        for value in constants
    )
    return f"{expr} IN ({literals})" if literals else "false"


def regex_literal(text: str) -> str:
    """Escape ``text`` so that a Java regular expression matches it literally."""
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)

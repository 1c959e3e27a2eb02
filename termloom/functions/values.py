"""Parsing of stored strings into numbers, tags and typed values. Malformed values never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    bit_count,
    coalesce,
    concat,
    conv,
    expr,
    length,
    lit,
    lower,
    nanvl,
    sequence,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
)

from termloom.functions.expressions import regex_literal

# A decimal numeral: an optional sign, ASCII digits with an optional decimal point, and an optional exponent.
NUMERAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}
_BYTES_PER_CHUNK = 7


def parse_numeral(text: Column) -> Column:
    """Parse text as a double; null unless the whole text is a decimal numeral. May overflow to infinity.

    A plain cast is too lenient: it accepts padding, ``1d``, ``0x1p3`` and ``NaN``.
    """
    return when(text.rlike(rf"\A{NUMERAL_PATTERN}\z"), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a numeric field; null unless it is a decimal numeral within the range of a double."""
    value = parse_numeral(text)
    return when(F.abs(value) < float("inf"), value)


def nan_to_null(value: Column) -> Column:
    """Cast to double and replace NaN with null. Spark orders NaN above infinity, which breaks range filters."""
    return nanvl(value.cast("double"), lit(None))


def split_tags(text: Column, separator: str = ",") -> Column:
    """Split a tag field on a literal separator and return its distinct, normalized tags."""
    return normalize_tags(split(text, regex_literal(separator)))


def normalize_tags(tags: Column) -> Column:
    """Trim, lower-case and deduplicate an array of tags, dropping null and empty ones."""
    cleaned = transform(tags, lambda tag: lower(trim(tag)))
    return coalesce(array_except(cleaned, expr("array('', NULL)")), array())


def is_storable(data_type: DataType) -> bool:
    """Return whether a document field supports this type: string, boolean or numeric."""
    return isinstance(data_type, (StringType, BooleanType, NumericType))


def decode_value(text: Column, data_type: DataType) -> Column:
    """Decode a stored string into a storable type; null if it is missing or malformed.

    Out-of-range integers are clamped to the type's range. A boolean is true if it starts with ``t`` or
    ``1``. Floats also accept ``nan``, ``inf`` and ``infinity``, case-insensitively.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, BooleanType):
        return text.rlike(r"\A[t1]")
    if isinstance(data_type, IntegralType):
        limit = 1 << (_INTEGER_BITS[type(data_type)] - 1)
        clamped = (
            when(text.startswith("-"), -limit).otherwise(limit - 1).cast(data_type)
        )
        return when(
            text.rlike(r"\A[+-]?[0-9]++\z"), coalesce(text.try_cast(data_type), clamped)
        )
    if isinstance(data_type, DecimalType):
        return when(text.rlike(rf"\A{NUMERAL_PATTERN}\z"), text.try_cast(data_type))
    is_float = text.rlike(rf"\A(?:{NUMERAL_PATTERN}|(?i:nan|[+-]?inf(?:inity)?))\z")
    return when(is_float, text.try_cast("double").cast(data_type))


def zero_value(data_type: DataType) -> Column:
    """Return the type's zero value: an empty string, false or 0."""
    return lit("") if isinstance(data_type, StringType) else lit(0).cast(data_type)


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two binary values; null if their lengths differ."""

    def read_chunk(value: Column, start: Column) -> Column:
        hex_digits = concat(lit("0"), F.hex(substring(value, start, _BYTES_PER_CHUNK)))
        return conv(hex_digits, 16, 10).cast("long")

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        return acc + bit_count(
            read_chunk(left, start).bitwiseXOR(read_chunk(right, start))
        )

    starts = sequence(lit(1), length(left) + 1, lit(_BYTES_PER_CHUNK))
    return when(
        length(left) == length(right), aggregate(starts, lit(0), add_chunk_distance)
    )

"""Parse a column of query strings into arrays of *steps*: conditions, ``|`` operators and parentheses, left to right.

Conditions follow ``termloom.plans.query_syntax``. A condition or group may be prefixed with one sign, ``-`` or ``~``,
and a text condition or group may be prefixed with text field names.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    exists,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from termloom.functions.expressions import let, regex_literal
from termloom.functions.geo import METRES_PER_UNIT, is_valid_lon_lat, radius_in_metres
from termloom.functions.values import NUMERAL_PATTERN
from termloom.spec import Field, Geo, IndexSpec, Numeric, Tag, Text

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]++"
_TEXT_PATTERN = rf'{_WORD_PATTERN}\*?|%{_WORD_PATTERN}%|%%{_WORD_PATTERN}%%|%%%{_WORD_PATTERN}%%%|"[^"]*+"'
_TAGS_PATTERN = r"\{[^{}]++\}"
_BOUND_PATTERN = rf"\(?(?:{NUMERAL_PATTERN}|[+-]?inf)"
_CIRCLE_PATTERN = rf"\[{NUMERAL_PATTERN} ++{NUMERAL_PATTERN} ++{NUMERAL_PATTERN} ++(?:{'|'.join(METRES_PER_UNIT)})\]"
_TOKEN_PARTS_PATTERN = r"(?s)([-~]?)(?:@([^:]*):)?(.*)"
_STEP_FIELDS = {
    "body": "string",
    "sign": "string",
    "field": "string",
    "wanted": "boolean",
    "optional": "boolean",
}
_STEPS_SCHEMA = f"array<struct<{', '.join(f'{name}: {kind}' for name, kind in _STEP_FIELDS.items())}>>"


def is_malformed(spec: IndexSpec, query: Column) -> Column:
    """Check a query for unexpected characters, unknown fields, invalid circles, missing operands or unbalanced brackets."""

    def update_depth(depth: Column, char: Column) -> Column:
        return when(
            depth >= 0, depth + (char == "(").cast("int") - (char == ")").cast("int")
        ).otherwise(depth)

    def has_invalid_structure(chars: Column) -> Column:
        return array_join(chars, "").rlike(r"\A[|)]|[(|][|)]|[(|]\z") | (
            aggregate(chars, lit(0), update_depth) != 0
        )

    def is_invalid_circle(token: Column) -> Column:
        body = regexp_extract(token, _TOKEN_PARTS_PATTERN, 3)
        return when(
            body.rlike(rf"\A{_CIRCLE_PATTERN}"), parse_circle(body).isNull()
        ).otherwise(False)

    def has_error(tokens: Column) -> Column:
        last_chars = transform(tokens, lambda token: right(token, lit(1)))
        return let(last_chars, has_invalid_structure) | exists(
            tokens, is_invalid_circle
        )

    return (trim(regexp_replace(query, _token_pattern(spec), "")) != "") | let(
        _tokens(spec, query), has_error
    )


def parse_circle(body: Column) -> Column:
    """Parse a step body into ``struct<metres, lon, lat>``. Return null if it is not a valid circle."""

    def to_valid_circle(parts: Column) -> Column:
        lon, lat, radius = (parts[n].try_cast("double") for n in (1, 2, 3))
        circle = struct(
            radius_in_metres(radius, parts[4]).alias("metres"),
            lon.alias("lon"),
            lat.alias("lat"),
        )
        return when(
            is_valid_lon_lat(lon, lat) & (radius >= 0) & (radius < float("inf")), circle
        )

    return when(
        body.rlike(rf"\A{_CIRCLE_PATTERN}"),
        let(split(body, r"[\[\] ]+"), to_valid_circle),
    )


def parse_query_steps(spec: IndexSpec, query: Column) -> Column:
    """Parse a well-formed query into an array of ``struct<body, sign, field, wanted, optional>`` steps.

    ``field`` holds the innermost field names that apply to the step, or is empty. ``wanted`` is true under an even
    number of negations, and ``optional`` is true under any ``~``.
    """

    def parse_token(state: Column, token: Column) -> Column:
        sign, field, body = (
            regexp_extract(token, _TOKEN_PARTS_PATTERN, part) for part in (1, 2, 3)
        )
        stack = state["groups"]
        parent = get(state["groups"], 0)
        field = coalesce(when(field != "", field), parent["field"], lit(""))
        wanted = coalesce(parent["wanted"], lit(True)) != (sign == "-")
        optional = coalesce(parent["optional"], lit(False)) | (sign == "~")
        step = struct(
            *(
                part.alias(name)
                for part, name in zip(
                    (body, sign, field, wanted, optional), _STEP_FIELDS
                )
            )
        )
        stack = (
            when(body == "(", _stack_push(stack, step))
            .when(body == ")", _stack_pop(stack))
            .otherwise(stack)
        )
        return struct(
            stack.alias("groups"), concat(state["steps"], array(step)).alias("steps")
        )

    initial = struct(
        array().cast(_STEPS_SCHEMA).alias("groups"),
        array().cast(_STEPS_SCHEMA).alias("steps"),
    )
    return aggregate(_tokens(spec, query), initial, parse_token)["steps"]


def evaluate_steps(
    steps: Column,
    evaluate_condition: Callable[[Column], Column],
    value_type: str,
    and_fn: Callable[[Column, Column], Column],
    not_fn: Callable[[Column], Column],
    true_value: Column,
) -> Column:
    """Evaluate a query from the values of its conditions. OR is derived from AND and NOT using De Morgan's law.

    Null represents an ignored condition: ``and_fn`` must skip it and ``not_fn`` must propagate it. Optional clauses
    and ``*`` evaluate to ``true_value``.
    """
    null_value = lit(None).cast(value_type)

    def make_frame(
        sign: Column, no_earlier: Column = null_value, current: Column = null_value
    ) -> Column:
        """Build an open group's stack frame: the NOR of its earlier OR branches and the current branch's value so far."""
        return struct(
            sign.alias("sign"), no_earlier.alias("no_earlier"), current.alias("current")
        )

    def apply_step(stack: Column, step: Column) -> Column:
        top, body = stack[0], step["body"]
        no_match = let(
            not_fn(top["current"]), lambda negated: and_fn(top["no_earlier"], negated)
        )

        def add_operand(
            value: Column, is_always_true: Column, negate: Column, n_closed: int
        ) -> Column:
            outer = stack[n_closed]
            signed = let(value, lambda raw: when(negate, not_fn(raw)).otherwise(raw))
            current = let(
                when(is_always_true, true_value).otherwise(signed),
                lambda operand: and_fn(outer["current"], operand),
            )
            return _stack_push(
                _stack_pop(stack, n_closed + 1),
                make_frame(outer["sign"], outer["no_earlier"], current),
            )

        return (
            when(body == "(", _stack_push(stack, make_frame(step["sign"])))
            .when(
                body == "|",
                _stack_push(_stack_pop(stack), make_frame(top["sign"], no_match)),
            )
            .when(
                body == ")",
                add_operand(no_match, top["sign"] == "~", top["sign"] != "-", 1),
            )
            .otherwise(
                add_operand(
                    evaluate_condition(step),
                    (step["sign"] == "~") | (body == "*"),
                    step["sign"] == "-",
                    0,
                )
            )
        )

    def finish(stack: Column) -> Column:
        return let(
            let(
                not_fn(stack[0]["current"]),
                lambda negated: and_fn(stack[0]["no_earlier"], negated),
            ),
            not_fn,
        )

    return aggregate(steps, array(make_frame(lit(""))), apply_step, finish)


def _token_pattern(spec: IndexSpec) -> str:
    def name_pattern(field_type: type[Field]) -> str:
        return f"(?:{'|'.join(regex_literal(field.name) for field in spec.searchable(field_type)) or '(?!)'})"

    filters = rf"@{name_pattern(Tag)}:{_TAGS_PATTERN}|@{name_pattern(Numeric)}:\[{_BOUND_PATTERN} ++{_BOUND_PATTERN}\]|@{name_pattern(Geo)}:{_CIRCLE_PATTERN}"
    operand = rf"{filters}|(?:@{name_pattern(Text)}(?:\|{name_pattern(Text)})*:)?(?:{_TEXT_PATTERN}|\()"
    return rf"(?<![^ (|])(?:[-~]?(?:{operand})|\*)|[|)]"


def _tokens(spec: IndexSpec, query: Column) -> Column:
    return regexp_extract_all(query, lit(_token_pattern(spec)), 0)


def _stack_push(stack: Column, item: Column) -> Column:
    return concat(array(item), stack)


def _stack_pop(stack: Column, n_items: int = 1) -> Column:
    return F.slice(stack, n_items + 1, size(stack))

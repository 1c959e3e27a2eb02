"""Parser for query strings, such as those from a search box or the command line.

==========================  ==============================================================
``old harbour``             all of the words (AND)
``"old harbour"``           the exact phrase
``harb*``, ``%harbor%``     prefix match; fuzzy match with one edit per pair of ``%``
``a b | c``                 OR, which has lower precedence than the implicit AND
``-word``, ``~word``        excluded term; optional term that boosts the score
``@title|body:(a b)``       only in these text fields
``@tags:{sea | old town}``  any of the tags
``@year:[(1990 +inf]``      a range, where ``(`` marks an exclusive bound
``@spot:[21.5 38.2 5 km]``  within a radius of a longitude and latitude
``*``                       every document
==========================  ==============================================================
"""

import re
from collections import deque

from termloom.errors import InvalidRequest
from termloom.plans.conditions import (
    AllOf,
    AnyOf,
    Condition,
    Everything,
    Fuzzy,
    HasTag,
    InRange,
    Near,
    Phrase,
    Prefix,
    Words,
)

_WORD = r'[^\s()|"@{}\[\]*%~-][^\s()|"{}\[\]*%]*'
_TOKEN = re.compile(
    rf'"[^"]*"|\{{[^}}]*\}}|\[[^\]]*\]|@[\w|]+:|%+{_WORD}%+|{_WORD}\*?|\S'
)


def parse_query(text: str) -> Condition:
    """Parse a query string into a condition."""
    tokens = deque(_TOKEN.findall(text))
    if not tokens:
        return Words("")
    condition = _parse_or(tokens, ())
    if tokens:
        raise InvalidRequest(f"unexpected {tokens[0]!r} in the query {text!r}")
    return condition


def _parse_or(tokens: deque[str], fields: tuple[str, ...]) -> Condition:
    operands = [_parse_and(tokens, fields)]
    while tokens and tokens[0] == "|":
        tokens.popleft()
        operands.append(_parse_and(tokens, fields))
    return operands[0] if len(operands) == 1 else AnyOf(tuple(operands))


def _parse_and(tokens: deque[str], fields: tuple[str, ...]) -> Condition:
    operands = [_parse_operand(tokens, fields)]
    while tokens and tokens[0] not in ("|", ")"):
        operand = _parse_operand(tokens, fields)
        # Merge adjacent words into one condition so that the request's slop applies across them.
        if (
            isinstance(operand, Words)
            and isinstance(operands[-1], Words)
            and operand.fields == operands[-1].fields
        ):
            operand = Words(
                f"{operands.pop().text} {operand.text}", fields=operand.fields
            )
        operands.append(operand)
    return operands[0] if len(operands) == 1 else AllOf(tuple(operands))


def _parse_operand(tokens: deque[str], fields: tuple[str, ...]) -> Condition:
    if not tokens:
        raise InvalidRequest("the query ends too early")
    token = tokens.popleft()
    if token == "-":
        return ~_parse_operand(tokens, fields)
    if token == "~":
        return _parse_operand(tokens, fields) | Everything()
    if token == "*":
        return Everything()
    if token == "(":
        inner = _parse_or(tokens, fields)
        if not tokens or tokens.popleft() != ")":
            raise InvalidRequest("a parenthesis is not closed")
        return inner
    if re.fullmatch(_WORD, token):
        return Words(token, fields=fields)
    if len(token) == 1:
        raise InvalidRequest(f"unexpected {token!r} in the query")
    if token.startswith("@"):
        return _parse_operand(tokens, tuple(token[1:-1].split("|")))
    if token.startswith('"'):
        return Phrase(token[1:-1], fields=fields)
    if token.startswith("%"):
        return Fuzzy(token.strip("%"), token.count("%") // 2, fields=fields)
    if token.endswith("*"):
        return Prefix(token[:-1], fields=fields)
    return _field_test(token, fields)


def _field_test(token: str, fields: tuple[str, ...]) -> Condition:
    if len(fields) != 1:
        raise InvalidRequest(
            f"{token} must follow the name of one field, as in @name:{token}"
        )
    if token.startswith("{"):
        return HasTag(
            fields[0],
            tuple(re.sub(r"\\(.)", r"\1", tag) for tag in token[1:-1].split("|")),
        )
    parts = token[1:-1].split()
    try:
        numbers = [float(part.removeprefix("(")) for part in parts[:3]]
    except ValueError as error:
        raise InvalidRequest(f"{token} holds something that is not a number") from error
    if len(parts) == 2:
        return InRange(
            fields[0],
            *numbers,
            exclude_low=parts[0][0] == "(",
            exclude_high=parts[1][0] == "(",
        )
    if len(parts) == 4:
        return Near(fields[0], *numbers, parts[3])
    raise InvalidRequest(f"{token} is neither [low high] nor [lon lat radius unit]")

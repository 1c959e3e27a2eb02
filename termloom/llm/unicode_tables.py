"""Align the Unicode character classes used in pre-tokenization with those of tiktoken.

Each regex engine ships the tables of its own Unicode version. If the ``regex`` package has a newer version than
tiktoken, a recently added ideograph would join the preceding word here but be split off by tiktoken, and the token IDs
would differ from those the model sees at serving time. Such characters are therefore treated as symbols.
"""

import re
import sys
from functools import cache
from itertools import groupby

import regex
import tiktoken

_WORD_CHAR_CLASS = r"[\p{L}\p{M}\p{N}]"

# Classified as a symbol in every Unicode version.
_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"


class SymbolOverrides:
    """A set of characters to treat as symbols during pre-tokenization."""

    def __init__(self, characters: str):
        code_points = sorted(set(map(ord, characters)))
        runs = (
            [code for _, code in run]
            for _, run in groupby(
                enumerate(code_points), lambda pair: pair[1] - pair[0]
            )
        )
        ranges = "".join(_regex_range(run[0], run[-1]) for run in runs)
        # The leading single range rejects nearly all characters before they are checked against the full list.
        self._found = (
            re.compile(
                f"[{_regex_range(code_points[0], code_points[-1])}](?<=[{ranges}])"
            )
            if code_points
            else None
        )

    def mask(self, text: str) -> str:
        """Replace each overridden character with a placeholder symbol, preserving the text length."""
        return (
            text
            if self._found is None or text.isascii()
            else self._found.sub(_PLACEHOLDER_SYMBOL, text)
        )


@cache
def find_chars_unknown_to_tiktoken() -> SymbolOverrides:
    """Find the characters that ``regex`` classifies as letters, marks or numbers but the installed tiktoken doesn't."""
    word_chars = "".join(
        regex.findall(_WORD_CHAR_CLASS, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # An encoding drops any text that its pattern does not match.
    probe = tiktoken.Encoding(
        "probe", pat_str=_WORD_CHAR_CLASS, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return SymbolOverrides(
        "".join(set(word_chars) - set(probe.decode(probe.encode_ordinary(word_chars))))
    )


def _regex_range(first: int, last: int) -> str:
    return f"\\U{first:08x}-\\U{last:08x}"

"""Phonetic encoding: the Double Metaphone (Philips, 2000) primary code, implemented as a table of spelling rules."""

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from termloom.functions.expressions import quote_identifier, sql_string_literal

# Phonetic matchers supported on text fields. All four languages share one rule set.
MATCHERS = ("dm:en", "dm:fr", "dm:pt", "dm:es")

_CODE_LENGTH = 4
_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"
_SLAVIC_OR_GERMANIC = "[wk]|cz"


class _Rule(NamedTuple):
    """A rule that encodes any of ``spellings`` as ``sound`` when preceded by ``left`` and followed by ``right``.

    ``left`` and ``right`` are regex patterns. A ``romance`` rule is skipped for words that look Slavic or Germanic.
    """

    spellings: str
    sound: str
    left: str = ""
    right: str = ""
    romance: bool = False


# At each position in a word, the first matching rule consumes its spelling. Unmatched letters are skipped.
_RULES = (
    _Rule("a e i o u y", "A", left="^"),
    _Rule("bb b", "P"),
    _Rule("ch", "K", right="ia|[ts]"),
    _Rule("ch", "K", left=f"{_CONSONANT}a", right="[^ie]|$"),
    _Rule("ch", "K", left="[bm]a", right="er"),
    _Rule("ch", "K", left=".", right="ae"),
    _Rule("ch", "K", left="^", right="arac|aris|or(?!e)|ym|em"),
    _Rule("ch", "K", left="^s|^m|^sch.*|^mc.*"),
    _Rule("ch", "K", left="or", right="es|id"),
    _Rule("ch", "K", left="ar", right="it"),
    _Rule("ch", "K", left="^|[aeou]", right="[bfhlmnrvw]|$"),
    _Rule("ch", "X"),
    _Rule("c", "S", left="^", right="aesar"),
    _Rule("c", "K", left="wi", right="z"),
    _Rule("cz ce ci cy", "S"),
    _Rule("cci", "X", right="a"),
    _Rule("c", "K", left="^m", right="c[ei]"),
    _Rule("cc", "K", left="^m"),
    _Rule("cc", "K", right="hu"),
    _Rule("cce cch cci", "KS", left="^a"),
    _Rule("cce", "KS", left="u", right="[es]"),
    _Rule("cce cch cci", "X"),
    _Rule("cc cg ck cq c", "K"),
    _Rule("dge dgi dgy", "J"),
    _Rule("dg", "TK"),
    _Rule("dd dt d", "T"),
    _Rule("ff f", "F"),
    _Rule("gh", "J", left="^", right="i"),
    _Rule("gh", "K", left=f"^|{_CONSONANT}"),
    _Rule("gh", "", left="[bdh]..?|[bh]...|i"),
    _Rule("gh", "F", left="[cglrt].u"),
    _Rule("gh", "K"),
    _Rule("g k p", "", left="^", right="n"),
    _Rule("gn", "KN", left=f"^{_VOWEL}"),
    _Rule("gn", "N", right="(?!ey)", romance=True),
    _Rule("gn", "KN"),
    _Rule("g", "K", left="^", right="y|e[bilprsy]|i[beln]"),
    _Rule("g", "K", left="^(?![dmr]an$|[dmr]anger).*[^ei]", right="er"),
    _Rule("g", "K", left="^(?![dmr]anger).*[^eior]", right="y"),
    _Rule("gg g", "K", left="^sch.*"),
    _Rule("g", "J", right="e(?!t)|[iy]"),
    _Rule("gg", "J", left="[ao]", right="i"),
    _Rule("gg g", "K"),
    _Rule("h", "H", left=f"^|{_VOWEL}", right=_VOWEL),
    _Rule("j", "H", left="^", right="ose$"),
    _Rule("j", "J", right="ose|$"),
    _Rule("jj j", "", left="[kls]"),
    _Rule("j", "", left=".", right="[bklmnstz]"),
    _Rule("jj j", "J"),
    _Rule("kk k", "K"),
    _Rule("ll l", "L"),
    _Rule("mb", "M", left="u", right="er|$"),
    _Rule("mm m", "M"),
    _Rule("nn n", "N"),
    _Rule("p", "", left="^", right="s"),
    _Rule("ph", "F"),
    _Rule("pb pp p", "P"),
    _Rule("qq q", "K"),
    _Rule("r", "", left="(?<!m[ae])ie", right="$", romance=True),
    _Rule("rr r", "R"),
    _Rule("s", "", left="[iy]", right="l"),
    _Rule("s", "", left="[ao]i", right="$"),
    _Rule("s", "X", left="^", right="ugar"),
    _Rule("sh", "S", right="eim|oek|olm|olz"),
    _Rule("sch", "SK", right="ed|em|oo|uy"),
    _Rule("sch sh", "X"),
    _Rule("sce sci scy", "S"),
    _Rule("sc_ sc", "SK"),
    _Rule("ss sz s", "S"),
    _Rule("tio", "X", right="n"),
    _Rule("tch tia", "X"),
    _Rule("th", "T", right="[ao]m"),
    _Rule("th tt", "T", left="^sch.*"),
    _Rule("th", "0"),
    _Rule("tt", "0", right="h"),
    _Rule("td tt t", "T"),
    _Rule("vv v", "F"),
    _Rule("wr", "R", left="."),
    _Rule("w", "A", left="^", right=f"{_VOWEL}|h"),
    _Rule("w", "", left="^sch.*"),
    _Rule("wicz witz", "TS"),
    _Rule("x", "S", left="^"),
    _Rule("x", "", left="[ao]u", right="$"),
    _Rule("xc xx x", "KS"),
    _Rule("zh", "J"),
    _Rule("zz z", "S"),
)


def _build_when_clause(spelling: str, rule: _Rule, word: str) -> str:
    """Build the SQL WHEN clause for one spelling of a rule. An underscore in the spelling matches any letter."""
    predicates = [f"substr({word}, scan.at, {len(spelling)}) LIKE '{spelling}'"]
    if rule.left:
        predicates.append(
            f"left({word}, scan.at - 1) RLIKE {sql_string_literal(f'(?:{rule.left})$')}"
        )
    if rule.right:
        predicates.append(
            f"substr({word}, scan.at + {len(spelling)}) RLIKE {sql_string_literal(f'^(?:{rule.right})')}"
        )
    if rule.romance:
        predicates.append(f"{word} NOT RLIKE '{_SLAVIC_OR_GERMANIC}'")
    return f"WHEN {' AND '.join(predicates)} THEN '{len(spelling)}{rule.sound}'"


def double_metaphone(column: str) -> Column:
    """Return the primary Double Metaphone code, at most four characters long, of the term in the named column.

    The result is null if the term contains anything other than the letters a to z, or if its code is empty.
    """
    word = quote_identifier(column)
    spelling_rules = sorted(
        ((s, rule) for rule in _RULES for s in rule.spellings.split()),
        key=lambda e: e[0][0],
    )
    letter_cases = " ".join(
        f"WHEN '{letter}' THEN CASE {' '.join(_build_when_clause(s, rule, word) for s, rule in entries)} ELSE '1' END"
        for letter, entries in groupby(spelling_rules, key=lambda entry: entry[0][0])
    )
    # Each step is encoded as a string: the number of letters consumed, followed by their phonetic code.
    code_sql = f"""
        aggregate(
            sequence(1, length({word})),
            struct(1 AS at, '' AS code),
            (scan, _) -> IF(
                scan.at > length({word}) OR length(scan.code) >= {_CODE_LENGTH},
                scan,
                transform(
                    array(CASE substr({word}, scan.at, 1) {letter_cases} END),
                    step -> struct(scan.at + int(left(step, 1)) AS at, scan.code || substr(step, 2) AS code)
                )[0]),
            scan -> IF(scan.code = '', NULL, left(scan.code, {_CODE_LENGTH})))"""
    return when(col(word).rlike(r"\A[a-z]+\z"), expr(code_sql))

"""Test column functions against manually verified values and brute-force implementations."""

import itertools
import math
import random

import pytest
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BooleanType, ByteType, DecimalType, FloatType, LongType

from termloom.errors import InvalidRequest
from termloom.functions import geo, positions, values
from termloom.functions.expressions import sql_string_literal
from termloom.functions.phonetic import double_metaphone
from termloom.functions.snippets import (
    Highlight,
    Summarize,
    first_excerpt,
    locate_words,
)
from termloom.functions.text import Analyzer
from termloom.sources.scratch import local_table

ANALYZER = Analyzer()


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to a list of inputs and collects the results."""

    def run(function, inputs, data_type="string"):
        df = local_table(spark, [(value,) for value in inputs], f"value {data_type}")
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return run


@pytest.fixture
def check(apply):
    def run(function, expected):
        assert dict(zip(expected, apply(function, expected))) == expected

    return run


def test_analyzer_tokenizes_lowercases_and_removes_stop_words(check):
    check(
        ANALYZER.terms,
        {
            "The OLD-harbour of Ærø": ["old", "harbour", "ærø"],
            "café snake_case2 ½🌿x": ["café", "snake_case2", "½", "x"],
            "to be or not to be": [],
            "": [],
            None: [],
        },
    )


def test_custom_stop_words_replace_defaults(check):
    check(Analyzer(stop_words=("OLD",)).terms, {"the old town": ["the", "town"]})


def test_chinese_is_segmented_into_unigrams_and_bigrams(check):
    check(
        Analyzer(segment_chinese=True).terms,
        {"大学生Tom的": ["大", "大学", "学", "学生", "生", "tom", "的"]},
    )


def test_stemmer_strips_longest_suffix_and_keeps_at_least_three_characters(check):
    stems = {
        "boxes": "box",
        "ties": "tie",
        "sing": "sing",
        "sings": "sing",
        "kindly": "kind",
        "𝔞𝔟s": "𝔞𝔟s",
    }
    check(ANALYZER.language("en").stem, stems)
    check(ANALYZER.language(" German ").stem, {"zeitungen": "zeit"})
    check(ANALYZER.language("tamil").stem, {"boxes": "boxes"})


def test_resolves_language_by_name_or_code(check):
    check(
        ANALYZER.language_name,
        {" FR ": "french", "Spanish": "spanish", "en-GB": None, "": None, None: None},
    )


def test_parse_number_accepts_only_well_formed_decimals(check):
    check(values.parse_number, {"5.": 5.0, ".5": 0.5, "-1E3": -1000.0, "+7": 7.0})
    malformed = [
        "",
        " 1",
        "1\n",
        "1,200",
        "0x1F",
        "1d",
        "NaN",
        "inf",
        "1e999",
        "١٢",
        ".",
    ]
    check(values.parse_number, dict.fromkeys(malformed))


def test_tags_split_on_literal_separator(check):
    check(
        lambda text: values.split_tags(text, "|"),
        {" Sea |a,b||SEA": ["sea", "a,b"], None: []},
    )
    check(lambda text: values.split_tags(text, "\\"), {"a\\b": ["a", "b"]})


def test_decodes_stored_strings_to_spark_types(check):
    def make_decoder(data_type):
        return lambda text: values.decode_value(text, data_type)

    check(
        make_decoder(LongType()),
        {
            "+15": 15,
            "12.8": None,
            " 1": None,
            "9" * 20: 2**63 - 1,
            "-" + "9" * 20: -(2**63),
        },
    )
    check(make_decoder(ByteType()), {"300": 127, "-5": -5})
    check(
        make_decoder(BooleanType()), {"true": True, "1": True, "True": False, "": False}
    )
    check(
        make_decoder(FloatType()),
        {
            "0.5": 0.5,
            "1e39": math.inf,
            "-INFINITY": -math.inf,
            "1f": None,
            "-nan": None,
        },
    )
    check(make_decoder(DecimalType(20, 0)), {str(2**64 - 1): 2**64 - 1})


def test_hamming_distance_supports_arbitrary_length_binary(apply):
    rng = random.Random(1)
    pairs = [[rng.randbytes(size), rng.randbytes(size)] for size in range(20)]
    expected = [(int.from_bytes(a) ^ int.from_bytes(b)).bit_count() for a, b in pairs]
    pairs += [[b"a", b""], [b"", None]]
    distances = apply(
        lambda pair: values.hamming_distance(pair[0], pair[1]), pairs, "array<binary>"
    )
    assert distances == [*expected, None, None]


def test_parse_point_expects_longitude_then_latitude(check):
    check(
        geo.parse_point,
        {
            " 2.15e1 , +38.25": (21.5, 38.25),
            "-180,90": (-180.0, 90.0),
            "0,0": (0.0, 0.0),
        },
    )
    check(
        geo.parse_point,
        dict.fromkeys(["90,180", "1,2,3", "NaN,1", "1", "", None, "\t1,2"]),
    )


@pytest.mark.parametrize(
    ("centre", "point", "km"),
    [
        ((-76.6, 2.44), "-76.53,3.45", 112.576),
        ((179.5, 0.0), "-179.5,0", 111.195),
        ((0.0, 89.5), "180,89.5", 111.195),
        ((21.5, 38.25), "-158.5,-38.25", 20_015.114),
    ],
)
def test_radius_filter_uses_great_circle_distance(apply, centre, point, km):
    def is_within(radius_km):
        return apply(
            lambda text: geo.within(geo.parse_point(text), *centre, radius_km * 1000),
            [point],
        )[0]

    assert is_within(km + 0.002)
    assert not is_within(km - 0.002)


def test_phrase_count_and_min_gap_match_brute_force(apply):
    rng = random.Random(2)
    cases = []
    for _ in range(300):
        tokens, phrase = rng.choices("abc", k=rng.randint(0, 12)), rng.choices(
            "abc", k=rng.randint(1, 4)
        )
        cases.append(
            [
                [pos for pos, token in enumerate(tokens) if token == term]
                for term in phrase
            ]
        )

    def get_gaps(position_lists):
        ordered_matches = (
            match
            for match in itertools.product(*position_lists)
            if all(a < b for a, b in itertools.pairwise(match))
        )
        return [match[-1] - match[0] - len(match) + 1 for match in ordered_matches]

    assert apply(positions.phrase_count, cases, "array<array<long>>") == [
        get_gaps(case).count(0) for case in cases
    ]
    assert apply(positions.min_phrase_gap, cases, "array<array<long>>") == [
        min(get_gaps(c), default=None) for c in cases
    ]


def test_highlight_preserves_case_whitespace_and_literal_tags(check):
    def highlight(text):
        return Highlight(tags=("$1\\", "]")).apply(
            text, lit(["sea"]), ANALYZER.cutter()
        )

    check(
        highlight,
        {
            "SEA,\n sea-Sea seas": "$1\\SEA],\n $1\\sea]-$1\\Sea] seas",
            "": "",
            None: None,
        },
    )


def test_summary_fragments_do_not_overlap(check):
    def summarize(text):
        return Summarize(fragments=2, length=2, separator=" | ").apply(
            text, lit(["x"]), ANALYZER.cutter()
        )

    check(
        summarize,
        {
            "x a b c\nd (X)": ("x a | d (X)", 2),
            "a x x x b c x": ("a x x | x b", 2),
            "a b c": ("a b", 0),
            " \n": ("", 0),
            None: (None, 0),
        },
    )


def test_first_excerpt_matches_single_fragment_summary(apply):
    rng = random.Random(3)
    texts = [
        None,
        *(
            " ".join(rng.choices(["a", "b-c", "?", "X,", "a/y"], [9, 9, 9, 1, 1], k=n))
            for n in range(60)
        ),
    ]
    terms = lit(["y", "x"])
    summaries = apply(
        lambda text: Summarize(fragments=1).apply(text, terms, ANALYZER.cutter())[
            "text"
        ],
        texts,
    )
    assert (
        apply(
            lambda text: first_excerpt(locate_words(text, ANALYZER.cutter()), terms),
            texts,
        )
        == summaries
    )


def test_rejects_invalid_formatting_options():
    with pytest.raises(InvalidRequest):
        Highlight(tags=("<b>", ""))
    with pytest.raises(InvalidRequest):
        Summarize(fragments=0)


def test_phonetic_codes(check):
    codes = {
        "smith": "SM0",
        "schmidt": "XMT",
        "knight": "NT",
        "philip": "FLP",
        "müller": None,
        "h": None,
        "r2": None,
    }
    check(lambda _: double_metaphone("value"), codes)


def test_phonetic_codes_match_apache_commons(spark, apply):
    fragments = """a e i o u y b c d f g h j k l m n p q r s t v w x z ch sch gh gn cc cz th tt wr mb mc ough ier ion
        ia er or ore ey ar it es id ae arac ym em om aesar ugar eim oo danger jose wicz witz""".split()
    rng = random.Random(4)
    words = sorted(
        {"".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(4000)}
    )
    encode = (
        spark._jvm.org.apache.commons.codec.language.DoubleMetaphone().doubleMetaphone
    )
    assert dict(zip(words, apply(lambda _: double_metaphone("value"), words))) == {
        w: encode(w) or None for w in words
    }


@pytest.mark.parametrize(
    "text", ["it's", "a\\", "\\%", "${spark.master}", '"\n', "𝔞", None]
)
def test_sql_string_literal_round_trips_arbitrary_text(apply, text):
    assert apply(lambda _: expr(sql_string_literal(text)), [""]) == [text]

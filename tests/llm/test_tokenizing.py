import math
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termloom.llm import word_cache
from termloom.llm.byte_pairs import TextEncoder
from termloom.llm.jobs import BYTE_PAIR_FILE, SENTENCE_PIECE_FILE
from termloom.llm.sentence_pieces import SentencePieceTokenizer
from termloom.llm.viterbi import UNKNOWN, Segmenter, to_code_points
from termloom.llm.word_cache import resolve_tokenizer_path
from termloom.sources.scratch import local_table
from tests.llm.corpora import documents, make_corpus_with_duplicates

FRAGMENTS = [
    *[
        " ",
        " ",
        " ",
        "   ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        " ",
        " ",
        "　",
        "\x85",
        "\x1c",
        "\x00",
    ],
    *[
        "the",
        "international",
        "ization",
        "I",
        "aaa",
        "é",
        "ß",
        "漢字",
        "🙂",
        "𝔘",
        "привет",
        "42",
        "1234567",
    ],
    *[".", ",", "...", "'s", "'", "----", "=", "()", "<|endoftext|>", "<s>", "<0x41>"],
]


def make_edge_case_texts(seed):
    rng = random.Random(seed)
    mixed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(600)
    ]
    long_texts = [
        " " * 100,
        "a" * 100_001,
        "ab" * 300,
        "international" * 9,
        "many words here. " * 20_000,
    ]
    return (
        [text for _, text in make_corpus_with_duplicates(seed, 20)]
        + mixed_texts
        + long_texts
    )


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCE_PIECE_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return SentencePieceTokenizer(resolve_tokenizer_path(SENTENCE_PIECE_FILE))


def test_sentencepiece_matches_reference_and_round_trips(spark, library, model):
    rng = random.Random(0)
    random_token_texts = [
        "".join(library.decode([rng.randrange(259, 32000)]) for _ in range(6))
        for _ in range(1500)
    ]
    texts = make_edge_case_texts(0) + random_token_texts
    ids_col = model.encode(col("text"))
    checked_col = model.encode_checked(col("text"))
    rows = (
        documents(spark, enumerate(texts))
        .select("text", ids_col, model.decode(ids_col), checked_col)
        .collect()
    )
    assert len(rows) == len(texts)
    for text, token_ids, decoded, checked_result in rows:
        assert token_ids == (None if text is None else library.encode(text)), repr(text)
        assert decoded == text
        assert tuple(checked_result) == (token_ids, None if text is None else True)


def test_decodes_special_and_invalid_token_ids(spark, library, model):
    invalid_utf8_ids = [
        library.piece_to_id(piece) for piece in ("<0xE6>", "<0xBC>", "▁the", "<0xFF>")
    ]
    in_vocab = [
        [],
        [library.bos_id(), *library.encode("a b"), library.eos_id()],
        [library.unk_id()],
        invalid_utf8_ids,
    ]
    rows = enumerate([*in_vocab, None, [None], [-1], [10**6]])
    decoded_df = local_table(spark, rows, "n int, ids array<int>").select(
        "n", model.decode(col("ids"))
    )
    unk_text = library.decode([library.unk_id()])
    expected = [
        "",
        *(library.decode(ids) for ids in in_vocab[1:]),
        None,
        unk_text,
        unk_text,
        unk_text,
    ]
    assert [text for _, text in sorted(decoded_df.collect())] == expected


def test_literal_whitespace_marker_does_not_round_trip(spark, model):
    round_trip_col = model.encode_checked(col("text"))["decodes_back"]
    assert documents(spark, [(1, "a▁b")]).select(round_trip_col).first()[0] is False
    assert documents(spark, []).select(round_trip_col).collect() == []


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=4), st.floats(-9, -0.1), max_size=12
    ),
    st.lists(
        st.text("abcx", min_size=1, max_size=10)
        | st.text("abc", min_size=70, max_size=80),
        min_size=1,
    ),
)
def test_unigram_search_finds_optimal_segmentation(multichar_scores, words):
    scores = {"a": -3.0, "b": -3.5, "c": -4.0, **multichar_scores}

    @cache
    def get_best_score(word):
        prefixes = [
            (0.0 if word[:n] == "x" else scores.get(word[:n], -math.inf), n)
            for n in range(1, len(word) + 1)
        ]
        return max(
            (score + get_best_score(word[n:]) for score, n in prefixes), default=0.0
        )

    _, piece_ids = Segmenter(list(scores), list(scores.values()), merges=False).cut(
        to_code_points(words)
    )
    pieces = [
        "x" if piece_id == UNKNOWN else list(scores)[piece_id] for piece_id in piece_ids
    ]
    assert "".join(pieces) == "".join(words)
    assert sum(scores.get(piece, 0.0) for piece in pieces) == pytest.approx(
        sum(map(get_best_score, words))
    )


@pytest.mark.parametrize("name", [BYTE_PAIR_FILE, "word_bpe_49k.json"])
def test_bpe_matches_reference_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 20_000)
    path = resolve_tokenizer_path(name)
    texts = make_edge_case_texts(1)
    tokenizer = Tokenizer.from_file(path)
    encoder = TextEncoder(Path(path).read_text(encoding="utf-8"))
    column = pa.array(texts)
    actual = [
        ids.tolist()
        for start in range(0, len(texts), 40)
        for ids in encoder.encode(column[start : start + 40])
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]

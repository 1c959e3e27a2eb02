import hashlib
import random
import struct
import sys
from itertools import accumulate

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from termloom.llm import jobs
from termloom.llm.chunked_bpe import SPLIT_PATTERN, ByteLevelBpe, ChunkingConfig
from termloom.llm.rank_merges import RankedVocabulary, read_ranks
from termloom.llm.unicode_tables import SymbolOverrides
from termloom.llm.word_cache import resolve_tokenizer_path
from termloom.sources.scratch import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_corpus_with_duplicates
from tests.support import collect_sorted_rows

# Synthetic texts that stress chunk boundaries: contractions, whitespace runs, and pre-tokens far longer than a chunk.
AWKWARD_TEXTS = [
    "we'll they're it's ''s'll'l 'd" * 9,
    "a  b   c\n\n d \t   e" * 9 + " " * 70,
    "x" * 3000 + " 12345" * 5 + "9" * 500,
    "🙂é漢" * 400 + "<|endoftext|>",
    " " * 700 + "end",
]


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path(jobs.RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(ranks_path),
        special_tokens={},
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    text=st.text("'slre 1\n.é", max_size=60),
    size=st.integers(3, 12),
    overlap=st.integers(3, 12),
    pattern=st.sampled_from([SPLIT_PATTERN, r"(?s).{1,3}"]),
)
def test_stitched_chunk_scans_match_full_scan(text, size, overlap, pattern):
    chunking = ChunkingConfig(pattern, size, min(overlap, size))
    scans = [
        chunking.scan(text[start : start + size + chunking.overlap])
        for start in range(0, len(text), size)
    ]
    assert chunking.stitch(text, scans).tolist() == [
        0,
        *accumulate(map(len, regex.findall(pattern, text))),
    ]


def test_chunk_boundaries_in_prose_need_no_rescan(monkeypatch):
    text = "Some words, and it's 2 more.  " * 40
    chunking = ChunkingConfig(size=50, overlap=16)
    scans = [
        chunking.scan(text[start : start + 66]) for start in range(0, len(text), 50)
    ]
    monkeypatch.delattr(regex, "match")
    assert chunking.stitch(text, scans)[-1] == len(text)


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_tiktoken_for_any_rank_order(seed):
    rng = random.Random(seed)
    words = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(90)}
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *rng.sample(words, len(words))]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    pieces = [
        "".join(rng.choices("aabc", k=rng.choice([0, 1, 3, 5, 20, 128, 129, 600])))
        for _ in range(200)
    ]
    encoded = RankedVocabulary(ranks).encode(pa.array(pieces))
    assert [ids.tolist() for ids in encoded] == [
        reference.encode_ordinary(piece) for piece in pieces
    ]


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(size=64, overlap=16),
        ChunkingConfig(size=5, overlap=3),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(
    any_spark, ranks_path, library, chunking
):
    rows = [
        *make_corpus_with_duplicates(0, 15),
        *enumerate(AWKWARD_TEXTS),
        *enumerate(AWKWARD_TEXTS[:2] + EDGE_CASE_TEXTS),
    ]
    rows += [(None, AWKWARD_TEXTS[0]), (None, AWKWARD_TEXTS[1]), (None, None)]
    tokenizer = ByteLevelBpe(ranks_path, chunking)
    encoded_df = tokenizer.encode(documents(any_spark, rows)).withColumn(
        "decoded", tokenizer.decode(col("ids"))
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(encoded_df) == sorted(expected, key=repr)


def test_pretokenization_matches_tiktoken_for_every_character(
    spark, ranks_path, library
):
    all_code_points = "".join(map(chr, range(sys.maxunicode + 1)))
    characters = [
        *regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", all_code_points),
        "\ue000",
        "\u0378",
        chr(sys.maxunicode),
    ]
    # A symbol is grouped with the following apostrophe, so the ids distinguish it from a letter, number or whitespace.
    texts = [
        "'s ".join(characters[start : start + 5000]) + "'s"
        for start in range(0, len(characters), 5000)
    ]
    # Runs of letters longer than the overlap force stitching to fall back to the full text.
    texts += ["".join(characters[start::50]) * 6 + "'s" for start in range(2)]
    ids_by_doc = dict(
        ByteLevelBpe(ranks_path)
        .encode(documents(spark, list(enumerate(texts))))
        .collect()
    )
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if ids_by_doc[doc_id] != library.encode_ordinary(text)
    ] == []


def test_symbol_overrides_split_words_within_and_across_chunks():
    text = "abcdefghijéèk lmê"
    chunking = ChunkingConfig(size=4, overlap=3, signs=SymbolOverrides("èé"))
    scans = [chunking.scan(text[start : start + 7]) for start in range(0, len(text), 4)]
    assert chunking.stitch(text, scans).tolist() == [0, 10, 12, 13, 17]
    assert SymbolOverrides("").mask(text) == text


def test_encodes_very_long_text(spark, ranks_path, library):
    text = " ".join(AWKWARD_TEXTS[:2] + EDGE_CASE_TEXTS[1:]) * 2000 + "ab" * 20_000
    [row] = ByteLevelBpe(ranks_path).encode(documents(spark, [(1, text)])).collect()
    assert row.ids == library.encode_ordinary(text)


def test_decode_returns_raw_bytes_or_null(spark, ranks_path, library):
    lead_byte_id = library.encode_single_token(b"\xc3")
    ids_df = local_table(
        spark,
        [([lead_byte_id],), ([],), (None,), ([1, None],), ([-1],), ([10**6],)],
        "ids array<int>",
    )
    decoded_df = ids_df.select(ByteLevelBpe(ranks_path).decode(col("ids")))
    assert [value for (value,) in decoded_df.collect()] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_decoding_batch_in_slices_preserves_rows(ranks_path, library):
    vocabulary = RankedVocabulary(read_ranks(ranks_path))
    list_type = pa.list_(pa.int32())
    rows = [
        [300, 4000] * 200_000,
        None,
        [],
        [77] * 200_000,
        [5, 6],
        None,
        [9] * 100_000,
        [],
    ]
    expected = [None if ids is None else library.decode_bytes(ids) for ids in rows]
    assert vocabulary.decode(pa.array(rows, list_type)).to_pylist() == expected
    assert vocabulary.decode(pa.array([], list_type)).to_pylist() == []


def test_handles_empty_input(spark, ranks_path):
    assert ByteLevelBpe(ranks_path).encode(documents(spark, [])).collect() == []


def test_rejects_invalid_chunking_config_and_vocabulary():
    with pytest.raises(ValueError, match="overlap"):
        ChunkingConfig(size=8, overlap=2)
    with pytest.raises(ValueError, match="unmatched"):
        ChunkingConfig(r"\w+").scan("two words")
    with pytest.raises(ValueError, match="every byte"):
        RankedVocabulary({b"a": 0})


def test_job_digests_match_tiktoken(spark, sample_dir, library):
    expected = []
    for doc_id, text in (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = library.encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode_bytes(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(jobs.byte_pair_ids(spark, sample_dir)) == sorted(
        expected, key=repr
    )

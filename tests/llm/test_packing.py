from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termloom.llm.jobs import BYTE_PAIR_FILE
from termloom.llm.packing import assemble_sequences, pack_documents, plan_packs
from termloom.llm.word_cache import resolve_tokenizer_path
from termloom.sources.scratch import local_table
from tests.llm.corpora import documents, make_corpus_with_duplicates


def decode_token_ids(id_bytes):
    return np.frombuffer(id_bytes, "<u4").tolist()


@given(st.dictionaries(st.integers(1, 16), st.integers(1, 10**9)))
def test_plan_assigns_every_piece_within_capacity(histogram):
    plan = plan_packs(histogram, 16)
    packed_counts = Counter()
    for pattern, n_packs in plan:
        assert sum(pattern) <= 16
        for length in pattern:
            packed_counts[length] += n_packs
    assert packed_counts == histogram and len(plan) <= 2 * len(histogram)
    assert sum(n_packs for pattern, n_packs in plan if sum(pattern) <= 8) <= 1


@given(st.dictionaries(st.integers(1, 16), st.integers(1, 40)))
def test_plan_matches_naive_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        if pack_lengths and pack_lengths[0] + length <= 16:
            pack_lengths[0] += length
        else:
            pack_lengths.append(length)
    assert sorted(
        sum(pattern) for pattern, n in plan_packs(histogram, 16) for _ in range(n)
    ) == sorted(pack_lengths)


def test_shortest_pack_is_filled_first():
    assert sorted(plan_packs({7: 1, 5: 1, 2: 1}, 10)) == [((5, 2), 1), ((7,), 1)]


def test_every_token_is_packed_exactly_once(any_spark):
    path = resolve_tokenizer_path(BYTE_PAIR_FILE)
    rows = make_corpus_with_duplicates(8) + [
        (6000 + n, "all of one length") for n in range(70)
    ]
    rows += [
        (7000, "a long text. " * 5000),
        (7001, "repeated"),
        (7001, "repeated"),
        (None, "no id"),
    ]
    pieces = pack_documents(documents(any_spark, rows), path, capacity=64).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, pos, token_id, len(ids)) for pos, token_id in enumerate(ids)
        ]
    actual = [
        (p.doc_id, pos, token_id, p.doc_tokens)
        for p in pieces
        for pos, token_id in enumerate(decode_token_ids(p.ids), start=p.start)
    ]
    assert Counter(actual) == Counter(expected)

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.length == len(piece.ids) // 4
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 64
    )
    assert len(expected) / (64 * len(sequence_lengths)) > 0.99


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(0, 2, [3]), (0, 0, [1, 2]), (1, 0, [4, 5]), (2, 0, [6] * 8)]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in pieces
    ]
    sequences_df = assemble_sequences(
        local_table(
            spark, rows, "sequence_id long, offset long, length long, ids binary"
        ),
        8,
        9,
    )
    assert sorted(
        (row.sequence_id, row.n_tokens, decode_token_ids(row.ids))
        for row in sequences_df.collect()
    ) == [
        (0, 3, [1, 2, 3, 9, 9, 9, 9, 9]),
        (1, 2, [4, 5]),
        (2, 8, [6] * 8),
    ]


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(BYTE_PAIR_FILE)
        ).collect()
        == []
    )

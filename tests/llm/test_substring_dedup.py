import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from termloom.llm.arrays import RaggedArray
from termloom.llm.fm_index import FMIndex, WaveletTree
from termloom.llm.hashing import find_minimizers
from termloom.llm.substring_dedup import remove_repeated_words
from tests.llm.corpora import documents, make_corpus_with_duplicates, split_words
from tests.support import collect_sorted_rows


def brute_force_dedup(rows, window):
    min_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = split_words(text)
        for i in range(len(words) - window + 1):
            min_doc_ids.setdefault(tuple(words[i : i + window]), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        dup_starts = [
            i
            for i in range(len(words) - window + 1)
            if min_doc_ids[tuple(words[i : i + window])] < doc_id
        ]
        removed = {i + offset for i in dup_starts for offset in range(window)}
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


def result(docs_df, window):
    deduped_rows = remove_repeated_words(docs_df, window).collect()
    return sorted(
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
        for row in deduped_rows
    )


def test_matches_brute_force(any_spark):
    for seed, window in enumerate((13, 3)):
        rows = make_corpus_with_duplicates(seed)
        assert result(documents(any_spark, rows), window) == sorted(
            brute_force_dedup(rows, window)
        )


def test_finds_duplicates_at_end_of_long_text(spark):
    long_text = " ".join(f"w{n}" for n in range(150_000))
    rows = [
        (1, long_text[-200:]),
        (2, long_text),
        (3, "la " * 40_000),
        (4, "la " * 13 + "x" * 300_000),
    ]
    assert result(documents(spark, rows), 13) == sorted(brute_force_dedup(rows, 13))


def test_removes_all_occurrences_from_later_documents(crowded_spark):
    filler = [(n, f"w{n} " * 500) for n in range(100, 110)]
    rows = [
        (1, "a b c"),
        *((n, "a b c - a b c + a b c") for n in range(2, 30)),
        *filler,
    ]
    assert result(documents(crowded_spark, rows), 3) == sorted(
        brute_force_dedup(rows, 3)
    )


def test_preserves_non_duplicate_text_and_extra_columns(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, " x\ta  b\nc y \n"),
        (None, "z a b c"),
        (8, None),
        (9, "p q r p q r"),
    ]
    docs_df = documents(spark, rows).withColumn(
        "odd.name", create_map(lit("id"), "doc_id")
    )
    deduped_df = remove_repeated_words(docs_df, 3)
    assert deduped_df.columns == [
        *docs_df.drop("n_words", "n_removed").columns,
        "n_words",
        "n_removed",
    ]
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_removed", "block", "`odd.name`.id"
    ) == [
        (5, "a b c", 0, "block", 5),
        (5, "a b c", 0, "block", 5),
        (7, " x\ty \n", 3, "block", 7),
        (8, None, 0, "block", 8),
        (9, "p q r p q r", 0, "block", 9),
        (None, "z ", 3, "block", None),
    ]


def test_empty_input_and_null_text(spark):
    assert result(documents(spark, []), 13) == []
    assert result(documents(spark, [(1, None)]), 13) == [(1, [], 0, 0)]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=12), st.integers(0, 4)),
        min_size=1,
        max_size=8,
    )
)
def test_matching_statistics_equal_brute_force(docs):
    texts, doc_ids = zip(*docs)
    symbols = RaggedArray.of_sizes(
        np.unique(list("".join(texts)), return_inverse=True)[1] + 1,
        list(map(len, texts)),
    )
    actual = FMIndex(symbols, np.array(doc_ids)).matching_statistics(
        symbols, np.array(doc_ids)
    )

    def get_match_length(suffix, query_doc_id):
        earlier_texts = [text for text, doc_id in docs if doc_id < query_doc_id]
        return max(
            [
                0,
                *(
                    n
                    for n in range(len(suffix) + 1)
                    if any(suffix[:n] in text for text in earlier_texts)
                ),
            ]
        )

    assert actual.tolist() == [
        get_match_length(text[i:], doc_id)
        for text, doc_id in docs
        for i in range(len(text))
    ]


def test_wavelet_tree_rank_and_compression():
    rng = np.random.default_rng(0)
    symbols = np.unique(rng.zipf(1.5, 20_000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    queries = rng.choice(symbols, 200)
    positions = rng.integers(0, len(symbols) + 1, (1, 200))
    assert tree.rank(queries, positions)[0].tolist() == [
        np.sum(symbols[:p] == s) for s, p in zip(queries, positions[0])
    ]
    probs = np.bincount(symbols) / len(symbols)
    bits_per_symbol = sum(64 * len(level.bits.words) for level in tree.levels) / len(
        symbols
    )
    assert bits_per_symbol < -np.sum(probs * np.log2(probs)) + 2 < np.log2(len(probs))


def test_identical_windows_have_same_minimizer():
    keys = np.tile(np.random.default_rng(0).integers(0, 50, 1009).astype(np.uint64), 80)
    run_starts, minimizer_positions = find_minimizers(keys, 9)
    window_starts = np.arange(len(keys) - 8)
    offsets = (
        minimizer_positions[
            np.searchsorted(run_starts, window_starts, side="right") - 1
        ]
        - window_starts
    )
    assert set(offsets) <= set(range(9)) and np.array_equal(
        offsets[1009:], offsets[:-1009]
    )

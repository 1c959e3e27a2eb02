import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from termloom.llm.exact_dedup import (
    DedupCandidate,
    PatriciaTrie,
    drop_exact_duplicates,
    find_duplicates,
)
from tests.llm.corpora import documents, make_corpus_with_duplicates, split_words
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("trie_bytes", [1000, 10**8])
def test_matches_brute_force_with_and_without_trie_spill(spark, trie_bytes):
    long_text = "long text " * 300_000
    rows = make_corpus_with_duplicates(6) + [
        (6000 + n, "the same" + " " * (n % 3)) for n in range(70)
    ]
    rows += [(7000, long_text + "a"), (7001, long_text + "b"), (7002, long_text + " a")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join(split_words(text))].append((-len(text or ""), doc_id))
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    ]
    assert collect_sorted_rows(
        find_duplicates(documents(spark, rows), trie_bytes=trie_bytes)
    ) == sorted(expected, key=repr)


def test_handles_null_ids_and_duplicate_rows(spark):
    docs = documents(
        spark, [(None, "a"), (2, "a"), (2, "a"), (None, "b"), (3, None), (4, "")]
    )
    assert collect_sorted_rows(find_duplicates(docs).drop("text_sha256")) == [
        *[(2, 2, 3, True), (2, 2, 3, True), (3, 3, 2, True), (4, 3, 2, False)],
        *[(None, 2, 3, False), (None, None, 1, True)],
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "key") == [
        (2, "a", "key"),
        (3, None, "key"),
        (None, "b", "key"),
    ]


def test_handles_empty_input(spark):
    assert find_duplicates(documents(spark, [])).collect() == []


@given(st.lists(st.text("ab", max_size=9).map(str.encode)), st.integers(0, 3000))
def test_trie_spill_preserves_all_inserted_entries(keys, budget):
    trie = PatriciaTrie()
    for doc_id, key in enumerate(keys):
        trie.insert(key, DedupCandidate(0, doc_id, 1))
    spilled = list(trie.spill(budget))
    assert trie.n_bytes <= max(budget, 400)
    expected = {
        key: DedupCandidate(0, keys.index(key), count)
        for key, count in Counter(keys).items()
    }
    assert sorted([*spilled, *trie.entries()]) == sorted(expected.items())

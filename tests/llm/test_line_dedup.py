import random
from collections import defaultdict

import pytest

from termloom.llm.line_dedup import (
    LineCountStore,
    drop_frequent_lines,
    drop_lines,
    hash_lines,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("n_batches", "fanout"), [(1, 4), (7, 2)])
def test_matches_brute_force_regardless_of_batching(spark, n_batches, fanout):
    rng = random.Random(7)
    line_pool = [
        "Menu",
        " menu\r",
        "\x0bMENU",
        "École A",
        "école a",
        "École a",
        " menu",
        "",
        "  ",
        "\x1c",
    ]
    line_pool += [f"line {n}" for n in range(40)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 8))) for _ in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        "twice\n" * 20,
        "\n".join(f"line {n}" for n in range(50_000)),
    ]
    rows = [
        *enumerate(texts),
        *[(900, "repeated row\nMenu")] * 10,
        (900, "other text"),
        (None, "x\nmenu"),
    ]

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[line.encode().strip().lower()].add(doc_id)
    doc_ids_by_line[b""], expected = set(), []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[line.encode().strip().lower()]) < 10
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert collect_sorted_rows(
        drop_frequent_lines(documents(spark, rows), 10, n_batches, fanout)
    ) == sorted(expected, key=repr)


def test_store_compacts_runs_and_can_be_reopened(spark, tmp_path):
    batches = [documents(spark, [(n, f"footer\nown {n}")]) for n in range(5)]
    snapshots = []
    for batch in batches:
        store = LineCountStore(spark, tmp_path, min_docs=3, fanout=2)
        store.add(hash_lines(batch))
        snapshots.append((list(map(len, store.levels)), store.frequent().count()))
    assert snapshots == [
        ([1], 0),
        ([0, 1], 0),
        ([1, 1], 1),
        ([0, 0, 1], 1),
        ([1, 0, 1], 1),
    ]
    assert (
        spark.read.parquet(str(tmp_path / store.levels[0][0])).count() == 1
    ), "the footer is counted no further"
    assert collect_sorted_rows(
        drop_lines(batches[0], hash_lines(batches[0]), store.frequent())
    ) == [(0, "own 0", 2, 1)]
    with pytest.raises(ValueError):
        LineCountStore(spark, tmp_path, min_docs=4)


def test_handles_empty_input(spark):
    assert drop_frequent_lines(documents(spark, []), n_batches=2).collect() == []

import random
import re
from collections import Counter

import pytest

from termloom.llm.suffix_dedup import remove_repeated_bytes
from tests.event_log import capture_event_log
from tests.llm.corpora import documents, random_words, make_corpus_with_duplicates


def brute_force_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + length] for _, data in texts for i in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], deduped_bytes


def assert_equals_brute_force(spark, rows, length):
    deduped_rows = remove_repeated_bytes(documents(spark, rows), length).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, length), key=repr)


def test_matches_brute_force(any_spark):
    assert_equals_brute_force(any_spark, make_corpus_with_duplicates(1), 60)


def test_duplicates_near_length_threshold(spark):
    rng = random.Random(2)
    source = "".join(rng.choices("abcdefgh ", k=200_000))
    rows = [
        (0, source),
        (None, "r" * 401),
        (-2, "s" * 400),
        (-3, "ab" * 450),
        (-4, source[-500:] + "!"),
    ]
    for n in range(1, 150):
        rows.append(
            (
                n,
                f"<{n}>" * (n % 3)
                + source[1000 * n : 1000 * n + 395 + n % 12]
                + f"[{n}]" * (n % 2),
            )
        )
    text = " ".join(random_words(rng, 200))
    rows += [
        (200, text[:600]),
        (201, text[:300]),
        (202, text[300:600]),
        (203, text[620:]),
    ]
    assert_equals_brute_force(spark, [*rows, rows[-1]], 400)


def test_empty_input_and_null_or_short_texts(spark):
    assert_equals_brute_force(spark, [], 400)
    assert_equals_brute_force(spark, [(1, None), (2, "short"), (3, "short")], 400)


def test_rejects_length_below_anchor_size(spark):
    with pytest.raises(ValueError):
        remove_repeated_bytes(documents(spark, []), 5)


def test_long_periodic_runs_do_not_cause_row_explosion(spark, tmp_path):
    # Synthetic runs with different periods, adjacent to each other, to text boundaries and to shorter runs.
    texts = [
        "-" * 1_000_000,
        f"a{'-' * 436}b{'xyz' * 700}{'zy' * 900}c",
        f"d{'seven77' * 9000}{'7' * 500}e",
        "-" * 399,
    ]
    texts += [
        f"f{'=' * 435}",
        f"{'=' * 30}g",
        f"h{'-' * 400}i",
        f"start{'+' * 9000}",
        f"start{'+' * 395}end",
    ]
    with capture_event_log(spark, tmp_path) as log:
        assert_equals_brute_force(spark, list(enumerate(texts)), 400)
        rows_written = [
            task["Task Metrics"]["Output Metrics"]["Records Written"]
            for task in log.take("TaskEnd")
        ]
    assert sum(rows_written) < 50_000

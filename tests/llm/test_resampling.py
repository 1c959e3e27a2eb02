import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from termloom.llm import resampling
from termloom.llm.resampling import HashedNgrams, resample
from tests.llm.corpora import documents, random_words, make_corpus_with_duplicates
from tests.support import collect_sorted_rows


def brute_force_resample(rows, target, percent, min_words, features):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text):
        tokens = tokenize(text)
        ngrams = [
            tokens[i : i + n]
            for n in range(1, features.longest + 1)
            for i in range(len(tokens) - n + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % features.n_buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(b for _, text in docs for b in hash_ngrams(text))
        for docs in (rows, target)
    )
    n_source = source_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            for b in hash_ngrams(text)
        ]
        log_weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(
            hashlib.sha256(b"7" if doc_id is None else b"7:%d" % doc_id).hexdigest()[
                :8
            ],
            16,
        )
        score = log_weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        sort_key = (
            len(tokenize(text)) < min_words,
            -score,
            doc_id is None,
            doc_id or 0,
            len(ratios),
        )
        scored.append((sort_key, (doc_id, len(ratios), log_weight, score)))
    sample_size = percent * sum(not sort_key[0] for sort_key, _ in scored) // 100
    ranked = [
        (*row, rank if rank <= sample_size else None)
        for rank, (_, row) in enumerate(sorted(scored), start=1)
    ]
    return sorted(ranked, key=repr)


@pytest.mark.parametrize(
    ("percent", "min_words", "longest"), [(29, 20, 1), (100, 0, 3), (0, 5, 2)]
)
def test_matches_brute_force(any_spark, percent, min_words, longest):
    rows = make_corpus_with_duplicates(1, 90)
    rows += [
        *rows[5:25],
        (None, rows[9][1]),
        (rows[9][0], "Same id, OTHER text"),
        (9000, "Kalo mi, " * 30_000),
    ]
    target = [*rows[:3], *rows[30:40]]
    features = HashedNgrams(longest, n_buckets=211)
    docs_df = documents(any_spark, rows)
    target_df = documents(any_spark, target)
    result_df = resample(
        docs_df,
        target_df,
        percent / 100,
        min_words=min_words,
        seed=7,
        features=features,
    )
    assert collect_sorted_rows(result_df) == brute_force_resample(
        rows, target, percent, min_words, features
    )


def test_breaks_ties_by_lowest_id_with_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_gumbel_noise", lambda seed: lit(0))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = [None, -(2**63), *range(0, 3000, 100), *[5000] * 67, 2**62]
    docs_df = documents(session, [(doc_id, "all alike") for doc_id in ids])
    sampled_rows = (
        resample(docs_df, docs_df, 0.35)
        .filter("rank IS NOT NULL")
        .orderBy("rank")
        .collect()
    )
    assert [(row.rank, row.doc_id) for row in sampled_rows] == list(
        enumerate(ids[1:36], start=1)
    )


def test_sample_matches_target_distribution(spark):
    rng, rare = random.Random(0), ("ax", "ut", "em")
    rows = [
        (
            n,
            " ".join(
                random_words(rng, 40, rare) if n % 10 == 0 else random_words(rng, 40)
            ),
        )
        for n in range(300)
    ]
    target = [(n, " ".join(random_words(rng, 200, rare))) for n in range(20)]
    sampled_df = resample(documents(spark, rows), documents(spark, target), 0.1).filter(
        "rank IS NOT NULL"
    )
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(range(0, 300, 10))


def test_empty_inputs_and_invalid_sample_fraction(spark):
    rows = make_corpus_with_duplicates(2, 10)
    empty_df = documents(spark, [])
    assert resample(empty_df, documents(spark, rows), 0.5).collect() == []
    result_df = resample(documents(spark, rows), empty_df, 0.5, seed=7)
    assert collect_sorted_rows(result_df) == brute_force_resample(
        rows, [], 50, 0, HashedNgrams()
    )
    with pytest.raises(ValueError, match="share"):
        resample(empty_df, empty_df, 10)

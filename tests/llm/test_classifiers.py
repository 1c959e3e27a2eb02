import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, expr, lit

from termloom.llm.language import OneVsOneClassifier, LanguageModel, fit_language_model
from termloom.llm.quality import QualityModel
from termloom.llm.sampling import count_labels, sample_by_label
from termloom.sources.scratch import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words
from tests.support import collect_sorted_rows

# Synthetic languages. Closely related pairs differ by a single syllable.
SYLLABLES = {
    "da": ("sk", "en", "hv", "ig", "at", "øj"),
    "nb": ("sk", "en", "hv", "ig", "at", "øy"),
    "es": ("la", "do", "que", "os", "ra", "ción"),
    "pt": ("la", "do", "que", "os", "ra", "ção"),
    "zh": ("山", "水", "人", "大", "中"),
}


def make_labelled_texts(seed, n_docs):
    """Yield (doc_id, text, label) rows of synthetic prose, either clean (1) or deliberately corrupted (0)."""
    rng = random.Random(seed)
    corruptions = [
        lambda w: "### ".join(w),
        lambda w: "!! ".join(w).upper(),
        lambda w: f"{w[0]} " * len(w),
    ]
    for doc_id in range(n_docs):
        words = random_words(rng, rng.randint(40, 200))
        is_clean = doc_id % 4 > 0
        yield doc_id, (
            " ".join(words) if is_clean else rng.choice(corruptions)(words)
        ), int(is_clean)


def fit_quality_model(spark, rows, **options):
    labels_df = local_table(
        spark,
        [(doc_id, label) for doc_id, _, label in rows],
        "doc_id long, quality int",
    )
    return QualityModel.fit(
        documents(spark, [row[:2] for row in rows]), labels_df, **options
    )


def predict_scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_quality_model_generalizes_to_unseen_texts(spark):
    train_rows = list(make_labelled_texts(0, 400))
    model = fit_quality_model(
        spark,
        [
            *train_rows,
            train_rows[0],
            (None, "x", 1),
            (500, None, 1),
            (501, "y", None),
            (502, "z", 7),
        ],
    )
    _, texts, labels = zip(*make_labelled_texts(1, 200))
    assert (
        sum(
            (score >= 0.7) == label
            for score, label in zip(predict_scores(spark, model, texts), labels)
        )
        >= 196
    )

    clean_text = texts[1] * 50
    *edge_case_scores, long_clean_score, mostly_junk_score = predict_scores(
        spark,
        model,
        [*EDGE_CASE_TEXTS, " ".join(texts[1::4]), clean_text + texts[0] * 2000],
    )
    assert (
        all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )
    assert mostly_junk_score < 0.3 < 0.7 < long_clean_score


def test_boilerplate_in_both_classes_does_not_cause_false_negative(spark):
    boilerplate = "Subscribe to our weekly newsletter and accept every cookie on this site to go on reading."
    rows = [
        (doc_id, f"{boilerplate}\n{text}" if doc_id < 20 or not label else text, label)
        for doc_id, text, label in make_labelled_texts(0, 200)
    ]
    assert (
        predict_scores(
            spark,
            fit_quality_model(spark, rows),
            [f"{boilerplate}\n{rows[21][1][:100]}"],
        )[0]
        >= 0.7
    )


def test_quality_model_with_fewer_than_two_classes(spark):
    assert predict_scores(spark, fit_quality_model(spark, []), ["text", None]) == [
        0.5,
        0.5,
    ]
    [score] = predict_scores(
        spark, fit_quality_model(spark, [(1, "fine", 1), (2, "also fine", 1)]), ["text"]
    )
    assert round(score, 6) == 0.75


def make_language_rows(seed, n_per_language):
    rng = random.Random(seed)
    return [
        (lang, " ".join(random_words(rng, rng.randint(20, 60), SYLLABLES[lang])))
        for lang in list(SYLLABLES) * n_per_language
    ]


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict(col("text"))
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def test_distinguishes_closely_related_languages(spark):
    train_rows = [
        *make_language_rows(0, 60),
        (None, "no label"),
        ("xx", None),
        ("xx", "123"),
    ]
    model = fit_language_model(
        local_table(spark, train_rows, "lang string, text string")
    )
    assert model.between.rivals == (("da", "nb"), ("es", "pt"), ("zh",))
    languages, texts = zip(*make_language_rows(1, 40))
    predictions = predict_languages(spark, model, texts)
    assert (
        sum(
            predicted == language
            for (predicted, _), language in zip(predictions, languages)
        )
        >= 198
    )
    assert all(0 <= score <= 1 for _, score in predictions)

    edge_case_preds = predict_languages(
        spark, model, [None, "", "12 + 3 🙂", "x", texts[0] * 10 + texts[2] * 3000]
    )
    assert (
        edge_case_preds[:3] == [("und", 0.0)] * 3
        and edge_case_preds[3][0] in SYLLABLES
        and edge_case_preds[4][0] == "es"
    )


def test_language_model_with_fewer_than_two_languages(spark):
    schema = "lang string, text string"
    assert predict_languages(
        spark, fit_language_model(local_table(spark, [], schema)), ["text"]
    ) == [("und", 0.0)]
    monolingual_model = fit_language_model(
        local_table(spark, [("fr", "un mot")] * 2, schema)
    )
    assert predict_languages(spark, monolingual_model, ["text", None]) == [
        ("fr", 1.0),
        ("und", 0.0),
    ]
    assert predict_languages(spark, monolingual_model, []) == []


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    labelled_df = spark.range(5000).withColumn(
        "label", expr("IF(id < 3, 'rare', 'common')")
    )
    samples = [
        collect_sorted_rows(sample_by_label(df, count_labels(df), 10))
        for df in (labelled_df, labelled_df.repartition(3))
    ]
    assert samples[0] == samples[1]
    assert sorted(label for _, label, _ in samples[0]) == ["common"] * 10 + ["rare"] * 3


def test_both_classifiers_learn_from_text_after_long_shared_header(spark):
    header = " ".join(random_words(random.Random(1), 1200))
    rows = [
        (doc_id, f"{header} {text * 5}", label)
        for doc_id, text, label in make_labelled_texts(4, 60)
    ]
    _, texts, labels = zip(*rows)
    assert [
        score >= 0.7
        for score in predict_scores(spark, fit_quality_model(spark, rows), texts)
    ] == list(labels)

    languages, texts = zip(
        *(
            (lang, f"{header} {text * 9}")
            for lang, text in make_language_rows(0, 30)
            if lang < "nb"
        )
    )
    train_df = documents(spark, enumerate(texts)).withColumn(
        "lang", lit(list(languages))[col("doc_id")]
    )
    model = fit_language_model(
        train_df.withColumns(
            {name: lit(name) for name in ("lot", "features", "opening", "duel")}
        )
    )
    assert (
        tuple(language for language, _ in predict_languages(spark, model, texts))
        == languages
    )


def test_byte_budget_keeps_whole_texts_and_skips_oversized_ones(spark):
    rows = [
        (1, "x" * 101, 1),
        (2, "good " * 12, 1),
        (3, "fine " * 12, 1),
        (4, "#" * 90, 0),
    ]
    dictionaries = fit_quality_model(spark, rows, bytes_per_label=100).dictionaries
    assert (
        dictionaries.good in (b"good " * 12, b"fine " * 12)
        and dictionaries.bad == b"#" * 90
    )


def test_conflicting_labels_for_same_id_give_neutral_score(spark):
    model = fit_quality_model(
        spark, [(1, "one and the same text", 1), (1, "one and the same text", 0)]
    )
    assert predict_scores(spark, model, ["one and the same text"]) == [
        pytest.approx(0.5)
    ]


def test_quality_score_is_logistic_function_of_compressed_sizes(spark):
    model = fit_quality_model(spark, list(make_labelled_texts(0, 80)))

    def compute_reference_score(text):
        data, sizes = (text or "").encode(), []
        for content in (model.dictionaries.good, model.dictionaries.bad):
            zstd_dict = zstandard.ZstdCompressionDict(content)
            compress = zstandard.ZstdCompressor(
                3, zstd_dict, write_content_size=False, write_dict_id=False
            ).compress
            sizes.append(
                sum(
                    len(compress(data[start : start + 512]))
                    for start in range(0, len(data), 512)
                )
            )
        bias, margin_weight, savings_weight = model.curve
        logit = bias + (
            margin_weight * (sizes[1] - sizes[0])
            + savings_weight * (len(data) - sizes[0])
        ) / (len(data) + 64)
        return 1 / (1 + math.exp(-logit))

    texts = [*EDGE_CASE_TEXTS, *(text for _, text, _ in make_labelled_texts(1, 12))]
    assert predict_scores(spark, model, texts) == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def reference_vote(model, text):
    data = f" {text.lower()} ".encode()
    trigrams = (
        int.from_bytes(data[start : start + 3], "little")
        for start in range(len(data) - 2)
    )
    counts = Counter(trigram * 0x9E3779B1 % 2**32 >> 20 for trigram in trigrams)
    margins = {group: [] for group in model.between.rivals}
    for (first, second), weights in zip(
        combinations(margins, 2), model.between.weights
    ):
        margin = sum(
            float(weights[bucket]) * math.sqrt(n / counts.total())
            for bucket, n in counts.items()
        )
        margins[first].append(margin)
        margins[second].append(-margin)
    winner = max(
        margins,
        key=lambda group: (
            sum(m > 0 for m in margins[group]),
            min(margins[group], default=0),
        ),
    )
    submodel = model.within[model.between.rivals.index(winner)]
    language, score = reference_vote(submodel, text) if submodel else (winner[0], 1)
    return language, score / (1 + math.exp(-4 * min(margins[winner], default=math.inf)))


def count_classifiers(model):
    return len(model.between.weights) + sum(
        count_classifiers(submodel) for submodel in model.within if submodel
    )


def test_200_language_model_stays_small_and_matches_reference_vote(spark):
    rng = random.Random(0)
    syllables_by_lang = {
        f"x{n}": ["".join(rng.choices("bdfgklmnprstaeiou", k=3)) for _ in range(5)]
        for n in range(200)
    }
    rows = [
        (lang, " ".join(random_words(rng, 40, syllables)))
        for _ in range(4)
        for lang, syllables in syllables_by_lang.items()
    ]
    model = fit_language_model(
        local_table(spark, rows[200:], "lang string, text string")
    )
    assert count_classifiers(model) <= 6 * 200
    languages, texts = zip(*rows[:200])
    predictions = predict_languages(spark, model, texts)
    assert (
        sum(
            predicted == language
            for (predicted, _), language in zip(predictions, languages)
        )
        >= 196
    )
    expected = [reference_vote(model, text) for text in texts[:40]]
    assert predictions[:40] == [
        (language, pytest.approx(score, rel=1e-4)) for language, score in expected
    ]
    with pytest.raises(ValueError, match="labels"):
        fit_language_model(
            local_table(spark, rows, "lang string, text string"), model_bytes=10**6
        )


def test_language_ties_are_broken_alphabetically(spark):
    zero_weight_model = LanguageModel(
        OneVsOneClassifier(
            (("aa",), ("bb",), ("cc",)), np.zeros((3, 4096), np.float32)
        ),
        (None,) * 3,
    )
    assert predict_languages(spark, zero_weight_model, ["text"]) == [("aa", 0.5)]

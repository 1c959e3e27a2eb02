"""Hierarchical language identification: predict the language family, then the language within it.

Each level trains one-vs-one linear SVMs on hashed byte trigrams, so closely related languages are separated by a
classifier trained on that pair alone. When a level has too many classes, similar ones are clustered into an additional
level, which keeps the model size linear in the number of languages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    struct,
    substring,
    when,
)

from termloom import settings
from termloom.llm.arrays import RaggedArray, batch_by_bytes, whole
from termloom.llm.sampling import count_labels, sample_by_label
from termloom.sources.scratch import local_table

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code. Any unlisted language starts in its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

# Either a language code (leaf) or a tuple of subtrees (family).
LanguageTree = str | tuple

_MAX_CLASSES = 12
_FEATURE_BITS = 12
_N_FEATURES = 2**_FEATURE_BITS
_SLICE_BYTES = 256 * 1024
# Each text's prefix is added as an extra training example so that the classifiers also see short inputs.
_PREFIX_CHARS = 24
_L2_PENALTY = 1e-3
_N_ITERATIONS = 150
_SCORE_SCALE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Pairwise linear SVMs over the classes in ``rivals``, each a group of languages, in ``combinations`` order."""

    rivals: tuple[tuple[str, ...], ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class index and its confidence for each row.

        The class with the most votes is chosen, with ties broken by the largest minimum margin. The confidence is that
        margin scaled to [0, 1].
        """
        votes = np.zeros((len(self.rivals), len(features)))
        min_margins = np.full(votes.shape, np.inf)
        for (first, second), weights in zip(
            combinations(range(len(self.rivals)), 2), self.weights
        ):
            margins = features @ weights
            for class_idx, class_margins in ((first, margins), (second, -margins)):
                votes[class_idx] += class_margins > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margins
                )
        confidence = (1 + np.tanh(_SCORE_SCALE * min_margins / 2)) / 2
        predictions = np.argmax(2 * votes + confidence, axis=0)
        return predictions, confidence[predictions, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    """A classifier ``between`` families and a submodel ``within`` each one (None for a single-language class)."""

    between: OneVsOneClassifier
    within: tuple[LanguageModel | None, ...]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang`` and ``score`` (0 to 1), computed on the full text regardless of its length.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no languages. Ties go to the
        language that sorts first. The prediction depends only on the text, so duplicate rows get the same result.
        """

        @arrow_udf("struct<lang: string, score: double>")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = batch_by_bytes(texts, _SLICE_BYTES, row_bytes=_N_FEATURES // 4)
                predictions = (
                    self._decide(trigram_features(texts[chunk])) for chunk in chunks
                )
                languages, scores = map(np.concatenate, zip(*predictions))
                yield pa.StructArray.from_arrays(
                    [pa.array(languages, pa.string()), scores], ["lang", "score"]
                )

        unknown = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        return (
            when(_has_letter(text), predict_language(text.cast("string"))).otherwise(
                unknown
            )
            if self.within
            else unknown
        )

    def _decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families, scores = self.between.decide(features)
        languages = np.array(
            [class_languages[0] for class_languages in self.between.rivals], object
        )[families]
        for family in np.unique(families):
            if submodel := self.within[family]:
                mask = families == family
                languages[mask], confidence = submodel._decide(features[mask])
                scores[mask] *= confidence
        return languages, scores


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    docs_per_class: int = 1000,
    model_bytes: int = 1024**3,
) -> LanguageModel:
    """Fit a model on the rows that have a ``lang`` label and at least one letter in ``text``.

    Each pairwise classifier is trained within a Spark task on about ``docs_per_class`` full texts per class, split
    across the languages of that class. Texts are deduplicated and other columns are ignored. With no usable rows the
    model has no languages; with a single language it always predicts that one. Each language adds at most 100 KB to
    the model. Input with more languages than fit in ``model_bytes`` is rejected; the default is large enough for all
    spoken languages.
    """
    labelled_df = docs.filter(_has_letter(col("text"))).select(
        col("lang").cast("string").alias("label"), "text"
    )
    label_counts = count_labels(
        labelled_df, most=model_bytes // (_MAX_CLASSES // 2 * 4 * _N_FEATURES)
    )
    sample = sample_by_label(labelled_df, label_counts, docs_per_class, _featurize)

    family_by_language = {
        language: (family,)
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[object, list[LanguageTree]] = {}
    for language in label_counts:
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    get_centroids = cache(partial(_compute_centroids, sample))
    tree = _cluster_languages(
        [
            _cluster_languages(group, get_centroids)
            for group in languages_by_family.values()
        ],
        get_centroids,
    )
    class_pairs = list(_iter_class_pairs(tree))
    return _build_model(
        tree,
        (
            _train_pairwise_classifiers(class_pairs, sample, docs_per_class)
            if class_pairs
            else {}
        ),
    )


def trigram_features(column: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square-rooted relative frequencies of its hashed, lowercased byte trigrams."""
    texts = RaggedArray.of_text(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(column.cast(pa.string())), "", " "
        )
    )
    data = np.append(texts.values, np.zeros(2, np.uint8)).astype(np.uint32)
    trigrams = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    buckets = RaggedArray(
        trigrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS), texts.bounds
    )
    counts = np.zeros((len(texts), _N_FEATURES), np.float32)
    for row, bucket_ids in zip(counts, buckets):
        row[:] = np.bincount(bucket_ids[:-2], minlength=_N_FEATURES)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _featurize(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with ``features``, computed on the full text, and ``opening``, its prefix."""

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        chunks = batch_by_bytes(texts, _SLICE_BYTES, row_bytes=_N_FEATURES // 4)
        return pa.array(
            [
                row.tobytes()
                for chunk in chunks
                for row in np.float16(trigram_features(texts[chunk]))
            ]
        )

    prefix = substring("text", 1, _PREFIX_CHARS)
    return rows.withColumns(
        {"features": extract_features("text"), "opening": prefix}
    ).drop("text")


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return np.float32(
        RaggedArray.of_text(features).values.view(np.float16).reshape(-1, _N_FEATURES)
    )


def _compute_centroids(sample: DataFrame) -> dict[str, np.ndarray]:
    """Return the mean feature vector of each language."""

    def compute_centroid(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "label": rows["label"][:1],
                "centre": [_to_feature_matrix(rows["features"]).mean(axis=0).tobytes()],
            }
        )

    centroids = (
        sample.groupBy("label")
        .applyInArrow(compute_centroid, "label string, centre binary")
        .collect()
    )
    return {label: np.frombuffer(values, np.float32) for label, values in centroids}


def _flatten_languages(kin: LanguageTree) -> tuple[str, ...]:
    return (
        (kin,)
        if isinstance(kin, str)
        else tuple(sorted(name for child in kin for name in _flatten_languages(child)))
    )


def _cluster_languages(
    subtrees: list[LanguageTree], get_centroids: Callable[[], dict[str, np.ndarray]]
) -> tuple:
    """Cluster the subtrees into at most ``_MAX_CLASSES`` classes.

    Each pass greedily groups the first unassigned subtree with its nearest neighbours by cosine similarity.
    """
    while len(subtrees) > _MAX_CLASSES:
        vectors = np.array(
            [
                sum(map(get_centroids().get, _flatten_languages(subtree)))
                for subtree in subtrees
            ]
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        cluster_size = min(math.isqrt(len(subtrees) - 1) + 1, _MAX_CLASSES)
        unassigned = np.arange(len(subtrees))
        clusters = []
        while len(unassigned):
            nearest = np.sort(
                unassigned[
                    np.argsort(
                        -(vectors[unassigned] @ vectors[unassigned[0]]), kind="stable"
                    )[:cluster_size]
                ]
            )
            clusters.append(tuple(subtrees[idx] for idx in nearest))
            unassigned = np.setdiff1d(unassigned, nearest)
        subtrees = sorted(clusters, key=_flatten_languages)
    return tuple(subtrees)


def _iter_class_pairs(kin: LanguageTree) -> Iterator[tuple]:
    if not isinstance(kin, str):
        yield from combinations(map(_flatten_languages, kin), 2)
        for child in kin:
            yield from _iter_class_pairs(child)


def _build_model(
    tree: tuple, weights_by_pair: dict[tuple, np.ndarray]
) -> LanguageModel:
    classes = tuple(map(_flatten_languages, tree))
    submodels = (
        _build_model(child, weights_by_pair) if len(languages) > 1 else None
        for child, languages in zip(tree, classes)
    )
    weights = np.float32([weights_by_pair[pair] for pair in combinations(classes, 2)])
    return LanguageModel(OneVsOneClassifier(classes, weights), tuple(submodels))


def _train_pairwise_classifiers(
    class_pairs: list[tuple], sample: DataFrame, docs_per_class: int
) -> dict[tuple, np.ndarray]:
    """Train an SVM for each class pair and return its weights. The first class of a pair is the positive class."""
    spark = sample.sparkSession
    quotas = [
        (pair_id, sign, language, math.ceil(docs_per_class / len(class_languages)))
        for pair_id, pair in enumerate(class_pairs)
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    quotas = broadcast(
        local_table(spark, quotas, "duel int, sign int, label string, quota int")
    )
    training_df = sample.join(quotas, "label").filter("draw <= quota")
    training_df = training_df.repartitionById(
        min(len(class_pairs), 4 * settings.parallelism(spark)), "duel"
    )

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("draw", "ascending")])
        features = np.vstack(
            [
                _to_feature_matrix(rows["features"]),
                trigram_features(whole(rows["opening"])),
            ]
        )
        weights = _fit_svm(features, np.tile(np.float32(rows["sign"].to_numpy()), 2))
        return pa.table(
            {"duel": rows["duel"][:1], "weights": [np.float32(weights).tobytes()]}
        )

    weights_by_id = dict(
        training_df.groupBy("duel")
        .applyInArrow(train, "duel int, weights binary")
        .collect()
    )
    zero_weights = bytes(4 * _N_FEATURES)
    return {
        pair: np.frombuffer(weights_by_id.get(pair_id, zero_weights), np.float32)
        for pair_id, pair in enumerate(class_pairs)
    }


def _fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize the class-balanced squared hinge loss with accelerated gradient descent.

    Rows have unit norm, so the curvature of the loss is at most 1 and a step size of 1 is safe.
    """
    sample_weights = np.float32(
        0.5 / np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    )
    weights = prev_weights = np.zeros(features.shape[1], np.float32)
    for step in range(_N_ITERATIONS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        slack = np.maximum(1 - labels * (features @ lookahead), 0)
        weights, prev_weights = (
            lookahead + (sample_weights * labels * slack) @ features
        ) / (1 + _L2_PENALTY), weights
    return weights

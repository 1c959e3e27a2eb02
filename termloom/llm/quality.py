"""Compression-based quality classifier that compares dictionaries trained on good and bad text.

Both are zstandard dictionaries. The per-byte difference between the two compressed sizes is converted to a probability
with Platt scaling (Platt, 1999). Highly repetitive text compresses well under either dictionary, which makes the
difference less informative, so the logistic model also takes the text's overall compressibility as a feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, octet_length

from termloom.llm.arrays import RaggedArray, span_mask
from termloom.llm.hashing import Words
from termloom.llm.sampling import count_labels, sample_by_label

_COMPRESSION_LEVEL = 3
# Compress in chunks. Otherwise, back-references within a long text would outweigh either dictionary.
_CHUNK_BYTES = 512
# Added to every text's length so that a difference of a byte or two cannot dominate a short text's score.
_SMOOTHING_BYTES = 64
# A dictionary larger than this fraction of its training data would overfit.
_DICTIONARY_FRACTION = 0.15
_MIN_DICTIONARY_BYTES = 512
_PASSAGE_WORDS = 4
_N_FOLDS = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    """Equally sized compression dictionaries for good and bad text."""

    good: bytes
    bad: bytes

    @classmethod
    def train(
        cls, good: list[bytes], bad: list[bytes], max_bytes: int
    ) -> CompressionDictionaries:
        good, bad = _remove_common_passages(good, bad)
        supported_bytes = int(
            _DICTIONARY_FRACTION * min(sum(map(len, good)), sum(map(len, bad)))
        )
        n_bytes = min(max_bytes, max(supported_bytes, _MIN_DICTIONARY_BYTES))
        return cls(_train_dictionary(good, n_bytes), _train_dictionary(bad, n_bytes))

    def measure(self, texts: Iterable[bytes | np.ndarray]) -> np.ndarray:
        """Return a feature row per text: intercept, and the good dictionary's savings over the bad one and raw text."""
        compressors = _make_compressor(self.good), _make_compressor(self.bad)
        sizes = [
            [
                len(text),
                *(
                    sum(map(len, map(c.compress, _split_chunks(text))))
                    for c in compressors
                ),
            ]
            for text in texts
        ]
        raw_size, good_size, bad_size = np.array(sizes, float).reshape(-1, 3).T
        length = raw_size + _SMOOTHING_BYTES
        return np.column_stack(
            [
                np.ones(len(sizes)),
                (bad_size - good_size) / length,
                (raw_size - good_size) / length,
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and the logistic coefficients that map their features to a quality probability."""

    dictionaries: CompressionDictionaries
    curve: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_label: int = 2000,
        bytes_per_label: int = 5 * 1024 * 1024,
        dictionary_bytes: int = 112 * 1024,
    ) -> QualityModel:
        """Fit the model on ``labels`` (``doc_id``, and ``quality``: 1 good, 0 bad) joined to their texts in ``docs``.

        Texts are not truncated. Each label is sampled up to ``docs_per_label`` documents or ``bytes_per_label`` bytes;
        a document that exceeds the byte limit on its own is skipped. Calibration uses out-of-fold features from 3-fold
        cross-validation, with the classes reweighted to their original proportions.

        Other label values and null ids are ignored. Null texts are treated as empty, duplicate texts are used once, and
        an id with both labels is used in both classes. Without labels every score is 0.5; with only one class, every
        score is the smoothed class prior.
        """
        labelled = labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
        labelled = labelled.select("doc_id", col("quality").cast("int").alias("label"))
        labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
        counts = count_labels(labelled)
        sampled_ids = broadcast(sample_by_label(labelled, counts, docs_per_label))
        texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
            sampled_ids, "doc_id"
        )
        size = octet_length("text")
        texts = (
            texts.filter(size <= bytes_per_label)
            .groupBy("label", "draw")
            .agg(F.min("text").alias("text"))
        )
        cumulative = texts.withColumn(
            "filled", F.sum(size).over(Window.partitionBy("label").orderBy("draw"))
        )
        sample = sorted(
            map(
                tuple,
                cumulative.filter(col("filled") <= bytes_per_label)
                .drop("filled")
                .collect(),
            )
        )
        good, bad = (
            list({text.encode(): None for label, _, text in sample if label == target})
            for target in (1, 0)
        )

        good_features, bad_features = [], []
        for fold in range(_N_FOLDS):
            train_texts = (
                [text for i, text in enumerate(group) if i % _N_FOLDS != fold]
                for group in (good, bad)
            )
            dictionaries = CompressionDictionaries.train(*train_texts, dictionary_bytes)
            good_features.append(dictionaries.measure(good[fold::_N_FOLDS]))
            bad_features.append(dictionaries.measure(bad[fold::_N_FOLDS]))
        prior_odds = (counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)
        coefs = _calibrate(
            np.vstack(good_features), np.vstack(bad_features), prior_odds
        )
        return cls(CompressionDictionaries.train(good, bad, dictionary_bytes), coefs)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good, without truncating it. Both features are 0 for null or empty text.

        The score depends only on the text, so identical texts get the same score regardless of ids or other columns.
        """

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(
                    _sigmoid(
                        self.dictionaries.measure(RaggedArray.of_text(texts))
                        @ self.curve
                    )
                )

        return quality_score(text.cast("string"))


def _remove_common_passages(
    good: list[bytes], bad: list[bytes]
) -> tuple[list[bytes], list[bytes]]:
    """Remove passages found in both classes, such as boilerplate, which would favour whichever dictionary has them."""
    words = Words.of(pa.array(good + bad, pa.binary()))
    ngrams = words.gram_hashes(_PASSAGE_WORDS)
    n_good = words.bounds[len(good)]
    starts = np.flatnonzero(
        pc.and_(
            *(pc.is_in(ngrams, pa.array(group)) for group in np.split(ngrams, [n_good]))
        )
    )
    ends = np.minimum(
        starts + _PASSAGE_WORDS,
        words.bounds[np.searchsorted(words.bounds, starts, side="right")],
    )
    is_common = span_mask(
        len(words.texts.values), words.starts[starts], words.ends[ends - 1]
    )
    texts = [text.tobytes() for text in words.texts.keep(~is_common)]
    return texts[: len(good)], texts[len(good) :]


def _split_chunks(text: bytes | np.ndarray) -> list:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _train_dictionary(texts: list[bytes], n_bytes: int) -> bytes:
    """Train a dictionary, falling back to the concatenated texts if there are too few samples."""
    chunks = [chunk for text in texts for chunk in _split_chunks(text)]
    try:
        return zstandard.train_dictionary(
            n_bytes, chunks, k=256, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(texts)[:n_bytes]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _calibrate(
    good: np.ndarray, bad: np.ndarray, prior_odds: float
) -> tuple[float, ...]:
    """Fit the logistic coefficients with Newton's method. Label smoothing keeps them finite for separable classes."""
    coefs = np.array([np.log(prior_odds), 0.0, 0.0])
    if len(good) and len(bad):
        features = np.vstack([good, bad])
        class_sizes = [len(good), len(bad)]
        targets = np.repeat(
            [(len(good) + 1) / (len(good) + 2), 1 / (len(bad) + 2)], class_sizes
        )
        weights = np.repeat([prior_odds / len(good), 1 / len(bad)], class_sizes)

        def loss(candidate: np.ndarray) -> float:
            return weights @ (
                np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
            )

        for _ in range(50):
            p = _sigmoid(features @ coefs)
            hessian = features.T * (weights * p * (1 - p)) @ features + 1e-12 * np.eye(
                len(coefs)
            )
            step = np.linalg.solve(hessian, features.T @ (weights * (p - targets)))
            coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return tuple(coefs.tolist())

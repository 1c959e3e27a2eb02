"""Importance resampling: sample documents from a corpus to match a target distribution (Xie et al., 2023).

The corpus and target are each modelled as a bag of hashed word n-grams. A document's weight is its log-likelihood ratio
of target to corpus. Adding Gumbel noise and taking the top-k scores samples documents without replacement, in
proportion to the likelihood ratio. Logs are stored as integer thousandths, so sums do not depend on evaluation order.

There is no global sort of the corpus. A binary search, run as count jobs over the saved scores, finds the cutoff score
and id, and only the rows up to that cutoff are ranked.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    regexp_extract_all,
    sha2,
    size,
    spark_partition_id,
    split,
    substring,
    translate,
    when,
)

from termloom.llm.storage import save, save_with_metric

_UNITS_PER_LOG = 1000
_LAST_ID = 2**63 - 1

# Matches a run of ASCII digits, lowercase ASCII letters and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"


@dataclass(frozen=True)
class HashedNgrams:
    """Featurizer that hashes ASCII-lowercased n-grams of 1 to ``longest`` words into ``n_buckets`` using CRC-32."""

    longest: int = 2
    n_buckets: int = 10_000

    def of(self, texts: DataFrame, *kept: str) -> DataFrame:
        """Return the ``kept`` columns plus ``n_words`` and ``buckets`` (one per n-gram occurrence) of each ``text``."""
        lowercased = translate(
            col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
        )
        words = regexp_extract_all(coalesce(lowercased, lit("")), lit(_WORD), 0).alias(
            "words"
        )
        ngrams = (
            f"transform(slice(words, {n}, size(words)), (word, at) -> array_join(slice(words, at + 1, {n}), ' '))"
            for n in range(2, self.longest + 1)
        )
        buckets = f"transform(concat({', '.join(['words', *ngrams])}), gram -> int(crc32(gram) % {self.n_buckets}))"
        return texts.select(*kept, words).selectExpr(
            *kept, "size(words) AS n_words", f"{buckets} AS buckets"
        )

    def gains(self, corpus: DataFrame, target: DataFrame) -> list[int]:
        """Return each bucket's log ratio of target frequency to corpus frequency, with add-one smoothing."""
        corpus_counts = self._smoothed_counts(corpus)
        target_counts = self._smoothed_counts(target)
        n_corpus = float(sum(corpus_counts))
        n_target = float(sum(target_counts))
        return [
            math.floor(_UNITS_PER_LOG * math.log(t * n_corpus / (c * n_target)))
            for c, t in zip(corpus_counts, target_counts)
        ]

    def _smoothed_counts(self, featurized: DataFrame) -> list[int]:
        counts = dict(
            featurized.select(explode("buckets").alias("bucket"))
            .groupBy("bucket")
            .count()
            .collect()
        )
        return [counts.get(bucket, 0) + 1 for bucket in range(self.n_buckets)]


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    *,
    min_words: int = 0,
    seed: int = 0,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Score every row of ``docs`` against ``target``'s ``text``, returning ``doc_id, n_features, weight, score, rank``.

    Of the rows with at least ``min_words`` words, exactly ``fraction`` (rounded down) are sampled and ranked from 1 by
    descending score, then ascending id with nulls last. All other rows have a null rank.

    Texts are not truncated; null or empty text has no features and a weight of 0. The noise depends only on ``seed``
    and the id. Duplicate rows are counted individually and get consecutive ranks, up to the sample size. Other columns
    are ignored. An empty target is treated as uniform over the buckets, and empty ``docs`` give an empty result.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share to draw must lie from 0 to 1")
    featurized = save(
        features.of(
            docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text"), "doc_id"
        )
    )
    log_ratios = _array_literal(features.gains(featurized, features.of(target)))
    weighted = featurized.select(
        "doc_id",
        size("buckets").cast("long").alias("n_features"),
        aggregate(
            "buckets", lit(0).cast("long"), lambda acc, bucket: acc + log_ratios[bucket]
        ).alias("weight"),
        (col("n_words") >= min_words).alias("eligible"),
    )
    scored = weighted.withColumn("score", col("weight") + _gumbel_noise(seed))
    scored, n_eligible = save_with_metric(scored, count_if("eligible"))

    n_sampled = math.floor(Fraction(str(fraction)) * n_eligible)
    is_sampled = col("eligible") & _within_rank_cutoff(
        scored.filter("eligible"), n_sampled
    )
    sampled = _ranked(scored.filter(is_sampled)).withColumn(
        "rank", when(col("rank") <= n_sampled, col("rank"))
    )
    return sampled.unionByName(
        scored.filter(~is_sampled), allowMissingColumns=True
    ).drop("eligible")


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws(":", lit(str(seed)), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_UNITS_PER_LOG * ln(-ln(uniform)))


def _within_rank_cutoff(scored: DataFrame, place: int) -> Column:
    """Return a predicate for rows whose score and id sort at or before those of the row at rank ``place``."""
    if not place:
        return lit(False)
    neg_score = -col("score")
    doc_id = coalesce("doc_id", lit(_LAST_ID))
    cutoff, rank_among_ties = _find_kth_smallest(scored, neg_score, place)
    cutoff_id, _ = _find_kth_smallest(
        scored.filter(col("score") == -cutoff), doc_id, rank_among_ties
    )
    return (neg_score < cutoff) | (neg_score == cutoff) & (doc_id <= cutoff_id)


def _find_kth_smallest(df: DataFrame, value: Column, place: int) -> tuple[int, int]:
    """Return the integer ``value`` at 1-based ascending rank ``place``, and that row's rank among ties.

    Each binary search job counts the lower half of the remaining range and narrows both halves to observed values.
    """
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        is_lower = value <= (low + high) // 2
        aggs = (
            count_if(is_lower),
            F.max(when(is_lower, value)),
            F.min(when(~is_lower, value)),
        )
        n_lower, lower_max, upper_min = (
            df.filter(value.between(low, high)).agg(*aggs).first()
        )
        if place <= n_lower:
            high = lower_max
        else:
            low, place = upper_min, place - n_lower
    return low, place


def _ranked(df: DataFrame) -> DataFrame:
    """Add a global ``rank`` by range partitioning the rows and numbering each partition from its cumulative offset."""
    order = [desc("score"), asc_nulls_last("doc_id"), asc("n_features")]
    # Range partitioning cannot split duplicates, so collapse them. Its bounds are sampled, so save to keep them stable.
    distinct = df.groupBy(*df.columns).agg(count("*").alias("n_rows"))
    partitioned = save(
        distinct.repartitionByRange(*order).withColumn("range", spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("range").sum("n_rows").collect())
    offsets = _array_literal(
        [
            0,
            *accumulate(
                sizes.get(partition, 0) for partition in range(max(sizes, default=0))
            ),
        ]
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = partitioned.withColumn(
        "last", offsets[col("range")] + F.sum("n_rows").over(window)
    )
    return numbered.select(
        *df.columns, expr("explode(sequence(last - n_rows + 1, last)) AS rank")
    )


def _array_literal(values: list[int]) -> Column:
    """Build an array literal from a single string, since ``lit`` would make one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")

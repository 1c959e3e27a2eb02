"""Bounded, deterministic stratified sampling of labelled text for training classifiers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

_HASH_RANGE = 2**31


def count_labels(labelled: DataFrame, most: int = 2) -> dict:
    """Return row counts per non-null ``label``, sorted by label. Raise if there are more than ``most`` labels."""
    counts = (
        labelled.filter(col("label").isNotNull())
        .groupBy("label")
        .count()
        .limit(most + 1)
        .collect()
    )
    if len(counts) > most:
        raise ValueError(f"there are more than {most} labels")
    return dict(sorted(map(tuple, counts)))


def sample_by_label(
    labelled: DataFrame,
    counts: dict,
    per_label: int,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Sample up to ``per_label`` distinct rows per label by row hash, numbered from 1 in the ``draw`` column.

    Each label is first downsampled to about twice that size, so no task receives all rows of a frequent label. The
    optional ``transform`` can then replace large columns with compact ones before the shuffle.
    """
    limits = [
        min(_HASH_RANGE, _HASH_RANGE * (2 * per_label + 32) // count)
        for count in counts.values()
    ]
    limit = (
        try_element_at(map_from_arrays(lit(list(counts)), lit(limits)), "label")
        if counts
        else lit(0)
    )
    row_hash = pmod(xxhash64(*labelled.columns), lit(_HASH_RANGE))
    downsampled = labelled.withColumn("lot", row_hash).filter(col("lot") < limit)
    candidates = (transform(downsampled) if transform else downsampled).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("lot", *candidates.columns)
    )
    return (
        candidates.withColumn("draw", row_number)
        .filter(col("draw") <= per_label)
        .drop("lot")
    )

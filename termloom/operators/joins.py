"""Union and join helpers, mainly for skewed join keys such as a common term or a popular query."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from termloom import settings
from termloom.sources.scratch import (
    Measured,
    repartition_for_shuffle,
    materialize,
    measure,
)

# Maximum number of keys to salt. Each remaining key accounts for less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_MAX_FILTER_WORDS = 1 << 20

# When sizing tasks, a row wider than this (e.g. one with a text column) counts as multiple rows.
_PLAIN_ROW_BYTES = 256


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def lookup_join(
    left: DataFrame,
    lookup: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    salt_by: str | None = None,
    costly: bool = False,
    n_rows: int = 0,
) -> DataFrame:
    """Equi-join ``left`` to ``lookup`` with an inner, left, semi or anti join.

    The lookup is materialized and measured. A small lookup is broadcast, which avoids shuffling ``left``.
    Otherwise both sides are shuffled, after applying ``bloom_prefilter`` for inner and semi joins. The task count
    then scales with the larger of the lookup size and ``n_rows``, an approximate upper bound on the rows in ``left``.

    If either side can have hot keys, set ``salt_by`` to a column that varies within a key. Each hot key is then
    split across tasks in proportion to its output rows, and only its lookup rows are replicated. Detecting hot
    keys takes an extra pass over ``left``; set ``costly`` to materialize it if it is expensive to recompute.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup = lookup if isinstance(lookup, Measured) else measure(lookup)
    if lookup.fits_broadcast:
        return left.join(broadcast(lookup.frame), join_keys, how)
    if how in ("inner", "left_semi"):
        left = bloom_prefilter(left, lookup, join_keys)
    n_shuffle_rows = max(n_rows, lookup.n_rows, lookup.n_bytes // _PLAIN_ROW_BYTES)
    if salt_by is None:
        left, right = (
            repartition_for_shuffle(side, join_keys, n_shuffle_rows)
            for side in (left, lookup.frame)
        )
        return left.join(right.hint("merge"), join_keys, how)

    left = materialize(left) if costly else left
    hot_keys = broadcast(_find_hot_keys(left, lookup.frame, join_keys))
    n_salts = coalesce("_n_salts", lit(1))
    salted = left.join(hot_keys, join_keys, "left").withColumn(
        "_salt", pmod(F.hash(salt_by), n_salts)
    )
    replicated = lookup.frame.join(hot_keys, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    salted, replicated = (
        repartition_for_shuffle(
            side.drop("_n_salts"), [*join_keys, "_salt"], n_shuffle_rows
        )
        for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def bloom_prefilter(
    left: DataFrame, lookup: Measured, join_keys: list[str]
) -> DataFrame:
    """Drop most rows whose join key is missing from the lookup, without shuffling ``left``.

    Uses a single-hash Bloom filter, broadcast as a table of bounded size. Matching rows are never dropped.
    """
    n_bits = 64 * min(lookup.n_rows // 2 + 1, _MAX_FILTER_WORDS)
    if (
        lookup.n_rows > n_bits
        or left.select(*join_keys).dtypes != lookup.frame.select(*join_keys).dtypes
    ):
        return left
    bit_index = pmod(xxhash64(*join_keys), lit(n_bits))
    word_index = expr("_bit DIV 64")
    bitmask = expr("bit_or(shiftleft(1L, _bit % 64)) AS _bits")
    bloom_filter = materialize(
        lookup.frame.select(bit_index.alias("_bit"))
        .groupBy(word_index.alias("_word"))
        .agg(bitmask)
    )
    probed = left.withColumn("_bit", bit_index).join(
        broadcast(bloom_filter), word_index == col("_word")
    )
    return probed.filter("getbit(_bits, _bit % 64) = 1").drop("_bit", "_word", "_bits")


def _find_hot_keys(
    left: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> DataFrame:
    spark = left.sparkSession
    left_counts = left.groupBy(*join_keys).agg(count("*").alias("_rows"))
    lookup_counts = lookup.groupBy(*join_keys).agg(count("*").alias("_partners"))
    n_tasks = expr(
        f"least(_rows, ceil(_rows / {settings.KEY_ROWS_PER_TASK.get(spark)} * coalesce(_partners, 1)))"
    )
    hot_keys = (
        left_counts.join(lookup_counts.hint("merge"), join_keys, "left")
        .withColumn("_tasks", n_tasks)
        .filter("_tasks > 1")
    )
    n_salts = expr(f"int(least(_tasks, {4 * settings.parallelism(spark)})) AS _n_salts")
    return materialize(
        hot_keys.orderBy(desc("_tasks"))
        .limit(_MAX_HOT_KEYS)
        .select(*join_keys, n_salts)
    )

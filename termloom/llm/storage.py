"""Materialize large intermediate results as compressed Parquet in the cluster's shared checkpoint directory."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from termloom.sources.scratch import resolve_output_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of writes in progress, and the config value before the first one started.
_active_writes: Counter[SparkSession] = Counter()
_previous_conf: dict[SparkSession, str] = {}
_lock = Lock()


def save(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write the rows and read them back to truncate their lineage. The files last until the application ends.

    The upstream shuffle files are no longer needed after the write, so Spark is configured to remove them immediately.
    """
    spark = rows.sparkSession
    path = f"{resolve_output_folder(spark)}/rows"
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def save_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Save the rows and compute an aggregate metric over them in the same job."""
    observation = Observation()
    saved = save(rows.observe(observation, metric.alias("figure")))
    return saved, observation.get["figure"]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The config is session-wide, so the last concurrent write to finish restores it."""
    with _lock:
        _previous_conf.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        _active_writes[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _previous_conf.pop(spark))

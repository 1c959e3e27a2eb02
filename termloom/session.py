"""Spark session setup with recommended defaults. The library also works with any other session."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark pushes IN lists up to this length down to Parquet value by value. Longer lists push down only a min/max range.
IN_FILTER_THRESHOLD = 256
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"

_MAX_CONCURRENT_STEPS = 8

_DEFAULTS = {
    _IN_FILTER_THRESHOLD_KEY: str(IN_FILTER_THRESHOLD),
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A stream runs the same plans for every batch, and they generate more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("termloom").config(
        map={**_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_in_filter_pushdown(spark: SparkSession) -> None:
    """Apply ``IN_FILTER_THRESHOLD`` unless the session already sets a threshold. Results are unaffected."""
    if spark.conf.get(_IN_FILTER_THRESHOLD_KEY, None) is None:
        spark.conf.set(_IN_FILTER_THRESHOLD_KEY, str(IN_FILTER_THRESHOLD))


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], Any]]) -> list:
    """Run independent steps concurrently and return their results in order.

    Small jobs spend most of their time waiting when run sequentially.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)

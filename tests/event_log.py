"""Helpers for inspecting executed queries and tasks through the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class EventLog:
    """Incremental reader for events logged since capture began. Each event is consumed once."""

    def __init__(self, spark: SparkSession, file: Path):
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        self._file = file
        self._position = 0

    def take(self, event_type: str) -> list[dict]:
        """Return unread events of the given type, discarding all others."""
        self._bus.waitUntilEmpty(120_000)
        events = []
        with self._file.open("rb") as log_file:
            log_file.seek(self._position)
            for line in log_file:
                if not line.endswith(b"\n"):
                    break
                self._position += len(line)
                if event_type.encode() in line[:100]:
                    events.append(json.loads(line))
        return events

    def take_records_read(self) -> int:
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            for task in self.take("TaskEnd")
        )

    def take_plans(self) -> list[tuple[str, str]]:
        """Return the job description and physical plan of each new query."""
        return [
            (query["description"], query["physicalPlanDescription"])
            for query in self.take("SQLExecutionStart")
        ]


@contextmanager
def capture_event_log(spark: SparkSession, folder: Path) -> Iterator[EventLog]:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    folder.mkdir(exist_ok=True)
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(120_000)
    context.listenerBus().addToEventLogQueue(listener)
    try:
        yield EventLog(spark, folder / "events.inprogress")
    finally:
        context.removeSparkListener(listener)
        listener.stop()

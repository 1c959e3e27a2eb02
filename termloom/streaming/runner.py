"""Run a sink against a live stream or a stored log replayed as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

# Processes one micro-batch. Must be idempotent, since a batch may be redelivered after a failure.
Sink = Callable[[DataFrame], None]


def start(
    stream: DataFrame, sink: Sink, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that triggers every ``interval``, or else processes all available data and stops.

    Restarting with the same ``checkpoint`` folder resumes where the last run stopped.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, _: sink(batch)).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def replay(
    log: DataFrame,
    sink: Sink,
    folder: str,
    *,
    arrival: str = "received_at",
    deliveries: int = 3,
) -> None:
    """Backfill through the streaming path by replaying a stored log in arrival order, in roughly equal batches.

    Each batch is written to ``<folder>/inbox`` and processed by a separate run that resumes from
    ``<folder>/checkpoint``, as a scheduled job would. Rows are not modified. Replaying into the same folder
    is idempotent: it completes any interrupted batch and then redelivers the log.
    """
    arrival_ts = coalesce(unix_seconds(arrival), lit(0))
    bounds = log.select(arrival_ts.alias("at")).approxQuantile(
        "at", [i / deliveries for i in range(1, deliveries)], 0.01
    )
    batch_index = sum(((arrival_ts > bound).cast("int") for bound in bounds), lit(0))
    landing_dir = f"{folder}/inbox"
    for i in range(len(bounds) + 1):
        log.filter(batch_index == i).write.mode("append").parquet(landing_dir)
        stream = log.sparkSession.readStream.schema(log.schema).parquet(landing_dir)
        start(stream, sink, f"{folder}/checkpoint").awaitTermination()

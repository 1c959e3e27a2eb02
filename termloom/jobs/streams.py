"""Streaming jobs. Each replays a stored event log; use ``termloom.streaming.runner.start`` for a live stream."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.common import (
    TERM_COUNT_OPTIONS,
    PRESENCE_ONLY_OPTIONS,
    Output,
    articles_spec,
    posts_spec,
    saved_searches,
)
from termloom.operators import audit
from termloom.sources.catalog import SavedIndex
from termloom.sources.dataset import Dataset
from termloom.store import DocumentStore
from termloom.streaming.runner import replay
from termloom.streaming.sinks import AlertSink, RecordSink, RequestSink, WriteSink


def stream_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the stream of city records into the ``cities`` table. Invalid records are written to ``rejects``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    sink = RecordSink(out.table("cities"), out.table("rejects"), value="city")
    sink.seed(data["cities"])
    replay(data["city_records"], sink, out.folder)
    return sink.table.read()


def stream_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the write stream to the keyspace and its posts index, and return the postings."""
    return audit.field_postings(
        _index_write_stream(
            Dataset(spark, data_dir), Output(spark, out_dir), initial_scan=True
        )
    )


def stream_skip_initial(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the posts index without an initial scan, index only subsequent writes, and return document sizes."""
    index = _index_write_stream(
        Dataset(spark, data_dir), Output(spark, out_dir), initial_scan=False
    )
    return audit.document_sizes(index).drop("max_tf")


def stream_search_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run streamed keyword requests against a saved index, writing each result to ``answers`` exactly once."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    spec = articles_spec(data, content=False, **TERM_COUNT_OPTIONS)
    answers = out.table("answers")
    if not out.catalog.exists(spec.name):
        out.catalog.create(spec, data["articles"])
    replay(
        data["search_requests"],
        RequestSink(out.catalog.open(spec.name), answers),
        out.folder,
    )
    return answers.read()


def stream_search_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each streamed write against all saved searches and append the matches to ``alerts``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    alerts = out.table("alerts")
    replay(
        data["doc_writes"],
        AlertSink(
            articles_spec(data, **PRESENCE_ONLY_OPTIONS), saved_searches(data), alerts
        ),
        out.folder,
    )
    return alerts.read().withColumnRenamed("query_id", "search_id")


def _index_write_stream(
    data: Dataset, out: Output, *, initial_scan: bool
) -> SavedIndex:
    spec = posts_spec(data, content=False)
    store = DocumentStore(data.spark, out.folder)
    store.seed(data["hash_fields"])
    if not store.index_exists(spec.name):
        store.create_index(spec, initial_scan=initial_scan)
    replay(data["doc_writes"], WriteSink(store, out.table("rejects")), out.folder)
    return store.catalog.open(spec.name)

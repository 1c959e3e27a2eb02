"""Micro-batch sinks for the streaming jobs.

No sink needs a watermark or drops late data. All are idempotent and order-independent, so duplicates,
batch boundaries and batches replayed after a crash do not affect the result. Each batch writes only
its own rows; tables are merged on read and compacted periodically.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from termloom.index import Index, ScanIndex
from termloom.operators import keyspace, records
from termloom.operators.matching import ResolvedQueries, find_hits
from termloom.operators.rejects import ValidationResult
from termloom.plans.keyword_log import KeywordLog
from termloom.session import run_concurrently
from termloom.sources.tables import Table
from termloom.spec import IndexSpec, Text
from termloom.store import DocumentStore


@dataclass(frozen=True)
class RecordSink:
    """Upserts records into a typed document table. ``value`` names the struct column holding their fields.

    Reading the table returns the current documents, each with its ``last_record_id``.
    """

    table: Table
    rejects: Table
    value: str

    def seed(self, documents: DataFrame) -> None:
        """Initialize the table from ``documents``. No-op if it already exists."""
        if not self.table.exists():
            self.table.upsert(records.documents_to_versioned(documents))

    def __call__(self, batch: DataFrame) -> None:
        _process_batch(
            records.validate_records(batch, self.value),
            self._merge,
            self.rejects,
            "record_id",
        )

    def _merge(self, accepted: DataFrame) -> None:
        versioned = records.records_to_versioned(
            accepted, self.value, records.field_names(self.table.read())
        )
        self.table.upsert(records.get_latest_fields(versioned))
        self.table.tidy()


@dataclass(frozen=True)
class WriteSink:
    """Applies writes to a store, which refreshes its indexes for the affected keys."""

    store: DocumentStore
    rejects: Table

    def __call__(self, batch: DataFrame) -> None:
        _process_batch(
            keyspace.validate_writes(batch), self.store.apply, self.rejects, "seq"
        )


@dataclass(frozen=True)
class RequestSink:
    """Writes the hit count and top hit for each keyword request against an index, exactly once."""

    index: Index
    answers: Table

    def __call__(self, batch: DataFrame) -> None:
        requests = batch.filter(col("index_name") == self.index.spec.name)
        self.answers.append_new(KeywordLog(self.index, requests).best(), "request_id")
        self.answers.tidy()


@dataclass(frozen=True)
class AlertSink:
    """Emits a ``seq, query_id, doc_key`` alert when a write's own text contains all terms of a saved search."""

    spec: IndexSpec
    searches: DataFrame
    alerts: Table

    def __call__(self, batch: DataFrame) -> None:
        text_cols = [
            keyspace.get_written_value(field.name).alias(field.name)
            for field in self.spec.searchable(Text)
        ]
        # Use a composite key so that each write is searched as a separate document.
        write_key = struct("seq", "doc_key").alias("doc_key")
        documents = (
            keyspace.puts(keyspace.validate_writes(batch).accepted)
            .select(write_key, *text_cols)
            .distinct()
        )
        index = ScanIndex(self.spec, documents)
        hits = find_hits(index, ResolvedQueries.of(index, self.searches))
        self.alerts.append_new(
            hits.select("doc_key.seq", "query_id", "doc_key.doc_key"), "seq"
        )
        self.alerts.tidy()


def _process_batch(
    batch: ValidationResult,
    apply_fn: Callable[[DataFrame], None],
    rejects: Table,
    id_col: str,
) -> None:
    """Apply accepted rows and quarantine rejected rows concurrently. Both are idempotent, so order is irrelevant."""

    def write_rejects() -> None:
        rejects.append_new(batch.rejected, id_col)
        rejects.tidy()

    run_concurrently(
        batch.accepted.sparkSession, [lambda: apply_fn(batch.accepted), write_rejects]
    )

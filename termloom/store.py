"""A document store that keeps its search indexes in sync with writes."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, collect_set, lit, struct
from pyspark.sql.types import StructType

from termloom.errors import InvalidRequest
from termloom.functions.expressions import quote_identifier
from termloom.operators import changes, codec, keyspace
from termloom.operators.indexing import get_persisted_fields, is_untyped
from termloom.operators.joins import bloom_prefilter
from termloom.operators.rejects import is_key_missing
from termloom.plans.search import SearchRequest, count, search
from termloom.session import run_concurrently
from termloom.sources.catalog import Catalog
from termloom.sources.retention import DEFAULT_GRACE_PERIOD, CleanupResult
from termloom.sources.scratch import materialize
from termloom.sources.selection import KeyFilter, KeyPruningHint
from termloom.sources.tables import ChangeLog
from termloom.spec import IndexSpec


class SearchResult(NamedTuple):
    """The total hit count and the requested page of results."""

    total: int
    page: DataFrame


class DocumentStore:
    """An untyped keyspace under one folder. Each write refreshes the affected indexes in its ``catalog``.

    Each call takes a DataFrame of documents or keys, and reads and writes only the data for those keys. A
    store supports one writer at a time; retry an interrupted call to complete it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, str(root)
        self.catalog = Catalog(spark, f"{root}/catalog")
        self._cells = ChangeLog(spark, f"{root}/cells", keyspace.CELL_SCHEMA)

    def seed(self, fields: DataFrame) -> None:
        """Initialize the store from ``doc_key, field_name, field_value`` rows. No-op if already initialized."""
        if not self._cells.exists():
            self._commit(keyspace.keyspace_to_cells(fields), fields)

    def put(
        self,
        documents: DataFrame,
        *,
        override: bool = False,
        stored_as: codec.FieldNameMapping | None = None,
    ) -> DataFrame:
        """Upsert typed or untyped documents, one row per ``doc_key``, and return the rejected rows.

        Fields are merged into the stored document, or replace it if ``override`` is set. Rows with a missing key or
        a null ``doc`` map are rejected and have no effect.
        """
        is_invalid = (
            is_key_missing() | col("doc").isNull()
            if is_untyped(documents)
            else is_key_missing()
        )
        valid = documents.filter(~is_invalid)
        if not is_untyped(documents):
            doc_struct = struct(
                *(
                    quote_identifier(name)
                    for name in documents.columns
                    if name != "doc_key"
                )
            )
            valid = valid.select("doc_key", doc_struct.alias("doc"))
        seq = self._cells.highest_seq + 1
        cells = keyspace.keyspace_to_cells(
            codec.encode_records(valid, "doc", stored_as), seq
        )
        self._commit(
            (
                cells.unionByName(keyspace.build_tombstones(valid, lit(seq)))
                if override
                else cells
            ),
            valid,
        )
        return documents.filter(is_invalid)

    def delete(self, keys: DataFrame) -> None:
        """Delete documents by ``doc_key``. Unknown keys are ignored."""
        self._commit(
            keyspace.build_tombstones(keys, lit(self._cells.highest_seq + 1)), keys
        )

    def apply(self, writes: DataFrame) -> None:
        """Apply validated write log rows. Idempotent and order-independent: conflicts are resolved by ``seq``."""
        self._commit(
            keyspace.get_latest_cells(keyspace.writes_to_cells(writes)), writes
        )

    def fields(self) -> DataFrame:
        """Return the keyspace as ``doc_key, field_name, field_value`` rows."""
        return keyspace.cells_to_keyspace(self._cells.read())

    def documents(self) -> DataFrame:
        """Return the documents as rows of ``doc_key`` and a ``doc`` map."""
        return keyspace.cells_to_documents(self._cells.read())

    def create_index(
        self, spec: IndexSpec, *, rebuild: bool = False, initial_scan: bool = True
    ) -> None:
        """See ``Catalog.create``."""
        self.create_indexes([spec], rebuild=rebuild, initial_scan=initial_scan)

    def create_indexes(
        self,
        specs: Sequence[IndexSpec],
        *,
        rebuild: bool = False,
        initial_scan: bool = True,
    ) -> None:
        """Build several indexes in one pass over the keyspace."""
        documents = keyspace.cells_to_documents(
            self._cells.read(), get_persisted_fields(specs)
        )
        documents = documents if initial_scan else documents.limit(0)
        # A single index that stores content is analyzed from the copy of the documents it already persists.
        costly = initial_scan and not (len(specs) == 1 and specs[0].content)
        self.catalog.create_all(
            specs, documents, rebuild=rebuild, for_refreshes=True, costly=costly
        )

    def index_exists(self, name: str) -> bool:
        return self.catalog.exists(name)

    def drop_index(self, name: str, *, purge: bool = False) -> None:
        """Drop an index. With ``purge``, also delete the documents it covers."""
        if purge:
            self.delete(self.catalog.open(name).docs)
        self.catalog.drop(name)

    def reclaim(self, grace: timedelta = DEFAULT_GRACE_PERIOD) -> CleanupResult:
        """Reclaim storage used by dropped indexes, deleted documents and overwritten values.

        Compacts the keyspace and indexes, then deletes folders written by this application that have been
        unreferenced for at least ``grace``. The grace period should exceed the runtime of any job reading the store.
        Folders superseded by this call are therefore deleted by a later one, unless ``grace`` is zero. A deleted
        document leaves only its key, as a tombstone that suppresses late-arriving writes.
        """
        self._cells.compact(keyspace.compact_cells, whole=True)
        self._for_each_index(self.catalog.compact, self.catalog.names())
        cell_cleanup = self._cells.reclaim(grace)
        index_cleanup = self.catalog.reclaim(grace)
        return CleanupResult(
            cell_cleanup.removed + index_cleanup.removed,
            cell_cleanup.left + index_cleanup.left,
        )

    def unused_folders(self) -> list[str]:
        """Return data folders not referenced by the keyspace or any index. They may still hold deleted documents."""
        return self._cells.unused_folders() + self.catalog.unused_folders()

    def search(
        self,
        index_name: str,
        request: SearchRequest,
        model: StructType | str | None = None,
        stored_as: codec.FieldNameMapping | None = None,
    ) -> SearchResult:
        """Run a search request. With a ``model`` schema, ``doc`` is returned as a typed struct instead of a map."""
        if model is not None and request.return_fields is not None:
            raise InvalidRequest("a model already says which fields to return")
        index = self.catalog.open(index_name)
        page = search(index, request)
        first_row = page.select("total").first()
        if model is not None:
            page = page.withColumn(
                "doc", struct(*codec.typed_columns(model, stored_as))
            )
        return SearchResult(
            first_row.total if first_row else count(index, request), page.drop("total")
        )

    def _commit(self, cells: DataFrame, affected_keys: DataFrame) -> None:
        """Append cells and reindex the affected keys, including those whose write set no fields."""
        if specs := self.catalog.specs():
            keys = KeyFilter.of(
                affected_keys, prefixes=collect_set(changes.longest_prefix(specs))
            )
            self._cells.append(cells, keys.table.n_rows)
            self._refresh(
                changes.filter_affected_specs(
                    specs, keys.table.figures["prefixes"] or ()
                ),
                keys,
            )
        else:
            # Only the layout needs the key count, so estimate it to avoid shuffling and saving keys on a bulk load.
            self._cells.append(
                cells, affected_keys.agg(approx_count_distinct("doc_key")).first()[0]
            )
        self._cells.compact(keyspace.compact_cells)

    def _refresh(self, specs: Sequence[IndexSpec], keys: KeyFilter) -> None:
        if not specs:
            return
        documents = self._documents_under(keys, specs)
        documents = materialize(documents) if len(specs) > 1 else documents
        refresh = partial(self.catalog.refresh_keys, changed=keys, documents=documents)
        self._for_each_index(refresh, [spec.name for spec in specs])

    def _documents_under(
        self, keys: KeyFilter, specs: Sequence[IndexSpec]
    ) -> DataFrame:
        """Return the documents matching ``keys``, limited to the prefixes and fields the indexes need."""
        is_covered = changes.longest_prefix(specs).isNotNull()
        fields = get_persisted_fields(specs)
        if keys.listed is not None or keys.table.fits_broadcast:
            return keyspace.cells_to_documents(
                self._cells.read(keys).filter(is_covered), fields
            )
        # Too many keys to broadcast, so defer the shuffle join until cells are aggregated to one row per document.
        cells = self._cells.read(KeyPruningHint(table=keys.table)).filter(is_covered)
        return keys.apply(
            keyspace.cells_to_documents(
                bloom_prefilter(cells, keys.table, [keys.column]), fields
            )
        )

    def _for_each_index(
        self, func: Callable[[str], object], names: Sequence[str]
    ) -> None:
        run_concurrently(self.spark, [partial(func, name) for name in names])

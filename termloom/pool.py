"""Pools of thousands of small indexes (e.g. one per user or session) backed by one store, with optional idle expiry."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lag, lit, unix_micros

from termloom.errors import IndexExists, InvalidDefinition, UnknownIndex
from termloom.index import Index
from termloom.operators import keyspace
from termloom.operators.coverage import prefix_join
from termloom.operators.indexing import has_prefix
from termloom.operators.joins import lookup_join, union_by_name
from termloom.plans.search import SearchRequest, find
from termloom.sources.catalog import SavedIndex
from termloom.sources.scratch import local_table, materialize
from termloom.sources.selection import ALL_TERMS, RangeFilter, TermFilter
from termloom.sources.tables import Table
from termloom.spec import IndexSpec
from termloom.store import DocumentStore

# Times are in microseconds. An index with a null ``idle`` never expires.
_DEFINITIONS_SCHEMA = (
    "index_name string, prefixes array<string>, idle bigint, last_used bigint"
)


class IndexPool:
    """Indexes that share one ``spec`` and differ in the key prefixes that they cover.

    Documents and postings are stored once, in a shared index named after the spec, and each member is a row in a
    definitions table. A write therefore costs one refresh regardless of how many members exist or cover its key, and
    creating or dropping a member moves no documents. Statistics are computed from each member's own documents, so
    ranking matches that of a standalone index.
    """

    def __init__(self, store: DocumentStore, spec: IndexSpec):
        self._store, self._spec = store, spec
        self._table = Table(
            store.spark, f"{store.root}/pools/of-{quote(spec.name, safe='')}"
        )

    @property
    def is_started(self) -> bool:
        """Whether members have ever been created."""
        return self._table.exists()

    def definitions(self) -> DataFrame:
        """Return ``index_name, prefixes, idle, last_used`` for each existing member."""
        return (
            self._table.read()
            if self.is_started
            else local_table(self._store.spark, [], _DEFINITIONS_SCHEMA)
        )

    def create(
        self,
        definitions: DataFrame,
        idle: timedelta | None = None,
        at: datetime | None = None,
    ) -> None:
        """Add members from ``index_name, prefixes`` rows. They cover already stored documents immediately.

        A member without prefixes covers all keys. Its last-used time starts at ``at`` (default: now), and it expires
        after going unused for longer than ``idle``. Duplicate rows are ignored. If a name is empty, has conflicting
        definitions or already exists, an error is raised and nothing is added.
        """
        if idle is not None and idle <= timedelta(0):
            raise InvalidDefinition("the idle period must be positive")
        idle_micros = lit(idle and idle // timedelta(microseconds=1)).cast("long")
        new_members = definitions.select(
            "index_name", col("prefixes").cast("array<string>")
        ).distinct()
        new_members = materialize(
            new_members.withColumns(
                {"idle": idle_micros, "last_used": _to_unix_micros(at)}
            )
        )
        if (
            invalid := new_members.groupBy("index_name")
            .count()
            .filter("count > 1 OR coalesce(index_name, '') = ''")
            .first()
        ):
            raise InvalidDefinition(
                f"the name {invalid.index_name!r} is empty or has two definitions"
            )
        if existing := new_members.join(
            self.definitions(), "index_name", "left_semi"
        ).first():
            raise IndexExists(f"index {existing.index_name!r} exists already")
        if not self._store.index_exists(self._spec.name):
            self._store.create_index(self._spec)
        self._save(self.definitions().unionByName(new_members))

    def apply(self, writes: DataFrame, arrival_col: str = "received_at") -> None:
        """Apply accepted writes to the store. Each put marks the members covering it as used at its arrival time.

        Batches must be applied in arrival order. Replaying a batch is idempotent.
        """
        self._store.apply(writes)
        puts = keyspace.puts(writes).select(
            "doc_key", unix_micros(arrival_col).alias("at")
        )
        self._note(
            prefix_join(
                puts, self.definitions().filter("idle IS NOT NULL"), salt_by="at"
            )
        )

    def note_searches(
        self, searches: DataFrame, arrival_col: str = "received_at"
    ) -> None:
        """Record each search as a use of the member ``index_name``, resetting its idle timeout."""
        events = searches.select("index_name", unix_micros(arrival_col).alias("at"))
        self._note(
            lookup_join(
                events,
                self.definitions().filter("idle IS NOT NULL"),
                "index_name",
                salt_by="at",
            )
        )

    def expire(self, at: datetime | None = None) -> None:
        """Drop members that have exceeded their idle timeout as of ``at`` (default: now), keeping their documents."""
        self._save(
            self.definitions().filter(
                ~(_to_unix_micros(at) - col("last_used") > col("idle")).eqNullSafe(True)
            )
        )

    def exists(self, name: str) -> bool:
        return not self._named(name).isEmpty()

    def open(self, name: str) -> Index:
        """Open a member as a searchable index. Read cost is proportional to its own key range."""
        return _PoolMember(self._shared(), name, self._prefixes(name))

    def drop(self, name: str, *, purge: bool = False) -> None:
        """Drop one member. With ``purge``, the documents that it covers are deleted as well."""
        member = self.open(name)
        if purge:
            self._store.delete(member.docs)
        self._save(self.definitions().filter(col("index_name") != name))

    def overview(self, request: SearchRequest) -> DataFrame:
        """Compute ``index_name, n_docs, n_terms`` and the request's ``total`` hits for all members in one pass."""
        shared_index = self._shared()
        members = self.definitions()
        hits = find(shared_index, replace(request, scorer=None, return_fields=()))
        metric_inputs = [
            shared_index.docs.selectExpr("doc_key", "1 AS is_doc"),
            shared_index.postings().select("doc_key", "term"),
            hits.selectExpr("doc_key", "1 AS is_hit"),
        ]
        joined = prefix_join(
            union_by_name(metric_inputs), members.select("index_name", "prefixes")
        )
        agg_exprs = [
            "count(is_doc) AS n_docs",
            "count(DISTINCT term) AS n_terms",
            "count(is_hit) AS total",
        ]
        return (
            union_by_name([joined, members.select("index_name")])
            .groupBy("index_name")
            .agg(*map(expr, agg_exprs))
        )

    def _note(self, events: DataFrame) -> None:
        """Advance ``last_used`` from the events' ``at`` timestamps, dropping members that expired between uses.

        Events are first aggregated to the earliest and latest timestamp per time bucket of width ``idle``, since no
        gap within a bucket can exceed the timeout.
        """
        group_keys = ["index_name", "idle", "last_used", expr("at - pmod(at, idle)")]
        bounds = F.min("at").alias("first"), F.max("at").alias("last")
        buckets = events.filter("at > last_used").groupBy(*group_keys).agg(*bounds)
        prev_use = coalesce(
            lag("last").over(Window.partitionBy("index_name").orderBy("first")),
            col("last_used"),
        )
        gaps = buckets.withColumn("lapsed", col("first") - prev_use > col("idle"))
        updates = gaps.groupBy("index_name").agg(
            bool_or("lapsed").alias("lapsed"), F.max("last").alias("last")
        )
        active = (
            self.definitions()
            .join(updates, "index_name", "left")
            .filter("lapsed IS NOT TRUE")
        )
        self._save(
            active.withColumn("last_used", coalesce("last", "last_used")).drop(
                "lapsed", "last"
            )
        )

    def _save(self, definitions: DataFrame) -> None:
        self._table.overwrite(definitions.sortWithinPartitions("index_name"))

    def _shared(self) -> SavedIndex:
        return self._store.catalog.open(self._spec.name)

    def _named(self, name: str) -> DataFrame:
        return self.definitions().filter(col("index_name") == name)

    def _prefixes(self, name: str) -> list[str]:
        definition = self._named(name).first()
        if definition is None:
            raise UnknownIndex(f"unknown index {name!r}")
        return definition.prefixes or [""]


class _PoolMember(Index):
    """A view of a shared index, filtered by key prefix."""

    def __init__(self, shared_index: SavedIndex, name: str, prefixes: list[str]):
        self.spec = replace(shared_index.spec, name=name, prefixes=prefixes)
        self._shared = shared_index
        self._keys = RangeFilter.of_prefixes(
            "doc_key", local_table(shared_index.spark, zip(prefixes), "prefix string")
        )
        self.docs = shared_index.docs_under(self._keys).filter(has_prefix(self.spec))

    def postings(self, terms: TermFilter = ALL_TERMS) -> DataFrame:
        return self._shared.postings(terms).filter(has_prefix(self.spec))

    @property
    def terms(self) -> DataFrame:
        return self._counted_terms.select("term").distinct()

    @cached_property
    def n_docs(self) -> int:
        return self.docs.count()

    @cached_property
    def n_tokens(self) -> int:
        return self._counted_terms.agg(F.sum("tf")).first()[0] or 0

    @property
    def _counted_terms(self) -> DataFrame:
        return self._shared.postings_under(self._keys).filter(has_prefix(self.spec))


def _to_unix_micros(timestamp: datetime | None) -> Column:
    return unix_micros(lit(timestamp or datetime.now(UTC)))

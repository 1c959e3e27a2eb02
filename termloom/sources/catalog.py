"""Named indexes, saved as Parquet.

As with ``termloom.sources.tables``, data is written to new folders under ``<root>/data`` and then committed by a
numbered JSON file under ``<root>/indexes/<name>``. An interrupted build or refresh is therefore never visible.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from termloom import settings
from termloom.errors import IndexExists, InvalidDefinition, InvalidRequest, UnknownIndex
from termloom.index import Index
from termloom.operators import changes, indexing
from termloom.operators.records import delete_keys
from termloom.sources import retention
from termloom.sources.access import AccessPaths
from termloom.sources.files import Folder
from termloom.sources.layout import DOC_NUMBER, TableFiles, estimate_doc_count
from termloom.sources.scratch import materialize_with_metrics, repartition_small_input
from termloom.sources.segments import (
    Segment,
    SegmentWriter,
    Written,
    join_current_postings,
    read_current_rows,
    read_current_vocabulary,
    merge_segments,
    postings_under,
)
from termloom.sources.selection import ALL_TERMS, KeyFilter, TermFilter, ScanFilter
from termloom.sources.tables import Table, VersionSnapshot, find_compaction_start
from termloom.spec import IndexSpec


@dataclass(frozen=True)
class _IndexState:
    """One committed version of an index."""

    spec: IndexSpec
    segments: list[Segment]
    n_docs: int
    n_tokens: int
    next_number: int

    def to_dict(self) -> dict:
        return {**asdict(self), "spec": self.spec.to_dict()}

    @classmethod
    def from_dict(cls, values: dict) -> _IndexState:
        segments = [
            {name: TableFiles(**files) for name, files in segment.items()}
            for segment in values["segments"]
        ]
        return cls(
            **{
                **values,
                "spec": IndexSpec.from_dict(values["spec"]),
                "segments": segments,
            }
        )


class SavedIndex(Index):
    """An immutable snapshot of a saved index, unaffected by later refreshes, rebuilds or drops."""

    keeps_vocabulary = True

    def __init__(self, root: Folder, state: _IndexState):
        self.spec = state.spec
        self.paths = AccessPaths(root, state.segments, state.spec, state.n_docs)
        self.n_buckets = max(
            segment["postings"].n_buckets for segment in state.segments
        )
        self._root = root
        self._state = state

    @cached_property
    def docs(self) -> DataFrame:
        return self.docs_under(KeyFilter())

    def docs_under(self, keys: ScanFilter) -> DataFrame:
        return read_current_rows(self._root, self._state.segments, "docs", keys).drop(
            DOC_NUMBER, indexing.DIGEST
        )

    def postings(self, terms: TermFilter = ALL_TERMS) -> DataFrame:
        return indexing.prune_posting_details(
            read_current_rows(self._root, self._state.segments, "postings", terms),
            self.spec,
        )

    def postings_under(self, keys: ScanFilter) -> DataFrame:
        """Return postings for the given keys, possibly without positions. Cost scales with the matching documents."""
        if self.spec.content:
            return indexing.build_postings(self.docs_under(keys), [self.spec])
        return postings_under(self._root, self._state.segments, self.spec, keys)

    def join_in_buckets(self, join: Callable[[DataFrame], DataFrame]) -> DataFrame:
        segments = self._state.segments
        return join_current_postings(
            self._root,
            segments,
            lambda df: join(indexing.prune_posting_details(df, self.spec)),
        )

    def vocabulary(self, terms: ScanFilter = ALL_TERMS) -> DataFrame:
        return read_current_vocabulary(
            self._root, self._state.segments, self.spec, terms
        )

    @property
    def spark(self) -> SparkSession:
        return self._root.spark

    @property
    def n_docs(self) -> int:
        return self._state.n_docs

    @property
    def n_tokens(self) -> int:
        return self._state.n_tokens

    @property
    def n_segments(self) -> int:
        return len(self._state.segments)


class Catalog:
    """The indexes saved under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def names(self) -> list[str]:
        return [
            name
            for name in map(unquote, self.root.children("indexes"))
            if self.exists(name)
        ]

    def specs(self) -> list[IndexSpec]:
        """Return the definitions of all indexes."""
        states = (
            self._version(unquote(name)).state for name in self.root.children("indexes")
        )
        return [IndexSpec.from_dict(state["spec"]) for state in states if state]

    def exists(self, name: str) -> bool:
        return self._version(name).state is not None

    def open(self, name: str) -> SavedIndex:
        return SavedIndex(self.root, self._existing(name)[1])

    def create(
        self,
        spec: IndexSpec,
        documents: DataFrame,
        *,
        rebuild: bool = False,
        initial_scan: bool = True,
    ) -> SavedIndex:
        """Build and save an index without modifying the source documents.

        An existing index of the same name is an error unless ``rebuild`` is set; it then stays in use until the new
        one is complete. Without ``initial_scan`` the index starts empty and is populated by ``refresh``.
        """
        return self.create_all(
            [spec], documents if initial_scan else documents.limit(0), rebuild=rebuild
        )[0]

    def create_all(
        self,
        specs: Sequence[IndexSpec],
        documents: DataFrame,
        *,
        rebuild: bool = False,
        for_refreshes: bool = False,
        costly: bool = False,
    ) -> list[SavedIndex]:
        """Build several indexes in no more Spark jobs than a single build. Each can be searched or dropped separately.

        With ``for_refreshes``, indexes without content store each document's digest and terms, so a refresh can
        detect changes without scanning the postings. A build reads the documents up to three times; set ``costly``
        to materialize them first if they are expensive to compute.
        """
        if len({spec.name for spec in specs}) < len(specs):
            raise InvalidDefinition("two indexes have the same name")
        if (
            len(
                {
                    (
                        s.positions,
                        s.field_identity,
                        s.frequencies,
                        s.content,
                        s.typos,
                        s.bitsets,
                    )
                    for s in specs
                }
            )
            > 1
        ):
            raise InvalidDefinition(
                "indexes that are built together must keep the same details"
            )
        if not specs:
            return []
        versions = self._free_versions(specs, rebuild)
        docs = indexing.build_docs(repartition_small_input(documents, "doc_key"), specs)
        if costly:
            docs, metrics = materialize_with_metrics(docs, n_docs=count("*"))
            n_docs = metrics["n_docs"]
        else:
            n_docs = estimate_doc_count(indexing.assign(documents, specs))
        if for_refreshes and not specs[0].content:
            docs = docs.withColumn(indexing.DIGEST, indexing.digest(docs, specs))
        write_results = SegmentWriter(
            self.root, specs, for_refreshes=for_refreshes
        ).write(docs, n_docs)
        return self._commit_new(specs, versions, write_results)

    def save(self, index: Index, *, rebuild: bool = False) -> SavedIndex:
        """Save an index from its tables, for instance a reduced copy of another."""
        versions = self._free_versions([index.spec], rebuild)
        write_results = SegmentWriter(self.root, [index.spec]).write(
            index.docs, index.n_docs, postings=index.postings()
        )
        return self._commit_new([index.spec], versions, write_results)[0]

    def compact(self, name: str) -> SavedIndex:
        """Rewrite an index as one segment, dropping rows superseded by refreshes."""
        version, state = self._existing(name)
        if len(state.segments) == 1:
            return SavedIndex(self.root, state)
        return self._commit(version, self._merged(state, start=0))

    def refresh(self, name: str, keys: DataFrame, documents: DataFrame) -> SavedIndex:
        """Incrementally update an index for the inserted, updated or deleted documents identified by ``keys``.

        ``documents`` holds their current state; a key missing from it is treated as deleted. Only these documents
        are looked up, and only those with changes relevant to the index are analyzed and written to a new segment.
        If nothing has changed, as when a refresh is replayed, nothing is written.
        """
        changed = KeyFilter.of(keys.filter(indexing.has_prefix(self.open(name).spec)))
        return self.refresh_keys(name, changed, changed.apply(documents))

    def refresh_keys(
        self, name: str, changed: KeyFilter, documents: DataFrame
    ) -> SavedIndex:
        """Refresh an index using a prebuilt key filter. ``documents`` must already be filtered to those keys."""
        version, state = self._existing(name)
        spec = state.spec
        saved_docs = read_current_rows(self.root, state.segments, "docs", changed)
        stale, upserts, n_stale, n_upserts = changes.compare(
            saved_docs, indexing.build_docs(documents, [spec]), spec
        )
        if not n_stale and not n_upserts:
            return SavedIndex(self.root, state)

        if not n_stale:
            removed_terms = None
        elif spec.content:
            removed_terms = indexing.count_terms_from_documents(stale, spec)
        else:
            postings = postings_under(
                self.root, state.segments, spec, changed.narrowed_to(stale, n_stale)
            )
            removed_terms = indexing.count_terms_from_postings(postings)
        writer = SegmentWriter(self.root, [spec], state.next_number, for_refreshes=True)
        [write_result] = writer.write(
            upserts, max(n_stale, n_upserts), replaced=stale, removed=removed_terms
        )
        n_docs = state.n_docs + write_result.n_docs - n_stale
        n_tokens = state.n_tokens + write_result.n_tokens
        state = _IndexState(
            spec,
            [*state.segments, write_result.segment],
            n_docs,
            n_tokens,
            write_result.next_number,
        )
        if len(state.segments) > settings.MAX_SEGMENTS.get(self.spark):
            sizes = [
                self.root.size(segment["postings"].path) for segment in state.segments
            ]
            state = self._merged(state, find_compaction_start(sizes))
        return self._commit(version, state)

    def drop(self, name: str) -> None:
        """Remove an index from the catalog, keeping its documents. Its files remain until ``reclaim``."""
        self._existing(name)[0].succeed_with(None)

    def purge(self, name: str, documents: DataFrame, output_table: Table) -> DataFrame:
        """Overwrite ``output_table`` with the ``documents`` that the index does not cover, then drop the index."""
        remaining_docs = output_table.overwrite(
            delete_keys(documents, self.open(name).docs)
        )
        self.drop(name)
        return remaining_docs

    def unused_folders(self) -> list[str]:
        """Return the data folders that no current index references."""
        return [
            self.root / path
            for path in retention.find_unused_data(self.root, self._used(timedelta(0)))
        ]

    def reclaim(
        self, grace_period: timedelta = retention.DEFAULT_GRACE_PERIOD
    ) -> retention.CleanupResult:
        """Delete folders written by this application that no index has referenced for at least ``grace_period``.

        Stale rows of updated and deleted documents remain in active segments; run ``compact`` first to reclaim them.
        """
        return retention.reclaim(self.root, self._used(grace_period), grace_period)

    def _used(self, grace_period: timedelta) -> set[str]:
        versions = [
            self._version(unquote(name)) for name in self.root.children("indexes")
        ]
        states = [
            state
            for version in versions
            for state in version.recent_states(grace_period)
        ]
        return {
            files["path"]
            for state in states
            for segment in state["segments"]
            for files in segment.values()
        }

    def _version(self, name: str) -> VersionSnapshot:
        if not name:
            raise InvalidRequest("an index name is required")
        return VersionSnapshot(
            self.root, f"indexes/{quote(name, safe='').replace('.', '%2E')}"
        )

    def _existing(self, name: str) -> tuple[VersionSnapshot, _IndexState]:
        version = self._version(name)
        if version.state is None:
            raise UnknownIndex(f"unknown index {name!r}")
        return version, _IndexState.from_dict(version.state)

    def _commit(self, version: VersionSnapshot, state: _IndexState) -> SavedIndex:
        version.succeed_with(state.to_dict())
        return SavedIndex(self.root, state)

    def _free_versions(
        self, specs: Sequence[IndexSpec], rebuild: bool
    ) -> list[VersionSnapshot]:
        versions = [self._version(spec.name) for spec in specs]
        existing_names = [
            spec.name for spec, version in zip(specs, versions) if version.state
        ]
        if existing_names and not rebuild:
            raise IndexExists(f"index {existing_names[0]!r} exists already")
        return versions

    def _commit_new(
        self,
        specs: Sequence[IndexSpec],
        versions: list[VersionSnapshot],
        write_results: list[Written],
    ) -> list[SavedIndex]:
        states = [
            _IndexState(spec, [segment], *stats)
            for spec, (segment, *stats) in zip(specs, write_results)
        ]
        return list(map(self._commit, versions, states))

    def _merged(self, state: _IndexState, start: int) -> _IndexState:
        """Merge the segments from ``start`` onward into one and return the updated index state."""
        merged = merge_segments(
            self.root, state.segments[start:], state.spec, state.next_number
        )
        return replace(
            state,
            segments=[*state.segments[:start], merged.segment],
            next_number=merged.next_number,
        )

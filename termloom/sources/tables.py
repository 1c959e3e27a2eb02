"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder. A small numbered JSON manifest then lists the folders that make up the
new version, and readers use the highest-numbered manifest. A failed job leaves the previous version
current and is safe to retry. Nothing is deleted unless ``reclaim`` is called.
"""

import bisect
import json
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from termloom import settings
from termloom.errors import ConcurrentWrite, UnknownTable
from termloom.operators import records
from termloom.operators.joins import union_by_name
from termloom.sources import retention
from termloom.sources.files import Folder
from termloom.sources.layout import KEYS_PER_PAGE, TableFiles, SortLayout
from termloom.sources.scratch import measure
from termloom.sources.selection import ALL_TERMS, KeyFilter, ValueFilter


class VersionSnapshot:
    """The latest state in a subfolder of numbered JSON manifests, pinned at construction time."""

    def __init__(self, root: Folder, name: str):
        self.path = root / name
        self._root, self._name = root, name
        self.number = self._highest_number()
        self.state = self._state(self.number)

    def succeed_with(self, state: dict[str, Any] | None) -> None:
        """Commit the next state (None means absent). Raise ``ConcurrentWrite`` if another job committed first."""
        if not self._root.publish(self._file(self.number + 1), json.dumps(state)):
            raise ConcurrentWrite(f"{self.path} was changed by another job")

    def recent_states(self, grace: timedelta) -> Iterator[dict[str, Any]]:
        """Yield the current state and any superseded within the grace period, which may still have readers."""
        for number in range(self.number, 0, -1):
            if state := self._state(number):
                yield state
            if not retention.is_within_grace_period(
                self._root, self._file(number), grace
            ):
                return

    def _state(self, number: int) -> dict[str, Any] | None:
        return json.loads(self._root.read_text(self._file(number))) if number else None

    def _file(self, number: int) -> str:
        return f"{self._name}/{number:010d}.json"

    def _highest_number(self) -> int:
        """Binary search for the latest version: numbers are contiguous, and streaming creates too many to list."""

        def is_missing(number: int) -> bool:
            return not self._root.exists(self._file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first segment to compact. It is merged with all newer segments.

    A segment is included only once the newer ones add up to half its size, so a stream of small
    batches rarely rewrites a large base segment.
    """
    for start in range(len(sizes) - 2):
        if sizes[start] <= 2 * sum(sizes[start + 1 :]):
            return start
    return max(len(sizes) - 2, 0)


class _VersionedParts:
    """Data folders under ``root``, with version manifests that track which ones are active."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def exists(self) -> bool:
        return self._version().state is not None

    def unused_folders(self) -> list[str]:
        """Return the data folders that the current version does not reference."""
        return [
            self.root / path
            for path in retention.find_unused_data(self.root, self._used(timedelta(0)))
        ]

    def reclaim(
        self, grace: timedelta = retention.DEFAULT_GRACE_PERIOD
    ) -> retention.CleanupResult:
        """Delete folders written by this application that have been unreferenced for at least ``grace``."""
        return retention.reclaim(self.root, self._used(grace), grace)

    def _version(self) -> VersionSnapshot:
        return VersionSnapshot(self.root, "versions")

    def _used(self, grace: timedelta) -> set[str]:
        return {
            folder
            for state in self._version().recent_states(grace)
            for folder in state["folders"]
        }

    def _merge_start(self, version: VersionSnapshot) -> int | None:
        """Return the index of the first segment to compact, or None if the segment count is within the limit."""
        folders = version.state["folders"] if version.state else []
        needs_compaction = len(folders) > settings.MAX_SEGMENTS.get(self.spark)
        return (
            find_compaction_start([self.root.size(folder) for folder in folders])
            if needs_compaction
            else None
        )


class Table(_VersionedParts):
    """A Parquet table under ``root``. It can safely be overwritten with a DataFrame derived from it."""

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits."""
        version = self._version()
        df = self._read(version)
        return (
            records.versioned_to_documents(records.get_latest_fields(df))
            if version.state.get("stamped")
            else df
        )

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents and return a DataFrame that reads the new files."""
        return self._commit(self._version(), df, kept=[])

    def append(self, df: DataFrame) -> None:
        version = self._version()
        self._commit(
            version, df, kept=version.state["folders"] if version.state else []
        )

    def upsert(self, stamped: DataFrame) -> None:
        """Upsert versioned rows (see ``termloom.operators.records``). The table must contain only versioned rows.

        Uses merge-on-read: only the new rows are written, and ``read`` resolves them to one plain row per key.
        """
        version = self._version()
        self._commit(
            version,
            stamped,
            version.state["folders"] if version.state else [],
            stamped=True,
        )

    def append_new(self, df: DataFrame, id_col: str) -> None:
        """Append rows whose ``id_col`` value is not yet in the table, making replays idempotent.

        Only the batch's ID range is read, which skips nearly all row groups when IDs increase monotonically.
        """
        version = self._version()
        if version.state is None:
            self._commit(version, df, kept=[])
            return
        batch = measure(df, low=F.min(id_col), high=F.max(id_col))
        if batch.n_rows:
            in_range = col(id_col).between(batch.figures["low"], batch.figures["high"])
            existing_ids = self._read(version).filter(in_range).select(id_col)
            self._commit(
                version,
                batch.frame.join(existing_ids, id_col, "left_anti"),
                version.state["folders"],
            )

    def tidy(self) -> None:
        """Compact the newest segments if the segment count exceeds the limit."""
        version = self._version()
        if (start := self._merge_start(version)) is not None:
            df = self._read(version, start)
            is_versioned = version.state.get("stamped", False)
            compacted = records.get_latest_fields(df) if is_versioned else df
            self._commit(
                version, compacted, version.state["folders"][:start], is_versioned
            )

    def _read(self, version: VersionSnapshot, start: int = 0) -> DataFrame:
        if version.state is None:
            raise UnknownTable(f"no table at {self.root.path}")
        paths = [self.root / folder for folder in version.state["folders"][start:]]
        return self.spark.read.schema(
            StructType.fromJson(version.state["schema"])
        ).parquet(*paths)

    def _commit(
        self,
        version: VersionSnapshot,
        df: DataFrame,
        kept: list[str],
        stamped: bool = False,
    ) -> DataFrame:
        folder = self.root.new_data_folder()
        df.write.parquet(self.root / folder)
        version.succeed_with(
            {
                "folders": [*kept, folder],
                "schema": df.schema.jsonValue(),
                "stamped": stamped,
            }
        )
        return self.spark.read.schema(df.schema).parquet(self.root / folder)


class ChangeLog(_VersionedParts):
    """A log of rows with ``doc_key`` and ``seq`` columns, laid out for efficient batch lookups by key."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self._schema = schema

    @property
    def highest_seq(self) -> int:
        """The maximum committed ``seq``, at least 0. Stored in the manifest, so no data scan is needed."""
        return (self._version().state or {}).get("highest_seq", 0)

    def read(self, keys: KeyFilter | None = None) -> DataFrame:
        """Return the rows matching ``keys``, or all rows if no filter is given."""
        return self._read(self._version(), keys or ALL_TERMS)

    def append(self, df: DataFrame, n_keys: int) -> None:
        version = self._version()
        self._commit(version, df, n_keys, kept=self._pieces(version))

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame], *, whole: bool = False
    ) -> None:
        """Compact the newest segments with ``merge_fn`` if there are too many. ``whole`` forces a full compaction."""
        version = self._version()
        segments = self._pieces(version)
        start = 0 if whole else self._merge_start(version)
        if segments and start is not None:
            n_keys = sum(segment["n_keys"] for segment in segments[start:])
            self._commit(
                version,
                merge_fn(self._read(version, ALL_TERMS, start)),
                n_keys,
                kept=segments[:start],
            )

    @staticmethod
    def _pieces(version: VersionSnapshot) -> list[dict]:
        return version.state["pieces"] if version.state else []

    def _read(
        self, version: VersionSnapshot, keys: ValueFilter, start: int = 0
    ) -> DataFrame:
        dfs = [
            TableFiles(**segment["files"]).read(self.root, keys)
            for segment in self._pieces(version)[start:]
        ]
        return (
            union_by_name(dfs)
            if dfs
            else self.spark.read.schema(self._schema).parquet()
        )

    def _commit(
        self, version: VersionSnapshot, df: DataFrame, n_keys: int, kept: list[dict]
    ) -> None:
        layout = SortLayout("doc_key", page_rows=2 * KEYS_PER_PAGE)
        files, metrics = TableFiles.write(
            self.root, df, layout, n_keys, highest=F.max("seq")
        )
        segments = [*kept, {"files": vars(files), "n_keys": n_keys}]
        max_seq = max(
            metrics["highest"] or 0, (version.state or {}).get("highest_seq", 0)
        )
        folders = [segment["files"]["path"] for segment in segments]
        version.succeed_with(
            {"folders": folders, "pieces": segments, "highest_seq": max_seq}
        )

"""Parquet table layouts that support data skipping.

Every file is sorted by one column, so Parquet statistics can skip most of its pages. Large tables also use one of two
layouts. A *sorted* table is range-partitioned, with the value range of each file recorded in a zone map. A *bucketed*
table is split by Spark's own hash of the column, so it can be joined on that column without a shuffle.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from termloom import settings
from termloom.functions.expressions import sql_string_literal
from termloom.sources.files import Folder
from termloom.sources.scratch import input_file_sizes, local_table
from termloom.sources.selection import (
    ALL_TERMS,
    DocNumberFilter,
    ValueFilter,
    ScanFilter,
)
from termloom.sources.zones import ZoneMap, write_zone_map

DOC_NUMBER = DocNumberFilter.column

# A key lookup in a sorted table reads one page, which holds the rows of about this many keys.
KEYS_PER_PAGE = 16

_PAGE_ROWS = 512
_BUCKET_COLUMN = "_bucket"
_MAX_BUCKETS = 4096
_SMALL_DOCUMENT_BYTES = 32

# A Bloom filter lets readers skip files that do not contain a key.
_KEY_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#doc_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def estimate_doc_count(documents: DataFrame) -> int:
    """Estimate ``n_docs`` for ``TableFiles.write``, skipping the count if the input is too small to need a layout."""
    spark = documents.sparkSession
    file_sizes = input_file_sizes(documents, most=settings.cores(spark))
    max_docs = sum(file_sizes or ()) // _SMALL_DOCUMENT_BYTES
    return (
        max_docs
        if file_sizes and max_docs < settings.ORDERED_DOCS.get(spark)
        else documents.count()
    )


@dataclass(frozen=True)
class SortLayout:
    """Write options for a sorted table.

    Attributes:
        by: The primary sort column, used for lookups. It must not be null.
        then: Secondary sort columns, which let a hot key span several files. Such a table is only read by range scans.
        parted_by: Partition columns. Each value gets a subfolder.
        page_rows: The number of rows per Parquet page in a large table.
        first_number: If set, the offset for increasing row IDs in ``DOC_NUMBER``. IDs are consecutive within a file.
    """

    by: str
    then: Sequence[str] = ()
    parted_by: Sequence[str] = ()
    page_rows: int = _PAGE_ROWS
    first_number: int | None = None


@dataclass(frozen=True)
class TableFiles:
    """Metadata of a stored table: its root-relative path, schema, and bucketing or zone map on the column ``by``."""

    path: str
    schema: dict
    n_buckets: int = 1
    by: str = "term"
    zones: str | None = None

    @classmethod
    def write(
        cls,
        root: Folder,
        rows: DataFrame,
        layout: SortLayout,
        n_docs: int,
        **metrics: Column,
    ) -> tuple[TableFiles, dict[str, Any]]:
        """Write the rows of about ``n_docs`` documents to a new folder, computing ``metrics`` in the same job."""
        spark = root.spark
        sort_columns = [*layout.parted_by, layout.by, *layout.then]
        is_large = n_docs >= settings.ORDERED_DOCS.get(spark)
        options = {
            "parquet.page.row.count.limit": layout.page_rows if is_large else _PAGE_ROWS
        }
        options |= _KEY_BLOOM_FILTER_OPTIONS if layout.by == "doc_key" else {}
        if is_large:
            rows = rows.repartitionByRange(
                _choose_file_count(spark, n_docs), *sort_columns
            )
            # Disable dictionary encoding, as Parquet would decode the dictionary once per lookup value.
            options[f"parquet.enable.dictionary#{layout.by}"] = "false"
        rows = rows.sortWithinPartitions(*sort_columns)
        if layout.first_number is not None:
            rows = rows.withColumn(
                DOC_NUMBER, monotonically_increasing_id() + layout.first_number
            )

        # Observe metrics after the last shuffle; before it, a stage retry would double-count rows.
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        files = cls(root.new_data_folder(), rows.schema.jsonValue(), by=layout.by)
        rows.write.options(**options).partitionBy(*layout.parted_by).parquet(
            root / files.path
        )
        if is_large:
            zone_columns = (
                [layout.by] if layout.first_number is None else [layout.by, DOC_NUMBER]
            )
            zones = write_zone_map(
                root,
                files.path,
                files.read(root),
                zone_columns,
                _choose_file_count(spark, n_docs),
            )
            files = replace(files, zones=zones)
        return files, observation.get if metrics else {}

    @classmethod
    def write_bucketed(
        cls,
        root: Folder,
        rows: DataFrame,
        layout: SortLayout,
        n_docs: int,
        n_rows: int = 0,
    ) -> TableFiles:
        """Write about ``n_rows`` rows of ``n_docs`` documents to a new folder, with a subfolder for each bucket."""
        spark = root.spark
        min_buckets = max(
            n_docs // settings.DOCS_PER_TERM_BUCKET.get(spark),
            n_rows // settings.POSTINGS_PER_TERM_BUCKET.get(spark),
        )
        n_buckets = min(2 ** min_buckets.bit_length(), _MAX_BUCKETS)
        files = cls(
            root.new_data_folder(), rows.schema.jsonValue(), n_buckets, layout.by
        )
        if n_buckets == 1:
            rows = rows.sortWithinPartitions(*layout.parted_by, layout.by)
            rows.write.partitionBy(*layout.parted_by).parquet(root / files.path)
            return files
        rows = rows.withColumn(_BUCKET_COLUMN, files._bucket())
        if layout.parted_by:
            # Only the size of the largest partition is known. Rebalancing splits a skewed bucket across tasks.
            rows = rows.hint("rebalance", _BUCKET_COLUMN)
        else:
            # Spark sizes tasks by compressed bytes, which greatly underestimates the memory needed to sort. One key can
            # have a row for every document, so very large inputs are salted to split each bucket across several tasks.
            n_salts = n_docs // (2 * settings.POSTINGS_PER_TERM_BUCKET.get(spark)) + 1
            salt = pmod(xxhash64(layout.by, *layout.then), lit(n_salts)).cast("int")
            rows = rows.repartitionById(
                n_buckets * n_salts, col(_BUCKET_COLUMN) * n_salts + salt
            )
        writer = rows.write.partitionBy(*layout.parted_by, _BUCKET_COLUMN).bucketBy(
            n_buckets, layout.by
        )
        with _temp_table_name(root.spark) as name:
            writer.sortBy(layout.by, *layout.then).saveAsTable(
                name, "parquet", path=root.absolute(files.path)
            )
        return files

    def part(self, root: Folder, column: str, value: object) -> TableFiles:
        """Return a newly written partition as its own table, creating its folder if the partition had no rows."""
        path = f"{self.path}/{column}={value}"
        root.make(path)
        fields = [field for field in self.schema["fields"] if field["name"] != column]
        return replace(self, path=path, schema={**self.schema, "fields": fields})

    def read(self, root: Folder, scan_filter: ScanFilter = ALL_TERMS) -> DataFrame:
        """Read the rows that pass the filter."""
        if (
            self.zones
            and scan_filter.column in (self.by, DOC_NUMBER)
            and not scan_filter.wants_all
        ):
            return scan_filter.seek(
                partial(self._scan, root), self.zone_map(root, scan_filter.column)
            )
        paths = [self.path]
        if (
            self.n_buckets > 1
            and isinstance(scan_filter, ValueFilter)
            and scan_filter.column == self.by
            and scan_filter.listed
        ):
            values = local_table(
                root.spark, zip(scan_filter.listed), f"{self.by} string"
            )
            buckets = {bucket for (bucket,) in values.select(self._bucket()).collect()}
            paths = filter(
                root.exists,
                (
                    f"{self.path}/{_BUCKET_COLUMN}={bucket}"
                    for bucket in sorted(buckets)
                ),
            )
        return scan_filter.apply(self._scan(root, paths))

    def read_buckets(self, root: Folder) -> DataFrame:
        """Read all rows as a bucketed table, so that a join on the column ``by`` does not shuffle them."""
        if self.n_buckets == 1:
            return self.read(root)
        with _temp_table_name(root.spark) as name:
            root.spark.sql(
                f"""CREATE TABLE {name} ({StructType.fromJson(self.schema).toNullable().toDDL()})
                    USING parquet OPTIONS (recursiveFileLookup true)
                    CLUSTERED BY ({self.by}) INTO {self.n_buckets} BUCKETS
                    LOCATION {sql_string_literal(root.absolute(self.path))}"""
            )
            return root.spark.table(name)

    def zone_map(self, root: Folder, column: str | None = None) -> ZoneMap | None:
        """Load the zone map, or return None if the table is too small to be range-partitioned."""
        return (
            ZoneMap.read(root, self.zones, column or self.by, self.path)
            if self.zones
            else None
        )

    def _scan(self, root: Folder, paths: Iterable[str]) -> DataFrame:
        reader = root.spark.read.schema(StructType.fromJson(self.schema))
        return reader.parquet(*(root / path for path in paths)).drop(_BUCKET_COLUMN)

    def _bucket(self) -> Column:
        return expr(f"pmod(hash({self.by}), {self.n_buckets})")


def _choose_file_count(spark: SparkSession, n_docs: int) -> int:
    """Choose a file count that bounds file size and uses as many cores as possible without creating tiny files."""
    files_for_parallelism = min(
        settings.cores(spark), 4 * n_docs // max(settings.ORDERED_DOCS.get(spark), 1)
    )
    return max(
        math.ceil(n_docs / settings.DOCS_PER_TERM_BUCKET.get(spark)),
        files_for_parallelism,
        1,
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, since Spark only gets bucketing metadata from the catalog.

    The catalog entry is dropped on exit. The files remain, and any DataFrame created from the table stays valid.
    """
    name = f"termloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import atexit
import math
import tempfile
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import BooleanType, NumericType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from termloom import settings
from termloom.errors import InvalidDefinition
from termloom.functions.expressions import quote_identifier
from termloom.sources.files import Folder, input_file_sizes

_SPLIT_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 128 * 1024
_TASK_ROWS = 1_000_000


def checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not sc.master.startswith("local"):
            raise InvalidDefinition(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(shared_dir or _create_local_temp_folder())
    return sc.getCheckpointDir()


def _create_local_temp_folder() -> str:
    """Create a local temporary folder that is deleted when the process exits."""
    folder = tempfile.TemporaryDirectory(prefix="termloom-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given; otherwise create a temporary folder for the lifetime of the application."""
    return (
        str(path) if path else Folder(spark, checkpoint_folder(spark)).make_temporary()
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a reliable checkpoint and truncate its lineage."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute aggregate ``metrics`` in the same job."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, dict(observation.get)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= settings.BROADCAST_BYTES.get(self.frame.sparkSession)

    def derive(self, frame: DataFrame, extra_numbers: int = 0) -> "Measured":
        """Wrap a subset of these rows with an upper bound on its size, given ``extra_numbers`` new numeric columns."""
        return Measured(
            frame,
            self.n_rows,
            self.n_bytes + 8 * extra_numbers * self.n_rows,
            self.figures,
        )

    def part(self, frame: DataFrame) -> "Measured":
        """Wrap a subset or aggregate of these rows, remeasuring it only if that could enable a broadcast."""
        return self.derive(frame) if self.fits_broadcast else measure(frame)


def measure(rows: DataFrame, **metrics: Column) -> Measured:
    """Materialize the DataFrame, computing its size and any additional ``metrics`` in the same job."""
    variable_size_exprs = [
        f"zeroifnull(octet_length(CAST({quote_identifier(field.name)} AS STRING)))"
        for field in rows.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    row_bytes = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *variable_size_exprs])
    materialized, observed = materialize_with_metrics(
        rows, n_rows=count("*"), n_bytes=expr(f"sum({row_bytes})"), **metrics
    )
    return Measured(
        materialized, observed.pop("n_rows"), observed.pop("n_bytes") or 0, observed
    )


def repartition_small_input(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A Parquet row group is read by one task, so a few small files would leave most cores idle. An input
    with a split for every core is returned unchanged, without a shuffle.
    """
    cores = settings.cores(rows.sparkSession)
    file_sizes = input_file_sizes(rows, most=cores - 1)
    if file_sizes is None or sum(file_sizes) >= cores * _SPLIT_BYTES:
        return rows
    n_tasks = min(cores, math.ceil(sum(file_sizes) / _MIN_TASK_BYTES))
    return rows.repartition(n_tasks, key) if n_tasks > len(file_sizes) else rows


def repartition_for_output(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition before a step that outputs about ``n_rows`` rows, since Spark would size tasks by their input."""
    spark = rows.sparkSession
    return rows.repartition(
        max(settings.cores(spark), math.ceil(n_rows / _TASK_ROWS)), key
    )


def repartition_for_shuffle(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition before a join or aggregation of ``n_rows`` rows on non-skewed keys, unless the input is small.

    Spark would size tasks by compressed bytes, and highly repetitive rows take many times that in memory.
    """
    spark = rows.sparkSession
    if fits_one_task_per_core(spark, n_rows):
        return rows
    n_tasks = math.ceil(n_rows / settings.SORTED_ROWS_PER_TASK.get(spark))
    return rows.repartition(max(n_tasks, settings.parallelism(spark)), *keys)


def fits_one_task_per_core(spark: SparkSession, n_rows: int) -> bool:
    """Return whether one task per core is enough to sort ``n_rows`` rows."""
    return n_rows <= settings.SORTED_ROWS_PER_TASK.get(spark) * settings.cores(spark)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_config_rows(table: DataFrame, description: str) -> list[Row]:
    """Collect a configuration table, such as a stop word list. Raise an error if it exceeds the row limit."""
    max_rows = settings.MAX_DEFINITION_ROWS.get(table.sparkSession)
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise InvalidDefinition(
            f"{description} has more than {max_rows} rows; raise {settings.MAX_DEFINITION_ROWS.key} to allow it"
        )
    return rows

"""Zone maps: the value range of each file in a sorted table, used for file pruning.

A zone map has one entry per file, like the file listing Spark keeps for every scan, and replaces that listing.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from termloom.sources.files import Folder

# An inclusive (min, max) range.
Span = tuple[Any, Any]

# Approximate number of quantile intervals across all files for a double column, used to estimate range row counts.
_N_ZONE_INTERVALS = 512


class Zone(NamedTuple):
    """Statistics for one file. ``fences`` holds its minimum, any evenly spaced quantiles, and its maximum."""

    fences: list
    file: str
    n_rows: int


def write_zone_map(
    root: Folder, folder: str, df: DataFrame, columns: Sequence[str], n_files: int
) -> str:
    """Write a zone map for the files ``df`` reads from ``folder``. Each column must be ascending within each file.

    Returns the zone map's path relative to ``root``.
    """

    def build_boundaries(name: str) -> Column:
        n_bins = (
            math.ceil(_N_ZONE_INTERVALS / n_files)
            if isinstance(df.schema[name].dataType, DoubleType)
            else 1
        )
        quantiles = (
            percentile_approx(name, [i / n_bins for i in range(1, n_bins)])
            if n_bins > 1
            else array()
        )
        # With only min and max aggregates on strings, Spark would sort all rows by file path.
        min_value = collect_list(when(col("_metadata.row_index") == 0, col(name)))
        return concat(min_value, quantiles, array(F.max(name)))

    file_stats = (
        df.groupBy("_metadata.file_path")
        .agg(count("*"), *map(build_boundaries, columns))
        .collect()
    )
    zones = {
        column: [
            Zone(row[2 + i], folder + unquote(row[0].rpartition(folder)[2]), row[1])
            for row in file_stats
        ]
        for i, column in enumerate(columns)
    }
    path = f"{folder}/_zones.json"
    root.publish(path, json.dumps(zones))
    return path


class ZoneMap:
    """A set of table files sorted by one column. Adjacent files may share a boundary but do not otherwise overlap."""

    def __init__(self, zones: Iterable[Zone]):
        self._zones = sorted(zones, key=lambda zone: (zone.fences[0], zone.fences[-1]))
        self._lows, self._highs = (
            [zone.fences[i] for zone in self._zones] for i in (0, -1)
        )
        self.files = [zone.file for zone in self._zones]
        self.n_rows = sum(zone.n_rows for zone in self._zones)

    @classmethod
    def read(cls, root: Folder, path: str, column: str, folder: str) -> ZoneMap:
        """Load the saved zone map for ``column``, restricted to files under ``folder``."""
        zones = map(Zone._make, json.loads(root.read_text(path))[column])
        return cls(zone for zone in zones if zone.file.startswith(f"{folder}/"))

    def touching(self, spans: Iterable[Span]) -> ZoneMap:
        """Prune to the files whose value range overlaps any of ``spans``."""
        overlaps = (
            range(bisect_left(self._highs, low), bisect_right(self._lows, high))
            for low, high in spans
        )
        return ZoneMap(self._zones[i] for i in set().union(*overlaps))

    def holding(self, values: DataFrame) -> ZoneMap:
        """Prune to the files that may contain any of ``values``, a single-column DataFrame of any size.

        Requires that no value appears in more than one file.
        """
        [field] = values.schema
        value = col(field.name)
        array_type = ArrayType(field.dataType)
        lows, highs = (
            from_json(lit(json.dumps(bounds)), array_type)
            for bounds in (self._lows, self._highs)
        )

        def binary_search_step(index: Column, step: Column) -> Column:
            return when(get(lows, index + step) <= value, index + step).otherwise(index)

        steps = lit(
            [1 << power for power in reversed(range(len(self._zones).bit_length() + 1))]
        )
        with_zone = values.withColumn(
            "_zone", aggregate(steps, lit(0), binary_search_step)
        )
        in_range = with_zone.filter(
            value.between(get(lows, "_zone"), get(highs, "_zone"))
        )
        return ZoneMap(
            self._zones[i] for (i,) in in_range.select("_zone").distinct().collect()
        )

    def rows_within(self, spans: Iterable[Span]) -> float:
        """Estimate an upper bound on the number of rows within ``spans``."""
        lows, highs, cumulative_rows = self._stretches
        overlaps = (
            range(bisect_left(highs, low), bisect_right(lows, high))
            for low, high in spans
        )
        return sum(
            cumulative_rows[i + 1] - cumulative_rows[i] for i in set().union(*overlaps)
        )

    def fence_after(self, n_rows: float, *, descending: bool = False) -> Any:
        """Return the first boundary covering about ``n_rows`` rows from the minimum (maximum if ``descending``)."""
        lows, highs, cumulative_rows = self._stretches
        if descending:
            return lows[
                max(
                    bisect_right(cumulative_rows, self.n_rows - n_rows, hi=len(lows))
                    - 1,
                    0,
                )
            ]
        return highs[bisect_left(cumulative_rows, n_rows, lo=1, hi=len(highs)) - 1]

    @cached_property
    def _stretches(self) -> tuple[list, list, list[float]]:
        """The lower bounds, upper bounds and cumulative row counts (from 0 to the total) of the quantile intervals."""
        intervals = [pair for zone in self._zones for pair in pairwise(zone.fences)]
        row_counts = (
            zone.n_rows / (len(zone.fences) - 1)
            for zone in self._zones
            for _ in zone.fences[1:]
        )
        return (
            [low for low, _ in intervals],
            [high for _, high in intervals],
            [0, *accumulate(row_counts)],
        )

"""Tuning settings, read from the Spark session. They affect plan selection but never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry and its default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join side is broadcast up to this measured size. Larger ones are shuffled, with hot keys salted.
BROADCAST_BYTES = Setting("spark.termloom.broadcastBytes", 24 * 1024 * 1024)

# Maximum number of query terms pushed down to the postings scan. Above this, terms are matched only by a join.
PUSHDOWN_TERMS = Setting("spark.termloom.pushdownTerms", 10_000)

# Target rows per task for a single key in a salted join or the final ranking step.
KEY_ROWS_PER_TASK = Setting("spark.termloom.keyRowsPerTask", 100_000)

# Target rows per task for sorts and aggregations whose row count is known in advance.
SORTED_ROWS_PER_TASK = Setting("spark.termloom.sortedRowsPerTask", 250_000)

# A geographic cell with more points than this is split instead of being checked point by point.
CELL_POINTS = Setting("spark.termloom.cellPoints", 512)

# Minimum document count at which a saved table's files are range-partitioned and get a zone map.
ORDERED_DOCS = Setting("spark.termloom.orderedDocs", 16_384)

# Maximum number of keys or ranges for page-level pruning in such a table. Larger key sets use file-level pruning.
SEEK_VALUES = Setting("spark.termloom.seekValues", 100_000)

# Number of documents per file or term bucket in a saved table.
DOCS_PER_TERM_BUCKET = Setting("spark.termloom.docsPerTermBucket", 500_000)

# Approximate maximum postings per bucket, used to choose the bucket count. A task sorts one bucket at a time.
POSTINGS_PER_TERM_BUCKET = Setting("spark.termloom.postingsPerTermBucket", 2_000_000)

# A saved index or a streamed table is compacted when it has more segments than this.
MAX_SEGMENTS = Setting("spark.termloom.maxSegments", 16)

# Stop lists are embedded in every plan, so one with more rows than this is rejected as a likely mistake.
MAX_DEFINITION_ROWS = Setting("spark.termloom.definitionRows", 1_000_000)


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to spread a hot key across the whole cluster."""
    return max(cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))

"""Line-level deduplication of boilerplate, such as menus and licence notices, using only Spark SQL functions.

Line hash counts are stored in levelled sorted runs, as in a log-structured merge tree (O'Neil et al., 1996), so a
corpus can be ingested incrementally in batches, including across Spark applications.
"""

import json
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from termloom.llm.hashing import WHITESPACE
from termloom.llm.storage import save
from termloom.operators.joins import lookup_join
from termloom.sources.files import Folder
from termloom.sources.scratch import resolve_output_folder

_RUN_SCHEMA = "line_hash binary, n_docs long"
_HASH_BYTES = 16


class LineCountStore:
    """The document frequency of each line, counted up to ``min_docs`` and stored in a folder of sorted runs.

    Each batch adds a run to level 0, and ``fanout`` runs of one level are compacted into a single run of the next. A
    batch is committed when its manifest of runs is published, so an interrupted batch can be retried. Reopening the
    folder resumes from the last commit. All rows of a document must be in the same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_docs: int = 10,
        fanout: int = 4,
    ):
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1, and fanout at least 2")
        self._folder = Folder(spark, resolve_output_folder(spark, folder))
        self._min_docs, self._fanout = min_docs, fanout
        manifest_files = [
            name for name in self._folder.children("batches") if name.endswith(".json")
        ]
        manifest = (
            json.loads(self._folder.read_text(f"batches/{manifest_files[-1]}"))
            if manifest_files
            else {}
        )
        if manifest.get("min_docs", min_docs) != min_docs:
            raise ValueError(
                f"these runs count up to {manifest['min_docs']} documents, not {min_docs}"
            )
        self.n_batches = len(manifest_files)
        self.levels: list[list[str]] = manifest.get("levels", [])

    def add(self, lines: DataFrame) -> None:
        """Ingest a batch of ``hash_lines`` output, skipping lines that already reach ``min_docs`` in some run."""
        counts_df = (
            lines.select("line_hash", "doc_id")
            .distinct()
            .groupBy("line_hash")
            .agg(count("*").alias("n_docs"))
        )
        frequent_df = (
            self._read(self.levels)
            .toDF("known_hash", "known_docs")
            .filter(f"known_docs >= {self._min_docs}")
        )
        # The condition must reference the count, or Spark pushes the join below the aggregation and a hot key's rows
        # all land in one task.
        already_frequent = expr(
            f"line_hash = known_hash AND known_docs + n_docs > {self._min_docs}"
        )
        run_df = counts_df.join(
            frequent_df.hint("merge"), already_frequent, "left_anti"
        )

        levels = [*self.levels, []]
        target_level = next(
            idx for idx, runs in enumerate(levels) if len(runs) < self._fanout - 1
        )
        if target_level:
            run_df = _merged(run_df.unionByName(self._read(levels[:target_level])))
        run_name = f"level-{target_level}/{uuid.uuid4().hex}"
        run_df.sortWithinPartitions("line_hash").write.parquet(self._folder / run_name)

        levels = [
            *([] for _ in range(target_level)),
            [*levels[target_level], run_name],
            *self.levels[target_level + 1 :],
        ]
        manifest = json.dumps({"min_docs": self._min_docs, "levels": levels})
        if not self._folder.publish(f"batches/{self.n_batches:012d}.json", manifest):
            raise RuntimeError(
                f"another writer has added a batch to {self._folder.path}"
            )
        self.levels, self.n_batches = levels, self.n_batches + 1

    def frequent(self) -> DataFrame:
        """Return the ``line_hash`` of every line that occurs in at least ``min_docs`` documents across all batches."""
        return (
            _merged(self._read(self.levels))
            .filter(col("n_docs") >= self._min_docs)
            .select("line_hash")
        )

    def _read(self, levels: list[list[str]]) -> DataFrame:
        paths = [self._folder / name for runs in levels for name in runs]
        return self._folder.spark.read.schema(_RUN_SCHEMA).parquet(*paths)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``line_no`` and ``line_hash`` for every non-blank line.

    Lines are normalized by trimming whitespace and lowercasing A-Z, then hashed with SHA-256 truncated to 128 bits.
    """
    docs_df = docs.select(
        col("doc_id").cast("long"), _row_hash().alias("row_hash"), "text"
    )
    lines_df = docs_df.select(
        "doc_id", "row_hash", posexplode(_split_lines()).alias("line_no", "line")
    )
    lines_df = lines_df.filter(col("line").rlike(f"[^{WHITESPACE}]")).withColumn(
        "line", btrim("line", lit(WHITESPACE))
    )
    # lower() is much faster than translate(), but it also lowercases non-ASCII letters, so use it only on ASCII lines.
    normalized_line = when(
        octet_length("line") == length("line"), lower("line")
    ).otherwise(translate("line", string.ascii_uppercase, string.ascii_lowercase))
    line_hash = substring(unhex(sha2(normalized_line, 256)), 1, _HASH_BYTES)
    return lines_df.select(
        "doc_id", "row_hash", "line_no", line_hash.alias("line_hash")
    )


def drop_lines(
    docs: DataFrame, lines: DataFrame, hashes_to_drop: DataFrame
) -> DataFrame:
    """Drop the lines in ``hashes_to_drop`` and return ``doc_id``, ``text``, ``n_lines`` and ``n_dropped``.

    ``lines`` is the output of ``hash_lines`` for ``docs``.
    """
    matched_df = lookup_join(
        lines, hashes_to_drop, "line_hash", "left_semi", salt_by="doc_id"
    )
    dropped_df = matched_df.groupBy(
        col("doc_id").alias("owner"), col("row_hash").alias("owner_hash")
    ).agg(collect_set("line_no").alias("dropped"))
    docs_df = docs.select(
        col("doc_id").cast("long"), _row_hash().alias("row_hash"), "text"
    )
    join_condition = col("doc_id").eqNullSafe(col("owner")) & (
        col("row_hash") == col("owner_hash")
    )
    joined_df = docs_df.join(dropped_df, join_condition, "left").select(
        "doc_id",
        _split_lines().alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return joined_df.select(
        "doc_id",
        array_join(
            transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )


def drop_frequent_lines(
    docs: DataFrame, min_docs: int = 10, n_batches: int = 5, fanout: int = 4
) -> DataFrame:
    """Remove every line whose normalized form occurs in at least ``min_docs`` documents. Blank lines are kept.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` (before removal) and ``n_dropped``.
    The result does not depend on ``n_batches`` or ``fanout``. A null or empty text is treated as one empty line.
    Documents are counted by distinct id, so duplicate rows count once and all rows with a null id count as one
    document; every row is still returned. Texts are never truncated, other columns are ignored, and empty input gives
    an empty result.
    """
    lines_df = save(
        hash_lines(docs).withColumn("batch", pmod(xxhash64("doc_id"), lit(n_batches))),
        "batch",
    )
    store = LineCountStore(docs.sparkSession, min_docs=min_docs, fanout=fanout)
    for batch_id in range(n_batches):
        store.add(lines_df.filter(col("batch") == batch_id))
    return drop_lines(docs, lines_df, store.frequent())


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _row_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64("text")


def _merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))

"""Exact deduplication with Patricia tries (Morrison, 1968).

Texts are compared byte for byte; length and content hash are used only for partitioning. Each input partition first
pre-aggregates its duplicates in a trie, so a text is shuffled about once per partition, however often it occurs. Only
groups with duplicates are joined back to the input rows, and large groups are salted for that join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    xxhash64,
    zeroifnull,
)

from termloom.llm.hashing import WHITESPACE
from termloom.llm.memory import with_memory_release
from termloom.operators.joins import lookup_join

_CANDIDATE_SCHEMA = "content binary, n_chars long, keep_id long, group_size long"
_NODE_BYTES = 400
_OUTPUT_ROWS = 1024


def remove_whitespace(text: Column) -> Column:
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


@dataclass(frozen=True)
class DedupCandidate:
    """The best row to keep for a text so far, and the number of rows with that text."""

    n_chars: int
    doc_id: int | None
    n_rows: int

    def merge(self, other: DedupCandidate) -> DedupCandidate:
        best = min(
            self,
            other,
            key=lambda candidate: (
                -candidate.n_chars,
                candidate.doc_id is None,
                candidate.doc_id,
            ),
        )
        return DedupCandidate(best.n_chars, best.doc_id, self.n_rows + other.n_rows)


@dataclass
class _Node:
    label: bytes
    claim: DedupCandidate | None = None
    children: dict[int, _Node] = field(default_factory=dict)
    n_bytes: int = 0


class PatriciaTrie:
    """A radix trie with byte strings as edge labels. Each key's terminal node stores its ``DedupCandidate``."""

    def __init__(self):
        self._root = _Node(b"")

    @property
    def n_bytes(self) -> int:
        """Estimated memory usage in bytes."""
        return self._root.n_bytes

    def insert(self, key: bytes, candidate: DedupCandidate) -> None:
        path, depth = [self._root], 0
        new_bytes = _NODE_BYTES
        while depth < len(key):
            children = path[-1].children
            child = children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                new_bytes += len(child.label)
            elif not key.startswith(child.label, depth):
                prefix_len = _common_prefix_length(child.label, key, depth)
                split_node = _Node(
                    child.label[:prefix_len],
                    None,
                    {child.label[prefix_len]: child},
                    child.n_bytes,
                )
                child.label = child.label[prefix_len:]
                child = split_node
            children[key[depth]] = child
            path.append(child)
            depth += len(child.label)
        if path[-1].claim:
            path[-1].claim = path[-1].claim.merge(candidate)
            return
        path[-1].claim = candidate
        for node in path:
            node.n_bytes += new_bytes

    def spill(self, max_bytes: int) -> Iterator[tuple[bytes, DedupCandidate]]:
        """Evict whole subtrees, largest first, and yield their entries until the trie fits in ``max_bytes``."""
        root = self._root
        while root.n_bytes > max_bytes and root.children:
            subtree = root.children.pop(
                max(root.children, key=lambda byte: root.children[byte].n_bytes)
            )
            root.n_bytes -= subtree.n_bytes
            yield from _iter_entries(subtree)

    def entries(self) -> Iterator[tuple[bytes, DedupCandidate]]:
        return _iter_entries(self._root)


def find_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = remove_whitespace,
    trie_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after ``normalize``; the digest is of the normalized text. Each group
    keeps the row with the most code points in its original text, with ties broken by smallest id. Null text is treated
    as empty, and null ids sort last. Identical rows each count toward ``group_size`` and get the same result. Texts of
    any length are compared in full, other columns are ignored, and empty input gives empty output.
    """
    digests = docs.select(
        col("doc_id").cast("long"),
        sha2(_normalized_text_bytes(normalize), 256).alias("text_sha256"),
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    duplicate_groups = _build_duplicate_groups(docs, normalize, trie_bytes).filter(
        "group_size > 1"
    )
    joined = lookup_join(
        digests, duplicate_groups, "text_sha256", "left", salt_by="doc_id", costly=True
    )
    joined = joined.withColumn(
        "keep_id", expr("nvl2(group_size, keep_id, doc_id)")
    ).fillna({"group_size": 1})
    return joined.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = remove_whitespace,
    trie_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all their columns. Identical rows are reduced to one."""
    keys_to_keep = _build_duplicate_groups(docs, normalize, trie_bytes).select(
        concat_ws(":", "text_sha256", "keep_id").alias("key")
    )
    join_key = concat_ws(
        ":", sha2(_normalized_text_bytes(normalize), 256), col("doc_id").cast("long")
    )
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def _normalized_text_bytes(normalize: Callable[[Column], Column]) -> Column:
    return normalize(coalesce("text", lit(""))).cast("binary")


def _build_duplicate_groups(
    docs: DataFrame, normalize: Callable[[Column], Column], trie_bytes: int
) -> DataFrame:
    @with_memory_release
    def aggregate_partition(batches):
        entries = _aggregate_duplicates(batches, trie_bytes)
        while entry_batch := list(islice(entries, _OUTPUT_ROWS)):
            columns = zip(
                *(
                    (key, candidate.n_chars, candidate.doc_id, candidate.n_rows)
                    for key, candidate in entry_batch
                )
            )
            arrays = list(
                map(
                    pa.array, columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64())
                )
            )
            yield pa.record_batch(
                arrays, ["content", "n_chars", "keep_id", "group_size"]
            )

    candidates = docs.select(
        _normalized_text_bytes(normalize).alias("content"),
        zeroifnull(length("text")).alias("n_chars"),
        col("doc_id").cast("long").alias("keep_id"),
        lit(1).alias("group_size"),
    )
    partial_groups = candidates.mapInArrow(
        aggregate_partition, _CANDIDATE_SCHEMA
    ).repartition(octet_length("content"), xxhash64("content"))
    groups = partial_groups.sortWithinPartitions("content").mapInArrow(
        aggregate_partition, _CANDIDATE_SCHEMA
    )
    return groups.select(
        sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"
    )


def _aggregate_duplicates(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[tuple[bytes, DedupCandidate]]:
    """Merge the candidates for equal texts, spilling subtrees downstream when the trie is full.

    A spill never occurs between consecutive equal texts, so sorted input yields each text exactly once.
    """
    trie, previous_content = PatriciaTrie(), None
    for batch in batches:
        for content, *candidate_fields in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if trie.n_bytes > trie_bytes and content != previous_content:
                yield from trie.spill(trie_bytes // 2)
            trie.insert(content, DedupCandidate(*candidate_fields))
            previous_content = content
    yield from trie.entries()


def _iter_entries(subtree: _Node) -> Iterator[tuple[bytes, DedupCandidate]]:
    stack = [(b"", subtree)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.claim:
            yield key, node.claim
        stack.extend((key, child) for child in node.children.values())


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    """Return the common prefix length of ``label`` and ``key[depth:]``.

    Assumes that the first byte matches but the full label does not.
    """
    low, high = 1, len(label)
    while high - low > 1:
        probe = min(2 * low, (low + high) // 2)
        low, high = (
            (probe, high) if key.startswith(label[:probe], depth) else (low, probe)
        )
    return low

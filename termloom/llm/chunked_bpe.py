"""Byte-level BPE encoding over overlapping chunks, and the matching decoder.

A regex pre-tokenizes a text into *pieces* that are encoded independently. Each piece starts where the previous one
ended, so splitting appears sequential. However, once two scans share a piece boundary, they agree from there on. A text
is therefore split into overlapping chunks, each scanned in parallel as if a piece began at its first character, and the
scans are stitched together at shared boundaries. A text that fits in one chunk needs no stitching and is not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
)

from termloom.functions.expressions import let
from termloom.llm.arrays import (
    RaggedArray,
    batch_by_bytes,
    to_list_array,
    sizes_to_offsets,
)
from termloom.llm.rank_merges import RankedVocabulary, read_ranks
from termloom.llm.unicode_tables import SymbolOverrides, find_chars_unknown_to_tiktoken
from termloom.llm.word_cache import WordCache

# Standard byte-level BPE pre-tokenization: English contractions, words, numbers, other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings: a chunk starts every ``size`` characters and extends ``overlap`` characters into the next.

    ``pattern`` must match every character, must not use lookbehind, and may look at most ``lookahead`` characters past
    a match. Chunk sizes never affect the result. Characters in ``signs`` are treated as neither letters nor numbers; by
    default these are the characters too new for tiktoken's Unicode tables.
    """

    pattern: str = SPLIT_PATTERN
    size: int = 16_384
    overlap: int = 256
    lookahead: int = 2
    signs: SymbolOverrides = field(default_factory=find_chars_unknown_to_tiktoken)

    def __post_init__(self):
        if not 0 <= self.lookahead < self.overlap <= self.size:
            raise ValueError(
                "the overlap must exceed the lookahead and cannot exceed the chunk size"
            )
        if self._compiled.groups:
            raise ValueError("the pattern must not have capturing groups")

    def scan(self, chunk: str) -> np.ndarray:
        """Return 0 and the end offsets of the chunk's pieces, omitting any that text after the chunk could change."""
        pieces = self._compiled.findall(self.signs.mask(chunk), concurrent=False)
        ends = sizes_to_offsets(np.fromiter(map(len, pieces), np.int64))
        if ends[-1] != len(chunk):
            raise ValueError("the pattern leaves some characters unmatched")
        is_truncated = len(chunk) == self.size + self.overlap
        return ends[ends < len(chunk) - self.lookahead] if is_truncated else ends

    def stitch(self, text: str, scans: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the per-chunk scans of a text, returning 0 and the end offsets of all its pieces.

        A scan is used from the first confirmed boundary that it contains. If there is none, such as after a piece
        longer than the overlap, pieces are matched one at a time against the full text until a scan lines up again.
        """
        ends = [np.zeros(1, np.int64)]
        position = 0
        masked_text = None
        while position < len(text):
            chunk_index, chunk_offset = divmod(position, self.size)
            remaining_ends = scans[chunk_index][
                np.searchsorted(scans[chunk_index], chunk_offset) :
            ].astype(np.int64)
            if len(remaining_ends) > 1 and remaining_ends[0] == chunk_offset:
                ends.append(remaining_ends[1:] + chunk_index * self.size)
            else:
                masked_text = masked_text or self.signs.mask(text)
                ends.append(
                    np.array(
                        [regex.match(self.pattern, masked_text, pos=position).end()]
                    )
                )
            position = int(ends[-1][-1])
        return np.concatenate(ends)

    @cached_property
    def _compiled(self) -> regex.Pattern:
        return regex.compile(self.pattern)


class ByteLevelBpe:
    """A tokenizer loaded from a ``.tiktoken`` ranks file. Special token strings are encoded as ordinary text."""

    def __init__(self, ranks_path: str, chunking: ChunkingConfig | None = None):
        self._vocabulary = RankedVocabulary(read_ranks(ranks_path))
        self._chunking = chunking or ChunkingConfig()

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each row's full ``text``, matching the tiktoken library.

        Null or empty text produces no ids. Every input row produces one output row, including duplicate rows and rows
        with a null or duplicate id. Other columns are ignored, and empty input gives empty output. Texts are never
        truncated; the task that stitches a text needs about 50 times its size in memory.
        """
        docs = docs.select(
            "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
        )
        is_multi_chunk = length("text") > self._chunking.size
        single_chunk_docs = docs.filter(~is_multi_chunk).withColumn("n_rows", lit(1))
        texts = single_chunk_docs.unionByName(
            _scan_chunks(docs.filter(is_multi_chunk), self._chunking),
            allowMissingColumns=True,
        )
        encoded = texts.select(
            "doc_id", "n_rows", _ids(self._vocabulary, self._chunking).alias("ids")
        )
        return encoded.withColumn("n_rows", expr("explode(sequence(1, n_rows))")).drop(
            "n_rows"
        )

    def decode(self, ids: Column) -> Column:
        """Concatenate the tokens' bytes. Returns null if the array is null or contains a null or unknown id.

        The result is binary because ids sliced from a longer text may start or end in the middle of a character.
        """
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decoded(column: pa.Array) -> pa.Array:
            return vocabulary.decode(column)

        return decoded(ids)


def to_little_endian_bytes(ids: Column) -> Column:
    """Serialize an id array in token file format: little-endian unsigned 32-bit integers. Null becomes empty bytes."""

    @arrow_udf("binary")
    def id_bytes(column: pa.Array) -> pa.Array:
        token_ids = RaggedArray.of_lists(column)
        return RaggedArray(token_ids.values.astype("<u4"), token_ids.bounds).to_binary()

    return id_bytes(ids)


def _scan_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Scan chunks across the cluster. Returns each distinct row with its ``scans`` and its row count, ``n_rows``."""

    def add_overlap(parts: Column) -> Column:
        def extend_part(part: Column, index: Column) -> Column:
            return concat_ws(
                "", part, substring(get(parts, index + 1), 1, chunking.overlap)
            )

        return transform(parts, extend_part)

    @arrow_udf("binary")
    def scan(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [_encode_bitmap(chunking.scan(chunk.as_py())) for chunk in chunks],
            pa.binary(),
        )

    # Split with a regex, because substring would rescan the text from the start for every chunk.
    parts = regexp_extract_all("text", lit(f"(?s).{{1,{chunking.size}}}+"), 0)
    hashed_docs = docs.withColumn("digest", sha2("text", 256))
    chunks = hashed_docs.select(
        "doc_id",
        "digest",
        posexplode_outer(let(parts, add_overlap)).alias("number", "chunk"),
    )
    distinct_chunks = chunks.groupBy(*chunks.columns).agg(count("*").alias("n_rows"))
    part_without_overlap = substring("chunk", 1, chunking.size).alias("part")
    scanned = distinct_chunks.withColumn(
        "scanned", struct("number", part_without_overlap, scan("chunk").alias("scan"))
    )
    texts = scanned.groupBy("doc_id", "digest", "n_rows").agg(
        sort_array(collect_list("scanned")).alias("chunks")
    )
    return texts.selectExpr(
        "doc_id",
        "array_join(chunks.part, '') AS text",
        "n_rows",
        "chunks.scan AS scans",
    )


def _ids(vocabulary: RankedVocabulary, chunking: ChunkingConfig) -> Column:
    """Stitch the ``scans`` of each ``text`` and encode its pieces. Single-chunk texts are scanned inline."""

    def find_piece_starts(texts: pa.Array, scans: pa.Array) -> np.ndarray:
        is_start = (RaggedArray.of_text(texts).values & 0xC0) != 0x80
        char_starts_piece = np.zeros(is_start.sum(), bool)
        char_offset = 0
        for text, bitmaps in zip(texts.to_pylist(), scans.to_pylist()):
            ends = chunking.stitch(
                text,
                (
                    list(map(_decode_bitmap, bitmaps))
                    if bitmaps
                    else [chunking.scan(text)]
                ),
            )
            char_starts_piece[char_offset + ends[:-1]] = True
            char_offset += len(text)
        is_start[is_start.copy()] = char_starts_piece
        return is_start

    @arrow_udf("array<int>")
    def byte_pair_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = WordCache(vocabulary.encode)
        for texts, scans in batches:
            for row_slice in batch_by_bytes(texts, _SLICE_BYTES):
                ids = cache.encode(
                    RaggedArray.of_text(texts[row_slice]),
                    find_piece_starts(texts[row_slice], scans[row_slice]),
                )
                yield to_list_array(ids.bounds, ids.values)

    return byte_pair_ids("text", "scans")


def _encode_bitmap(ends: np.ndarray) -> bytes:
    return np.packbits(np.bincount(ends) > 0).tobytes()


def _decode_bitmap(bits: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))

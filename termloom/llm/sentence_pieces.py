"""SentencePiece encoding and decoding (Kudo and Richardson, 2018) as column functions, without a shuffle.

The ``sentencepiece`` library loads the model and normalizes the text. Segmentation is a batched Viterbi search over the
words that a task has not yet cached, and produces the same ids as the library. Each row's result depends only on its
text, so row ids, duplicate rows, other columns and empty tables need no special handling.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from termloom.llm.arrays import (
    RaggedArray,
    batch_by_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from termloom.llm.viterbi import Segmenter, to_code_points
from termloom.llm.word_cache import SLICE_BYTES, WordCache

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10
_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


class SentencePieceTokenizer:
    """Tokenizer for a unigram or BPE model file. User-defined symbols are treated like any other piece."""

    def __init__(self, model_path: str):
        self._library = processor = SentencePieceProcessor(model_file=str(model_path))
        pieces = [
            processor.id_to_piece(i).replace(_SPACE_MARK, " ")
            for i in range(len(processor))
        ]
        byte_ids = [i for i in range(len(processor)) if processor.is_byte(i)]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        scores = [processor.get_score(i) for i in vocab.values()]
        # BPE models score pieces by negated rank, while unigram models use log probabilities.
        is_bpe = all(score.is_integer() for score in scores)
        oov_chars = sorted(set("".join(vocab)) - set(vocab))
        scores += [min(scores) - _UNKNOWN_PENALTY] * len(oov_chars)

        self._segmenter = Segmenter([*vocab, *oov_chars], scores, is_bpe)
        self._unknown_id = processor.unk_id()
        self._ids = np.array(
            [*vocab.values(), *[self._unknown_id] * (len(oov_chars) + 1)], np.int32
        )
        self._byte_ids = np.array(sorted(byte_ids, key=pieces.__getitem__), np.int32)
        self._cuts_at_spaces = not any(" " in piece.lstrip(" ") for piece in vocab)

        surfaces = [
            b"" if processor.is_control(i) else piece.encode()
            for i, piece in enumerate(pieces)
        ]
        surfaces[self._unknown_id] = processor.decode([self._unknown_id]).encode()
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = bytes([byte])
        adds_space = processor.normalize("a") != "a"
        start_forms = [
            data[1:] if adds_space and piece[0] == " " else data
            for piece, data in zip(pieces, surfaces)
        ]
        # The second half holds each piece's start-of-text form, without the prefix space that encoding adds.
        self._surfaces = pa.array(surfaces + start_forms, pa.large_binary())
        self._is_silent = np.array([not surface for surface in surfaces])

    def encode(self, text: Column) -> Column:
        """Encode text as ids, without truncation or BOS/EOS tokens. Empty text gives an empty array; null gives null.

        An out-of-vocabulary character uses byte fallback if the model supports it, and otherwise one unknown id.
        """

        @arrow_udf("array<int>")
        def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (ids for _, ids in self._encode_batches(batches))

        return piece_ids(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode an array of ids to text. A null array gives null.

        Control ids are skipped, null or out-of-range ids are treated as unknown, and each invalid UTF-8 byte is
        replaced with U+FFFD. Decoding reverses encoding up to the model's normalization; the character U+2581
        always decodes to a space.
        """

        @arrow_udf("string")
        def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._decode_batch, batches)

        return piece_text(ids)

    def encode_checked(self, text: Column) -> Column:
        """Encode text and check for an exact round trip in one pass. Return a struct of ``ids`` and ``decodes_back``."""

        @arrow_udf("struct<ids: array<int>, decodes_back: boolean>")
        def checked_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts, ids in self._encode_batches(batches):
                round_trips = pc.equal(self._decode_batch(ids), texts)
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["ids", "decodes_back"]
                )

        return checked_ids(text.cast("string"))

    def _encode_batches(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        cache = WordCache(self._encode_words)
        for texts in (
            batch[chunk]
            for batch in batches
            for chunk in batch_by_bytes(batch, SLICE_BYTES)
        ):
            normalized = [
                self._library.normalize(text or "").replace(_SPACE_MARK, " ")
                for text in texts.to_pylist()
            ]
            normalized = RaggedArray.of_text(pa.array(normalized, pa.large_string()))
            spaces = (normalized.values == ord(" ")) & self._cuts_at_spaces
            ids = cache.encode(normalized, spaces & ~np.roll(spaces, 1))
            yield texts, pa.ListArray.from_arrays(
                ids.bounds.astype(np.int32), ids.values, mask=texts.is_null()
            )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        chars = to_code_points(words.to_numpy(zero_copy_only=False))
        starts, piece_indices = self._segmenter.cut(chars)
        ids = self._ids[piece_indices]
        bounds = np.searchsorted(starts, chars.bounds)
        unknown = np.flatnonzero(ids == self._unknown_id)
        if not len(unknown) or not len(self._byte_ids):
            return RaggedArray(ids, bounds)
        fallback_bytes = RaggedArray.of_text(
            pa.array(map(chr, chars.values[starts[unknown]].tolist()), pa.string())
        )
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = fallback_bytes.sizes
        ids = np.repeat(ids, sizes)
        offsets = sizes_to_offsets(sizes)
        ids[concat_ranges(offsets[unknown], fallback_bytes.sizes)] = self._byte_ids[
            fallback_bytes.values
        ]
        return RaggedArray(ids, offsets[bounds])

    def _decode_batch(self, batch: pa.Array) -> pa.Array:
        raw_ids = pc.list_flatten(batch).fill_null(-1).to_numpy()
        valid_ids = np.where(
            (raw_ids >= 0) & (raw_ids < len(self._is_silent)), raw_ids, self._unknown_id
        ).astype(np.int32)
        ids = RaggedArray.of_sizes(
            valid_ids, pc.list_value_length(batch).fill_null(0).to_numpy()
        ).keep(~self._is_silent[valid_ids])
        ids.values[ids.bounds[:-1][ids.sizes > 0]] += len(self._is_silent)
        pieces = RaggedArray.of_text(self._surfaces.take(ids.values))
        data = pc.if_else(
            batch.is_valid(),
            RaggedArray(pieces.values, pieces.bounds[ids.bounds]).to_binary(),
            None,
        )
        try:
            return data.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    None if row is None else _decode_with_replacement(row)
                    for row in data.to_pylist()
                ],
                pa.string(),
            )


def _decode_with_replacement(data: bytes) -> str:
    return _INVALID_BYTE_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
    )

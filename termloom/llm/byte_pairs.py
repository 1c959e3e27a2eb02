"""Encode a text column to token ids using a ``tokenizers`` definition file."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from termloom.llm.arrays import RaggedArray, sizes_to_offsets
from termloom.llm.word_cache import WordCache

# UTF-8 lead bytes of the non-ASCII Unicode whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_WORDS_PER_CALL = 256


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, given a tokenizer's JSON.

    Plain byte-level BPE never merges tokens across words, so each distinct word is encoded once and cached. All other
    tokenizers encode full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(definition)
        self._cache = (
            WordCache(self._encode_words)
            if _supports_per_word_encoding(config)
            else None
        )
        if self._cache:
            token_sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            token_sizes |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self._token_bytes = np.array(
                [
                    token_sizes.get(token_id, 0)
                    for token_id in range(max(token_sizes) + 1)
                ]
            )
            # An added token terminates the preceding text, which changes how whitespace before it is split.
            ambiguous_bytes = {
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in config["added_tokens"]),
            }
            self._starts_word = np.array(
                [byte > 0x20 and byte not in ambiguous_bytes for byte in range(256)]
            )

    def encode(self, column: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Nulls produce empty rows."""
        if self._cache:
            texts = RaggedArray.of_text(column)
            return self._cache.encode(
                texts, _find_word_boundaries(texts, self._starts_word)
            )
        ids = [self._ids([text or ""]) for text in column.to_pylist()]
        return RaggedArray.of_sizes(
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.fromiter(map(len, ids), np.int64),
        )

    def _encode_words(self, column: pa.Array) -> RaggedArray:
        words = column.to_numpy(zero_copy_only=False).tolist()
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.int32)
        return RaggedArray(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]),
                RaggedArray.of_text(column).bounds,
            ),
        )

    def _ids(self, segments: list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )[0].ids


def _find_word_boundaries(texts: RaggedArray, starts_word: np.ndarray) -> np.ndarray:
    """Return a mask of positions where byte-level pre-tokenization always splits, regardless of wider context.

    The mask is not exhaustive. It marks a space or line feed that precedes a word, and a full stop or comma that
    follows a letter; the split falls just before the marked byte.
    """
    data = texts.values
    is_word_start = np.append(starts_word[data], False)
    is_word_start[texts.bounds] = False
    is_boundary = ((data == ord(" ")) | (data == ord("\n"))) & is_word_start[1:]
    is_boundary[1:] |= (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    ) & _IS_ASCII_LETTER[data[:-1]]
    return is_boundary


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
    ):
        return False
    unsupported_options = [
        model.get(name)
        for name in (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
    ]
    unsupported_options += [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex"),
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            set(token["content"]) & set(" \n.,"),
        ]
    return (
        not any(unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )

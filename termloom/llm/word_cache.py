"""Word-level tokenization cache. Most words in a text have been seen before, so few need to be encoded."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.arrays import RaggedArray, to_list_array

# Bytes of text to pass to ``WordCache.encode`` per call.
SLICE_BYTES = 4 * 1024 * 1024

_CACHE_BYTES = 24 * 1024 * 1024


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class WordCache:
    """Caches the token IDs that ``encode_words`` returns for each word. The cache is cleared when it is full."""

    def __init__(self, encode_words: Callable[[pa.Array], RaggedArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: RaggedArray, split_mask: np.ndarray) -> RaggedArray:
        """Return the token IDs of each text.

        ``split_mask`` flags the bytes before which a text can be split without changing its token IDs.
        """
        boundaries = np.append(split_mask, True)
        boundaries[texts.bounds] = True
        boundaries = np.flatnonzero(boundaries)
        words = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        ids = RaggedArray.of_lists(self._look_up(words.dictionary).take(words.indices))
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(boundaries, texts.bounds)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        if len(misses):
            indices[misses] = len(self._words) + np.arange(len(misses))
            ids = self._encode_words(words.take(misses).cast(pa.string()))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, to_list_array(ids.bounds, ids.values.astype(np.int32))]
            )
        return self._ids.take(indices)

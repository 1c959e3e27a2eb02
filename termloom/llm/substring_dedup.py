"""Exact substring deduplication: remove word sequences found in an earlier document, using an FM-index per shard.

Querying every shard with every document would take quadratic time, so the data is sharded by content instead:

1. Each window of words selects one of its short n-grams as its minimizer. Adjacent windows with the same minimizer
   form a *passage*. Identical windows have the same minimizer, so their passages are shuffled to the same shard.
2. Minimizers are counted across the corpus. A passage with a unique minimizer has no duplicates and is not shuffled.
3. Each shard indexes its distinct passages and queries the index with all of them. Where the matching statistics
   against earlier documents cover a full window, the shard returns that span to the document's block.

Hashes are only used as shard keys. The index compares the actual words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termloom.llm.arrays import (
    RaggedArray,
    span_mask,
    extract_byte_ranges,
    factorize_rows,
    sizes_to_offsets,
    concat_ranges,
)
from termloom.llm.blocks import CROWDED_KEY, Block, PartitionedCorpus
from termloom.llm.fm_index import FMIndex
from termloom.llm.hashing import Words, find_minimizers, split_window_runs

_NGRAM_WORDS = 5
_MAX_ID = 2**63 - 1


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove duplicate word sequences from ``text``, adding ``n_words`` (before removal) and ``n_removed`` columns.

    Words are delimited by ASCII whitespace. A word and its trailing whitespace are removed if it is part of ``window``
    consecutive words that also occur in a document with a smaller id. Everything else is unchanged, so the earliest
    document containing a passage keeps it, and duplicates within a single document are preserved.

    Null or empty text has no words and is returned unchanged. Null ids sort last. Rows with the same id are not
    deduplicated against each other. Texts are not truncated. Other columns are passed through, except that existing
    ``n_words`` and ``n_removed`` columns are replaced. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    docs = docs.drop("n_words", "n_removed")
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    hot_key_threshold = CROWDED_KEY.get(docs.sparkSession)

    corpus = PartitionedCorpus(
        docs.toDF(*aliases), *(name for name in aliases if name.startswith("other_"))
    )
    counts = corpus.count(
        lambda block: (_split_passages(Words.of(block.docs["text"]), window)[0], None)
    )
    shard_passages = partial(
        _shard_shared_passages, window=window, crowded=hot_key_threshold
    )
    duplicate_spans = corpus.compare(
        shard_passages, partial(_find_repeats, window=window), counts
    )
    deduplicated = corpus.map(
        _remove_words, f"{corpus.schema}, n_words long, n_removed long", duplicate_spans
    )
    return deduplicated.select(*aliases, "n_words", "n_removed").toDF(
        *docs.columns, "n_words", "n_removed"
    )


def _split_passages(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's minimizer hash, first word index and window count."""
    ngram_size = min(_NGRAM_WORDS, window)
    ngrams = words.gram_hashes(ngram_size)
    run_starts, minimizers = find_minimizers(ngrams, window - ngram_size + 1)
    starts, n_windows = split_window_runs(words.bounds, window, run_starts)
    return (
        ngrams[minimizers[np.searchsorted(run_starts, starts, side="right") - 1]],
        starts,
        n_windows,
    )


def _shard_shared_passages(block: Block, window: int, crowded: int) -> pa.Table:
    words = Words.of(block.docs["text"])
    keys, starts, n_windows = _split_passages(words, window)
    key_counts = block.totals(keys)
    is_regular = (key_counts > 1) & (key_counts <= crowded)
    is_hot = key_counts > crowded
    hot_windows = concat_ranges(starts[is_hot], n_windows[is_hot])
    keys = np.concatenate(
        [
            keys[is_regular],
            words.gram_hashes(window)[hot_windows] if len(hot_windows) else keys[:0],
        ]
    )
    last_words = (
        np.concatenate([(starts + n_windows - 1)[is_regular], hot_windows]) + window - 1
    )
    starts = np.concatenate([starts[is_regular], hot_windows])

    doc_ids = block.docs["doc_id"].fill_null(_MAX_ID).to_numpy()
    items = {
        "passage": extract_byte_ranges(
            words.texts.values, words.starts[starts], words.ends[last_words]
        ),
        "owner": doc_ids[np.searchsorted(words.bounds, starts, side="right") - 1],
        "start": starts.astype(np.int32),
    }
    return block.to_shards(keys, pa.table(items), ["passage"], holder="owner")


def _find_repeats(items: pa.Table, window: int) -> tuple[pa.Table, pa.Table]:
    items = items.sort_by("owner")
    passage_ids, first_rows = factorize_rows(items["passage"])
    owners = factorize_rows(items["owner"])[0].astype(np.int32)
    words = pc.ascii_split_whitespace(
        items["passage"].take(first_rows).cast(pa.string())
    )
    passages = RaggedArray.of_sizes(
        factorize_rows(pc.list_flatten(words))[0] + 1,
        pc.list_value_length(words).to_numpy(),
    )
    index = FMIndex(passages, owners[first_rows])

    # All later documents containing a passage get the same result, so they share one query.
    first_owners = owners[first_rows][passage_ids]
    owner_limits = np.minimum(owners, first_owners + 1)
    query_ids, query_rows = factorize_rows(passage_ids, owner_limits)
    patterns = passages.take(passage_ids[query_rows])
    lengths = index.matching_statistics(patterns, owner_limits[query_rows])
    is_maximal = (lengths >= window) & (np.roll(lengths, 1) != lengths + 1)

    matches = (
        RaggedArray(np.arange(len(lengths)), patterns.bounds)
        .keep(is_maximal)
        .take(query_ids)
    )
    starts = matches.values + np.repeat(
        items["start"].to_numpy() - patterns.bounds[query_ids], matches.sizes
    )
    source_blocks = np.repeat(items["block"].to_numpy(), matches.sizes)
    duplicate_spans = pa.table(
        {
            "block": source_blocks,
            "start": starts,
            "end": starts + lengths[matches.values],
        }
    )
    return duplicate_spans, items.filter(owners == first_owners)


def _remove_words(block: Block) -> pa.Table:
    words = Words.of(block.docs["text"])
    is_removed = span_mask(len(words.starts), *block.repeats())
    text_ends = np.repeat(words.texts.bounds[1:], np.diff(words.bounds))
    whitespace_ends = np.minimum(
        np.append(words.starts, len(words.texts.values))[1:], text_ends
    )
    drop_mask = span_mask(
        len(words.texts.values), words.starts[is_removed], whitespace_ends[is_removed]
    )
    texts = pc.if_else(
        block.docs["text"].is_valid(),
        words.texts.keep(~drop_mask).to_binary().cast(pa.string()),
        None,
    )
    docs = block.docs.set_column(1, "text", texts).append_column(
        "n_words", pa.array(np.diff(words.bounds))
    )
    return docs.append_column(
        "n_removed", pa.array(np.diff(sizes_to_offsets(is_removed)[words.bounds]))
    )

"""Predefined jobs that each apply one operator to a full table in ``data_dir`` and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from termloom.llm.chunked_bpe import ByteLevelBpe, to_little_endian_bytes
from termloom.llm.exact_dedup import find_duplicates
from termloom.llm.jaccard_join import find_near_duplicates
from termloom.llm.language import fit_language_model
from termloom.llm.line_dedup import drop_frequent_lines
from termloom.llm.packing import pack_documents
from termloom.llm.prefix_trie import PrefixTrie
from termloom.llm.quality import QualityModel
from termloom.llm.resampling import HashedNgrams, resample
from termloom.llm.sentence_pieces import SentencePieceTokenizer
from termloom.llm.substring_dedup import remove_repeated_words
from termloom.llm.suffix_dedup import remove_repeated_bytes
from termloom.llm.vector_search import to_fixed_point, top_k
from termloom.llm.word_cache import resolve_tokenizer_path
from termloom.sources.scratch import repartition_small_input

GOOD_SCORE = 0.7
BYTE_PAIR_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, e.g. ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) or ``benchmark`` (text)."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Flag the 25% of documents that are held out from classifier training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model on the labeled ``docs`` that are not held out."""
    return QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding (excluding itself) by inner product, in 10-bit fixed point."""
    vector = to_fixed_point(col("embedding"), 1024).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the ``GOOD_SCORE`` threshold."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_quality(spark, docs, data_dir).score(col("text"))
    scored = repartition_small_input(docs, "doc_id").select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= GOOD_SCORE).cast("int"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams that occur in an earlier document, and hash the remaining text."""
    deduped = remove_repeated_words(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=13
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip. Null text is treated as empty."""
    tokenizer = SentencePieceTokenizer(
        resolve_tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    )
    docs = repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")
    encoded = docs.select(
        "doc_id", tokenizer.encode_checked(coalesce("text", lit(""))).alias("coded")
    )
    return encoded.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        "coded.decodes_back",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 400-byte spans that also occur elsewhere, and return the rest with its digest.

    Removing a span may split a multi-byte character. In ``text``, the leftover bytes are replaced with U+FFFD.
    """
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in at least 10 documents, and hash the remaining text."""
    deduped = drop_frequent_lines(
        repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id"),
        min_docs=10,
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    prediction = fit_language_model(docs.filter(~held_out())).predict(col("text"))
    scored = repartition_small_input(docs, "doc_id").select(
        "doc_id", held_out().alias("held_out"), prediction.alias("guess")
    )
    return scored.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_duplicates(read_table(spark, data_dir, "documents"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and report each piece's position and a checksum of its token ids."""
    return build_packing_report(
        pack_documents(
            read_table(spark, data_dir, "documents"),
            resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir),
        )
    )


def build_packing_report(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def byte_pair_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = ByteLevelBpe(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    ids = col("ids")
    return tokenizer.encode(
        repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")
    ).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(to_little_endian_bytes(ids), 256).alias("ids_sha256"),
        sha2(tokenizer.decode(ids), 256).alias("decoded_sha256"),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by unigram similarity to the benchmark, and rank the 10% sampled using those weights."""
    docs = read_table(spark, data_dir, "documents")
    target = read_table(spark, data_dir, "benchmark")
    return resample(
        repartition_small_input(docs, "doc_id"),
        target,
        0.1,
        min_words=20,
        seed=2024,
        features=HashedNgrams(longest=1),
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's statistics, counting one token per byte, and a digest of the conversations that end there."""
    return trie.nodes.join(trie.end_digests(), "node_id", "left").selectExpr(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_bytes AS saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )

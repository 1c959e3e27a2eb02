"""From raw documents to packed training sequences: filter by quality, deduplicate three ways, tokenize and pack.

    spark-submit corpus_pipeline.py TABLES RESULTS

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Every stage except the last preserves its input
columns, including any beyond ``doc_id`` and ``text``. Texts are never truncated, nulls in other columns are passed
through, and all stages accept an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from termloom import get_spark
from termloom.llm import jobs
from termloom.llm.exact_dedup import drop_exact_duplicates
from termloom.llm.jaccard_join import drop_near_duplicates
from termloom.llm.packing import pack_documents
from termloom.llm.storage import save
from termloom.llm.substring_dedup import remove_repeated_words
from termloom.llm.word_cache import resolve_tokenizer_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, based only on their text. Null text is scored as empty."""
    return docs.filter(
        jobs.fit_quality(spark, docs, sf_dir).score(col("text")) >= jobs.GOOD_SCORE
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace differences. Keep the longest text, breaking ties by lowest id.

    Null, empty and blank texts are treated as equal. Null ids sort last, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 13-word span that also occurs in a document with a lower id, and update ``n_chars``.

    A document is dropped if all its words are removed, and unchanged if none are (e.g. null or empty text). Null ids
    sort last, and rows that share an id are not deduplicated against each other.
    """
    # Temporarily rename pass-through columns by position so they cannot collide with the operator's count columns.
    names = [
        name if name.lower() in ("doc_id", "text", "n_chars") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    deduped = remove_repeated_words(docs.toDF(*names), window=13).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in names:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", when(col("n_removed") > 0, length).otherwise(col("n_chars"))
        )
    return deduped.select(*names).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks, with their token ``ids``, into sequences of 1,024 tokens.

    Null or empty text yields only the end-of-text token. Duplicate rows and rows with a null id are packed as usual.
    """
    return jobs.build_packing_report(
        pack_documents(docs, resolve_tokenizer_path(jobs.BYTE_PAIR_FILE)), "ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("jaccard_join", deduplicate_near),
    ("substring_dedup", remove_duplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to the shared checkpoint directory and read back."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("results", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_spark(), arguments.tables).write.parquet(arguments.results)

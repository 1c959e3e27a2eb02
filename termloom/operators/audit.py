"""Audit reports for indexes and their indexed documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from termloom.functions.positions import offsets_in_field
from termloom.index import Index
from termloom.operators.joins import union_by_name
from termloom.sources.scratch import local_table
from termloom.spec import IndexSpec, Text


def field_postings(index: Index) -> DataFrame:
    """Return the per-field postings of the inverted index: ``term, doc_key, field_name, tf, positions``."""
    index.spec.require("positions", "field_identity")
    field_names = lit([field.name for field in index.spec.searchable(Text)]).cast(
        "array<string>"
    )
    return (
        index.postings()
        .selectExpr(
            "term", "doc_key", "positions", "posexplode_outer(field_tf) AS (field, n)"
        )
        .filter("n > 0")
        .withColumn("field_name", get(field_names, col("field")))
        .withColumn("positions", offsets_in_field(col("positions"), col("field")))
        .selectExpr(
            "term",
            "doc_key",
            "field_name",
            "bigint(size(positions)) AS tf",
            "positions",
        )
    )


def document_sizes(index: Index) -> DataFrame:
    """Return ``doc_key, n_tokens, n_terms, max_tf`` for every indexed document, with zeros if it has no terms."""
    agg_exprs = [
        "sum(tf) AS n_tokens",
        "count(*) AS n_terms",
        "bigint(max(tf)) AS max_tf",
    ]
    sizes = index.postings().groupBy("doc_key").agg(*map(expr, agg_exprs))
    return index.docs.select("doc_key").join(sizes, "doc_key", "left").fillna(0)


def term_sizes(index: Index) -> DataFrame:
    """Return ``term, n_postings, tf_sum``, counting one posting per document, or per field if the index tracks them."""
    n_postings = F.sum(_n_fields(index.spec)).alias("n_postings")
    return index.postings().groupBy("term").agg(n_postings, F.sum("tf").alias("tf_sum"))


def index_sizes(spark: SparkSession, indexes: Sequence[Index]) -> DataFrame:
    """Return ``index_name, n_docs, n_terms, n_postings, n_tokens``, counting postings as in ``term_sizes``."""
    metadata_rows = [
        (index.spec.name, index.n_docs, 0, 0, index.n_tokens) for index in indexes
    ]
    metric_cols = ("n_docs", "n_terms", "n_postings", "n_tokens")
    dfs = [
        local_table(
            spark,
            metadata_rows,
            ", ".join(
                ["index_name string", *(f"{name} bigint" for name in metric_cols)]
            ),
        )
    ]
    for index in indexes:
        name_col = lit(index.spec.name).alias("index_name")
        dfs.append(
            index.postings().select(name_col, _n_fields(index.spec).alias("n_postings"))
        )
        dfs.append(index.vocabulary().select(name_col, expr("1 AS n_terms")))
    return (
        union_by_name(dfs)
        .groupBy("index_name")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def _n_fields(spec: IndexSpec) -> Column:
    return expr("size(array_remove(field_tf, 0))") if spec.field_identity else lit(1)

"""Document sets stored as bitsets, and exact hit counts for Boolean queries using bitwise operations.

Documents are densely numbered. A set has one row per non-empty *block* of 512 document numbers, with the bits packed
into a few integer columns. A sparse set therefore takes at most one row per document and a dense set one row per block.
AND, OR, NOT and popcount are single machine instructions in Spark's generated code.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    dense_rank,
    expr,
    lit,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from termloom import settings
from termloom.operators.joins import lookup_join
from termloom.sources.layout import DOC_NUMBER
from termloom.sources.scratch import measure

_WORD_COLUMNS = [f"bits_{number}" for number in range(8)]

BLOCK_DOCS = 64 * len(_WORD_COLUMNS)


def assign_doc_numbers(df: DataFrame, n_docs: int) -> DataFrame:
    """Assign a dense document number to each ``doc_key``, given at most ``n_docs`` documents. Requires a shuffle."""
    n_buckets = (
        n_docs // max(settings.KEY_ROWS_PER_TASK.get(df.sparkSession) // 16, BLOCK_DOCS)
        + 1
    )
    bucket = pmod(xxhash64("doc_key"), lit(n_buckets))
    rank = dense_rank().over(Window.partitionBy(bucket).orderBy("doc_key"))
    return df.withColumn(DOC_NUMBER, shiftleft(bucket, 32) + rank - 1)


def build_bitsets(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate document numbers into one bitset per group."""
    bit_mask = f"shiftleft(1L, {DOC_NUMBER} % 64)"
    word_index = f"{DOC_NUMBER} % {BLOCK_DOCS} DIV 64"
    word_aggs = (
        expr(f"bit_or(IF({word_index} = {i}, {bit_mask}, 0)) AS {name}")
        for i, name in enumerate(_WORD_COLUMNS)
    )
    return df.groupBy(*group_cols, expr(f"{DOC_NUMBER} DIV {BLOCK_DOCS} AS block")).agg(
        *word_aggs
    )


def size() -> Column:
    """Return the number of documents (set bits) in a bitset row."""
    return expr(" + ".join(f"bit_count({name})" for name in _WORD_COLUMNS))


def explode_bitsets(bitsets: DataFrame) -> DataFrame:
    """Explode bitsets into document numbers, with one row for each set that contains the document."""
    words = bitsets.selectExpr(
        "block", f"posexplode(array({', '.join(_WORD_COLUMNS)})) AS (word, bits)"
    ).filter("bits != 0")
    set_bits = words.withColumn("bit", expr("explode(sequence(0, 63))")).filter(
        "getbit(bits, bit) = 1"
    )
    return set_bits.selectExpr(
        f"block * {BLOCK_DOCS} + word * 64 + bit AS {DOC_NUMBER}"
    )


def without(bitsets: DataFrame, doc_numbers: DataFrame) -> DataFrame:
    """Remove the given document numbers from the bitset of each ``term``."""
    removed = build_bitsets(doc_numbers).withColumnsRenamed(
        {name: f"gone_{name}" for name in _WORD_COLUMNS}
    )
    remaining_bits = {
        name: expr(f"{name} & ~zeroifnull(gone_{name})") for name in _WORD_COLUMNS
    }
    return (
        bitsets.join(removed, "block", "left")
        .withColumns(remaining_bits)
        .select(*bitsets.columns)
    )


def clause(contains: Column | None = None, lacks: Column | None = None) -> Column:
    """Build an OR clause for ``count_hits``: any term in ``contains`` is present, or any term in ``lacks`` is absent."""
    contains, lacks = (
        array().cast("array<string>") if terms is None else terms
        for terms in (contains, lacks)
    )
    return struct(
        array_distinct(contains).alias("holds"), array_distinct(lacks).alias("lacks")
    )


def extract_clause_terms(queries: DataFrame) -> DataFrame:
    """Return every ``term`` referenced in the queries' ``clauses``."""
    return queries.selectExpr(
        "explode(flatten(clauses.holds || clauses.lacks)) AS term"
    )


def count_hits(bitsets: DataFrame, queries: DataFrame, n_docs: int) -> DataFrame:
    """Return ``query_id, total``: how many of the ``n_docs`` documents satisfy all ``clauses`` of each query.

    ``bitsets`` holds the documents of each ``term``. Hits are never expanded into individual rows: a query is joined
    only to the blocks of its most selective positive clause (one without negation). If it has no positive clause,
    the non-matching documents are counted and subtracted from ``n_docs``.
    """
    bitsets = measure(bitsets)
    queries = measure(_with_lead_terms(queries, bitsets.frame))
    lead_terms = queries.frame.selectExpr(
        "query_id", "clauses", "n_firm", "explode(leads) AS term"
    )
    blocks = (
        lookup_join(
            bitsets.frame.select("term", "block"), lead_terms, "term", salt_by="block"
        )
        .drop("term")
        .distinct()
    )
    literals = "transform(holds, term -> (term, true AS held)) || transform(lacks, term -> (term, false AS held))"
    group_cols = ["query_id", "block", "n_firm"]
    probes = blocks.selectExpr(
        *group_cols, "posexplode(clauses) AS (number, clause)"
    ).select(*group_cols, "number", "clause.*")
    probes = probes.selectExpr(
        *group_cols, "number", "size(lacks) AS n_lacks", f"inline({literals})"
    )
    joined = lookup_join(
        probes, bitsets, ["term", "block"], salt_by="query_id", costly=True
    )

    by_clause = (
        joined.repartition("query_id", "block")
        .groupBy(*group_cols, "number", "n_lacks")
        .agg(
            *_map_word_columns("bit_or(IF(held, {0}, 0)) AS any_{0}"),
            *_map_word_columns(
                "IF(n_lacks > 0 AND count_if(NOT held) = n_lacks, bit_and(IF(held, ~{0}, {0})), 0) AS fails_{0}"
            ),
        )
    )
    match_bits = "IF(count_if(n_lacks = 0) = n_firm, bit_and(IF(n_lacks = 0, any_{0}, ~fails_{0})), 0)"
    by_block = by_clause.groupBy(*group_cols).agg(
        *_map_word_columns(
            f"IF(n_firm > 0, {match_bits}, bit_or(fails_{{0}})) AS {{0}}"
        )
    )
    counts = by_block.select("query_id", "n_firm", size().alias("n"))
    counts = counts.unionByName(
        queries.frame.selectExpr("query_id", "n_firm", "0 AS n")
    )
    total = expr(f"IF(n_firm > 0, sum(n), {n_docs} - sum(n)) AS total")
    return counts.groupBy("query_id", "n_firm").agg(total).drop("n_firm")


def _with_lead_terms(queries: DataFrame, bitsets: DataFrame) -> DataFrame:
    """Add ``n_firm`` (the positive clause count) and ``leads`` (the terms whose blocks cover all documents to check)."""
    terms = queries.selectExpr(
        "query_id",
        "clauses",
        "explode_outer(array_distinct(flatten(clauses.holds))) AS term",
    )
    block_counts = lookup_join(
        terms, bitsets.groupBy("term").count(), "term", "left", salt_by="query_id"
    )
    by_query = block_counts.groupBy("query_id", "clauses").agg(
        expr("collect_list((term, zeroifnull(count) AS n)) AS sizes")
    )
    positive_clauses = "filter(clauses, clause -> size(clause.lacks) = 0).holds"
    cost = "aggregate(filter(sizes, each -> array_contains(terms, each.term)).n, 0L, (total, n) -> total + n)"
    cheapest_clause = f"array_min(transform({positive_clauses}, terms -> struct({cost} AS cost, terms))).terms"
    lead_terms = (
        f"coalesce({cheapest_clause}, array_distinct(flatten(clauses.lacks))) AS leads"
    )
    return by_query.selectExpr(
        "query_id", "clauses", f"size({positive_clauses}) AS n_firm", lead_terms
    )


def _map_word_columns(sql_template: str) -> list[Column]:
    return [expr(sql_template.format(name)) for name in _WORD_COLUMNS]

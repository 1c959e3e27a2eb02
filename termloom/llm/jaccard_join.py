"""Near-duplicate detection by Jaccard similarity of word shingles, using a grouped prefix join (Bouros et al., 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their short prefixes. Shingles
unique to one document are dropped from its prefix, which leaves most prefixes empty. The remaining distinct sets are
collapsed into *groups* with the same size and prefix. Group pairs go through size and positional filters, and are then
expanded to member pairs and verified against the actual shingles.

Only connected components are needed, so sets already in the same component are never compared. The first pass compares
each group with one pivot per shingle, which connects a large near-duplicate cluster in linear time. Later passes
compare sets still in different components, sampling a growing fraction of each shingle's posting list and finally all
of it. No connection is missed.

A large cluster turns its digest, group and shingles into hot keys. Spark only splits a skewed join between two plain
shuffles, so the joins that attach an aggregate back to every row of such a key are salted.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    col,
    count,
    expr,
    first,
    nvl,
    posexplode,
    struct,
    when,
    xxhash64,
)

from termloom.llm.arrays import RaggedArray, concat_ranges
from termloom.llm.blocks import Block, PartitionedCorpus
from termloom.llm.components import connected_components
from termloom.llm.hashing import Words
from termloom.llm.memory import with_memory_release
from termloom.llm.storage import save, save_with_metric
from termloom.operators.joins import lookup_join

# A set's signature stores the parity of its shingle count in each of 512 buckets. The Hamming distance between two
# signatures is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
_SIGNATURE_WORDS = 8
_GROWTH = 64
_SETS = "doc_id long, size long, digest binary, prefix array<bigint>, signature array<bigint>, text string"


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct n-grams of
    ``shingle_words`` words, or its whole word sequence if that is shorter; shingles are counted by their 64-bit hashes.
    Two documents are connected if their Jaccard similarity is at least ``threshold``, using exact arithmetic.

    Null or blank text has an empty set and matches nothing. A row with a null id also matches nothing, and its
    component is null. Duplicate rows get the same result. Texts are never truncated, other columns are ignored, and
    empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    corpus = PartitionedCorpus(docs)
    counts = corpus.count(
        lambda block: (_build_shingle_sets(block, shingle_words).values, None)
    )
    sets = save(
        corpus.map(
            lambda block: _summarize_shingle_sets(block, shingle_words, min_jaccard),
            _SETS,
            counts,
        )
    )

    first_values = (
        first(name).alias(name) for name in ("size", "prefix", "signature", "text")
    )
    members = (
        sets.filter("size(prefix) > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), *first_values)
    )
    members = save(members.withColumn("group", xxhash64("size", "prefix")))
    components = _find_components(members, shingle_words, min_jaccard)

    doc_digests = sets.select("doc_id", "size", "digest")
    with_member_id = lookup_join(
        doc_digests, members.select("digest", "id"), "digest", "left", salt_by="doc_id"
    )
    with_member_id = with_member_id.selectExpr(
        "doc_id", "size", "nvl(id, doc_id) AS id"
    )
    labeled = lookup_join(
        with_member_id, components, "id", "left", salt_by="doc_id", costly=True
    )
    return labeled.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl2(doc_id, nvl(component, id), NULL) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its ``find_near_duplicates`` component, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, shingle_words, threshold)
        .filter("component_id != doc_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def _find_components(
    members: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the ``component`` of each member ``id`` that is connected to a smaller id."""
    components = connected_components(
        _verify_pairs(
            _generate_pivot_pairs(members, min_jaccard),
            members,
            shingle_words,
            min_jaccard,
        )
    )
    pending_shingles, budget = None, _GROWTH
    while True:
        labeled = (
            members.drop("text")
            .join(components, "id", "left")
            .withColumn("component", nvl("component", "id"))
        )
        entries = _build_prefix_index(
            save(labeled.select("group", "component", "size", "prefix").distinct()),
            min_jaccard,
        )
        if pending_shingles is not None:
            entries = lookup_join(
                entries, pending_shingles, "shingle", "left_semi", salt_by="group"
            )
        entries, max_outside = save_with_metric(
            _filter_cross_component_entries(entries), F.max("n_outside")
        )
        if max_outside is None:
            return components
        pairs = _generate_cross_component_pairs(entries, labeled, budget, min_jaccard)
        edges, n_edges = save_with_metric(
            _verify_pairs(pairs, members, shingle_words, min_jaccard), count("*")
        )
        if n_edges:
            components = connected_components(components.union(edges))
        if max_outside <= budget:
            return components
        pending_shingles = (
            entries.filter(col("n_outside") > budget).select("shingle").distinct()
        )
        budget = budget * _GROWTH


def _build_prefix_index(groups: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Build an inverted index with one row per group and prefix ``shingle``.

    ``n_unique`` is the number of unique shingles dropped from the start of the prefix. ``reach`` is the maximum size of
    a set that can be similar to the group's sets if this is the first shingle they share.
    """
    p, q = min_jaccard.as_integer_ratio()
    groups = groups.withColumn(
        "n_unique", expr(f"size * {q - p} div {q} + 1 - size(prefix)")
    )
    entries = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    max_match_size = expr(f"(size - n_unique - place) * {p + q} div {p} - size")
    return entries.withColumn("reach", max_match_size).drop("prefix", "place")


def _generate_pivot_pairs(members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Pair members with their group's leader (smallest id) and with the leader of each prefix shingle's pivot group.

    A shingle's pivot is the group with the fewest unique shingles.
    """
    groups = save(
        members.groupBy("group", "size", "prefix").agg(F.min("id").alias("leader"))
    )
    entries = _build_prefix_index(groups, min_jaccard)
    pivot = F.min(struct("n_unique", "leader", "size", "reach")).alias("pivot")
    pivots = (
        entries.groupBy("shingle")
        .agg(pivot, count("*").alias("n_groups"))
        .filter("n_groups > 1")
    )
    candidates = lookup_join(
        entries, pivots.drop("n_groups"), "shingle", salt_by="group"
    )
    candidates = candidates.filter("size <= pivot.reach AND pivot.size <= reach")
    leaders = (
        candidates.select("group", "pivot.leader")
        .union(groups.select("group", "leader"))
        .distinct()
    )
    pairs = lookup_join(members.select("group", "id"), leaders, "group", salt_by="id")
    return pairs.filter("id != leader").selectExpr("id AS a", "leader AS b")


def _filter_cross_component_entries(entries: DataFrame) -> DataFrame:
    """Keep index entries whose shingle spans multiple components.

    Adds each shingle's ``largest`` component and ``n_outside``, the number of its entries in other components.
    """
    # The smaller set of a similar pair always satisfies size <= reach.
    min_size = F.min(when(col("size") <= col("reach"), col("size"))).alias("smallest")
    shared_shingles = (
        entries.groupBy("shingle")
        .agg(min_size, expr("min(component) < max(component) AS mixed"))
        .filter("mixed")
    )
    entries = lookup_join(
        entries,
        shared_shingles.filter("smallest IS NOT NULL").drop("mixed"),
        "shingle",
        salt_by="group",
    )
    entries = save(entries.filter("smallest <= reach").drop("smallest", "n_unique"))
    component_counts = entries.groupBy("shingle", "component").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        expr("max(struct(count, component)).component AS largest"),
        expr("sum(count) - max(count) AS n_outside"),
    )
    return lookup_join(
        entries, shingle_stats.filter("n_outside > 0"), "shingle", salt_by="group"
    )


def _generate_cross_component_pairs(
    entries: DataFrame, labeled: DataFrame, budget: int, min_jaccard: Fraction
) -> DataFrame:
    """Generate candidate pairs of members in different components that pass all filters.

    If at most ``budget`` entries lie outside a shingle's largest component, they are joined with all of its entries.
    Otherwise they are joined with a sample that limits the work to ``budget`` comparisons per entry, and the shingle
    needs another pass.
    """
    p, q = min_jaccard.as_integer_ratio()
    word_indices = range(_SIGNATURE_WORDS)
    signatures = labeled.groupBy("group", "component").agg(
        array(*(bit_and(col("signature")[i]) for i in word_indices)).alias("in_all"),
        array(*(bit_or(col("signature")[i]) for i in word_indices)).alias("in_any"),
    )
    with_signatures = entries.join(signatures, ["group", "component"])
    outside_largest = with_signatures.filter("component != largest").alias("x")
    sampled = with_signatures.filter(
        f"pmod(xxhash64(group, component), n_outside) < {budget}"
    ).alias("y")
    hamming_terms = (
        f"bit_count(x.in_all[{i}] & ~y.in_any[{i}] | y.in_all[{i}] & ~x.in_any[{i}])"
        for i in word_indices
    )
    join_condition = f"""x.shingle = y.shingle AND x.component != y.component AND x.size <= y.reach AND y.size <= x.reach
        AND (x.component < y.component OR y.component = y.largest OR y.n_outside > {budget})
        AND ({" + ".join(hamming_terms)}) * {p + q}L <= (x.size + y.size) * {q - p}"""
    group_pairs = outside_largest.join(sampled, expr(join_condition))
    group_pairs = group_pairs.selectExpr(
        "struct(x.group, x.component) AS x", "struct(y.group, y.component) AS y"
    ).distinct()
    pairs = group_pairs.join(
        labeled.selectExpr("struct(group, component) AS x", "id AS a"), "x"
    )
    return pairs.join(
        labeled.selectExpr("struct(group, component) AS y", "id AS b"), "y"
    ).select("a", "b")


def _verify_pairs(
    pairs: DataFrame, members: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Keep the candidate pairs ``a``, ``b`` whose exact Jaccard similarity is at least ``min_jaccard``."""

    @with_memory_release
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=2)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(zip(*(words[shift:] for shift in range(shingle_words)))) or {
                tuple(words)
            }

        def is_similar(a_text: pa.Scalar, b_text: pa.Scalar) -> bool:
            a = get_shingles(a_text.as_py())
            b = get_shingles(b_text.as_py())
            n_shared = len(a & b)
            return n_shared >= min_jaccard * (len(a) + len(b) - n_shared)

        for batch in batches:
            is_match = pa.array(
                map(is_similar, batch["a_text"], batch["b_text"]), pa.bool_()
            )
            yield batch.select(["a", "b"]).filter(is_match)

    for side in "ab":
        pairs = pairs.join(
            members.selectExpr(f"id AS {side}", f"CAST(text AS BINARY) AS {side}_text"),
            side,
        )
    return pairs.mapInArrow(verify_batches, "a long, b long")


def _build_shingle_sets(block: Block, shingle_words: int) -> RaggedArray:
    """Return each document's distinct shingle hashes in ascending order."""
    words = Words.of(pc.ascii_lower(block.docs["text"]))
    n_words = np.diff(words.bounds)
    sizes = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = RaggedArray.of_sizes(
        words.gram_hashes(shingle_words)[concat_ranges(words.bounds[:-1], sizes)], sizes
    )
    for row in shingles:
        row.sort()
    is_first = shingles.values != np.roll(shingles.values, 1)
    is_first[shingles.bounds[:-1][sizes > 0]] = True
    return shingles.keep(is_first)


def _summarize_shingle_sets(
    block: Block, shingle_words: int, min_jaccard: Fraction
) -> pa.Table:
    """Return each document's set size and digest, plus the prefix, signature and text of near-duplicate candidates."""
    p, q = min_jaccard.as_integer_ratio()
    sets = _build_shingle_sets(block, shingle_words)
    doc_freqs = RaggedArray(block.totals(sets.values), sets.bounds)
    n_unique = doc_freqs.keep(doc_freqs.values == 1).sizes
    prefix_sizes = np.minimum(sets.sizes * (q - p) // q + 1, sets.sizes)
    is_candidate = (n_unique < prefix_sizes) & block.docs[
        "doc_id"
    ].is_valid().to_numpy()
    digests = []
    prefixes = [None] * len(sets)
    signatures = [None] * len(sets)
    for row, (hashes, counts) in enumerate(zip(sets, doc_freqs)):
        digests.append(hashlib.sha256(hashes).digest()[:16])
        if is_candidate[row]:
            prefixes[row] = hashes[
                np.argsort(counts, kind="stable")[n_unique[row] : prefix_sizes[row]]
            ].view(np.int64)
            buckets = (hashes % np.uint64(64 * _SIGNATURE_WORDS)).view(np.int64)
            signatures[row] = np.packbits(
                np.bincount(buckets, minlength=64 * _SIGNATURE_WORDS) % 2
            ).view(np.int64)
    return pa.table(
        {
            "doc_id": block.docs["doc_id"],
            "size": sets.sizes,
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "signature": pa.array(signatures, pa.list_(pa.int64())),
            "text": pc.if_else(is_candidate, block.docs["text"], None),
        }
    )

"""Check that the shuffle between blocks stays sparse as the corpus grows. All texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm.blocks import BLOCK_BYTES, PartitionedCorpus
from termloom.llm.hashing import Words
from termloom.llm.network import RoutingNetwork
from termloom.llm.substring_dedup import remove_repeated_words
from tests.event_log import capture_event_log


@pytest.mark.parametrize(
    ("n_nodes", "fan_out"), [(1, 8), (8, 8), (9, 8), (100, 4), (513, 512)]
)
def test_routing_delivers_every_item_within_fan_out_limit(n_nodes, fan_out):
    network = RoutingNetwork.of(n_nodes, fan_out)
    nodes, destinations = np.divmod(np.arange(n_nodes**2), n_nodes)
    for hop in range(network.n_hops):
        edges = set(
            zip(
                nodes.tolist(),
                (nodes := network.next_nodes(hop, nodes, destinations)).tolist(),
            )
        )
        assert all(
            max(Counter(endpoints).values()) <= fan_out for endpoints in zip(*edges)
        )
    assert (nodes == destinations).all()


def corpus(spark, n_docs):
    """Build documents with a shared prefix followed by unique words, in a new session with a small block size."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES.key, "16384")
    unique_words_expr = "array_join(transform(sequence(1, 150), n -> 'w' || (id * 1000 + n + 10000000)), ' ')"
    return session.range(n_docs).selectExpr(
        "id AS doc_id", f"'all begin so ' || {unique_words_expr} AS text"
    )


def test_shuffle_rows_per_hop_scale_linearly_with_block_count(spark, tmp_path):
    def extract_keys(block):
        return Words.of(block.docs["text"]).gram_hashes(1), None

    def build_histogram(block):
        return pa.table(
            np.unique(block.totals(extract_keys(block)[0]), return_counts=True),
            ["total", "n"],
        )

    max_shuffle_rows = []
    for n_docs in (350, 3500):
        blocks = PartitionedCorpus(corpus(spark, n_docs))
        with capture_event_log(spark, tmp_path / str(n_docs)) as log:
            totals_df = (
                blocks.map(
                    build_histogram, "total int, n long", blocks.count(extract_keys)
                )
                .groupBy("total")
                .sum("n")
            )
            # Occasional hash collisions inflate the totals of both keys.
            n_keys = dict(totals_df.collect())
            assert n_keys[n_docs] == 3 * n_docs and n_keys[1] >= 0.9999 * 150 * n_docs
            rows_by_stage = Counter()
            for task in log.take("TaskEnd"):
                rows_by_stage[task["Stage ID"]] += task["Task Metrics"][
                    "Shuffle Write Metrics"
                ]["Shuffle Records Written"]
        max_shuffle_rows.append(
            max(n_rows for n_rows in rows_by_stage.values() if n_rows != n_docs)
        )
    assert max_shuffle_rows[1] <= 15 * max_shuffle_rows[0], max_shuffle_rows


def test_finds_passage_shared_by_all_blocks_across_multiple_hops(spark):
    deduped_df = remove_repeated_words(corpus(spark, 400), window=3)
    assert dict(deduped_df.groupBy("n_removed").count().collect()) == {0: 1, 3: 399}

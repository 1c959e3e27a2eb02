"""Multi-hop, all-to-all routing between a large number of nodes with bounded fan-out.

Node ids are treated as fixed-width numbers in base ``radix``. Each hop replaces the next leading digit of the current
node id with that of the item's destination and leaves the other digits unchanged. A network of up to ``fan_out`` nodes
needs only one hop.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from termloom.llm.arrays import run_bounds

# A message holds all items that one node sends to a next-hop node, serialized as an Arrow IPC stream.
MESSAGE_SCHEMA = "node int, items binary"


@dataclass(frozen=True)
class RoutingNetwork:
    radix: int
    n_hops: int

    @classmethod
    def of(cls, n_nodes: int, fan_out: int) -> RoutingNetwork:
        n_hops = next(n for n in count(1) if fan_out**n >= n_nodes)
        return cls(
            next(radix for radix in count(1) if radix**n_hops >= n_nodes), n_hops
        )

    def next_nodes(self, hop: int, node: int, destinations: np.ndarray) -> np.ndarray:
        """Return the next node for each destination at the 0-based ``hop``. The mapping preserves sort order."""
        stride = self.radix ** (self.n_hops - 1 - hop)
        return (destinations // stride * stride + node % stride).astype(np.int32)

    def post(self, hop: int, node: int, items: pa.Table) -> pa.Table:
        """Group items into one ``MESSAGE_SCHEMA`` row per next-hop node, routing on the destination column ``to``."""
        receivers = self.next_nodes(hop, node, items["to"].to_numpy())
        order = np.argsort(receivers, kind="stable")
        items, bounds = items.take(order), run_bounds(receivers[order])
        payloads = [
            _serialize_table(items[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
        return pa.table(
            {
                "node": receivers[order][bounds[:-1]],
                "items": pa.array(payloads, pa.binary()),
            }
        )


def deserialize_messages(messages: pa.Array | pa.ChunkedArray) -> pa.Table:
    """Deserialize a non-empty column of messages into a single table of items."""
    return pa.concat_tables(
        pa.ipc.open_stream(message.as_py()).read_all() for message in messages
    ).combine_chunks()


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()

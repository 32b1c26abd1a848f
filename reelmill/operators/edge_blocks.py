"""Partition a graph into edge blocks cached on the executors, for iterative algorithms.

Joining edges to node values and regrouping shuffles one row per edge in every iteration. Instead,
edges are partitioned by target once. In each iteration, a block receives one array from each other
block, holding only the values of its edges' sources. Their order is fixed, so no ids are sent.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelmill.scratch import cached, materialize

EDGES_PER_BLOCK = 1_000_000
_PARCEL = "sender int, receiver int, data binary"

# Pickle the functions below by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = {"compression": "zstd", "use_threads": False}
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(**options)
    ) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(data: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(data.as_buffer(), options=options).read_all()


def _serialize_block(key: tuple, edges: pa.Table) -> pa.Table:
    """Serialize a block as one row of edges (null sender) and one row of nodes per sender."""
    edges = edges.sort_by("sender")
    sources, targets = (
        edges[endpoint].combine_chunks().dictionary_encode()
        for endpoint in ("src", "dst")
    )
    source_blocks = np.empty(len(sources.dictionary), np.int32)
    source_blocks[sources.indices.to_numpy()] = edges["sender"].to_numpy()
    senders, starts, sizes = np.unique(
        source_blocks, return_index=True, return_counts=True
    )
    requested_nodes = (
        pa.table({"node": sources.dictionary.slice(*span)})
        for span in zip(starts, sizes)
    )
    encoded_edges = (
        edges.drop_columns(["src", "dst", "sender", "receiver"])
        .append_column("src", sources.indices)
        .append_column("dst", targets)
    )
    return pa.table(
        {
            "sender": pa.array([None, *senders], pa.int32()),
            "receiver": pa.repeat(key[0], len(senders) + 1),
            "data": [
                _serialize_table(table) for table in (encoded_edges, *requested_nodes)
            ],
        }
    )


def _route_values(values: pa.Table, routes: pa.Table) -> pa.Table:
    """Replace the node ids requested by each receiver with their values."""
    if not len(routes):
        return pa.table({})
    requested_nodes = [_deserialize_table(data) for data in routes["data"]]
    indices = pc.index_in(
        pa.concat_tables(requested_nodes)["node"], values["node"].combine_chunks()
    )
    requested_values = (
        values.drop_columns(["node", "sender"]).combine_chunks().take(indices)
    )
    sizes = [len(nodes) for nodes in requested_nodes]
    payloads = [
        _serialize_table(requested_values.slice(*span))
        for span in zip(accumulate([0, *sizes]), sizes)
    ]
    return pa.table(
        {"sender": routes["sender"], "receiver": routes["receiver"], "data": payloads}
    )


class EdgeBlocks:
    """A block-partitioned graph of about ``size`` edges ``(src, dst, lane)``.

    Edges may have other columns, and endpoints must not be null. Edges are partitioned by ``dst``
    and ``lane``, so ``lane`` acts as a salt that spreads one target over several blocks.
    """

    def __init__(self, edges: DataFrame, size: int):
        self.target_type = dict(edges.dtypes)["dst"]
        cores = edges.sparkSession.sparkContext.defaultParallelism
        # Use full waves of tasks, unless blocks would be too small to justify the task overhead.
        waves = ceil(size / (cores * EDGES_PER_BLOCK))
        self._count = max(min(waves * cores, ceil(4 * size / EDGES_PER_BLOCK)), 1)
        block_cols = {
            "sender": self._block("src"),
            "receiver": self._block("dst", "lane"),
        }
        blocks = self._place(
            edges.withColumns(block_cols).drop("lane"), "receiver"
        ).groupBy("receiver")
        serialized = materialize(blocks.applyInArrow(_serialize_block, _PARCEL))
        self._edges = self._place(serialized.filter("sender IS NULL"), "receiver")
        self._routes = self._place(serialized.filter("sender IS NOT NULL"), "sender")

    def _block(self, *columns: str) -> Column:
        return pmod(xxhash64(*columns), lit(self._count)).cast("int")

    def _place(self, rows: DataFrame, block_col: str) -> DataFrame:
        return rows.repartitionById(self._count, col(block_col))

    @contextmanager
    def in_place(self) -> Iterator[None]:
        """Cache the blocks on the executors. Outside this context, each iteration rereads them."""
        with cached(self._edges), cached(self._routes):
            yield

    def gather(
        self,
        values: DataFrame,
        aggregate_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``aggregate_fn`` to each block's edges and the values of their source nodes.

        ``values`` has one row per source ``node``. In the edges passed to ``aggregate_fn``, ``src``
        is a row index into the accompanying values, and ``dst`` is dictionary-encoded.
        """

        def aggregate_block(messages: pa.Table, block: pa.Table) -> pa.Table:
            source_values = pa.concat_tables(
                map(_deserialize_table, messages.sort_by("sender")["data"])
            )
            return aggregate_fn(_deserialize_table(block["data"][0]), source_values)

        partitioned_values = self._place(
            values.withColumn("sender", self._block("node")), "sender"
        )
        cogrouped = partitioned_values.groupBy("sender").cogroup(
            self._routes.groupBy("sender")
        )
        messages_by_receiver = self._place(
            cogrouped.applyInArrow(_route_values, _PARCEL), "receiver"
        ).groupBy("receiver")
        return messages_by_receiver.cogroup(
            self._edges.groupBy("receiver")
        ).applyInArrow(aggregate_block, schema)

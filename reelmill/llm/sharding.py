"""Balance shards by byte size with the largest differencing method (Karmarkar and Karp, 1982).

The method is sequential, so it is applied hierarchically. Each block of groups is partitioned into
as many bundles as there are shards, and the bundles become the items of the next level. The last
level is a single block of bounded size, whose bundles are the shards.
"""

from __future__ import annotations

import heapq
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import cbrt, col, floor, lit, octet_length, pmod, xxhash64

from reelmill.llm.batches import map_groups
from reelmill.llm.corpus import annotate_documents, corpus_pass, deduplicate_by_doc_id
from reelmill.llm.text import null_to_empty
from reelmill.operators.ordered import count_before, with_running_aggregates
from reelmill.scratch import materialize

# The non-empty subsets of a partial partition as (total size, items), in descending size order.
PartialPartition = list[tuple[int, list[int]]]


def _merge_partitions(
    left: PartialPartition, right: PartialPartition, num_parts: int
) -> PartialPartition:
    """Merge two partitions, pairing the largest subsets of one with the smallest of the other."""
    num_pairs = max(0, len(left) + len(right) - num_parts)
    unpaired = left[: len(left) - num_pairs] + right[: len(right) - num_pairs]
    merged = []
    for (left_size, left_items), (right_size, right_items) in zip(
        left[len(left) - num_pairs :], right[::-1]
    ):
        larger, smaller = (
            (left_items, right_items)
            if len(left_items) >= len(right_items)
            else (right_items, left_items)
        )
        larger.extend(smaller)
        merged.append((left_size + right_size, larger))
    return sorted(unpaired + merged, key=itemgetter(0), reverse=True)


def largest_differencing(sizes: list[int], num_parts: int) -> np.ndarray:
    """Assign each size to a part by repeatedly merging the two partitions of largest spread."""
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, first = heapq.heappop(heap)
        merged = _merge_partitions(first, heapq.heappop(heap)[2], num_parts)
        min_size = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_size - merged[0][0], tiebreaker, merged))
    assignments = np.zeros(len(sizes), np.int64)
    for part, (_, items) in enumerate(heap[0][2] if heap else []):
        assignments[items] = part
    return assignments


def _balance_shards(items: DataFrame, shards: int, block_items: int) -> DataFrame:
    """Assign a ``shard`` to each ``(item, size)`` row."""

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        part_ids = largest_differencing(block["size"].to_pylist(), shards)
        bundle_ids = block["block"][0].as_py() * shards + part_ids
        return pa.table(
            {"item": block["item"], "size": block["size"], "bundle": bundle_ids}
        )

    items = materialize(items)
    num_items = items.count()
    num_blocks = (
        1
        if num_items <= block_items
        else max(block_items // shards, ceil(num_items / block_items))
    )
    # Skew block sizes from near zero to three times the mean. Differencing needs small bundles
    # to offset the imbalance left by the large ones.
    block_id = floor(
        num_blocks * cbrt(pmod(xxhash64("item"), lit(1 << 40)) / (1 << 40))
    )
    bundled = materialize(
        map_groups(
            items.withColumn("block", block_id.cast("int")),
            ["block"],
            partition_block,
            "item bigint, size bigint, bundle bigint",
        )
    )
    if num_blocks == 1:
        return bundled.select("item", col("bundle").cast("int").alias("shard"))
    bundle_sizes = bundled.groupBy(col("bundle").alias("item")).agg(
        F.sum("size").alias("size")
    )
    bundle_shards = _balance_shards(
        bundle_sizes, shards, block_items
    ).withColumnRenamed("item", "bundle")
    return bundled.join(bundle_shards, "bundle").select("item", "shard")


@corpus_pass
def _compute_shard_slots(
    docs: DataFrame, shards: int, group: Column, block_items: int
) -> DataFrame:
    size = octet_length(null_to_empty("text")).cast("bigint") + 1
    # A hash collision is harmless: it only puts both groups in the same shard.
    doc_sizes = materialize(
        docs.select("doc_id", xxhash64(group).alias("item"), size.alias("size"))
    )
    group_sizes = doc_sizes.groupBy("item").agg(F.sum("size").alias("size"))
    assignments = materialize(
        doc_sizes.join(_balance_shards(group_sizes, shards, block_items), "item").drop(
            "item"
        )
    )
    return with_running_aggregates(
        assignments, ["shard"], ["doc_id"], slot=count_before()
    )


def assign_shards(
    docs: DataFrame,
    shards: int = 8,
    group: Column | None = None,
    block_items: int = 4096,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, keeping each ``group`` (default: text) in one shard.

    ``size`` is the text's UTF-8 length plus one separator byte; null and empty texts have size 1
    and form one group. ``slot`` is the zero-based position in the shard, ordered by ``doc_id``.
    A text or group larger than the mean shard size gets its own shard, and some shards stay empty
    if there are too few groups. Ties are broken by hash, so the result is deterministic. Input is
    deduplicated with :func:`deduplicate_by_doc_id`, and empty input gives an empty result. Other
    columns pass through unless their names conflict with the three added columns.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    docs = deduplicate_by_doc_id(docs)
    group = null_to_empty("text") if group is None else group
    return annotate_documents(
        docs, _compute_shard_slots(docs, shards, group, max(block_items, 8 * shards))
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard, in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)

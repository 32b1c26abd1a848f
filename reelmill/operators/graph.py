"""Graph algorithms as iterative joins. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    min_by,
    xxhash64,
)

from reelmill.operators.edge_blocks import EdgeBlocks
from reelmill.operators.ranking import greatest_per_key
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.scratch import materialize, materialized, release

# Nodes with a higher in-degree are salted to spread their incoming edges over several tasks.
EDGES_PER_LANE = 50_000
# Nodes or groups with a higher degree have their neighbour labels counted across many tasks.
HUB_LINKS = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``(src, dst)`` edge together with its reverse."""
    other_columns = [column for column in edges.columns if column not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``label``, leaving unlabelled nodes unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("_new"))
    relabelled = rows.join(mapping, column, "left").withColumn(
        column, coalesce("_new", column)
    )
    return relabelled.select(*rows.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``(src, dst)`` edges to ``label``, its component's representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash, which shrinks the graph by a constant factor regardless of its
    topology. Even a long chain therefore takes a logarithmic number of iterations. Nodes with only
    a self-loop are omitted.
    """
    edges = materialize(edges.filter("src != dst").distinct())
    mappings = []
    for iteration in count():
        if mappings and edges.isEmpty():
            break
        with_self_loops = symmetrize_edges(edges).selectExpr(
            "src AS node", "stack(2, src, dst) AS to"
        )
        min_hash_neighbour = min_by("to", xxhash64("to", lit(iteration))).alias("label")
        parents = materialize(with_self_loops.groupBy("node").agg(min_hash_neighbour))
        mappings.append(
            materialize(_relabel(_relabel(parents, "label", parents), "label", parents))
        )
        contracted = _relabel(_relabel(edges, "src", mappings[-1]), "dst", mappings[-1])
        previous = edges
        edges = materialize(contracted.filter("src != dst").distinct())
        release(previous, parents)
    labels = mappings.pop()
    for previous in reversed(mappings):
        labels = _relabel(previous, "label", labels)
    return labels


def group_components(memberships: DataFrame) -> DataFrame:
    """Find the :func:`connected_components` formed by materialized ``(node, group)`` rows."""
    # Linking all members to one representative gives the same components as linking all pairs.
    representatives = broadcast_or_materialize(
        memberships.groupBy("group").agg(F.min("node").alias("dst"))
    )
    return connected_components(
        memberships.join(representatives, "group").selectExpr("node AS src", "dst")
    )


def _build_transition_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edges with their transition probability and a salt, ``lane``, for skewed targets."""
    salt_counts = edges.groupBy("dst").agg(
        ceil(F.count("*") / EDGES_PER_LANE).alias("lanes")
    )
    skewed_targets = broadcast(materialize(salt_counts.filter("lanes > 1")))
    normalized_edges = edges.join(
        nodes.withColumnRenamed("node", "src"), "src"
    ).selectExpr("src", "dst", "double(weight / total) AS share")
    # Zero-weight self-loops keep every node in the next iteration.
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0D AS share")
    transitions = (
        normalized_edges.unionByName(self_loops)
        .dropna()
        .join(skewed_targets, "dst", "left")
    )
    return transitions.selectExpr(
        "src", "dst", "share", "pmod(hash(src), nvl(lanes, 1)) AS lane"
    )


@materialized
def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over ``(src, dst, weight)`` edges.

    Scores sum to 1. The score of a dangling node is redistributed evenly across all nodes. The
    edges are partitioned once; only the scores are shuffled in each iteration.
    """

    def sum_contributions(transitions: pa.Table, sources: pa.Table) -> pa.Table:
        targets = transitions["dst"].combine_chunks()
        contributions = (
            damping
            * transitions["share"].to_numpy()
            * sources["score"].to_numpy()[transitions["src"]]
        )
        sums = np.bincount(targets.indices.to_numpy(), contributions)
        return pa.table({"node": targets.dictionary, "score": sums})

    edges = materialize(edges)
    out_weights = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    nodes = materialize(nodes.join(out_weights, "node", "left"))
    num_nodes = nodes.count()
    incoming = scores = nodes.select("node", lit(1 / max(num_nodes, 1)).alias("score"))
    blocks = EdgeBlocks(
        _build_transition_edges(nodes, edges), num_nodes + edges.count()
    )
    with blocks.in_place():
        for _ in range(iterations if num_nodes else 0):
            partial_sums = blocks.gather(
                scores, sum_contributions, f"node {blocks.target_type}, score double"
            )
            previous = incoming
            incoming = materialize(
                partial_sums.groupBy("node").agg(F.sum("score").alias("score"))
            )
            release(previous)
            # Evenly redistribute the score lost to damping and dangling nodes.
            teleport_score = (1 - incoming.agg(F.sum("score")).first()[0]) / num_nodes
            scores = incoming.withColumn("score", col("score") + teleport_score)
    return scores


class _PropagationStep:
    """Assigns each ``dst`` of the materialized links one of its ``src`` neighbours' labels.

    Input and output labels are ``(node, degree, label)`` rows. The output also has ``met``, the
    number of neighbours with the selected label, and ``gain``, its excess over the expected count.
    """

    def __init__(self, links: DataFrame, size: int, volume_penalty: float):
        self._crowding = volume_penalty
        degrees = links.groupBy("dst").agg(F.count("*").alias("degree"))
        hubs = materialize(degrees.filter(col("degree") > HUB_LINKS))
        self._hub_links = None
        if not hubs.isEmpty():
            self._hub_links = materialize(links.join(broadcast(hubs), "dst"))
            links = links.join(broadcast(hubs), "dst", "anti")
        self.blocks = EdgeBlocks(links.withColumn("lane", lit(0)), size)

    def _choose_in_blocks(self, source_labels: DataFrame) -> DataFrame:
        volume_penalty = self._crowding

        def select_labels(links: pa.Table, sources: pa.Table) -> pa.Table:
            nodes = links["dst"].combine_chunks()
            labels = sources["label"].combine_chunks().dictionary_encode()
            order = pc.sort_indices(labels.dictionary).to_numpy()
            num_labels = len(labels.dictionary)
            ranks, volumes = np.empty((2, num_labels), np.int64)
            ranks[order] = np.arange(num_labels)
            ranks = ranks[labels.indices.to_numpy()]
            volumes[ranks] = sources["volume"].to_numpy()

            dst_indices = nodes.indices.to_numpy().astype(np.int64)
            degrees = np.bincount(dst_indices)
            votes = dst_indices * num_labels + ranks[links["src"].to_numpy()]
            candidates, vote_counts = np.unique(votes, return_counts=True)
            candidate_dst, rank = np.divmod(candidates, num_labels)
            gains = np.maximum(
                vote_counts - (volume_penalty * degrees)[candidate_dst] * volumes[rank],
                0,
            )
            offsets = np.flatnonzero(np.diff(candidate_dst, prepend=-1))
            max_gain = np.maximum.reduceat(gains, offsets)
            # Break ties by vote count, then by label, packed into a single sort key.
            sort_keys = np.where(
                gains == max_gain[candidate_dst], vote_counts * num_labels + rank, 0
            )
            vote_counts, rank = np.divmod(
                np.maximum.reduceat(sort_keys, offsets), num_labels
            )
            selected = {
                "label": labels.dictionary.take(order[rank]),
                "gain": max_gain,
                "met": vote_counts,
            }
            return pa.table({"node": nodes.dictionary, "degree": degrees, **selected})

        types = {
            "node": self.blocks.target_type,
            "label": dict(source_labels.dtypes)["label"],
        }
        schema = "node {node}, degree bigint, label {label}, gain double, met bigint"
        return self.blocks.gather(source_labels, select_labels, schema.format(**types))

    def _choose_for_hubs(self, source_labels: DataFrame) -> DataFrame:
        gain = F.count("*") - self._crowding * col("degree") * F.max("volume")
        candidates = (
            self._hub_links.join(source_labels.withColumnRenamed("node", "src"), "src")
            .groupBy(col("dst").alias("node"), "degree", "label")
            .agg(greatest(gain, lit(0)).alias("gain"), F.count("*").alias("met"))
        )
        # If no label exceeds its expected count, pick the most frequent, not the lowest-volume one.
        return greatest_per_key(candidates, ["node"], ["gain", "met", "label"])

    def adopt(self, labels: DataFrame) -> DataFrame:
        volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
        source_labels = labels.select("node", "label").join(
            broadcast_or_materialize(volumes), "label"
        )
        selected = self._choose_in_blocks(source_labels)
        if self._hub_links is None:
            return selected
        return selected.unionByName(self._choose_for_hubs(source_labels))


class LabelPropagation:
    """Optimises bipartite modularity (Barber, 2007) by label propagation.

    Takes materialized, distinct ``(node, group)`` rows. Groups and nodes alternately adopt the
    neighbour label whose count most exceeds the count expected from its volume. This stops a hub
    from merging all communities, and never generates node pairs within a group. A higher
    ``resolution`` gives smaller communities.
    """

    def __init__(self, memberships: DataFrame, resolution: float):
        self._links = links = memberships.select("node", "group").dropna()
        num_links = links.count()
        self._of_groups, self._of_nodes = (
            _PropagationStep(
                links.select(*endpoints).toDF("src", "dst"),
                num_links,
                resolution / max(num_links, 1),
            )
            for endpoints in (("node", "group"), ("group", "node"))
        )

    def step(self, labels: DataFrame) -> DataFrame:
        """Update the groups, then the nodes, and return the materialized node labels."""
        group_labels = materialized(self._of_groups.adopt)(labels)
        node_labels = materialized(self._of_nodes.adopt)(group_labels)
        release(group_labels)
        return node_labels

    @staticmethod
    def quality(labels: DataFrame) -> tuple:
        """Return a step's intra-community link counts as ``(excess over expected, total)``."""
        # Sum as decimals so the total does not depend on the order of addition.
        totals = labels.agg(
            F.sum(col("gain").cast("decimal(28, 6)")), F.sum("met")
        ).first()
        return tuple(total or 0 for total in totals)

    def settle(self) -> DataFrame:
        """Start with a unique label per node and iterate until the quality stops improving."""
        nodes = materialize(
            self._links.groupBy("node").agg(F.count("*").alias("degree"))
        )
        with self._of_groups.blocks.in_place(), self._of_nodes.blocks.in_place():
            labels = self.step(nodes.withColumn("label", col("node")))
            best_quality = self.quality(labels)
            while (
                new_quality := self.quality(new_labels := self.step(labels))
            ) > best_quality:
                release(labels)
                labels, best_quality = new_labels, new_quality
        return labels


@materialized
def communities(memberships: DataFrame, resolution: float = 3.0) -> DataFrame:
    """Assign each ``node`` a community ``label`` using :class:`LabelPropagation`."""
    return LabelPropagation(memberships, resolution).settle().select("node", "label")

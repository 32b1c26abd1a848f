"""Breadth-first search over nodes that are connected by sharing a group.

The search traverses the bipartite node-group graph, so group members are never joined pairwise. A
few BFS layers cover the well-connected core. The remainder consists of long chains, which would
cost one job per hop, so they are contracted: each round replaces a subset of the low-degree
vertices with weighted shortcuts between their neighbours. The remaining graph is searched, and the
contracted vertices get their distances in reverse order. A chain takes O(log n) rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from reelmill.operators.graph import symmetrize_edges
from reelmill.operators.joins import union_all
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.scratch import materialize, materialized, release

LAYERS_BEFORE_CONTRACTION = 12
# Maximum degree of a contracted vertex, which bounds the number of shortcuts it creates.
THIN_DEGREE = 16


def _keep_shortest_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("src", "dst").agg(F.min("length").alias("length")))


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract an independent set of low-degree vertices.

    Returns their adjacency lists (``ways``) and the remaining edges, including shortcuts.
    """
    priority = struct("count", xxhash64("src", lit(seed)), "src").alias("priority")
    degrees = edges.groupBy("src").count()
    candidates = materialize(
        degrees.filter(col("count") <= THIN_DEGREE).select("src", priority)
    )
    contracted = materialize(
        edges.join(candidates.toDF("dst", "rival"), "dst", "left")
        .join(candidates, "src")
        .groupBy("src")
        .agg(
            collect_list(struct("dst", "length")).alias("ways"),
            count_if(col("rival") < col("priority")).alias("ahead"),
        )
        .filter("ahead = 0")
    )
    shortcuts = (
        contracted.select(explode("ways").alias("a"), explode("ways").alias("b"))
        .filter("a.dst IS NOT NULL AND NOT a.dst <=> b.dst")
        .selectExpr("a.dst AS src", "b.dst", "a.length + b.length AS length")
    )
    unaffected_edges = edges.join(contracted, "src", "anti").join(
        contracted.selectExpr("src AS dst"), "dst", "anti"
    )
    remaining_edges = _keep_shortest_edges(unaffected_edges.unionByName(shortcuts))
    release(candidates, edges)
    return contracted, remaining_edges


def _relax_edges(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Compute the minimum ``distance`` per ``src``, directly or via a neighbour in ``distances``."""
    paths = edges.join(distances.toDF("dst", "onward"), "dst", "left")
    min_distance = F.min(col("length") + coalesce("onward", lit(0))).alias("distance")
    return materialize(
        paths.filter("dst IS NULL OR onward IS NOT NULL")
        .groupBy("src")
        .agg(min_distance)
    )


def _compute_weighted_distances(edges: DataFrame) -> DataFrame:
    """Compute distances over symmetric ``(src, dst, length)`` edges. A null ``dst`` is the goal."""
    edges, levels = _keep_shortest_edges(edges), []
    for seed in count():
        contracted, edges = _contract(edges, seed)
        if contracted.isEmpty():
            break
        levels.append(contracted.select("src", inline("ways")))
    distances = edges.selectExpr("src", "length AS distance").limit(0)
    converged = False
    while not converged:
        previous = distances
        distances = _relax_edges(edges, distances)
        converged = distances.exceptAll(previous).isEmpty()
        release(previous)
    for level in reversed(levels):
        distances = distances.unionByName(_relax_edges(level, distances))
    return distances


def _expand_frontier(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Compute distances for ``frontier`` and all nodes beyond it. A hop is two bipartite edges."""
    node, group = (
        struct(lit(side == "node").alias("is_node"), col(side).alias("id"))
        for side in ("node", "group")
    )
    edges = memberships.select(
        node.alias("src"), group.alias("dst"), lit(1).alias("length")
    )
    terminal_edges = frontier.select(
        node.alias("src"), (2 * col("distance")).alias("length")
    )
    distances = _compute_weighted_distances(
        union_all([symmetrize_edges(edges), terminal_edges])
    )
    return distances.filter("src.is_node").selectExpr(
        "src.id AS node", "int(distance / 2) AS distance"
    )


@materialized
def hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its hop ``distance`` from ``sources``.

    ``memberships`` defines the graph as ``(node, group)`` rows.
    """
    layers = [materialize(sources.select("node", lit(0).alias("distance")))]
    for distance in range(1, LAYERS_BEFORE_CONTRACTION + 1):
        groups = broadcast_or_materialize(
            memberships.join(layers[-1], "node", "semi").select("group").distinct()
        )
        neighbours = memberships.join(groups, "group", "semi").select("node").distinct()
        # The graph is undirected, so any visited neighbour is in one of the last two layers.
        unvisited = neighbours.join(union_all(layers[-2:]), "node", "anti")
        layers.append(materialize(unvisited.withColumn("distance", lit(distance))))
        if layers[-1].isEmpty():
            return union_all(layers)
    visited = union_all(layers[:-1])
    return visited.unionByName(
        _expand_frontier(memberships.join(visited, "node", "anti"), layers[-1])
    )

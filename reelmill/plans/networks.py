"""Graph analytics over film casts and rental sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from reelmill.operators import graph
from reelmill.operators.distances import hop_distances
from reelmill.operators.ordered import max_before, with_running_aggregates
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.plans import facts
from reelmill.scratch import materialize
from reelmill.sources.landed import TableCatalog


def rental_sequence(tables: TableCatalog) -> DataFrame:
    """Return each rental that has a date, customer and film, with the customer's previous film."""
    rentals = facts.loans(tables, "inventory_id", "customer_id", "rental_date").dropna()
    order_by = ["rental_date", "rental_id"]
    return with_running_aggregates(
        facts.with_film(rentals, tables).drop("inventory_id"),
        ["customer_id"],
        order_by,
        previous=max_before(struct(*order_by, "film_id")),
    ).select("customer_id", "film_id", col("previous.film_id").alias("previous_film"))


def build_transition_edges(sequence: DataFrame) -> DataFrame:
    """Build edges from each film to the next one rented, weighted by count, without self-loops."""
    return (
        sequence.filter("previous_film != film_id")
        .groupBy(col("previous_film").alias("src"), col("film_id").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def film_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each film's PageRank over the rental transition graph."""
    sequence = rental_sequence(TableCatalog.in_folder(spark, data_dir))
    films = sequence.select(col("film_id").alias("node")).distinct()
    return graph.pagerank(films, build_transition_edges(sequence), iterations).toDF(
        "film_id", "score"
    )


def _with_group_id_and_size(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the group's minimum node id and size to each node. Unlabelled nodes are singletons."""
    members = materialize(
        nodes.join(labels, "node", "left").selectExpr(
            "node", "coalesce(label, node) AS label"
        )
    )
    group_stats = members.groupBy("label").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return members.join(broadcast_or_materialize(group_stats), "label").select(
        "node", "lowest", "size"
    )


def _get_cast_memberships(tables: TableCatalog) -> DataFrame:
    return materialize(
        facts.roles(tables).selectExpr("actor_id AS node", "film_id AS group")
    )


def cast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of actors who share films, identified by their minimum actor id."""
    tables = TableCatalog.in_folder(spark, data_dir)
    actors = tables["actor"].selectExpr("actor_id AS node")
    components = _with_group_id_and_size(
        actors, graph.group_components(_get_cast_memberships(tables))
    )
    return components.toDF("actor_id", "component_id", "component_size")


def actor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films."""
    tables = TableCatalog.in_folder(spark, data_dir)
    actors = tables["actor"].select(col("actor_id").alias("node"))
    memberships = _get_cast_memberships(tables)
    film_counts = actors.join(memberships.groupBy("node").count(), "node", "left")
    source_actor = materialize(
        film_counts.orderBy(desc("count"), "node").limit(1).select("node")
    )
    return actors.join(hop_distances(memberships, source_actor), "node", "left").select(
        col("node").alias("actor_id"),
        source_actor.scalar().alias("source_actor_id"),
        "distance",
    )


def film_communities(
    spark: SparkSession, data_dir: str, resolution: float = 3.0
) -> DataFrame:
    """Detect communities of films that share customers, identified by their minimum film id.

    Uses all rentals with a non-null customer id. A higher ``resolution`` gives smaller communities.
    """
    memberships = materialize(
        facts.customer_film_pairs(TableCatalog.in_folder(spark, data_dir)).toDF(
            "group", "node"
        )
    )
    films = memberships.select("node").distinct()
    communities = _with_group_id_and_size(
        films, graph.communities(memberships, resolution)
    )
    return communities.toDF("film_id", "community_id", "community_size")

"""Additional film recommenders based on actors, stock, co-rentals and customer similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from reelmill.operators.itemsets import find_frequent_itemsets
from reelmill.operators.overlap import top_neighbours, top_overlaps
from reelmill.operators.ranking import first_per_key, greatest_per_key
from reelmill.operators.similarity import find_similar_pairs
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.operators.unseen import top_k_unseen, popularity_sort_key, rank_lists
from reelmill.plans import facts
from reelmill.scratch import materialize
from reelmill.sources.landed import TableCatalog


def actor_recommendations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Recommend ``k`` popular unwatched films featuring each customer's most-rented actor."""
    tables = TableCatalog.in_folder(spark, data_dir)
    watched = materialize(facts.loan_counts(tables))
    popularity = watched.groupBy("film_id").agg(F.sum("rentals").alias("film_rentals"))
    films = tables["film"].select("film_id", "title").join(popularity, "film_id")
    roles = materialize(
        facts.roles(tables).join(broadcast_or_materialize(films), "film_id")
    )
    top_actors = top_overlaps(
        watched.dropna().toDF("item", "member", "weight"),
        roles.selectExpr("actor_id AS other", "film_id AS member"),
        k=1,
    )
    # A customer's rental count for an actor is an upper bound on that actor's films they have seen.
    requests = top_actors.selectExpr(
        "item AS customer_id",
        "other AS actor_id",
        "shared AS actor_rentals",
        f"shared + {k} AS depth",
    )
    ranked_films = rank_lists(
        roles, ["actor_id"], popularity_sort_key("film_rentals", "title", "film_id")
    )
    return (
        top_k_unseen(requests, ranked_films, watched, ["actor_id"], k)
        .join(tables["actor"], "actor_id")
        .select(
            "customer_id",
            "actor_id",
            "first_name",
            "last_name",
            "actor_rentals",
            "film_id",
            "title",
            "film_rentals",
            "reco_rank",
        )
    )


def _get_home_stores(tables: TableCatalog) -> DataFrame:
    """Return the store whose inventory each customer rented most often."""
    rental_counts = (
        facts.loans(tables, "inventory_id", "customer_id")
        .join(tables["inventory"].select("inventory_id", "store_id"), "inventory_id")
        .dropna()
        .groupBy("customer_id", "store_id")
        .count()
    )
    return first_per_key(
        rental_counts, ["customer_id"], [desc("count"), "store_id"]
    ).drop("count")


def _get_available_stock(tables: TableCatalog) -> DataFrame:
    """Count copies per store and film, excluding those whose latest rental is still open."""
    rentals = tables["rental"].filter("inventory_id IS NOT NULL")
    latest_rentals = greatest_per_key(
        rentals, ["inventory_id"], ["rental_date", "rental_id"]
    )
    return (
        tables["inventory"]
        .dropna(subset=["store_id", "film_id"])
        .join(latest_rentals.filter("return_date IS NULL"), "inventory_id", "anti")
        .groupBy("store_id", "film_id")
        .agg(count("*").alias("shelf_copies"))
    )


def in_stock_recommendations(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Recommend ``k`` unwatched films from each customer's top category.

    Only films in stock at the customer's home store are considered.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    history = materialize(facts.history(tables))
    films = materialize(facts.film_popularity(tables, history))
    requests = (
        facts.ranked_categories(history, films, (count("*") + k).alias("depth"))
        .filter("category_rank = 1")
        .join(_get_home_stores(tables), "customer_id")
        .select("customer_id", "store_id", "category_name", "depth")
    )
    list_keys = ["store_id", "category_name"]
    sort_key = popularity_sort_key("rental_counts", "title", "film_id")
    ranked_films = rank_lists(
        _get_available_stock(tables).join(films, "film_id"), list_keys, sort_key
    )
    return top_k_unseen(requests, ranked_films, history, list_keys, k).select(
        "customer_id",
        *list_keys,
        "film_id",
        "title",
        "rental_counts",
        "shelf_copies",
        "reco_rank",
    )


def cold_start_similar_films(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Match each unrented film to the ``k`` rented films with the largest cast overlap.

    Popularity ranking never recommends unrented films; these matches provide a way to surface them.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    rental_counts = facts.rentals_per_film(facts.loans(tables, "inventory_id"), tables)
    films = broadcast_or_materialize(
        tables["film"].select("film_id").join(rental_counts, "film_id", "left")
    )
    film_actors = tables["film_actor"].select("film_id", "actor_id").dropna().distinct()
    casts = materialize(film_actors.join(films, "film_id"))
    unrented = casts.filter("rental_rows IS NULL").selectExpr(
        "film_id AS item", "actor_id AS member", "1 AS weight"
    )
    candidates = casts.filter("rental_rows IS NOT NULL").selectExpr(
        "struct(-rental_rows AS fewer_rentals, film_id) AS other", "actor_id AS member"
    )
    return top_overlaps(unrented, candidates, k).selectExpr(
        "item AS film_id",
        "other.film_id AS similar_film_id",
        "shared AS shared_actors",
        "-other.fewer_rentals AS similar_rentals",
        "rank AS similar_rank",
    )


def also_rented_films(
    spark: SparkSession, data_dir: str, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each film's top ``k`` co-rented films, ranked by the number of shared customers."""
    interactions = materialize(
        facts.customer_film_pairs(TableCatalog.in_folder(spark, data_dir)).toDF(
            "member", "item"
        )
    )
    customer_counts = broadcast_or_materialize(interactions.groupBy("item").count())
    return (
        top_neighbours(interactions, k, min_shared)
        .join(customer_counts.toDF("item", "size"), "item")
        .join(customer_counts.toDF("other", "other_size"), "other")
        .selectExpr(
            "item AS film_id",
            "other AS other_film_id",
            "shared AS shared_customers",
            "shared / sqrt(double(size) * other_size) AS cosine",
            "rank AS neighbour_rank",
        )
    )


def approx_similar_customers(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_films: int = 5
) -> DataFrame:
    """Find customer pairs whose watch histories meet the Jaccard similarity ``threshold``.

    Inexpensive filters generate candidates with no false negatives, and each is verified exactly.
    """
    histories = facts.customer_film_pairs(TableCatalog.in_folder(spark, data_dir)).toDF(
        "item", "member"
    )
    pairs = find_similar_pairs(materialize(histories), threshold, min_films)
    return pairs.toDF("customer_id", "other_customer_id", "shared_films", "jaccard")


def frequent_film_bundles(
    spark: SparkSession, data_dir: str, min_checkouts: int = 3
) -> DataFrame:
    """Find frequent itemsets of two or more films rented in the same checkout.

    A checkout is a group of rentals with the same customer, staff member and timestamp.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    checkout_keys = ["customer_id", "staff_id", "rental_date"]
    rentals = facts.with_film(tables["rental"].dropna(subset=checkout_keys), tables)
    baskets = rentals.select(
        struct(*checkout_keys).alias("basket"), col("film_id").alias("item")
    )
    return find_frequent_itemsets(
        materialize(baskets.distinct()), min_checkouts
    ).selectExpr(
        "array_join(cast(items AS array<string>), ',') AS film_ids",
        "size(items) AS bundle_size",
        "support AS checkouts",
    )

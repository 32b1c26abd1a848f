"""Recommend popular unwatched films in the categories each customer rents from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, min_by, struct

from reelmill.functions.times import timestamp_ntz_literal
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.operators.unseen import (
    top_k_unseen,
    popularity_sort_key,
    rank_lists,
    search_depth,
)
from reelmill.plans import facts
from reelmill.schema import CATEGORY, FILM, FILM_CATEGORY, INVENTORY, RENTAL
from reelmill.scratch import materialize, scratch_scope
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.landed import TableCatalog

RECOMMENDER_INPUTS = (RENTAL, INVENTORY, FILM, FILM_CATEGORY, CATEGORY)
TABLE = "category_recommendations_ranked"
COLUMNS = (
    "customer_id",
    "category_name",
    "category_rank",
    "film_id",
    "title",
    "rental_counts",
    "reco_rank",
)
FILMS_PER_CATEGORY = 3
BACKTEST_START = dt.date(2024, 10, 1)


class CategoryRecommender:
    """Ranks each category's films by popularity and selects each customer's top unwatched films.

    Rentals are read once, at construction.
    """

    def __init__(
        self, tables: TableCatalog, films_per_category: int = FILMS_PER_CATEGORY
    ):
        self.films_per_category = films_per_category
        self.history = materialize(facts.history(tables))
        self.lists = rank_lists(
            facts.film_popularity(tables, self.history),
            ["category_name"],
            popularity_sort_key("rental_counts", "title"),
        )

    def customer_categories(self) -> DataFrame:
        """Return each customer's categories with count, latest date, rank and search depth."""
        depth = search_depth(self.films_per_category)
        return facts.ranked_categories(self.history, self.lists, depth)

    def films_for(self, categories: DataFrame) -> DataFrame:
        """Return recommendations for the given rows of :meth:`customer_categories`."""
        requests = categories.select(
            "customer_id", "category_name", "category_rank", "depth"
        )
        return top_k_unseen(
            requests,
            self.lists,
            self.history,
            ["category_name"],
            self.films_per_category,
        ).select(*COLUMNS)


def recommend(
    tables: TableCatalog,
    films_per_category: int = FILMS_PER_CATEGORY,
    top_categories: int | None = None,
) -> DataFrame:
    """Return the most popular unwatched films in each category a customer has rented from.

    Films with the same popularity and title share a ``reco_rank``, so ties produce extra rows.
    Films with no rentals are never recommended, and the null category yields no recommendations.
    ``top_categories`` limits the result to each customer's top N categories.
    """
    recommender = CategoryRecommender(tables, films_per_category)
    categories = recommender.customer_categories()
    if top_categories is not None:
        categories = categories.filter(col("category_rank") <= top_categories)
    return recommender.films_for(categories)


@scratch_scope()
def store_recommendations(tables: TableCatalog, warehouse: Warehouse) -> DataFrame:
    """Replace the recommendations table and return its rows."""
    return warehouse.snapshot_table(TABLE).replace(recommend(tables))


def load_or_build_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Read the recommendations table from ``out_dir``, building it first if it does not exist."""
    table = Warehouse(spark, out_dir).snapshot_table(TABLE)
    return (
        table.read()
        if table.version()
        else category_recommendations(spark, data_dir, out_dir)
    )


def category_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the top three unwatched films for every customer and category they rent from."""
    return store_recommendations(
        TableCatalog.in_folder(spark, data_dir), Warehouse(spark, out_dir)
    )


@scratch_scope()
def top_two_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the top three unwatched films in each of a customer's top two categories."""
    recommendations = recommend(
        TableCatalog.in_folder(spark, data_dir), top_categories=2
    )
    return (
        Warehouse(spark, out_dir)
        .snapshot_table("top_two_recommendations")
        .replace(recommendations)
    )


def recommendations_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rows: int = 10
) -> DataFrame:
    """Return the first rows of the stored recommendations in a deterministic order."""
    sort_keys = (asc_nulls_last("customer_id"), "category_rank", "reco_rank", "film_id")
    return (
        load_or_build_recommendations(spark, data_dir, out_dir)
        .orderBy(*sort_keys)
        .limit(rows)
    )


def unwatched_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unwatched candidate films for each customer in each of their categories.

    Watched films are a subset of the category's candidates, so subtracting the counts is enough.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    watched = materialize(facts.history(tables).select("customer_id", "film_id"))
    candidates = broadcast_or_materialize(
        facts.film_categories(tables)
        .join(tables["film"], "film_id", "semi")
        .join(watched.select("film_id").distinct(), "film_id")
    )
    candidate_counts = candidates.groupBy("category_name").agg(
        count("*").alias("candidate_films")
    )
    return (
        watched.join(candidates, "film_id")
        .groupBy("customer_id", "category_name")
        .agg(count("customer_id").alias("watched"))
        .join(broadcast_or_materialize(candidate_counts), "category_name")
        .selectExpr(
            "customer_id",
            "category_name",
            "candidate_films",
            "candidate_films - watched AS unwatched_films",
        )
    )


def recommendation_backtest(
    spark: SparkSession, data_dir: str, start: dt.date = BACKTEST_START
) -> DataFrame:
    """Backtest recommendations built from rentals before ``start`` against subsequent rentals.

    Returns the hit rate per category rank and recommendation rank.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    is_training = col("rental_date") < timestamp_ntz_literal(start)
    recommendations = recommend(
        tables.replacing(rental=tables["rental"].filter(is_training))
    )
    holdout_pairs = facts.customer_film_pairs(
        tables.replacing(rental=tables["rental"].filter(~is_training))
    )
    return (
        recommendations.filter("customer_id IS NOT NULL")
        .join(
            holdout_pairs.withColumn("hit", lit(True)),
            ["customer_id", "film_id"],
            "left",
        )
        .groupBy("category_rank", "reco_rank")
        .agg(count("*").alias("recommendations"), count("hit").alias("hits"))
        .withColumn("hit_rate", col("hits") / col("recommendations"))
    )


def recommendation_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each category's catalog coverage and its top film's share of recommendations."""
    tables = TableCatalog.in_folder(spark, data_dir)
    catalog_counts = (
        facts.film_categories(tables)
        .join(tables["film"], "film_id", "semi")
        .groupBy("category_name")
        .agg(count("*").alias("catalog_films"))
    )
    exposure = (
        load_or_build_recommendations(spark, data_dir, out_dir)
        .groupBy("category_name", "film_id")
        .agg(count("*").alias("times"))
        .groupBy("category_name")
        .agg(
            F.sum("times").alias("recommendations"),
            count("*").alias("recommended_films"),
            min_by("film_id", struct(-col("times"), "film_id")).alias("top_film_id"),
            (F.max("times") / F.sum("times")).alias("top_film_share"),
        )
    )
    return (
        catalog_counts.join(exposure, "category_name", "left")
        .fillna(0, ["recommendations", "recommended_films"])
        .selectExpr(
            "category_name",
            "catalog_films",
            "recommendations",
            "recommended_films",
            "recommended_films / catalog_films AS coverage",
            "top_film_id",
            "top_film_share",
        )
    )

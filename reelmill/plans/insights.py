"""Compare each customer's rentals in their top categories with those of other customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from reelmill.operators.joins import union_all
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.plans import facts
from reelmill.plans.recommendations import CategoryRecommender
from reelmill.scratch import materialize, scratch_scope
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.landed import TableCatalog

_REPORT_COLUMNS = (
    "first_category",
    "first_count",
    "average_comparison",
    "top_percent",
    "first_films",
    "second_category",
    "second_count",
    "second_percentage",
    "second_films",
)


def compute_peer_stats(counts: DataFrame) -> DataFrame:
    """Compute the difference from the mean and top-percent rank per category and rental count.

    Customers with equal counts tie, so the window runs over a histogram of the counts rather than
    over a category's customers. ``n`` facts yield fewer than ``sqrt(2 n)`` distinct counts.
    """
    histogram = counts.groupBy("category_name", "rental_count").agg(
        count("*").alias("peers")
    )
    category_window = Window.partitionBy("category_name")
    cumulative_customers = F.sum("peers").over(
        category_window.orderBy(desc("rental_count"))
    )
    return histogram.withColumns(
        {
            "customers": F.sum("peers").over(category_window),
            "total": F.sum(col("peers") * col("rental_count")).over(category_window),
            "place": cumulative_customers - col("peers") + 1,
        }
    ).selectExpr(
        "category_name",
        "rental_count",
        "(cast(rental_count AS double) * customers - total) / customers AS average_comparison",
        "(100 * place + customers - 1) div customers AS top_percent",
    )


def first_category_insights(ranked: DataFrame) -> DataFrame:
    """Join each customer's top-ranked category count to its :func:`compute_peer_stats` row."""
    # A struct join key is null-safe: null fields compare equal, so the null category also matches.
    join_key = struct("category_name", "rental_count").alias("level")
    peer_stats = broadcast_or_materialize(
        compute_peer_stats(ranked).select(join_key, "average_comparison", "top_percent")
    )
    top_categories = ranked.filter("category_rank = 1").select("customer_id", join_key)
    return top_categories.join(peer_stats, "level").select(
        "customer_id", "level.*", "average_comparison", "top_percent"
    )


def _with_total(counts: DataFrame) -> DataFrame:
    total = F.sum("rental_count").over(Window.partitionBy("customer_id"))
    percentage = 100 * col("rental_count") / col("total_count")
    return counts.withColumn("total_count", total).withColumn(
        "total_percentage", percentage
    )


def _ranked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = facts.category_counts(TableCatalog.in_folder(spark, data_dir))
    return counts.withColumn("category_rank", facts.category_rank()).drop(
        "latest_rental_date"
    )


def customer_total_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total fact count and number of categories per customer."""
    return (
        facts.category_counts(TableCatalog.in_folder(spark, data_dir))
        .groupBy("customer_id")
        .agg(
            F.sum("rental_count").alias("total_count"),
            count("*").alias("category_count"),
        )
    )


def average_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's average fact count over the customers who rent from it."""
    return (
        facts.category_counts(TableCatalog.in_folder(spark, data_dir))
        .groupBy("category_name")
        .agg(count("*").alias("customers"), F.sum("rental_count").alias("rental_count"))
        .withColumn("average_count", col("rental_count") / col("customers"))
    )


def top_category_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer with all others who rent from their top category."""
    return first_category_insights(materialize(_ranked_counts(spark, data_dir)))


def second_category_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's second-ranked category and its percentage of their total rentals."""
    ranked = _with_total(_ranked_counts(spark, data_dir))
    return ranked.filter("category_rank = 2").drop("category_rank")


def _film_list(category_rank: int) -> Column:
    recommendation = when(
        col("category_rank") == category_rank, struct("reco_rank", "film_id")
    )
    film_ids = sort_array(collect_list(recommendation))["film_id"].cast("array<string>")
    return nullif(array_join(film_ids, ","), lit(""))


@scratch_scope()
def customer_insight_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per customer with their top two categories, peer stats and recommendations."""
    recommender = CategoryRecommender(TableCatalog.in_folder(spark, data_dir))
    ranked = materialize(
        _with_total(recommender.customer_categories().drop("latest_rental_date"))
    )
    first_categories = first_category_insights(ranked).withColumnsRenamed(
        {"category_name": "first_category", "rental_count": "first_count"}
    )
    second_categories = ranked.filter("category_rank = 2").selectExpr(
        "customer_id",
        "category_name AS second_category",
        "rental_count AS second_count",
        "total_percentage AS second_percentage",
    )
    recommendations = (
        recommender.films_for(ranked.filter("category_rank <= 2"))
        .groupBy("customer_id")
        .agg(_film_list(1).alias("first_films"), _film_list(2).alias("second_films"))
    )
    # Each input has at most one row per customer. Unlike a join, grouping keeps the null customer.
    report = (
        union_all([first_categories, second_categories, recommendations])
        .groupBy("customer_id")
        .agg(*(F.max(column).alias(column) for column in _REPORT_COLUMNS))
    )
    return (
        Warehouse(spark, out_dir)
        .snapshot_table("customer_insight_report")
        .replace(report)
    )

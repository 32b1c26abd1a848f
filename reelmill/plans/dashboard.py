"""Aggregate the recommendations table for the two dashboard charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.metrics import aggregate_metrics
from reelmill.plans.recommendations import load_or_build_recommendations

# Maximum number of bars shown in the chart.
BAR_ROW_LIMIT = 10_000


def category_pie(recommendations: DataFrame) -> DataFrame:
    """Sum ``category_rank`` per category to size the pie chart slices."""
    metrics = {"sum_category_rank": F.sum("category_rank")}
    return aggregate_metrics(recommendations, ["category_name"], metrics)


def rank_bar(recommendations: DataFrame) -> DataFrame:
    """Return one bar per category rank, ordered by the total rentals of its recommended films."""
    metrics = {
        "sum_category_rank": F.sum("category_rank"),
        "sum_rental_counts": F.sum("rental_counts"),
    }
    return aggregate_metrics(
        recommendations,
        ["category_rank"],
        metrics,
        order_by="sum_rental_counts",
        limit=BAR_ROW_LIMIT,
        position="bar_position",
    )


def dashboard_category_pie(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the pie chart data from the stored recommendations."""
    return category_pie(load_or_build_recommendations(spark, data_dir, out_dir))


def dashboard_rank_bar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the bar chart data from the stored recommendations."""
    return rank_bar(load_or_build_recommendations(spark, data_dir, out_dir))

"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from reelmill.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    month_label,
)
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.plans import facts
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.landed import TableCatalog

# 2 ** 14 HyperLogLog registers: 16 kB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def _with_category(rentals: DataFrame, tables: TableCatalog) -> DataFrame:
    return facts.with_film(rentals, tables).join(
        broadcast_or_materialize(facts.film_categories(tables)), "film_id"
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category, by month and for ``all``, from monthly sketches."""
    overall = sketches.groupBy("category_name", lit("all").alias("period")).agg(
        hll_union_agg("sketch").alias("sketch")
    )
    estimate = hll_sketch_estimate("sketch").alias("approx_customers")
    return sketches.unionByName(overall).select("category_name", "period", estimate)


def approx_category_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch per category and month, and estimate distinct customer counts."""
    tables = TableCatalog.in_folder(spark, data_dir)
    monthly_sketches = (
        _with_category(
            tables["rental"].dropna(subset=["customer_id", "rental_date"]), tables
        )
        .groupBy("category_name", month_label("rental_date").alias("period"))
        .agg(hll_sketch_agg("customer_id", _HLL_BITS).alias("sketch"))
    )
    table = Warehouse(spark, out_dir).snapshot_table("category_audience_sketches")
    return estimate_distinct_customers(table.replace(monthly_sketches))


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile loan duration per category, in seconds."""
    tables = TableCatalog.in_folder(spark, data_dir)
    loans = facts.loans(tables, "inventory_id", "rental_date", "return_date")
    loan_seconds = floor_div(
        epoch_micros("return_date") - epoch_micros("rental_date"), MICROS_PER_SECOND
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        loan_seconds, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        _with_category(loans.filter("return_date >= rental_date"), tables)
        .groupBy("category_name")
        .agg(
            count("*").alias("loans"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the customers and films that have at least ``share`` of all rental rows, in one pass.

    A frequent-items sketch tracking ``m`` values has a count error below ``3.5 / m`` of the rows.
    Here that is less than ``share / 4``, so a threshold of ``0.75 * share`` keeps every true heavy
    hitter and excludes anything below ``share / 2``.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    sketches = (
        tables["rental"]
        .join(
            tables["inventory"].select("inventory_id", "film_id"),
            "inventory_id",
            "left",
        )
        .selectExpr(
            "count(*) AS total",
            f"approx_top_k(customer_id, {top_k}, {max_items_tracked}) AS customer",
            f"approx_top_k(film_id, {top_k}, {max_items_tracked}) AS film",
        )
    )
    return (
        sketches.unpivot("total", ["customer", "film"], "dimension", "top")
        .select("total", "dimension", inline("top"))
        .filter(col("item").isNotNull() & (col("count") >= 0.75 * share * col("total")))
        .selectExpr("dimension", "item AS entity_id", "count AS approx_rows")
    )

"""Store operations reports: revenue, inventory, and open, overdue and double-booked loans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping_id,
    least,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from reelmill.functions.times import (
    MICROS_PER_DAY,
    SECONDS_PER_DAY,
    epoch_micros,
    epoch_seconds,
    floor_div,
    from_epoch_micros,
    timestamp_ntz_literal,
    period_start,
)
from reelmill.operators.intervals import covered_length, find_overlapping_pairs
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.plans import facts
from reelmill.scratch import materialize
from reelmill.sources.landed import TableCatalog

# Reporting period covered by the landed tables.
FIRST_DAY = dt.date(2023, 1, 1)
LAST_DAY = dt.date(2024, 12, 31)
REPORT_TIME = dt.datetime(2025, 1, 1)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rentals, customers and revenue by month, store and category, with subtotals.

    ``detail_level`` is the number of dimensions a row is grouped by. A rental counts in each of
    its film's categories but only once in a subtotal, so subtotals are aggregated separately.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    loans = facts.loans(tables, "inventory_id", "customer_id", "rental_date")
    priced_loans = materialize(
        facts.with_film(loans, tables, "store_id")
        .join(tables["film"].select("film_id", "rental_rate"), "film_id")
        .select(
            period_start("rental_date", "month").alias("rental_month"),
            "store_id",
            "film_id",
            "customer_id",
            "rental_rate",
        )
    )
    metrics = (
        count("*").alias("rentals"),
        count_distinct("customer_id").alias("customers"),
        coalesce(F.sum("rental_rate"), lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    details = (
        priced_loans.join(
            broadcast_or_materialize(facts.film_categories(tables)), "film_id", "left"
        )
        .groupBy(
            lit(3).alias("detail_level"), "rental_month", "store_id", "category_name"
        )
        .agg(*metrics)
    )
    detail_level = (2 - bit_count(grouping_id())).alias("detail_level")
    subtotals = priced_loans.rollup("rental_month", "store_id").agg(
        detail_level, *metrics
    )
    return details.unionByName(subtotals, allowMissingColumns=True)


def overdue_rentals(
    spark: SparkSession, data_dir: str, report_time: dt.datetime = REPORT_TIME
) -> DataFrame:
    """List late returns and overdue loans, with the replacement cost of unreturned copies."""
    tables = TableCatalog.in_folder(spark, data_dir)
    rental_terms = tables["film"].select(
        "film_id", "rental_duration", "replacement_cost"
    )
    as_of = timestamp_ntz_literal(report_time)
    loan_days = -floor_div(
        epoch_micros("rental_date") - epoch_micros("loan_end"), MICROS_PER_DAY
    )
    value_at_risk = when(col("still_out"), col("replacement_cost")).otherwise(0)
    return (
        facts.with_film(tables["rental"], tables)
        .join(rental_terms, "film_id")
        .withColumn(
            "still_out", col("return_date").isNull() | (col("return_date") > as_of)
        )
        .withColumn("loan_end", least("return_date", as_of))
        .withColumn("days_late", loan_days - col("rental_duration"))
        .filter("days_late > 0")
        .select(
            "rental_id",
            "customer_id",
            "film_id",
            (col("rental_date") + make_dt_interval("rental_duration")).alias(
                "due_date"
            ),
            "still_out",
            "days_late",
            value_at_risk.cast("decimal(10,2)").alias("value_at_risk"),
        )
        .dropDuplicates(["rental_id"])
    )


def double_booked_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pair of returned loans of the same copy whose rental periods overlap."""
    tables = TableCatalog.in_folder(spark, data_dir)
    loans = facts.loans(tables, "inventory_id", "rental_date", "return_date").dropna()
    intervals = loans.select(
        "inventory_id",
        col("rental_id").alias("id"),
        epoch_micros("rental_date").alias("start"),
        epoch_micros("return_date").alias("end"),
    )
    return find_overlapping_pairs(intervals, "inventory_id").select(
        "inventory_id",
        least("first.id", "second.id").alias("rental_id"),
        greatest("first.id", "second.id").alias("other_rental_id"),
        from_epoch_micros(col("second.start")).alias("overlap_start"),
        from_epoch_micros(least("first.end", "second.end")).alias("overlap_end"),
    )


def stock_utilization(
    spark: SparkSession, data_dir: str, year: int = LAST_DAY.year
) -> DataFrame:
    """Compute the fraction of a year that copies were on loan, per store and film.

    Unreturned loans extend to the end of the year, and overlapping periods are counted once.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    start, end = (
        int(dt.datetime(y, 1, 1, tzinfo=dt.UTC).timestamp()) for y in (year, year + 1)
    )
    intervals = (
        tables["rental"]
        .dropna(subset=["inventory_id", "rental_date"])
        .select(
            "inventory_id",
            greatest(epoch_seconds("rental_date"), lit(start)).alias("start"),
            least(epoch_seconds("return_date"), lit(end)).alias("end"),
        )
    )
    time_on_loan = covered_length(
        intervals, "inventory_id", slice_length=30 * SECONDS_PER_DAY
    )
    return (
        tables["inventory"]
        .join(time_on_loan, "inventory_id", "left")
        .groupBy("store_id", "film_id")
        .agg(
            count("*").alias("copies"),
            count_if(col("covered").isNull()).alias("idle_copies"),
            coalesce(F.sum("covered"), lit(0)).alias("seconds_out"),
        )
        .withColumn("utilization", col("seconds_out") / (col("copies") * (end - start)))
    )


def daily_open_loans(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
) -> DataFrame:
    """Count daily checkouts, returns and open loans per store, including days with no activity."""
    tables = TableCatalog.in_folder(spark, data_dir)
    copies = tables["inventory"].select("inventory_id", "store_id").dropna()
    # Assign all events before first_day to the preceding day to form the opening balance.
    opening_day = lit(first_day - dt.timedelta(days=1))
    loan_events = (
        facts.loans(tables, "inventory_id", "rental_date", "return_date")
        .filter("rental_date <= coalesce(return_date, rental_date)")
        .join(copies, "inventory_id")
        .selectExpr(
            "store_id",
            "stack(2, rental_date, 1, 0, return_date, 0, 1) AS (at, out, back)",
        )
        .filter(col("at").cast("date") <= last_day)
        .select(
            "store_id",
            greatest(col("at").cast("date"), opening_day).alias("loan_day"),
            "out",
            "back",
        )
    )
    date_spine = (
        copies.select("store_id")
        .distinct()
        .withColumn("loan_day", explode(sequence(lit(first_day), lit(last_day))))
        .withColumns({"out": lit(0), "back": lit(0)})
    )
    running_window = Window.partitionBy("store_id").orderBy("loan_day")
    return (
        loan_events.unionByName(date_spine)
        .groupBy("store_id", "loan_day")
        .agg(F.sum("out").alias("checkouts"), F.sum("back").alias("returned"))
        .withColumn(
            "open_loans", F.sum(col("checkouts") - col("returned")).over(running_window)
        )
        .filter(col("loan_day") > opening_day)
    )

"""Customer behaviour analytics: cohort retention, RFM scores, category affinity and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    months_between,
    sort_array,
    struct,
    when,
)

from reelmill.functions.times import epoch_micros, period_start
from reelmill.operators.ordered import sum_before, with_running_aggregates
from reelmill.operators.ranking import first_per_key, top_k
from reelmill.plans import facts
from reelmill.scratch import materialize
from reelmill.sources.landed import TableCatalog


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first rental."""
    rentals = TableCatalog.in_folder(spark, data_dir)["rental"]
    activity = rentals.select(
        "customer_id", period_start("rental_date", "month").alias("month")
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.dropna()
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def _quantile_scores(
    df: DataFrame, measures: dict[str, Column], bands: int
) -> DataFrame:
    """Add an exact quantile score from 1 to ``bands`` for each integer measure.

    Scores are based on the fraction of rows with a strictly lower value. Only each band's lower
    bound is collected to the driver, and rows are scored by comparison with those bounds.
    """
    row_count = df.count()
    histogram = (
        df.select(*(value.alias(name) for name, value in measures.items()))
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    lower_bounds = (
        with_running_aggregates(
            histogram, ["measure"], ["value"], below=sum_before("count")
        )
        .groupBy(
            "measure",
            expr(f"int(1 + {bands} * below div {max(row_count, 1)}) AS score"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    scores = dict.fromkeys(measures, lit(1))
    for measure, score, bound in lower_bounds:
        scores[measure] = greatest(
            scores[measure], when(measures[measure] >= bound, score)
        )
    return df.withColumns(scores)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and spend (RFM) quintile scores, 1 to 5, for each customer."""
    tables = TableCatalog.in_folder(spark, data_dir)
    customers = materialize(
        facts.loans(tables, "customer_id", "rental_date", "inventory_id")
        .dropna(subset=["customer_id", "rental_date"])
        .join(
            tables["inventory"].select("inventory_id", "film_id"),
            "inventory_id",
            "left",
        )
        .join(tables["film"].select("film_id", "rental_rate"), "film_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("rental_date").alias("latest_rental_date"),
            count("*").alias("rentals"),
            coalesce(F.sum("rental_rate"), lit(0)).cast("decimal(20,2)").alias("spend"),
        )
    )
    measures = {
        "recency_score": epoch_micros("latest_rental_date"),
        "frequency_score": col("rentals"),
        "spend_score": (col("spend") * 100).cast("bigint"),
    }
    return _quantile_scores(customers, measures, bands=5)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared customer count, confidence and lift for each ordered pair of categories.

    Customers with the same category set are aggregated before pairs are generated. The size of each
    set is bounded by the small category table.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    category_sets = materialize(
        facts.weighted_facts(tables)
        .select("customer_id", "category_name")
        .dropna()
        .distinct()
        .groupBy("customer_id")
        .agg(sort_array(collect_list("category_name")).alias("categories"))
        .groupBy("categories")
        .agg(count("*").alias("customers"))
    )
    total_customers = category_sets.agg(F.sum("customers")).scalar()

    def count_customers(category_col: str) -> Column:
        # The maximum overlap is a category's self-pair, which counts all of its customers.
        return F.max("shared_customers").over(Window.partitionBy(category_col))

    return (
        category_sets.withColumn("category_name", explode("categories"))
        .withColumn("other_category", explode("categories"))
        .groupBy("category_name", "other_category")
        .agg(F.sum("customers").alias("shared_customers"))
        .withColumn(
            "confidence", col("shared_customers") / count_customers("category_name")
        )
        .withColumn(
            "lift",
            col("confidence") * total_customers / count_customers("other_category"),
        )
        .filter("category_name != other_category")
    )


def favourite_category_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers for each favourite-category transition between consecutive quarters."""
    tables = TableCatalog.in_folder(spark, data_dir)
    quarterly = (
        facts.weighted_facts(tables)
        .dropna(subset=["customer_id", "rental_date", "category_name"])
        .withColumn("quarter_start", period_start("rental_date", "quarter"))
        .groupBy("customer_id", "quarter_start", "category_name")
        .agg(F.sum("links").alias("facts"), F.max("rental_date").alias("latest"))
        # Each customer now has at most one row per quarter and category. Both windows reuse this
        # shuffle.
        .repartition("customer_id")
    )
    order_by = [desc("facts"), desc("latest"), "category_name"]
    previous_favourite = lag(struct("quarter_start", "category_name")).over(
        Window.partitionBy("customer_id").orderBy("quarter_start")
    )
    return (
        first_per_key(quarterly, ["customer_id", "quarter_start"], order_by)
        .withColumn("before", previous_favourite)
        .filter("add_months(before.quarter_start, 3) = quarter_start")
        .groupBy(
            "quarter_start",
            col("before.category_name").alias("from_category"),
            col("category_name").alias("to_category"),
        )
        .agg(count("*").alias("customers"))
    )


def trending_films(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` films per week and category by week-over-week increase in rentals."""
    tables = TableCatalog.in_folder(spark, data_dir)
    rentals = facts.with_film(
        facts.loans(tables, "inventory_id", "rental_date").dropna(), tables
    )
    window = Window.partitionBy("film_id").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(window)) == 7
    trending = (
        rentals.groupBy(
            "film_id", period_start("rental_date", "week").alias("week_start")
        )
        .agg(count("*").alias("rentals"))
        .withColumn(
            "previous_rentals",
            when(is_consecutive, lag("rentals").over(window)).otherwise(0),
        )
        .filter("rentals > previous_rentals")
        .join(facts.film_categories(tables), "film_id")
        .select("week_start", "category_name", "film_id", "rentals", "previous_rentals")
    )
    order_by = [col("previous_rentals") - col("rentals"), desc("rentals"), "film_id"]
    return top_k(trending, ["week_start", "category_name"], order_by, k, "trend_rank")

"""Base datasets shared by the analytics jobs.

A *fact* is one row of the inner join of rental, inventory, film, film_category and category.
Duplicate rows fan out, and a rental with no match in any one of these tables produces no facts.
Categories are identified by their exact name. Null names are grouped as one category, and null
customer ids as one customer.

Only :func:`rental_facts` returns individual facts. Everything else counts rentals and category
links separately and multiplies the counts, to avoid shuffling titles and names with the rentals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    row_number,
)

from reelmill.operators.sizing import broadcast_or_materialize, estimate_partitions
from reelmill.sources.landed import TableCatalog


def loans(tables: TableCatalog, *columns: str) -> DataFrame:
    """Return deduplicated rentals with the given columns. Rows sharing an id are duplicates."""
    return tables["rental"].select("rental_id", *columns).distinct()


def with_film(
    rentals: DataFrame, tables: TableCatalog, *inventory_columns: str
) -> DataFrame:
    """Add ``film_id`` from inventory, dropping unmatched rentals and those with a null film id."""
    inventory = tables["inventory"].filter("film_id IS NOT NULL")
    return rentals.join(
        inventory.select("inventory_id", "film_id", *inventory_columns), "inventory_id"
    )


def rentals_per_film(rentals: DataFrame, tables: TableCatalog) -> DataFrame:
    """Count ``rental_rows`` per film, pre-aggregating by ``inventory_id`` to shrink the join."""
    inventory_counts = with_film(rentals.groupBy("inventory_id").count(), tables)
    return inventory_counts.groupBy("film_id").agg(F.sum("count").alias("rental_rows"))


def loan_counts(tables: TableCatalog) -> DataFrame:
    """Count distinct ``rentals`` per customer and film, repartitioning to bound task size."""
    rentals = tables["rental"]
    num_partitions = estimate_partitions(rentals.sparkSession, rentals.count())
    repartitioned_tables = tables.replacing(
        rental=rentals.repartition(num_partitions, "rental_id")
    )
    return (
        with_film(loans(repartitioned_tables, "inventory_id", "customer_id"), tables)
        .repartition(num_partitions, "customer_id", "film_id")
        .groupBy("customer_id", "film_id")
        .agg(count("*").alias("rentals"))
    )


def customer_film_pairs(tables: TableCatalog) -> DataFrame:
    """Return distinct (customer, rented film) pairs, excluding null customer ids."""
    rentals = with_film(tables["rental"].filter("customer_id IS NOT NULL"), tables)
    return rentals.select("customer_id", "film_id").distinct()


def history(tables: TableCatalog) -> DataFrame:
    """Compute the ``rental_rows`` count and ``latest_rental_date`` per customer and film."""
    return (
        with_film(tables["rental"], tables)
        .groupBy("customer_id", "film_id")
        .agg(
            count("*").alias("rental_rows"),
            F.max("rental_date").alias("latest_rental_date"),
        )
    )


def roles(tables: TableCatalog) -> DataFrame:
    """Return distinct, non-null (actor, film) pairs for actors present in the actor table."""
    film_actors = tables["film_actor"].select("actor_id", "film_id").dropna().distinct()
    return film_actors.join(tables["actor"].select("actor_id"), "actor_id")


def _join_category_names(tables: TableCatalog) -> DataFrame:
    categories = tables["category"].select(
        "category_id", col("name").alias("category_name")
    )
    return (
        tables["film_category"]
        .join(categories, "category_id")
        .select("film_id", "category_name")
    )


def film_categories(tables: TableCatalog) -> DataFrame:
    """Return distinct (film id, category name) pairs, excluding null names."""
    return _join_category_names(tables).filter("category_name IS NOT NULL").distinct()


def catalog(tables: TableCatalog) -> DataFrame:
    """Return the ``title`` and join fan-out for each film and category name.

    ``links`` is the number of facts per rental row in this category, and ``film_links`` is the
    total across all of the film's categories.
    """
    return (
        _join_category_names(tables)
        .groupBy("film_id", "category_name")
        .agg(count("*").alias("links"))
        .join(tables["film"].select("film_id", "title"), "film_id")
        .withColumn("film_links", F.sum("links").over(Window.partitionBy("film_id")))
    )


def weighted_facts(tables: TableCatalog) -> DataFrame:
    """Return one row per rental row and category name, with its fact count in ``links``."""
    link_counts = broadcast_or_materialize(
        catalog(tables).select("film_id", "category_name", "links")
    )
    return with_film(tables["rental"], tables).join(link_counts, "film_id")


def category_counts(tables: TableCatalog) -> DataFrame:
    """Compute the fact count (``rental_count``) and latest date per customer and category."""
    return (
        weighted_facts(tables)
        .groupBy("customer_id", "category_name")
        .agg(
            F.sum("links").alias("rental_count"),
            F.max("rental_date").alias("latest_rental_date"),
        )
    )


def category_rank() -> Column:
    """Rank each customer's categories: most rented first, then most recent, then by name.

    Nulls sort as the greatest value, as they do in PostgreSQL. A customer has at most one row per
    category, so window partitions are always small.
    """
    order_by = (
        desc("rental_count"),
        desc_nulls_first("latest_rental_date"),
        asc_nulls_last("category_name"),
    )
    return (
        row_number()
        .over(Window.partitionBy("customer_id").orderBy(*order_by))
        .cast("bigint")
    )


def film_popularity(tables: TableCatalog, rental_counts: DataFrame) -> DataFrame:
    """Return :func:`catalog` rows for the rented films, with each film's total fact count."""
    film_totals = rental_counts.groupBy("film_id").agg(
        F.sum("rental_rows").alias("film_rows")
    )
    fact_count = (col("film_rows") * col("film_links")).alias("rental_counts")
    films = catalog(tables).join(film_totals, "film_id")
    return films.select("film_id", "title", "category_name", "links", fact_count)


def ranked_categories(
    watch_history: DataFrame, films: DataFrame, *aggregates: Column
) -> DataFrame:
    """Rank each customer's categories, given :func:`history` and :func:`film_popularity`."""
    return (
        watch_history.join(films, "film_id")
        .groupBy("customer_id", "category_name")
        .agg(
            F.sum(col("rental_rows") * col("links")).alias("rental_count"),
            F.max("latest_rental_date").alias("latest_rental_date"),
            *aggregates,
        )
        .withColumn("category_rank", category_rank())
    )


def rental_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fact with its customer, film, title, category and rental date."""
    tables = TableCatalog.in_folder(spark, data_dir)
    films = _join_category_names(tables).join(
        tables["film"].select("film_id", "title"), "film_id"
    )
    facts = with_film(tables["rental"], tables).join(
        broadcast_or_materialize(films), "film_id"
    )
    return facts.select(
        "customer_id", "film_id", "title", "category_name", "rental_date"
    )


def customer_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's facts per category, rank their categories and flag the top two."""
    counts = category_counts(TableCatalog.in_folder(spark, data_dir))
    ranked = counts.withColumn("category_rank", category_rank())
    return ranked.withColumn("in_top_two", col("category_rank") <= 2)


def film_rental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rented film and category, with the film's fact count across categories."""
    tables = TableCatalog.in_folder(spark, data_dir)
    return film_popularity(tables, rentals_per_film(tables["rental"], tables)).drop(
        "links"
    )


def watched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the watch history: the fact count and latest rental date per customer and film."""
    tables = TableCatalog.in_folder(spark, data_dir)
    link_counts = catalog(tables).groupBy("film_id").agg(F.sum("links").alias("links"))
    return (
        history(tables)
        .join(broadcast_or_materialize(link_counts), "film_id")
        .selectExpr(
            "customer_id",
            "film_id",
            "rental_rows * links AS fact_count",
            "latest_rental_date",
        )
    )

"""Streaming views of the rental topic.

A checkout is a message without a return date, and a return resends the row with that date set.
Messages can be duplicated or arrive days late, so these jobs use no watermark, and their results
don't depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    lag,
    lit,
    sequence,
    struct,
    to_date,
    when,
    window,
)

from reelmill.operators.joins import union_all
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.plans import facts
from reelmill.schema import RENTAL
from reelmill.scratch import materialize
from reelmill.sources.landed import TableCatalog
from reelmill.sources.topics import SENT_ORDER
from reelmill.streaming.consumer import Consumer, schema_to_ddl
from reelmill.streaming.dedup import first_arrivals


def stream_category_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain distinct rental counts per customer and category, using the static film catalog.

    Each batch looks up only its own inventory IDs and the earlier rentals in its rental ID ranges.
    """
    consumer = Consumer(
        spark, "category_counts", data_dir, out_dir, [RENTAL.name], **options
    )
    tables = TableCatalog.in_folder(spark, data_dir)
    inventory = tables["inventory"].join(
        broadcast_or_materialize(facts.catalog(tables)), "film_id"
    )
    category_lookup = materialize(inventory.select("inventory_id", "category_name"))
    keys = ["customer_id", "category_name"]
    key_ddl = "customer_id bigint, category_name string"
    rental_history = consumer.warehouse.history(
        "counted", f"rental_id bigint, {key_ddl}", "rental_id"
    )
    counts_table = consumer.warehouse.keyed_table(
        "current",
        f"{key_ddl}, rental_count bigint, latest_rental_date timestamp_ntz",
        keys,
        ranged_by="customer_id",
        totals={"rental_count": F.sum, "latest_rental_date": F.max},
    )
    max_rental_date = F.max("rental_date").alias("rental_date")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rentals = materialize(
            batch.groupBy("rental_id", "inventory_id", "customer_id").agg(
                max_rental_date
            )
        )
        inventory_ids = materialize(rentals.select("inventory_id").distinct())
        categories = materialize(
            category_lookup.join(inventory_ids, "inventory_id", "semi")
        )
        already_counted = rental_history.before(batch_id, near=rentals).join(
            rentals, "rental_id", "semi"
        )
        # Each rental is counted once, but a correction may still update its date.
        deduplicated = materialize(
            union_all(
                [
                    rentals.join(categories, "inventory_id"),
                    already_counted.withColumn("known", lit(True)),
                ]
            )
            .groupBy("rental_id", *keys)
            .agg(
                max_rental_date,
                expr("count(known) = 0 AS new"),
                count("inventory_id").alias("seen"),
            )
            .filter("seen > 0")
        )
        rental_history.append(
            deduplicated.filter("new").select("rental_id", *keys), batch_id
        )
        metrics = count_if("new").alias("rental_count"), max_rental_date.alias(
            "latest_rental_date"
        )
        counts_table.upsert(deduplicated.groupBy(*keys).agg(*metrics), batch_id)

    consumer.run(consumer.rows(), write_batch)
    return counts_table.read()


def stream_film_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain rental counts per film over seven-day sliding windows starting at each midnight."""
    consumer = Consumer(
        spark, "film_demand", data_dir, out_dir, [RENTAL.name], **options
    )
    tables = TableCatalog.in_folder(spark, data_dir)
    keys = ["window_start", "film_id"]
    ddl = "window_start date, film_id bigint, rentals bigint"
    demand_table = consumer.warehouse.keyed_table(
        "current", ddl, keys, ranged_by="film_id", totals={"rentals": F.sum}
    )
    window_start = explode(sequence(date_sub("day", 6), "day"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day so even a hot inventory ID contributes only a few rows to the join.
        daily_counts = batch.groupBy(
            "inventory_id", to_date("rental_date").alias("day")
        ).count()
        windowed = facts.with_film(materialize(daily_counts), tables).withColumn(
            "window_start", window_start
        )
        demand_table.upsert(
            windowed.groupBy(*keys).agg(F.sum("count").alias("rentals")), batch_id
        )

    dedup_keys = ["rental_id", "inventory_id", "rental_date"]
    new_rentals = first_arrivals(
        consumer.rows().select(*dedup_keys).dropna(), dedup_keys
    )
    consumer.run(new_rentals, write_batch, "update")
    return demand_table.read()


def stream_copy_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain each inventory item's status from the latest version of its most recent rental."""
    consumer = Consumer(
        spark, "copy_status", data_dir, out_dir, [RENTAL.name], **options
    )
    precedence = ("rental_date", "rental_id", "last_update", *SENT_ORDER)
    status = (
        consumer.rows()
        .dropna(subset=["inventory_id", "rental_date"])
        .groupBy("inventory_id")
        .agg(F.max(struct(*precedence, "customer_id", "return_date")).alias("latest"))
        .selectExpr(
            "inventory_id",
            "if(latest.return_date IS NULL, 'out', 'on_shelf') AS status",
            "coalesce(latest.return_date, latest.rental_date) AS status_since",
            "latest.rental_id",
            "latest.customer_id",
        )
    )
    return consumer.keep_current(status, ["inventory_id"])


def stream_customer_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: int = 30,
    **options,
) -> DataFrame:
    """Sessionize each customer's rentals into visits, split at gaps longer than ``gap_minutes``.

    The stream stores one aggregate per customer and time bucket of that length, so a bucket cannot
    contain a session gap. Adjacent buckets are merged on read. A late rental can therefore merge
    two visits automatically, and even the most active customer has at most one row per bucket.
    """
    consumer = Consumer(spark, "visits", data_dir, out_dir, [RENTAL.name], **options)
    dedup_keys = ["rental_id", "customer_id", "rental_date"]
    bucket_start = window("rental_date", f"{gap_minutes} minutes").start.alias("slot")
    buckets_table = consumer.warehouse.keyed_table(
        "current",
        "customer_id bigint, slot timestamp_ntz,"
        " first_loan timestamp_ntz, last_loan timestamp_ntz, loans bigint",
        ["customer_id", "slot"],
        ranged_by="customer_id",
        totals={"first_loan": F.min, "last_loan": F.max, "loans": F.sum},
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        summaries = batch.groupBy("customer_id", bucket_start).agg(
            F.min("rental_date").alias("first_loan"),
            F.max("rental_date").alias("last_loan"),
            count("*").alias("loans"),
        )
        buckets_table.upsert(summaries, batch_id)

    new_rentals = first_arrivals(
        consumer.rows().select(*dedup_keys).dropna(), dedup_keys
    )
    consumer.run(new_rentals, write_batch, "update")

    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    session_expiry = lag("last_loan").over(customer_window) + expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        buckets_table.read()
        .withColumn("after_pause", col("first_loan") > session_expiry)
        .withColumn("visit", count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "visit")
        .agg(
            F.min("first_loan").alias("visit_start"),
            F.max("last_loan").alias("visit_end"),
            F.sum("loans").alias("rentals"),
        )
        .drop("visit")
    )


def stream_checkout_return_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = 14,
    **options,
) -> DataFrame:
    """Match each rental's first checkout message to its first return within ``days``.

    An unmatched rental is ``waiting`` until the topic's maximum event time passes the deadline,
    then ``missing``. A late checkout can change which return matches, so each batch recomputes the
    affected rentals from the stored events in their ID ranges. A stream-stream join could not
    retract a match.
    """
    consumer = Consumer(
        spark, "loan_matches", data_dir, out_dir, [RENTAL.name], **options
    )
    stream = consumer.rows().selectExpr(
        "rental_id", "event_time", "return_date IS NULL AS checkout"
    )
    event_history = consumer.warehouse.history(
        "events", schema_to_ddl(stream), ranged_by="rental_id"
    )
    event_time_table = consumer.warehouse.batch_table("clock", "newest timestamp_ntz")
    matches_table = consumer.warehouse.keyed_table(
        "current",
        "rental_id bigint, checkout_time timestamp_ntz, return_time timestamp_ntz",
        ["rental_id"],
        ranged_by="rental_id",
    )
    deadline = col("checkout_time") + expr(f"INTERVAL {days} DAYS")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch.distinct())
        previous_events = event_history.before(batch_id, near=new_events).join(
            new_events, "rental_id", "semi"
        )
        events = materialize(previous_events).unionByName(new_events)
        event_history.append(new_events, batch_id)
        event_time_table.append(
            new_events.agg(F.max("event_time").alias("newest")), batch_id
        )
        checkouts = materialize(
            events.filter("checkout")
            .groupBy("rental_id")
            .agg(F.min("event_time").alias("checkout_time"))
        )
        returns = (
            events.filter("NOT checkout")
            .join(checkouts, "rental_id")
            .filter(col("event_time").between(col("checkout_time"), deadline))
            .selectExpr("rental_id", "checkout_time", "event_time AS return_time")
        )
        matches = (
            checkouts.unionByName(returns, allowMissingColumns=True)
            .groupBy("rental_id", "checkout_time")
            .agg(F.min("return_time").alias("return_time"))
        )
        matches_table.upsert(matches, batch_id)

    consumer.run(stream, write_batch)
    max_event_time = event_time_table.read().agg(F.max("newest")).scalar()
    status = (
        when(col("return_time").isNotNull(), "returned")
        .when(deadline < max_event_time, "missing")
        .otherwise("waiting")
    )
    return matches_table.read().withColumn("status", status)

"""Ingest topics into typed, append-only Parquet landing tables without shuffling messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from reelmill.operators import decode
from reelmill.operators.joins import literal_table
from reelmill.plans.quality import row_counts
from reelmill.schema import RENTAL, TOPICS, TableSpec
from reelmill.scratch import cached
from reelmill.session import run_concurrently
from reelmill.sinks.landing import LandingTables, Quarantine
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.landed import TableCatalog
from reelmill.streaming.consumer import BatchWriter, Consumer

CATALOG_TOPICS = ("actor", "category", "film_actor", "film_category", "inventory")


def land(consumer: Consumer, after_batch: BatchWriter | None = None) -> LandingTables:
    """Append valid messages to their topic's landing table and quarantine the rest.

    Each message is written exactly once, even across restarts and failures. ``after_batch`` is
    called with each decoded batch after it is written and before its progress is committed.
    """
    tables = LandingTables(consumer.warehouse, consumer.specs)
    quarantine = Quarantine(consumer.warehouse)
    run_no = consumer.run_number()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            quarantine.append(batch, batch_id)
            tables.append(decode.filter_valid(batch), batch_id, run_no)
            if after_batch:
                after_batch(batch, batch_id)

    consumer.run(decode.clear_valid_payloads(consumer.decoded()), write_batch)
    return tables


def ingest_latest_rows(consumer: Consumer, target_warehouse: Warehouse) -> TableCatalog:
    """Ingest all messages and store the latest row per key, after every batch in continuous runs."""
    tables = LandingTables(consumer.warehouse, consumer.specs)

    def refresh_current_tables(batch: DataFrame, batch_id: int) -> None:
        tables.store_current(target_warehouse, batch_id)

    land(consumer, refresh_current_tables if consumer.every else None)
    return tables.store_current(target_warehouse, consumer.last_batch())


def ingest_all_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: Sequence[str] = TOPICS,
    **options,
) -> DataFrame:
    """Ingest all topics and return per-topic statistics for the landing and quarantine tables."""
    consumer = Consumer(spark, "landing", data_dir, out_dir, topics, **options)
    landing_stats = (
        land(consumer)
        .read_all()
        .groupBy("topic")
        .agg(
            count("*").alias("landed_rows"),
            count_distinct("row_key").alias("distinct_keys"),
            F.max("last_update").alias("latest_update"),
        )
    )
    quarantined = Quarantine(consumer.warehouse).read()
    rejected_counts = quarantined.groupBy("topic").agg(
        count("*").alias("rejected_rows")
    )
    return (
        literal_table(spark, ["topic"], [(topic,) for topic in consumer.topics])
        .join(landing_stats, "topic", "left")
        .join(rejected_counts, "topic", "left")
        .fillna(0)
        .selectExpr(
            "topic",
            "landed_rows + rejected_rows AS messages",
            "landed_rows",
            "rejected_rows",
            "distinct_keys",
            "latest_update",
        )
    )


def ingest_current_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: Sequence[str] = TOPICS,
    **options,
) -> DataFrame:
    """Ingest all topics and store the latest row per key in ``<out_dir>/current`` for analysis.

    Returns the size and freshness of these tables.
    """
    warehouse = Warehouse(spark, out_dir)
    consumer = Consumer(spark, "landing", data_dir, warehouse.path, topics, **options)
    return row_counts(
        ingest_latest_rows(consumer, warehouse.namespace("current")), consumer.specs
    )


def merge_small_landing_files(
    spark: SparkSession, lake_dir: str, landing: str = "landing", target_mib: int = 128
) -> DataFrame:
    """Compact small files in the landing tables and return statistics for each table.

    Rows are unchanged, and any batch that ingestion may still retry is skipped. Replaced files
    stay on disk, listed in ``<table>/_merged/*/_replaced``, until you remove them.
    """
    consumer = Consumer(spark, landing, lake_dir, lake_dir)
    tables = LandingTables(consumer.warehouse, consumer.specs)
    last_batch = consumer.last_batch()

    def compact_table(spec: TableSpec) -> tuple:
        rows_before, files_before, bytes_before = tables[spec].figures()
        tables[spec].merge_small_files(target_mib << 20, last_batch)
        rows_after, files_after, _ = tables[spec].figures()
        return (
            spec.name,
            rows_before,
            rows_after,
            files_before,
            files_after,
            bytes_before,
        )

    metric_columns = [
        "rows_before",
        "rows_after",
        "files_before",
        "files_after",
        "bytes_before",
    ]
    table_stats = run_concurrently(
        spark, [partial(compact_table, spec) for spec in consumer.specs]
    )
    report = literal_table(spark, ["table_name", *metric_columns], table_stats)
    return report.withColumns(
        {name: col(name).cast("bigint") for name in metric_columns}
    )


def ingest_rental_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Ingest the rental topic and return its landing table, including every rental version."""
    consumer = Consumer(
        spark, "rental_landing", data_dir, out_dir, [RENTAL.name], **options
    )
    return land(consumer).read(RENTAL).select(*RENTAL.columns)


def demux_catalog_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Ingest the five narrow catalog topics from one subscription and return their union."""
    consumer = Consumer(
        spark, "catalog_landing", data_dir, out_dir, CATALOG_TOPICS, **options
    )
    id_columns = ("actor_id", "category_id", "film_id", "inventory_id", "store_id")
    name_columns = ("first_name", "last_name", "name")
    ingested = land(consumer).read_all()
    return ingested.select(
        "topic", "partition_no", "msg_offset", *id_columns, *name_columns, "last_update"
    )


def topic_console_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = RENTAL.name,
    rows_shown: int = 20,
    **options,
) -> DataFrame:
    """Ingest one topic, print each micro-batch, and return all rows with their batch ID.

    Prints each batch's size and its first ``rows_shown`` valid rows without truncation. Spark's
    console sink gives similar output, but first collects the whole batch on the driver.
    """
    consumer = Consumer(
        spark, f"{topic}_monitor", data_dir, out_dir, [topic], **options
    )
    (spec,) = consumer.specs
    columns = ["partition_no", "msg_offset", *spec.columns]

    def print_batch(batch: DataFrame, batch_id: int) -> None:
        message_count, rejected_count = batch.agg(count("*"), count("reason")).first()
        print(
            f"Batch {batch_id} of {topic}: {message_count} messages, {rejected_count} set aside"
        )
        decode.filter_valid(batch).select(*columns).show(rows_shown, truncate=False)

    return land(consumer, print_batch).read(spec).select("batch_id", *columns)

"""Deduplicate a message stream, either across its full history or within a watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    lit,
    struct,
)

from reelmill.operators import decode
from reelmill.operators.ranking import first_per_key
from reelmill.schema import RENTAL, TOPICS
from reelmill.scratch import cached, materialize
from reelmill.sinks.landing import LandingTables
from reelmill.sources.topics import SENT_ORDER
from reelmill.streaming.consumer import WATERMARK_SECONDS, Consumer, schema_to_ddl
from reelmill.streaming.watermarks import PartitionWatermarks


def first_arrivals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, emitting the minimum row from each key's first batch.

    Run the result in update mode. Unlike ``dropDuplicates``, this uses partial aggregation within
    each task, so a hot key does not overload a single task. The state holds one row per key.
    """
    value_columns = [column for column in df.columns if column not in keys]
    min_row_aggs = (
        [F.min(struct(*value_columns)).alias("_row")] if value_columns else []
    )
    # All rows in a batch share one timestamp, even when the batch is retried.
    return (
        df.withColumn("_arrival", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_arrival") == F.max("_arrival")).alias("_is_new"), *min_row_aggs)
        .filter("_is_new")
        .select(*keys, *(f"_row.{column}" for column in value_columns))
    )


def stream_dedup_by_key(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: Sequence[str] = TOPICS,
    **options,
) -> DataFrame:
    """Ingest one row per topic and key, dropping duplicates no matter how late they arrive.

    Keys are never evicted from the streaming state, so use the RocksDB state store.
    """
    consumer = Consumer(spark, "first_arrivals", data_dir, out_dir, topics, **options)
    tables = LandingTables(consumer.warehouse, consumer.specs)
    run_no = consumer.run_number()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tables.append(materialize(batch), batch_id, run_no)

    stream = consumer.rows()
    sort_columns_first = stream.select(*SENT_ORDER, *stream.drop(*SENT_ORDER).columns)
    consumer.run(
        first_arrivals(sort_columns_first, ["topic", "row_key"]), write_batch, "update"
    )
    return tables.read_all().select(
        "topic", "row_key", "partition_no", "msg_offset", "last_update"
    )


def stream_dedup_within_watermark(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Deduplicate rental versions within the watermark and count the rows emitted per version.

    Messages should arrive in event-time order. A version's first message is always emitted. A
    duplicate is dropped if it arrives less than 15 seconds after an emitted message, or in the same
    micro-batch. State covers only the last 15 seconds of event time, so a later duplicate may be
    emitted.
    """
    consumer = Consumer(
        spark, "quick_resends", data_dir, out_dir, [RENTAL.name], **options
    )
    stream = consumer.rows().select(*SENT_ORDER, *RENTAL.columns)
    version = struct("rental_id", "last_update").alias("version")
    state_columns = (version, col("event_time").alias("passed_at"))
    output_table = consumer.warehouse.batch_table(RENTAL.name, schema_to_ddl(stream))
    state_table = consumer.warehouse.batch_table(
        "recent", schema_to_ddl(stream.select(*state_columns))
    )
    expiry = col("passed_at") + expr(f"INTERVAL {WATERMARK_SECONDS} SECONDS")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        state = state_table.previous(batch_id)
        in_window = (col("event_time") >= col("passed_at")) & (
            col("event_time") < expiry
        )
        new_rows = batch.join(state, (version == col("version")) & in_window, "anti")
        output_table.append(
            first_per_key(new_rows, ["rental_id", "last_update"], SENT_ORDER), batch_id
        )
        new_state = state.unionByName(
            output_table.read([batch_id]).select(*state_columns)
        )
        max_event_time = batch.agg(F.max("event_time")).scalar()
        state_table.append(
            new_state.filter(coalesce(expiry > max_event_time, lit(True))), batch_id
        )

    consumer.run(stream, write_batch)
    return (
        output_table.read()
        .groupBy("rental_id", "last_update")
        .agg(count("*").alias("passed"))
    )


def stream_drop_behind_watermark(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = RENTAL.name,
    **options,
) -> DataFrame:
    """Ingest a topic, dropping late messages based on a 15-second watermark.

    A message is late if and only if it is more than 15 seconds older than an earlier message in
    the same partition, regardless of batch boundaries.
    """
    consumer = Consumer(spark, f"timely_{topic}", data_dir, out_dir, [topic], **options)
    (spec,), stream = consumer.specs, consumer.decoded().drop("payload")
    columns = ["partition_no", "msg_offset", "event_time", *spec.columns]
    output_table = consumer.warehouse.batch_table(
        spec.name, schema_to_ddl(stream.select(*columns))
    )
    watermarks = PartitionWatermarks(consumer.warehouse, WATERMARK_SECONDS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            on_time_rows = watermarks.judge(batch, batch_id).filter("NOT late")
            output_table.append(
                decode.filter_valid(on_time_rows).select(*columns), batch_id
            )

    consumer.run(stream, write_batch)
    return output_table.read()

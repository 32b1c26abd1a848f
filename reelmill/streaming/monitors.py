"""Streaming metrics for monitoring the message log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, window

from reelmill.schema import TOPICS
from reelmill.scratch import cached
from reelmill.streaming.consumer import WATERMARK_SECONDS, Consumer, schema_to_ddl
from reelmill.streaming.watermarks import PartitionWatermarks


def stream_key_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: Sequence[str] = TOPICS,
    **options,
) -> DataFrame:
    """Maintain a running count of valid messages per key to identify duplicates and hot keys."""
    consumer = Consumer(spark, "key_counts", data_dir, out_dir, topics, **options)
    keys = ["topic", "row_key"]
    metrics = (
        count("*").alias("message_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return consumer.keep_current(consumer.rows().groupBy(*keys).agg(*metrics), keys)


def stream_topic_throughput(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain hourly message, invalid message and byte counts per topic, including unknown topics.

    No watermark is used: state is one row per topic and hour, and late messages update their window.
    """
    consumer = Consumer(spark, "throughput", data_dir, out_dir, topics=None, **options)
    hourly_metrics = (
        consumer.decoded()
        .groupBy("topic", window("event_time", "1 hour").start.alias("window_start"))
        .agg(
            count("*").alias("messages"),
            count("reason").alias("invalid_messages"),
            F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
        )
    )
    return consumer.keep_current(hourly_metrics, ["topic", "window_start"])


def stream_late_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seconds: int = WATERMARK_SECONDS,
    **options,
) -> DataFrame:
    """Write messages that are more than ``seconds`` late within their partition to a side table.

    ``newest_seen`` is the maximum event time at lower offsets. Unlike Spark's watermark, it is
    independent of other partitions and of batch boundaries.
    """
    consumer = Consumer(
        spark, "lateness", data_dir, out_dir, topics=None, in_order=True, **options
    )
    stream = consumer.messages().drop("payload")
    late_table = consumer.warehouse.batch_table(
        "late", f"{schema_to_ddl(stream)}, newest_seen timestamp_ntz"
    )
    watermarks = PartitionWatermarks(consumer.warehouse, seconds)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            late_table.append(
                watermarks.judge(batch, batch_id).filter("late").drop("late"), batch_id
            )

    consumer.run(stream, write_batch)
    return late_table.read().drop("batch_id")

"""Message logs backed by Kafka or by a Parquet directory with the same schema.

Both expose ``topic, partition_no, msg_offset, event_time, payload``, so a job runs unchanged
against a live broker or an archive.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    unix_micros,
)

from reelmill import files
from reelmill.functions.times import from_epoch_micros
from reelmill.operators.sizing import get_shuffle_partitions

MESSAGE_COLUMNS = ("topic", "partition_no", "msg_offset", "event_time", "payload")
# Sort key that puts a topic's messages in publish order.
SENT_ORDER = ("event_time", "partition_no", "msg_offset")

# The topic column comes last, where Spark puts it when the log is partitioned by topic.
_STORED_DDL = (
    "partition_no bigint, msg_offset bigint, event_time timestamp_ntz, payload binary,"
    " origin string, topic string"
)
_BATCH_BYTES_PER_CORE = 128 * 2**20
_BATCH_MESSAGES_PER_CORE = 1_000_000


class TopicLog(Protocol):
    """The message log interface. ``topics=None`` selects all topics, including unknown ones."""

    def read(
        self, topics: Sequence[str] | None = None, with_origin: bool = False
    ) -> DataFrame:
        """Read all currently available messages, optionally including their ``origin``."""

    def stream(
        self, topics: Sequence[str] | None = None, in_order: bool = False
    ) -> DataFrame:
        """Stream messages from the earliest offsets using a single subscription.

        With ``in_order``, no batch contains an offset lower than those in earlier batches.
        """

    def publish(self, messages_df: DataFrame) -> None:
        """Publish unkeyed messages from the ``topic`` and ``payload`` columns.

        An optional ``origin`` string column is sent as a message header.
        """


@dataclass(frozen=True)
class FolderLog:
    """A message log stored as a single Parquet file or an append-only Parquet directory.

    Each micro-batch reads about one input split per core, oldest unprocessed files first.
    """

    spark: SparkSession
    path: str

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> FolderLog:
        """Open the log stored alongside the landed tables."""
        return cls(spark, f"{folder}/topic_messages.parquet")

    def read(
        self, topics: Sequence[str] | None = None, with_origin: bool = False
    ) -> DataFrame:
        return _filter_topics(
            self.spark.read.schema(_STORED_DDL).parquet(self.path), topics, with_origin
        )

    def stream(
        self, topics: Sequence[str] | None = None, in_order: bool = False
    ) -> DataFrame:
        # By default Spark silently skips new files whose modification time is over a week old.
        reader = self.spark.readStream.schema(_STORED_DDL).option(
            "maxFileAge", "36500d"
        )
        if not in_order:
            # Files published together are unordered, so ordered reads must not cap the batch size.
            parallelism = _get_parallelism(self.spark)
            reader = reader.option(
                "maxBytesPerTrigger", parallelism * _BATCH_BYTES_PER_CORE
            )
        return _filter_topics(reader.parquet(self._watched_path()), topics)

    def _watched_path(self) -> str:
        if files.is_directory(self.spark, self.path):
            return self.path
        if not files.glob(self.spark, self.path):
            raise FileNotFoundError(f"no message log at {self.path}")
        # The file stream source rejects a single file, but accepts a glob matching only that file.
        parent_dir, name = posixpath.split(self.path)
        return f"{parent_dir}/{{{name}}}"

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages without a shuffle, using the Spark partition id as the log partition.

        Offsets start after the highest stored offset, so the log supports only one publisher.
        Files are staged and then moved into place, so a killed run leaves no partial output for a
        later run to commit.
        """
        staging_dir = files.ManagedDirectory(self.spark, f"{self.path}/_incoming")
        start_offset = self._next_offset()
        # The lower 33 bits of the generated id are the row index within the partition.
        row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        records_df = messages_df.select(
            spark_partition_id().cast("bigint").alias("partition_no"),
            (row_index + start_offset).alias("msg_offset"),
            from_epoch_micros(unix_micros(current_timestamp())).alias("event_time"),
            col("payload").cast("binary"),
            *(
                column
                for column in ("origin", "topic")
                if column in messages_df.columns
            ),
        )
        staged_log = FolderLog(self.spark, f"{staging_dir.path}/log")
        records_df.write.partitionBy("topic").parquet(staged_log.path)
        end_offset = max(start_offset, staged_log._next_offset())
        files.create_marker_file(self.spark, f"{self.path}/_next_offset/{end_offset}")
        for path in files.glob(self.spark, f"{staged_log.path}/topic=*/part-*"):
            relative_path = "/".join(path.split("/")[-2:])
            staging_dir.move(f"log/{relative_path}", f"{self.path}/{relative_path}")
        staging_dir.remove()

    def _next_offset(self) -> int:
        """Return the next offset from the latest marker, scanning the log only if there is none."""
        if markers := files.glob(self.spark, f"{self.path}/_next_offset/[0-9]*"):
            return max(int(posixpath.basename(marker)) for marker in markers)
        if not (stored_df := self.read()).inputFiles():
            return 0
        return stored_df.agg(coalesce(F.max("msg_offset") + 1, lit(0))).first()[0]


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. Requires ``spark-sql-kafka-0-10``, to which ``options`` are passed."""

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        """Return connector options that use all cores, even for topics with few partitions."""
        parallelism = _get_parallelism(self.spark)
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "startingOffsets": "earliest",
            "minPartitions": str(parallelism),
            "maxOffsetsPerTrigger": str(parallelism * _BATCH_MESSAGES_PER_CORE),
            **subscription,
            **self.options,
        }

    def read(
        self, topics: Sequence[str] | None = None, with_origin: bool = False
    ) -> DataFrame:
        reader = self.spark.read.option("includeHeaders", with_origin)
        return from_kafka_records(
            reader.load(format="kafka", **self.source_options(topics))
        )

    def stream(
        self, topics: Sequence[str] | None = None, in_order: bool = False
    ) -> DataFrame:
        records_df = self.spark.readStream.load(
            format="kafka", **self.source_options(topics)
        )
        return from_kafka_records(records_df)

    def publish(self, messages_df: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}
        to_kafka_records(messages_df).write.save(format="kafka", **options)


def open_log(spark: SparkSession, folder: str, log: TopicLog | None) -> TopicLog:
    """Return ``log`` if provided, otherwise the Parquet log in ``folder``."""
    return log or FolderLog.in_folder(spark, folder)


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    header = "array(struct('origin' AS key, binary(origin) AS value)) AS headers"
    headers = [header] if "origin" in messages_df.columns else []
    return messages_df.selectExpr("topic", "binary(payload) AS value", *headers)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message log schema."""
    origin_sql = "string(get(filter(headers, header -> header.key = 'origin'), 0).value) AS origin"
    return records_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        from_epoch_micros(unix_micros("timestamp")).alias("event_time"),
        col("value").alias("payload"),
        *([expr(origin_sql)] if "headers" in records_df.columns else []),
    )


def _get_parallelism(spark: SparkSession) -> int:
    # Dynamic allocation starts with few executors, so also consider the shuffle partition count.
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def _filter_topics(
    messages_df: DataFrame, topics: Sequence[str] | None, with_origin: bool = False
) -> DataFrame:
    if topics is not None:
        messages_df = messages_df.filter(col("topic").isin(*topics))
    return messages_df.select(*MESSAGE_COLUMNS, *(["origin"] if with_origin else []))

"""Subscription, checkpointing and table storage shared by all streaming jobs."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmill import files
from reelmill.operators import decode
from reelmill.schema import SPECS, TOPICS, get_table_specs
from reelmill.scratch import is_local, scratch_scope
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.topics import TopicLog, open_log

# Trigger interval for long-running queries, and the allowed event-time lateness.
LIVE_INTERVAL = "15 seconds"
WATERMARK_SECONDS = 15

BatchWriter = Callable[[DataFrame, int], None]


class Consumer:
    """A subscription that stores its tables and checkpoints under ``<out_dir>/<name>``.

    Args:
        topics: The topics to read, each of which needs a schema. None reads all topics,
            including unknown ones.
        log: The source log. Defaults to the Parquet log in ``data_dir``.
        every: A trigger interval such as ``LIVE_INTERVAL``, to run until the query is stopped. By
            default, a run processes the data available at startup and then stops.
        in_order: Whether the job requires batches in arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str | None = None,
        out_dir: str | None = None,
        topics: Sequence[str] | None = TOPICS,
        log: TopicLog | None = None,
        every: str | None = None,
        in_order: bool = False,
    ):
        self.spark = spark
        self.specs = list(SPECS) if topics is None else get_table_specs(topics)
        self.topics = None if topics is None else [spec.name for spec in self.specs]
        self.log = open_log(spark, data_dir, log)
        self.warehouse = Warehouse(spark, out_dir).namespace(name)
        self.every = every
        self.in_order = in_order
        self._progress = f"{self.warehouse.path}/_progress"

    def messages(self) -> DataFrame:
        return self.log.stream(self.topics, self.in_order)

    def decoded(self) -> DataFrame:
        """Return all messages with typed columns and their validation result."""
        return decode.decode(self.messages(), self.specs)

    def rows(self) -> DataFrame:
        """Return valid messages with typed columns in place of the payload."""
        return decode.filter_valid(self.decoded()).drop("payload")

    def run_number(self) -> int:
        """Return the current or next run number. A failed run's number is reused on retry."""
        return len(files.glob(self.spark, f"{self._progress}/finished/*")) + 1

    def last_batch(self) -> int:
        """Return the id of the last committed batch, which is never reprocessed, or -1 if none."""
        commits = files.glob(self.spark, f"{self._progress}/checkpoint/commits/[0-9]*")
        return max((int(posixpath.basename(commit)) for commit in commits), default=-1)

    def run(
        self, stream_df: DataFrame, write_batch: BatchWriter, mode: str = "append"
    ) -> None:
        """Call ``write_batch`` with each micro-batch and its id, blocking until the query ends.

        An error in the writer stops the query and is raised here. The next run retries that batch
        with the same id, so the writer must be idempotent.
        """

        def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                write_batch(batch_df, batch_id)

        # The checkpoint covers the whole log, so a topic added later would miss earlier messages.
        subscription = "+".join(sorted(self.topics or ["all-topics"]))
        files.pin_setting(self.spark, f"{self._progress}/subscription", subscription)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self._progress}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(write_with_cleanup)
        )
        with _local_state_partitions(self.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        files.create_marker_file(
            self.spark, f"{self._progress}/finished/{self.run_number()}"
        )

    def keep_current(self, aggregate_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Run a streaming aggregation, upsert each batch's changed rows, and return the table."""
        table = self.warehouse.keyed_table("current", schema_to_ddl(aggregate_df), key)
        self.run(aggregate_df, table.upsert, "update")
        return table.read()


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one state partition per core in local mode if shuffle partitions are unset.

    Spark defaults to 200, and each partition's state store writes its own files in every batch.
    """
    config_key = "spark.sql.shuffle.partitions"
    if not is_local(spark) or spark.conf.get(config_key, None):
        yield
        return
    spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(config_key)


def schema_to_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)

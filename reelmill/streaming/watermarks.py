"""Per-partition watermarks for the message log that advance with every message.

Spark's watermark only advances between micro-batches, so when processing a backlog it can accept
messages that are weeks late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from reelmill.operators.ordered import max_before, with_running_aggregates
from reelmill.sinks.landing import POSITION_DDL
from reelmill.sinks.warehouse import Warehouse

_PARTITION_KEY = ["topic", "partition_no"]


class PartitionWatermarks:
    """Track each partition's maximum offset and event time in one state row, saved every batch."""

    def __init__(self, warehouse: Warehouse, seconds: int):
        ddl = f"topic string, {POSITION_DDL}, event_time timestamp_ntz"
        self._marks = warehouse.batch_table("marks", ddl)
        self._late = expr(
            f"(event_time < newest_seen - INTERVAL {seconds} SECONDS) IS TRUE"
        )

    def judge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Update state and add ``newest_seen`` (max event time at lower offsets) and ``late``."""
        state = self._marks.previous(batch_id).withColumn("_is_mark", lit(True))
        combined = batch.unionByName(state, allowMissingColumns=True)
        max_aggs = (
            F.max(column).alias(column) for column in ("msg_offset", "event_time")
        )
        self._marks.append(combined.groupBy(*_PARTITION_KEY).agg(*max_aggs), batch_id)
        with_running_max = with_running_aggregates(
            combined,
            _PARTITION_KEY,
            ["msg_offset"],
            newest_seen=max_before("event_time"),
        )
        return (
            with_running_max.filter("_is_mark IS NULL")
            .drop("_is_mark")
            .withColumn("late", self._late)
        )

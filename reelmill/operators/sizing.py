"""Size estimates for choosing between a small-input plan and a general, scalable plan.

Estimates use Spark's file statistics and do not trigger a job. The size limit is
``spark.sql.autoBroadcastJoinThreshold``, so setting it to -1 forces the general plan everywhere.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from reelmill.scratch import materialize

ROWS_PER_TASK = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Use this for stages whose output is much larger than their input. Adaptive query execution
    sizes stages by their input and would give them too few tasks.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, rows: float) -> int:
    """Return a shuffle partition count that keeps partition size bounded as ``rows`` grows."""
    return max(get_shuffle_partitions(spark), ceil(rows / ROWS_PER_TASK))


def is_small_input(rows: DataFrame, share: float = 1.0) -> bool:
    """Return whether the total source file size is at most ``share`` of the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    return size_bytes <= share * threshold


def broadcast_or_materialize(rows: DataFrame) -> DataFrame:
    """Prepare an aggregated DataFrame for a join against skewed data.

    Broadcast it if it is small, otherwise materialize it. Spark can split a skewed key only when
    the join itself shuffles both sides, which does not happen directly after an aggregation on the
    join key.
    """
    return broadcast(rows) if is_small_input(rows) else materialize(rows)

"""Window functions for groups that are too large for one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned into blocks
first, so a large group spans many blocks. The window runs within each block and is merged with a
carry: the group's aggregate over the preceding blocks. At most one group crosses each block
boundary, so there are fewer carries than blocks and they are safe to broadcast. Inputs known to be
small use a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    dense_rank,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelmill.operators.sizing import is_small_input, get_shuffle_partitions
from reelmill.scratch import materialize

_BLOCK_COLUMN = "_block"
# IDs and offsets compress so well that even a broadcast-sized file is too large for one task.
_PLAIN_WINDOW_SHARE = 0.01


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows.

    ``total`` aggregates rows, and ``merge`` combines two partial results.
    """

    value: Column | str
    total: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows (0 for the first row)."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def count_before() -> RunningAggregate:
    """Count the group's preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum ``value`` over the group's preceding rows (null for the first row).

    For a struct that starts with the sort columns, this gives the previous row.
    """
    return RunningAggregate(value, F.max, greatest)


def _range_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Range bounds are sampled, so block IDs must be materialized before they are reused.
    return materialize(
        df.repartitionByRange(*columns).withColumn(_BLOCK_COLUMN, spark_partition_id())
    )


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_carry(
    blocks: DataFrame, keys: Sequence[str], summaries: DataFrame, carry: Column
) -> DataFrame:
    """Add a ``_carry`` column by evaluating ``carry`` on each group's per-block summaries."""
    block_key = struct(*keys, _BLOCK_COLUMN)
    has_previous_block = (
        lag(_BLOCK_COLUMN)
        .over(Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN))
        .isNotNull()
    )
    carries = (
        summaries.select(
            block_key.alias("_at"),
            carry.alias("_carry"),
            has_previous_block.alias("_goes_on"),
        )
        .filter("_goes_on")
        .drop("_goes_on")
    )
    # Hash partitioning could put several full blocks of a large group into one task.
    partitioned = blocks.repartitionById(
        get_shuffle_partitions(blocks.sparkSession), col(_BLOCK_COLUMN)
    )
    return partitioned.withColumn("_at", block_key).join(
        broadcast(carries), "_at", "left"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows of each group, sorted ascending by ``order_by``.

    Rows with equal ``keys`` and ``order_by`` values stay in one block, so merge duplicates first.
    """

    def build_columns(
        window: WindowSpec, get_carry: Callable[[str], Column]
    ) -> list[Column]:
        return [
            agg.merge(agg.total(agg.value).over(window), get_carry(name)).alias(name)
            for name, agg in aggregates.items()
        ]

    if is_small_input(df, _PLAIN_WINDOW_SHARE):
        return df.select(
            "*",
            *build_columns(_preceding_window(keys, order_by), lambda name: lit(None)),
        )

    blocks = _range_partition(df, [*keys, *order_by])
    summaries = blocks.groupBy(*keys, _BLOCK_COLUMN).agg(
        *(agg.total(agg.value).alias(name) for name, agg in aggregates.items())
    )
    preceding_blocks = _preceding_window(keys, [_BLOCK_COLUMN])
    carries = (
        agg.total(name).over(preceding_blocks).alias(name)
        for name, agg in aggregates.items()
    )
    return _with_carry(blocks, keys, summaries, struct(*carries)).select(
        *df.columns,
        *build_columns(
            _preceding_window([*keys, _BLOCK_COLUMN], order_by), col("_carry").getField
        ),
    )


def with_dense_rank(
    df: DataFrame, keys: Sequence[str], order_by: Column, rank_col: str
) -> DataFrame:
    """Add a 1-based dense rank within each group. ``order_by`` must never be null."""
    if keys and is_small_input(df):
        group_rank = dense_rank().over(Window.partitionBy(*keys).orderBy(order_by))
        return df.withColumn(rank_col, group_rank.cast("bigint"))

    # Salt with a row hash so that even tied rows can be split across blocks.
    salted = df.withColumns({"_by": order_by, "_spread": xxhash64(*df.columns)})
    blocks = _range_partition(salted, [*keys, "_by", "_spread"]).drop("_spread")
    block_window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    summaries = (
        blocks.groupBy(*keys, _BLOCK_COLUMN)
        .agg(
            count_distinct("_by").alias("_values"),
            F.min("_by").alias("_first"),
            F.max("_by").alias("_last"),
        )
        .withColumn("_tied", col("_first").eqNullSafe(lag("_last").over(block_window)))
    )
    carry = F.sum("_values").over(_preceding_window(keys, [_BLOCK_COLUMN])) - count_if(
        "_tied"
    ).over(block_window)
    local_rank = dense_rank().over(
        Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy("_by")
    )
    blocks_with_carry = _with_carry(blocks, keys, summaries, carry)
    return blocks_with_carry.select(
        *df.columns, _null_safe_add(local_rank, col("_carry")).alias(rank_col)
    )

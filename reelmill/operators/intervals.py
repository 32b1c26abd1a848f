"""Operations on half-open integer intervals ``[start, end)``, grouped by a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from reelmill.functions.times import floor_div
from reelmill.operators.joins import grid_join
from reelmill.scratch import materialize

# Keys with at most this many intervals use a plain self-join.
MAX_DIRECT_JOIN_INTERVALS = 64
# Grid cells at level n have length 8 ** n.
_BITS_PER_LEVEL = 3


def covered_length(intervals: DataFrame, key: str, slice_length: int) -> DataFrame:
    """Return the total length ``covered`` by at least one interval for each key.

    Intervals are split at multiples of ``slice_length``, and those with the same start are merged.
    This limits each partition of the window that removes overlaps to ``slice_length`` rows.
    """
    start, end = col("start"), col("end")
    slices = sequence(floor_div(start, slice_length), floor_div(end - 1, slice_length))
    slice_start = col("slice") * slice_length
    window = Window.partitionBy(key, "slice").orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.filter(start < end)
        .withColumn("slice", explode(slices))
        .groupBy(key, "slice", greatest(start, slice_start).alias("start"))
        .agg(F.max(least(end, slice_start + slice_length)).alias("end"))
        .withColumn("added", greatest(end - greatest(start, previous_max_end), lit(0)))
        .groupBy(key)
        .agg(F.sum("added").alias("covered"))
    )


def _grid_level(interval_col: str) -> Column:
    """Return the lowest grid level whose cells are at least as long as the interval."""
    return expr(
        f"int(ceil(log2({interval_col}.end - {interval_col}.start) / {_BITS_PER_LEVEL}))"
    )


def _find_grid_candidates(df: DataFrame, key: str) -> DataFrame:
    """Pair each interval with the intervals that start in one of its grid cells.

    Each interval is indexed by the one or two cells it covers at its own level. Each start point
    then probes its cell at every one of the key's ``levels``.
    """

    def cell_index(position_expr: str) -> Column:
        return expr(f"shiftright({position_expr}, level * {_BITS_PER_LEVEL})")

    indexed = df.select(
        key, col("span").alias("first"), _grid_level("span").alias("level")
    )
    indexed = indexed.withColumn(
        "cell",
        explode(sequence(cell_index("first.start"), cell_index("first.end - 1"))),
    )
    probes = df.select(
        key, col("span").alias("second"), explode("levels").alias("level")
    )
    return grid_join(
        indexed,
        probes.withColumn("cell", cell_index("second.start")),
        [key, "level", "cell"],
    )


def find_overlapping_pairs(intervals: DataFrame, key: str) -> DataFrame:
    """Return each key's pairs of overlapping intervals as the structs ``first`` and ``second``.

    Intervals need a unique ``id``, and ``first`` is the one that starts first. For skewed keys, the
    cost scales with the number of overlaps rather than quadratically with the number of intervals.
    """
    spans = materialize(
        intervals.filter("start < end").select(
            key, struct("start", "id", "end").alias("span")
        )
    )
    skewed_keys = materialize(
        spans.groupBy(key)
        .agg(
            count("*").alias("size"),
            F.min(_grid_level("span")).alias("low"),
            F.max(_grid_level("span")).alias("high"),
        )
        .filter(col("size") > MAX_DIRECT_JOIN_INTERVALS)
        .select(key, sequence("low", "high").alias("levels"))
    )
    unskewed_spans = spans.join(skewed_keys, key, "anti")
    pairs = unskewed_spans.toDF(key, "first").join(
        unskewed_spans.toDF(key, "second"), key
    )
    if not skewed_keys.isEmpty():
        pairs = pairs.union(
            _find_grid_candidates(spans.join(skewed_keys, key), key).select(
                *pairs.columns
            )
        )
    return pairs.filter("first < second AND second.start < first.end")

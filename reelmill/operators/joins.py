"""Join and union helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelmill.operators.sizing import get_shuffle_partitions

TILE_ROWS = 2_000
# Caps the broadcast size. Any key outside the top 10,000 yields under 1/10,000 of the join output.
MAX_TILED_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Build a small inline ``VALUES`` table of names and numbers taken from the schema.

    Reports join against it to list a table or a topic even when it has no rows.
    """
    values = ", ".join(f"({', '.join(map(repr, row))})" for row in rows)
    return spark.sql(f"VALUES {values} AS literals({', '.join(columns)})")


def count_join_matches(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count ``left_rows``, ``right_rows`` and output ``pairs`` for each matching join key."""
    tagged_keys = left.select(*on, lit(True).alias("_is_left")).unionByName(
        right.select(*on, lit(False).alias("_is_left"))
    )
    return (
        tagged_keys.groupBy(*on)
        .agg(
            count_if("_is_left").alias("left_rows"),
            count_if(~col("_is_left")).alias("right_rows"),
        )
        .withColumn("pairs", col("left_rows").cast("double") * col("right_rows"))
        .filter("pairs > 0")
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner equi-join, salting skewed keys.

    Adaptive query execution detects skew by input size, so it misses keys with a large output. Here
    each side of a skewed key is salted into tiles of about ``TILE_ROWS`` rows, and each pair of
    tiles is joined in its own task. Both inputs are read twice.
    """
    skewed_keys = broadcast(
        count_join_matches(left, right, on)
        .filter(greatest("left_rows", "right_rows") > TILE_ROWS)
        .orderBy(desc("pairs"), *on)
        .limit(MAX_TILED_KEYS)
        .drop("pairs")
    )
    num_partitions = num_partitions or get_shuffle_partitions(left.sparkSession)
    join_keys = [*on, "_left_tile", "_right_tile"]

    def tile_count(side: str) -> Column:
        required_tiles = coalesce(ceil(col(f"{side}_rows") / TILE_ROWS), lit(1))
        return least(required_tiles, lit(num_partitions))

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = rows.join(skewed_keys, list(on), "left").select(
            *rows.columns,
            pmod(xxhash64(*rows.columns), tile_count(side)).alias(f"_{side}_tile"),
            explode(sequence(lit(0), tile_count(other_side) - 1)).alias(
                f"_{other_side}_tile"
            ),
        )
        return salted.repartition(num_partitions, *join_keys)

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left").hint("merge"), join_keys
    )
    return joined.drop("_left_tile", "_right_tile")

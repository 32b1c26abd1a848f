"""Top-k row selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc_nulls_last, row_number


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
    share_ties: bool = False,
) -> DataFrame:
    """Return each group's rows ranked 1 to ``k``, with the rank as a bigint in ``rank_col``.

    Filtering directly on the rank lets Spark limit each group to ``k`` rows per task before the
    shuffle, so large groups do not cause skew.
    """
    rank_expr = dense_rank() if share_ties else row_number()
    ranked = df.withColumn(
        rank_col, rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``."""
    return top_k(df, keys, order_by, 1, "_position").drop("_position")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls rank lowest."""
    return first_per_key(df, keys, [desc_nulls_last(column) for column in order_by])

"""Metric aggregation for dashboard charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def aggregate_metrics(
    df: DataFrame,
    group_by: Sequence[str],
    metrics: Mapping[str, Column],
    order_by: str | None = None,
    limit: int = 10_000,
    position: str = "position",
) -> DataFrame:
    """Compute named ``metrics`` per group.

    If ``order_by`` names a metric, only the top ``limit`` groups by that metric are returned,
    numbered from 1 in the ``position`` column. Ties are broken by the grouping columns.
    """
    aggregated = df.groupBy(*group_by).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    if order_by is None:
        return aggregated
    sort_columns = [desc(order_by), *group_by]
    # The unpartitioned window is safe because it runs after the limit.
    row_number = F.row_number().over(Window.orderBy(*sort_columns)).cast("bigint")
    return (
        aggregated.orderBy(*sort_columns).limit(limit).withColumn(position, row_number)
    )

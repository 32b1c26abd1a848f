"""Frequent itemset mining that uses joins to extend itemsets one item at a time, to any size.

MLlib's FP-growth needs each basket as one array and all frequent items in one process. Here every
step is a join or an aggregation. An itemset with support of at least ``s`` is still found after
excluding any ``s - 1`` baskets, so its largest baskets are skipped during candidate generation and
only used for verification. A very large basket therefore costs one lookup per candidate instead of
being quadratic in its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, expr

from reelmill.operators.joins import grid_join, union_all
from reelmill.operators.ranking import top_k
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.scratch import materialize

# Baskets up to this size are cheap enough to always use for candidate generation.
SMALL_BASKET = 32
# Only extend an itemset with items greater than its last one, to avoid generating duplicates.
_IS_GREATER = "item > element_at(items, -1)"


def _generate_and_verify_candidates(
    occurrences: DataFrame, basket_items: DataFrame, max_skipped: int
) -> DataFrame:
    large_baskets = occurrences.filter(col("basket_size") > SMALL_BASKET)
    skipped = materialize(
        top_k(large_baskets, ["items"], [desc("basket_size"), "basket"], max_skipped)
    )
    remaining = occurrences.join(skipped, ["items", "basket"], "anti")
    extensions = materialize(
        grid_join(remaining, basket_items, ["basket"]).filter(_IS_GREATER)
    )
    candidates = (
        extensions.select("items", "item")
        .distinct()
        .join(skipped.drop("rank"), "items")
    )
    return extensions.unionByName(
        candidates.join(basket_items, ["basket", "item"], "semi")
    )


def find_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Find itemsets of two or more items that occur in at least ``min_support`` baskets.

    Takes materialized, distinct ``(basket, item)`` rows and returns sorted ``items`` arrays with
    their ``support``.
    """
    sizes = baskets.groupBy("basket").agg(count("*").alias("basket_size"))
    with_sizes = materialize(
        baskets.join(
            broadcast_or_materialize(sizes.filter("basket_size > 1")), "basket"
        )
    )
    all_small = with_sizes.filter(col("basket_size") > SMALL_BASKET).isEmpty()
    basket_items = with_sizes.select("basket", "item")
    occurrences = with_sizes.select(
        array("item").alias("items"), "basket", "basket_size"
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        if all_small:
            extended = occurrences.join(basket_items, "basket").filter(_IS_GREATER)
        else:
            extended = _generate_and_verify_candidates(
                materialize(occurrences), basket_items, min_support - 1
            )
        extended = materialize(
            extended.withColumn("items", expr("array_append(items, item)")).drop("item")
        )
        supports = extended.groupBy("items").agg(count("*").alias("support"))
        levels.append(materialize(supports.filter(col("support") >= min_support)))
        occurrences = extended.join(levels[-1], "items", "semi")
    return union_all(levels)

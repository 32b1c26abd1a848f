"""Exact set similarity self-join with a Jaccard threshold.

Uses prefix filtering (Bayardo, Ma and Srikant, 2007): with members sorted by ascending frequency,
two similar sets must share a member of their prefixes. Frequent members sort last, so they rarely
generate candidates. A bitmap filter (Sandes, Teodoro and Melo, 2017) then prunes nearly all false
positives within the join.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, count, expr, least

from reelmill.operators.joins import grid_join
from reelmill.operators.ordered import count_before, with_running_aggregates
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.scratch import materialize

_BITMAP_WORDS = [f"word{number}" for number in range(4)]


def _bitmap_word(word_index: int) -> Column:
    """Build the aggregate expression for one 64-bit word of a set's bitmap.

    Each member flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of their sets' symmetric difference.
    """
    bit = f"pmod(hash(member), {64 * len(_BITMAP_WORDS)})"
    return expr(
        f"bit_xor(if({bit} div 64 = {word_index}, shiftleft(1L, {bit} % 64), 0L))"
    )


def _meets_ratio(value: Column, min_ratio: Fraction, total: Column) -> Column:
    return value * min_ratio.denominator >= total * min_ratio.numerator


def find_similar_pairs(
    sets: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``sets`` must contain materialized, distinct ``(item, member)`` rows. Returns ``item``,
    ``other`` (always greater than ``item``), the intersection size ``shared`` and ``jaccard``.
    """
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    # Jaccard similarity t requires an overlap of at least t / (1 + t) of the combined set sizes.
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    size = col("size")
    other_size = col("other_size")

    words = (
        _bitmap_word(index).alias(name) for index, name in enumerate(_BITMAP_WORDS)
    )
    summaries = broadcast_or_materialize(
        sets.groupBy("item")
        .agg(count("*").alias("size"), *words)
        .filter(size >= min_size)
    )
    frequencies = broadcast_or_materialize(
        sets.groupBy("member").agg(count("*").alias("frequency"))
    )
    ordered = with_running_aggregates(
        sets.join(frequencies, "member"),
        ["item"],
        ["frequency", "member"],
        before=count_before(),
    )
    # The overlap is bounded by each set's suffix length, starting at the first shared member.
    prefixes = materialize(
        ordered.join(summaries, "item")
        .withColumn("remaining", size - col("before"))
        .filter(_meets_ratio(col("remaining"), min_jaccard, size))
        .drop("before", "frequency")
    )
    left_prefixes = prefixes.filter(
        _meets_ratio(col("remaining"), overlap_ratio, 2 * size)
    )
    right_prefixes = prefixes.toDF(
        *(c if c == "member" else f"other_{c}" for c in prefixes.columns)
    )
    hamming_distance = sum(
        bit_count(expr(f"{word} ^ other_{word}")) for word in _BITMAP_WORDS
    )
    total_size = size + other_size
    candidates = materialize(
        grid_join(left_prefixes, right_prefixes, ["member"])
        .filter("size < other_size OR (size = other_size AND item < other_item)")
        .filter(
            _meets_ratio(
                least("remaining", "other_remaining"), overlap_ratio, total_size
            )
        )
        .filter(
            _meets_ratio(total_size - hamming_distance, overlap_ratio, 2 * total_size)
        )
        .select("item", "other_item", total_size.alias("sizes"))
        .distinct()
    )
    return (
        grid_join(candidates, sets, ["item"])
        .join(
            sets.withColumnRenamed("item", "other_item"),
            ["other_item", "member"],
            "semi",
        )
        .groupBy("item", "other_item", "sizes")
        .agg(count("*").alias("shared"))
        .filter(_meets_ratio(col("shared"), overlap_ratio, col("sizes")))
        .selectExpr(
            "least(item, other_item) AS item",
            "greatest(item, other_item) AS other",
            "shared",
            "shared / (sizes - shared) AS jaccard",
        )
    )

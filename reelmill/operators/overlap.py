"""Exact top-k set overlap: for each set, find the sets it shares the most members with.

Counting shared members pairs up all sets that contain a member, which is quadratic for a *hub* (a
very frequent member), such as a walk-in account that has rented most films or an actor who appears
in all of them. Hubs are therefore excluded from pair generation, and each set stores its hubs in a
bitset instead. A set's top matches come from:

1. sets that share a non-hub member with it, whose hub overlap is added from the bitsets;
2. sets that share only hubs. Sets with identical bitsets are merged, and the rest are compared tile
   by tile without generating a row per pair. Tiles whose sets have too few hubs to reach the top k
   are pruned.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_distinct,
    array_position,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    rank,
    sequence,
    sort_array,
    struct,
    when,
)

from reelmill.operators.joins import grid_join, count_join_matches
from reelmill.operators.ordered import with_dense_rank
from reelmill.operators.ranking import top_k
from reelmill.operators.sizing import (
    broadcast_or_materialize,
    get_shuffle_partitions,
    estimate_partitions,
)
from reelmill.scratch import materialize

# A member is a hub if it generates at least HUB_MIN_PAIRS pairs, and also either HUB_MIN_SHARE of
# all generated pairs or HUB_MIN_DENSITY of all possible pairs.
HUB_MIN_PAIRS = 100_000
HUB_MIN_SHARE = 0.02
HUB_MIN_DENSITY = 0.01
# Maximum bitset width. Frequent members beyond this limit are treated as non-hubs.
MAX_HUBS = 1024
TILE_BITSETS = 2048
# Maximum array lengths for a member's items and an item's candidates. Longer ones use a join.
MEMBER_ARRAY_LIMIT = 10_000
PARTNER_ARRAY_LIMIT = 1_000_000
# Items with more pairs than this are salted to spread their aggregation over several tasks.
PAIRS_PER_LANE = 100_000


def _top_k_candidates(candidates: DataFrame, key: str, k: int) -> DataFrame:
    return top_k(candidates, [key], [desc("shared"), "other"], k)


def _top_k_per_tile(
    queries: DataFrame, candidates: DataFrame, num_buckets: int, k: int
) -> DataFrame:
    """Return the top ``k`` candidates for each ``(item_hubs, strip)`` row in ``queries``."""

    def score_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        def unpack_bits(column: pa.ChunkedArray) -> np.ndarray:
            words = np.ascontiguousarray(pc.list_flatten(column).to_numpy())
            return (
                np.unpackbits(words.view(np.uint8))
                .reshape(len(column), -1)
                .astype(float)
            )

        if not len(query_tile):
            return pa.table({})
        candidate_tile = candidate_tile.sort_by("turn")
        candidate_bits = unpack_bits(candidate_tile["other_hubs"])
        num_candidates = len(candidate_tile)
        bit_planes = unpack_bits(query_tile["item_hubs"]).reshape(
            len(query_tile), -1, candidate_bits.shape[1]
        )
        weights = 2.0 ** np.arange(bit_planes.shape[1]) @ bit_planes
        # Order by descending overlap, then by candidate position, packed into a single sort key.
        sort_keys = (
            np.arange(num_candidates) - num_candidates * weights @ candidate_bits.T
        )
        top_keys = np.partition(sort_keys, min(k, num_candidates) - 1)[:, :k].astype(
            np.int64
        )
        rows, columns = np.nonzero(top_keys < 0)
        negated_overlaps, positions = np.divmod(top_keys[rows, columns], num_candidates)
        others = candidate_tile["other"].take(positions)
        matches = {"item_hubs": query_tile["item_hubs"].take(rows), "other": others}
        return pa.table({**matches, "shared": -negated_overlaps})

    def group_by_tile(df: DataFrame, bucket: Column):
        tiled = df.withColumn("lane", bucket)
        return tiled.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    tile_keys = ["lane", "strip"]
    # Rank the candidates in Spark, as Arrow cannot sort every type that ``other`` may have.
    candidates = candidates.withColumn(
        "turn", rank().over(Window.partitionBy("strip").orderBy("other"))
    )
    schema = f"item_hubs array<bigint>, other {dict(candidates.dtypes)['other']}, shared bigint"
    return (
        group_by_tile(queries, pmod(F.hash("item_hubs"), lit(num_buckets)))
        .cogroup(
            group_by_tile(candidates, explode(sequence(lit(0), lit(num_buckets - 1))))
        )
        .applyInArrow(score_tile, schema)
    )


class _HubSplit:
    """Two collections of sets, split into non-hub members and hub bitsets.

    Each item has one bitset per binary digit of its weights, concatenated into a single array.
    """

    def __init__(self, left: DataFrame, right: DataFrame):
        self.sizes = materialize(count_join_matches(left, right, ["member"]))
        self._heaviest = left.agg(F.max("weight")).first()[0] or 1
        num_items, num_others = (
            df.agg(approx_count_distinct(key).cast("double")).scalar()
            for df, key in ((left, "item"), (right, "other"))
        )
        total_pairs = self.sizes.agg(F.sum("pairs")).scalar()
        threshold = least(
            total_pairs * HUB_MIN_SHARE, num_items * num_others * HUB_MIN_DENSITY
        )
        hub_candidates = self.sizes.filter(
            col("pairs") >= greatest(threshold, lit(HUB_MIN_PAIRS))
        )
        self.hubs = [
            row.member
            for row in hub_candidates.orderBy(desc("pairs"), "member").take(MAX_HUBS)
        ]
        self._words = ceil(len(self.hubs) / 64)
        self.left, self._items = self._split(
            left, "item", col("weight"), self._heaviest
        )
        self.right, self._others = self._split(right, "other", lit(1), 1)

    def _split(
        self, sets: DataFrame, key: str, weight: Column, max_weight: int
    ) -> tuple[DataFrame, DataFrame | None]:
        if not self.hubs:
            return sets.withColumn(f"{key}_hubs", lit(0)), None
        is_hub = col("member").isin(self.hubs)
        hub_index = (array_position(lit(self.hubs), col("member")) - 1).cast("int")
        bitset_words = (
            expr(
                f"bit_or(shiftleft(bigint(hub div 64 = {word}) * getbit(weight, {bit}), hub))"
            )
            for bit in range(max_weight.bit_length())
            for word in range(self._words)
        )
        hub_bitsets = broadcast_or_materialize(
            sets.filter(is_hub)
            .select(key, hub_index.alias("hub"), weight.alias("weight"))
            .groupBy(key)
            .agg(array(*bitset_words).alias(f"{key}_hubs"))
        )
        return sets.filter(~is_hub).join(hub_bitsets, key, "left"), hub_bitsets

    def shared_hubs(self) -> Column:
        """Return the hubs' weighted contribution to the overlap of an item and another set."""
        counts = (
            f"{2**bit} * bit_count(item_hubs[{bit * self._words + word}] & other_hubs[{word}])"
            for bit in range(self._heaviest.bit_length())
            for word in range(self._words)
        )
        return coalesce(expr(" + ".join(["0", *counts])), lit(0))

    def count_by_join(self, left: DataFrame) -> DataFrame:
        """Compute each given item's overlap with every set that shares a non-hub member with it.

        The partition count scales with the number of pairs. Each item's pairs are co-located in a
        few partitions, so all but its top matches can be pruned locally.
        """
        pair_counts = (
            left.join(self.sizes, "member")
            .groupBy("item")
            .agg(F.sum("right_rows").alias("n"))
        )
        pair_counts = materialize(pair_counts)
        num_partitions = estimate_partitions(
            left.sparkSession, pair_counts.agg(F.sum("n")).first()[0] or 0
        )
        skewed_items = broadcast(pair_counts.filter(col("n") > PAIRS_PER_LANE))
        salt = expr(
            f"pmod(xxhash64(other), nvl(ceil(n / {PAIRS_PER_LANE}), 1)) AS lane"
        )
        return (
            grid_join(left, self.right, ["member"], num_partitions)
            .join(skewed_items, "item", "left")
            .select("item", salt, "other", "weight", self.shared_hubs().alias("bonus"))
            .repartition(num_partitions, "item", "lane")
            .groupBy("item", "lane", "other")
            .agg((F.sum("weight") + F.max("bonus")).alias("shared"))
            .drop("lane")
        )

    def _hub_partners(self, k: int) -> DataFrame:
        """Return each item's top ``k`` matches by hub overlap alone."""
        hub_count = aggregate(
            "other_hubs", lit(0), lambda acc, word: acc + bit_count(word)
        )
        top_per_bitset = top_k(self._others, ["other_hubs"], ["other"], k).withColumn(
            "held", hub_count
        )
        ranked = with_dense_rank(
            top_per_bitset, [], struct(-col("held"), "other"), "place"
        )
        candidates = materialize(
            ranked.withColumn("strip", expr(f"int(place / {TILE_BITSETS})"))
        )
        item_bitsets = materialize(self._items.select("item_hubs").distinct())
        num_buckets = ceil(item_bitsets.count() / TILE_BITSETS)

        queries = item_bitsets.withColumn("strip", lit(0))
        initial_matches = _top_k_per_tile(
            queries, candidates.filter("strip = 0"), num_buckets, k
        )
        matches = materialize(initial_matches)
        # Candidate blocks (``strip``) are ordered by descending hub count. Collecting the last
        # block for each count returns at most one row per hub.
        bounds = (
            candidates.groupBy("held").agg(F.max("strip")).orderBy("held").collect()
        )
        if bounds[0][1] > 0:
            last_blocks = [
                next(end for hub_count, end in bounds if hub_count >= n)
                for n in range(bounds[-1].held + 1)
            ]
            min_overlap = when(count("*") == k, F.min("shared")).otherwise(1)
            max_block = lit(last_blocks)[
                F.ceil(min_overlap / self._heaviest).cast("int")
            ].alias("deepest")
            remaining_queries = (
                matches.groupBy("item_hubs")
                .agg(max_block)
                .filter("deepest > 0")
                .selectExpr("item_hubs", "explode(sequence(1, deepest)) AS strip")
            )
            matches = matches.unionByName(
                _top_k_per_tile(
                    remaining_queries, candidates.filter("strip > 0"), num_buckets, k
                )
            )
        top_matches = materialize(_top_k_candidates(matches, "item_hubs", k))
        return self._items.join(top_matches, "item_hubs").select(
            "item", "other", "shared"
        )

    def best(self, overlaps: DataFrame, k: int, is_eligible: Column) -> DataFrame:
        """Return each item's top ``k`` eligible matches from ``overlaps`` and hub-only overlaps."""
        top_matches = _top_k_candidates(overlaps.filter(is_eligible), "item", k)
        if not self.hubs:
            return top_matches
        # Fetch k + 1 because an item may match itself.
        combined = top_matches.drop("rank").unionByName(
            self._hub_partners(k + 1).filter(is_eligible)
        )
        return _top_k_candidates(
            combined.groupBy("item", "other").agg(F.max("shared").alias("shared")),
            "item",
            k,
        )


def top_overlaps(left: DataFrame, right: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``other`` sets per ``item``, with overlap (``shared``) and ``rank``.

    Args:
        left: Materialized, distinct ``(item, member)`` rows with a positive ``weight``, which is
            the member's contribution to an overlap.
        right: Materialized, distinct ``(other, member)`` rows. Ties are broken by ascending
            ``other``, which may be a struct.
    """
    split = _HubSplit(left, right)
    return split.best(split.count_by_join(split.left), k, lit(True))


def _count_overlaps_by_merge(split: _HubSplit, left: DataFrame, k: int) -> DataFrame:
    """Compute the overlaps that could reach each given item's top ``k``, without a row per pair.

    The item lists of an item's members are merged into one sorted array. A candidate that shares
    several members appears as consecutive duplicates. Of the many that share just one member, only
    the first ``k`` can affect the result.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    oversized_members = split.sizes.filter(col("right_rows") > MEMBER_ARRAY_LIMIT)
    inverted_index = (
        split.right.join(broadcast_or_materialize(oversized_members), "member", "anti")
        .repartition(num_partitions, "member")
        .groupBy("member", "other_hubs")
        .agg(collect_list("other").alias("others"))
    )
    merged = (
        left.repartition(num_partitions, "member")
        .join(inverted_index.hint("merge"), "member")
        .select("item", "others", split.shared_hubs().alias("bonus"))
        .repartition(num_partitions, "item")
        .groupBy("item", "bonus")
        .agg(sort_array(flatten(collect_list("others"))).alias("partners"))
    )
    first_k = F.slice(array_distinct("partners"), 1, k)
    # The filter drops each candidate's first occurrence, so add 1 back to its count.
    return (
        merged.select(
            "*", posexplode(concat("partners", first_k)).alias("place", "other")
        )
        .withColumn("repeats", expr("place < size(partners)"))
        .filter("NOT repeats OR other = get(partners, place - 1)")
        .groupBy("item", "other")
        .agg((1 + count_if("repeats") + F.max("bonus")).alias("shared"))
    )


def top_neighbours(sets: DataFrame, k: int, min_shared: int = 1) -> DataFrame:
    """Like :func:`top_overlaps`, but self-joins materialized, distinct ``(item, member)`` rows."""
    split = _HubSplit(
        sets.withColumn("weight", lit(1)), sets.withColumnRenamed("item", "other")
    )
    oversized_items = materialize(
        split.left.join(split.sizes, "member")
        .groupBy("item")
        .agg(
            F.sum("right_rows").alias("partners"), F.max("right_rows").alias("longest")
        )
        .filter(f"partners > {PARTNER_ARRAY_LIMIT} OR longest > {MEMBER_ARRAY_LIMIT}")
    )
    overlaps = _count_overlaps_by_merge(
        split, split.left.join(oversized_items, "item", "anti"), k + 1
    )
    if not oversized_items.isEmpty():
        overlaps = overlaps.unionByName(
            split.count_by_join(split.left.join(oversized_items, "item", "semi"))
        )
    return split.best(overlaps, k, expr(f"item != other AND shared >= {min_shared}"))

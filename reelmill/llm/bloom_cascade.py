"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the member keys, the second holds the first filter's false positives, the
third holds the member keys that pass the second, and so on until a level has no false positives.
This takes a few bytes per member regardless of key length, and uses only built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    when,
    xxhash64,
)

from reelmill.scratch import materialize, scratch_scope

# Each hash function halves the false positive rate, so fewer levels and Spark jobs are needed.
_MIN_HASHES = 4


class FilterTooLargeError(ValueError):
    """Raised when the cascade would be too large to send to every task."""


def _position(key: Column, level: int, hash_index: Column, num_words: int) -> Column:
    return pmod(xxhash64(lit(level), hash_index, key), lit(64 * num_words))


def _bit_mask(position: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), (position % 64).cast("int")
    )


@dataclass(frozen=True)
class _BloomFilter:
    level: int
    hashes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys_df: DataFrame, level: int, num_hashes: int, num_words: int
    ) -> _BloomFilter:
        exploded_df = keys_df.select(
            "key", explode(sequence(lit(1), lit(num_hashes))).alias("n")
        )
        position = _position(col("key"), level, col("n"), num_words)
        words_df = exploded_df.groupBy(shiftright(position, 6)).agg(
            bit_or(_bit_mask(position))
        )
        words_by_index = dict(words_df.collect())
        return cls(
            level,
            num_hashes,
            [words_by_index.get(index, 0) for index in range(num_words)],
        )

    def passes(self, key: Column) -> Column:
        # Spark constant-folds this; an array literal would create one expression per element.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_set(position: Column) -> Column:
            return (
                words[shiftright(position, 6).cast("int")].bitwiseAND(
                    _bit_mask(position)
                )
                != 0
            )

        hash_indices = sequence(lit(1), lit(self.hashes))
        return forall(
            hash_indices,
            lambda n: is_set(_position(key, self.level, n, len(self.words))),
        )


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership test for keys in the universe that the cascade was built from."""

    levels: list[_BloomFilter]

    @classmethod
    @scratch_scope()
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 32 << 20
    ) -> BloomCascade:
        """Build the cascade from two ``key`` columns. Duplicates are allowed and nulls ignored.

        The universe is scanned twice and only its false positives are shuffled. The filters are
        sent to every task, so exceeding ``max_bytes`` raises :class:`FilterTooLargeError`.
        """
        members_df = materialize(members_df.select("key").dropna().distinct())
        included_df = members_df
        excluded_df = universe_df.select("key").dropna()
        levels, num_excluded = [], excluded_df.count()
        while num_included := included_df.count():
            num_hashes = max(_MIN_HASHES, ceil(log2(1 + num_excluded / num_included)))
            num_words = ceil(num_included * num_hashes / log(2) / 64)
            if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
                raise FilterTooLargeError(
                    f"the cascade needs over {max_bytes} bytes; split the list"
                )
            levels.append(
                _BloomFilter.of(included_df, len(levels), num_hashes, num_words)
            )
            false_positives_df = excluded_df.filter(levels[-1].passes(col("key")))
            if len(levels) == 1:
                false_positives_df = false_positives_df.distinct().join(
                    members_df, "key", "left_anti"
                )
            included_df, excluded_df, num_excluded = (
                materialize(false_positives_df),
                included_df,
                num_included,
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test a key from the universe for membership, based on the first level that rejects it."""
        is_member = when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.passes(key), level.level % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)

"""Exact deduplication by most-significant-digit (MSD) radix partitioning of the text bytes.

Documents are first grouped by length. Each pass splits every group by its next digit (a chunk of
bytes), and a group is resolved once it has one member or no bytes left. Nearly all unique texts
resolve within the first few bytes, so the digit width grows quickly. Equality never relies on a
hash digest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    struct,
    substr,
    substring,
)

from reelmill.llm.corpus import (
    annotate_documents,
    corpus_pass,
    join_by_id,
    deduplicate_by_doc_id,
)
from reelmill.llm.text import null_to_empty, remove_whitespace
from reelmill.scratch import materialize, release

_FIRST_DIGIT_BYTES = 64
_DIGIT_GROWTH = 64
_LAST_DIGIT_BYTES = 1 << 18


def _split(groups_df: DataFrame, width: int) -> DataFrame:
    """Split each ``group`` by the next ``width`` bytes of ``rest``, dropping singleton groups."""
    digits_df = groups_df.withColumns(
        {"digit": substring("rest", 1, width), "rest": substr("rest", lit(width + 1))}
    )
    # Handle skew: counts are combined map-side, and a join with a materialized table can be split.
    subgroups_df = materialize(
        digits_df.groupBy("group", "digit")
        .agg(F.min("doc_id").alias("child"), count("*").alias("members"))
        .filter("members > 1")
    )
    # First-pass digits are small enough for a hash join, which avoids sorting the whole corpus.
    join_hint = "shuffle_hash" if width == _FIRST_DIGIT_BYTES else "merge"
    regrouped_df = digits_df.join(
        subgroups_df.hint(join_hint), ["group", "digit"]
    ).selectExpr(
        "doc_id", "preference", "child AS group", "rest", "length(rest) = 0 AS ended"
    )
    regrouped_df = materialize(regrouped_df)
    release(subgroups_df)
    return regrouped_df


@corpus_pass
def _find_duplicates(
    docs: DataFrame, key: Column | None, prefer: Column | None
) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each document that has a duplicate."""
    key_bytes = (remove_whitespace("text") if key is None else null_to_empty(key)).cast(
        "binary"
    )
    prefer = length(null_to_empty("text")) if prefer is None else prefer
    pending_df = docs.select(
        "doc_id", prefer.alias("preference"), key_bytes.alias("rest")
    )
    pending_df = pending_df.withColumn("group", length("rest"))
    resolved_dfs, width = [], _FIRST_DIGIT_BYTES
    while not resolved_dfs or not pending_df.isEmpty():
        groups_df = _split(pending_df, width)
        resolved_dfs.append(
            groups_df.filter("ended").select("doc_id", "preference", "group")
        )
        pending_df = groups_df.filter("NOT ended")
        width = min(width * _DIGIT_GROWTH, _LAST_DIGIT_BYTES)
    duplicates_df = reduce(DataFrame.unionByName, resolved_dfs)
    keep_id = max_by("doc_id", struct("preference", bitwise_not("doc_id"))).alias(
        "keep_id"
    )
    canonical_df = materialize(
        duplicates_df.groupBy("group").agg(keep_id, count("*").alias("group_size"))
    )
    return duplicates_df.join(canonical_df, "group").select(
        "doc_id", "keep_id", "group_size"
    )


def mark_exact_duplicates(
    docs: DataFrame, key: Column | None = None, prefer: Column | None = None
) -> DataFrame:
    """Flag duplicates by ``key``, adding ``keep_id``, ``group_size`` and ``kept`` columns.

    The key defaults to the full text with whitespace removed, so null, empty and blank texts
    compare equal. Each group keeps the document with the highest ``prefer`` value (text length by
    default), breaking ties by lowest id. Input first goes through :func:`deduplicate_by_doc_id`.
    Empty input gives empty output. Existing columns pass through unless they share a name with
    one of the three added columns.
    """

    def build_dedup_columns(group: Column) -> dict[str, Column]:
        keep_id = coalesce(group.keep_id, "doc_id")
        group_size = coalesce(group.group_size, lit(1))
        return {
            "keep_id": keep_id,
            "group_size": group_size,
            "kept": keep_id == col("doc_id"),
        }

    docs = deduplicate_by_doc_id(docs)
    return annotate_documents(
        docs, _find_duplicates(docs, key, prefer), build_dedup_columns
    )


def drop_exact_duplicates(
    docs: DataFrame, key: Column | None = None, prefer: Column | None = None
) -> DataFrame:
    """Return the documents that :func:`mark_exact_duplicates` keeps, with columns unchanged."""
    docs = deduplicate_by_doc_id(docs)
    duplicates_df = _find_duplicates(docs, key, prefer).filter("doc_id != keep_id")
    return join_by_id(docs, duplicates_df.select("doc_id"), "left_anti")

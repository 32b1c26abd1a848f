"""Sort-based line deduplication across the corpus, using only built-in Spark functions.

Lines are range-partitioned by 128-bit hash and document ID, so a very common line spans several
partitions. Each partition is streamed in order of hash, document ID and position. Only its minimum
and maximum hash can continue into an adjacent partition, so totals are broadcast for just those
two boundary hashes per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    getbit,
    lag,
    length,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
)

from reelmill.llm.corpus import annotate_documents, corpus_pass, deduplicate_by_doc_id
from reelmill.llm.text import (
    WHITESPACE,
    ascii_lower,
    evaluate_once,
    lines,
    null_to_empty,
)
from reelmill.operators.sizing import get_shuffle_partitions
from reelmill.scratch import materialize

_HASH_COLUMNS = ["high", "low"]


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        docs.select("doc_id", posexplode(lines("text")).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_length)
        .withColumn("key", ascii_lower(col("line")))
        .selectExpr(
            "xxhash64(key) AS high", "xxhash64(1, key) AS low", "doc_id", "position"
        )
    )


def _with_occurrence_stats(line_hashes: DataFrame) -> DataFrame:
    """Add each line's document frequency (``documents``) and a ``first`` occurrence flag."""
    partitioned = materialize(
        line_hashes.repartitionByRange(*_HASH_COLUMNS, "doc_id").withColumn(
            "range", spark_partition_id()
        )
    )
    bounds = partitioned.groupBy("range").agg(
        array(F.min("high"), F.max("high")).alias("ends")
    )
    boundary_totals = (
        partitioned.join(
            broadcast(bounds.select(explode("ends").alias("high"))), "high", "left_semi"
        )
        .groupBy(*_HASH_COLUMNS)
        .agg(count_distinct("doc_id").alias("total"), F.min("doc_id").alias("earliest"))
    )
    hash_window = Window.partitionBy("range", *_HASH_COLUMNS).orderBy(
        "doc_id", "position"
    )
    unbounded_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_doc_id = coalesce("earliest", F.min("doc_id").over(unbounded_window))
    return (
        partitioned.repartitionById(
            get_shuffle_partitions(line_hashes.sparkSession), col("range")
        )
        .withColumn("opens", ~lag("doc_id").over(hash_window).eqNullSafe(col("doc_id")))
        .join(broadcast(boundary_totals), _HASH_COLUMNS, "left")
        .select(
            "doc_id",
            "position",
            coalesce("total", count_if("opens").over(unbounded_window)).alias(
                "documents"
            ),
            (col("opens") & (col("doc_id") == first_doc_id)).alias("first"),
        )
    )


@corpus_pass
def keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return ``keep_bitmap`` and ``n_dropped`` for each ``doc_id`` with at least one dropped line.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    ``min_length`` characters that appears in at least ``min_documents`` documents is dropped
    everywhere. With ``keep_first``, its first occurrence in the lowest ``doc_id`` is kept.

    A bitmap maps index ``n`` to a 64-bit word whose set bits mark the lines to keep, starting at
    line ``64 * n``. Words with all bits set are omitted. A null or empty text has one empty line,
    and long texts are not truncated. IDs are handled by :func:`deduplicate_by_doc_id`, empty input
    yields empty output, and other columns are ignored.
    """
    occurrences = _with_occurrence_stats(
        materialize(_hash_lines(deduplicate_by_doc_id(docs), min_length))
    )
    is_exempt = col("first") & lit(keep_first)
    dropped_lines = occurrences.filter((col("documents") >= min_documents) & ~is_exempt)
    bitmap_words = dropped_lines.groupBy(
        "doc_id", shiftright("position", 6).alias("word")
    ).agg(expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
    bitmap = map_from_entries(sort_array(collect_list(struct("word", "bits"))))
    return bitmap_words.groupBy("doc_id").agg(
        bitmap.alias("keep_bitmap"), F.sum(64 - bit_count("bits")).alias("n_dropped")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` to the lines kept by :func:`keep_bitmaps`, joined by line feeds.

    A null text becomes an empty string. Adds ``n_lines`` (the count before filtering) and
    ``n_dropped``. Other columns pass through unchanged.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        def rebuild_text(text_lines: Column) -> Column:
            def get_bitmap_word(index: Column) -> Column:
                return coalesce(try_element_at(annotation.keep_bitmap, index), lit(-1))

            def filter_lines(bits: Column) -> Column:
                return F.filter(
                    text_lines, lambda _, i: getbit(bits[shiftright(i, 6)], i % 64) == 1
                )

            word_indices = sequence(lit(0), shiftright(size(text_lines), 6))
            return array_join(
                evaluate_once(transform(word_indices, get_bitmap_word), filter_lines),
                "\n",
            )

        return {
            "text": when(annotation.isNull(), null_to_empty("text")).otherwise(
                evaluate_once(lines("text"), rebuild_text)
            ),
            "n_lines": size(lines("text")).cast("bigint"),
            "n_dropped": coalesce(annotation.n_dropped, lit(0)),
        }

    return annotate_documents(deduplicate_by_doc_id(docs), bitmaps, build_columns)

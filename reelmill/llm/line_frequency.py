"""A quality rule against boilerplate: lines that many documents of one host repeat.

Built-in functions only. The verdicts need one scan, and shuffle hashes but no text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmill.llm.corpus import (
    annotate_documents,
    corpus_pass,
    unique_column_name,
    deduplicate_by_doc_id,
)
from reelmill.llm.text import WORD_PATTERN, evaluate_once, lines, null_to_empty, words
from reelmill.scratch import materialize


@dataclass(frozen=True)
class QualityThresholds:
    """When a line is boilerplate, and when a document is rejected.

    A line goes if more than ``line_documents`` documents of its host have it, or more than
    ``line_share`` of them, but ``harmless_documents`` may always have it. A document that loses
    lines is depleted if less than ``kept_share`` of its letters or under ``kept_letters`` remain.
    It also fails with under ``min_words`` words, or over ``repeat_percent`` in repeated phrases.
    """

    line_documents: int = 20
    line_share: float = 0.1
    harmless_documents: int = 4
    kept_share: float = 0.3
    kept_letters: int = 100
    min_words: int = 50
    repeat_percent: int = 50


def _sorted_trigrams(tokens: Column) -> Column:
    """Every three consecutive words with their position, so that equal ones are neighbours."""
    count = size(tokens) - 2
    shifted = [
        F.slice(tokens, start, count).alias(name) for start, name in enumerate("abc", 1)
    ]
    positions = sequence(lit(1), count).alias("at")
    return when(count > 0, sort_array(arrays_zip(*shifted, positions)))


def _count_words_in_repeated_trigrams(phrases: Column) -> Column:
    def equals(phrase: Column, index: Column) -> Column:
        other = get(phrases, index)
        return (phrase.c == other.c) & (phrase.b == other.b) & (phrase.a == other.a)

    repeated = F.filter(phrases, lambda p, i: equals(p, i - 1) | equals(p, i + 1))
    covered = flatten(transform(repeated, lambda p: array(p.at, p.at + 1, p.at + 2)))
    return coalesce(array_size(array_distinct(covered)), lit(0))


def _compute_document_stats(docs: DataFrame, host: Column) -> DataFrame:
    """The counts of each document, and the ``hash`` and number of ``letters`` of its ``lines``."""

    def summary(letters: Column) -> Column:
        return struct(xxhash64(letters).alias("hash"), length(letters).alias("letters"))

    split = docs.select(
        "doc_id",
        xxhash64(host).alias("host"),
        regexp_count(null_to_empty("text"), lit("[#*$%&|<>]")).alias("n_symbols"),
        words("text").alias("words"),
        lines("text").alias("lines"),
    ).withColumn("phrases", _sorted_trigrams(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": evaluate_once(
            F.filter("lines", lambda line: line.rlike(WORD_PATTERN)),
            lambda filled: size(filled) - size(array_distinct(filled)),
        ),
        "n_repeat_words": _count_words_in_repeated_trigrams(col("phrases")),
    }
    normalised = transform(
        "lines", lambda line: lower(regexp_replace(line, r"\P{L}+", ""))
    )
    return split.select(
        "doc_id",
        "host",
        transform(normalised, summary).alias("lines"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _find_boilerplate_lines(
    measured: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """The ``(host, hash)`` of the lines that are above the limits."""
    distinct = array_distinct(F.filter("lines", lambda line: line.letters > 0).hash)
    common = (
        measured.select("host", explode(distinct).alias("hash"))
        .groupBy("host", "hash")
        .count()
        .filter(col("count") > limits.harmless_documents)
    )
    limit = least(lit(limits.line_documents), limits.line_share * F.count("*"))
    host_limits = materialize(measured.groupBy("host").agg(limit.alias("allowed")))
    return (
        common.join(host_limits, "host")
        .filter("count > allowed")
        .select("host", "hash")
    )


@corpus_pass
def quality_verdicts(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Judge each document by its own counts and by what is left of it without boilerplate.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (words in three-word phrases that occur twice); ``removed_lines``, the
    positions of its boilerplate; and the flags ``base_failed``, ``depleted`` and ``kept``.

    Lines are compared by their lower-cased letters, so a date or counter makes no difference, and
    a line without letters always stays. A line counts once per document, and a count equal to a
    limit passes. Documents without a host are one host. A null or empty text has no words and
    fails; a long one is read whole. Ids are read by :func:`unique_documents`, no rows give no
    rows, and other columns are ignored.
    """
    measured = materialize(_compute_document_stats(deduplicate_by_doc_id(docs), host))
    removed = (
        measured.select("doc_id", "host", posexplode("lines").alias("position", "line"))
        .select("doc_id", "host", "position", "line.*")
        .filter("letters > 0")
        .join(materialize(_find_boilerplate_lines(measured, limits)), ["host", "hash"])
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("position")).alias("removed_lines"),
            F.sum("letters").alias("lost"),
        )
    )
    letters = aggregate(
        "lines.letters", lit(0).cast("bigint"), lambda total, n: total + n
    )
    needed = greatest(limits.kept_share * letters, lit(limits.kept_letters))
    repetitive = 100 * col("n_repeat_words") > limits.repeat_percent * col("n_words")
    flags = {
        "removed_lines": coalesce("removed_lines", array()),
        "base_failed": (col("n_words") < limits.min_words) | repetitive,
        "depleted": coalesce(letters - col("lost") < needed, lit(False)),
    }
    judged = measured.join(removed, "doc_id", "left").withColumns(flags)
    kept = ~col("base_failed") & ~col("depleted")
    return judged.withColumn("kept", kept).drop("host", "lines", "lost")


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """The documents that :func:`quality_verdicts` keeps, with all columns and less boilerplate."""
    docs, kept = deduplicate_by_doc_id(docs), unique_column_name(docs, "kept")

    def cleaned(verdict: Column) -> dict[str, Column]:
        def remaining(parts: Column) -> Column:
            staying = array_except(
                sequence(lit(0), size(parts) - 1), verdict.removed_lines
            )
            return array_join(
                transform(staying, lambda position: parts[position]), "\n"
            )

        return {"text": evaluate_once(lines("text"), remaining), kept: verdict.kept}

    verdicts = quality_verdicts(docs, host, limits).select(
        "doc_id", "removed_lines", "kept"
    )
    return annotate_documents(docs, verdicts, cleaned).filter(kept).drop(kept)

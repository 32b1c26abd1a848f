"""Queries that run each operator with its production settings on a full input table.

The results are reports that contain digests instead of raw text and token ids. The data directory
contains ``documents.parquet`` (doc_id, text, source), ``labels.parquet`` (doc_id, quality, toxic)
and ``pages.parquet`` (page_id, url).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, crc32, lit, sha2, size, struct

from reelmill.llm.corpus import read_table
from reelmill.llm.exact_dedup import mark_exact_duplicates
from reelmill.llm.jaccard_join import jaccard_components
from reelmill.llm.line_dedup import apply_bitmaps, keep_bitmaps
from reelmill.llm.line_frequency import quality_verdicts
from reelmill.llm.mixing import assign_cyclic_weights, plan_mix
from reelmill.llm.packing import pack_sequences
from reelmill.llm.sharding import assign_shards
from reelmill.llm.substring_dedup import remove_spans, repeated_spans
from reelmill.llm.text import null_to_empty, remove_whitespace, words
from reelmill.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from reelmill.llm.url_filter import classify_urls

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def train_moderation_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the two annotated labels: junk first, then toxic."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", col("quality") == 0
    )
    return train_chain(
        read_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix the size of the corpus, with at most three epochs per document."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def pack_training_segments(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_sequences(docs, tokenizer_path, END_ID, min_cut=32).select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "loss_tokens", "ids"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents")
    with_checksum = docs.withColumn(
        "text_crc32", crc32(null_to_empty("text").cast("binary"))
    )
    return assign_shards(with_checksum, shards=8).selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law"),
        *("shard", "slot", "int(NULL) AS grown_shard"),
    )


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and reject short, repetitive or mostly boilerplate documents."""
    return quality_verdicts(
        read_table(spark, data_dir, "documents"), host="source"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "depleted"),
        size("removed_lines").cast("bigint").alias("n_frequent_lines"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, threshold=0.75, shingle_words=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, defaulting to allow."""
    rule_structs = (struct(*map(lit, rule)) for rule in URL_RULES)
    rules = spark.tvf.inline(array(*rule_structs)).toDF("verdict", "host", "path")
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    docs = read_table(spark, data_dir, "documents")
    with_digest = docs.withColumn("text_sha256", sha2(remove_whitespace("text"), 256))
    marked = mark_exact_duplicates(with_digest)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier chain trained on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_moderation_chain(spark, data_dir))
    return scored.selectExpr("doc_id", "p_junk", "p_toxic", "NOT kept AS toxic", "kept")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of lines that appear in ten or more documents."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = apply_bitmaps(
        docs, keep_bitmaps(docs, min_documents=10, keep_first=False)
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return plan_training_mix(read_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words that also appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(array_join(words("text"), " "), 256).alias("kept_sha256")
    cleaned = remove_spans(docs, repeated_spans(docs, min_words=50))
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the training sequence and offset of each document segment."""
    return pack_training_segments(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")

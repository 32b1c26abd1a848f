"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, which is materialized as Parquet. Mixing emits
one row per copy of a document; packing emits one row per segment.

All stages process texts without truncation and return empty output for empty input. All but the
last pass retained rows through unchanged, including extra columns of any name.

    python corpus_pipeline.py <data_dir> <out_dir>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.corpus import corpus_pass, read_table
from reelmill.llm.exact_dedup import drop_exact_duplicates
from reelmill.llm.jaccard_join import drop_near_duplicates
from reelmill.llm.mixing import apply_mix
from reelmill.llm.packing import assemble_sequences
from reelmill.llm.queries import (
    train_moderation_chain,
    plan_training_mix,
    pack_training_segments,
)
from reelmill.llm.toxicity import drop_toxic
from reelmill.scratch import release
from reelmill.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``.

    Rows are classified independently, so null and duplicate ids are allowed. Null and blank texts
    are kept.
    """
    return drop_toxic(docs, train_moderation_chain(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id.

    Null and blank texts compare equal. Null ids are dropped and rows are deduplicated by id.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, based on five-word shingles.

    Null and blank texts are kept. Null ids are dropped and rows are deduplicated by id.
    """
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count.

    A null source is treated as its own source. Rows with no words or a null id are dropped, and
    rows are deduplicated by id.
    """
    return apply_mix(docs, plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their token ids into training sequences.

    Every row is packed regardless of its id. A null or blank text yields only the end token.
    """
    return pack_training_segments(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, releasing each stage's table once the next is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = corpus_pass(lambda df: stage(spark, df, sf_dir))(docs)
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into padded training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()

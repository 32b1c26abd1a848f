"""Shared helpers for corpus operators: deduplicating by id and joining results to documents."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from reelmill.operators.ranking import first_per_key
from reelmill.scratch import materialized

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row with the
    lexicographically greatest text is kept. Texts are shuffled only if an id-only check finds
    duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    temp_col = unique_column_name(docs)
    nested_df = docs.select("doc_id", struct("*").alias(temp_col))
    order_by = [col(temp_col)["text"].desc_nulls_last(), to_json(temp_col)]
    return first_per_key(nested_df, ["doc_id"], order_by).select(f"{temp_col}.*")


def unique_column_name(df: DataFrame, name: str = "_work") -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, expr: Column, derive_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add or replace columns derived from a single expensive expression."""
    temp_col = unique_column_name(df)
    return (
        df.withColumn(temp_col, expr)
        .withColumns(derive_columns(col(temp_col)))
        .drop(temp_col)
    )


def join_by_id(
    docs: DataFrame, metadata_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to narrow metadata on ``doc_id``, using a shuffle hash join at any scale.

    The metadata grows with the corpus, so it is never broadcast. Each task builds a hash table
    from its metadata partition and probes it with the documents, which avoids sorting the texts.
    """
    return docs.join(metadata_df.hint("shuffle_hash"), "doc_id", how)


def annotate_documents(
    docs: DataFrame,
    metadata_df: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]] | None = None,
) -> DataFrame:
    """Left-join documents to ``metadata_df``, which must have at most one row per ``doc_id``.

    If given, ``derive_columns`` receives that row as a struct (null if unmatched) and returns the
    columns to add instead. New columns replace those of the same name; all others pass through.
    """
    temp_col = unique_column_name(docs)
    fields = [column for column in metadata_df.columns if column != "doc_id"]
    joined_df = join_by_id(
        docs, metadata_df.select("doc_id", struct(*fields).alias(temp_col)), "left"
    )
    new_columns = (
        derive_columns(col(temp_col))
        if derive_columns
        else {field: col(temp_col)[field] for field in fields}
    )
    return joined_df.withColumns(new_columns).drop(temp_col)


def corpus_pass(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step transform to materialize its result and free disk space eagerly.

    Each step writes a table to shared storage, so its shuffle files are never needed again. Spark
    would otherwise retain them, each as large as the corpus, until garbage collection.
    """

    @wraps(build)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return materialized(build)(df, *args, **kwargs)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    return wrapper

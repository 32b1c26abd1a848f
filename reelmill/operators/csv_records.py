"""Map the fields of CSV records to the column names in their file's header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    struct,
)

from reelmill.functions import csv_text
from reelmill.operators.decode import cast_and_validate
from reelmill.operators.ordered import sum_before, with_running_aggregates
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.schema import TableSpec
from reelmill.scratch import materialize

PAGE_RECORDS = 16_384


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Parse each file's first record and return one materialized row per file.

    ``header`` lists the column names as written. ``names`` replaces repeat occurrences with null.
    """
    header = csv_text.fields(col("record_text")).alias("header")
    names = expr(
        "transform(header, (name, i) -> if(array_position(header, name) > i, name, NULL))"
    )
    headers = records.filter("is_header").select(
        "file", "export_id", "table_name", header
    )
    return materialize(headers.withColumn("names", names))


def with_field_map(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return non-header records with ``members``, a map from column name to text in header order.

    Empty fields are empty strings and missing fields are null. Extra fields are dropped.
    ``surplus_fields`` is the field count minus the header length, so it is negative for a short
    record.
    """
    body = records.filter("NOT is_header").drop("is_header")
    return (
        body.join(headers.drop("export_id", "table_name"), "file")
        .withColumn("fields", csv_text.fields(col("record_text")))
        .selectExpr(
            *body.columns,
            "map_from_entries(filter(arrays_zip(names, fields), pair -> pair.names IS NOT NULL))"
            " AS members",
            "array_size(fields) - array_size(header) AS surplus_fields",
        )
    )


def data_records(records: DataFrame) -> DataFrame:
    """Return the non-empty records after each header, parsed by :func:`with_field_map`."""
    return with_field_map(
        records.filter("record_text != ''"), extract_file_headers(records)
    )


def decode_csv_records(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Cast and validate the data records of the tables in ``specs``, as for decoded messages."""
    table_records = records.filter(
        col("table_name").isin([spec.name for spec in specs])
    )
    return cast_and_validate(data_records(table_records), specs, "table_name")


def with_chunks(records: DataFrame, num_chunks: int) -> DataFrame:
    """Add a 1-based ``chunk_no`` and ``chunk_position`` per file to materialized records.

    Chunks follow record order and differ in size by at most one, with the larger ones first.
    A file's parts are treated as one file, ordered by name. This is ``ntile`` without shuffling a
    whole file to one task: records are bucketed into pages by record number, a running count gives
    each page's offset, and each record is ranked only within its page.
    """
    file_key = struct("export_id", "table_name")
    page = expr(f"record_no div {PAGE_RECORDS}")
    paged = records.withColumns({"whole": file_key, "page": page})
    page_key = ["whole", "file", "page"]
    page_counts = materialize(paged.groupBy(*page_key).count())
    file_counts = broadcast_or_materialize(
        page_counts.groupBy("whole").agg(F.sum("count").alias("size"))
    )
    offsets = with_running_aggregates(
        page_counts, ["whole"], ["file", "page"], before=sum_before("count")
    )
    offsets = offsets.join(file_counts, "whole").withColumn(
        "page_id", monotonically_increasing_id()
    )
    rank_in_page = row_number().over(Window.partitionBy("page_id").orderBy("record_no"))
    return (
        paged.join(materialize(offsets), page_key)
        .withColumn("i", col("before") + rank_in_page - 1)
        .selectExpr(
            "*", f"size div {num_chunks} AS short", f"size % {num_chunks} AS longer"
        )
        .selectExpr(
            "*",
            "if(i < longer * (short + 1), i div (short + 1), (i - longer) div short) AS chunk",
        )
        .selectExpr(
            *records.columns,
            "int(chunk + 1) AS chunk_no",
            "i - chunk * short - least(chunk, longer) + 1 AS chunk_position",
        )
    )

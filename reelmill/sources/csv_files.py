"""Write typed tables as UTF-8 CSV exports with headers, and read exports as raw records.

An export is a directory with one ``<table>.csv`` per table, which is either a single file or a
directory of part files that each have a header. Multiple exports are stored in numbered sibling
directories.
"""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from reelmill import files
from reelmill.functions import csv_text
from reelmill.functions.values import to_text_sql
from reelmill.operators.ordered import max_before, with_running_aggregates
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.schema import TOPICS, TableSpec
from reelmill.scratch import materialize
from reelmill.session import run_concurrently
from reelmill.sinks.warehouse import SnapshotTable

logger = logging.getLogger(__name__)

_SOURCE_COLUMNS = ("export_id", "table_name", "file")
_RECORDS_TABLE = "csv_records.parquet"
_RECORDS_DDL = (
    "export_id bigint, table_name string, record_no bigint, record_text string"
)
_LINE_END = "\r\n"
_SPLIT_KEY = ["file", "split"]


def read_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exports that are already split into records and stored alongside the landed tables.

    Adds a ``file`` column and an ``is_header`` flag that marks each file's first record.
    """
    file_key = ["export_id", "table_name"]
    records_df = spark.read.schema(_RECORDS_DDL).parquet(f"{data_dir}/{_RECORDS_TABLE}")
    header_positions_df = records_df.groupBy(*file_key).agg(
        F.min("record_no").alias("first_no")
    )
    return records_df.join(
        broadcast_or_materialize(header_positions_df), file_key
    ).select(
        *records_df.columns,
        concat_ws("/", *file_key).alias("file"),
        (col("record_no") == col("first_no")).alias("is_header"),
    )


def load_export_records(
    spark: SparkSession, export_dir: str, tables: Sequence[str] = TOPICS
) -> DataFrame:
    """Load records from the Parquet table in ``export_dir``, falling back to its CSV files.

    For CSV input, only the files for ``tables`` are read, and missing files are logged.
    """
    if files.glob(spark, f"{export_dir}/{_RECORDS_TABLE}"):
        return read_stored_records(spark, export_dir)
    return read_records(spark, export_dir, tables, skip_missing=True)


def write_exports(
    spark: SparkSession, tables: Mapping[TableSpec, DataFrame], export_dir: str
) -> None:
    """Write the tables as a new version of the exports in ``export_dir``, without a shuffle.

    Each task writes one file with a header, so a large table spans multiple exports.
    """

    def write_table(version_dir: files.ManagedDirectory, spec: TableSpec) -> None:
        header = ",".join(spec.columns)
        record = csv_text.format_csv_record(
            [expr(to_text_sql(field)) for field in spec.fields]
        )
        # The lower 33 bits of the generated id are the row index within the partition.
        is_first = monotonically_increasing_id() % 2**33 == 0
        lines_df = tables[spec].select(
            concat_ws(_LINE_END, when(is_first, header), record)
        )
        if tables[spec].isEmpty():
            lines_df = spark.range(1, numPartitions=1).select(lit(header))
        lines_df.write.text(f"{version_dir.path}/_{spec.name}", lineSep=_LINE_END)
        file_sizes = files.sizes(spark, f"{version_dir.path}/_{spec.name}/part-*")
        for export_id, part in enumerate(sorted(filter(file_sizes.get, file_sizes)), 1):
            target = f"{version_dir.path}/{export_id}/{spec.name}.csv"
            version_dir.move(f"_{spec.name}/{posixpath.basename(part)}", target)

    with SnapshotTable(spark, export_dir).new_version() as version_dir:
        run_concurrently(
            spark, [partial(write_table, version_dir, spec) for spec in tables]
        )


def find_files(
    spark: SparkSession, export_dir: str, tables: Sequence[str]
) -> tuple[list[str], ...]:
    """Return the existing and missing CSV paths for ``tables`` across all exports."""
    if (snapshot := SnapshotTable(spark, export_dir)).version() is not None:
        export_dir = snapshot.location()
    exports = [
        path
        for path in files.glob(spark, f"{export_dir}/*")
        if re.search(r"/-?\d+$", path)
    ]
    found = set(
        files.glob(spark, f"{export_dir}/*/*.csv" if exports else f"{export_dir}/*.csv")
    )
    exports = exports or files.glob(spark, export_dir)
    if not exports:
        raise FileNotFoundError(f"no export folder at {export_dir}")
    expected = [f"{export}/{table}.csv" for export in exports for table in tables]
    return [path for path in expected if path in found], sorted(set(expected) - found)


def read_records(
    spark: SparkSession,
    export_dir: str,
    tables: Sequence[str],
    skip_missing: bool = False,
) -> DataFrame:
    """Read CSV exports into the same schema as :func:`read_stored_records`.

    A missing file raises an error unless ``skip_missing`` is set, in which case it is logged.
    Large files are split across tasks even if their fields contain line breaks, which Spark's
    ``multiLine`` option would prevent.
    """
    present, missing = find_files(spark, export_dir, tables)
    if missing and not skip_missing:
        raise FileNotFoundError(f"missing CSV files: {', '.join(missing)}")
    for path in missing:
        logger.warning("CSV file %s is missing; going on without it", path)
    if not present:
        return spark.createDataFrame(
            [], f"{_RECORDS_DDL}, file string, is_header boolean"
        )

    return _join_quoted_lines(
        _read_lines_with_quote_state(spark, present), tables
    ).selectExpr(
        "export_id",
        "table_name",
        "line_no AS record_no",
        "if(endswith(line, char(13)), left(line, length(line) - 1), line) AS record_text",
        "file",
        # The split predicate lets a filter on is_header skip all later splits of a file.
        "split = 0 AND line_no = 0 AS is_header",
    )


def _read_lines_with_quote_state(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each ``line`` and flag whether it ends inside a quoted field.

    ``if_closed`` assumes the line starts outside quotes; ``if_open`` assumes it starts inside.
    """
    line = col("value")
    return materialize(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("id"),
            line.alias("line"),
            csv_text.ends_in_quoted_field(line).alias("if_closed"),
            csv_text.ends_in_quoted_field(line, was_open=True).alias("if_open"),
        )
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Recompute ``if_closed`` and ``if_open`` relative to the window start instead of each row.

    Each transition sets, flips or preserves the quote state, so the current state is the last
    value set, inverted once for every flip since.
    """
    flipped = count_if(expr("if_closed AND NOT if_open")).over(window) % 2 == 1
    last_set = last(
        expr("if(if_closed = if_open, if_open != flipped, NULL)"), ignorenulls=True
    )
    states = {
        name: coalesce(last_set.over(window), lit(initial_state)) != col("flipped")
        for name, initial_state in (("if_closed", False), ("if_open", True))
    }
    return (
        transitions_df.withColumn("flipped", flipped)
        .withColumns(states)
        .drop("flipped")
    )


def _build_split_metadata(
    lines_df: DataFrame, quote_states_df: DataFrame, tables: Sequence[str]
) -> DataFrame:
    """Return the source, line number offset and initial quote state of each input split.

    ``shift`` is the offset from id to line number, ``starts_open`` marks a split that starts
    inside a quoted field, and ``simple`` marks one in which every line is a complete record.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    end_states_df = quote_states_df.groupBy(*_SPLIT_KEY).agg(
        bool_or("if_closed").alias("opens"),
        *(max_by(name, "id").alias(name) for name in ("if_closed", "if_open")),
    )
    line_counts_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"), F.max("id").alias("last_id")
    )
    transitions_df = line_counts_df.join(end_states_df, _SPLIT_KEY, "left").fillna(
        {"if_closed": False, "if_open": True}
    )
    path_pattern = rf"^.*/([^/]*)/({'|'.join(tables)})\.csv(?:/|$)"
    starts_open = lag("if_closed", default=False).over(file_window)
    return _accumulate_quote_state(transitions_df, file_window).select(
        *_SPLIT_KEY,
        regexp_extract("file", path_pattern, 1).try_cast("bigint").alias("export_id"),
        regexp_extract("file", path_pattern, 2).alias("table_name"),
        (F.sum("lines").over(file_window) - 1 - col("last_id")).alias("shift"),
        starts_open.alias("starts_open"),
        (~starts_open & expr("opens IS NOT TRUE")).alias("simple"),
    )


def _join_quoted_lines(lines_df: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Assign line numbers and merge each multi-line record into its first line.

    Each split tracks quotes for both possible initial states, and the preceding splits determine
    which one applies. Lines after an unterminated quote are treated as separate records. Only
    splits that contain part of a multi-line record are regrouped, and only once.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("id")
    quote_states_df = materialize(
        _accumulate_quote_state(
            lines_df.filter("if_closed OR NOT if_open").drop("line"), split_window
        )
    )
    splits_df = materialize(_build_split_metadata(lines_df, quote_states_df, tables))
    was_open = coalesce(lag("is_open").over(split_window), "starts_open")
    boundaries_df = materialize(
        quote_states_df.join(splits_df, _SPLIT_KEY)
        .withColumn("is_open", expr("if(starts_open, if_open, if_closed)"))
        .withColumn("was_open", was_open)
        .filter("is_open != was_open")
        .selectExpr("file", "id + shift AS line_no", "is_open")
    )
    line_to_record_df = materialize(
        with_running_aggregates(
            boundaries_df, ["file"], ["line_no"], start=max_before("line_no")
        )
        .filter("NOT is_open")
        .selectExpr("file", "start", "explode(sequence(start, line_no)) AS line_no")
    )
    numbered_df = lines_df.join(splits_df, _SPLIT_KEY).withColumn(
        "line_no", col("id") + col("shift")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    merged_df = materialize(
        numbered_df.filter("NOT simple")
        .join(line_to_record_df, ["file", "line_no"], "left")
        .groupBy(*_SOURCE_COLUMNS, coalesce("start", "line_no").alias("first_line"))
        .agg(
            F.min("split").alias("split"), array_join(sorted_lines, "\n").alias("line")
        )
        .withColumnRenamed("first_line", "line_no")
    )
    return numbered_df.filter("simple").select(*merged_df.columns).union(merged_df)

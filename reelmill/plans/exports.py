"""Jobs that audit, publish or directly load the branches' CSV exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    expr,
    get_json_object,
    lit,
    when,
)

from reelmill.functions import json_text
from reelmill.operators import decode
from reelmill.operators.csv_records import (
    data_records,
    extract_file_headers,
    decode_csv_records,
    with_chunks,
    with_field_map,
)
from reelmill.operators.ranking import greatest_per_key
from reelmill.schema import (
    RENTAL,
    SPECS,
    TOPICS,
    TableSpec,
    get_table_spec,
    get_table_specs,
)
from reelmill.scratch import materialize, scratch_scope
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.csv_files import load_export_records, read_records, write_exports
from reelmill.sources.landed import TableCatalog
from reelmill.sources.topics import TopicLog, open_log

# Send timestamp format that consumers expect: month first, in UTC.
CREATED_AT_FORMAT = "%m/%d/%Y, %H:%M:%S"


def read_topic_records(
    spark: SparkSession, export_dir: str, topics: Sequence[str]
) -> DataFrame:
    """Read the CSV records for the given topics, including headers."""
    tables = [spec.name for spec in get_table_specs(topics)]
    return load_export_records(spark, export_dir, tables).filter(
        col("table_name").isin(tables)
    )


def record_messages(records: DataFrame) -> DataFrame:
    """Convert already loaded records to messages. See :func:`build_export_messages`."""
    topic = col("table_name").alias("topic")
    payload = json_text.to_compact_json("members")
    return data_records(records).select(
        "export_id", "table_name", "file", "record_no", topic, payload.alias("payload")
    )


def build_export_messages(
    spark: SparkSession, export_dir: str, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Build a ``topic`` and JSON ``payload`` for each data record, keeping its source position.

    JSON members follow the file's header and values are the raw field text; casting and validation
    are left to the consumer. Missing files are logged and skipped.
    """
    return record_messages(read_topic_records(spark, export_dir, topics))


@scratch_scope()
def publish_csv_exports(
    spark: SparkSession,
    export_dir: str,
    out_dir: str | None = None,
    topics: Sequence[str] = TOPICS,
    log: TopicLog | None = None,
) -> DataFrame:
    """Publish a directory of CSV exports and return all messages now in the topics."""
    log = open_log(spark, Warehouse(spark, out_dir).path, log)
    log.publish(build_export_messages(spark, export_dir, topics))
    return log.read(topics).select("topic", col("payload").cast("string"))


def publish_table(
    df: DataFrame, spec: TableSpec, log: TopicLog, sent_at: dt.datetime | None = None
) -> None:
    """Publish typed rows to their topic, timestamped with ``sent_at`` (UTC, defaults to now)."""
    created_at = (sent_at or dt.datetime.now(dt.UTC)).strftime(CREATED_AT_FORMAT)
    payload = decode.encode(spec, {"created_at": lit(created_at)})
    log.publish(df.select(lit(spec.name).alias("topic"), payload.alias("payload")))


def republish_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = RENTAL.name,
    sent_at: dt.datetime | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Replay a landed table to its topic with a send timestamp and return the topic's messages.

    ``sent_at`` is in UTC and defaults to now.
    """
    log = open_log(spark, Warehouse(spark, out_dir).path, log)
    publish_table(
        TableCatalog.in_folder(spark, data_dir)[table],
        get_table_spec(table),
        log,
        sent_at,
    )
    return log.read([table]).select("topic", col("payload").cast("string"))


def republish_stamped_rentals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sent_at: dt.datetime | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Replay the rentals with a send timestamp and return each message with its ``rental_id``."""
    messages = republish_table(spark, data_dir, out_dir, RENTAL.name, sent_at, log)
    rental_id = (
        get_json_object("payload", "$.rental_id").try_cast("bigint").alias("rental_id")
    )
    return messages.select("topic", rental_id, "payload")


def _validate_and_quarantine(
    records: DataFrame, spec: TableSpec, warehouse: Warehouse
) -> DataFrame:
    """Decode a table's records, quarantine invalid ones with their raw text and return the rest."""
    rejected_text = when(col("reason").isNotNull(), col("record_text"))
    decoded = materialize(
        decode_csv_records(records, [spec]).withColumn("record_text", rejected_text)
    )
    source_columns = ("export_id", "file", "record_no", "record_text")
    rejected = decode.filter_rejected(decoded).select(
        *source_columns, "reason", "column_name"
    )
    warehouse.snapshot_table(f"{spec.name}_quarantine").replace(rejected)
    return decode.filter_valid(decoded)


@scratch_scope()
def load_csv_table(
    spark: SparkSession,
    export_dir: str,
    out_dir: str | None = None,
    table: str = "film",
) -> DataFrame:
    """Backfill one typed table directly from CSV exports, keeping every valid record."""
    spec = get_table_spec(table)
    warehouse = Warehouse(spark, out_dir).namespace("backfill")
    records = load_export_records(spark, export_dir, [table])
    valid_rows = _validate_and_quarantine(records, spec, warehouse).select(
        "export_id", *spec.columns
    )
    return warehouse.snapshot_table(table).replace(valid_rows)


@scratch_scope()
def reload_table(
    spark: SparkSession, export_dir: str, out_dir: str, table: str = "inventory"
) -> DataFrame:
    """Truncate and reload a table from CSV exports, keeping the last valid record per key."""
    spec = get_table_spec(table)
    warehouse = Warehouse(spark, out_dir)
    valid_rows = _validate_and_quarantine(
        load_export_records(spark, export_dir, [table]), spec, warehouse
    )
    target_table = warehouse.snapshot_table(table)
    if target_table.version() is not None:
        target_table.truncate()
    latest_rows = greatest_per_key(
        valid_rows, spec.key, ["export_id", "file", "record_no"]
    )
    return target_table.replace(latest_rows.select(*spec.columns))


def audit_files(records: DataFrame) -> DataFrame:
    """Report file presence, header drift and record quality counts per export and table."""
    headers = extract_file_headers(records)
    columns_by_table = create_map(
        *(lit(part) for spec in SPECS for part in (spec.name, spec.columns))
    )
    header_drift = (
        headers.withColumn("columns", columns_by_table[col("table_name")])
        .groupBy("export_id", "table_name")
        .agg(
            expr(
                "bigint(max(array_size(array_except(columns, header)))) AS missing_columns"
            ),
            expr(
                "bigint(max(array_size(filter(header, name -> NOT array_contains(columns, name)))))"
                " AS extra_columns"
            ),
        )
    )
    is_data = col("record_text") != ""
    count_conditions = {
        "empty_records": ~is_data,
        "data_records": is_data,
        "short_records": is_data & (col("surplus_fields") < 0),
        "long_records": is_data & (col("surplus_fields") > 0),
        "invalid_records": is_data & col("reason").isNotNull(),
    }
    counts = (
        decode.cast_and_validate(with_field_map(records, headers), SPECS, "table_name")
        .groupBy("export_id", "table_name")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    join_keys = ["export_id", "table_name"]
    file_stats = header_drift.join(counts, join_keys, "left").fillna(
        0, list(count_conditions)
    )
    exports = headers.select("export_id").distinct()
    expected_files = exports.withColumn("table_name", explode(lit(list(TOPICS))))
    is_present = col("missing_columns").isNotNull().alias("present")
    return expected_files.join(file_stats, join_keys, "left").select(
        *join_keys, is_present, "missing_columns", "extra_columns", *count_conditions
    )


def csv_file_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Check the exports for missing files, header drift, ragged records and invalid values."""
    return audit_files(load_export_records(spark, export_dir))


def ordered_publish_chunks(
    spark: SparkSession, export_dir: str, num_chunks: int = 8
) -> DataFrame:
    """Split each file's data records into ordered chunks whose sizes differ by at most one."""
    records = load_export_records(spark, export_dir).filter(
        "NOT is_header AND record_text != ''"
    )
    positions = materialize(
        records.select("export_id", "table_name", "file", "record_no")
    )
    return with_chunks(positions, num_chunks).drop("file")


def export_tables_to_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = TOPICS,
) -> DataFrame:
    """Write landed tables as CSV exports in ``<out_dir>/exports`` and return their records.

    Previous exports are fully replaced once the new ones are complete. The output directory can
    be passed directly to any job that reads exports.
    """
    landed_tables = TableCatalog.in_folder(spark, data_dir)
    export_dir = f"{Warehouse(spark, out_dir).path}/exports"
    specs = get_table_specs(tables)
    write_exports(spark, {spec: landed_tables[spec.name] for spec in specs}, export_dir)
    records = read_records(
        spark, export_dir, [spec.name for spec in specs], skip_missing=True
    )
    return records.filter("NOT is_header").select("table_name", "record_text")

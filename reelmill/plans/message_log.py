"""Batch jobs that inspect and maintain the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    octet_length,
    struct,
    when,
)

from reelmill.functions import json_text
from reelmill.operators import decode
from reelmill.operators.joins import literal_table, union_all
from reelmill.operators.ordered import max_before, with_running_aggregates
from reelmill.operators.ranking import greatest_per_key
from reelmill.operators.versions import PRECEDENCE_COLUMNS
from reelmill.schema import FILM, RENTAL, SPECS, TEXT, TOPICS, TableSpec, get_table_spec
from reelmill.scratch import materialize
from reelmill.sinks.landing import QUARANTINE_COLUMNS
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.landed import TableCatalog
from reelmill.sources.topics import SENT_ORDER, TopicLog, open_log


def decode_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str = RENTAL.name,
    log: TopicLog | None = None,
) -> DataFrame:
    """Decode a topic's valid messages into typed rows with their partition and offset."""
    spec = get_table_spec(topic)
    valid_rows = decode.filter_valid(
        decode.decode(open_log(spark, data_dir, log).read([topic]), [spec])
    )
    return valid_rows.select("partition_no", "msg_offset", *spec.columns)


def decode_film_messages(
    spark: SparkSession, data_dir: str, log: TopicLog | None = None
) -> DataFrame:
    """Decode the film topic, preserving exact monetary values and the original text."""
    return decode_topic(spark, data_dir, FILM.name, log)


def quarantine_bad_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Quarantine invalid and unknown-topic messages with their raw payload and rejection reason."""
    rejected = decode.filter_rejected(
        decode.decode(open_log(spark, data_dir, log).read())
    )
    table = Warehouse(spark, out_dir).snapshot_table("quarantine")
    return table.replace(rejected.select(*QUARANTINE_COLUMNS))


def compact_topic_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Write the latest valid message per key, partitioned by topic, to speed up replays."""
    messages = decode.filter_valid(
        decode.decode(open_log(spark, data_dir, log).read(TOPICS))
    )
    compacted = (
        messages.groupBy("topic", "row_key")
        .agg(
            F.max(struct(*SENT_ORDER, "payload")).alias("last"),
            count("*").alias("sent"),
        )
        .selectExpr(
            "topic",
            "row_key",
            "last.partition_no",
            "last.msg_offset",
            "last.event_time",
            "last.payload",
            "sent - 1 AS superseded",
        )
    )
    snapshot = (
        Warehouse(spark, out_dir)
        .snapshot_table("compacted_log")
        .replace(compacted, ["topic"])
    )
    return snapshot.withColumn("payload", col("payload").cast("string"))


def topic_partition_audit(
    spark: SparkSession, data_dir: str, log: TopicLog | None = None
) -> DataFrame:
    """Report each partition's message volume, offset range and offset gaps."""
    partition_keys = ["topic", "partition_no"]
    payload_size = coalesce(octet_length("payload"), lit(0)).alias("bytes")
    messages = (
        open_log(spark, data_dir, log)
        .read()
        .select(*partition_keys, "msg_offset", payload_size)
    )
    offset_gap = coalesce(col("msg_offset") - col("previous") - 1, lit(0))
    return (
        with_running_aggregates(
            messages, partition_keys, ["msg_offset"], previous=max_before("msg_offset")
        )
        .groupBy(*partition_keys)
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(offset_gap).alias("missing_offsets"),
            F.max(offset_gap).alias("largest_gap"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )


def message_schema_drift(
    spark: SparkSession, data_dir: str, log: TopicLog | None = None
) -> DataFrame:
    """Report how often each JSON member is present, absent, empty or not a string, per topic.

    Every parseable JSON object is counted, even if it fails validation.
    """
    tag = json_text.STRING_TAG
    members = json_text.parse_tagged_members(json_text.decode_utf8(col("payload")))
    # Real member names are always tagged, so "" is a safe sentinel for counting the objects.
    member_names = array_append(array_distinct(map_keys("members")), "")
    value = col("members")[col("name")]
    member_stats = (
        open_log(spark, data_dir, log)
        .read(TOPICS)
        .select("topic", members.alias("members"))
        .withColumn("name", explode(member_names))
        .groupBy("topic", "name")
        .agg(
            count("*").alias("present"),
            count_if(value.isNull() | (value == tag)).alias("empty"),
            count_if(~value.startswith(tag)).alias("non_string"),
        )
    )
    member_stats = materialize(member_stats)
    # One row per topic.
    topic_totals = member_stats.filter("name = ''").select(
        "topic", col("present").alias("objects")
    )
    schema_rows = [
        (spec.name, tag + column, True) for spec in SPECS for column in spec.columns
    ]
    declared_columns = literal_table(spark, ["topic", "name", "in_schema"], schema_rows)
    return (
        member_stats.filter("name != ''")
        .join(declared_columns, ["topic", "name"], "full")
        .join(broadcast(topic_totals), "topic", "left")
        .fillna(0)
        .fillna(False)
        .selectExpr(
            "topic",
            "substring(name, 2) AS member_name",
            "in_schema",
            "present",
            "objects - present AS absent",
            "empty",
            "non_string",
        )
    )


def _compare_landed_rows(
    landed_rows: DataFrame, latest_messages: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the update time and an equality flag for each landed row whose key has a message."""
    # Empty strings in messages decode to null, so normalize the landed values to match.
    normalized_columns = (
        f"nullif({f.name}, '') AS {f.name}" if f.type == TEXT else f.name
        for f in spec.fields
    )
    row_struct = struct(*spec.columns)
    topic_messages = latest_messages.filter(col("topic") == spec.name)
    return (
        landed_rows.selectExpr(*normalized_columns)
        .join(
            topic_messages.select(
                "topic", "row_key", *spec.key, row_struct.alias("sent")
            ),
            list(spec.key),
        )
        .select(
            "topic",
            "row_key",
            col("last_update").alias("landed_update"),
            (row_struct == col("sent")).alias("equal"),
        )
    )


def reconcile_log_with_tables(
    spark: SparkSession, data_dir: str, log: TopicLog | None = None
) -> DataFrame:
    """Classify each key's latest message against its table as new, same, stale or changed."""
    tables = TableCatalog.in_folder(spark, data_dir)
    key_columns = ["topic", "row_key"]
    messages = decode.filter_valid(
        decode.decode(open_log(spark, data_dir, log).read(TOPICS))
    )
    latest_messages = materialize(
        greatest_per_key(messages.drop("payload"), key_columns, PRECEDENCE_COLUMNS)
    )
    comparisons = (
        _compare_landed_rows(tables[spec.name], latest_messages, spec) for spec in SPECS
    )
    message_update = F.max("last_update")
    landed_update = F.max("landed_update")
    status = (
        when(count("equal") == 0, "new")
        .when(bool_or("equal"), "same")
        .when(
            coalesce(message_update < landed_update, landed_update.isNotNull()), "stale"
        )
        .otherwise("changed")
    )
    return (
        union_all([latest_messages.select(*key_columns, "last_update"), *comparisons])
        .groupBy(*key_columns)
        .agg(status.alias("status"), count("equal").alias("landed_rows"))
    )

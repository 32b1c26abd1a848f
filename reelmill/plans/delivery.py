"""Publish CSV exports in chunks, with exactly-once delivery across interruptions and reruns.

A journal tracks fully delivered chunks. Each message also identifies its source record in a header,
so after an interrupted delivery the missing records can be determined from the log itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    struct,
    substring_index,
    to_json,
    xxhash64,
)

from reelmill import files
from reelmill.operators.csv_records import with_chunks
from reelmill.operators.joins import union_all
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.plans.exports import (
    build_export_messages,
    record_messages,
    read_topic_records,
)
from reelmill.schema import TOPICS, get_table_specs
from reelmill.scratch import materialize, scratch_scope
from reelmill.sinks.landing import LandingTables, Quarantine
from reelmill.sinks.warehouse import BatchTable, Warehouse
from reelmill.sources.topics import TopicLog, open_log

_ORIGIN_DDL = (
    "file_id bigint, record_no bigint, export_id bigint, chunk_no int, run_no int"
)
_RECORD = ["file_id", "record_no"]
_POSITION = ["topic", "partition_no", "msg_offset"]
_STATUSES = ("landed", "quarantined", "waiting", "unsent", "repeated")


def _read_delivered_messages(log: TopicLog, topics: Sequence[str]) -> DataFrame:
    messages = log.read(topics, with_origin=True)
    return messages.withColumn("origin", from_json("origin", _ORIGIN_DDL)).select(
        "*", "origin.*"
    )


def _compute_file_ids(messages: DataFrame) -> DataFrame:
    """Hash each file's export ID, topic, suffix and content into a location-independent ID."""
    content_hash = bit_xor(xxhash64("record_no", "payload"))
    file_suffix = substring_index("file", ".csv", -1)
    file_id = xxhash64("export_id", "topic", file_suffix, content_hash).alias("file_id")
    return (
        messages.groupBy("file", "export_id", "topic")
        .agg(file_id)
        .select("file", "file_id")
    )


def _compute_fingerprint(records: DataFrame) -> str:
    """Compute a fingerprint of the raw text and position of all records, without parsing them."""
    file_suffix = substring_index("file", ".csv", -1)
    hashes = xxhash64(
        "export_id", "table_name", file_suffix, "record_no", "record_text"
    )
    return "{}_{}".format(*records.agg(count("*"), bit_xor(hashes)).first())


def _listing(journal: Warehouse) -> tuple[BatchTable, int]:
    """Return a chunk journal's table of delivered file IDs and its number of committed batches."""
    commit_markers = files.glob(journal.spark, f"{journal.path}/finished/*")
    return journal.batch_table("files", "file_id bigint"), len(commit_markers)


def _get_pending_records(
    chunks: DataFrame, journals: Mapping[int, Warehouse]
) -> DataFrame:
    """Return the records whose chunk is not yet marked as delivered in its journal."""
    journal_states = {
        chunk_no: _listing(journal) for chunk_no, journal in journals.items()
    }
    delivered = [
        files_table.read(range(num_batches)).select(
            "file_id", lit(chunk_no).alias("chunk_no")
        )
        for chunk_no, (files_table, num_batches) in journal_states.items()
        if num_batches
    ]
    if not delivered:
        return chunks
    return chunks.join(
        broadcast_or_materialize(union_all(delivered)), ["file_id", "chunk_no"], "anti"
    )


def _publish_chunk_once(
    pending: DataFrame, journal: Warehouse, log: TopicLog, topics: Sequence[str]
) -> None:
    """Idempotently publish one chunk of each file and record the file IDs in the chunk journal."""
    spark, unsent = journal.spark, pending
    files_table, batch_id = _listing(journal)
    if batch_id and pending.isEmpty():
        return
    if files.glob(spark, f"{journal.path}/begun/{batch_id}"):
        unsent = pending.join(_read_delivered_messages(log, topics), _RECORD, "anti")
    files.create_marker_file(spark, f"{journal.path}/begun/{batch_id}")
    log.publish(unsent)
    files_table.append(pending.select("file_id").distinct(), batch_id)
    files.create_marker_file(spark, f"{journal.path}/finished/{batch_id}")


@scratch_scope()
def deliver_exports(
    export_dir: str,
    warehouse: Warehouse,
    log: TopicLog,
    topics: Sequence[str] = TOPICS,
    num_chunks: int = 1,
    last_chunk: int | None = None,
) -> None:
    """Publish undelivered chunks up to ``last_chunk``. A modified file is treated as a new file."""
    spark = warehouse.spark
    journal_root = warehouse.namespace("_deliveries")
    files.pin_setting(spark, f"{journal_root.path}/num_chunks", str(num_chunks))
    run_no = len(files.glob(spark, f"{journal_root.path}/runs/*")) + 1
    files.create_marker_file(spark, f"{journal_root.path}/runs/{run_no}")

    records = read_topic_records(spark, export_dir, topics)
    chunk_range = range(1, min(num_chunks, last_chunk or num_chunks) + 1)
    success_marker = f"{journal_root.path}/complete/{len(chunk_range)}_{_compute_fingerprint(records)}"
    if files.glob(spark, success_marker):
        return

    messages = materialize(record_messages(records))
    if num_chunks == 1:
        chunked = messages.withColumn("chunk_no", lit(1))
    else:
        chunked = with_chunks(messages, num_chunks)
    journals = {
        chunk_no: journal_root.namespace(f"chunk_{chunk_no}")
        for chunk_no in chunk_range
    }
    with_file_ids = chunked.join(materialize(_compute_file_ids(messages)), "file")
    pending = _get_pending_records(
        with_file_ids.filter(col("chunk_no") < chunk_range.stop), journals
    )
    pending = pending.select(*_RECORD, "export_id", "chunk_no", "topic", "payload")
    if num_chunks > 1:
        pending = materialize(pending.sortWithinPartitions("chunk_no"))
    run_no_col = lit(run_no).alias("run_no")
    origin = to_json(
        struct("file_id", "record_no", "export_id", "chunk_no", run_no_col)
    )
    with_origin = pending.withColumn("origin", origin)
    for chunk_no, journal in journals.items():
        _publish_chunk_once(
            with_origin.filter(col("chunk_no") == chunk_no), journal, log, topics
        )
    files.create_marker_file(spark, success_marker)


def publish_exports_in_chunks(
    spark: SparkSession,
    export_dir: str,
    out_dir: str | None = None,
    topics: Sequence[str] = TOPICS,
    num_chunks: int = 8,
    last_chunk: int | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Publish each file's chunks in order and return the messages in the topics.

    Resumes from the first undelivered chunk and stops after ``last_chunk``, if given. Each chunk is
    readable before the next chunk of the same file is published.
    """
    warehouse = Warehouse(spark, out_dir)
    log = open_log(spark, warehouse.path, log)
    deliver_exports(export_dir, warehouse, log, topics, num_chunks, last_chunk)
    return _read_delivered_messages(log, topics).selectExpr(
        *("export_id", "topic", "chunk_no", "run_no"),
        *("string(payload) AS payload", "partition_no", "msg_offset"),
    )


def trace_records(
    export_dir: str, landing: Warehouse, log: TopicLog, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Return the source location and delivery ``status`` of every data record in the exports.

    A record is ``unsent`` until :func:`deliver_exports` publishes it from the current version of
    its file. It is then ``waiting`` until ingestion into ``landing`` marks it ``landed`` or
    ``quarantined``. A record duplicated in the log or the tables is ``repeated``.
    """
    messages = materialize(build_export_messages(landing.spark, export_dir, topics))
    records = messages.drop("payload").join(
        materialize(_compute_file_ids(messages)), "file"
    )
    destinations = {
        "landed": LandingTables(landing, get_table_specs(topics)).read_all(),
        "quarantined": Quarantine(landing).read(),
    }
    ingested = union_all(
        df.select(*_POSITION, lit(name).alias("status"))
        for name, df in destinations.items()
    )
    status = expr(
        "if(count(*) > 1, 'repeated', coalesce(max(status), 'waiting')) AS status"
    )
    delivered = _read_delivered_messages(log, topics).filter("file_id IS NOT NULL")
    record_statuses = (
        delivered.join(ingested, _POSITION, "left").groupBy(*_RECORD).agg(status)
    )
    return records.join(record_statuses, _RECORD, "left").selectExpr(
        "export_id",
        "topic",
        "file",
        "record_no",
        "coalesce(status, 'unsent') AS status",
    )


def audit_delivery(
    spark: SparkSession,
    export_dir: str,
    out_dir: str,
    topics: Sequence[str] = TOPICS,
    log: TopicLog | None = None,
) -> DataFrame:
    """Count landed, quarantined, waiting, unsent and repeated records per export and topic.

    ``out_dir`` is the output directory of ``csv_to_dashboard``, or of ``publish_exports_in_chunks``
    and ``ingest_all_topics``. A delivery is complete when the last three counts are 0. The log must
    still retain the messages: records whose messages have expired are counted as unsent.
    """
    landing = Warehouse(spark, out_dir).namespace("landing")
    record_statuses = trace_records(
        export_dir, landing, open_log(spark, out_dir, log), topics
    )
    counts = (count_if(col("status") == status).alias(status) for status in _STATUSES)
    return record_statuses.groupBy("export_id", "topic").agg(
        count("*").alias("records"), *counts
    )

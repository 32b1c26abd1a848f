"""Replay quarantined messages corrected by the help desk, ingesting each exactly once.

A replay persists its decisions, writes the valid rows to the landing tables as a separate batch,
and then updates the message statuses. The last two steps are idempotent, so the next replay
completes an interrupted one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr

from reelmill.functions.times import timestamp_ntz_literal
from reelmill.operators import decode
from reelmill.operators.joins import union_all
from reelmill.operators.ranking import first_per_key
from reelmill.sinks.landing import POSITION_DDL, LandingTables, Quarantine
from reelmill.sources.topics import TopicLog
from reelmill.streaming.consumer import Consumer
from reelmill.streaming.ingest import land

_POSITION_COLUMNS = ["topic", "partition_no", "msg_offset"]
_CORRECTIONS_DDL = (
    f"correction_id bigint, topic string, {POSITION_DDL}, submitted_at timestamp_ntz,"
    " new_topic string, new_payload binary"
)


class CorrectionManager:
    """Replays a consumer's quarantined messages into its landing tables and tracks their status."""

    def __init__(self, consumer: Consumer):
        self._tables = LandingTables(consumer.warehouse, consumer.specs)
        self._quarantine = Quarantine(consumer.warehouse)
        self._decisions = consumer.warehouse.snapshot_table("replay_decisions")
        ddl = f"topic string, {POSITION_DDL}, status string, correction_id bigint, reason string"
        self._statuses = consumer.warehouse.keyed_table(
            "quarantine_status", ddl, _POSITION_COLUMNS
        )

    def replay(self, corrections_df: DataFrame) -> None:
        """Apply each correction to its original message and ingest the earliest valid result."""
        self._finish_replay()
        resolved_df = self._statuses.read().filter("status = 'resolved'")
        unresolved_df = self._quarantine.read().join(
            resolved_df, _POSITION_COLUMNS, "anti"
        )
        candidates_df = corrections_df.join(
            unresolved_df, _POSITION_COLUMNS
        ).selectExpr(
            *("topic AS corrected_from", "partition_no", "msg_offset"),
            "struct(submitted_at, correction_id) AS handed_in",
            "coalesce(new_topic, topic) AS topic",
            "coalesce(new_payload, payload) AS payload",
        )
        first_valid_order = expr("if(reason IS NULL, handed_in, NULL)").asc_nulls_last()
        decisions_df = first_per_key(
            decode.decode(candidates_df).drop("payload"),
            ["corrected_from", "partition_no", "msg_offset"],
            [first_valid_order, desc("handed_in")],
        )
        self._decisions.replace(decisions_df)
        self._finish_replay()

    def _finish_replay(self) -> None:
        replay_id = self._decisions.version()
        if replay_id == self._statuses.last_batch():
            return
        decisions_df = self._decisions.read()
        # Streaming batch ids count up from 0, so replays use negative ids to avoid collisions.
        self._tables.append(
            decode.filter_valid(decisions_df), batch_id=-replay_id, run_no=replay_id
        )
        statuses_df = decisions_df.selectExpr(
            *("corrected_from AS topic", "partition_no", "msg_offset"),
            "if(reason IS NULL, 'resolved', 'rejected') AS status",
            *("handed_in.correction_id", "reason"),
        )
        missing_status_df = self._quarantine.read().join(
            statuses_df.unionByName(self._statuses.read()), _POSITION_COLUMNS, "anti"
        )
        waiting_df = missing_status_df.selectExpr(
            *_POSITION_COLUMNS, "'waiting' AS status", "reason"
        )
        self._statuses.upsert(union_all([statuses_df, waiting_df]), replay_id)

    def report(self) -> DataFrame:
        """Return each quarantined message's status and its landed row, if any."""
        landed_df = (
            self._tables.read_all()
            .filter("batch_id < 0")
            .groupBy(col("corrected_from").alias("topic"), "partition_no", "msg_offset")
            .agg(
                count("*").alias("rows"),
                expr("max((topic, row_key, last_update)) AS row"),
            )
        )
        return (
            self._statuses.read()
            .join(landed_df, _POSITION_COLUMNS, "left")
            .selectExpr(
                *(*_POSITION_COLUMNS, "status", "correction_id", "reason"),
                "coalesce(rows, 0) AS landed_rows",
                *("row.topic AS table_name", "row.row_key", "row.last_update"),
            )
        )


def replay_quarantined_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    submitted_before: dt.datetime | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Ingest the log, replay corrections, and return the status of each quarantined message.

    A message is ``resolved`` once ingested, ``waiting`` if it has no corrections, and otherwise
    ``rejected`` with the rejection reason of its latest correction. Unknown topics are also read.
    """
    consumer = Consumer(
        spark, "corrected_landing", data_dir, out_dir, topics=None, log=log
    )
    land(consumer)
    reader = spark.read.schema(_CORRECTIONS_DDL)
    corrections_df = reader.parquet(f"{data_dir}/message_corrections.parquet")
    if submitted_before:
        corrections_df = corrections_df.filter(
            col("submitted_at") < timestamp_ntz_literal(submitted_before)
        )
    manager = CorrectionManager(consumer)
    manager.replay(corrections_df)
    return manager.report()

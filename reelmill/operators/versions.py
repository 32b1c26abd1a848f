"""Merge row versions from the landed tables and the message log, keeping the latest per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmill.operators.ranking import greatest_per_key
from reelmill.schema import TableSpec
from reelmill.sources.topics import SENT_ORDER

# The version that sorts highest on these columns is kept. Landed rows only have last_update, and
# nulls sort lowest, so a message takes precedence over a landed row with the same timestamp.
PRECEDENCE_COLUMNS = ("last_update", *SENT_ORDER)


def get_message_versions(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Select one table's rows and their send-order columns from decoded, valid messages."""
    return messages.filter(col("topic") == spec.name).select(*spec.columns, *SENT_ORDER)


def merge_versions(landed: DataFrame, updates: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest full row for each key, without combining columns across versions."""
    versions = updates.unionByName(landed, allowMissingColumns=True)
    return greatest_per_key(versions, spec.key, PRECEDENCE_COLUMNS).select(
        *spec.columns
    )

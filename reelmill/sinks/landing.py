"""Append-only landing tables, one per topic, and a quarantine table for rejected messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmill.functions.values import row_key_sql
from reelmill.operators.joins import union_all
from reelmill.operators.ranking import greatest_per_key
from reelmill.schema import TableSpec
from reelmill.session import run_concurrently
from reelmill.sinks.small_files import MergeableTable
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.landed import TableCatalog, current_table

POSITION_DDL = "partition_no bigint, msg_offset bigint"
QUARANTINE_COLUMNS = (
    "topic",
    "partition_no",
    "msg_offset",
    "reason",
    "column_name",
    "payload",
)


class Quarantine:
    """Dead-letter table storing invalid messages with their rejection reason and raw payload."""

    def __init__(self, warehouse: Warehouse):
        ddl = f"topic string, {POSITION_DDL}, reason string, column_name string, payload binary"
        self._table = warehouse.batch_table("quarantine", ddl)

    def append(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Append the messages in a decoded batch that have a rejection reason."""
        rejected_df = decoded_df.filter("reason IS NOT NULL").select(
            *QUARANTINE_COLUMNS
        )
        self._table.append(rejected_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class LandingTables:
    """Typed tables with lineage columns identifying each row's source message and ingestion run.

    A row from a corrected message has that message's topic in ``corrected_from``.
    """

    def __init__(self, warehouse: Warehouse, specs: Sequence[TableSpec]):
        def open_table(spec: TableSpec) -> MergeableTable:
            ddl = f"{spec.ddl}, {POSITION_DDL}, run_no int, corrected_from string"
            return MergeableTable(
                self.spark, warehouse.batch_table(spec.name, ddl).path, ddl
            )

        self.spark = warehouse.spark
        self._tables = {spec: open_table(spec) for spec in specs}
        # Cache the table instances, since each cleans up the superseded versions that it wrote.
        self._current_table = cache(partial(current_table, self.spark))

    def __getitem__(self, spec: TableSpec) -> MergeableTable:
        return self._tables[spec]

    def append(self, valid_df: DataFrame, batch_id: int, run_no: int) -> None:
        """Route a batch of valid rows to the landing tables by topic."""
        lineage_cols = [
            c
            for c in ("partition_no", "msg_offset", "corrected_from")
            if c in valid_df.columns
        ]

        def append_topic(spec: TableSpec) -> None:
            topic_df = valid_df.filter(col("topic") == spec.name).withColumn(
                "run_no", lit(run_no)
            )
            self._tables[spec].append(
                topic_df.select(*spec.columns, *lineage_cols, "run_no"), batch_id
            )

        run_concurrently(
            self.spark, [partial(append_topic, spec) for spec in self._tables]
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self._tables[spec].read()

    def read_all(self) -> DataFrame:
        """Return the union of all landing tables, with ``topic`` and ``row_key`` columns added."""
        return union_all(
            table.read().selectExpr(
                "*", f"'{spec.name}' AS topic", f"{row_key_sql(spec)} AS row_key"
            )
            for spec, table in self._tables.items()
        )

    def store_current(self, warehouse: Warehouse, last_batch_id: int) -> TableCatalog:
        """Upsert the latest row per key into the current-state tables that the analyses read.

        Only batches since the last call, up to ``last_batch_id``, are read, and only the affected
        ID ranges are rewritten. Ties are broken by column values, so the result is independent of
        arrival order and duplicate file deliveries.
        """

        def upsert_table(spec: TableSpec) -> None:
            target = self._current_table(warehouse.path, spec)
            version = target.version()
            if version is None or version < last_batch_id:
                batch_ids = range(
                    0 if version is None else version + 1, last_batch_id + 1
                )
                updates_df = self._tables[spec].read(batch_ids).select(*spec.columns)
                combined_df = target.read(near=updates_df).unionByName(updates_df)
                latest_df = greatest_per_key(
                    combined_df, spec.key, ["last_update", *spec.columns]
                )
                target.replace_ranges(latest_df, last_batch_id)

        run_concurrently(
            self.spark, [partial(upsert_table, spec) for spec in self._tables]
        )
        return TableCatalog.in_folder(self.spark, warehouse.path)

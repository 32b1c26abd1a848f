"""Wide-column tables named ``<topic>_ks.<topic>_table``, with a UUID primary key."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from reelmill.schema import TIME, TableSpec
from reelmill.sinks.landing import POSITION_DDL
from reelmill.sinks.warehouse import BatchTable, Warehouse


def keyspace(spec: TableSpec) -> str:
    return f"{spec.name}_ks"


def table_name(spec: TableSpec) -> str:
    return f"{keyspace(spec)}.{spec.name}_table"


def stored_columns(spec: TableSpec) -> list[str]:
    return ["uuid", *spec.columns, "partition_no", "msg_offset"]


def _stored_ddl(spec: TableSpec) -> str:
    return f"uuid string, {spec.ddl}, {POSITION_DDL}"


class WideColumnStore(Protocol):
    """A store for rows with the columns from :func:`stored_columns`. Writes are idempotent."""

    def create_if_absent(self, spec: TableSpec) -> None: ...

    def write(self, spec: TableSpec, df: DataFrame, batch_id: int) -> None: ...

    def read(self, spec: TableSpec) -> DataFrame: ...


@dataclass(frozen=True)
class FolderStore:
    """A file-backed store with a directory per keyspace, holding each table as Parquet files."""

    warehouse: Warehouse

    def _table(self, spec: TableSpec) -> BatchTable:
        return self.warehouse.batch_table(
            table_name(spec).replace(".", "/"), _stored_ddl(spec)
        )

    def create_if_absent(self, spec: TableSpec) -> None:
        self._table(spec)

    def write(self, spec: TableSpec, df: DataFrame, batch_id: int) -> None:
        self._table(spec).append(df, batch_id)

    def read(self, spec: TableSpec) -> DataFrame:
        return self._table(spec).read().drop("batch_id")


@dataclass(frozen=True)
class CassandraStore:
    """A Cassandra store using the connector catalog registered as ``spark.sql.catalog.<name>``.

    Cassandra has no timezone-naive timestamp type, so timestamps are converted using the session
    time zone, which should be UTC.
    """

    spark: SparkSession
    catalog: str = "cassandra"
    replication: str = "class = 'SimpleStrategy', replication_factor = '3'"

    def create_sql(self, spec: TableSpec) -> list[str]:
        columns = _stored_ddl(spec).replace(TIME, "timestamp")
        return [
            f"CREATE NAMESPACE IF NOT EXISTS {self.catalog}.{keyspace(spec)}"
            f" WITH DBPROPERTIES ({self.replication})",
            f"CREATE TABLE IF NOT EXISTS {self.catalog}.{table_name(spec)} ({columns})"
            " USING cassandra PARTITIONED BY (uuid)",
        ]

    def create_if_absent(self, spec: TableSpec) -> None:
        for statement in self.create_sql(spec):
            self.spark.sql(statement)

    def write(self, spec: TableSpec, df: DataFrame, batch_id: int) -> None:
        _cast_timestamps(df, spec, "timestamp").writeTo(
            f"{self.catalog}.{table_name(spec)}"
        ).append()

    def read(self, spec: TableSpec) -> DataFrame:
        return _cast_timestamps(
            self.spark.table(f"{self.catalog}.{table_name(spec)}"), spec, TIME
        )


def _cast_timestamps(df: DataFrame, spec: TableSpec, target_type: str) -> DataFrame:
    timestamp_columns = (field.name for field in spec.fields if field.type == TIME)
    return df.withColumns(
        {name: df[name].cast(target_type) for name in timestamp_columns}
    )

"""Access to the seven landed tables, independent of storage layout."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmill.schema import TableSpec, get_table_spec
from reelmill.sinks.warehouse import RangePartitionedSnapshot, SnapshotTable


def current_table(
    spark: SparkSession, folder: str, spec: TableSpec
) -> RangePartitionedSnapshot:
    """Return the snapshot table in which ingestion stores the latest row per key."""
    return RangePartitionedSnapshot(
        spark, f"{folder}/{spec.name}", spec.ddl, spec.key[0]
    )


class TableCatalog:
    """Looks up tables by name. Tables load lazily, so only those that a job reads must exist."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> TableCatalog:
        """Create a catalog over ``<folder>/<name>.parquet`` or job output in ``<folder>/<name>``."""

        def open_table(name: str) -> DataFrame:
            if (current := current_table(spark, folder, get_table_spec(name))).exists():
                return current.read()
            snapshot = SnapshotTable(spark, f"{folder}/{name}")
            if snapshot.version() is not None:
                return snapshot.read()
            return spark.read.schema(get_table_spec(name).ddl).parquet(
                f"{folder}/{name}.parquet"
            )

        return cls(open_table)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> TableCatalog:
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> TableCatalog:
        """Return a new catalog in which ``overrides`` replace the tables with the same names."""
        return TableCatalog(
            lambda name: overrides[name] if name in overrides else self[name]
        )

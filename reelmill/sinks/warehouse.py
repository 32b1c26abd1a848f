"""Parquet tables with retry-safe writes.

These are directory conventions on top of Spark's built-in writer. Each table supports one writer
at a time.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, pmod

from reelmill import files
from reelmill.operators.ranking import greatest_per_key
from reelmill.scratch import scratch_path

_COMPLETE = "_complete"
_RANGED = "_ranged"
_RANGE = "id_range"
# Consecutive ids share a partition. Partition numbers wrap at MAX_RANGES to bound their count.
IDS_PER_RANGE, MAX_RANGES = 1 << 20, 4096


class SnapshotTable:
    """A versioned table that is fully replaced on each write.

    Each write creates a ``v<number>_<id>`` directory and commits it with a marker file. The
    previous version stays readable during a write and after a failed one, so the new version can
    be derived from it. An instance retains the last two versions it wrote and never deletes
    versions from earlier runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own_versions: dict[str, files.ManagedDirectory] = {}

    def _versions(self) -> list[tuple[int, str]]:
        """Return the number and directory of each committed version, oldest first."""
        version_dirs = map(
            posixpath.dirname, files.glob(self.spark, f"{self.path}/v*_*/{_COMPLETE}")
        )
        return sorted(
            (int(posixpath.basename(d)[1:].partition("_")[0]), d) for d in version_dirs
        )

    def _current(self) -> tuple[int, str] | None:
        return max(self._versions(), default=None)

    def version(self) -> int | None:
        """Return the current version number, or None if the table was never written."""
        current = self._current()
        return current[0] if current else None

    def location(self) -> str:
        """Return the current version's directory, which any Parquet reader can open."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return current[1]

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.location())

    def register(self, database: str) -> None:
        """Register the current version as the view ``<database>.<table>`` in Spark's catalog."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        view = f"{database}.{posixpath.basename(self.path)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{self.location()}`"
        )

    @contextmanager
    def new_version(
        self, version: int | None = None
    ) -> Iterator[files.ManagedDirectory]:
        """Yield a new version directory and commit it if the block exits without an error."""
        version = (self.version() or 0) + 1 if version is None else version
        version_dir = files.ManagedDirectory(self.spark, f"{self.path}/v{version}")
        yield version_dir
        active_versions = {posixpath.basename(path) for path in self._in_use()}
        files.create_marker_file(self.spark, f"{version_dir.path}/{_COMPLETE}")
        for name in self._own_versions.keys() - active_versions:
            self._own_versions.pop(name).remove()
        self._own_versions[posixpath.basename(version_dir.path)] = version_dir

    def _in_use(self) -> list[str]:
        """Return the version directories needed to read the current table."""
        return [version_dir for _, version_dir in self._versions()[-1:]]

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        with self.new_version(version) as version_dir:
            df.write.parquet(version_dir.path, "append", list(partition_by) or None)
        return (
            self.spark.read.schema(df.schema)
            .parquet(version_dir.path)
            .select(*df.columns)
        )

    def truncate(self) -> DataFrame:
        """Remove all rows but keep the schema."""
        return self.replace(self.read().limit(0))


def _range_partition_column(column: str | None) -> Column:
    ids = coalesce(column or lit(None), lit(0))
    return pmod(floor(ids / IDS_PER_RANGE), lit(MAX_RANGES)).alias(_RANGE)


def _range_partitioned_writer(df: DataFrame, column: str | None) -> DataFrameWriter:
    return (
        df.select("*", _range_partition_column(column))
        .hint("rebalance", _RANGE)
        .write.partitionBy(_RANGE)
    )


def _get_range_partitions(df: DataFrame, column: str | None) -> set[str]:
    """Return the names of the range partitions that ``df`` maps to (at most ``MAX_RANGES``)."""
    return {
        f"{_RANGE}={row[0]}"
        for row in df.select(_range_partition_column(column)).distinct().collect()
    }


class RangePartitionedSnapshot(SnapshotTable):
    """A table range-partitioned on the id column ``ranged_by`` and overwritten per partition.

    A version holds only the partitions it changes. Ids increase over time, so new data affects
    few partitions.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str, ranged_by: str | None):
        super().__init__(spark, path)
        self.ddl, self.ranged_by = ddl, ranged_by

    def exists(self) -> bool:
        return bool(files.glob(self.spark, f"{self.path}/{_RANGED}"))

    def _ranges(self) -> dict[str, str]:
        """Map each range partition to its latest committed directory."""
        version_by_dir = {
            version_dir: version for version, version_dir in self._versions()
        }
        partitions = map(
            posixpath.split, files.glob(self.spark, f"{self.path}/v*_*/{_RANGE}=*")
        )
        committed = sorted(
            (version_by_dir[d], d, name)
            for d, name in partitions
            if d in version_by_dir
        )
        return {name: f"{version_dir}/{name}" for _, version_dir, name in committed}

    def _in_use(self) -> list[str]:
        return [*super()._in_use(), *map(posixpath.dirname, self._ranges().values())]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the rows in ``near`` map to."""
        ranges = self._ranges()
        if ranges and near is not None:
            ranges = {
                name: ranges[name]
                for name in _get_range_partitions(near, self.ranged_by) & set(ranges)
            }
        return self.spark.read.schema(self.ddl).parquet(*ranges.values())

    def replace_ranges(self, df: DataFrame, version: int) -> None:
        """Overwrite only the partitions that the rows in ``df`` map to."""
        files.create_marker_file(self.spark, f"{self.path}/{_RANGED}")
        with self.new_version(version) as version_dir:
            _range_partitioned_writer(df, self.ranged_by).parquet(
                version_dir.path, "append"
            )


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by micro-batch. A retried batch overwrites its partition."""

    spark: SparkSession
    path: str
    ddl: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all batches, or the given existing batches, including the ``batch_id`` column."""
        if batch_ids is None:
            return self._read([self.path])
        return self._read(f"{self.path}/batch_id={batch_id}" for batch_id in batch_ids)

    def previous(self, batch_id: int) -> DataFrame:
        """Read the previous batch, for state that is carried from one batch to the next."""
        return self.read([batch_id - 1] if batch_id else []).drop("batch_id")

    def _read(self, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.ddl}, batch_id bigint")
        return reader.option("basePath", self.path).parquet(*paths)


@dataclass(frozen=True)
class HistoryTable(BatchTable):
    """A batch table range-partitioned on the id column ``ranged_by`` to prune history lookups."""

    ranged_by: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        _range_partitioned_writer(df, self.ranged_by).parquet(
            f"{self.path}/batch_id={batch_id}", "overwrite"
        )

    def before(self, batch_id: int, near: DataFrame) -> DataFrame:
        """Read earlier batches, pruned to the range partitions that the rows in ``near`` map to."""
        partitions = ",".join(_get_range_partitions(near, self.ranged_by))
        paths = (
            files.glob(self.spark, f"{self.path}/batch_id=*/{{{partitions}}}")
            if partitions
            else []
        )
        return (
            self._read(paths)
            .filter(col("batch_id") < batch_id)
            .drop("batch_id", _RANGE)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, upserted by micro-batches.

    An upsert writes only the changed rows. A read selects the latest row per key, ordered by
    ``newest_by``, or, if ``totals`` is set, aggregates those columns per key. Every
    ``compact_every`` batches the changes are compacted into the affected snapshot partitions, so
    a read never merges more than that many batches.
    """

    snapshot: RangePartitionedSnapshot
    changes: BatchTable
    key: Sequence[str]
    newest_by: Sequence[str] = ("batch_id",)
    totals: Mapping[str, Callable[[str], Column]] | None = None
    compact_every: int = 50

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self.changes.append(df, batch_id)
        files.create_marker_file(
            df.sparkSession, f"{self.changes.path}/batch_id={batch_id}/{_COMPLETE}"
        )
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact()

    def read(self) -> DataFrame:
        changes_df = self._unfolded()
        return (
            self._merged(self.snapshot.read(), changes_df)
            if changes_df
            else self.snapshot.read()
        )

    def _batches(self) -> list[int]:
        """Return the committed batch ids. A partially written batch must never be compacted."""
        markers = files.glob(
            self.changes.spark, f"{self.changes.path}/batch_id=*/{_COMPLETE}"
        )
        return [int(posixpath.dirname(marker).rpartition("=")[2]) for marker in markers]

    def last_batch(self) -> int | None:
        return max(self._batches(), default=None)

    def compact(self) -> None:
        """Merge pending changes into the snapshot, using the last batch id as its version."""
        if changes_df := self._unfolded():
            affected_df = self.snapshot.read(near=changes_df)
            self.snapshot.replace_ranges(
                self._merged(affected_df, changes_df), self.last_batch()
            )

    def _unfolded(self) -> DataFrame | None:
        last_compacted = self.snapshot.version()
        pending = [
            batch
            for batch in self._batches()
            if last_compacted is None or batch > last_compacted
        ]
        return self.changes.read(pending) if pending else None

    def _merged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        combined_df = snapshot_df.unionByName(changes_df, allowMissingColumns=True)
        if self.totals:
            agg_exprs = (
                agg_func(name).alias(name) for name, agg_func in self.totals.items()
            )
            return combined_df.groupBy(*self.key).agg(*agg_exprs)
        return greatest_per_key(combined_df, self.key, self.newest_by).drop("batch_id")


class Warehouse:
    """A table namespace backed by a directory, with one subdirectory per table.

    If ``path`` is omitted, it uses a new scratch directory on shared storage that lasts for the
    lifetime of the application.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or scratch_path(spark, scoped=False)

    def namespace(self, name: str) -> Warehouse:
        return Warehouse(self.spark, f"{self.path}/{name}")

    def snapshot_table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/{name}")

    def batch_table(self, name: str, ddl: str) -> BatchTable:
        """Open an append-only table, creating it and the namespace if they do not exist."""
        table = BatchTable(self.spark, f"{self.path}/{name}", ddl)
        files.create_directory(self.spark, table.path)
        return table

    def history(self, name: str, ddl: str, ranged_by: str) -> HistoryTable:
        return HistoryTable(
            self.spark, self.batch_table(name, ddl).path, ddl, ranged_by
        )

    def keyed_table(
        self,
        name: str,
        ddl: str,
        key: Sequence[str],
        ranged_by: str | None = None,
        **options,
    ) -> KeyedTable:
        """Open a table for upserts, creating it and the namespace if they do not exist."""
        snapshot = RangePartitionedSnapshot(
            self.spark, f"{self.path}/{name}/snapshot", ddl, ranged_by
        )
        return KeyedTable(
            snapshot, self.batch_table(f"{name}/changes", ddl), key, **options
        )

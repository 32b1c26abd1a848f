"""Compact the small files written by micro-batches to an append-only table."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelmill import files
from reelmill.sinks.warehouse import BatchTable

_MERGED, _REPLACED = "_merged", "_replaced"


def _relative_file_path(path: str) -> str:
    """Return ``parent/filename``, which identifies a file regardless of the table's location."""
    return "/".join(path.split("/")[-2:])


def _parse_batch_id(path: str) -> int | None:
    _, batch_prefix, batch_id = posixpath.dirname(_relative_file_path(path)).partition(
        "batch_id="
    )
    return int(batch_id) if batch_prefix else None


class MergeableTable(BatchTable):
    """A batch table that supports small-file compaction.

    A compaction writes a new directory, then commits by writing a manifest of the replaced files.
    Readers ignore the directory before the commit and the replaced files after it, so they always
    see each row exactly once. Replaced files can be deleted once all earlier readers have finished.
    """

    def _merges(self) -> list[str]:
        return files.glob(self.spark, f"{self.path}/{_MERGED}/*/{_REPLACED}")

    def live_files(self) -> dict[str, int]:
        """Return the size in bytes of each active data file, keyed by path."""
        file_sizes, replaced = (
            files.sizes(self.spark, f"{self.path}/batch_id=*/part-*"),
            set(),
        )
        for manifest_path in self._merges():
            file_sizes |= files.sizes(
                self.spark, f"{posixpath.dirname(manifest_path)}/part-*"
            )
            replaced.update(files.read_text(self.spark, manifest_path).splitlines())
        return {
            path: size
            for path, size in file_sizes.items()
            if _relative_file_path(path) not in replaced
        }

    def _read_files(self, paths: Iterable[str], *extra_cols: str) -> DataFrame:
        uncompacted = self._read(
            path for path in paths if _parse_batch_id(path) is not None
        )
        compacted = (path for path in paths if _parse_batch_id(path) is None)
        compacted = self.spark.read.schema(uncompacted.schema).parquet(*compacted)
        return uncompacted.select("*", *extra_cols).unionByName(
            compacted.select("*", *extra_cols)
        )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        if not self._merges():
            return super().read(batch_ids)
        df = self._read_files(self.live_files())
        return (
            df
            if batch_ids is None
            else df.filter(col("batch_id").isin(list(batch_ids)))
        )

    def figures(self) -> tuple[int, int, int]:
        """Return the row count, file count and total bytes, excluding files with no rows."""
        df = self._read_files(
            self.live_files(), "_metadata.file_path", "_metadata.file_size"
        )
        file_stats = df.groupBy("file_path", "file_size").count()
        totals = file_stats.agg(F.sum("count"), count("*"), F.sum("file_size")).first()
        return tuple(total or 0 for total in totals)

    def merge_small_files(self, target_bytes: int, last_batch_id: int) -> None:
        """Compact batches up to ``last_batch_id`` until at most one file is under half the target."""
        while True:
            small_files = {
                path: size
                for path, size in self.live_files().items()
                if 2 * size < target_bytes
                and 0 <= (_parse_batch_id(path) or 0) <= last_batch_id
            }
            if len(small_files) < 2:
                return
            output_dir = files.ManagedDirectory(
                self.spark, f"{self.path}/{_MERGED}/merge"
            )
            df = self._read_files(small_files).repartition(
                max(1, sum(small_files.values()) // target_bytes)
            )
            df.write.parquet(output_dir.path, "append")
            files.write_text(
                self.spark,
                f"{output_dir.path}/_listing",
                "\n".join(map(_relative_file_path, small_files)),
            )
            output_dir.move("_listing", f"{output_dir.path}/{_REPLACED}")

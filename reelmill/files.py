"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    statuses = file_system.globStatus(path) or []
    return {status.getPath().toString(): status.getLen() for status in statuses}


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create folder {path}")


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file whose name records state."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def pin_setting(spark: SparkSession, folder: str, value: str) -> None:
    """Persist a setting that checkpoints depend on in ``folder``, raising if it has changed."""
    for marker in glob(spark, f"{folder}/*"):
        if (pinned := posixpath.basename(marker)) != value:
            raise ValueError(
                f"{folder} is {pinned}; use another output folder for {value}"
            )
    create_marker_file(spark, f"{folder}/{value}")


class ManagedDirectory:
    """A new directory named ``<prefix>_<random id>``. Only these directories can be deleted."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = f"{prefix}_{uuid.uuid4().hex}"
        create_directory(spark, self.path)
        self._file_system, self._resolved = _resolve_path(spark, self.path)

    def move(self, name: str, target: str) -> None:
        """Move a file from this directory to ``target``."""
        (_, src), (_, dst) = (
            _resolve_path(self._spark, p) for p in (f"{self.path}/{name}", target)
        )
        if not (
            self._file_system.mkdirs(dst.getParent())
            and self._file_system.rename(src, dst)
        ):
            raise OSError(f"cannot move {self.path}/{name} to {target}")

    def remove(self) -> None:
        self._file_system.delete(self._resolved, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._resolved)

"""Intermediate tables on shared storage.

Results that are reused by several steps, or that have a long lineage, are written under
``spark.checkpoint.dir``. They then survive executor loss, and Spark has accurate size statistics
when deciding whether to broadcast them.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelmill import files

_application_folders: dict[str, files.ManagedDirectory] = {}
_scope_folders: ContextVar[dict[str, files.ManagedDirectory]] = ContextVar(
    "scope_folders"
)
_table_folders: WeakKeyDictionary[DataFrame, files.ManagedDirectory] = (
    WeakKeyDictionary()
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, scoped: bool = True) -> str:
    """Return a unique temporary path on shared storage.

    It is deleted at application exit or, if ``scoped``, when the enclosing :func:`scratch_scope`
    exits.
    """
    parent = shared_folder(spark)
    folders = (
        _scope_folders.get(_application_folders) if scoped else _application_folders
    )
    if parent not in folders:
        folders[parent] = files.ManagedDirectory(spark, f"{parent}/reelmill")
        if folders is _application_folders:
            folders[parent].remove_at_exit()
    return f"{folders[parent].path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete intermediate tables on exit. The wrapped block or function must write its result."""
    folders: dict[str, files.ManagedDirectory] = {}
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders.values():
            folder.remove()


def _write(rows: DataFrame, prefix: str) -> DataFrame:
    folder = files.ManagedDirectory(rows.sparkSession, prefix)
    rows.write.parquet(folder.path, mode="append")
    table = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _table_folders[table] = folder
    return table


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it back."""
    return _write(rows, scratch_path(rows.sparkSession))


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.remove()


def materialized(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        prefix = scratch_path(rows.sparkSession)
        with scratch_scope():
            return _write(build(rows, *args, **kwargs), prefix)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse by the actions in the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        # Populate the cache first so concurrent actions don't each compute the DataFrame.
        rows.count()
        yield rows
    finally:
        rows.unpersist()

"""Helpers for running NumPy and Arrow code in Spark tasks, on bounded batches and groups."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from reelmill.operators.sizing import get_shuffle_partitions

# Tokenizing a batch takes about 20 times its size in working memory.
MAX_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Arrow's default allocator retains freed memory. Tokenizer threading is off as tasks have one core.
_WORKER_ENV_DEFAULTS = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "TOKENIZERS_PARALLELISM": "false",
}
# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def configure_workers(spark: SparkSession) -> None:
    """Apply worker memory defaults where unset, and add this checkout to their ``PYTHONPATH``.

    Remote executors need the package installed, or shipped with ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    worker_env = spark.sparkContext.environment
    repo_root = str(Path(__file__).resolve().parents[2])
    for name, value in _WORKER_ENV_DEFAULTS.items():
        worker_env.setdefault(name, value)
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*python_paths, repo_root])
    )


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to each non-empty Arrow record batch."""
    configure_workers(rows.sparkSession)
    return rows.mapInArrow(lambda batches: map(function, filter(len, batches)), schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group as an Arrow table. The caller must bound group sizes.

    A single key must be an integer group id; groups are then assigned to partitions round-robin.
    """
    configure_workers(rows.sparkSession)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if len(keys) == 1:
        partitioned_df = rows.repartitionById(num_partitions, col(keys[0]))
    else:
        partitioned_df = rows.repartition(num_partitions, *keys)
    return partitioned_df.groupBy(*keys).applyInArrow(
        lambda group: function(group), schema
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of rows that are equal in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window by repeatedly combining two subwindows, which may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The result depends on argument order."""
    mixed = left.view(np.uint64) * _GOLDEN + right.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * _MIX_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_2
    return (mixed ^ (mixed >> 31)).view(np.int64)


@dataclass(frozen=True)
class TokenizedBatch:
    """Flattened tokens of a batch of texts, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        """Tokenize on ASCII whitespace. Null texts produce no tokens."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        is_non_empty = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_non_empty).dictionary_encode()
        row_indices = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
        counts = np.bincount(row_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first token."""
        return lengths_to_offsets(self.counts)[:-1]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes.view(np.int64)[self.codes]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and row index of each window of ``window_size`` tokens within a text."""
        counts = np.maximum(self.counts - window_size + 1, 0)
        return expand_ranges(self.starts, counts), np.repeat(
            np.arange(len(counts)), counts
        )

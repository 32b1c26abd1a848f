"""Find hashes shared between documents when there is roughly one hash per word.

Shuffling one row per hash would cost several times the corpus size. Instead, each batch emits one
array per hash bucket, and each bucket is sorted in NumPy. To avoid skew, a hash that is frequent
within a batch is salted into a batch-specific bucket, and only its first document is also sent to
the unsalted bucket to be matched against other batches. Even a hash that occurs in every document
is therefore spread across all buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmill.llm.batches import (
    hash_pair,
    lists,
    map_batches,
    map_groups,
    find_runs,
    expand_ranges,
)
from reelmill.operators.sizing import get_shuffle_partitions

Postings = dict[str, np.ndarray]

POSTINGS_PER_BUCKET = 1 << 20
_BATCH_FREQUENCY_THRESHOLD = 3


def _partition_postings(postings: Postings, n_buckets: int) -> pa.RecordBatch:
    order = np.argsort(postings["key"])
    starts, counts = find_runs(postings["key"][order])
    starts, counts = (
        starts[counts >= _BATCH_FREQUENCY_THRESHOLD],
        counts[counts >= _BATCH_FREQUENCY_THRESHOLD],
    )
    hot_key_idx = order[expand_ranges(starts, counts)]
    doc_ids = postings["doc_id"][hot_key_idx]
    first_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, np.cumsum(counts) - counts), counts
    )
    representatives = hot_key_idx[doc_ids == first_doc_ids]
    representatives = representatives[
        np.lexsort([values[representatives] for values in postings.values()])
    ]
    representatives = representatives[
        find_runs(*(values[representatives] for values in postings.values()))[0]
    ]

    partition_keys = postings["key"].copy()
    partition_keys[hot_key_idx] = hash_pair(partition_keys[hot_key_idx], first_doc_ids)
    bucket_ids = (
        np.concatenate([partition_keys, postings["key"][representatives]]) % n_buckets
    )
    # A stable sort keeps each array in document order, so the IDs compress well.
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    output_idx = np.concatenate([np.arange(len(partition_keys)), representatives])[
        order
    ]
    starts, counts = find_runs(bucket_ids[order])
    arrays = {
        name: lists(values[output_idx], counts) for name, values in postings.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **arrays}
    )


def _merge_bucket(bucket: pa.Table, location_columns: Sequence[str]) -> pa.Table:
    def flatten_column(name: str) -> np.ndarray:
        return pc.list_flatten(bucket[name]).to_numpy()

    keys = flatten_column("key")
    doc_ids = flatten_column("doc_id")
    order = np.argsort(keys)
    starts, counts = find_runs(keys[order])
    order = order[expand_ranges(starts[counts > 1], counts[counts > 1])]
    order = order[np.lexsort((doc_ids[order], keys[order]))]
    starts, counts = find_runs(keys[order])
    is_shared = doc_ids[order[starts]] != doc_ids[order[starts + counts - 1]]
    shared_idx = order[expand_ranges(starts[is_shared], counts[is_shared])]
    first_idx = np.repeat(order[starts[is_shared]], counts[is_shared])
    result = {"key": keys[shared_idx]}
    for name in location_columns:
        values = flatten_column(name)
        result |= {name: values[shared_idx], f"first_{name}": values[first_idx]}
    return pa.table(result)


def _sort_deterministically(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Sort shuffled input within partitions so that task retries produce the same batches.

    Row order after a shuffle is otherwise nondeterministic.
    """
    is_shuffled = "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    return df.sortWithinPartitions(*sort_columns) if is_shuffled else df


def find_shared_postings(
    df: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], Postings],
    expected_postings: float,
    detail_columns: Sequence[str] = (),
) -> DataFrame:
    """Return postings whose ``key`` also occurs in another document. A posting may appear twice.

    ``extract_postings`` maps a batch to int64 arrays for ``key``, ``doc_id`` and each of
    ``detail_columns``. ``expected_postings`` estimates the total number of entries. The output
    columns ``first_doc_id`` and ``first_<detail>`` reference a posting with the same key. If the
    key occurs in any lower ``doc_id``, at least one of the posting's rows references a lower one.
    """
    location_columns = ["doc_id", *detail_columns]
    df, n_partitions = _sort_deterministically(
        df, location_columns
    ), get_shuffle_partitions(df.sparkSession)
    n_buckets = n_partitions * max(
        1, ceil(expected_postings / POSTINGS_PER_BUCKET / n_partitions)
    )
    arrays_ddl = ", ".join(
        f"{name} array<bigint>" for name in ["key", *location_columns]
    )
    bucketed = map_batches(
        df,
        lambda batch: _partition_postings(extract_postings(batch), n_buckets),
        f"bucket int, {arrays_ddl}",
    )
    locations_ddl = ", ".join(
        f"{name} bigint, first_{name} bigint" for name in location_columns
    )
    return map_groups(
        bucketed,
        ["bucket"],
        lambda bucket: _merge_bucket(bucket, location_columns),
        f"key bigint, {locations_ddl}",
    )

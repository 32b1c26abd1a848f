import random
from collections import defaultdict

import numpy as np

from reelmill.llm import postings
from tests.support import rows_of, session_settings


def test_finds_all_shared_keys_across_small_batches(spark):
    rng = random.Random(1)
    docs_by_key = defaultdict(set)
    rows = [
        (int(rng.paretovariate(0.4)) % 10**9, rng.randrange(300)) for _ in range(3000)
    ]
    for key, doc_id in rows:
        docs_by_key[key].add(doc_id)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        shared_df = postings.find_shared_postings(
            spark.createDataFrame(rows, "key bigint, doc_id bigint"),
            lambda batch: {name: batch[name].to_numpy() for name in ("key", "doc_id")},
            len(rows),
        )
        actual = rows_of(shared_df)
    assert {row[:2] for row in actual} == {
        row for row in rows if len(docs_by_key[row[0]]) > 1
    }
    assert all(first_id in docs_by_key[key] for key, _, first_id in actual)
    later_postings = {
        (key, doc_id) for key, doc_id in rows if doc_id > min(docs_by_key[key])
    }
    assert {
        (key, doc_id) for key, doc_id, first_id in actual if first_id < doc_id
    } == later_postings


def test_hot_key_does_not_skew_buckets():
    bucket_sizes = np.zeros(16, int)
    for ids in np.arange(100_000).repeat(3).reshape(200, -1):
        partitioned = postings._partition_postings(
            {"key": np.full(len(ids), 7), "doc_id": ids}, len(bucket_sizes)
        )
        bucket_sizes[partitioned["bucket"]] += partitioned["key"].value_lengths()
    assert bucket_sizes.max() < 2 * bucket_sizes.mean()

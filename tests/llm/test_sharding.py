import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from reelmill.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.support import (
    INVALID_ID_DOCS,
    edge_case_texts,
    documents,
    with_conflicting_columns,
)
from tests.support import rows_of


def _shard_totals(sizes: list[int], num_shards: int) -> list[int]:
    return sorted(
        np.bincount(largest_differencing(sizes, num_shards), sizes, num_shards)
    )


@given(st.lists(st.integers(1, 1000), min_size=1))
def test_two_shard_imbalance_equals_karmarkar_karp_residual(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    min_total, max_total = _shard_totals(sizes, 2)
    assert max_total - min_total == remaining[0]


def test_differencing_outperforms_greedy_largest_first():
    assert _shard_totals([8, 7, 6, 5, 4], 2) == [14, 16]
    assert _shard_totals([8, 7, 6, 5, 4], 3) == [8, 11, 11]
    assert _shard_totals([5, 5], 4) == [0, 0, 5, 5]


def test_multilevel_sharding_balances_bytes_and_colocates_duplicates(
    spark, cluster_plans
):
    rng = random.Random(1)
    texts = [f"{n}é" * int(rng.lognormvariate(4, 1)) for n in range(2000)]
    texts += ["copy " * 20] * 1000
    assignments = rows_of(assign_shards(documents(spark, texts), block_items=100))
    sizes_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for _, text, _, size, shard, slot in assignments:
        assert size == len(text.encode()) + 1 and slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
        shards_by_text[text].add(shard)
    totals = [sum(sizes_by_shard[shard]) for shard in range(8)]
    assert len(assignments) == len(texts) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert max(totals) - min(totals) < 0.01 * min(totals)
    assert assignments == rows_of(
        assign_shards(documents(spark, texts, parts=5), block_items=100)
    )


def test_writes_all_texts_with_dedicated_shards_for_oversized_ones(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, edge_case_texts())), str(tmp_path / "shards")
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert [
        text for _, text in rows_of(stored_df, "doc_id", "text")
    ] == edge_case_texts()
    assert (
        stored_df.join(stored_df.filter("size > 99999"), "shard", "semi").count() == 2
    )
    assert stored_df.filter("size = 1").select("shard").distinct().count() == 1


def test_handles_invalid_ids_and_conflicting_columns(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, INVALID_ID_DOCS))
    )
    assert rows_of(sharded_df, "doc_id", "size", "slot", "group") == [
        (1, 6, 0, "mine"),
        (2, 12, 0, "mine"),
        (3, 1, 0, "mine"),
    ]

"""Scalability tests for shuffle volume and rows per task in the more expensive jobs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from reelmill import scratch
from reelmill.operators import edge_blocks, graph, overlap, sizing
from reelmill.plans import facts, star_schema
from reelmill.scratch import materialize
from reelmill.sources.landed import TableCatalog
from tests.support import in_order, rows_of, session_settings, write_tables


def _shuffle_metrics(plan):
    """Yield ``(row count, partition count)`` for each shuffle in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _shuffle_metrics(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _shuffle_metrics(plan.plan())
    elif node_type == "ShuffleExchangeExec":
        yield plan.metrics().apply(
            "shuffleRecordsWritten"
        ).value(), plan.numPartitions()
    for child_index in range(plan.children().size()):
        yield from _shuffle_metrics(plan.children().apply(child_index))


@pytest.fixture
def shuffles(monkeypatch) -> list[tuple[int, int]]:
    """Collect shuffle row and partition counts for every materialized intermediate table."""
    metrics, original_write = [], scratch._write

    def write_with_metrics(df, prefix):
        checkpointed_df = df.localCheckpoint()
        metrics.extend(_shuffle_metrics(df._jdf.queryExecution().executedPlan()))
        return original_write(checkpointed_df, prefix)

    monkeypatch.setattr(scratch, "_write", write_with_metrics)
    return metrics


def _propagate_labels(edges: set[tuple], labels: dict, resolution: float) -> dict:
    """Return each target's label after one propagation step over ``(source, target)`` edges."""
    volumes = Counter(labels[source] for source, _ in edges)
    neighbor_label_counts = defaultdict(Counter)
    for source, target in edges:
        neighbor_label_counts[target][labels[source]] += 1

    def select_label(counts: Counter):
        expected = resolution / len(edges) * counts.total()
        return max(
            (max(n - expected * volumes[label], 0), n, label)
            for label, n in counts.items()
        )[2]

    return {
        target: select_label(counts) for target, counts in neighbor_label_counts.items()
    }


def test_label_propagation_with_blocks_and_hubs_matches_reference(
    spark, cluster_plans, monkeypatch
):
    monkeypatch.setattr(edge_blocks, "EDGES_PER_BLOCK", 50)
    monkeypatch.setattr(graph, "HUB_LINKS", 7)
    rng = random.Random(5)
    edges = {
        ((n + rng.randrange(9)) % 50, f"g{n}") for n in range(50) for _ in range(6)
    }
    edges |= {(n, "g0") for n in range(50)} | {(0, f"g{n}") for n in range(50)}
    edges_df = materialize(spark.createDataFrame(list(edges), "node int, group string"))
    initial_df = edges_df.groupBy("node").agg(
        count("*").alias("degree"), F.min("node").alias("label")
    )
    updated_df = graph.LabelPropagation(edges_df, resolution=3.0).step(initial_df)
    group_labels = _propagate_labels(edges, {n: n for n in range(50)}, 3.0)
    expected = _propagate_labels({edge[::-1] for edge in edges}, group_labels, 3.0)
    assert rows_of(updated_df, "node", "label") == sorted(expected.items())


def test_community_detection_shuffles_edges_once_per_side(
    spark, cluster_plans, shuffles
):
    edges_df = spark.range(40_000).selectExpr("id % 200 AS node", "id div 200 AS group")
    assert graph.communities(materialize(edges_df)).count() == 200
    assert sum(row_count for row_count, _ in shuffles) < 3 * 40_000


def test_pagerank_iteration_shuffle_volume_is_bounded_by_node_count(
    spark, cluster_plans, shuffles, monkeypatch
):
    monkeypatch.setattr(edge_blocks, "EDGES_PER_BLOCK", 20_000)
    edges_df = spark.range(40_000).selectExpr(
        "id % 200 AS src", "id div 200 AS dst", "1 AS weight"
    )
    shuffle_totals = []
    for iterations in (1, 2):
        shuffles.clear()
        graph.pagerank(spark.range(200).toDF("node"), edges_df, iterations)
        shuffle_totals.append(sum(row_count for row_count, _ in shuffles))
    assert shuffle_totals[1] - shuffle_totals[0] < 3 * 200


def test_pagerank_sums_target_contributions_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(edge_blocks, "EDGES_PER_BLOCK", 10)
    monkeypatch.setattr(graph, "EDGES_PER_LANE", 2)
    edges_df = spark.range(1, 20).selectExpr("id AS src", "0L AS dst", "3 AS weight")
    scores = dict(rows_of(graph.pagerank(spark.range(20).toDF("node"), edges_df, 1)))
    base_score = (0.15 + 0.85 / 20) / 20
    assert scores == pytest.approx(
        {**dict.fromkeys(range(20), base_score), 0: base_score + 0.85 * 19 / 20}
    )


@pytest.mark.parametrize("short_history", [2, 3])
def test_as_of_join_sorts_only_rentals_with_long_histories(
    spark, shuffles, monkeypatch, short_history
):
    monkeypatch.setattr(star_schema, "SHORT_HISTORY", short_history)
    validity_ddl = "valid_from long, valid_to long"
    inventory_df = spark.createDataFrame(
        [(1, 1, None, 2, 7), (1, 2, 2, None, 99), (2, 1, None, None, 8)]
        + [(3, 1, None, 1, 7), (3, 2, 1, 3, None), (3, 3, 3, None, 7)],
        f"inventory_id long, inventory_version long, {validity_ddl}, film_id long",
    )
    films_df = spark.createDataFrame(
        [
            (7, 1, None, 1),
            (7, 2, 1, None),
            (8, 1, None, 1),
            (8, 2, 1, 2),
            (8, 3, 2, None),
        ],
        f"film_id long, film_version long, {validity_ddl}",
    )
    # (inventory_id, rental_date, inventory_version, film_id, film_version)
    expected = [
        (1, None, 1, 7, 1),
        (1, 0, 1, 7, 1),
        (1, 2, 2, 99, 1),
        *[(1, 1, 1, 7, 2)] * 2000,
    ]
    expected += [
        (2, None, 1, 8, 1),
        (2, 1, 1, 8, 2),
        (2, 5, 1, 8, 3),
        (3, 1, 2, None, 1),
    ]
    expected += [(3, 3, 3, 7, 2), (4, 1, 1, None, 1), (None, 1, 1, None, 1)]
    rentals_df = spark.createDataFrame(
        [(n, *row[:2]) for n, row in enumerate(expected)],
        "rental_id long, inventory_id long, rental_date long",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = materialize(
            star_schema.with_effective_versions(
                *map(materialize, (rentals_df, inventory_df, films_df))
            )
        )
    columns = (
        "inventory_id",
        "rental_date",
        "inventory_version",
        "film_id",
        "film_version",
    )
    assert rows_of(joined_df, *columns) == in_order(expected)
    assert sum(row_count for row_count, _ in shuffles) < 3 * len(expected)


def test_overlap_partition_count_scales_with_pair_count(spark, shuffles, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 3000)
    monkeypatch.setattr(overlap, "PAIRS_PER_LANE", 100)
    members_df = materialize(
        spark.range(600).selectExpr("id % 60 AS item", "id div 60 AS member")
    )
    weighted_df = members_df.withColumn("weight", lit(2))
    top_overlaps_df = overlap.top_overlaps(
        weighted_df, members_df.toDF("other", "member"), k=1
    )
    assert rows_of(materialize(top_overlaps_df)) == [
        (item, 0, 20, 1) for item in range(60)
    ]
    assert max(shuffles) == (60 * 60 * 10, 12)


def test_loan_counts_limits_rows_per_task(spark, shuffles, monkeypatch, tmp_path):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    rentals = [(n, None, 1, n % 50 or None) for n in range(100)]
    data_dir = write_tables(tmp_path, inventory=[(1, 7)], rental=rentals * 2)
    counts_df = materialize(facts.loan_counts(TableCatalog.in_folder(spark, data_dir)))
    assert rows_of(counts_df) == [
        (customer, 7, 2) for customer in (*range(1, 50), None)
    ]
    assert (
        max(row_count / partition_count for row_count, partition_count in shuffles)
        <= 20
    )

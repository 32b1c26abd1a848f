"""Check operators against brute-force results, with lowered thresholds to trigger skew handling."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, spark_partition_id

from reelmill.operators import (
    distances,
    graph,
    intervals,
    itemsets,
    joins,
    ordered,
    overlap,
    unseen,
)
from reelmill.operators.metrics import aggregate_metrics
from reelmill.operators.similarity import find_similar_pairs
from reelmill.scratch import materialize
from tests.support import assert_same_rows, in_order, rows_of


@pytest.fixture
def table(spark, cluster_plans, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 5)
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def _skewed_sets(chance, num_sets, num_members) -> dict[int, set[int]]:
    """Generate random sets heavily skewed towards low member IDs."""
    return {
        n: {
            member
            for member in range(num_members)
            if chance.random() < 1.5 / (member + 2)
        }
        for n in range(num_sets)
    }


def _flatten_sets(sets) -> list[tuple[int, int]]:
    return [(set_id, member) for set_id, members in sets.items() for member in members]


def test_running_aggregates_cross_block_boundaries(table, chance):
    rows = in_order(
        (chance.choice([1, 2, 2, None, None]), n, chance.choice([None, n % 37]))
        for n in range(300)
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        preceding = []
        for row in group:
            non_null = [value for value in preceding if value is not None]
            expected.append(
                (*row, len(preceding), sum(non_null), max(non_null, default=None))
            )
            preceding.append(row[2])
    result = ordered.with_running_aggregates(
        table(rows, "key int, n int, value int"),
        ["key"],
        ["n"],
        count=ordered.count_before(),
        total=ordered.sum_before("value"),
        top=ordered.max_before("value"),
    )
    assert rows_of(result) == expected


def test_large_group_is_split_across_partitions(table):
    df = table(((0, n) for n in range(1000)), "key int, n int")
    numbered = ordered.with_running_aggregates(
        df, ["key"], ["n"], before=ordered.count_before()
    )
    partition_counts = (
        numbered.filter("before = n").groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in rows_of(partition_counts)]
    assert sum(sizes) == 1000 and max(sizes) < 350


def test_dense_rank_handles_ties_across_blocks(table, chance):
    rows = [
        (chance.choice([1, 1, 1, None]), n, chance.choice([5, 5, n % 11]))
        for n in range(300)
    ]
    expected = [
        (*row, len({v for k, _, v in rows if k == row[0] and v <= row[2]}))
        for row in rows
    ]
    source = table(rows, "key int, n int, value int")
    ranked = ordered.with_dense_rank(source, ["key"], col("value"), "rank")
    assert rows_of(ranked) == in_order(expected)


def test_grid_join_matches_inner_join(table, chance):
    left, right = (
        [(chance.choice([0, 0, n, None]), n % 30) for n in range(count)]
        for count in (80, 50)
    )
    joined = joins.grid_join(
        table(left, "key int, a int"), table(right, "key int, b int"), ["key"]
    )
    expected = [
        (k, a, b) for k, a in left for j, b in right if k == j and k is not None
    ]
    assert rows_of(joined) == in_order(expected)


def test_top_k_unseen_handles_users_who_have_seen_most_films(table, chance):
    popularity = {film: chance.randrange(150) for film in range(300)}
    by_popularity = sorted(popularity, key=popularity.get, reverse=True)
    seen = {
        user: set(by_popularity[:top_n]) | set(chance.sample(by_popularity, 20))
        for user, top_n in enumerate([0, 1, 3, 9, 12, 40, 200, 298, 300])
    }
    ranked_lists = unseen.rank_lists(
        table(
            ((0, *film) for film in popularity.items()),
            "shelf int, film_id int, score int",
        ),
        ["shelf"],
        unseen.popularity_sort_key("score"),
    )
    history = table(_flatten_sets(seen), "customer_id int, film_id int")
    seen_ranks = history.join(ranked_lists, "film_id")
    requests = seen_ranks.groupBy("customer_id", "shelf").agg(unseen.search_depth(3))

    expected = []
    for user, films in seen.items():
        candidates = {
            film: score for film, score in popularity.items() if film not in films
        }
        top_k = sorted(set(candidates.values()), reverse=True)[:3]
        expected += [
            (user, film, top_k.index(s) + 1)
            for film, s in candidates.items()
            if s in top_k
        ]
    result = unseen.top_k_unseen(requests, ranked_lists, history, ["shelf"], 3)
    assert rows_of(result, "customer_id", "film_id", "reco_rank") == in_order(expected)


@pytest.mark.parametrize("max_hubs", [0, 1, 6])
def test_top_neighbours_with_hub_array_and_join_strategies(
    table, chance, monkeypatch, max_hubs
):
    monkeypatch.setattr(overlap, "HUB_MIN_PAIRS", 1)
    monkeypatch.setattr(overlap, "MAX_HUBS", max_hubs)
    monkeypatch.setattr(overlap, "MEMBER_ARRAY_LIMIT", 35)
    monkeypatch.setattr(overlap, "PARTNER_ARRAY_LIMIT", 60)
    sets = _skewed_sets(chance, 60, 25)
    expected = []
    for item, members in sets.items():
        top_k = sorted(
            (-len(members & other), o) for o, other in sets.items() if o != item
        )[:3]
        expected += [
            (item, o, -n, rank) for rank, (n, o) in enumerate(top_k, 1) if -n >= 2
        ]
    result = overlap.top_neighbours(
        table(_flatten_sets(sets), "item int, member int"), 3, min_shared=2
    )
    assert rows_of(result) == in_order(expected)


def test_top_neighbours_with_multi_word_bitsets_across_tiles(
    table, chance, monkeypatch
):
    monkeypatch.setattr(overlap, "HUB_MIN_PAIRS", 1)
    monkeypatch.setattr(overlap, "TILE_BITSETS", 30)
    sets = {n: {*chance.sample(range(70), n % 50), 100 + n // 3} for n in range(200)}
    expected = []
    for item, members in sets.items():
        top_k = sorted(
            (-len(members & other), o) for o, other in sets.items() if o != item
        )[:4]
        expected += [(item, o, -n, rank) for rank, (n, o) in enumerate(top_k, 1) if n]
    result = overlap.top_neighbours(
        table(_flatten_sets(sets), "item int, member int"), 4
    )
    assert rows_of(result) == in_order(expected)


def test_weighted_top_overlaps_between_two_datasets(table, chance, monkeypatch):
    monkeypatch.setattr(overlap, "TILE_BITSETS", 8)
    monkeypatch.setattr(overlap, "HUB_MIN_PAIRS", 1)
    left = _skewed_sets(chance, 50, 25)
    right = _skewed_sets(chance, 70, 25)
    weights = {pair: chance.randint(1, 4) for pair in _flatten_sets(left)}
    expected = []
    for item, members in left.items():
        scores = (
            (-sum(weights[item, m] for m in members & s), o) for o, s in right.items()
        )
        expected += [
            (item, o, -n, rank)
            for rank, (n, o) in enumerate(sorted(scores)[:2], 1)
            if n
        ]
    result = overlap.top_overlaps(
        table(
            ((*pair, w) for pair, w in weights.items()),
            "item int, member int, weight int",
        ),
        table(_flatten_sets(right), "other int, member int"),
        k=2,
    )
    assert rows_of(result) == in_order(expected)


def test_hub_overlaps_break_ties_by_struct_key(table, monkeypatch):
    monkeypatch.setattr(overlap, "HUB_MIN_PAIRS", 1)
    struct_keys = [(-1, 1), (-5, 3), (None, 9), (-5, 2)]
    result = overlap.top_overlaps(
        table([(7, 0, 1)], "item int, member int, weight int"),
        table(
            ((key, 0) for key in struct_keys),
            "other struct<cost: long, id: long>, member int",
        ),
        k=3,
    )
    assert rows_of(result, "item", "rank", "other.id") == [
        (7, 1, 9),
        (7, 2, 2),
        (7, 3, 3),
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_similar_pairs_match_brute_force_jaccard(table, chance, threshold):
    sets = _skewed_sets(chance, 120, 30)
    sets.update({200: set(range(300)), 201: set(range(100, 400)), 202: set(range(150))})
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= 3 and len(x & y) / len(x | y) >= threshold
    ]
    result = find_similar_pairs(
        table(_flatten_sets(sets), "item int, member int"), threshold, min_size=3
    )
    assert (200, 201, 200, 0.5) in expected
    assert_same_rows(rows_of(result), in_order(expected))


def test_frequent_itemsets_with_large_baskets(table, chance, monkeypatch):
    monkeypatch.setattr(itemsets, "SMALL_BASKET", 3)
    baskets = {
        n: set(chance.sample(range(12), chance.randint(1, 4))) for n in range(30)
    }
    baskets.update({100: set(range(20)), 101: set(range(0, 20, 2))})
    counts = Counter(
        subset
        for b in baskets.values()
        for size in (2, 3, 4)
        for subset in combinations(sorted(b), size)
    )
    result = itemsets.find_frequent_itemsets(
        table(_flatten_sets(baskets), "basket int, item int"), 3
    )
    assert rows_of(result) == in_order(
        (list(items), n) for items, n in counts.items() if n >= 3
    )


@pytest.fixture
def spans(chance) -> list[tuple]:
    starts = (chance.randrange(-3000, 3000, 5) for _ in range(250))
    return [
        (
            chance.choice([0, 0, n % 9]),
            n,
            start,
            start + chance.choice([-5, 0, 1, 5, 8, 64, 65, 700]),
        )
        for n, start in enumerate(starts)
    ]


def test_overlapping_pairs_with_skewed_keys(table, spans):
    expected = [
        (a[0], a[1], b[1])
        for a, b in combinations(sorted(spans, key=lambda span: (span[2], span[1])), 2)
        if a[0] == b[0] and b[2] < min(a[3], b[3])
    ]
    pairs = intervals.find_overlapping_pairs(
        table(spans, "key int, id int, start long, end long"), "key"
    )
    assert rows_of(pairs, "key", "first.id", "second.id") == in_order(expected)


def test_covered_length_counts_overlaps_once(table, spans):
    points = defaultdict(set)
    for key, _, start, end in spans:
        points[key].update(range(start, end))
    covered = intervals.covered_length(
        table(spans, "key int, id int, start long, end long"), "key", 100
    )
    assert rows_of(covered) == in_order((key, len(p)) for key, p in points.items() if p)


def test_connected_components_with_long_chains(table, chance):
    nodes = chance.sample(range(10_000), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = table(
        (edge for c in chains for edge in zip(c, c[1:])), "src long, dst long"
    )
    components = graph.connected_components(edges).groupBy("label")
    result = components.agg(sort_array(collect_list("node")).alias("nodes"))
    assert rows_of(result, "nodes") == in_order((sorted(chain),) for chain in chains)


@pytest.mark.parametrize("thin_degree", [2, 16])
def test_hop_distances_with_chain_contraction(table, monkeypatch, thin_degree):
    monkeypatch.setattr(distances, "LAYERS_BEFORE_CONTRACTION", 2)
    monkeypatch.setattr(distances, "THIN_DEGREE", thin_degree)
    # A path from -40 to 500, a cycle through 0, a three-actor cast, and an unreachable pair.
    cycle = [0, *range(1001, 1009), 0]
    casts = [
        *pairwise(range(-40, 501)),
        *pairwise(cycle),
        (0, 700),
        (700, 701, 702),
        (800, 801),
    ]
    # The path ends in a clique of six actors.
    casts += combinations(range(500, 506), 2)
    memberships = ((node, group) for group, cast in enumerate(casts) for node in cast)
    expected = {n: abs(n) for n in range(-40, 501)} | {700: 1, 701: 2, 702: 2}
    expected |= {1000 + n: min(n, 9 - n) for n in range(1, 9)} | dict.fromkeys(
        range(501, 506), 501
    )
    result = distances.hop_distances(
        table(memberships, "node long, group long"), table([(0,)], "node long")
    )
    assert rows_of(result) == sorted(expected.items())


def test_100000_hop_chain_needs_fewer_than_40_contractions(spark, monkeypatch):
    calls, contract = [], distances._contract
    monkeypatch.setattr(
        distances, "_contract", lambda *a: calls.append(a) or contract(*a)
    )
    chain = spark.range(100_000).selectExpr(
        "explode(array(id, id + 1)) AS node", "id AS group"
    )
    result = distances.hop_distances(materialize(chain), spark.range(1).toDF("node"))
    assert rows_of(result) == [(n, n) for n in range(100_001)] and len(calls) < 40


def test_pagerank_with_split_hub_and_dangling_nodes(table, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_LANE", 2)
    edges = [(0, n, n) for n in range(1, 8)] + [(1, 0, 1), (2, 3, 5), (8, 0, 1)]
    scores = [0.1] * 10
    out_weights = [
        sum(weight for src, _, weight in edges if src == n) for n in range(10)
    ]
    for _ in range(3):
        contributions = [
            sum(s for s, total in zip(scores, out_weights) if not total) / 10
        ] * 10
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = [0.015 + 0.85 * value for value in contributions]
    result = graph.pagerank(
        table(zip(range(10)), "node int"),
        table(edges, "src int, dst int, weight int"),
        3,
    )
    assert_same_rows(rows_of(result), list(enumerate(scores)))


def test_hub_does_not_merge_communities(spark):
    cliques = [range(start, start + 8) for start in (10, 20, 30, 40)]
    memberships = [
        (node, group) for clique in cliques for node, group in product(clique, clique)
    ]
    memberships += [(0, group) for clique in cliques for group in clique]
    source = materialize(spark.createDataFrame(memberships, "node long, group long"))
    labels = dict(rows_of(graph.communities(source)))
    label_sets = [{labels[node] for node in clique} for clique in cliques]
    assert [len(s) for s in label_sets] == [1] * 4 and len(set.union(*label_sets)) == 4


def test_label_propagation_does_not_improve_after_convergence(spark, chance):
    ring = {
        ((group + chance.randrange(9)) % 60, group)
        for group in range(60)
        for _ in range(5)
    }
    source = materialize(spark.createDataFrame(list(ring), "node long, group long"))
    propagation = graph.LabelPropagation(source, resolution=1.0)
    converged = propagation.settle()
    assert propagation.quality(propagation.step(converged)) <= propagation.quality(
        converged
    )


def test_aggregate_metrics_limit_keeps_top_groups(table):
    df = table(
        [("a", 1), ("b", 2), ("b", 3), ("c", 5), ("d", 9)], "name string, value int"
    )
    result = aggregate_metrics(
        df, ["name"], {"total": F.sum("value")}, order_by="total", limit=2
    )
    assert rows_of(result) == [("b", 5, 2), ("d", 9, 1)]

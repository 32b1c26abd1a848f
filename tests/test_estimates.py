"""Validate sketches against exact results and models against held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmill.plans import networks, predictions, sketches, sketches_sql, tastes
from reelmill.plans.facts_sql import FACTS_CTES, LOANS_CTE
from reelmill.schema import TOPICS
from tests.support import (
    assert_same_rows,
    in_order,
    rows_of,
    sample_dir,
    sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def chain() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(params=["large", "awkward"])
def data(request, awkward) -> str:
    return awkward if request.param == "awkward" else sample_dir("sf0.1")


def _group_into_sets(pairs) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def _area_under_curve(labelled_scores: list[tuple]) -> float:
    """Return the ROC AUC: the probability that a positive example outscores a negative one."""
    assert all(0 <= score <= 1 for _, score in labelled_scores)
    positive = np.array([score for label, score in labelled_scores if label])
    negative = np.array([score for label, score in labelled_scores if label is False])
    return float(np.mean(np.sign(positive[:, None] - negative) + 1) / 2)


def test_audience_estimates_are_within_five_percent(spark, data):
    exact = sql_rows(sketches_sql.EXACT_CATEGORY_AUDIENCE, data)
    estimated = rows_of(sketches.approx_category_audience(spark, data))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        abs(a[2] - b[2]) <= max(2, 0.05 * b[2]) for a, b in zip(estimated, exact)
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    exact = dict(sql_rows(sketches_sql.SORTED_LOAN_SECONDS, data))
    estimated = rows_of(sketches.approx_loan_quantiles(spark, data))
    assert [row[:2] for row in estimated] == [
        (name, len(values)) for name, values in exact.items()
    ]
    for name, n, *quantiles in estimated:
        for p, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((p - 0.005) * n)
            max_rank = math.ceil((p + 0.005) * n)
            assert value in exact[name][max(min_rank - 1, 0) : max_rank]


def test_heavy_hitters_are_complete_and_within_error_bounds(spark, data):
    exact = {row[:2]: row[2] for row in sql_rows(sketches_sql.EXACT_ENTITY_ROWS, data)}
    [(total,)] = sql_rows("SELECT count(*) FROM rental", data)
    estimated = {
        row[:2]: row[2] for row in rows_of(sketches.approx_heavy_hitters(spark, data))
    }
    assert {key for key, count in exact.items() if count >= 0.002 * total} <= set(
        estimated
    )
    for key, count in estimated.items():
        assert exact[key] >= 0.001 * total and abs(count - exact[key]) <= 0.001 * total


def test_late_return_model_meets_auc_threshold(spark, chain):
    scored = rows_of(predictions.late_return_model(spark, chain))
    labels_sql = f"""
        WITH {LOANS_CTE}
        SELECT rental_id, CASE WHEN return_date >= rental_date
                               THEN return_date > rental_date + to_days(rental_duration) END
        FROM loans JOIN film USING (film_id)
        WHERE rental_date >= '2024-10-01' AND rental_duration IS NOT NULL"""
    assert [row[:2] for row in scored] == sql_rows(labels_sql, chain)
    assert _area_under_curve([row[1:] for row in scored]) >= 0.8


def test_churn_model_meets_auc_threshold(spark, chain):
    scored = rows_of(predictions.customer_churn_model(spark, chain))
    labels_sql = """
        SELECT customer_id, count(DISTINCT rental_id) FILTER (rental_date < '2024-10-01') AS past,
               count(*) FILTER (rental_date >= '2024-10-01' AND year(rental_date) = 2024) = 0
        FROM rental WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING past > 0"""
    assert [row[:3] for row in scored] == sql_rows(labels_sql, chain)
    assert _area_under_curve([row[2:] for row in scored]) >= 0.85


def test_forecast_beats_seasonal_naive_baseline(spark, chain):
    daily_demand_sql = f"""
        WITH {LOANS_CTE} SELECT category_name, rental_date::date - DATE '2024-12-04', count(*)
        FROM loans JOIN shelves USING (film_id) WHERE rental_date IS NOT NULL GROUP BY ALL"""
    demand = Counter({row[:2]: row[2] for row in sql_rows(daily_demand_sql, chain)})
    forecast = rows_of(predictions.category_demand_forecast(spark, chain))
    assert len(forecast) == 28 * len({category for category, day in demand if day < 0})
    error = naive_error = 0
    for category, date, actual, predicted in forecast:
        day = (date - predictions.FORECAST_START).days
        assert actual == demand[category, day] and predicted >= 0
        error += abs(predicted - actual)
        naive_error += abs(demand[category, day % 7 - 7] - actual)
    assert error < 0.95 * naive_error


@pytest.mark.parametrize(
    ("job", "known_until", "columns"),
    [
        (
            predictions.late_return_model,
            "2024-11-15",
            ("rental_id", "late_probability"),
        ),
        (
            predictions.customer_churn_model,
            "2024-10-01",
            ("customer_id", "churn_probability"),
        ),
        (
            predictions.category_demand_forecast,
            "2024-12-04",
            ("category_name", "forecast_rentals"),
        ),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, awkward, tmp_path, job, known_until, columns
):
    tables = {name: sql_rows(f"FROM {name}", awkward) for name in TOPICS}
    tables["rental"] = sql_rows(
        f"""SELECT * REPLACE (if(return_date < '{known_until}', return_date, NULL) AS return_date)
            FROM rental WHERE rental_date < '{known_until}'""",
        awkward,
    )
    cutoff_scores = rows_of(job(spark, write_tables(tmp_path, **tables)), *columns)
    full_scores = rows_of(job(spark, awkward), *columns)
    assert cutoff_scores
    assert_same_rows(
        [row for row in full_scores if row[0] in dict(cutoff_scores)], cutoff_scores
    )


@pytest.fixture
def one_hit(tmp_path) -> str:
    """Write skewed data: each of 300 films has two or three customers who rent film 0 first."""
    film_pairs = [(0, film) for film in range(1, 301) for _ in range(2 + film % 2)]
    rentals = [
        (2 * customer + position, "2024-01-01", film, customer)
        for customer, films in enumerate(film_pairs)
        for position, film in enumerate(films)
    ]
    return write_tables(
        tmp_path, inventory=[(n, n) for n in range(301)], rental=rentals
    )


@pytest.mark.parametrize("tables", ["awkward", "one_hit"])
def test_learned_recommendations_match_brute_force_scoring(
    spark, cluster_plans, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rentals = sql_rows(
        f"""WITH {LOANS_CTE} SELECT customer_id, rental_date, rental_id, film_id FROM loans
            WHERE rental_date < '2024-10-01' AND customer_id + film_id IS NOT NULL""",
        data_dir,
    )
    history = _group_into_sets((row[0], row[3]) for row in rentals)
    viewers = Counter(film for films in history.values() for film in films)
    transitions = {
        (a[0], a[3], b[3])
        for a, b in zip(rentals, rentals[1:])
        if a[0] == b[0] and a[3] != b[3]
    }
    weights = Counter(
        edge[1:] for edge in transitions | {(c, b, a) for c, a, b in transitions}
    )
    totals = Counter(src for src, _ in weights.elements())

    def score(customer, film):
        affinity = max(
            max(weights[src, film] - 1, 0) / (totals[src] + 10)
            for src in history[customer]
        )
        return viewers[film] / viewers.total() + 0.25 * affinity

    expected = []
    for customer, films in history.items():
        top_films = sorted(
            set(viewers) - films, key=lambda film: (-score(customer, film), film)
        )[:10]
        expected += [
            (customer, rank, film, score(customer, film))
            for rank, film in enumerate(top_films, 1)
        ]
    assert_same_rows(
        rows_of(tastes.learned_film_recommendations(spark, data_dir)),
        in_order(expected),
    )


def test_learned_recommendations_beat_popularity_baseline(spark, chain):
    learned, popular = (
        tastes.learned_versus_popular(spark, chain).orderBy("method").collect()
    )
    baseline_sql = f"""
        WITH {LOANS_CTE},
        seen AS (SELECT DISTINCT customer_id, film_id FROM loans
                 WHERE rental_date < '2024-10-01' AND customer_id + film_id IS NOT NULL),
        offers AS (
            FROM (FROM (SELECT DISTINCT customer_id FROM seen),
                       (SELECT film_id, count(*) AS viewers FROM seen GROUP BY ALL))
            ANTI JOIN seen USING (customer_id, film_id)
            QUALIFY row_number() OVER (
                PARTITION BY customer_id ORDER BY viewers DESC, film_id) <= 10)
        SELECT count(DISTINCT customer_id), count(DISTINCT later.customer_id),
               count(DISTINCT film_id)
        FROM offers
        LEFT JOIN (FROM loans
        WHERE rental_date >= '2024-10-01') later USING (customer_id, film_id)"""
    assert [popular[1:]] == sql_rows(baseline_sql, chain)
    assert learned.customers == popular.customers
    assert (
        learned.hits > popular.hits
        and learned.distinct_films > 2 * popular.distinct_films
    )


def test_segments_are_compact_and_converged(spark, chain):
    counts = sql_rows(
        f"""WITH {FACTS_CTES} SELECT customer_id, category_name, rental_count FROM ranks
            WHERE customer_id IS NOT NULL AND category_name IS NOT NULL""",
        chain,
    )
    customers, categories, values = zip(*counts)
    matrix = np.zeros((len(set(customers)), len(set(categories))))
    matrix[np.unique_inverse(customers)[1], np.unique_inverse(categories)[1]] = values
    shares = matrix / matrix.sum(axis=1, keepdims=True)

    ids, totals, segments, distances = zip(
        *rows_of(tastes.customer_taste_segments(spark, chain))
    )
    assert list(ids) == sorted(set(customers)) and np.array_equal(
        totals, matrix.sum(axis=1)
    )
    centroids = np.array([shares[np.equal(segments, n)].mean(axis=0) for n in range(8)])
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(distances, squared_distances[np.arange(len(ids)), segments])
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.98
    assert sum(distances) <= 0.6 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_category_model_meets_holdout_accuracy_threshold(spark, chain):
    categories = _group_into_sets(sql_rows(f"WITH {LOANS_CTE} FROM shelves", chain))
    predicted = rows_of(tastes.film_category_model(spark, chain))
    assert [row[:1] for row in predicted] == sql_rows("SELECT film_id FROM film", chain)
    for film, split, name, confidence in predicted:
        assert split == (
            "unlabelled" if not categories[film] else "train" if film % 5 else "test"
        )
        assert name is not None and 0 <= confidence <= 1
    correct = [
        name in categories[film]
        for film, split, name, _ in predicted
        if split == "test"
    ]
    assert np.mean(correct) >= 0.6


def test_communities_outnumber_categories_and_meet_purity_threshold(spark, chain):
    categories = _group_into_sets(sql_rows(f"WITH {LOANS_CTE} FROM shelves", chain))
    films = rows_of(networks.film_communities(spark, chain))
    members = _group_into_sets((community, film) for film, community, _ in films)
    assert all(
        (min(members[label]), len(members[label])) == (label, size)
        for _, label, size in films
    )
    clusters = [cluster for cluster in members.values() if len(cluster) > 1]
    assert len(clusters) > len(set.union(*categories.values()))
    category_counts = (
        Counter(name for film in cluster for name in categories[film])
        for cluster in clusters
    )
    assert sum(
        max(counts.values(), default=0) for counts in category_counts
    ) >= 0.7 * len(films)


def test_identical_preferences_share_segment_with_few_customers(spark, tmp_path):
    # (customer_id, inventory_id) pairs. Inventory item 3 is a film with a null category name.
    rentals = [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 1),
        (4, 3),
        (None, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        category=[(1, "Drama"), (2, "drama"), (3, None)],
        film=zip(range(1, 4)),
        film_category=[(n, n) for n in range(1, 4)],
        inventory=[(n, n) for n in range(1, 4)],
        rental=[
            (n, None, item, customer) for n, (customer, item) in enumerate(rentals)
        ],
    )
    customers, counts, segments, distances = zip(
        *rows_of(tastes.customer_taste_segments(spark, data_dir))
    )
    assert (customers, counts, distances) == ((1, 2, 3), (2, 4, 1), (0, 0, 0))
    assert segments[0] == segments[1] != segments[2]


def test_category_model_uses_full_text_and_fits_on_training_split_only(spark, tmp_path):
    films = [
        (1, "Space", "rocket orbit"),
        (2, "Haunted", "ghost crypt"),
        (5, None, "ROCKET!"),
        (6, None, None),
        (7, "", "filler " * 20_000 + "Crypt"),
    ]
    data_dir = write_tables(
        tmp_path,
        film=films,
        category=[(1, "Future"), (2, "Horror"), (3, "Held out"), (4, None)],
        film_category=[(1, 1), (1, 1), (2, 2), (5, 3), (6, 4), (99, 3)],
    )
    assert rows_of(tastes.film_category_model(spark, data_dir).drop("confidence")) == [
        (1, "train", "Future"),
        (2, "train", "Horror"),
        (5, "test", "Future"),
        (6, "unlabelled", "Future"),
        (7, "unlabelled", "Horror"),
    ]


def test_hub_customer_does_not_merge_communities(spark, tmp_path):
    items_by_group = {
        range(10, 15): range(1, 5),
        range(20, 25): range(5, 9),
        (1, None): range(1, 11),
    }
    rentals = [
        (c, item)
        for group, items in items_by_group.items()
        for c in group
        for item in items
    ]
    data_dir = write_tables(
        tmp_path,
        inventory=[*((n, n) for n in range(1, 10)), (10, None)],
        rental=[(n, None, item, customer) for n, (customer, item) in enumerate(rentals)]
        * 2,
    )
    assignments = rows_of(networks.film_communities(spark, data_dir))
    # Film 9 is linked only to the customer who rents every film, so it may join any community.
    assert [film for film, *_ in assignments] == list(range(1, 10))
    assert [community for _, community, _ in assignments[:8]] == [
        1,
        1,
        1,
        1,
        5,
        5,
        5,
        5,
    ]

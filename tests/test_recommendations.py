"""Test recommendations on a dataset small enough to verify by hand.

Echo was never rented, the two Deltas tie, Golf is in two categories and so counts twice, and the
last rental references an unknown inventory ID.
"""

import pytest

from reelmill.plans import dashboard, insights, recommendations
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.landed import TableCatalog
from tests.support import assert_same_rows, in_order, rows_of, write_tables

TITLES = "Alpha Bravo Charlie Delta Delta Echo Foxtrot Golf Hotel India".split()
FILM_CATEGORIES = [(film, 1) for film in (1, 2, 3, 4, 5, 6, 10)] + [
    (7, 2),
    (8, 2),
    (8, 3),
    (9, 3),
]
# (day of month, inventory_id, customer_id)
RENTALS = [
    *[(1, 10, 1), (2, 11, 1), (3, 70, 1)],
    *[(1, 20, 2), (2, 30, 2), (3, 40, 2), (4, 50, 2), (4, 100, 2), (5, 80, 2)],
    *[(2, 90, 3), (1, 20, 3), (6, 999, 3)],
]
EXPECTED = in_order(
    [
        (1, "Action", 1, 2, "Bravo", 2, 1),
        (1, "Action", 1, 3, "Charlie", 1, 2),
        (1, "Action", 1, 4, "Delta", 1, 3),
        (1, "Action", 1, 5, "Delta", 1, 3),
        (1, "Comedy", 2, 8, "Golf", 2, 1),
        (2, "Action", 1, 1, "Alpha", 2, 1),
        (2, "Comedy", 2, 7, "Foxtrot", 1, 1),
        (2, "Drama", 3, 9, "Hotel", 1, 1),
        (3, "Drama", 1, 8, "Golf", 2, 1),
        (3, "Action", 2, 1, "Alpha", 2, 1),
        (3, "Action", 2, 3, "Charlie", 1, 2),
        (3, "Action", 2, 4, "Delta", 1, 3),
        (3, "Action", 2, 5, "Delta", 1, 3),
    ]
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        category=[(1, "Action"), (2, "Comedy"), (3, "Drama")],
        film=enumerate(TITLES, 1),
        film_category=FILM_CATEGORIES,
        inventory=[(11, 1), *((10 * film, film) for film in range(1, 11))],
        rental=[
            (n, f"2020-01-0{day}", *rest) for n, (day, *rest) in enumerate(RENTALS)
        ],
    )


@pytest.fixture(scope="module")
def stored(spark, shop, tmp_path_factory) -> str:
    out_dir = str(tmp_path_factory.mktemp("stored"))
    recommendations.category_recommendations(spark, shop, out_dir)
    return out_dir


def test_category_recommendations_is_idempotent(spark, shop, stored):
    table = Warehouse(spark, stored).snapshot_table(recommendations.TABLE)
    assert rows_of(table.read()) == EXPECTED
    assert (
        rows_of(recommendations.category_recommendations(spark, shop, stored))
        == EXPECTED
    )
    assert rows_of(table.read()) == EXPECTED


def test_recommend_respects_film_and_category_limits(spark, shop):
    result = recommendations.recommend(
        TableCatalog.in_folder(spark, shop), 1, top_categories=2
    )
    assert rows_of(result) == [row for row in EXPECTED if row[2] <= 2 and row[6] == 1]


def test_charts_and_preview_read_only_the_stored_table(spark, stored):
    pie = dashboard.dashboard_category_pie(spark, "no such folder", stored)
    assert rows_of(pie) == [("Action", 13), ("Comedy", 4), ("Drama", 4)]
    bar = dashboard.dashboard_rank_bar(spark, "no such folder", stored)
    assert rows_of(bar) == [(1, 6, 9, 1), (2, 12, 8, 2), (3, 3, 1, 3)]
    preview = recommendations.recommendations_preview(
        spark, "no such folder", stored, rows=2
    )
    assert [tuple(row) for row in preview.collect()] == EXPECTED[:2]


def test_insight_report_returns_expected_row_per_customer(spark, shop):
    assert_same_rows(
        rows_of(insights.customer_insight_report(spark, shop)),
        [
            (1, "Action", 2, -2 / 3, 67, "2,3,4,5", "Comedy", 1, 100 / 3, "8"),
            (2, "Action", 5, 7 / 3, 34, "1", "Comedy", 1, 100 / 7, "7"),
            (3, "Drama", 1, 0.0, 50, "8", "Action", 1, 50.0, "1,3,4,5"),
        ],
    )

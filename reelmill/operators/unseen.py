"""Select each user's top-k unseen items from ranked lists.

Joining every user to a full list costs O(users * items). Each seen item shifts the result by at
most one rank, so for a user who has seen ``w`` items of a list, the top ``k`` unseen ranks are
within the first ``w + k``. Fetching only that prefix is exact and linear in the history size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from reelmill.operators.joins import grid_join
from reelmill.operators.ordered import with_dense_rank
from reelmill.operators.ranking import top_k
from reelmill.operators.sizing import is_small_input
from reelmill.scratch import materialize


def popularity_sort_key(popularity_col: str, *tiebreakers: str) -> Column:
    """Build a sort key for :func:`rank_lists`.

    Sorts by popularity descending, then by ``tiebreakers`` ascending with nulls last.
    """
    sort_exprs = [-col(popularity_col)]
    for column in tiebreakers:
        sort_exprs += [col(column).isNull(), col(column)]
    return struct(
        *(expr.alias(f"part{index}") for index, expr in enumerate(sort_exprs))
    )


def rank_lists(
    items: DataFrame, list_keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Add ``list_rank``, the dense rank by ``sort_key`` within each list, and materialize."""
    return materialize(with_dense_rank(items, list_keys, sort_key, "list_rank"))


def search_depth(k: int) -> Column:
    """Aggregate the ``list_rank`` of a user's seen items into the prefix ``depth`` to fetch.

    Most seen items rank too low to affect the result, so short prefixes are checked first. The
    first one guaranteed to contain ``k`` unseen ranks bounds the depth.
    """
    depths = []
    for prefix_length in (k, 4 * k, 32 * k, 1024 * k):
        required_depth = count_if(col("list_rank") <= prefix_length) + k
        depths.append(when(required_depth <= prefix_length, required_depth))
    return coalesce(*depths, count("list_rank") + k).alias("depth")


def _page(rank_col: str) -> Column:
    # Page size grows with rank: most requests need one or two pages, and deep requests are
    # distributed across many join keys.
    return floor(sqrt(rank_col))


def fetch_prefixes(
    requests: DataFrame, lists: DataFrame, list_keys: Sequence[str]
) -> DataFrame:
    """Join each request to the first ``depth`` ranks of its list.

    ``requests`` may be evaluated twice.
    """
    pages = lists.withColumn("_page", _page("list_rank"))
    requested_pages = explode(sequence(lit(1), _page("depth")))
    join_keys = [*list_keys, "_page"]
    if is_small_input(pages):
        joined = requests.withColumn("_page", requested_pages).join(
            broadcast(pages), join_keys
        )
    else:
        # Every request needs the first page of one of a few lists, so the join is always skewed.
        joined = grid_join(
            requests.withColumn("_page", requested_pages), pages, join_keys
        )
    return joined.filter("list_rank <= depth").drop("_page")


def top_k_unseen(
    requests: DataFrame,
    lists: DataFrame,
    seen: DataFrame,
    list_keys: Sequence[str],
    k: int,
    user_col: str = "customer_id",
    item_col: str = "film_id",
) -> DataFrame:
    """Return the unseen items with ``reco_rank`` up to ``k`` from each request's list.

    ``requests`` has one row per user and list, with the ``depth`` from :func:`search_depth`.
    ``lists`` comes from :func:`rank_lists`, and ``seen`` contains user-item pairs. A null user is
    treated as having no history. Other columns of ``requests`` and ``lists`` are passed through.
    """

    def rank_unseen(candidates: DataFrame) -> DataFrame:
        unseen = candidates.join(
            seen.select(user_col, item_col), [user_col, item_col], "anti"
        )
        return top_k(
            unseen,
            [user_col, *list_keys],
            ["list_rank"],
            k,
            "reco_rank",
            share_ties=True,
        )

    def get_candidates(requests_df: DataFrame) -> DataFrame:
        return fetch_prefixes(requests_df, lists, list_keys)

    if is_small_input(seen):
        return rank_unseen(get_candidates(requests)).drop("depth", "list_rank")
    # Most users have seen none of the top k ranks. Returning those directly saves two shuffles.
    requests = materialize(requests)
    fast_path_df = get_candidates(requests.filter(f"depth = {k}")).withColumn(
        "reco_rank", col("list_rank")
    )
    result = fast_path_df.unionByName(
        rank_unseen(get_candidates(requests.filter(f"depth > {k}")))
    )
    return result.drop("depth", "list_rank")

"""Check each deterministic job against the reference SQL in its sibling ``_sql`` module."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from reelmill.jobs import JOBS
from tests.support import assert_matches_sql, at


def _find_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


SQL = {name: sql for name, job in JOBS.items() if (sql := _find_reference_sql(job))}
SETTINGS = {"republish_stamped_rentals": {"sent_at": at("2025-03-04 15:06:07")}}
RUNS = {name: partial(JOBS[name], **SETTINGS.get(name, {})) for name in SQL}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_tables(spark, sample, name):
    assert_matches_sql(RUNS[name](spark, sample), SQL[name], sample)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_cases_with_cluster_plans(
    spark, awkward, cluster_plans, name
):
    assert assert_matches_sql(RUNS[name](spark, awkward), SQL[name], awkward) > 0

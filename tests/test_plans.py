"""Check physical plan properties that affect performance at scale."""

import re

import pytest

from reelmill.operators import decode
from reelmill.operators.sizing import broadcast_or_materialize, is_small_input
from reelmill.plans import (
    behaviour,
    discovery,
    facts,
    message_log,
    recommendations,
    stores,
)
from reelmill.sources.landed import TableCatalog
from reelmill.sources.topics import FolderLog
from tests.support import session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_decode_parses_json_once_without_shuffle(spark, sample, plan_of):
    valid_df = decode.filter_valid(
        decode.decode(FolderLog.in_folder(spark, sample).read())
    )
    plan = plan_of(valid_df.filter("film_id > 1 AND last_update IS NOT NULL"))
    assert sum("from_json" in operator for operator in plan.split("\n\n")) == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_topic_filter_is_pushed_down(spark, sample, plan_of):
    plan = plan_of(message_log.decode_film_messages(spark, sample))
    assert re.search(r"PushedFilters: .*EqualTo\(topic,film\)", plan)


def test_scans_prune_unused_columns(spark, sample, plan_of):
    plan = plan_of(facts.film_rental_counts(spark, sample))
    assert "ReadSchema: struct<inventory_id:bigint>" in plan
    assert "ReadSchema: struct<film_id:bigint,title:string>" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(behaviour.trending_films(spark, sample))
    )


def test_broadcasts_only_inputs_known_to_be_small(spark, sample, plan_of):
    tables = TableCatalog.in_folder(spark, sample)
    assert is_small_input(facts.catalog(tables))
    assert not is_small_input(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "unknown int")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        joined = tables["inventory"].join(
            broadcast_or_materialize(facts.catalog(tables)), "film_id"
        )
        assert "Broadcast" not in plan_of(joined)


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, folder: recommendations.recommend(
            TableCatalog.in_folder(spark, folder)
        ),
        discovery.also_rented_films,
        message_log.topic_partition_audit,
        stores.double_booked_copies,
    ],
)
def test_cluster_plans_avoid_cross_joins_and_single_partitions(
    spark, awkward, cluster_plans, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", plan_of(job(spark, awkward))
    )

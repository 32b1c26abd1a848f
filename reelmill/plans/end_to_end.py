"""End-to-end pipeline from CSV exports to the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.dashboard import category_pie, rank_bar
from reelmill.plans.delivery import deliver_exports
from reelmill.plans.recommendations import store_recommendations
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.topics import TopicLog, open_log
from reelmill.streaming.consumer import Consumer
from reelmill.streaming.ingest import ingest_latest_rows


def csv_to_dashboard(
    spark: SparkSession,
    export_dir: str,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Publish and ingest CSV exports, then write the recommendations and both chart tables.

    Returns the recommendations. If the job stops at any stage, rerun it with the same ``out_dir``:
    no record is published or ingested twice.
    """
    warehouse = Warehouse(spark, out_dir)
    log = open_log(spark, warehouse.path, log)
    deliver_exports(export_dir, warehouse, log)
    consumer = Consumer(spark, "landing", out_dir=warehouse.path, log=log)
    tables = ingest_latest_rows(consumer, warehouse.namespace("current"))
    recommendations = store_recommendations(tables, warehouse)
    warehouse.snapshot_table("dashboard_category_pie").replace(
        category_pie(recommendations)
    )
    warehouse.snapshot_table("dashboard_rank_bar").replace(rank_bar(recommendations))
    return recommendations

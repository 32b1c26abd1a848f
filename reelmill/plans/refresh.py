"""Jobs that merge updates from the topic log with the landed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from reelmill.functions.times import epoch_micros
from reelmill.operators import decode
from reelmill.operators.ordered import max_before, with_running_aggregates
from reelmill.operators.ranking import greatest_per_key
from reelmill.operators.versions import merge_versions, get_message_versions
from reelmill.plans.recommendations import RECOMMENDER_INPUTS, store_recommendations
from reelmill.schema import FILM, TableSpec
from reelmill.scratch import materialize, scratch_scope
from reelmill.session import run_concurrently
from reelmill.sinks.landing import QUARANTINE_COLUMNS
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.landed import TableCatalog
from reelmill.sources.topics import SENT_ORDER, TopicLog, open_log

_RENTAL_TERMS = ("rental_rate", "rental_duration", "rating")


@scratch_scope()
def refresh_recommendations_from_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Merge the log into the recommender's five input tables, then rebuild the recommendations."""
    landed = TableCatalog.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    merged_namespace = warehouse.namespace("merged")
    topics = [spec.name for spec in RECOMMENDER_INPUTS]
    messages = open_log(spark, data_dir, log).read(topics)
    decoded = materialize(
        decode.clear_valid_payloads(decode.decode(messages, RECOMMENDER_INPUTS))
    )
    rejected = decode.filter_rejected(decoded).select(*QUARANTINE_COLUMNS)
    merged_namespace.snapshot_table("quarantine").replace(rejected)

    def merge_table(spec: TableSpec) -> DataFrame:
        merged = merge_versions(
            landed[spec.name],
            get_message_versions(decode.filter_valid(decoded), spec),
            spec,
        )
        return merged_namespace.snapshot_table(spec.name).replace(merged)

    merged_tables = run_concurrently(
        spark, [partial(merge_table, spec) for spec in RECOMMENDER_INPUTS]
    )
    return store_recommendations(
        TableCatalog.of(dict(zip(topics, merged_tables))), warehouse
    )


@scratch_scope()
def film_price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Store an SCD Type 2 history of each film's rental rate, rental duration and rating.

    Each period runs from one change's ``last_update`` to the next. The current period has a null
    ``valid_to``.
    """
    messages = open_log(spark, data_dir, log).read([FILM.name])
    updates = get_message_versions(
        decode.filter_valid(decode.decode(messages, [FILM])), FILM
    )
    all_versions = updates.unionByName(
        TableCatalog.in_folder(spark, data_dir)["film"], allowMissingColumns=True
    )
    versions = greatest_per_key(
        all_versions.filter("last_update IS NOT NULL"),
        ["film_id", "last_update"],
        SENT_ORDER,
    ).select(
        "film_id",
        col("last_update").alias("valid_from"),
        struct(*_RENTAL_TERMS).alias("terms"),
    )
    previous_version = max_before(struct("valid_from", "terms"))
    changes = (
        with_running_aggregates(
            versions, ["film_id"], ["valid_from"], previous=previous_version
        )
        .filter("NOT terms <=> previous.terms")
        .select(
            "film_id",
            "valid_from",
            "terms.*",
            (-epoch_micros("valid_from")).alias("age"),
        )
    )
    next_change = max_before(struct("age", "valid_from"))
    periods = with_running_aggregates(
        changes, ["film_id"], ["age"], following=next_change
    ).selectExpr(
        "film_id", "valid_from", "following.valid_from AS valid_to", *_RENTAL_TERMS
    )
    return (
        Warehouse(spark, out_dir).snapshot_table("film_price_history").replace(periods)
    )

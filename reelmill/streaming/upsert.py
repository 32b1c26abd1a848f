"""Keep a table up to date by upserting messages from its topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import decode
from reelmill.operators.versions import PRECEDENCE_COLUMNS, get_message_versions
from reelmill.schema import RENTAL
from reelmill.scratch import cached
from reelmill.sinks.landing import POSITION_DDL, Quarantine
from reelmill.sources.landed import TableCatalog
from reelmill.streaming.consumer import Consumer

_BEFORE_FIRST_BATCH = -1


def upsert_topic(consumer: Consumer, initial_snapshot: DataFrame) -> DataFrame:
    """Upsert a consumer's single topic into a table seeded from ``initial_snapshot``.

    Each row stores its source message's metadata, so a stale or replayed message never overwrites
    a newer one. Only ID ranges with updates are merged. They are written alongside their previous
    versions, which stay readable if the merge fails.
    """
    (spec,) = consumer.specs
    ddl = f"{spec.ddl}, event_time timestamp_ntz, {POSITION_DDL}"
    table = consumer.warehouse.keyed_table(
        spec.name, ddl, spec.key, ranged_by=spec.key[0], newest_by=PRECEDENCE_COLUMNS
    )
    quarantine = Quarantine(consumer.warehouse)
    if table.last_batch() is None:
        table.upsert(initial_snapshot, _BEFORE_FIRST_BATCH)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            quarantine.append(batch, batch_id)
            table.upsert(
                get_message_versions(decode.filter_valid(batch), spec), batch_id
            )

    consumer.run(decode.clear_valid_payloads(consumer.decoded()), write_batch)
    table.compact()
    return table.read().select(*spec.columns)


def upsert_rentals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Upsert returns, corrections and late rows into the rental snapshot, one row per rental."""
    consumer = Consumer(
        spark, "current_rentals", data_dir, out_dir, [RENTAL.name], **options
    )
    return upsert_topic(consumer, TableCatalog.in_folder(spark, data_dir)["rental"])

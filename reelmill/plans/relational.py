"""Load tables into a relational database and build recommendations from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.values import overlong_column_sql
from reelmill.operators.joins import literal_table
from reelmill.operators.ranking import greatest_per_key
from reelmill.plans.recommendations import RECOMMENDER_INPUTS, TABLE, recommend
from reelmill.schema import TOPICS, TableSpec, get_table_specs
from reelmill.scratch import materialize, scratch_scope
from reelmill.session import run_concurrently
from reelmill.sinks.relational import Database
from reelmill.sources.landed import TableCatalog


def load_relational_tables(
    spark: SparkSession,
    data_dir: str,
    database: Database,
    tables: Sequence[str] = TOPICS,
) -> DataFrame:
    """Load landed tables into the database, deduplicated by key, and return its row counts.

    Rows with a null key or a string over its length limit are skipped, never truncated.
    """
    landed = TableCatalog.in_folder(spark, data_dir)

    def load_table(spec: TableSpec) -> tuple[str, int]:
        within_limits = landed[spec.name].filter(f"{overlong_column_sql(spec)} IS NULL")
        deduplicated = greatest_per_key(
            within_limits.dropna(subset=list(spec.key)), spec.key, ["last_update"]
        )
        database.insert_new(spec, deduplicated)
        return spec.name, database.count(spec)

    for spec in get_table_specs(tables):
        database.create_if_absent(spec)
    counts = run_concurrently(
        spark, [partial(load_table, spec) for spec in get_table_specs(tables)]
    )
    return literal_table(spark, ["table_name", "row_count"], counts)


@scratch_scope()
def recommendations_from_relational_tables(
    spark: SparkSession, database: Database
) -> DataFrame:
    """Build recommendations from the database's tables and replace its recommendations table.

    Each source table is read once and never modified. All comparisons run in Spark, so database
    collation has no effect. On failure, the previous table remains available to the dashboard.
    """
    snapshots = {
        spec.name: materialize(database.read(spec)) for spec in RECOMMENDER_INPUTS
    }
    database.replace_table(TABLE, recommend(TableCatalog.of(snapshots)))
    return database.read_result(TABLE, split_by="customer_id")

"""Rental star schema with point-in-time joins to SCD Type 2 copy and film dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit

from reelmill.operators import decode
from reelmill.operators.joins import union_all
from reelmill.operators.ordered import count_before, max_before, with_running_aggregates
from reelmill.operators.ranking import greatest_per_key
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.operators.versions import merge_versions, get_message_versions
from reelmill.schema import FILM, INVENTORY, RENTAL, TableSpec
from reelmill.scratch import materialize, scratch_scope
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.landed import TableCatalog
from reelmill.sources.topics import SENT_ORDER, TopicLog, open_log

_FACT_COLUMNS = (
    "rental_id",
    "rental_date",
    "return_date",
    "customer_id",
    "inventory_id",
)
_COPY_KEY = ["inventory_id", "inventory_version"]
_FILM_KEY = ["film_id", "film_version"]
# Maximum versions per copy or film for the range join. Longer histories use the window path.
SHORT_HISTORY = 32


def dimension(landed: DataFrame, updates: DataFrame, spec: TableSpec) -> DataFrame:
    """Build an SCD Type 2 dimension with ``<table>_version``, ``valid_from`` and ``valid_to``.

    A key's first version has a null ``valid_from`` and its last a null ``valid_to``. Ties on
    ``last_update`` keep the last version sent. A version with a null ``last_update`` is kept only
    if its key has no timestamped version.
    """
    (key,), version_column = spec.key, f"{spec.name}_version"
    deduplicated = greatest_per_key(
        union_all([updates, landed]), [key, "last_update"], SENT_ORDER
    )
    deduplicated = materialize(deduplicated.select(*spec.columns))
    timestamped = deduplicated.filter("last_update IS NOT NULL")
    versions = timestamped.unionByName(
        deduplicated.filter("last_update IS NULL").join(timestamped, key, "anti")
    )
    numbered = materialize(
        with_running_aggregates(
            versions, [key], ["last_update"], earlier=count_before()
        ).selectExpr(
            *spec.columns,
            f"earlier + 1 AS {version_column}",
            "if(earlier > 0, last_update, NULL) AS valid_from",
        )
    )
    end_times = numbered.selectExpr(
        key, f"{version_column} - 1 AS {version_column}", "valid_from AS valid_to"
    )
    return numbered.join(end_times.dropna(), [key, version_column], "left")


def with_effective_version(
    rentals: DataFrame, versions: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add the version number effective at each ``rental_date``, defaulting to 1.

    Rentals and changes are unioned and sorted to avoid join fan-out on hot keys with many versions.
    """
    (key,), version_column = spec.key, f"{spec.name}_version"
    changes = versions.selectExpr(
        key, "valid_from AS rental_date", f"{version_column} AS change"
    ).dropna()
    # A change has a null rental_id, so it sorts before rentals with the same timestamp.
    timeline = with_running_aggregates(
        union_all([rentals, changes]),
        [key],
        ["rental_date", "rental_id"],
        last=max_before("change"),
    )
    effective_version = coalesce("last", lit(1)).alias(version_column)
    return timeline.filter("change IS NULL").select(*rentals.columns, effective_version)


def _join_versions_with_window(
    rentals: DataFrame, copies: DataFrame, films: DataFrame
) -> DataFrame:
    with_copy = with_effective_version(materialize(rentals), copies, INVENTORY)
    with_film = materialize(
        with_copy.join(copies.select(*_COPY_KEY, "film_id"), _COPY_KEY, "left")
    )
    return with_effective_version(with_film, films, FILM)


def _join_versions_by_range(
    rentals: DataFrame, copies: DataFrame, films: DataFrame
) -> DataFrame:
    """Resolve both versions in one range join by adding film change times to each copy version."""
    film_updates = films.filter(col("film_version").between(2, SHORT_HISTORY))
    change_times = film_updates.groupBy("film_id").agg(
        collect_list("valid_from").alias("changes")
    )
    periods = copies.join(
        broadcast_or_materialize(change_times), "film_id", "left"
    ).selectExpr(
        "inventory_id AS copy",
        "inventory_version",
        "valid_from",
        "valid_to",
        "film_id",
        "changes",
    )
    join_condition = expr(
        "inventory_id = copy AND (valid_from IS NULL OR valid_from <= rental_date)"
        " AND (valid_to <= rental_date) IS NOT TRUE"
    )
    return rentals.join(periods, join_condition, "left").selectExpr(
        *rentals.columns,
        "nvl(inventory_version, 1) AS inventory_version",
        "film_id",
        "nvl(array_size(filter(changes, time -> time <= rental_date)), 0) + 1L AS film_version",
    )


def with_effective_versions(
    rentals: DataFrame, copies: DataFrame, films: DataFrame
) -> DataFrame:
    """Add ``film_id`` and the copy and film versions effective at each ``rental_date``.

    Only rentals of copies with a long version history, their own or their film's, need sorting.
    """
    long_history_films = materialize(
        films.filter(col("film_version") == SHORT_HISTORY + 1).select("film_id")
    )
    long_history_copies = copies.filter(col("inventory_version") == SHORT_HISTORY + 1)
    long_history_copies = long_history_copies.unionByName(
        copies.join(long_history_films, "film_id", "semi")
    )
    long_history_copies = materialize(
        long_history_copies.select("inventory_id").distinct()
    )
    if long_history_copies.isEmpty():
        versioned = _join_versions_by_range(rentals, copies, films)
    else:
        rentals = materialize(rentals)
        range_joined = _join_versions_by_range(
            rentals.join(long_history_copies, "inventory_id", "anti"), copies, films
        )
        window_inputs = (
            df.join(long_history_copies, "inventory_id", "semi")
            for df in (rentals, copies)
        )
        versioned = range_joined.unionByName(
            _join_versions_with_window(*window_inputs, films)
        )
    return versioned.select(
        *_COPY_KEY, *rentals.drop("inventory_id").columns, *_FILM_KEY
    )


@scratch_scope()
def rental_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Write rental facts and versioned dimensions, and return each rental's store, film and price.

    The tables ``fact_rental``, ``dim_copy`` and ``dim_film`` in ``<out_dir>/star`` are rebuilt
    from the landed tables and the log. An unmatched copy or film yields null attributes.
    """
    landed = TableCatalog.in_folder(spark, data_dir)
    star = Warehouse(spark, out_dir).namespace("star")
    specs = (RENTAL, INVENTORY, FILM)
    messages = open_log(spark, data_dir, log).read([spec.name for spec in specs])
    valid_messages = materialize(
        decode.filter_valid(decode.decode(messages, specs)).drop("payload")
    )

    def write_dimension(name: str, spec: TableSpec) -> DataFrame:
        versions = dimension(
            landed[spec.name], get_message_versions(valid_messages, spec), spec
        )
        return star.snapshot_table(name).replace(versions)

    copies = write_dimension("dim_copy", INVENTORY)
    films = write_dimension("dim_film", FILM)
    rentals = merge_versions(
        landed["rental"], get_message_versions(valid_messages, RENTAL), RENTAL
    )
    versioned = with_effective_versions(rentals.select(*_FACT_COLUMNS), copies, films)
    facts = star.snapshot_table("fact_rental").replace(versioned)
    film_columns = ("title", "rating", "rental_duration", "rental_rate")
    return (
        facts.join(copies.select(*_COPY_KEY, "store_id"), _COPY_KEY, "left")
        .join(films.select(*_FILM_KEY, *film_columns), _FILM_KEY, "left")
        .select(*_FACT_COLUMNS, "store_id", "film_id", *film_columns)
    )

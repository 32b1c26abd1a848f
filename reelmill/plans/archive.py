"""Archive deduplicated rentals, partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from reelmill import files
from reelmill.functions.times import month_label
from reelmill.schema import RENTAL
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.landed import TableCatalog

UNKNOWN_MONTH = "unknown"


class RentalArchive:
    """Parquet table partitioned by ``rental_month=yyyy-MM``, with a delivery count for each row."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.path = f"{warehouse.path}/rental_archive"

    def load(self, rentals: DataFrame, months: Sequence[str] | None = None) -> None:
        """Overwrite only the partitions present in ``rentals``, limited to ``months`` if given."""
        month = coalesce(month_label("rental_date"), lit(UNKNOWN_MONTH))
        if months is not None:
            rentals = rentals.filter(month.isin(list(months)))
        deduplicated = rentals.groupBy(*RENTAL.columns).agg(
            count("*").alias("deliveries")
        )
        # Rebalance to split skewed months across tasks without each task writing every partition.
        rebalanced = deduplicated.withColumn("rental_month", month).hint(
            "rebalance", "rental_month"
        )
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("rental_month").parquet(self.path)

    def latest_month(self) -> str | None:
        partition_dirs = files.glob(self.spark, f"{self.path}/rental_month=[0-9]*")
        return partition_dirs[-1].rpartition("=")[2] if partition_dirs else None

    def read(self) -> DataFrame:
        ddl = f"{RENTAL.ddl}, deliveries bigint, rental_month string"
        return self.spark.read.schema(ddl).parquet(self.path)

    def manifest(self) -> DataFrame:
        """Return summary statistics for each monthly partition."""
        return (
            self.read()
            .groupBy("rental_month")
            .agg(
                count("*").alias("rentals"),
                count_if(col("return_date").isNull()).alias("open_rentals"),
                F.sum(col("deliveries") - 1).alias("repeats_dropped"),
                F.min("rental_id").alias("min_rental_id"),
                F.max("rental_id").alias("max_rental_id"),
            )
        )


def archive_rentals_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all rentals and return the manifest.

    The latest month is reloaded at the end to pick up records that arrived during the run.
    """
    archive = RentalArchive(Warehouse(spark, out_dir))
    archive.load(TableCatalog.in_folder(spark, data_dir)["rental"])
    if latest_month := archive.latest_month():
        archive.load(TableCatalog.in_folder(spark, data_dir)["rental"], [latest_month])
    return archive.manifest()

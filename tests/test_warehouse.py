from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from reelmill import files, scratch
from reelmill.plans.archive import RentalArchive
from reelmill.plans.message_log import compact_topic_log
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.landed import TableCatalog
from tests.support import rows_of, write_tables


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "out"))


def test_failed_replace_preserves_previous_snapshot(spark, warehouse):
    table = warehouse.snapshot_table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    table.replace(table.read().withColumn("id", col("id") + 5))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) AS id")
        )
    assert rows_of(table.read()) == [(5,)]
    assert (
        rows_of(table.replace(spark.range(2))) == rows_of(table.read()) == [(0,), (1,)]
    )


def test_table_instance_prunes_only_versions_it_wrote(spark, warehouse):
    warehouse.snapshot_table("numbers").replace(spark.range(1))
    reopened_table = warehouse.snapshot_table("numbers")
    for _ in range(3):
        reopened_table.replace(spark.range(1))
    versions = sorted(folder.name[:2] for folder in Path(reopened_table.path).iterdir())
    assert versions == ["v1", "v3", "v4"]


def test_registered_table_is_queryable_with_sql(spark, warehouse):
    table = warehouse.snapshot_table("numbers")
    for size in (2, 3):
        table.replace(spark.range(size))
        table.register("shop")
        assert rows_of(spark.sql("SELECT count(*) FROM shop.numbers")) == [(size,)]


def test_truncate_preserves_schema(spark, warehouse):
    table = warehouse.snapshot_table("numbers")
    table.replace(spark.range(3))
    table.truncate()
    assert table.read().isEmpty() and table.read().dtypes == [("id", "bigint")]


def test_batch_append_is_idempotent(spark, warehouse):
    table = warehouse.batch_table("numbers", "id bigint")
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(spark.range(1), batch_id)
    assert rows_of(table.read()) == [(0, 0), (0, 1)]


def test_upserts_are_consistent_before_and_after_compaction(spark, warehouse):
    table = warehouse.keyed_table(
        "latest", "id bigint, seen int", ["id"], compact_every=2
    )
    expected = {}
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("seen", lit(batch_id)),
            batch_id,
        )
        expected.update({batch_id: batch_id, batch_id + 1: batch_id})
        assert rows_of(table.read()) == sorted(expected.items())
    assert table.snapshot.version() == 2


def test_failed_upsert_can_be_retried_after_compaction(spark, warehouse):
    table = warehouse.keyed_table("latest", "id bigint", ["id"])
    table.upsert(spark.range(1), 0)
    with pytest.raises(Exception, match="broken"):
        table.upsert(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) AS id"), 1
        )
    table.compact()
    assert rows_of(table.read()) == [(0,)]
    table.upsert(spark.range(2), 1)
    assert rows_of(table.read()) == [(0,), (1,)]


def test_month_overwrite_preserves_other_partitions(spark, warehouse, tmp_path):
    def make_rentals(name, *rows):
        return TableCatalog.in_folder(
            spark, write_tables(tmp_path / name, rental=rows)
        )["rental"]

    archive = RentalArchive(warehouse)
    archive.load(make_rentals("first", (1, "2024-01-31"), (2, "2024-02-01"), (3, None)))
    other_files = {
        path for path in archive.read().inputFiles() if "2024-02" not in path
    }
    archive.load(
        make_rentals("late", (4, "2024-02-02"), (5, "2024-01-02")),
        [archive.latest_month()],
    )
    assert other_files < set(archive.read().inputFiles())
    archived_rows = rows_of(archive.read(), "rental_id", "rental_month")
    assert archived_rows == [(1, "2024-01"), (3, "unknown"), (4, "2024-02")]


def test_recompacting_log_preserves_all_messages(spark, awkward, tmp_path):
    compacted = compact_topic_log(spark, awkward)
    log_df = compacted.withColumn("payload", col("payload").cast("binary"))
    log_df.write.parquet(str(tmp_path / "topic_messages.parquet"))
    recompacted = compact_topic_log(spark, str(tmp_path))
    assert rows_of(recompacted) == rows_of(compacted.withColumn("superseded", lit(0)))


def test_intermediate_tables_are_written_to_shared_folder(spark):
    folder = scratch.shared_folder(spark).removeprefix("file:")
    assert all(
        folder in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        inner_file = scratch.materialize(outer_df).inputFiles()[0]
        assert files.glob(spark, inner_file)
    assert not files.glob(spark, inner_file) and outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert scratch.shared_folder(session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialized_result_survives_intermediate_table_cleanup(spark):
    intermediate_files = []

    @scratch.materialized
    def duplicate_rows(df):
        intermediate_files.extend(
            (intermediate_df := scratch.materialize(df)).inputFiles()
        )
        return intermediate_df.union(intermediate_df)

    result = duplicate_rows(spark.range(3))
    assert result.count() == 6 and not files.glob(spark, intermediate_files[0])
    result_file = result.inputFiles()[0]
    scratch.release(result, spark.range(3))
    assert not files.glob(spark, result_file)

from pathlib import Path

import pytest

from reelmill import cli
from reelmill.jobs import JOBS
from reelmill.plans.recommendations import TABLE
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.topics import FolderLog
from tests.support import message, rows_of, write_tables


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_report_runs_on_ingested_tables_with_job_specific_options(spark, tmp_path):
    messages = [
        message("inventory", 0, {"inventory_id": 1, "film_id": 2, "store_id": 3}),
        message(
            "rental",
            0,
            {"rental_id": 4, "inventory_id": 1, "rental_date": "2023-12-31 00:00:00"},
        ),
    ]
    data_dir = write_tables(tmp_path / "in", topic_messages=messages)
    out_dir = str(tmp_path / "out")
    cli.main(
        [
            "ingest_current_tables",
            data_dir,
            "--out",
            out_dir,
            "--topics",
            "inventory,rental",
        ]
    )
    cli.main(
        ["stock_utilization", f"{out_dir}/current", "--out", out_dir, "--year", "2023"]
    )
    stored_df = Warehouse(spark, out_dir).snapshot_table("stock_utilization").read()
    assert rows_of(stored_df) == [(3, 2, 1, 0, 86_400, 1 / 365)]


@pytest.mark.parametrize(
    "job",
    [
        *(
            "decode_topic",
            "decode_film_messages",
            "quarantine_bad_messages",
            "compact_topic_log",
        ),
        *("topic_partition_audit", "message_schema_drift", "reconcile_log_with_tables"),
        *(
            "refresh_recommendations_from_log",
            "film_price_history",
            "rental_star_schema",
        ),
    ],
)
def test_batch_jobs_read_from_configured_kafka_broker(spark, awkward, monkeypatch, job):
    class UnreachableKafkaLog(FolderLog):
        def read(self, topics=None):
            raise ConnectionError(self.path)

    monkeypatch.setattr(cli, "KafkaLog", UnreachableKafkaLog)
    with pytest.raises(ConnectionError, match="broker:9092"):
        cli.main([job, awkward, "--kafka", "broker:9092"])

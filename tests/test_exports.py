"""Tests for jobs that use CSV files on disk. The ragged and malformed records are synthetic."""

import csv
import json
import random
from pathlib import Path

import pytest

from reelmill.operators import csv_records
from reelmill.plans import delivery, exports
from reelmill.plans.delivery import audit_delivery, publish_exports_in_chunks
from reelmill.plans.end_to_end import csv_to_dashboard
from reelmill.plans.quality import landed_row_counts
from reelmill.schema import INVENTORY, RENTAL
from reelmill.sinks.landing import LandingTables, Quarantine
from reelmill.sinks.warehouse import Warehouse
from reelmill.sources.csv_files import read_records
from reelmill.sources.landed import TableCatalog
from reelmill.sources.topics import FolderLog
from reelmill.streaming.ingest import ingest_all_topics
from tests.support import in_order, rows_of, session_settings, write_tables


def _write_export(export_dir: Path, **csv_by_table: str) -> str:
    export_dir.mkdir(parents=True, exist_ok=True)
    for table, text in csv_by_table.items():
        (export_dir / f"{table}.csv").write_bytes(text.encode())
    return str(export_dir)


def test_reads_records_spanning_input_splits(spark, cluster_plans, tmp_path):
    tokens = [
        "a",
        "é",
        "\N{CLAPPER BOARD}",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\\",
        '",',
        "/",
        "\t",
    ]
    tokens += ["\x1f", "u001F"]
    rng = random.Random(3)
    path = tmp_path / "film.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(["title", "film_id", "odd\nname"])
        for _ in range(400):
            widths = [rng.randrange(6) for _ in range(rng.choice([0, 2, 3, 3, 3, 4]))]
            writer.writerow("".join(rng.choices(tokens, k=width)) for width in widths)
    with path.open(newline="", encoding="utf-8") as file:
        records = [
            {k: v for k, v in row.items() if k is not None}
            for row in csv.DictReader(file)
        ]

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        published = rows_of(
            exports.publish_csv_exports(spark, str(tmp_path), topics=["film"])
        )
    expected = (
        json.dumps(record, separators=(",", ":"), ensure_ascii=False)
        for record in records
    )
    assert published == in_order(("film", payload) for payload in expected)


def test_unbalanced_quote_does_not_corrupt_other_records(spark, tmp_path):
    text = 'film_id,title\n1,5" disc\n2,plain\n3,"two\nlines"\n4,"never closed\n5,last'
    films = dict(
        rows_of(
            exports.load_csv_table(spark, _write_export(tmp_path, film=text)),
            "film_id",
            "title",
        )
    )
    films.pop(4, None)
    assert films == {1: '5" disc', 2: "plain", 3: "two\nlines", 5: "last"}


def test_embedded_quotes_do_not_change_quote_state(spark, cluster_plans, tmp_path):
    records = [
        '1,5" disc,"two\nlines"',
        '2,"a\nb",7" and "more',
        '3,"c\n","\n""\nd"',
        '4,"",x"',
    ]
    text = "film_id,title,description\n" + "\n".join(records * 20)
    expected = [
        (int(n), title or None, description)
        for n, title, description in csv.reader(records * 20)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        films_df = exports.load_csv_table(spark, _write_export(tmp_path, film=text))
    assert rows_of(films_df, "film_id", "title", "description") == in_order(expected)


def test_preserves_record_order_across_aligned_and_mid_record_splits(spark, tmp_path):
    single_line = [f'{n},"quoted, on one line"' for n in range(20)]
    records = [
        'film_id,"long\n' + "name\n" * 40 + '"',
        *single_line,
        '7,"' + "x\n" * 200 + '"',
        *single_line,
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        records_df = read_records(
            spark, _write_export(tmp_path, film="\n".join(records)), ["film"]
        )
    actual = [
        row[1:] for row in rows_of(records_df, "record_no", "record_text", "is_header")
    ]
    assert actual == [(record, n == 0) for n, record in enumerate(records)]


def test_field_with_over_a_million_lines_parses_as_single_value(spark, tmp_path):
    description = "7\n" * 1_000_001
    export_dir = _write_export(
        tmp_path, film=f'film_id,description\n1,"{description}"\n'
    )
    assert rows_of(exports.load_csv_table(spark, export_dir), "description") == [
        (description,)
    ]


def test_uses_per_file_headers_and_quarantines_invalid_records(spark, tmp_path):
    _write_export(
        tmp_path / "in/1",
        film="\N{BYTE ORDER MARK}film_id,title\n1,One\nseven,Bad\n1,One\n",
    )
    _write_export(tmp_path / "in/2", film="shelf,length,film_id,length\nB2,90,2,90\n")
    _write_export(tmp_path / "in/3", film="film_id,title\n")
    out_dir = str(tmp_path / "out")
    films_df = exports.load_csv_table(spark, str(tmp_path / "in"), out_dir)
    assert rows_of(films_df, "export_id", "film_id", "title", "length") == [
        (1, 1, "One", None),
        (1, 1, "One", None),
        (2, 2, None, 90),
    ]
    quarantine_df = (
        Warehouse(spark, out_dir).snapshot_table("backfill/film_quarantine").read()
    )
    assert rows_of(quarantine_df, "record_no", "record_text", "reason") == [
        (2, "seven,Bad", "bad_value")
    ]


def test_missing_file_raises_on_read_but_is_skipped_on_publish(spark, tmp_path, caplog):
    export_dir = _write_export(tmp_path, actor="actor_id\n1\n")
    with pytest.raises(FileNotFoundError, match="film.csv"):
        read_records(spark, export_dir, ["actor", "film"])
    published_df = exports.publish_csv_exports(
        spark, export_dir, topics=["film", "actor"]
    )
    assert rows_of(published_df) == [("actor", '{"actor_id":"1"}')]
    assert "film.csv is missing" in caplog.text
    assert exports.publish_csv_exports(spark, export_dir, topics=["film"]).isEmpty()


def test_chunk_sizes_differ_by_at_most_one_record(spark, tmp_path):
    records = [(1, "film", n, "x") for n in range(20)] + [
        (1, "actor", n, "x") for n in range(6)
    ]
    chunks_df = exports.ordered_publish_chunks(
        spark, write_tables(tmp_path, csv_records=records)
    )
    sizes = [
        size
        for *_, size in rows_of(chunks_df.groupBy("table_name", "chunk_no").count())
    ]
    assert sizes == [1] * 5 + [3, 3, 3, 2, 2, 2, 2, 2]


def test_reload_overwrites_all_existing_rows(spark, tmp_path):
    export_dir = _write_export(
        tmp_path / "in", inventory="inventory_id,film_id\n2,20\n2,21\n2,bad\n"
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    existing_df = spark.createDataFrame([(1, 10, 1, None)], INVENTORY.ddl)
    warehouse.snapshot_table("inventory").replace(existing_df)
    for _ in range(2):
        exports.reload_table(spark, export_dir, warehouse.path)
        assert rows_of(TableCatalog.in_folder(spark, warehouse.path)["inventory"]) == [
            (2, 21, None, None)
        ]


def test_reload_creates_missing_table(spark, tmp_path):
    export_dir = _write_export(tmp_path / "in", inventory="inventory_id\n2\n")
    assert (
        rows_of(exports.reload_table(spark, export_dir, str(tmp_path / "out")))[0][0]
        == 2
    )


def test_export_replaces_previous_export_and_can_be_published(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    exports.export_tables_to_csv(
        spark, write_tables(tmp_path / "old", actor=[(1, "Old")]), out_dir
    )
    data_dir = write_tables(
        tmp_path / "new", category=[(1, 'a,"b"\r\n', "2024-01-01 00:00:00.9")]
    )
    exports.export_tables_to_csv(spark, data_dir, out_dir, ["category", "film_actor"])
    payload = (
        r'{"category_id":"1","name":"a,\"b\"\r\n","last_update":"2024-01-01 00:00:00"}'
    )
    assert rows_of(exports.publish_csv_exports(spark, f"{out_dir}/exports")) == [
        ("category", payload)
    ]
    (header_only_file,) = tmp_path.glob("out/exports/v2_*/*/film_actor.csv")
    assert header_only_file.read_bytes() == b"actor_id,film_id,last_update\r\n"


class _FailingLog(FolderLog):
    """Simulate a broker failure by publishing only even-numbered records, then raising."""

    def publish(self, messages):
        super().publish(messages.filter("record_no % 2 = 0"))
        raise ConnectionError("the broker went away")


def test_interrupted_delivery_resumes_at_first_missing_record(
    spark, cluster_plans, tmp_path
):
    export_dir = _write_export(tmp_path / "in", actor="actor_id\n" + "1\n" * 11)
    out_dir = str(tmp_path / "out")

    def run_delivery(**kwargs) -> list[tuple]:
        published_df = publish_exports_in_chunks(
            spark, export_dir, out_dir, ["actor"], 3, **kwargs
        )
        return rows_of(published_df, "msg_offset", "chunk_no", "run_no")

    assert len(run_delivery(last_chunk=1)) == 4
    with pytest.raises(ConnectionError):
        run_delivery(log=_FailingLog.in_folder(spark, out_dir))
    published = run_delivery()
    assert [row[1:] for row in published] == [(1, 1)] * 4 + [(2, 2)] * 2 + [
        (2, 3)
    ] * 2 + [(3, 3)] * 3
    assert run_delivery() == published
    with pytest.raises(ValueError, match="another output folder"):
        publish_exports_in_chunks(spark, export_dir, out_dir, ["actor"], num_chunks=4)


def test_delivery_audit_counts_records_by_status(spark, cluster_plans, tmp_path):
    ids = ["1", "1", "2", "bad", "3", *"44444", *"5555"]
    export_dir = _write_export(tmp_path / "in/7", actor="\n".join(["actor_id", *ids]))
    out_dir = str(tmp_path / "out")
    publish_exports_in_chunks(
        spark, export_dir, out_dir, ["actor"], num_chunks=3, last_chunk=1
    )
    ingest_all_topics(spark, out_dir, out_dir, ["actor"])
    publish_exports_in_chunks(
        spark, export_dir, out_dir, ["actor"], num_chunks=3, last_chunk=2
    )
    log = FolderLog.in_folder(spark, out_dir)
    log.publish(log.read(with_origin=True).filter("contains(string(payload), '3')"))
    (counts,) = audit_delivery(spark, export_dir, out_dir, ["actor"]).collect()
    assert (counts.export_id, counts.topic, counts.records) == (7, "actor", 14)
    assert (counts.landed, counts.quarantined, counts.repeated) == (3, 1, 1)
    assert (counts.waiting, counts.unsent) == (5, 4)


def test_csv_audit_supports_raw_files(spark, tmp_path):
    _write_export(
        tmp_path / "7", category='name,category_id,note\n"a\nb",1,\n\nshort\nlong,2,,\n'
    )
    audit = {
        row[1]: row for row in rows_of(exports.csv_file_audit(spark, str(tmp_path)))
    }
    assert audit["category"] == (7, "category", True, 1, 1, 1, 3, 1, 1, 1)
    assert audit["film"] == (7, "film", False, *[None] * 7)


def test_csv_to_dashboard_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    _write_export(
        tmp_path / "in/1",
        category="category_id,name\n1,Drama\n",
        film="film_id,title,last_update\n1,Zed,2024-01-01 00:00:00\n2,Draft,\n",
        film_category="film_id,category_id\n1,1\n2,1\n2,1\n",
        inventory="inventory_id,film_id\n10,1\n20,2\n",
        rental="rental_id,inventory_id,customer_id\n1,10,7\n2,20,8\n3,20,8\n4,ten,8\n",
    )
    _write_export(
        tmp_path / "in/2",
        film="last_update,title,film_id\n2024-02-01 00:00:00,New,1\n,Final,2\n",
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with pytest.raises(ConnectionError):
        failing_log = _FailingLog.in_folder(spark, warehouse.path)
        csv_to_dashboard(spark, str(tmp_path / "in"), warehouse.path, failing_log)
    for _ in range(2):
        assert rows_of(
            csv_to_dashboard(spark, str(tmp_path / "in"), warehouse.path)
        ) == [
            (7, "Drama", 1, 2, "Final", 2, 1),
            (8, "Drama", 1, 1, "New", 1, 1),
        ]
    assert rows_of(warehouse.snapshot_table("dashboard_category_pie").read()) == [
        ("Drama", 2)
    ]
    assert rows_of(warehouse.snapshot_table("dashboard_rank_bar").read()) == [
        (1, 2, 3, 1)
    ]
    quarantine_df = Quarantine(warehouse.namespace("landing")).read()
    assert rows_of(quarantine_df, "topic", "column_name") == [
        ("rental", "inventory_id")
    ]
    assert (
        LandingTables(warehouse.namespace("landing"), [RENTAL]).read(RENTAL).count()
        == 3
    )
    counts_df = landed_row_counts(spark, f"{warehouse.path}/current")
    assert dict(rows_of(counts_df, "table_name", "row_count"))["rental"] == 3


def test_delivered_exports_are_reparsed_only_when_changed(spark, tmp_path, monkeypatch):
    parse_calls = []

    def spy_record_messages(records):
        parse_calls.append(records)
        return exports.record_messages(records)

    monkeypatch.setattr(delivery, "record_messages", spy_record_messages)
    out_dir = str(tmp_path / "out")
    counts_per_run = []
    for text in ("actor_id\n1\n2\n", "actor_id\n1\n2\n", "actor_id\n1\n3\n"):
        export_dir = _write_export(tmp_path / "in", actor=text)
        published_df = publish_exports_in_chunks(
            spark, export_dir, out_dir, ["actor"], num_chunks=1
        )
        counts_per_run.append((published_df.count(), len(parse_calls)))
    assert counts_per_run == [(2, 1), (2, 1), (4, 2)]


def test_chunks_are_contiguous_across_pages_files_and_gaps(
    spark, cluster_plans, monkeypatch
):
    monkeypatch.setattr(csv_records, "PAGE_RECORDS", 4)
    record_keys = [
        (None, "actor", file, n) for file in "ab" for n in (-5, -1, 1, 2, 5, 6, 7, 40)
    ]
    ddl = "export_id long, table_name string, file string, record_no long"
    chunked_df = csv_records.with_chunks(spark.createDataFrame(record_keys, ddl), 3)
    positions = [
        (chunk, n + 1) for chunk, size in enumerate((6, 5, 5), 1) for n in range(size)
    ]
    assert rows_of(chunked_df) == [
        (*key, *position) for key, position in zip(record_keys, positions)
    ]

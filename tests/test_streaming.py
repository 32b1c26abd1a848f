"""Test streaming restarts, failure recovery, late data and micro-batch boundaries."""

import itertools
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from reelmill import files
from reelmill.schema import RENTAL, UnknownTopicError
from reelmill.sinks.landing import LandingTables, Quarantine
from reelmill.sinks.warehouse import IDS_PER_RANGE, KeyedTable
from reelmill.sources import topics
from reelmill.sources.landed import current_table
from reelmill.sources.topics import (
    FolderLog,
    KafkaLog,
    from_kafka_records,
    to_kafka_records,
)
from reelmill.streaming import (
    corrections,
    dedup,
    ingest,
    monitors,
    monitors_sql,
    rentals,
    rentals_sql,
    upsert,
    upsert_sql,
)
from reelmill.streaming.consumer import Consumer
from tests.support import (
    add_rows,
    assert_matches_sql,
    at,
    message,
    rows_of,
    session_settings,
    sql_rows,
    write_tables,
)


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a temporary directory for both the message log and the job's tables."""
    return str(tmp_path)


def _append_messages(folder, *messages) -> None:
    add_rows(folder, "topic_messages", messages)


def _rental_message(offset, rental_id, seconds=0, **fields) -> tuple:
    return message("rental", offset, {"rental_id": rental_id, **fields}, seconds)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (monitors.stream_key_counts, monitors_sql.STREAM_KEY_COUNTS),
        (monitors.stream_topic_throughput, monitors_sql.STREAM_TOPIC_THROUGHPUT),
        (rentals.stream_category_counts, rentals_sql.STREAM_CATEGORY_COUNTS),
        (rentals.stream_film_demand, rentals_sql.STREAM_FILM_DEMAND),
        (rentals.stream_copy_status, rentals_sql.STREAM_COPY_STATUS),
        (rentals.stream_customer_visits, rentals_sql.STREAM_CUSTOMER_VISITS),
        (
            rentals.stream_checkout_return_match,
            rentals_sql.STREAM_CHECKOUT_RETURN_MATCH,
        ),
        (upsert.upsert_rentals, upsert_sql.UPSERT_RENTALS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql_after_out_of_order_arrival_and_restart(
    spark, awkward, folder, job, sql
):
    messages = sql_rows("FROM topic_messages", awkward)
    random.Random(5).shuffle(messages)
    for batch in (messages[::2], messages[1::2]):
        _append_messages(folder, *batch)
        result = job(spark, awkward, folder, log=FolderLog.in_folder(spark, folder))
    assert_matches_sql(result, sql, awkward)


def test_late_messages_are_detected_across_batches(spark, awkward, folder):
    for predicate in ("< 40", "BETWEEN 40 AND 200", "< 0", "> 200"):
        _append_messages(
            folder,
            *sql_rows(f"FROM topic_messages WHERE msg_offset {predicate}", awkward),
        )
        late_df = monitors.stream_late_messages(spark, folder, folder)
    assert_matches_sql(late_df, monitors_sql.STREAM_LATE_MESSAGES, awkward)


def test_failed_write_stops_query_and_retry_ingests_exactly_once(spark, folder):
    def make_consumer() -> Consumer:
        return Consumer(spark, "landing", folder, folder, ["rental"])

    def fail(batch, batch_id):
        raise ConnectionError("storage went away")

    _append_messages(folder, _rental_message(0, 1), _rental_message(1, 1))
    ingest.land(make_consumer())
    _append_messages(folder, _rental_message(2, 2), _rental_message(3, "two"))
    with pytest.raises(StreamingQueryException, match="storage went away"):
        ingest.land(make_consumer(), after_batch=fail)
    for _ in range(2):
        landed = ingest.land(make_consumer()).read(RENTAL)
        assert rows_of(landed, "msg_offset", "run_no") == [(0, 1), (1, 1), (2, 2)]
    quarantined = Quarantine(make_consumer().warehouse).read()
    assert rows_of(quarantined, "reason", "payload") == [
        ("bad_value", b'{"rental_id": "two"}')
    ]


def test_rejects_unknown_topics_and_changed_subscriptions(spark, folder):
    with pytest.raises(UnknownTopicError):
        ingest.ingest_all_topics(spark, folder, folder, ["rental", "payments"])
    with pytest.raises(FileNotFoundError):
        ingest.ingest_all_topics(spark, folder, folder)
    _append_messages(folder, _rental_message(0, 1))
    report = ingest.ingest_all_topics(spark, folder, folder, ["actor"])
    assert rows_of(report) == [("actor", 0, 0, 0, 0, None)]
    with pytest.raises(ValueError, match="another output folder"):
        ingest.ingest_all_topics(spark, folder, folder, ["actor", "rental"])


def test_long_running_query_ingests_all_topics_until_stopped(spark, folder):
    _append_messages(folder, _rental_message(0, 1))
    consumer = Consumer(
        spark, "landing", folder, folder, ["rental", "actor"], every="1 second"
    )
    tables = LandingTables(consumer.warehouse, consumer.specs)
    batches = []

    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 60
        while len(batches) < count and time.monotonic() < deadline:
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.land, consumer, lambda batch, batch_id: batches.append(batch_id)
        )
        try:
            wait_for_batches(1)
            _append_messages(folder, message("actor", 0, {"actor_id": 4}))
            wait_for_batches(2)
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()
    assert rows_of(tables.read_all(), "topic", "row_key") == [
        ("actor", "4"),
        ("rental", "1"),
    ]


def test_default_local_session_uses_one_state_store_per_core(spark, folder, tmp_path):
    conf_key = "spark.sql.shuffle.partitions"
    _append_messages(folder, _rental_message(0, 1))
    with session_settings(spark, {conf_key: "1"}):
        spark.conf.unset(conf_key)
        monitors.stream_key_counts(spark, folder, folder)
        assert spark.conf.get(conf_key) == "200"
    state_stores = list(tmp_path.glob("key_counts/_progress/checkpoint/state/0/[0-9]*"))
    assert len(state_stores) == spark.sparkContext.defaultParallelism


def test_deduplicates_on_full_composite_key(spark, folder):
    def film_actor_message(offset, actor_id, film_id, seconds=0):
        return message(
            "film_actor", offset, {"actor_id": actor_id, "film_id": film_id}, seconds
        )

    _append_messages(
        folder,
        film_actor_message(0, 7, 1),
        film_actor_message(1, 7, 2),
        _rental_message(0, 7),
    )
    dedup.stream_dedup_by_key(spark, folder, folder)
    duplicates = [film_actor_message(offset, "07", "1") for offset in range(2, 300)]
    _append_messages(folder, *duplicates, film_actor_message(300, 7, 3, seconds=-9e6))
    assert rows_of(
        dedup.stream_dedup_by_key(spark, folder, folder), "row_key", "msg_offset"
    ) == [
        ("7", 0),
        ("7:1", 0),
        ("7:2", 1),
        ("7:3", 300),
    ]


def test_dedup_emits_each_key_in_log_once(spark, awkward):
    keys = [row[:2] for row in sql_rows(monitors_sql.STREAM_KEY_COUNTS, awkward)]
    assert (
        rows_of(dedup.stream_dedup_by_key(spark, awkward), "topic", "row_key") == keys
    )


def test_dedup_state_survives_restart_and_expires_with_watermark(spark, folder):
    def append_and_dedup(*messages):
        _append_messages(folder, *messages)
        return rows_of(dedup.stream_dedup_within_watermark(spark, folder, folder))

    updated_at = "2025-01-01 00:00:05"
    assert append_and_dedup(_rental_message(0, 1), _rental_message(1, 1)) == [
        (1, None, 1)
    ]
    second_run = append_and_dedup(
        _rental_message(2, 1, 14.9),
        _rental_message(3, 1, 14.9, last_update=updated_at),
        _rental_message(4, 2, 100),
    )
    assert second_run == [(1, at(updated_at), 1), (1, None, 1), (2, None, 1)]
    third_run = append_and_dedup(_rental_message(5, 1, 101), _rental_message(6, 2, 101))
    assert third_run == [(1, at(updated_at), 1), (1, None, 2), (2, None, 1)]


def test_drops_only_messages_older_than_watermark(spark, cluster_plans, folder):
    _append_messages(folder, _rental_message(0, 1, 100))
    dedup.stream_drop_behind_watermark(spark, folder, folder)
    _append_messages(
        folder,
        _rental_message(1, 2, 84),
        _rental_message(2, 3, 86),
        _rental_message(3, 3, 86),
    )
    landed = dedup.stream_drop_behind_watermark(spark, folder, folder)
    assert rows_of(landed, "rental_id") == [(1,), (3,), (3,)]


def test_dedup_keeps_first_message_per_version(spark, cluster_plans, folder):
    messages = [_rental_message(n, n % 40, seconds=n / 10) for n in range(4000)]
    _append_messages(folder, *random.Random(1).sample(messages, len(messages)))
    dedup.stream_dedup_within_watermark(spark, folder, folder)
    landed = spark.read.parquet(f"{folder}/quick_resends/rental")
    assert rows_of(landed, "msg_offset") == list(zip(range(40)))
    assert spark.read.parquet(f"{folder}/quick_resends/recent").isEmpty()


def test_backlog_is_read_in_bounded_batches_and_late_rows_are_dropped(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(topics, "_BATCH_BYTES_PER_CORE", 1)
    for batch in ({0: 100, 1: 84.9, 2: 85}, {3: 80, 4: 200}, {5: 190, 6: 184}):
        _append_messages(
            folder,
            *(_rental_message(offset, 1, seconds) for offset, seconds in batch.items()),
        )
        time.sleep(0.02)
    landed = dedup.stream_drop_behind_watermark(spark, folder, folder)
    assert rows_of(landed, "msg_offset", "batch_id") == [(0, 0), (2, 0), (4, 1), (5, 2)]


def test_dedup_keeps_one_state_row_per_key(spark, folder):
    _append_messages(
        folder, *(_rental_message(offset, offset % 3) for offset in range(500))
    )
    dedup.stream_dedup_by_key(spark, folder, folder, ["rental"])
    state = spark.read.load(
        f"{folder}/first_arrivals/_progress/checkpoint", "statestore"
    )
    assert state.count() == 3


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upsert.upsert_rentals, "current_rentals/rental/snapshot"),
        (rentals.stream_checkout_return_match, "loan_matches/events"),
        (rentals.stream_category_counts, "category_counts/counted"),
    ],
)
def test_batch_accesses_only_affected_id_range_partitions(spark, tmp_path, job, table):
    ids = [n * IDS_PER_RANGE for n in range(3)]
    catalog = {name: [(1, 1)] for name in ("inventory", "film_category")}
    messages = [
        _rental_message(n, rental_id, inventory_id=1) for n, rental_id in enumerate(ids)
    ]
    folder = write_tables(
        tmp_path, topic_messages=messages, film=[(1,)], category=[(1,)], **catalog
    )
    job(spark, folder, folder)
    # Corrupt the other partitions so that the job fails if it reads them.
    other_files = set(tmp_path.glob(f"{table}/*/id_range=[01]/*.parquet"))
    for path in other_files:
        path.write_bytes(b"unreadable")
    _append_messages(folder, _rental_message(3, ids[2] + 1, inventory_id=1))
    job(spark, folder, folder)
    assert len(other_files) == 2 and other_files == set(
        tmp_path.glob(f"{table}/*/id_range=[01]/*.parquet")
    )
    assert len(list(tmp_path.glob(f"{table}/*/id_range=2"))) == 2


def test_long_running_query_updates_current_tables_each_batch(spark, folder):
    current = current_table(spark, f"{folder}/current", RENTAL)
    _append_messages(folder, _rental_message(0, 1), _rental_message(1, IDS_PER_RANGE))

    def read_after_batch(batch_id: int) -> list[tuple]:
        deadline = time.monotonic() + 60
        while current.version() != batch_id and time.monotonic() < deadline:
            time.sleep(0.1)
        return rows_of(current.read(), "rental_id", "staff_id")

    with ThreadPoolExecutor() as pool:
        args = (spark, folder, folder, ["rental"])
        future = pool.submit(ingest.ingest_current_tables, *args, every="1 second")
        try:
            assert read_after_batch(0) == [(1, None), (IDS_PER_RANGE, None)]
            for staff_id in (1, 2, 3):
                _append_messages(
                    folder, _rental_message(1 + staff_id, 1, staff_id=staff_id)
                )
                assert read_after_batch(staff_id) == [
                    (1, staff_id),
                    (IDS_PER_RANGE, None),
                ]
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def test_file_compaction_preserves_rows_despite_failures(spark, folder, monkeypatch):
    def fail(*args):
        raise ConnectionError("storage went away")

    def compact() -> tuple:
        report = ingest.merge_small_landing_files(spark, folder).filter(
            "table_name = 'rental'"
        )
        return report.first()[1:5]

    consumer = Consumer(spark, "landing", folder, folder, ["rental"])
    for offset in range(3):
        _append_messages(folder, _rental_message(offset, 1))
        tables = ingest.land(consumer)
    _append_messages(folder, _rental_message(3, 1))
    with pytest.raises(StreamingQueryException):
        ingest.land(consumer, after_batch=fail)
    rows_before = rows_of(tables.read(RENTAL))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_text", fail)
        compact()
    assert compact() == (4, 4, 4, 2)
    assert rows_of(ingest.land(consumer).read(RENTAL)) == rows_before
    assert compact() == (4, 4, 2, 1)
    compacted_files = tables[RENTAL].live_files()
    assert compact() == (4, 4, 1, 1) and tables[RENTAL].live_files() == compacted_files
    assert rows_of(tables.read(RENTAL)) == rows_before


def test_replay_retry_after_failed_status_update_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    def make_correction(record_id: int, date: str) -> tuple:
        return (
            record_id,
            "stray",
            0,
            0,
            date,
            "rental",
            b'{"rental_id": %d}' % record_id,
        )

    def fail(*args):
        raise ConnectionError("storage went away")

    messages = [message("stray", 0, "{"), _rental_message(0, 1)]
    folder = write_tables(tmp_path, topic_messages=messages)
    add_rows(folder, "message_corrections", [make_correction(7, "2025-01-09")])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "upsert", fail)
        corrections.replay_quarantined_messages(spark, folder, folder)
    add_rows(folder, "message_corrections", [make_correction(8, "2025-01-02")])
    assert rows_of(corrections.replay_quarantined_messages(spark, folder, folder)) == [
        ("stray", 0, 0, "resolved", 7, None, 1, "rental", "7", None)
    ]


def test_late_rental_merges_two_visit_sessions(spark, folder):
    offsets = itertools.count()

    def append_and_get_visit_sizes(*rental_times):
        for rental_time, n in zip(rental_times, offsets):
            _append_messages(
                folder,
                _rental_message(
                    n, n, customer_id=1, rental_date=f"2025-01-01 {rental_time}"
                ),
            )
        return [
            row[-1]
            for row in rows_of(rentals.stream_customer_visits(spark, folder, folder))
        ]

    assert append_and_get_visit_sizes("10:00:00", "11:00:00", "11:30:01") == [1, 1, 1]
    assert append_and_get_visit_sizes("10:30:00") == [3, 1]


def test_console_monitor_does_not_truncate_values(spark, folder, capsys):
    title = "A very long title " * 20 + "!"
    _append_messages(
        folder,
        message("film", 0, {"film_id": 1, "title": title}),
        message("film", 1, "{"),
    )
    landed = ingest.topic_console_monitor(spark, folder, topic="film")
    stdout = capsys.readouterr().out
    assert "Batch 0 of film: 2 messages, 1 set aside" in stdout and title in stdout
    assert rows_of(landed, "batch_id", "title") == [(0, title)]


def test_publish_assigns_increasing_offsets(spark, folder):
    log = FolderLog.in_folder(spark, folder)
    for payload in ("first", "second"):
        log.publish(
            spark.range(5).selectExpr("'actor' AS topic", f"'{payload}' AS payload")
        )
    rows = rows_of(log.read(), "msg_offset", "partition_no", "payload")
    assert len({row[:2] for row in rows}) == 10
    assert [row[2] for row in rows] == [b"first"] * 5 + [b"second"] * 5


def test_kafka_source_starts_at_earliest_and_matches_log_schema(
    spark, awkward, cluster_plans
):
    options = KafkaLog(spark, "broker:9092", {"minPartitions": "9"}).source_options(
        ["film", "actor"]
    )
    assert options.items() >= {
        ("kafka.bootstrap.servers", "broker:9092"),
        ("subscribe", "film,actor"),
        ("startingOffsets", "earliest"),
        ("minPartitions", "9"),
    }
    record = spark.sql("SELECT 'film', 2, 5L, timestamp_seconds(1), X'7B'")
    messages = from_kafka_records(
        record.toDF("topic", "partition", "offset", "timestamp", "value")
    )
    assert messages.dtypes == FolderLog.in_folder(spark, awkward).read().dtypes
    assert rows_of(messages) == [("film", 2, 5, at("1970-01-01 00:00:01"), b"{")]


def test_origin_round_trips_through_kafka_header(spark):
    produced = to_kafka_records(
        spark.sql("SELECT 'film' AS topic, '{}' AS payload, 'here' AS origin")
    )
    consumed = produced.selectExpr(
        "*", "0 AS partition", "0L AS offset", "now() AS timestamp"
    )
    assert rows_of(from_kafka_records(consumed), "payload", "origin") == [
        (b"{}", "here")
    ]

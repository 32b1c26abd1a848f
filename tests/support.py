"""Helpers to build small input tables and to compare Spark with DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelmill.schema import ID, INT, MONEY, SPECS, TEXT, TIME

_ARROW_TYPES = {
    ID: pa.int64(),
    INT: pa.int32(),
    MONEY: pa.decimal128(10, 2),
    TEXT: pa.string(),
    TIME: pa.timestamp("us"),
}
SCHEMAS = {
    **{
        s.name: pa.schema([(f.name, _ARROW_TYPES[f.type]) for f in s.fields])
        for s in SPECS
    },
    "topic_messages": pa.schema(
        {
            "topic": pa.string(),
            "partition_no": pa.int64(),
            "msg_offset": pa.int64(),
            "event_time": pa.timestamp("us"),
            "payload": pa.binary(),
        }
    ),
    "message_corrections": pa.schema(
        {
            "correction_id": pa.int64(),
            "topic": pa.string(),
            "partition_no": pa.int64(),
            "msg_offset": pa.int64(),
            "submitted_at": pa.timestamp("us"),
            "new_topic": pa.string(),
            "new_payload": pa.binary(),
        }
    ),
    "csv_records": pa.schema(
        {
            "export_id": pa.int64(),
            "table_name": pa.string(),
            "record_no": pa.int64(),
            "record_text": pa.string(),
        }
    ),
}
LOG_START = dt.datetime(2025, 1, 1)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for ``scale``. Skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings or sequences of leading column values.

    Missing columns are null. Timestamps and decimals may be given as strings.
    """
    schema = SCHEMAS[name]

    def cast_value(column: str, value):
        if isinstance(value, str) and pa.types.is_timestamp(schema.field(column).type):
            return at(value)
        if isinstance(value, str) and pa.types.is_decimal(schema.field(column).type):
            return Decimal(value)
        return value

    records = (
        row.items() if isinstance(row, Mapping) else zip(schema.names, row)
        for row in rows
    )
    return pa.Table.from_pylist(
        [{c: cast_value(c, v) for c, v in row} for row in records], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        add_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_rows(
    data_dir: Path | str, name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append a part file to a table to simulate an incremental load."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_arrow_table(name, rows), table_dir / f"_{part_file}")
    (table_dir / f"_{part_file}").rename(table_dir / part_file)


def message(
    topic: str, offset: int, payload, seconds: float = 0, partition: int = 0
) -> tuple:
    """Build a topic log row ``seconds`` after ``LOG_START``. Mapping payloads are JSON-encoded."""
    if isinstance(payload, Mapping):
        payload = json.dumps(payload)
    if isinstance(payload, str):
        payload = payload.encode()
    return topic, partition, offset, LOG_START + dt.timedelta(seconds=seconds), payload


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, round(v, 9) if isinstance(v, float) else v) for v in row)


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls last."""
    return sorted(map(tuple, rows), key=_sort_key)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as sorted tuples."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _query_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return sorted tuples."""
    return _to_sorted_tuples(_query_duckdb(sql, data_dir))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert column names, types and rows (in any order) match DuckDB. Return the row count."""
    actual = df.toArrow()
    expected = _query_duckdb(sql, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert_same_rows(_to_sorted_tuples(actual), _to_sorted_tuples(expected))
    return actual.num_rows

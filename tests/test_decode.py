"""Tests for message decoding. The malformed payloads are synthetic."""

import datetime as dt
import json
import re
from decimal import Decimal

import pytest

from reelmill.operators import decode
from reelmill.plans.exports import (
    publish_table,
    republish_stamped_rentals,
    republish_table,
)
from reelmill.plans.message_log import decode_topic, message_schema_drift
from reelmill.schema import SPECS, UnknownTopicError, get_table_specs
from reelmill.sources.landed import TableCatalog
from reelmill.sources.topics import FolderLog
from tests.support import in_order, message, rows_of, write_tables


def _decode_payloads(spark, topic, payloads, *columns):
    encoded = [p.encode() if isinstance(p, str) else p for p in payloads]
    messages_df = spark.createDataFrame(
        [(n, topic, payload) for n, payload in enumerate(encoded)],
        "n int, topic string, payload binary",
    )
    return [row[1:] for row in rows_of(decode.decode(messages_df), "n", *columns)]


def _assert_decoded(spark, topic, cases, *columns):
    assert dict(zip(cases, _decode_payloads(spark, topic, cases, *columns))) == cases


def test_equivalent_payloads_decode_to_same_row(spark):
    payloads = [
        '{"inventory_id": "7", "film_id": "1"}',
        '{"film_id": 1, "inventory_id": 7, "store_id": null}',
        ' {"inventory_id": "007", "film_id": "1", "store_id": "", "extra": {"a": [1]}}\n',
        '{"inventory_\\u0069d": "\\u0037", "film_id": "1", "Store_id": "x", "film_id": "1"}',
    ]
    columns = ("inventory_id", "film_id", "store_id", "row_key", "reason")
    assert set(_decode_payloads(spark, "inventory", payloads, *columns)) == {
        (7, 1, None, "7", None)
    }


def test_nested_value_is_decoded_as_json_string(spark):
    nested = '{"ratio":1.85,"as_text":"1.85","cuts":[{"minutes":12345678.90}]}'
    payload = f'{{"film_id": 1, "special_features": {nested}, "title": 1.50, "rental_rate": 0.10}}'
    decoded = _decode_payloads(
        spark, "film", [payload], "special_features", "title", "rental_rate"
    )
    assert decoded == [(nested, "1.50", Decimal("0.10"))]


def test_payload_must_be_single_valid_json_object(spark):
    valid = '{"film_id": "1"}'
    payloads = [
        *[
            "oops",
            " ",
            "null",
            "7",
            '"text"',
            f"[{valid}]",
            valid[:-1],
            valid.replace('"', "'"),
        ],
        *[valid + suffix for suffix in (" x", valid, f",{valid}", "]", "}", ",null")],
        *[valid + suffix for suffix in (",null]", ",{}] trailing junk")],
        *['{"film_id": 01}', '{"film_id": NaN}', '{"film_id": 1,}', '{"film_id": 1.}'],
        '{"film_id": 1, "title": "raw\ttab"}',
        "\N{BYTE ORDER MARK}" + valid,
        b'{"film_id": 1, "title": "\xff"}',
    ]
    _assert_decoded(
        spark,
        "film",
        dict.fromkeys(payloads, ("malformed", None)),
        "reason",
        "column_name",
    )


def test_reports_first_rejection_reason_and_column(spark):
    cases = {
        None: ("empty", None),
        "": ("empty", None),
        "{}": ("missing_key", "actor_id"),
        '{"actor_id": 1, "film_id": ""}': ("missing_key", "film_id"),
        '{"last_update": "soon", "film_id": "x"}': ("bad_value", "film_id"),
    }
    _assert_decoded(spark, "film_actor", cases, "reason", "column_name")
    _assert_decoded(
        spark, "Film", {None: ("unknown_topic", None)}, "reason", "column_name"
    )


def test_type_validation_is_stricter_than_cast(spark):
    invalid_values = {
        "language_id": [
            '" 1"',
            '"1\\n"',
            '"+1"',
            "1.0",
            "1e2",
            "true",
            "9223372036854775808",
        ],
        "length": ["2147483648", '"-"', '"1L"'],
        "rental_rate": ["2.500", '".5"', '"5."', '"123456789"', "1e1", '"1,95"'],
        "last_update": [
            *['"2025-01-01"', '"2025-01-01T00:00:00"', '"2025-1-01 00:00:00"'],
            *[
                '"2025-02-29 00:00:00"',
                '"2025-01-01 24:00:00"',
                '"2025-01-01 00:00:00.5"',
            ],
        ],
    }
    cases = {
        f'{{"film_id": 1, "{column}": {value}}}': ("bad_value", column)
        for column, values in invalid_values.items()
        for value in values
    }
    _assert_decoded(spark, "film", cases, "reason", "column_name")


def test_numbers_and_strings_decode_losslessly(spark):
    cases = {
        '{"film_id":1,"rental_rate":12345678.90, "title": 1.50}': (
            Decimal("12345678.90"),
            "1.50",
        ),
        '{"film_id":1,"rental_rate":"-0.5", "title": "a\\": 1.5,"}': (
            Decimal("-0.5"),
            'a": 1.5,',
        ),
        '{"film_id": 1, "rental_rate": 3, "title": ":1.5}"}': (Decimal(3), ":1.5}"),
        '{"film_id": 1, "title": " \\ud83c\\udfac\\n"}': (None, " \N{CLAPPER BOARD}\n"),
        '{"film_id": 1, "title": false}': (None, "false"),
    }
    _assert_decoded(spark, "film", cases, "rental_rate", "title")


def test_ignores_fields_from_other_tables(spark):
    payload = '{"category_id": 1, "first_name": "Drama", "film_id": "x"}'
    _assert_decoded(
        spark, "category", {payload: (None, None, None)}, "first_name", "name", "reason"
    )


def test_unknown_topic_raises():
    with pytest.raises(UnknownTopicError, match="Rental"):
        get_table_specs(["film", "Rental"])


@pytest.mark.parametrize("spec", SPECS, ids=lambda spec: spec.name)
def test_publish_decode_round_trip(spark, awkward, cluster_plans, tmp_path, spec):
    def normalize_value(value):
        if isinstance(value, dt.datetime):
            return value.replace(microsecond=0)
        return None if value == "" else value

    source_df = TableCatalog.in_folder(spark, awkward)[spec.name]
    publish_table(source_df, spec, FolderLog.in_folder(spark, str(tmp_path)))
    rows_with_key = rows_of(source_df.dropna(subset=spec.key))
    decoded = rows_of(decode_topic(spark, str(tmp_path), spec.name), *spec.columns)
    assert decoded == in_order(map(normalize_value, row) for row in rows_with_key)


@pytest.mark.parametrize("job", [republish_table, republish_stamped_rentals])
def test_republished_rentals_include_publish_timestamp(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, rental=[(5, "2024-03-10 02:30:00.9", 6)] * 2)
    published = [json.loads(payload) for *_, payload in rows_of(job(spark, data_dir))]
    assert [record["rental_date"] for record in published] == [
        "2024-03-10 02:30:00"
    ] * 2
    created_at = dt.datetime.strptime(published[0]["created_at"], "%m/%d/%Y, %H:%M:%S")
    assert abs(
        dt.datetime.now(dt.UTC) - created_at.replace(tzinfo=dt.UTC)
    ) < dt.timedelta(minutes=5)


def test_schema_drift_counts_duplicate_or_empty_field_name_once(spark, tmp_path):
    payload = '{"name": "s", "name": "7", "": 1, "category_id": {"x": 1, "x": 2}}'
    data_dir = write_tables(tmp_path, topic_messages=[message("category", 0, payload)])
    assert rows_of(
        message_schema_drift(spark, data_dir).filter("topic = 'category'").drop("topic")
    ) == [
        ("", False, 1, 0, 0, 1),
        ("category_id", True, 1, 0, 0, 1),
        ("last_update", True, 0, 1, 0, 0),
        ("name", True, 1, 0, 0, 0),
    ]


def test_codegen_methods_stay_below_jit_size_limit(spark, awkward, capsys):
    decode.decode(FolderLog.in_folder(spark, awkward).read()).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )

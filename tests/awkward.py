"""Generate a small random rental dataset with many nulls, ties, duplicates, orphans and hot keys.

All data is synthetic, including the deliberately malformed messages and records.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from pathlib import Path

from reelmill.schema import SPECS, TableSpec
from tests.support import at, message, write_tables

FILMS = 45
ACTORS = 30
COPIES = 80
CUSTOMERS = 40
RENTALS = 900

_NAMES = [
    "Drama",
    "drama",
    "Drama ",
    "Drama",
    None,
    "紙芝居",
    "\N{CLAPPER BOARD}",
    "ﬁlm",
    "Unused",
]
_TITLES = [
    None,
    "",
    "Twin",
    "Twin",
    "Twin",
    'Say "cheese", Al',
    "two\nlines\\",
    " pad ",
    "Zoë",
]
_TEXTS = [
    *_TITLES,
    "\N{CLAPPER BOARD}" * 100,
    "x" * 100 + " ",
    'a\r\n\n"b\n"',
    "long " * 300,
]
# DST transitions in New York: the first timestamp does not exist, and the second is ambiguous.
_EDGE_TIMESTAMPS = [
    "2024-03-10 02:30",
    "2024-11-03 01:30",
    "2024-10-01",
    "2024-01-01",
    "2022-12-30 23:59",
]
_INVALID_VALUES = [
    "n/a",
    " 7",
    "7.0",
    "+7",
    "99999999999999999999",
    "2025-02-30 00:00:00",
    "1e3",
    "٣",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[1]",
    b"\xff\xfe",
    b'{"rental_id": "1',
    b'{"film_id": 1} x',
]


class _RentalDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def maybe(self, value, null_probability: float = 0.06):
        return None if self.random.random() < null_probability else value

    def id_of(self, max_id: int) -> int:
        """Return a skewed ID: 1 about a third of the time, and occasionally a nonexistent ID."""
        return 1 if self.random.random() < 0.33 else self.random.randint(1, max_id + 2)

    def time(self) -> dt.datetime:
        if self.random.random() < 0.3:
            return at(self.random.choice(_EDGE_TIMESTAMPS))
        return at("2024-01-01") + dt.timedelta(
            days=self.random.randint(-20, 370), hours=10
        )

    def row(self, table: str, key: int) -> dict:
        choice, nullable = self.random.choice, self.maybe
        rental_date = self.time() + dt.timedelta(minutes=choice([0, 0, 0, 0, 30, 61]))
        duration = dt.timedelta(
            days=choice([-1, 0, 1, 3, 3, 8, 40]), microseconds=choice([0, 0, 1])
        )
        row_by_table = {
            "actor": {
                "actor_id": key,
                "first_name": choice(_TEXTS),
                "last_name": choice(_TITLES),
            },
            "category": {"category_id": key, "name": _NAMES[key % len(_NAMES)]},
            "film": {
                "film_id": key,
                "title": choice(_TITLES),
                "description": choice(_TEXTS),
                "rental_duration": nullable(choice([0, 3, 7])),
                "rental_rate": nullable(choice(["0.99", "2.50"])),
                "replacement_cost": nullable("19.90"),
                "rating": choice([None, "7+"]),
            },
            "film_actor": {
                "actor_id": self.id_of(ACTORS),
                "film_id": nullable(self.id_of(FILMS)),
            },
            "film_category": {
                "film_id": self.random.randint(1, FILMS + 1),
                "category_id": nullable(self.id_of(len(_NAMES))),
            },
            "inventory": {
                "inventory_id": key,
                "film_id": nullable(self.random.randint(1, FILMS + 2)),
                "store_id": nullable(choice([1, 2])),
            },
            "rental": {
                "rental_id": key,
                "rental_date": nullable(rental_date),
                "inventory_id": nullable(self.id_of(COPIES)),
                "customer_id": nullable(self.id_of(CUSTOMERS)),
                "return_date": nullable(rental_date + duration, 0.3),
                "staff_id": nullable(1),
            },
        }
        return {
            **row_by_table[table],
            "last_update": nullable(at(choice(_EDGE_TIMESTAMPS)), 0.2),
        }

    def text_row(self, spec: TableSpec, key_count: int) -> dict[str, str]:
        """Generate a row of raw string values, occasionally with an invalid or missing value."""
        row = self.row(spec.name, self.id_of(key_count))
        raw_values = {}
        for column in spec.columns:
            value = row.get(column)
            if isinstance(value, dt.datetime):
                value = value.replace(microsecond=0)
            raw_values[column] = "" if value is None else str(value)
        if self.random.random() < 0.15:
            raw_values[self.random.choice(spec.columns)] = self.random.choice(
                [*_INVALID_VALUES, "", ""]
            )
        return raw_values

    def messages(self, spec: TableSpec, count: int, key_count: int) -> list[tuple]:
        rows, offset = [], 0
        for _ in range(count):
            fields = {
                name: (
                    int(text)
                    if text in ("1", "2") and self.random.random() < 0.5
                    else text
                )
                for name, text in self.text_row(spec, key_count).items()
                if text or self.random.random() < 0.7
            }
            fields.update(
                self.random.choice(
                    [{}, {}, {"note": None}, {"Name": [1], "first_name": "x"}]
                )
            )
            payload = json.dumps(fields, ensure_ascii=self.random.random() < 0.5)
            if self.random.random() < 0.08:
                payload = self.random.choice(_MALFORMED_PAYLOADS)
            offset += self.random.choice([1, 1, 1, 9])
            seconds = 86_400 * self.random.choice(
                [0, 1, 14, 15, 30]
            ) + self.random.choice([0, 15, 15.5])
            topic = spec.name if self.random.random() < 0.97 else spec.name.title()
            rows.append(
                message(topic, offset, payload, seconds, self.random.randrange(2))
            )
        return rows

    def corrections(self, messages: list[tuple]) -> list[tuple]:
        """Generate corrections that assign other messages' topics or payloads.

        Both valid and invalid messages are targeted, and some corrections are duplicated.
        """
        rows = [(-1, None, 0, 1, "2025-01-05")]
        for correction_id, original in enumerate(
            self.random.choices(messages, k=2 * len(messages))
        ):
            topic, *_, payload = self.random.choice(messages)
            new_values = map(
                self.random.choice, ([topic, None], [payload, payload, None, b""])
            )
            rows.append(
                (
                    correction_id,
                    *original[:3],
                    self.random.choice(["2025-01-20", "2025-02-01"]),
                    *new_values,
                )
            )
        return rows + rows[:200]

    def csv_file(
        self, export_id: int, spec: TableSpec, count: int, key_count: int
    ) -> list[tuple]:
        header = list(spec.columns)
        if export_id % 2 == 0:
            header = [
                *reversed([column for column in header if column != "last_update"]),
                "shelf",
            ]
        records = [header]
        for _ in range(count):
            raw_values = self.text_row(spec, key_count)
            fields = [raw_values.get(name, "B2") for name in header]
            records.append(
                self.random.choice([fields] * 7 + [fields[:-1], [*fields, "more"], []])
            )
        return [
            (export_id, spec.name, 5 + 2 * i, self.csv_text(r))
            for i, r in enumerate(records)
        ]

    def csv_text(self, fields: list[str]) -> str:
        buffer = io.StringIO()
        quoting = self.random.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    generator = _RentalDataGenerator(seed)
    sizes = dict(zip(SPECS, [ACTORS, len(_NAMES), FILMS, 110, 70, COPIES, RENTALS]))
    tables = {
        spec.name: [generator.row(spec.name, key) for key in range(1, size + 1)]
        for spec, size in sizes.items()
    }
    for name in ("rental", "film_actor", "film_category"):
        tables[name] += tables[name][:10]
    # Add three customers who rent the same six inventory items at the same time.
    tables["rental"] += [
        (
            10 * customer_id + item_no,
            "2024-05-05 12:00",
            item_no + 1,
            customer_id,
            None,
            1,
        )
        for customer_id in (101, 102, 103)
        for item_no in range(1, 7)
    ]
    key_counts = {spec: min(size, 100) for spec, size in sizes.items()}
    messages = [
        row
        for spec, n in key_counts.items()
        for row in generator.messages(spec, 3 * n, n + 5)
    ]
    records = [
        record
        for export_id, rows_per_key in ((1, 3), (2, 0.06), (4, 0))
        for spec, n in list(key_counts.items())[export_id - 1 :]
        for record in generator.csv_file(export_id, spec, int(rows_per_key * n), n)
    ]
    tables["message_corrections"] = generator.corrections(messages)
    return write_tables(
        data_dir, topic_messages=messages, csv_records=records, **tables
    )

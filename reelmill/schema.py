"""Schemas for the rental chain's seven tables, used to derive decoding, DDL and quality checks."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

ID = "bigint"
INT = "int"
MONEY = "decimal(10,2)"
TEXT = "string"
TIME = "timestamp_ntz"


class UnknownTopicError(ValueError):
    """Raised when no table schema is defined for the requested topic."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is the database's text length limit, in code points."""

    name: str
    type: str
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and primary key, shared by the topic and CSV file of the same name."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def limited_fields(self) -> list[Field]:
        return [field for field in self.fields if field.max_length]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


ACTOR = TableSpec(
    "actor",
    key=("actor_id",),
    fields=(
        Field("actor_id", ID),
        Field("first_name", TEXT, 100),
        Field("last_name", TEXT, 100),
        Field("last_update", TIME),
    ),
)
CATEGORY = TableSpec(
    "category",
    key=("category_id",),
    fields=(
        Field("category_id", ID),
        Field("name", TEXT, 100),
        Field("last_update", TIME),
    ),
)
FILM = TableSpec(
    "film",
    key=("film_id",),
    fields=(
        Field("film_id", ID),
        Field("title", TEXT, 100),
        Field("description", TEXT, 1000),
        Field("release_year", INT),
        Field("language_id", ID),
        Field("original_language_id", ID),
        Field("rental_duration", INT),
        Field("rental_rate", MONEY),
        Field("length", INT),
        Field("replacement_cost", MONEY),
        Field("rating", TEXT, 100),
        Field("last_update", TIME),
        Field("special_features", TEXT, 100),
        Field("fulltext", TEXT, 1000),
    ),
)
FILM_ACTOR = TableSpec(
    "film_actor",
    key=("actor_id", "film_id"),
    fields=(Field("actor_id", ID), Field("film_id", ID), Field("last_update", TIME)),
)
FILM_CATEGORY = TableSpec(
    "film_category",
    key=("film_id", "category_id"),
    fields=(Field("film_id", ID), Field("category_id", ID), Field("last_update", TIME)),
)
INVENTORY = TableSpec(
    "inventory",
    key=("inventory_id",),
    fields=(
        Field("inventory_id", ID),
        Field("film_id", ID),
        Field("store_id", ID),
        Field("last_update", TIME),
    ),
)
RENTAL = TableSpec(
    "rental",
    key=("rental_id",),
    fields=(
        Field("rental_id", ID),
        Field("rental_date", TIME),
        Field("inventory_id", ID),
        Field("customer_id", ID),
        Field("return_date", TIME),
        Field("staff_id", ID),
        Field("last_update", TIME),
    ),
)

SPECS = (ACTOR, CATEGORY, FILM, FILM_ACTOR, FILM_CATEGORY, INVENTORY, RENTAL)
TOPICS = tuple(spec.name for spec in SPECS)


def get_table_spec(topic: str) -> TableSpec:
    """Return the table spec for a topic. Names must match exactly, including case."""
    if topic not in TOPICS:
        raise UnknownTopicError(
            f"no schema for topic {topic!r}; known: {', '.join(TOPICS)}"
        )
    return SPECS[TOPICS.index(topic)]


def get_table_specs(topics: Iterable[str]) -> list[TableSpec]:
    """Return the table specs for the given topics, deduplicated and in input order."""
    specs = [get_table_spec(topic) for topic in dict.fromkeys(topics)]
    if not specs:
        raise ValueError("at least one topic is needed")
    return specs

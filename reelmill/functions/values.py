"""Conversions between typed columns and their string form in messages and CSV files.

These helpers return SQL strings rather than columns, because a decoder combines hundreds of them
and Spark parses one long expression much faster than Python can assemble it call by call.
"""

from __future__ import annotations

from collections.abc import Iterable

from reelmill.schema import ID, INT, MONEY, TEXT, TIME, Field, TableSpec

# Accepted formats for each type. A plain cast would also trim, round and coerce malformed input.
_TYPE_PATTERNS = {
    ID: "-?[0-9]+",
    INT: "-?[0-9]+",
    MONEY: "-?[0-9]{1,8}([.][0-9]{1,2})?",
    TIME: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def from_text_sql(text_expr: str, field: Field) -> str:
    """Build SQL that casts ``text_expr`` to the field's type, giving null if empty or invalid."""
    if field.type == TEXT:
        return f"nullif({text_expr}, '')"
    is_valid = rf"{text_expr} RLIKE r'^{_TYPE_PATTERNS[field.type]}\z'"
    return f"if({is_valid}, try_cast({text_expr} AS {field.type}), NULL)"


def to_text_sql(field: Field) -> str:
    """Build SQL that formats a field as text, with whole-second timestamps and null as ``''``."""
    text_expr = f"cast({field.name} AS string)"
    if field.type == TIME:
        text_expr = f"substring_index({text_expr}, '.', 1)"
    return f"coalesce({text_expr}, '')"


def row_key_sql(spec: TableSpec) -> str:
    """Build SQL that concatenates the key columns, such as ``7:2``. Null parts are left empty."""
    key_parts = ", ".join(
        f"coalesce(cast({column} AS string), '')" for column in spec.key
    )
    return f"concat_ws(':', {key_parts})"


def case_sql(branches: Iterable[tuple[str, str]]) -> str:
    """Build a CASE expression from ``(condition, value)`` branches, defaulting to null."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} END" if when_clauses else "cast(NULL AS string)"


def overlong_column_sql(spec: TableSpec) -> str:
    """Build SQL that returns the name of the first column exceeding its length limit, or null."""
    return case_sql(
        (f"char_length({field.name}) > {field.max_length}", f"'{field.name}'")
        for field in spec.limited_fields
    )

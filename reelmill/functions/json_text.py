"""Strict parsing of JSON payloads."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    regexp_replace,
    to_json,
    try_validate_utf8,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# A quote after a letter can only close a string, so this matches member values and nothing else.
_FRACTIONAL_VALUE = r'("(?<=\w")\s*:\s*)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
# Random sentinel. Producers cannot predict it, so it will not collide with payload content.
_DECIMAL_MARKER = f"x{secrets.token_hex(8)}"
STRING_TAG = "s"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(payload.cast("string"))


def members(text: Column) -> Column:
    """Parse exactly one complete JSON object into a string map. Return null for other input."""
    # from_json ignores content after the first value. Wrapping the text in an array forces a full
    # parse, and the trailing sentinel proves that the text did not close the array early.
    wrapped = concat(lit("["), text, lit(f',{{"{_DECIMAL_MARKER}":null}}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    # A missing sentinel puts the index out of range, giving null. A CASE would parse the text twice.
    return get(
        parsed, map_contains_key(get(parsed, 1), _DECIMAL_MARKER).cast("int") - 1
    )


def protect_decimals(text: Column) -> Column:
    """Wrap decimal member values in marked strings so that parsing preserves their exact digits.

    Otherwise the parser converts them to doubles and reads ``12345678.90`` as ``1.23456789E7``.
    """
    return regexp_replace(
        text, _FRACTIONAL_VALUE, f'$1"{_DECIMAL_MARKER}$2{_DECIMAL_MARKER}"'
    )


def restore_decimals(value: Column | str) -> Column:
    """Undo :func:`protect_decimals` in a member value, including inside nested objects."""
    return regexp_replace(value, f'"?{_DECIMAL_MARKER}"?', "")


def parse_tagged_members(text: Column) -> Column:
    """Parse like :func:`members`, prefixing every key and string value with ``STRING_TAG``.

    No other JSON value starts with that letter, so ``"7"`` can be distinguished from ``7``.
    """
    return members(regexp_replace(text, _STRING, f'"{STRING_TAG}$1"'))


def to_compact_json(map_column: Column | str) -> Column:
    """Serialize a map as compact JSON with lowercase hexadecimal escapes."""
    text = normalized = to_json(map_column)
    for digit in "ABCDEF":
        escape_pattern = rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}"
        normalized = regexp_replace(normalized, escape_pattern, f"$1{digit.lower()}")
    return when(text.contains("\\u00"), normalized).otherwise(text)

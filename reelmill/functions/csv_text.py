"""Column expressions for CSV records: comma-delimited, double-quoted where needed, never trimmed.

Spark's built-in CSV reader maps fields by position and reads both empty and missing fields as
null. Headers vary between exports, and messages must distinguish empty fields from missing ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = '(?:[^"]++|"")*+'
# A quote is special only at the start of a field, so `5" disc` is ordinary text.
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def fields(record: Column) -> Column:
    """Parse a CSV record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def ends_in_quoted_field(line: Column, was_open: bool = False) -> Column:
    """Check whether a line ends inside a quoted field. Set ``was_open`` if it starts inside one."""
    prefixed_line = concat(lit('"'), line) if was_open else line
    has_unclosed_quote = prefixed_line.rlike(rf'^(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')
    return when(line.contains('"'), has_unclosed_quote).otherwise(was_open)


def format_csv_record(columns: Sequence[Column]) -> Column:
    """Format columns as a CSV record with minimal quoting. Nulls become empty fields."""

    def quote_if_needed(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[,"\r\n]'), quoted).otherwise(coalesce(text, lit("")))

    return concat_ws(",", *map(quote_if_needed, columns))

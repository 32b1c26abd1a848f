"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone.

Built-ins such as ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session
time zone, which shifts times around daylight-saving transitions. These helpers avoid that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    trunc,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def timestamp_ntz_literal(value: dt.date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division, rounding negative values down too."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def epoch_micros(column: str) -> Column:
    """Return microseconds since the Unix epoch, interpreting the timestamp as UTC."""
    return expr(
        f"({column} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. Inverse of :func:`epoch_micros`."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + micros * expr(
        "INTERVAL '0.000001' SECOND"
    )


def epoch_seconds(column: str) -> Column:
    """Return whole seconds since the Unix epoch, interpreting the timestamp as UTC."""
    return floor_div(epoch_micros(column), MICROS_PER_SECOND)


def to_instant(column: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(column))


def period_start(column: str, unit: str) -> Column:
    """Truncate a timestamp to the first day of its ``week`` (Monday), ``month`` or ``quarter``."""
    return trunc(col(column).cast("date"), unit)


def month_label(column: str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring_index(col(column).cast("date").cast("string"), "-", 2)

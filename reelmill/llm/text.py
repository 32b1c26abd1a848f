"""Column expressions for words and lines. Null text is treated as an empty string."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    when,
)

# The six ASCII whitespace characters that separate words, and a regex matching one word.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 byte sequences with the Unicode replacement character."""
    return make_valid_utf8(null_to_empty(text))


def words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def lines(text: Column | str) -> Column:
    """Split text on line feeds. Empty text yields one empty line."""
    return split(null_to_empty(text), "\n")


def remove_whitespace(text: Column | str) -> Column:
    # Chained single-byte replacements are several times faster than a regex or ``translate``.
    text = null_to_empty(text)
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` uses it for each element of an array."""
    return transform(array(value), lambda x: func(x))[0]

"""String helpers for case conversion and for trimming either plain spaces or all Unicode whitespace."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    left,
    length,
    lit,
    nullif,
    regexp_like,
    translate,
    trim,
    when,
)

# The characters with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE))


def has_content(text: Column | str) -> Column:
    """Check whether ``text`` contains anything other than Unicode whitespace. Return null for null input."""
    return regexp_like(text, lit(r"\P{IsWhite_Space}"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Spark's ``lower`` takes seconds per executor to initialise its Unicode tables."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim spaces (but not tabs) from ``text``, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)

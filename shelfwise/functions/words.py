"""Normalisation, tokenisation and stemming of book text."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_replace,
    split,
    translate,
    when,
)

# Common English words that carry no information about a book.
STOP_WORDS = tuple(
    "a an and are as at be but by for from had has he her his in is it not of on or she that the their they "
    "this to was were with".split()
)

# Every character whose Unicode lowercase form contains a letter in a-z, and the letter it maps to.
_UPPERCASE_LETTERS = (
    ascii_uppercase + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
)
_LOWERCASE_LETTERS = ascii_lowercase + "ik"
_CONTROL_WHITESPACE = "\t\n\v\f\r"


def document(
    title: Column | str, tags: Column | str, description: Column | str
) -> Column:
    """Concatenate title, tags and description into one string. Null tags are skipped."""
    return concat_ws(" ", title, tags, description)


def normalize(text: Column | str) -> Column:
    """Lowercase ``text``, replace ASCII whitespace with spaces and remove all other characters outside a-z."""
    lowercased = translate(
        text,
        _UPPERCASE_LETTERS + _CONTROL_WHITESPACE,
        _LOWERCASE_LETTERS + " " * len(_CONTROL_WHITESPACE),
    )
    return regexp_replace(lowercased, "[^a-z ]", "")


def tokenize(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Normalise ``text``, split it into words and remove stop words, preserving order and duplicates."""
    return F.filter(
        split(normalize(text), " "), lambda word: ~word.isin("", *stop_words)
    )


def stem(word: Column) -> Column:
    """Strip the plural suffix from ``word``, based on the S-stemmer of Harman (1991)."""
    return (
        when(
            (length(word) <= 3)
            | ~word.endswith("s")
            | word.rlike(r"(?:us|ss|[aeo]es)\z"),
            word,
        )
        .when(word.rlike(r"[^ae]ies\z"), concat(left(word, length(word) - 3), lit("y")))
        .otherwise(left(word, length(word) - 1))
    )

"""Column expressions for cleaning the free-text fields of the user and rating feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, substring, trim, when

from shelfwise.schemas import MAX_RATING_ISBN_LENGTH


def clean_age(text: Column | str) -> Column:
    """Parse the digits in ``text`` as an age. Return null unless it is between 5 and 120."""
    age = regexp_replace(text, "[^0-9]", "").try_cast("int")
    return when(age.between(5, 120), age)


def clean_rating(text: Column | str) -> Column:
    """Parse the digits and minus signs in ``text`` as a smallint. The rating range is not validated."""
    return regexp_replace(text, "[^0-9-]", "").try_cast("smallint")


def clean_rating_isbn(text: Column | str) -> Column:
    """Trim spaces from ``text`` and truncate it to the width of the target column."""
    return substring(trim(text), 1, MAX_RATING_ISBN_LENGTH)


def score() -> Column:
    """Return ``book_rating`` if it is between 1 and 10, otherwise null. Zero means read but not rated."""
    rating = col("book_rating")
    return when(rating.between(1, 10), rating)

"""Search typed records by their array columns, and raw documents by their JSON content."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    arrays_overlap,
    btrim,
    col,
    exists,
    explode_outer,
    lit,
    when,
)

from shelfwise.functions import json_values


def run_searches(df: DataFrame, searches: Mapping[str, Column]) -> DataFrame:
    """Evaluate all searches in a single scan, returning each row once per matching ``search``."""
    matches = array_compact(
        array(*(when(condition, name) for name, condition in searches.items()))
    )
    return df.withColumn("search", explode_outer(matches)).filter(
        col("search").isin(*searches)
    )


def has_all(column: str, values: Sequence[str]) -> Column:
    """Check whether the array ``column`` contains all of ``values``."""
    return array_size(array_except(lit(list(values)), column)) == 0


def has_any(column: str, values: Sequence[str]) -> Column:
    """Check whether the array ``column`` contains any of ``values``."""
    return arrays_overlap(column, lit(list(values)))


def search_documents(raw_books: DataFrame, searches: Mapping[str, Column]) -> DataFrame:
    """Apply :func:`run_searches` to ``doc`` using the predicates below. Invalid JSON never matches."""
    doc = btrim("doc", lit(" \t\r\n"))
    marked = raw_books.withColumn(
        "_marked", when(json_values.is_json(doc), json_values.mark(doc))
    )
    return run_searches(marked, searches).drop("_marked")


def _value_at(path: Sequence[str]) -> Column:
    value = col("_marked")
    for key in path:
        value = when(value.startswith("{"), json_values.members(value, [key])[key])
    return value


def has_path(*path: str) -> Column:
    """Check whether the nested key ``path`` exists in a document, even if its value is null."""
    return json_values.has_key(_value_at(path[:-1]), path[-1])


def path_equals_string(*path: str, equals: str) -> Column:
    """Check whether the value at ``path`` equals the given string."""
    return json_values.is_string_of(_value_at(path), equals)


def path_array_contains(*path: str, contains: str) -> Column:
    """Check whether the value at ``path`` is an array containing the given string."""
    return exists(
        json_values.elements(_value_at(path)),
        lambda value: json_values.is_string_of(value, contains),
    )

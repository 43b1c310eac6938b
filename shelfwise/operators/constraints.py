"""Table-level validation of check, unique key and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    when,
)

from shelfwise.operators.joins import lookup


def first_match(cases: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in cases.items()))


def find_rule_violations(
    df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return ``row_key, rule`` for each rule a row violates. As in SQL, a rule that evaluates to null passes."""
    failed_rules = array_compact(
        array(*(when(~condition, name) for name, condition in rules.items()))
    )
    return df.select(
        col(key).cast("string").alias("row_key"), explode(failed_rules).alias("rule")
    )


def count_rows_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the rows per key as ``n_rows``, ignoring keys that contain nulls."""
    return df.dropna(subset=list(key)).groupBy(*key).agg(count("*").alias("n_rows"))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row. Keys containing nulls are never duplicates."""
    return count_rows_by_key(df, key).filter("n_rows > 1")


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``child`` keys missing from ``parent``. Aggregating first reduces the join to one row per key."""
    return count_rows_by_key(child, key).join(
        parent.select(*key).distinct(), list(key), "left_anti"
    )


def cascade_delete(
    parent: DataFrame, condition: Column, key: str, *children: DataFrame
) -> list[DataFrame]:
    """Return ``parent`` and each child after a cascading delete. Rows where the condition is null are retained."""
    deleted_keys = parent.filter(condition).select(key)
    retained = parent.filter(~condition.eqNullSafe(True))
    return [
        retained,
        *(
            lookup(child, deleted_keys, key, "left_anti").select(*child.columns)
            for child in children
        ),
    ]

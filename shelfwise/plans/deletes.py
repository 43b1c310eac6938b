"""Cascading and restricted deletes that preserve referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if

from shelfwise.operators.constraints import cascade_delete
from shelfwise.operators.joins import lookup, union_with_label, union_all
from shelfwise.plans import rating_stats
from shelfwise.schemas import REFERENCED_BY, TABLES
from shelfwise.session import checkpoint, checkpoint_with_metrics
from shelfwise.sources.catalog import LINK_TABLES
from shelfwise.sources.warehouse import Warehouse

# The tables to delete from when erasing a user, and when removing a book from the flat schema.
_CASCADE_TABLES_BY_KEY = {
    "user_id": ("users", "ratings", "flat_ratings", "linked_ratings"),
    "isbn13": ("flat_books", "flat_ratings"),
}


class Request(NamedTuple):
    """The rows to delete from a table in ``REFERENCED_BY``, given as a single-column DataFrame of keys."""

    table: str
    keys: DataFrame


def delete_books_with_links(warehouse: Warehouse, condition: Column) -> None:
    """Delete the matching books together with their author, subject and related links."""
    children = map(warehouse.read, LINK_TABLES)
    remaining = cascade_delete(warehouse.read("books"), condition, "book_id", *children)
    warehouse.publish(replace=dict(zip(["books", *LINK_TABLES], remaining)))


def delete_users_and_books(
    warehouse: Warehouse,
    linked_ratings: DataFrame,
    user_condition: Column,
    book_condition: Column,
) -> None:
    """Cascade-delete the matching users and books, and publish the remaining ``linked_ratings`` with them."""
    users, linked_ratings = cascade_delete(
        warehouse.read("users"), user_condition, "user_id", linked_ratings
    )
    children = [linked_ratings, *map(warehouse.read, LINK_TABLES)]
    remaining = cascade_delete(
        warehouse.read("books"), book_condition, "book_id", *children
    )
    warehouse.publish(
        replace={
            "users": users,
            **dict(zip(["books", "linked_ratings", *LINK_TABLES], remaining)),
        }
    )


def erase(
    warehouse: Warehouse,
    users: DataFrame | None = None,
    flat_books: DataFrame | None = None,
) -> None:
    """Atomically delete users by ``user_id`` and flat books by ``isbn13``.

    Users are deleted from every existing user or rating table, and the per-ISBN totals are recomputed. Books are
    deleted from the flat schema along with their flat ratings. Unknown keys are ignored, so this is idempotent.
    Quarantined lines and earlier table versions are not modified.
    """
    remaining = {}
    for column, requested in (("user_id", users), ("isbn13", flat_books)):
        if requested is None:
            continue
        keys = checkpoint(requested.select(column).distinct())
        for table in filter(warehouse.__contains__, _CASCADE_TABLES_BY_KEY[column]):
            df = remaining[table] if table in remaining else warehouse.read(table)
            remaining[table] = lookup(df, keys, column, "left_anti").select(*df.columns)
    if "ratings" in remaining and "isbn_totals" in warehouse:
        new_totals = rating_stats.isbn_totals(remaining["ratings"], added=False).drop(
            "n_added"
        )
        remaining["isbn_totals"] = new_totals.join(
            warehouse.read("isbn_totals").select("isbn", "n_added"), "isbn"
        )
    warehouse.publish(replace=remaining)


def delete_unless_referenced(
    warehouse: Warehouse, requests: Mapping[str, Request]
) -> DataFrame:
    """Apply each named request only if none of its rows is referenced, like ``ON DELETE RESTRICT``.

    Returns ``request, key, n_references, deleted`` for every requested row that exists, with the key cast to string.
    """
    reference_counts = {}
    for name, (table, keys) in requests.items():
        (key,), (child_table, foreign_key) = TABLES[table].key, REFERENCED_BY[table]
        existing_keys = warehouse.read(table).select(key).intersect(keys.toDF(key))
        child_counts = (
            warehouse.read(child_table).groupBy(col(foreign_key).alias(key)).count()
        )
        joined = existing_keys.join(child_counts, key, "left")
        reference_counts[name] = joined.selectExpr(
            f"string({key}) AS key", "nvl(count, 0) AS n_references"
        )
    violation_counts = [
        count_if((col("request") == name) & (col("n_references") > 0))
        for name in requests
    ]
    result, metrics = checkpoint_with_metrics(
        union_with_label(reference_counts, "request"), blockers=array(*violation_counts)
    )
    allowed = {
        name: request
        for (name, request), n_violations in zip(requests.items(), metrics["blockers"])
        if not n_violations
    }

    remaining = {}
    for table in {request.table for request in allowed.values()}:
        (key,) = TABLES[table].key
        keys_to_delete = union_all(
            *(
                request.keys.toDF(key)
                for request in allowed.values()
                if request.table == table
            )
        )
        remaining[table] = warehouse.read(table).join(keys_to_delete, key, "left_anti")
    if remaining:
        warehouse.publish(replace=remaining)
    return result.withColumn("deleted", col("request").isin(*allowed))

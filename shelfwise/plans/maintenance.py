"""Create, reset and refresh the twelve stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from shelfwise.operators.joins import union_all
from shelfwise.operators.merge import assign_ids
from shelfwise.plans import book_load, migration, reader_load
from shelfwise.schemas import STORED_TABLES
from shelfwise.session import run_in_parallel, scratch_scope
from shelfwise.sources import files
from shelfwise.sources.catalog import NAME_KINDS, Catalog, filter_by_kind
from shelfwise.sources.feeds import Feed
from shelfwise.sources.snapshot import EXPORTED_TABLES, Snapshot
from shelfwise.sources.warehouse import Warehouse

TABLE_GROUPS = ("json", "catalog", "csv")
REFRESH_STEPS = ("books", "catalog", "readers")


@dataclass(frozen=True)
class Feeds:
    books: Feed
    users: Feed
    ratings: Feed


def create_missing_tables(warehouse: Warehouse) -> None:
    """Create an empty table for each stored table that does not exist yet."""
    missing_tables = {
        name: warehouse.empty(name) for name in STORED_TABLES if name not in warehouse
    }
    if missing_tables:
        warehouse.publish(replace=missing_tables)


def import_snapshot(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Overwrite all stored tables with data copied from a snapshot."""
    warehouse.publish(replace={name: snapshot.stored(name) for name in STORED_TABLES})


def export_snapshot(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Export the stored tables to a snapshot. Tables already in the snapshot are never overwritten."""
    catalog = Catalog.from_tables(warehouse.read)
    # Stored languages are keyed by code only, but every exported name needs an id.
    languages = assign_ids(
        filter_by_kind(catalog.names, "language"),
        ["name"],
        "name_id",
        catalog.taken_name_ids(),
    )
    tables = {
        name: warehouse.read(name) for name in STORED_TABLES if name in EXPORTED_TABLES
    } | {
        "catalog_names": filter_by_kind(catalog.names, *NAME_KINDS).unionByName(
            languages
        ),
        "book_links": catalog.links,
    }
    run_in_parallel(
        warehouse.spark,
        *(partial(snapshot.write, name, df) for name, df in tables.items()),
    )


def reset(warehouse: Warehouse, group: str | None = None) -> None:
    """Truncate the tables in ``group`` (all tables by default) and create any that are missing."""
    if group is not None and group not in TABLE_GROUPS:
        raise ValueError(
            f"Unknown table group {group!r}; choose from {', '.join(TABLE_GROUPS)}."
        )
    create_missing_tables(warehouse)
    tables_to_truncate = [
        name for name, table in STORED_TABLES.items() if group in (None, table.group)
    ]
    warehouse.publish(
        replace={name: warehouse.empty(name) for name in tables_to_truncate}
    )


def row_counts(warehouse: Warehouse, count_column: str = "n_rows") -> DataFrame:
    """Return ``table_name, table_group`` and the row count of each stored table, as of this call."""
    rows = union_all(
        *(
            warehouse.read(name).select(lit(name).alias("table_name"))
            for name in STORED_TABLES
        )
    )
    table_metadata = array(
        *(
            struct(lit(name).alias("table_name"), lit(table.group).alias("table_group"))
            for name, table in STORED_TABLES.items()
        )
    )
    counts = rows.groupBy("table_name").agg(count("*").alias(count_column))
    return (
        warehouse.spark.range(1)
        .select(inline(table_metadata))
        .join(counts, "table_name", "left")
        .fillna(0)
    )


def refresh(
    warehouse: Warehouse,
    feeds: Feeds,
    run_id: str,
    steps: Sequence[str] = REFRESH_STEPS,
) -> list[str]:
    """Load the books, migrate the catalogue, then load users and ratings. Returns the steps it ran.

    Each step publishes ``run_id`` together with its tables, so retrying an interrupted run with
    the same ``run_id`` resumes from the first incomplete step.
    """
    files.require_paths_exist(
        warehouse.spark, feeds.books.path, feeds.users.path, feeds.ratings.path
    )
    jobs = {
        "books": partial(book_load.load_books, warehouse, feeds.books),
        "catalog": partial(migration.migrate, warehouse),
        "readers": partial(
            reader_load.load_users_and_ratings, warehouse, feeds.users, feeds.ratings
        ),
    }
    pending = [
        step
        for step in REFRESH_STEPS
        if step in steps and warehouse.progress(f"refresh_{step}") != run_id
    ]
    for step in pending:
        with scratch_scope(warehouse.spark):
            jobs[step](progress={f"refresh_{step}": run_id})
    return pending

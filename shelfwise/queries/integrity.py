"""Constraint checks and deletes that preserve referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from shelfwise.operators.constraints import cascade_delete
from shelfwise.operators.joins import union_all
from shelfwise.plans import (
    catalog_views,
    deletes,
    flat_catalog,
    integrity,
    rating_stats,
    reader_load,
)
from shelfwise.plans.deletes import Request
from shelfwise.sources.catalog import LINK_KINDS, Catalog, filter_by_kind
from shelfwise.sources.snapshot import Snapshot
from shelfwise.sources.warehouse import Warehouse

OLD_BOOKS_FILTER = "pub_year < 1980"
MINORS_FILTER = "age < 16"


def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that violate a required-value, length or range constraint."""
    snapshot = Snapshot(spark, folder)
    return integrity.row_violations(
        snapshot.read("typed_books"), snapshot.catalog(), snapshot.read("users")
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ISBNs and duplicate staged user ids."""
    snapshot = Snapshot(spark, folder)
    staged_users = reader_load.stage(snapshot.read("user_lines"))
    return integrity.key_collisions(
        snapshot.read("typed_books"), snapshot.read("books"), staged_users
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in the catalogue and ratings."""
    snapshot = Snapshot(spark, folder)
    return integrity.dangling_keys(
        snapshot.catalog(), snapshot.read("users"), snapshot.read("ratings")
    )


def delete_books_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete pre-1980 books, cascade to their links, and return link counts for every remaining book id."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(snapshot)
    deletes.delete_books_with_links(warehouse, expr(OLD_BOOKS_FILTER))
    remaining = Catalog.from_tables(warehouse.read)
    # A snapshot may contain other link kinds that have no warehouse table.
    other_links = snapshot.read("book_links").filter(~col("kind").isin(*LINK_KINDS))
    _, other_links = cascade_delete(
        snapshot.read("books"), expr(OLD_BOOKS_FILTER), "book_id", other_links
    )
    books = remaining.books.select("book_id", lit(True).alias("in_books"))
    return catalog_views.with_link_counts(
        books, union_all(remaining.links, other_links), "full"
    ).fillna(False, ["in_books"])


def delete_ratings_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete users under 16 and pre-1980 books, and return the remaining linked ratings."""
    warehouse = Warehouse.scratch(Snapshot(spark, folder))
    linked_ratings = rating_stats.link_ratings(
        warehouse.read("ratings"), warehouse.read("books")
    )
    linked_ratings = rating_stats.filter_known_users(
        linked_ratings, warehouse.read("users")
    )
    deletes.delete_users_and_books(
        warehouse, linked_ratings, expr(MINORS_FILTER), expr(OLD_BOOKS_FILTER)
    )
    return warehouse.read("linked_ratings").select(
        "user_id", "isbn", "isbn13", "book_rating"
    )


def delete_restrict(spark: SparkSession, folder: str) -> DataFrame:
    """Try to delete placeholder authors and retired subjects, and count the links that block each request."""
    snapshot = Snapshot(spark, folder)
    names = snapshot.read("catalog_names")
    placeholder_authors = names.filter(
        "kind = 'author' AND name IN ('Unknown', 'Anonymous', 'Various')"
    )
    retired_subjects = names.filter("kind = 'subject' AND detail = 'retired'")
    requests = {
        "placeholder_authors": Request(
            "authors", placeholder_authors.select("name_id")
        ),
        "retired_subjects": Request("subjects", retired_subjects.select("name_id")),
    }
    results = deletes.delete_unless_referenced(
        _create_scratch_warehouse(snapshot, "authors", "subjects"), requests
    )
    results_with_names = results.withColumn("name_id", col("key").cast("bigint")).join(
        names, "name_id"
    )
    return results_with_names.selectExpr(
        "name_id", "request", "name", "n_references AS n_links", "deleted"
    )


def delete_unless_referenced(spark: SparkSession, folder: str) -> DataFrame:
    """Try to delete selected languages, publishers and users, and count the books or ratings blocking each request."""
    snapshot = Snapshot(spark, folder)
    names = snapshot.read("catalog_names")
    users = snapshot.read("users")
    languages = filter_by_kind(names, "language")
    publishers = filter_by_kind(names, "publisher")
    users_with_ratings = snapshot.read("ratings").select("user_id").distinct()
    idle_users = users.filter("age IS NULL").join(
        users_with_ratings, "user_id", "left_anti"
    )
    requests = {
        "latin": Request("languages", languages.filter("name = 'la'").select("name")),
        "main_languages": Request(
            "languages", languages.filter("name IN ('en', 'fr')").select("name")
        ),
        "verlag_publishers": Request(
            "publishers",
            publishers.filter("endswith(name, 'Verlag')").select("name_id"),
        ),
        "minors": Request("users", users.filter(MINORS_FILTER).select("user_id")),
        "idle_users": Request("users", idle_users.select("user_id")),
    }
    results = deletes.delete_unless_referenced(
        _create_scratch_warehouse(snapshot, "languages", "publishers", "users"),
        requests,
    )
    is_language_request = col("request").isin(
        [name for name, request in requests.items() if request.table == "languages"]
    )
    results_with_ids = results.join(
        languages, is_language_request & (col("key") == col("name")), "left"
    )
    row_id = coalesce("name_id", col("key").try_cast("bigint"))
    return results_with_ids.select(
        "request", row_id.alias("row_id"), "n_references", "deleted"
    )


def erase_from_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the flat catalogue, erase users under 16 and pre-1980 books, and return an inventory of what remains."""
    warehouse = _create_scratch_warehouse(Snapshot(spark, folder), "users", "ratings")
    flat_catalog.build(warehouse)
    old_books = warehouse.read("flat_books").filter(
        "date_published < DATE '1980-01-01'"
    )
    deletes.erase(warehouse, warehouse.read("users").filter(MINORS_FILTER), old_books)
    return flat_catalog.inventory(warehouse)


def _create_scratch_warehouse(snapshot: Snapshot, *tables: str) -> Warehouse:
    """Create a scratch warehouse with its own copies of the given tables."""
    warehouse = Warehouse.scratch(snapshot)
    warehouse.publish(replace={table: snapshot.stored(table) for table in tables})
    return warehouse

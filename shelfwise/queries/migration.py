"""Migration to the normalised catalogue, as an end-to-end job and as individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfwise.operators.joins import union_with_label
from shelfwise.plans import book_records, catalog_views, migration
from shelfwise.session import checkpoint
from shelfwise.sources.catalog import Catalog, to_stored_table
from shelfwise.sources.snapshot import Snapshot
from shelfwise.sources.warehouse import Warehouse


def migrate_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Run the migration and return all books with their previous id, publisher name and link counts."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(snapshot)
    migration.migrate(warehouse)
    return catalog_views.book_summary(
        Catalog.from_tables(warehouse.read), snapshot.read("books")
    )


def best_record_per_isbn13(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by isbn13, returning the top-ranked record and its ISBN-10 if unambiguous."""
    ranking_columns = ["title", "title_long", "publisher", "date_published"]
    records = (
        Snapshot(spark, folder)
        .read("typed_books")
        .select("isbn", "isbn13", *ranking_columns)
    )
    best_records = book_records.clean_best_records(records)
    return best_records.select(
        "isbn13", "isbn", "isbn10", "title", "publisher", "date_published", "n_records"
    )


def project_book_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Map deduplicated records with a title to the catalogue schema: language code, price in cents, year and month."""
    return book_records.book_entities(Snapshot(spark, folder).read("typed_books"))


def dim_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Append new languages and return the full dimension with record counts."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(snapshot)
    usage = book_records.language_usage(snapshot.read("typed_books"))
    existing_codes = (
        warehouse.read("languages")
        .select("code", lit(False).alias("is_new"))
        .distinct()
    )
    new_languages = migration.new_languages(usage, snapshot.read("catalog_names"))
    warehouse.publish(append={"languages": to_stored_table(new_languages, "languages")})
    languages = (
        warehouse.read("languages").groupBy("code").agg(F.min("name").alias("name"))
    )
    return (
        languages.join(existing_codes, "code", "left")
        .join(usage, "code", "left")
        .fillna({"is_new": True, "n_records": 0})
    )


def dim_names(spark: SparkSession, folder: str) -> DataFrame:
    """Append new publishers, authors and subjects, and return the full dimensions with record counts."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(snapshot)
    existing_catalog = snapshot.catalog()
    usage = checkpoint(book_records.name_usage(snapshot.read("typed_books")))
    new_names = migration.new_names(usage, existing_catalog)
    warehouse.publish(
        append={
            table: to_stored_table(new_names, table)
            for table in ("publishers", "authors", "subjects")
        }
    )
    join_keys = ["kind", "name"]
    return (
        migration.name_ids(Catalog.from_tables(warehouse.read).names)
        .join(
            migration.name_ids(existing_catalog.names).withColumnRenamed(
                "name_id", "stored_name_id"
            ),
            join_keys,
            "left",
        )
        .join(usage, join_keys, "left")
        .fillna(0, ["n_records"])
    )


def _added_links(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return migration.migrate(
        Warehouse.scratch(Snapshot(spark, folder)), link_kinds=[kind]
    ).links


def bridge_book_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return missing author links, also inserting any new books and names they reference."""
    return _added_links(spark, folder, "author").selectExpr(
        "isbn13", "label AS author", "seq", "role"
    )


def bridge_book_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return missing subject links, also inserting any new books and names they reference."""
    return _added_links(spark, folder, "subject").selectExpr(
        "isbn13", "label AS subject"
    )


def bridge_related_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return related identifiers where the book has no identifier of that type yet."""
    return _added_links(spark, folder, "related").select(
        "isbn13", "rel_type", "rel_value"
    )


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Map each isbn13 to its existing surrogate key, or assign the next available one in isbn13 order."""
    snapshot = Snapshot(spark, folder)
    books = snapshot.read("books")
    natural_keys = (
        book_records.filter_with_isbn13(snapshot.read("typed_books"))
        .select("isbn13")
        .distinct()
    )
    ids = union_with_label(
        {
            False: migration.book_ids(books),
            True: migration.new_book_ids(natural_keys, books),
        },
        "is_new",
    )
    return ids.select("isbn13", "book_id", "is_new")


def stale_book_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored links that no longer appear in the source records. The migration never deletes links."""
    snapshot = Snapshot(spark, folder)
    return migration.stale_links(snapshot.read("typed_books"), snapshot.catalog())

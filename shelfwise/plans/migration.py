"""Migrate typed records into the normalised catalogue.

Books are upserted by ``isbn13``. Names and links are append-only and existing ids never change,
so the migration is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, nvl, struct, trim, when

from shelfwise.functions.book_fields import language_name
from shelfwise.operators.joins import lookup, union_all
from shelfwise.operators.merge import assign_ids, find_changed_rows
from shelfwise.plans import book_records
from shelfwise.schemas import TABLES
from shelfwise.session import checkpoint, run_in_parallel
from shelfwise.sources.catalog import (
    LINK_KINDS,
    LINK_TABLES,
    NAME_KINDS,
    NAME_TABLES,
    Catalog,
    filter_by_kind,
    to_stored_table,
)
from shelfwise.sources.warehouse import Warehouse

# These columns are not populated from source records, so their stored values are preserved.
_MEASUREMENT_COLUMNS = ["height_mm", "width_mm", "thickness_mm", "weight_g"]


@dataclass(frozen=True)
class CatalogChanges:
    """The books to upsert, and the names and links to append."""

    books: DataFrame
    names: DataFrame
    links: DataFrame

    def additions(self) -> dict[str, DataFrame]:
        """Return the rows to append to each name and link table."""
        return {table: to_stored_table(self.names, table) for table in NAME_TABLES} | {
            table: to_stored_table(self.links, table) for table in LINK_TABLES
        }


def name_ids(names: DataFrame) -> DataFrame:
    """Return the lowest ``name_id`` for each publisher, author and subject name."""
    return (
        filter_by_kind(names, *NAME_KINDS)
        .groupBy("kind", "name")
        .agg(F.min("name_id").alias("name_id"))
    )


def book_ids(books: DataFrame) -> DataFrame:
    """Return the lowest ``book_id`` for each ``isbn13``."""
    return books.groupBy("isbn13").agg(F.min("book_id").alias("book_id"))


def new_languages(usage: DataFrame, names: DataFrame) -> DataFrame:
    """Return name rows for the language codes in ``usage`` that are missing from ``names``."""
    languages = usage.select(
        lit("language").alias("kind"),
        col("code").alias("name"),
        language_name(col("code")).alias("detail"),
    )
    return languages.join(filter_by_kind(names, "language"), "name", "left_anti")


def new_names(usage: DataFrame, catalog: Catalog) -> DataFrame:
    """Return name rows with new ids for the publishers, authors and subjects in ``usage`` but not in the catalogue."""
    missing_names = usage.select("kind", "name").join(
        catalog.names, ["kind", "name"], "left_anti"
    )
    with_ids = assign_ids(
        missing_names, ["kind", "name"], "name_id", catalog.taken_name_ids()
    )
    return with_ids.withColumn("detail", lit(None).cast("string"))


def new_book_ids(keys: DataFrame, books: DataFrame) -> DataFrame:
    """Assign the next ``book_id`` values to the distinct ``isbn13`` keys that are missing from ``books``."""
    return assign_ids(
        keys.select("isbn13").join(books, "isbn13", "left_anti"),
        ["isbn13"],
        "book_id",
        books,
    )


def labelled_links(catalog: Catalog) -> DataFrame:
    """Return the stored links as ``book_id, kind, label, rel_value``, where ``label`` is a name or relation type."""
    names = catalog.names.select("kind", "name_id", col("name").alias("label"))
    name_links = lookup(
        filter_by_kind(catalog.links, "author", "subject"), names, ["kind", "name_id"]
    )
    related_links = (
        filter_by_kind(catalog.links, "related")
        .filter("rel_type IS NOT NULL")
        .withColumnRenamed("rel_type", "label")
    )
    return union_all(
        related_links.select("book_id", "kind", "label", "rel_value"),
        name_links.select("book_id", "kind", "label"),
    )


def _assign_book_ids(typed_books: DataFrame, catalog: Catalog) -> DataFrame:
    """Assign a ``book_id`` to each book entity. Existing books keep their ISBN-10, and new books cannot reuse it."""
    existing_books = catalog.books.select(
        "isbn13", "book_id", col("isbn10").alias("stored_isbn10"), *_MEASUREMENT_COLUMNS
    )
    joined = checkpoint(
        book_records.book_entities(typed_books).join(existing_books, "isbn13", "left")
    )
    existing_isbn10s = (
        catalog.books.select("isbn10").distinct().withColumn("taken", lit(True))
    )
    new_keys = lookup(
        joined.filter("book_id IS NULL").select("isbn13", "isbn10"),
        existing_isbn10s,
        "isbn10",
        "left",
    )
    new_keys = new_keys.select(
        "isbn13", when(isnull("taken"), col("isbn10")).alias("new_isbn10")
    )
    new_ids = assign_ids(new_keys, ["isbn13"], "book_id", catalog.taken_book_ids())
    with_ids = joined.join(
        new_ids.withColumnRenamed("book_id", "new_id"), "isbn13", "left"
    )
    return with_ids.withColumns(
        {
            "book_id": nvl("book_id", "new_id"),
            "isbn10": nvl("stored_isbn10", "new_isbn10"),
        }
    )


def _missing_links(
    typed_books: DataFrame, catalog: Catalog, kinds: Sequence[str]
) -> DataFrame:
    """Return the first occurrence of each ``isbn13, kind, label`` that is not in the catalogue yet."""
    key_columns = ["isbn13", "kind", "label"]
    existing_links = filter_by_kind(labelled_links(catalog), *kinds).join(
        catalog.books.select("book_id", "isbn13"), "book_id"
    )
    return (
        book_records.extract_links(typed_books, kinds)
        .groupBy(*key_columns)
        .agg(
            F.min("position").try_cast("smallint").alias("seq"),
            min_by("rel_value", struct("isbn", "position")).alias("rel_value"),
        )
        .join(existing_links, key_columns, "left_anti")
    )


def plan_changes(
    typed_books: DataFrame, catalog: Catalog, link_kinds: Sequence[str] = LINK_KINDS
) -> CatalogChanges:
    """Compute the changes that migrate ``typed_books`` into ``catalog``. Links include ``isbn13`` and ``label``."""
    added_names, books, links = run_in_parallel(
        typed_books.sparkSession,
        lambda: new_names(book_records.name_usage(typed_books), catalog),
        lambda: _assign_book_ids(typed_books, catalog),
        lambda: checkpoint(_missing_links(typed_books, catalog, link_kinds)),
    )
    all_name_ids = name_ids(union_all(catalog.names, added_names))

    publishers = filter_by_kind(all_name_ids, "publisher").selectExpr(
        "name AS publisher", "name_id AS publisher_id"
    )
    book_rows = lookup(books, publishers, "publisher", "left").withColumn(
        "msrp_currency", lit(None).cast("string")
    )

    all_book_ids = book_ids(
        catalog.books.select("isbn13", "book_id").union(
            books.select("isbn13", "book_id")
        )
    )
    labels = all_name_ids.withColumnRenamed("name", "label")
    links = lookup(
        lookup(links, all_book_ids, "isbn13"), labels, ["kind", "label"], "left"
    )
    links = links.selectExpr(
        "*",
        "if(kind = 'author', 'Author', NULL) AS role",
        "if(kind = 'related', label, NULL) AS rel_type",
    )
    return CatalogChanges(
        books=book_rows.select(*TABLES["books"].columns),
        names=union_all(
            added_names,
            new_languages(book_records.language_usage(typed_books), catalog.names),
        ),
        links=checkpoint(links),
    )


def migrate(
    warehouse: Warehouse,
    link_kinds: Sequence[str] = LINK_KINDS,
    progress: dict | None = None,
) -> CatalogChanges:
    """Migrate the whole typed table and publish the eight catalogue tables together. Only changed rows are written."""
    changes = plan_changes(
        warehouse.read("typed_books"), Catalog.from_tables(warehouse.read), link_kinds
    )
    changed_books = find_changed_rows(changes.books, warehouse.read("books"))
    warehouse.publish(
        upsert={"books": changed_books}, append=changes.additions(), progress=progress
    )
    return changes


def get_affected_records(
    before: DataFrame, after: DataFrame, changed: DataFrame
) -> DataFrame:
    """Return all records in ``after`` that match the old or new ``isbn13`` of a ``changed`` record.

    If ``before`` was already migrated, migrating these is equivalent to migrating all of ``after``.
    Records that share a trimmed ISBN with one of them are included without a title, so they mark that
    ISBN-10 as duplicated but cannot overwrite their own book.
    """
    old_records = before.join(changed, "isbn", "left_semi")
    affected_keys = book_records.filter_with_isbn13(
        old_records.select("isbn13").union(changed.select("isbn13"))
    ).distinct()
    with_isbn13 = book_records.filter_with_isbn13(after)
    affected = lookup(with_isbn13, affected_keys, "isbn13", "left_semi")
    affected_isbn10s = affected.select(trim("isbn").alias("isbn10")).distinct()
    unaffected = lookup(
        with_isbn13.selectExpr("isbn", "isbn13", "trim(isbn) AS isbn10"),
        affected_keys,
        "isbn13",
        "left_anti",
    )
    without_isbn13 = changed.filter("coalesce(trim(isbn13), '') = ''")
    return union_all(
        affected,
        without_isbn13,
        unaffected.join(affected_isbn10s, "isbn10", "left_semi").drop("isbn10"),
    )


def stale_links(typed_books: DataFrame, catalog: Catalog) -> DataFrame:
    """For books in ``typed_books``, return the stored links that no longer appear in their records."""
    source_keys = (
        book_records.filter_with_isbn13(typed_books).select("isbn13").distinct()
    )
    books = catalog.books.select("book_id", "isbn13").join(source_keys, "isbn13")
    # Wrap the join key in a struct to make the comparison null-safe.
    link_key = struct("kind", "label", "rel_value").alias("claim")
    source_links = (
        book_records.extract_links(typed_books, LINK_KINDS)
        .select("isbn13", link_key)
        .distinct()
    )
    links = lookup(labelled_links(catalog), books, "book_id").select("*", link_key)
    return (
        links.join(source_links, ["isbn13", "claim"], "left_anti")
        .select("book_id", "kind", "label")
        .distinct()
    )

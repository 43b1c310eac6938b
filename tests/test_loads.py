"""Test batch loads from files to tables using synthetic records."""

import pytest

from shelfwise.plans import maintenance, migration
from shelfwise.schemas import STORED_TABLES, TABLES
from shelfwise.sources.catalog import Catalog
from shelfwise.sources.warehouse import Warehouse
from tests.support.exports import overwrite_tables, collect_tuples

BOOK_LINES = [
    {"isbn": "A", "title": "First", "pages": 100},
    "",
    "{not json",
    {"title": "No key"},
    {"isbn": "A", "title": "Second"},
    {"isbn": " A ", "title": "Third"},
]


def read_table_group(warehouse: Warehouse, group: str) -> dict[str, list[tuple]]:
    return {
        name: collect_tuples(warehouse.read(name))
        for name, table in STORED_TABLES.items()
        if table.group == group
    }


def stop(*_, **__):
    raise InterruptedError


def test_migration_preserves_ids_and_is_idempotent(warehouse):
    records = [
        {
            "isbn": "a",
            "isbn13": "X",
            "title": "A much longer title",
            "authors": ["Cy"],
            "language": "zz",
        },
        {
            "isbn": "b",
            "isbn13": " X ",
            "title": "Short",
            "publisher": "North",
            "authors": ["Al", "", "Bo", "Al"],
        },
        {
            "isbn": "c",
            "isbn13": "Y",
            "title": " ",
            "title_long": "Long only",
            "subjects": ["Al"],
        },
        {"isbn": "c ", "isbn13": "Z", "publisher": "South", "authors": ["Di"]},
        {"isbn": "d", "title": "Unkeyed", "publisher": "West", "authors": ["Ed"]},
    ]
    overwrite_tables(warehouse, typed_books=records)
    migration.migrate(warehouse)
    books = collect_tuples(
        warehouse.read("books"), "book_id", "isbn13", "isbn10", "title"
    )
    assert books == [(1, "X", "b", "Short"), (2, "Y", None, "Long only")]
    assert collect_tuples(warehouse.read("languages")) == [("zz", "ZZ")]
    assert collect_tuples(warehouse.read("publishers"), "name") == [
        ("North",),
        ("South",),
    ]
    assert collect_tuples(warehouse.read("authors"), "name") == [
        ("Al",),
        ("Bo",),
        ("Cy",),
        ("Di",),
        ("Ed",),
    ]
    book_authors_df = warehouse.read("book_authors").join(
        warehouse.read("authors"), "author_id"
    )
    assert collect_tuples(book_authors_df, "book_id", "name", "seq") == [
        (1, "Al", 1),
        (1, "Bo", 3),
        (1, "Cy", 1),
    ]

    tables_before = read_table_group(warehouse, "catalog")
    files_before = set(warehouse.read("books").inputFiles())
    migration.migrate(warehouse)
    assert set(warehouse.read("books").inputFiles()) == files_before
    assert read_table_group(warehouse, "catalog") == tables_before
    assert migration.stale_links(
        warehouse.read("typed_books"), Catalog.from_tables(warehouse.read)
    ).isEmpty()


def test_reset_creates_missing_tables_and_truncates_only_target_group(spark, warehouse):
    overwrite_tables(warehouse, users=[{"user_id": 1}], languages=[{"code": "en"}])
    maintenance.reset(warehouse, "csv")
    assert all(table in warehouse for table in STORED_TABLES)
    assert collect_tuples(maintenance.row_counts(warehouse).filter("n_rows > 0")) == [
        ("languages", "catalog", 1)
    ]
    assert warehouse.read("users").columns == TABLES["users"].columns
    with pytest.raises(ValueError, match="json, catalog, csv"):
        maintenance.reset(warehouse, "users")

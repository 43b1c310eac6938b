"""Test deletes, integrity checks and saved models by reading back job output. Uses hand-written synthetic data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from shelfwise.operators.clustering.mixture import GaussianMixture
from shelfwise.plans import deletes, flat_catalog, rating_stats
from shelfwise.plans.deletes import Request
from shelfwise.queries import catalog, embeddings, integrity
from shelfwise.schemas import BOOK_CORPUS
from shelfwise.sources.snapshot import Snapshot
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.readers import init_isbn_totals
from tests.support import plain_clusters as plain
from tests.support.exports import collect_dicts, collect_tuples, write_export

NAMES = [
    ("language", "en"),
    ("language", "la"),
    ("publisher", "Used"),
    ("publisher", "Idle"),
]
NAMES += [
    ("author", "Al"),
    ("author", "Bo"),
    ("subject", "Fiction"),
    ("subject", "Mystery"),
]
RATINGS = [
    (1, "a", 5),
    (1, "B", 7),
    (2, "A", None),
    (2, "B", 3),
    (2, "elsewhere", 1),
    (9, "A", 8),
]
ROWS = {
    "catalog_names": [
        {"name_id": n, "kind": kind, "name": name}
        for n, (kind, name) in enumerate(NAMES, 1)
    ],
    "books": [
        {
            "book_id": 1,
            "isbn13": "A",
            "isbn10": "a",
            "title": "Old",
            "publisher_id": 3,
            "language_code": "en",
        },
        {
            "book_id": 2,
            "isbn13": "B",
            "isbn10": "b",
            "title": "New",
            "publisher_id": 3,
            "pages": 0,
        },
        {"book_id": 3, "isbn13": "C", "isbn10": "b", "title": "Odd", "publisher_id": 5},
    ],
    "book_links": [
        {"book_id": 1, "kind": "author", "name_id": 5},
        {"book_id": 2, "kind": "author", "name_id": 5},
        {"book_id": 1, "kind": "subject", "name_id": 7},
        {"book_id": 1, "kind": "related", "rel_type": "Audio", "rel_value": "C"},
    ],
    "typed_books": [
        {"isbn": "a", "isbn13": "A", "title": "Old"},
        {"isbn": "b", "isbn13": "B", "title": "New"},
        {"isbn": "eleven-long", "isbn13": "C", "title": "Odd"},
        {"isbn": "d", "isbn13": "fourteen-chars", "title": "Odd"},
    ],
    "users": [{"user_id": n} for n in (1, 2, 3)],
    "ratings": [
        {"user_id": user_id, "isbn": isbn, "book_rating": rating}
        for user_id, isbn, rating in RATINGS
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(write_export(tmp_path_factory.mktemp("hand-worked"), ROWS).folder)


@pytest.fixture
def filled(spark, folder) -> Warehouse:
    return Warehouse.scratch(Snapshot(spark, folder))


def read_table_columns(warehouse: Warehouse, table: str, *columns: str) -> list:
    rows = collect_tuples(
        Warehouse(warehouse.spark, warehouse.root).read(table), *columns
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def test_delete_request_is_applied_or_rejected_atomically(spark, filled):
    def make_request(table: str, *keys) -> Request:
        return Request(table, spark.range(1).select(explode(lit(list(keys)))))

    requests = {
        "authors": make_request("authors", 5, 6),
        "english": make_request("languages", "en"),
        "latin": make_request("languages", "la", "absent"),
        "publishers": make_request("publishers", 3, 4),
        "subjects": make_request("subjects", 8, 8),
        "readers": make_request("users", 1, 3),
    }
    assert collect_tuples(deletes.delete_unless_referenced(filled, requests)) == [
        ("authors", "5", 2, False),
        ("authors", "6", 0, False),
        ("english", "en", 1, False),
        ("latin", "la", 0, True),
        ("publishers", "3", 2, False),
        ("publishers", "4", 0, False),
        ("readers", "1", 2, False),
        ("readers", "3", 0, False),
        ("subjects", "8", 0, True),
    ]
    remaining_names = [
        read_table_columns(filled, table, "name")
        for table in ("authors", "publishers", "subjects")
    ]
    assert remaining_names == [["Al", "Bo"], ["Idle", "Used"], ["Fiction"]]
    assert read_table_columns(filled, "languages", "code") == [
        "en"
    ] and read_table_columns(filled, "users", "user_id") == [1, 2, 3]


def test_book_delete_cascades_to_links(filled):
    deletes.delete_books_with_links(filled, col("language_code") == "en")
    tables = "books", "book_authors", "book_subjects", "book_related_ids"
    assert [read_table_columns(filled, table, "book_id") for table in tables] == [
        [2, 3],
        [2],
        [],
        [],
    ]


def test_user_and_book_deletes_cascade_to_linked_ratings(filled):
    linked_df = rating_stats.link_ratings(filled.read("ratings"), filled.read("books"))
    deletes.delete_users_and_books(
        filled, linked_df, col("user_id") == 1, col("isbn13") == "A"
    )
    assert read_table_columns(filled, "linked_ratings", "user_id", "isbn13") == [
        (2, "B")
    ]
    assert (
        read_table_columns(filled, "users", "user_id")
        == read_table_columns(filled, "books", "book_id")
        == [2, 3]
    )


def test_erasing_user_removes_ratings_from_source_and_derived_tables(spark, filled):
    flat_catalog.build(filled)
    init_isbn_totals(filled)
    quarantined = [("d", "isbn13_too_long"), ("eleven-long", "isbn_too_long")]
    assert (
        read_table_columns(filled, "flat_quarantine", "isbn", "reason") == quarantined
    )
    assert read_table_columns(filled, "flat_ratings", "user_id", "isbn13") == [
        (1, "A"),
        (1, "B"),
        (2, "A"),
        (2, "B"),
    ]
    for _ in range(2):
        deletes.erase(
            filled, spark.sql("SELECT 1L AS user_id"), spark.sql("SELECT 'A' AS isbn13")
        )
        assert read_table_columns(
            filled, "flat_ratings", "user_id", "isbn13", "rating"
        ) == [(2, "B", 3)]
        assert read_table_columns(filled, "flat_books", "isbn13") == ["B"]
        assert [
            read_table_columns(filled, table, "user_id")
            for table in ("users", "ratings")
        ] == [[2, 3], [2, 2, 2, 9]]
    assert read_table_columns(filled, "isbn_totals", "isbn", "n_readers") == [
        ("A", 2),
        ("B", 1),
        ("elsewhere", 1),
    ]


def test_integrity_checks_detect_constraint_violations(spark, folder):
    violations = [
        ("books", "2", "pages"),
        ("typed_books", "d", "isbn13"),
        ("typed_books", "eleven-long", "isbn"),
    ]
    assert collect_tuples(integrity.check_row_constraints(spark, folder)) == violations
    assert collect_tuples(integrity.check_unique_keys(spark, folder)) == [
        ("book_isbn10", "b", 2)
    ]
    orphaned_keys = [
        ("book_publisher", "5", 1),
        ("rating_book", "elsewhere", 1),
        ("rating_user", "9", 1),
    ]
    assert collect_tuples(integrity.check_foreign_keys(spark, folder)) == orphaned_keys


def test_related_identifiers_group_editions(spark, folder):
    assert [
        row[:2] for row in collect_tuples(catalog.edition_groups(spark, folder))
    ] == [(1, 1), (2, 2), (3, 1)]


def test_saved_gaussian_mixture_reproduces_membership_probabilities(
    spark, awkward_export, warehouse, monkeypatch
):
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    rows = collect_dicts(
        embeddings.gaussian_mixture(spark, str(awkward_export.folder)).orderBy(
            "book_id"
        )
    )
    _, *parameters = zip(*read_table_columns(warehouse, "mixture_components"))
    probabilities, _ = GaussianMixture(*map(np.array, parameters)).expect(
        plain.points(awkward_export)[1]
    )
    assert np.array([row["probabilities"] for row in rows]) == pytest.approx(
        probabilities, abs=1e-9
    )

"""Explicit schemas and keys for all job inputs and outputs. Schema inference is not used."""

from __future__ import annotations

from dataclasses import dataclass

FEED_LINES = "line_id bigint, file_name string, line_no bigint, landed_at timestamp_ntz, line string"
RELATED = "array<struct<rel_type:string,rel_value:string>>"
RAW_BOOKS = "raw_id bigint, isbn_key string, doc string"
TYPED_BOOKS = (
    "isbn string, isbn13 string, title string, title_long string, authors array<string>, "
    "subjects array<string>, language string, publisher string, pages int, msrp decimal(28,10), "
    f"binding string, edition string, image string, dimensions string, related {RELATED}, "
    "synopsis string, date_published_text string, date_published date"
)
BOOKS = (
    "book_id bigint, isbn10 string, isbn13 string, title string, title_long string, publisher_id bigint, "
    "language_code string, pages int, msrp_cents int, msrp_currency string, binding string, edition string, "
    "image_url string, synopsis string, date_published date, pub_year smallint, pub_month smallint, "
    "height_mm int, width_mm int, thickness_mm int, weight_g int"
)
CATALOG_NAMES = "name_id bigint, kind string, name string, detail string"
BOOK_LINKS = "book_id bigint, kind string, name_id bigint, seq smallint, role string, rel_type string, rel_value string"
USERS = "user_id bigint, location string, age int"
RATINGS = "user_id bigint, isbn string, book_rating smallint"
BOOK_CORPUS = (
    "book_id bigint, isbn string, title string, author string, avg_rating double, n_ratings bigint, "
    "tags array<string>, description string"
)
BOOK_VECTORS = "book_id bigint, embedding array<float>"
LEMMA_DICTIONARY = "entry_id bigint, word string, lemma string"

QUARANTINE = "line_id bigint, file_name string, line_no bigint, reason string, line string, feed string"
LOAD_COUNTERS = "total bigint, ok bigint, skipped bigint, errors bigint"
RATING_COUNTERS = "staged_total bigint, inserted_total bigint, skipped_total bigint, malformed_total bigint"

MAX_LOCATION_LENGTH = 250
MAX_RATING_ISBN_LENGTH = 45


def column_names(schema: str) -> list[str]:
    """Return the column names from one of the DDL schema strings above."""
    return [column.split(" ")[0] for column in schema.split(", ")]


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. Tables in the same ``group`` are loaded and reset together."""

    schema: str
    key: tuple[str, ...]
    group: str | None = None

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)


# Tables loaded from a feed track each row's source line in line_id.
STORED_TABLES = {
    "raw_books": Table(f"{RAW_BOOKS}, line_id bigint", ("isbn_key",), "json"),
    "typed_books": Table(f"{TYPED_BOOKS}, line_id bigint", ("isbn",), "json"),
    "books": Table(BOOKS, ("book_id",), "catalog"),
    "languages": Table("code string, name string", ("code",), "catalog"),
    "publishers": Table(
        "publisher_id bigint, name string", ("publisher_id",), "catalog"
    ),
    "authors": Table("author_id bigint, name string", ("author_id",), "catalog"),
    "subjects": Table(
        "subject_id bigint, name string, scheme string", ("subject_id",), "catalog"
    ),
    "book_authors": Table(
        "book_id bigint, author_id bigint, seq smallint, role string",
        ("book_id", "author_id"),
        "catalog",
    ),
    "book_subjects": Table(
        "book_id bigint, subject_id bigint", ("book_id", "subject_id"), "catalog"
    ),
    "book_related_ids": Table(
        "book_id bigint, rel_type string, rel_value string",
        ("book_id", "rel_type"),
        "catalog",
    ),
    "users": Table(f"{USERS}, line_id bigint", ("user_id",), "csv"),
    "ratings": Table(f"{RATINGS}, line_id bigint", ("user_id", "isbn"), "csv"),
}

# Foreign keys as parent table -> (child table, column). Referenced parent rows must not be deleted.
REFERENCED_BY = {
    "languages": ("books", "language_code"),
    "publishers": ("books", "publisher_id"),
    "authors": ("book_authors", "author_id"),
    "subjects": ("book_subjects", "subject_id"),
    "users": ("ratings", "user_id"),
}

REPORT_TABLES = {
    "book_quarantine": Table(QUARANTINE, ("feed", "file_name", "line_no")),
    "user_quarantine": Table(QUARANTINE, ("feed", "file_name", "line_no")),
    "rating_quarantine": Table(QUARANTINE, ("feed", "file_name", "line_no")),
    "book_load_report": Table(
        f"file_name string, {LOAD_COUNTERS}, stopped_at bigint, unread bigint, feed string",
        ("feed", "file_name"),
    ),
    "rating_load_report": Table(
        f"file_name string, {RATING_COUNTERS}, feed string", ("feed", "file_name")
    ),
    "rating_batch_report": Table(f"batch_id bigint, {RATING_COUNTERS}", ("batch_id",)),
    "daily_book_counters": Table(f"landed_on date, {LOAD_COUNTERS}", ("landed_on",)),
    "isbn_totals": Table(
        "isbn string, n_readers bigint, n_added bigint, n_scores bigint, score_sum bigint",
        ("isbn",),
    ),
    "new_book_matches": Table(
        "line_id bigint, book_id bigint, isbn string, rank int, cosine double",
        ("line_id", "book_id"),
    ),
}

# Streams track the write order of the last line applied per key, so late files cannot overwrite newer data.
APPLIED_LINES = Table(
    "stream string, key_name string, key string, written struct<file_order:string,position:bigint>",
    ("stream", "key_name", "key"),
)

TABLES = STORED_TABLES | REPORT_TABLES | {"applied_lines": APPLIED_LINES}

"""Extract each book's best record, names and links from the typed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    create_map,
    explode,
    inline,
    isnull,
    length,
    lit,
    min_by,
    month,
    posexplode,
    struct,
    transform,
    trim,
    when,
    year,
)

from shelfwise.functions import book_fields
from shelfwise.functions.strings import trim_to_null
from shelfwise.operators.constraints import find_duplicate_keys
from shelfwise.operators.joins import lookup, union_all

NAME_LIST_COLUMNS = {"author": "authors", "subject": "subjects"}


def filter_with_isbn13(typed_books: DataFrame) -> DataFrame:
    """Trim ``isbn13`` and drop the records where it is null or empty."""
    return typed_books.withColumn("isbn13", trim("isbn13")).filter("isbn13 != ''")


def usable_title() -> Column:
    return coalesce(trim_to_null("title"), trim_to_null("title_long"))


def select_best_records(typed_books: DataFrame) -> DataFrame:
    """Deduplicate by ``isbn13``, keeping one whole record and the number of candidates as ``n_records``.

    Prefer records with a title, then a publisher, then a date. Break ties by longest title, then lowest ISBN.
    """
    sort_key = struct(
        usable_title().isNull(),
        trim_to_null("publisher").isNull(),
        isnull("date_published"),
        -length(usable_title()),
        "isbn",
    )
    record = struct(*(column for column in typed_books.columns if column != "isbn13"))
    return (
        filter_with_isbn13(typed_books)
        .groupBy("isbn13")
        .agg(min_by(record, sort_key).alias("record"), count("*").alias("n_records"))
        .select("isbn13", "record.*", "n_records")
    )


def clean_best_records(typed_books: DataFrame) -> DataFrame:
    """Clean ``title`` and ``publisher`` in the best records and add ``isbn10``, which is null if duplicated."""
    duplicate_isbns = find_duplicate_keys(
        filter_with_isbn13(typed_books).select(trim("isbn").alias("isbn10")), ["isbn10"]
    )
    best_records = lookup(
        select_best_records(typed_books).withColumn("isbn10", trim("isbn")),
        duplicate_isbns,
        "isbn10",
        "left",
    )
    cleaned_columns = {
        "isbn10": when(isnull("n_rows"), col("isbn10")),
        "title": usable_title(),
        "publisher": trim_to_null("publisher"),
    }
    return best_records.withColumns(cleaned_columns).drop("n_rows")


def book_entities(typed_books: DataFrame) -> DataFrame:
    """Map the best records that have a title to catalogue book columns, leaving the publisher as a name."""
    best_records = clean_best_records(
        typed_books.drop("authors", "subjects", "related", "dimensions")
    )
    return best_records.filter("title IS NOT NULL").select(
        "isbn13",
        "isbn10",
        "title",
        trim_to_null("title_long").alias("title_long"),
        "publisher",
        book_fields.language_code(col("language")).alias("language_code"),
        when(col("pages") > 0, col("pages")).alias("pages"),
        book_fields.price_in_cents(col("msrp")).alias("msrp_cents"),
        "binding",
        "edition",
        col("image").alias("image_url"),
        "synopsis",
        "date_published",
        year("date_published").try_cast("smallint").alias("pub_year"),
        month("date_published").cast("smallint").alias("pub_month"),
    )


def language_usage(typed_books: DataFrame) -> DataFrame:
    """Return ``n_records`` per language ``code``, counting only records with an ``isbn13``."""
    codes = filter_with_isbn13(typed_books).select(
        book_fields.language_code(col("language")).alias("code")
    )
    return codes.groupBy("code").agg(count("*").alias("n_records")).dropna()


def name_usage(typed_books: DataFrame) -> DataFrame:
    """Return ``n_records`` per ``kind, name``. Publishers are counted only for records with an ``isbn13``."""
    name_arrays = {
        "publisher": array(when(trim("isbn13") != "", col("publisher"))),
        **{kind: col(column) for kind, column in NAME_LIST_COLUMNS.items()},
    }
    names_by_kind = create_map(
        *(part for kind, names in name_arrays.items() for part in (lit(kind), names))
    )
    return (
        typed_books.select(explode(names_by_kind).alias("kind", "names"))
        .select(
            "kind",
            explode(array_distinct(transform("names", lambda name: trim(name)))).alias(
                "name"
            ),
        )
        .filter("name != ''")
        .groupBy("kind", "name")
        .agg(count("*").alias("n_records"))
    )


def extract_links(typed_books: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Extract author, subject and related-id links from all records with an ``isbn13``, without deduplicating.

    ``label`` is the name or relation type, and ``position`` is its 1-based index in the record's array.
    All ``kinds`` are extracted in one scan, because reading a table with pending upserts requires a join.
    """

    def build_link_struct(kind: str) -> Column:
        if kind in NAME_LIST_COLUMNS:
            labels = col(NAME_LIST_COLUMNS[kind])
            values = lit(None).cast("array<string>")
        else:
            labels = col(kind)["rel_type"]
            values = col(kind)["rel_value"]
        return struct(
            lit(kind).alias("kind"), labels.alias("labels"), values.alias("rel_values")
        )

    label = when(col("kind").isin(*NAME_LIST_COLUMNS), trim_to_null("col")).otherwise(
        col("col")
    )
    return (
        filter_with_isbn13(typed_books)
        .select("isbn13", "isbn", inline(array(*map(build_link_struct, kinds))))
        .select("*", posexplode("labels"))
        .withColumn("label", label)
        .selectExpr(
            "isbn13",
            "isbn",
            "kind",
            "label",
            "get(rel_values, pos) AS rel_value",
            "pos + 1 AS position",
        )
        .filter("label IS NOT NULL")
    )

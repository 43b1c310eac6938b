"""Denormalised book views over the normalised catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    every,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from shelfwise.functions import words
from shelfwise.functions.strings import has_content
from shelfwise.operators.components import connected_components
from shelfwise.operators.joins import lookup
from shelfwise.sources.catalog import Catalog, filter_by_kind

LINK_COUNT_COLUMNS = {
    "author": "n_authors",
    "subject": "n_subjects",
    "related": "n_related",
}


def with_publisher(books: DataFrame, names: DataFrame) -> DataFrame:
    """Add the name of each book's ``publisher``."""
    publishers = filter_by_kind(names, "publisher").selectExpr(
        "name_id AS publisher_id", "name AS publisher"
    )
    return lookup(books, publishers, "publisher_id", "left")


def with_link_counts(
    books: DataFrame, links: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each book's link counts, one column per link kind."""
    counts = (
        count_if(col("kind") == kind).alias(column)
        for kind, column in LINK_COUNT_COLUMNS.items()
    )
    return books.join(links.groupBy("book_id").agg(*counts), "book_id", how).fillna(
        0, list(LINK_COUNT_COLUMNS.values())
    )


def book_summary(catalog: Catalog, previous_books: DataFrame) -> DataFrame:
    """Return each book with its publisher name, link counts and ``stored_book_id`` (null for new books)."""
    previous_ids = previous_books.selectExpr("book_id", "book_id AS stored_book_id")
    books = with_link_counts(
        with_publisher(catalog.books, catalog.names), catalog.links
    )
    books = books.join(previous_ids, "book_id", "left")
    detail_columns = [
        column.removesuffix("_id")
        for column in catalog.books.columns
        if column not in ("book_id", "isbn13")
    ]
    return books.select(
        "isbn13",
        "book_id",
        "stored_book_id",
        *detail_columns,
        *LINK_COUNT_COLUMNS.values(),
    )


def _linked_names(catalog: Catalog, *kinds: str) -> DataFrame:
    return lookup(
        filter_by_kind(catalog.links, *kinds),
        filter_by_kind(catalog.names, *kinds),
        ["kind", "name_id"],
    )


def book_view(catalog: Catalog) -> DataFrame:
    """Return each book with its publisher, language, authors sorted by ``seq`` and subjects sorted by name."""
    author = when(
        col("kind") == "author", struct(isnull("seq").alias("unplaced"), "seq", "name")
    )
    subject = when(col("kind") == "subject", col("name"))
    name_arrays = (
        _linked_names(catalog, "author", "subject")
        .groupBy("book_id")
        .agg(
            sort_array(collect_list(author))["name"].alias("authors"),
            sort_array(collect_list(subject)).alias("subjects"),
        )
    )
    languages = (
        filter_by_kind(catalog.names, "language")
        .groupBy(col("name").alias("language_code"))
        .agg(F.min("detail").alias("language"))
    )
    return (
        lookup(
            with_publisher(catalog.books, catalog.names),
            languages,
            "language_code",
            "left",
        )
        .join(name_arrays, "book_id", "left")
        .withColumns(
            {column: coalesce(column, array()) for column in ("authors", "subjects")}
        )
        .select(
            "book_id", "isbn13", "title", "publisher", "language", "authors", "subjects"
        )
    )


def book_documents(catalog: Catalog) -> DataFrame:
    """Concatenate title, subjects and synopsis into ``text`` for each book with a title and a synopsis."""
    tags = sort_array(collect_set("name")).alias("tags")
    subjects = _linked_names(catalog, "subject").groupBy("book_id").agg(tags)
    books_with_text = catalog.books.filter(
        has_content("title") & has_content("synopsis")
    )
    return books_with_text.join(subjects, "book_id", "left").select(
        "book_id",
        words.document("title", "tags", "synopsis").alias("text"),
        coalesce(array_size("tags"), lit(0)).cast("bigint").alias("n_subjects"),
    )


def edition_groups(catalog: Catalog) -> DataFrame:
    """Group books into connected components by related identifiers. ``group_id`` is the lowest ``book_id``.

    Books that have or reference an ISBN are linked to the lowest ``book_id`` with that ISBN, not pairwise,
    so a placeholder ISBN shared by a third of the catalogue still produces only one edge per book.
    """
    books = catalog.books.select("book_id")
    own_isbns = catalog.books.select(
        "book_id", explode(array("isbn13", "isbn10")).alias("number")
    ).dropna()
    related_isbns = (
        filter_by_kind(catalog.links, "related")
        .select("book_id", col("rel_value").alias("number"))
        .dropna()
    )
    all_isbns = own_isbns.withColumn("holds", lit(True)).unionByName(
        lookup(related_isbns, books, "book_id", "left_semi").withColumn(
            "holds", lit(False)
        )
    )
    hubs = (
        all_isbns.groupBy("number")
        .agg(
            F.min(when(col("holds"), col("book_id"))).alias("other_id"),
            every("holds").alias("uncited"),
        )
        .filter("other_id IS NOT NULL AND NOT uncited")
    )
    components = connected_components(
        lookup(all_isbns, hubs, "number").selectExpr("book_id AS id", "other_id")
    )
    groups = lookup(
        components, components.groupBy("component").count(), "component"
    ).withColumnRenamed("id", "book_id")
    return books.join(groups, "book_id", "left").selectExpr(
        "book_id",
        "coalesce(component, book_id) AS group_id",
        "coalesce(count, 1) AS group_size",
    )

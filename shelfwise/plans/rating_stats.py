"""Join ratings to books and aggregate them by book, name and ISBN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    try_divide,
)

from shelfwise.functions.reader_fields import score
from shelfwise.operators.joins import lookup, balanced_lookup, union_all
from shelfwise.operators.ranking import first_per_key
from shelfwise.operators.tiles import task_count
from shelfwise.sources.catalog import NAME_KINDS, Catalog, filter_by_kind


def link_ratings(
    ratings: DataFrame, books: DataFrame, tie: str = "book_id"
) -> DataFrame:
    """Inner-join ratings to book keys, matching ``isbn`` to ``isbn13`` and falling back to ``isbn10``.

    If several books match, the one with the lowest ``tie`` value is used. Both ISBN columns are unpivoted
    into a lookup table with one row per ISBN, so this is a plain equi-join that cannot duplicate ratings.
    """
    key_columns = list(dict.fromkeys([tie, "isbn13"]))
    isbns = books.select(
        *key_columns, posexplode(array("isbn13", "isbn10")).alias("preference", "isbn")
    )
    isbn_lookup = first_per_key(
        isbns.filter("isbn IS NOT NULL"), ["isbn"], "preference", tie
    ).drop("preference")
    n_rows = ratings.count()
    linked_ratings = balanced_lookup(
        ratings,
        isbn_lookup,
        "isbn",
        n_rows,
        task_count(ratings, n_rows + 2 * books.count()),
    )
    return linked_ratings.select("user_id", "isbn", *key_columns, "book_rating")


def filter_known_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    return lookup(ratings, users.select("user_id"), "user_id", "left_semi")


def _aggregate_rating_stats(
    ratings: DataFrame, key_columns: list[str], estimated_rows: int
) -> DataFrame:
    """Compute the distinct reader count, score count and mean score per key.

    A distinct count holds all of a task's (key, reader) pairs in memory, and few of them repeat. Repartitioning
    based on ``estimated_rows`` bounds the task size regardless of the input files or upstream joins.
    """
    scores = ratings.select(*key_columns, "user_id", score().alias("score"))
    return (
        scores.repartition(task_count(scores, estimated_rows), *key_columns, "user_id")
        .groupBy(*key_columns)
        .agg(
            count_distinct("user_id").alias("n_readers"),
            count("score").alias("n_scores"),
            avg("score").alias("mean_score"),
        )
    )


def stats_by_book(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Return the reader count, score count and mean score for every book."""
    stats = _aggregate_rating_stats(
        link_ratings(ratings, books), ["book_id"], ratings.count()
    )
    return (
        books.select("book_id")
        .join(stats, "book_id", "left")
        .fillna(0, ["n_readers", "n_scores"])
    )


def stats_by_name(ratings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the book count, exact reader count, score count and mean score per publisher, author and subject."""
    key_columns = ["name_id", "kind"]
    name_links = filter_by_kind(catalog.links, "author", "subject").select(
        "book_id", *key_columns
    )
    book_name_pairs = union_all(
        catalog.books.selectExpr(
            "book_id", "publisher_id AS name_id", "'publisher' AS kind"
        ),
        lookup(name_links, catalog.books.select("book_id"), "book_id", "left_semi"),
    ).dropna()
    names_per_book = 1 + name_links.count() / max(catalog.books.count(), 1)
    name_ratings = lookup(
        link_ratings(ratings, catalog.books), book_name_pairs, "book_id"
    )
    stats = _aggregate_rating_stats(
        name_ratings, key_columns, round(ratings.count() * names_per_book)
    )
    return (
        filter_by_kind(catalog.names, *NAME_KINDS)
        .select(*key_columns, "name")
        .join(
            book_name_pairs.groupBy(*key_columns).agg(count("*").alias("n_books")),
            key_columns,
            "left",
        )
        .join(stats, key_columns, "left")
        .fillna(0, ["n_books", "n_readers", "n_scores"])
    )


def isbn_totals(ratings: DataFrame, added: bool) -> DataFrame:
    """Compute additive totals per ISBN. If ``added`` is true, the ratings are counted as new in ``n_added``."""
    return ratings.groupBy("isbn").agg(
        count("*").alias("n_readers"),
        count_if(lit(added)).alias("n_added"),
        count(score()).alias("n_scores"),
        F.sum(score()).alias("score_sum"),
    )


def merge_totals(*totals: DataFrame) -> DataFrame:
    combined = union_all(*totals)
    return combined.groupBy("isbn").agg(
        *(F.sum(name).alias(name) for name in combined.columns if name != "isbn")
    )


def isbn_stats_from_totals(totals: DataFrame) -> DataFrame:
    """Replace ``score_sum`` in the totals with ``mean_score``."""
    return totals.withColumn("mean_score", try_divide("score_sum", "n_scores")).drop(
        "score_sum"
    )

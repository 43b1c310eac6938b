"""The flat schema: one narrow row per ``isbn13``, and ratings that always reference an existing user and book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, length, some, trim, when

from shelfwise.operators.constraints import first_match
from shelfwise.operators.joins import union_all
from shelfwise.plans.book_records import select_best_records
from shelfwise.plans.rating_stats import link_ratings, filter_known_users
from shelfwise.schemas import TYPED_BOOKS, column_names
from shelfwise.session import checkpoint
from shelfwise.sources.warehouse import Warehouse


def flat_ratings(
    ratings: DataFrame, users: DataFrame, books: DataFrame, tie: str = "book_id"
) -> DataFrame:
    """Return ``user_id, isbn, isbn13, rating`` for known users and books. ``isbn`` keeps its source value."""
    linked_ratings = filter_known_users(link_ratings(ratings, books, tie), users)
    return linked_ratings.selectExpr(
        "user_id", "isbn", "isbn13", "book_rating AS rating"
    )


def build(warehouse: Warehouse) -> None:
    """Publish ``flat_books`` and ``flat_ratings``. Books whose keys are too long go to ``flat_quarantine``."""
    typed_books = warehouse.read("typed_books").drop("line_id")
    reason = first_match(
        {"isbn13_too_long": length("isbn13") > 13, "isbn_too_long": length("isbn") > 10}
    )
    best_records = select_best_records(typed_books).withColumn("isbn", trim("isbn"))
    best_records = checkpoint(
        best_records.select(*column_names(TYPED_BOOKS), reason.alias("reason"))
    )
    downcast_columns = {
        "pages": col("pages").try_cast("smallint"),
        "msrp": col("msrp").try_cast("decimal(10,2)"),
    }
    books = (
        best_records.filter("reason IS NULL")
        .drop("reason")
        .withColumns(downcast_columns)
    )
    isbns = books.selectExpr("isbn13", "isbn AS isbn10")
    warehouse.publish(
        replace={
            "flat_books": books,
            "flat_quarantine": best_records.filter("reason IS NOT NULL"),
            "flat_ratings": flat_ratings(
                warehouse.read("ratings"), warehouse.read("users"), isbns, tie="isbn13"
            ),
        }
    )


def inventory(warehouse: Warehouse) -> DataFrame:
    """List every stored or referenced user and flat book, with an ``is_stored`` flag and rating counts."""
    sources_by_kind = {
        "user": ("user_id", ["users", "ratings", "flat_ratings"]),
        "book": ("isbn13", ["flat_books", "flat_ratings"]),
    }
    key_dfs = (
        warehouse.read(table).selectExpr(
            f"'{kind}' AS kind", f"string({key}) AS row_key", f"'{table}' AS source"
        )
        for kind, (key, tables) in sources_by_kind.items()
        for table in tables
    )
    source = col("source")
    return (
        union_all(*key_dfs)
        .groupBy("kind", "row_key")
        .agg(
            some(source.isin("users", "flat_books")).alias("is_stored"),
            when(col("kind") == "user", count_if(source == "ratings")).alias(
                "n_ratings"
            ),
            count_if(source == "flat_ratings").alias("n_flat_ratings"),
        )
    )

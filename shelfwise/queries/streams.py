"""Streaming jobs that replay the exported feeds, stopping and restarting partway through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import catalog_views, rating_stats, saved_recommender
from shelfwise.sources.catalog import Catalog
from shelfwise.sources.feeds import Format
from shelfwise.sources.snapshot import Snapshot
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming import books, readers
from shelfwise.streaming.backfill import backfill


def _prepare_stream_inputs(
    spark: SparkSession, folder: str, feed: str
) -> tuple[Warehouse, DataFrame]:
    snapshot = Snapshot(spark, folder)
    return Warehouse.scratch(snapshot), snapshot.read(feed)


def stream_book_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the book files and return ``typed_books``. The result matches a batch load."""
    warehouse, archive = _prepare_stream_inputs(spark, folder, "book_lines")
    backfill(warehouse, archive, books.load_books, as_files=Format.JSON_LINES)
    return warehouse.read("typed_books")


def stream_catalog_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate each micro-batch of book files and return all books with their publisher and link counts."""
    warehouse, archive = _prepare_stream_inputs(spark, folder, "book_lines")
    initial_books = warehouse.read("books")
    backfill(warehouse, archive, books.sync_catalog, as_files=Format.ARCHIVE)
    return catalog_views.book_summary(
        Catalog.from_tables(warehouse.read), initial_books
    )


def stream_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the book ingestion counters by file arrival date."""
    warehouse, archive = _prepare_stream_inputs(spark, folder, "book_lines")
    backfill(warehouse, archive, books.daily_counters)
    return warehouse.read("daily_book_counters")


def stream_similar_new_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar corpus books for each incoming record, using a vocabulary fitted once."""
    warehouse, archive = _prepare_stream_inputs(spark, folder, "book_lines")
    saved_recommender.fit(warehouse, Snapshot(spark, folder).read_spread("book_corpus"))
    backfill(warehouse, archive, books.match_new_books)
    return warehouse.read("new_book_matches")


def stream_user_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream user upserts and return all users. The result matches a batch load, even with late-arriving files."""
    warehouse, archive = _prepare_stream_inputs(spark, folder, "user_lines")
    backfill(warehouse, archive, readers.upsert_users)
    return warehouse.read("users")


def stream_rating_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rating feed and return the inserted ratings."""
    warehouse, archive = _prepare_stream_inputs(spark, folder, "rating_lines")
    backfill(warehouse, archive, readers.insert_ratings)
    return warehouse.read("ratings").filter("line_id IS NOT NULL")


def stream_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ISBN's reader count and mean score, updated incrementally as ratings stream in."""
    warehouse, archive = _prepare_stream_inputs(spark, folder, "rating_lines")
    readers.init_isbn_totals(warehouse)
    backfill(warehouse, archive, readers.insert_ratings)
    return rating_stats.isbn_stats_from_totals(warehouse.read("isbn_totals"))

"""Staging, cleaning and loading of the user and rating CSV feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.joins import lookup, union_with_label
from shelfwise.plans import bulk_load, reader_load
from shelfwise.queries._inputs import classified_ratings
from shelfwise.session import run_in_parallel, scratch_scope
from shelfwise.sources.replay import archived_feed, restored_feeds
from shelfwise.sources.snapshot import Snapshot
from shelfwise.sources.warehouse import Warehouse


def load_users_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds, and return all ratings with their user's location and age."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(snapshot)
    with scratch_scope(spark):
        reader_load.load_users_and_ratings(
            warehouse, *restored_feeds(snapshot, "user_lines", "rating_lines")
        )
    return lookup(
        warehouse.read("ratings"),
        warehouse.read("users").drop("line_id"),
        "user_id",
        "left",
    )


def load_csv_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Append only files with no invalid rows, and return the validation result for every file."""
    snapshot = Snapshot(spark, folder)
    feeds = restored_feeds(snapshot, "user_lines", "rating_lines")
    return bulk_load.append_clean_files(Warehouse.scratch(snapshot), *feeds)


def scan_csv_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each data line of both feeds into three staging fields, flagging malformed lines."""
    user_feed, rating_feed = restored_feeds(
        Snapshot(spark, folder), "user_lines", "rating_lines"
    )
    lines = run_in_parallel(
        spark, lambda: user_feed.read(spark), lambda: rating_feed.read(spark)
    )
    staged = reader_load.stage(
        union_with_label(dict(zip(("users", "ratings"), lines)), "feed")
    )
    return staged.filter("NOT header").select(
        "feed", "line_id", "malformed", "user_id", "field2", "field3"
    )


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the user feed and return all users with the ``line_id`` of their latest update."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(snapshot)
    with scratch_scope(spark):
        reader_load.load_users(warehouse, archived_feed(snapshot, "user_lines"))
    return warehouse.read("users")


def classify_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cleaned rating line with its load outcome: inserted, or the reason it is skipped."""
    classified = classified_ratings(Snapshot(spark, folder)).filter("NOT header")
    return classified.select("line_id", "user_id", "isbn", "book_rating", "outcome")


def ratings_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines that a load would stage, insert and skip for each ratings file."""
    return reader_load.rating_report(classified_ratings(Snapshot(spark, folder)))

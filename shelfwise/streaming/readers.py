"""Streaming jobs for the user and rating feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.merge import select_latest_lines
from shelfwise.plans import rating_stats, reader_load
from shelfwise.session import checkpoint
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.runner import Stream, unapplied_lines


def upsert_users(stream: Stream) -> StreamingQuery:
    """Upsert the feed into ``users``. A late line is skipped if a newer one was already applied for that user."""

    def process_batch(batch_df: DataFrame, _: int) -> dict:
        checked_df = checkpoint(reader_load.check_users(batch_df))
        valid_df = checked_df.filter("reason IS NULL")
        latest_df = unapplied_lines(
            stream.warehouse, "user_upserts", valid_df, "user_id"
        )
        upserts = {
            "users": select_latest_lines(valid_df, latest_df, "user_id"),
            "applied_lines": latest_df,
        }
        return {
            "upsert": upserts
            | stream.feed.reports(
                user_quarantine=checked_df.filter("reason IS NOT NULL")
            )
        }

    return stream.for_each_batch("user_upserts", process_batch)


def init_isbn_totals(warehouse: Warehouse) -> None:
    """Backfill ``isbn_totals`` from the stored ratings. :func:`insert_ratings` then updates it incrementally."""
    warehouse.publish(
        replace={
            "isbn_totals": rating_stats.isbn_totals(
                warehouse.read("ratings"), added=False
            )
        }
    )


def insert_ratings(stream: Stream) -> StreamingQuery:
    """Append new ratings from known users, keeping the first arrival among duplicates, and report batch metrics.

    Batches are deduplicated against the ratings table itself, so duplicates are detected however late they arrive.
    """
    warehouse = stream.warehouse

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict:
        users = warehouse.read("users")
        ratings = warehouse.read("ratings")
        cleaned = reader_load.clean_ratings(batch_df)
        classified = checkpoint(
            reader_load.classify_ratings(
                cleaned, users, ratings, struct("landed_at", "line_id")
            )
        )
        inserted = reader_load.inserted_ratings(classified)
        report = classified.agg(
            lit(batch_id).cast("bigint").alias("batch_id"),
            *reader_load.rating_counters(),
        )
        upserts = stream.feed.reports(
            rating_quarantine=reader_load.rejected_ratings(classified)
        )
        if "isbn_totals" in warehouse:
            batch_totals = rating_stats.isbn_totals(inserted, added=True)
            existing_totals = warehouse.read("isbn_totals").join(
                batch_totals, "isbn", "left_semi"
            )
            upserts["isbn_totals"] = rating_stats.merge_totals(
                existing_totals, batch_totals
            )
        return {
            "append": {"ratings": inserted, "rating_batch_report": report},
            "upsert": upserts,
        }

    return stream.for_each_batch("rating_inserts", process_batch)

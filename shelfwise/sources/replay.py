"""Replay an archived feed so backfills use the same code path as the daily load."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr

from shelfwise.functions import csv_records
from shelfwise.session import run_in_parallel, scratch_path
from shelfwise.sources.feeds import Feed, Format
from shelfwise.sources.snapshot import Snapshot

TEXT_FORMATS = {
    "book_lines": Format.JSON_LINES,
    "user_lines": Format.CSV,
    "rating_lines": Format.CSV,
}


def can_round_trip_as_text(archive_df: DataFrame, text_format: Format) -> bool:
    """Return whether the records can be written as text files and read back unchanged.

    This is false if the archive is empty, has numbering gaps within a file, has file names that are
    not path-safe, or has records that a reader would split or merge.
    """
    line = col("line")
    is_single_record = ~line.contains("\n")
    if text_format is Format.CSV:
        is_single_record = (
            is_single_record & ~csv_records.has_unpaired_quote(line)
        ) | csv_records.is_record(line)
    is_lossless = (
        is_single_record
        & ~line.endswith("\r")
        & ~line.startswith("\N{ZERO WIDTH NO-BREAK SPACE}")
    )
    offset = col("line_id") - col("line_no")
    is_contiguous = expr("min(line_no) = 1 AND max(line_no) = count(*)") & (
        F.min(offset) == F.max(offset)
    )
    file_checks_df = archive_df.groupBy("file_name").agg(
        (every(is_lossless) & is_contiguous).alias("fits")
    )
    return bool(
        file_checks_df.agg(
            every(col("fits") & col("file_name").rlike(r"\A[\w.-]{1,200}\z"))
        ).first()[0]
    )


def write_to_feed(archive_df: DataFrame, feed: Feed) -> None:
    """Append archived records to the feed directory. Large files are written in parallel as part files."""
    if feed.format is Format.ARCHIVE:
        archive_df.write.mode("append").parquet(feed.path)
        return
    sort_columns = ["line_offset", "file_name", "line_no"]
    with_offset_df = archive_df.withColumn(
        "line_offset", col("line_id") - col("line_no")
    )
    sorted_df = (
        with_offset_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("line_offset", "file_name", "line")
    )
    sorted_df.write.mode("append").partitionBy("line_offset", "file_name").text(
        feed.path
    )


def replay_format(archive_df: DataFrame, text_format: Format) -> Format:
    """Return ``text_format`` if the archive round-trips losslessly; otherwise warn and return ``Format.ARCHIVE``."""
    if can_round_trip_as_text(archive_df, text_format):
        return text_format
    logging.getLogger(__name__).warning(
        "Text files cannot hold this feed exactly, so its archive is read instead."
    )
    return Format.ARCHIVE


def archived_feed(snapshot: Snapshot, name: str) -> Feed:
    return Feed(snapshot.path(name), Format.ARCHIVE)


def restored_feed(snapshot: Snapshot, name: str) -> Feed:
    """Restore an exported feed to its original text format, falling back to the archive if that would be lossy."""
    archive_df = snapshot.read(name)
    if replay_format(archive_df, TEXT_FORMATS[name]) is Format.ARCHIVE:
        return archived_feed(snapshot, name)
    feed = Feed(scratch_path(snapshot.spark, name), TEXT_FORMATS[name])
    write_to_feed(archive_df, feed)
    return feed


def restored_feeds(snapshot: Snapshot, *names: str) -> list[Feed]:
    return run_in_parallel(
        snapshot.spark, *(partial(restored_feed, snapshot, name) for name in names)
    )

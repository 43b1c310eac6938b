"""Shared inputs and helpers for the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import corpus, reader_load
from shelfwise.sources.snapshot import Snapshot


def corpus_books(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the book corpus, keeping all columns."""
    return corpus.clean(Snapshot(spark, folder).read_spread("book_corpus"))


def classified_ratings(snapshot: Snapshot) -> DataFrame:
    """Classify each rating line by the load outcome it would have after the user feed is loaded."""
    user_ids = reader_load.user_ids_after(
        snapshot.read_spread("user_lines"), snapshot.read("users")
    )
    cleaned = reader_load.clean_ratings(snapshot.read_spread("rating_lines"))
    return reader_load.classify_ratings(cleaned, user_ids, snapshot.read("ratings"))


def rename_id_to_book_id(df: DataFrame) -> DataFrame:
    """Rename the generic ``id`` column in an operator's output to ``book_id``."""
    return df.withColumnRenamed("id", "book_id")

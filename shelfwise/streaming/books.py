"""Streaming jobs for the book feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.sparse import tfidf
from shelfwise.operators.sparse.search import top_matches
from shelfwise.plans import book_load, corpus, migration, saved_recommender
from shelfwise.session import checkpoint
from shelfwise.sources.catalog import Catalog
from shelfwise.streaming.runner import Stream, unapplied_lines


def load_books(stream: Stream) -> StreamingQuery:
    """Upsert each batch of complete files into the raw and typed tables. Late files never overwrite newer data."""
    warehouse = stream.warehouse

    def process_batch(lines_df: DataFrame, _: int) -> dict:
        validated = book_load.validate(lines_df)
        latest_lines_df = unapplied_lines(
            warehouse, "book_load", book_load.accepted(validated), *book_load.KEYS
        )
        changes = book_load.changed_rows(warehouse, validated, latest_lines_df)
        return {
            "upsert": changes
            | book_load.reports(stream.feed, validated)
            | {"applied_lines": latest_lines_df}
        }

    return stream.for_each_batch("book_load", process_batch)


def sync_catalog(stream: Stream) -> StreamingQuery:
    """Load each batch into the typed table and migrate it into the catalogue in a single commit.

    The first batch migrates the whole typed table. Later batches migrate only the affected books,
    which produces the same catalogue as a full migration.
    """
    warehouse = stream.warehouse

    def process_batch(lines_df: DataFrame, batch_id: int) -> dict:
        validated = book_load.validate(lines_df)
        latest_lines_df = unapplied_lines(
            warehouse, "catalog_sync", book_load.accepted(validated), "isbn"
        )
        updates_df = checkpoint(book_load.typed_winners(validated, latest_lines_df))
        records_df = warehouse.merged({"typed_books": updates_df})["typed_books"]
        if batch_id > 0:
            records_df = migration.get_affected_records(
                warehouse.read("typed_books"), records_df, updates_df
            )
        changes = migration.plan_changes(
            checkpoint(records_df), Catalog.from_tables(warehouse.read)
        )
        upserts = {
            "typed_books": updates_df,
            "books": changes.books,
            "applied_lines": latest_lines_df,
        }
        return {
            "upsert": upserts | book_load.reports(stream.feed, validated),
            "append": changes.additions(),
        }

    return stream.for_each_batch("catalog_sync", process_batch)


def daily_counters(stream: Stream) -> StreamingQuery:
    """Maintain load counters per landing date. State is one row per day, so late data is never dropped."""
    grouped_by_day = book_load.classify(stream.lines()).groupBy(
        to_date("landed_at").alias("landed_on")
    )
    counters_df = grouped_by_day.agg(*book_load.counters(col("status")))

    def process_batch(totals_df: DataFrame, _: int) -> dict:
        return {"replace": {"daily_book_counters": totals_df}}

    return stream.publish("daily_counters", counters_df, process_batch, "complete")


def match_new_books(stream: Stream, k: int = 5) -> StreamingQuery:
    """Append the ``k`` most similar corpus books for each incoming record to ``new_book_matches``.

    Uses the corpus saved to the warehouse by ``saved_recommender.fit``.
    """
    warehouse = stream.warehouse

    def process_batch(lines_df: DataFrame, _: int) -> dict:
        records_df = book_load.typed_records(book_load.valid_lines(lines_df))
        records_df = checkpoint(
            records_df.select("line_id", "isbn", "title", "subjects", "synopsis")
        )
        vectors_df = tfidf.vectors(
            corpus.record_term_counts(records_df, "line_id"),
            warehouse.read("vocabulary"),
        )
        matches_df = top_matches(vectors_df, saved_recommender.stock(warehouse), k)
        matches_df = matches_df.withColumnsRenamed(
            {"id": "line_id", "other_id": "book_id"}
        )
        return {
            "append": {
                "new_book_matches": matches_df.join(
                    records_df.select("line_id", "isbn"), "line_id"
                )
            }
        }

    return stream.for_each_batch("new_book_matches", process_batch)

"""Searches and reports over the catalogue and its ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import catalog_views, rating_stats, search
from shelfwise.sources.snapshot import Snapshot


def filter_by_json(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw JSON documents with a shelf mark, a hardcover binding, an ebook edition or the subject Fiction."""
    searches = {
        "has_shelf_mark": search.has_path("shelf_mark"),
        "hardcover": search.path_equals_string("binding", equals="Hardcover"),
        "has_ebook": search.has_path("related", "Ebook"),
        "fiction": search.path_array_contains("subjects", contains="Fiction"),
    }
    matches = search.search_documents(
        Snapshot(spark, folder).read_spread("raw_books"), searches
    )
    return matches.select("search", "raw_id", "isbn_key")


def filter_by_array(spark: SparkSession, folder: str) -> DataFrame:
    """Find typed records by subject (both Fiction and Mystery, or either Poetry or Travel) or placeholder author."""
    searches = {
        "all_subjects": search.has_all("subjects", ["Fiction", "Mystery"]),
        "any_subject": search.has_any("subjects", ["Poetry", "Travel"]),
        "any_author": search.has_any("authors", ["Anonymous", "Various"]),
    }
    return search.run_searches(
        Snapshot(spark, folder).read("typed_books"), searches
    ).select("search", "isbn", "title")


def catalog_book_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return a denormalised view of each book with its publisher, language, authors and subjects."""
    return catalog_views.book_view(Snapshot(spark, folder).catalog())


def build_book_document(spark: SparkSession, folder: str) -> DataFrame:
    """Build the recommender's input: one text document per catalogue book with a synopsis."""
    return catalog_views.book_documents(Snapshot(spark, folder).catalog())


def edition_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each book to a group of editions connected by related identifiers."""
    return catalog_views.edition_groups(Snapshot(spark, folder).catalog())


def rekey_ratings_isbn13(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratings that match a catalogue book, with that book's id and isbn13."""
    snapshot = Snapshot(spark, folder)
    return rating_stats.link_ratings(snapshot.read("ratings"), snapshot.read("books"))


def book_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reader count, score count and mean score for each book."""
    snapshot = Snapshot(spark, folder)
    return rating_stats.stats_by_book(snapshot.read("ratings"), snapshot.read("books"))


def rating_stats_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Compute book, reader and score counts and the mean score for each publisher, author and subject."""
    snapshot = Snapshot(spark, folder)
    return rating_stats.stats_by_name(snapshot.read("ratings"), snapshot.catalog())

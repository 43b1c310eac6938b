"""Test that distinct reader counts are computed with a bounded number of rows per task."""

from collections import Counter

import pytest

from shelfwise.operators import tiles
from shelfwise.plans import rating_stats
from shelfwise.sources.catalog import Catalog
from tests.support.stages import recorded_stages

READERS, ROWS_PER_TASK = 20_000, 1000


@pytest.fixture
def ratings(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_PROBES_PER_TASK", ROWS_PER_TASK)
    return spark.range(READERS).selectExpr(
        "id AS user_id", "stack(2, 'long', 4, 'short', 8) AS (isbn, book_rating)"
    )


@pytest.fixture
def books(spark):
    return spark.range(1, 2).selectExpr(
        "id AS book_id", "'long' AS isbn13", "'short' AS isbn10", "7L AS publisher_id"
    )


def rows_per_task(stages: list) -> float:
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


def test_stats_by_name_limits_rows_per_task(spark, ratings, books):
    names_df = spark.range(1).selectExpr(
        "stack(2, 7L, 'publisher', 'P', 8L, 'author', 'A') AS (name_id, kind, name)"
    )
    links_df = spark.range(1).selectExpr(
        "1L AS book_id", "8L AS name_id", "'author' AS kind"
    )
    with recorded_stages(spark) as stages:
        rows = rating_stats.stats_by_name(
            ratings, Catalog(books, names_df, links_df)
        ).collect()
    expected_stats = (1, READERS, 2 * READERS, 6.0)
    assert sorted(map(tuple, rows)) == [
        (7, "publisher", "P", *expected_stats),
        (8, "author", "A", *expected_stats),
    ]
    assert rows_per_task(stages) <= ROWS_PER_TASK


def test_stats_by_book_limits_rows_per_task(spark, ratings, books):
    with recorded_stages(spark) as stages:
        rows = rating_stats.stats_by_book(ratings, books).collect()
    assert list(map(tuple, rows)) == [(1, READERS, 2 * READERS, 6.0)]
    assert rows_per_task(stages) <= ROWS_PER_TASK


def test_link_ratings_limits_rows_per_task_with_skewed_join_key(
    spark, settings, ratings, books
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = (
        rating_stats.link_ratings(ratings, books)
        .selectExpr("book_id", "spark_partition_id() AS task")
        .collect()
    )
    assert [row.book_id for row in rows] == [1] * 2 * READERS
    assert max(Counter(row.task for row in rows).values()) <= 3 * ROWS_PER_TASK

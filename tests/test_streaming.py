"""Test streaming ingestion of landing files with late arrivals, restarts and batch replays, using synthetic data."""

import pytest
from pyspark.errors import StreamingQueryException
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming import books, readers
from shelfwise.streaming.runner import Stream
from tests.support.exports import collect_tuples


def run(job, warehouse: Warehouse, feed, **options) -> Warehouse:
    """Run ``job`` against a warehouse reopened from disk to simulate a process restart."""
    reopened = Warehouse(warehouse.spark, warehouse.root)
    job(Stream(reopened, feed, **options)).awaitTermination()
    return reopened


def run_until_before_commit(job, warehouse: Warehouse, feed) -> None:
    """Fail ``job`` after it publishes a batch but before the checkpoint commit, so the next run replays the batch."""
    original_publish = Warehouse.publish

    def publish_and_fail(self, **changes):
        original_publish(self, **changes)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Warehouse, "publish", publish_and_fail)
        run(job, warehouse, feed)


def test_late_book_file_does_not_overwrite_newer_record(warehouse, land):
    run(
        books.load_books,
        warehouse,
        land("books/books_2.jsonl", {"isbn": "A", "title": "New"}, "{"),
    )
    late_feed = land(
        "books/books_1.jsonl",
        {"isbn": "A", "title": "Old"},
        {"isbn": "B", "title": "Late"},
    )
    loaded = run(books.load_books, warehouse, late_feed)
    assert collect_tuples(loaded.read("typed_books"), "isbn", "title") == [
        ("A", "New"),
        ("B", "Late"),
    ]
    assert collect_tuples(loaded.read("raw_books"), "raw_id", "isbn_key") == [
        (1, "A"),
        (2, "B"),
    ]
    assert collect_tuples(loaded.read("book_quarantine"), "file_name", "line_no") == [
        ("books_2.jsonl", 2)
    ]


def test_book_falls_back_to_remaining_record_when_preferred_record_changes_isbn13(
    warehouse, land
):
    preferred = {"isbn": "A", "isbn13": "X", "title": "The longer title"}
    run(
        books.sync_catalog,
        warehouse,
        land(
            "books/1.jsonl", preferred, {"isbn": "B", "isbn13": "X", "title": "Short"}
        ),
    )
    synced = run(
        books.sync_catalog,
        warehouse,
        land("books/2.jsonl", preferred | {"isbn13": "Y"}),
    )
    expected = [(1, "X", "A", "Short"), (2, "Y", None, "The longer title")]
    assert (
        collect_tuples(synced.read("books"), "book_id", "isbn13", "isbn10", "title")
        == expected
    )


def test_user_upsert_keeps_latest_record_with_one_file_per_batch(warehouse, land):
    land("users/users_10.csv", "header", '1;"new\ntown";40')
    feed = land("users/users_9.csv", "header", "1;old town;39", "2;elsewhere;")
    users_df = run(readers.upsert_users, warehouse, feed, files_per_batch=1).read(
        "users"
    )
    assert collect_tuples(users_df, "user_id", "location", "age") == [
        (1, "new\ntown", 40),
        (2, "elsewhere", None),
    ]


def test_stream_rejects_file_name_without_sequence_number(warehouse, land):
    with pytest.raises(
        StreamingQueryException, match="No sequence number in the name of users.csv"
    ):
        run(readers.upsert_users, warehouse, land("users/users.csv", "header", "1;;"))


def test_ratings_batch_replay_is_idempotent(warehouse, land):
    readers.init_isbn_totals(
        run(
            readers.upsert_users, warehouse, land("users/1.csv", "header", "1;;", "2;;")
        )
    )
    run_until_before_commit(
        readers.insert_ratings,
        warehouse,
        land("ratings/1.csv", "header", "1;A;8", "1;A;2"),
    )
    loaded = run(
        readers.insert_ratings,
        warehouse,
        land("ratings/2.csv", "header", "1;A;3", "2;A;0", "3;A;1"),
    )
    assert collect_tuples(loaded.read("ratings"), "user_id", "book_rating") == [
        (1, 8),
        (2, 0),
    ]
    assert collect_tuples(loaded.read("isbn_totals")) == [("A", 2, 2, 1, 8)]
    assert collect_tuples(loaded.read("rating_batch_report")) == [
        (0, 2, 1, 1, 0),
        (1, 3, 1, 2, 0),
    ]


def test_daily_counters_preserve_state_across_batch_replay(warehouse, land):
    run_until_before_commit(
        books.daily_counters, warehouse, land("books/1.jsonl", {"isbn": "A"}, "")
    )
    counters_df = run(books.daily_counters, warehouse, land("books/2.jsonl", "{")).read(
        "daily_book_counters"
    )
    assert collect_tuples(counters_df.groupBy().sum()) == [(3, 1, 2, 1)]

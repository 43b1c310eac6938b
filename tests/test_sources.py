"""Test reading source files and publishing tables. The malformed files are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shelfwise.plans import maintenance
from shelfwise.schemas import BOOKS, FEED_LINES, STORED_TABLES, TABLES
from shelfwise.sources import warehouse as warehouse_module
from shelfwise.sources.feeds import Feed, Format
from shelfwise.sources.replay import can_round_trip_as_text
from shelfwise.sources.snapshot import Snapshot
from shelfwise.sources.warehouse import Warehouse
from tests.support.exports import collect_tuples


def read_ordered_rows(spark, feed: Feed, *columns: str) -> list:
    rows = feed.read(spark).orderBy("line_id").select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def test_reads_files_in_name_order_and_preserves_blank_lines(spark, land):
    land("books/b.jsonl", "third")
    feed = land("books/a.jsonl", "first\r", "")
    expected = [("a.jsonl", 1, "first"), ("a.jsonl", 2, ""), ("b.jsonl", 1, "third")]
    assert read_ordered_rows(spark, feed, "file_name", "line_no", "line") == expected


def test_only_undecodable_bytes_are_dropped(spark, land):
    valid_text = "é\N{REPLACEMENT CHARACTER}"
    assert read_ordered_rows(
        spark, land("books/a.jsonl", b"a\xff\xc3b" + valid_text.encode()), "line"
    ) == ["ab" + valid_text]


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "books.jsonl.gz").write_bytes(gzip.compress(b"one\ntwo"))
    assert read_ordered_rows(spark, Feed(str(tmp_path), Format.JSON_LINES), "line") == [
        "one",
        "two",
    ]


@pytest.mark.parametrize("text", ["plain", '"three\n""quoted""\nlines"'])
def test_preserves_record_order_across_input_splits(spark, land, settings, text):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    records = [f"{number};{text};1" for number in range(200)]
    assert read_ordered_rows(
        spark, land("users/a.csv", *records), "line_no", "line"
    ) == list(enumerate(records, 1))


def test_unbalanced_quotes_do_not_merge_lines(spark, land):
    records = ['1;5" disk;1', "2;b;1", '3;3" disk;1', '4;"never closed;1', "5;e;1"]
    assert read_ordered_rows(spark, land("users/a.csv", *records), "line") == records


def test_unbalanced_quote_does_not_corrupt_later_multiline_records(spark, land):
    records = [
        '1;5" disk;1',
        '2;"two\nlines";1',
        '3;"cut off',
        '4;"a\n\nb";"c\nd"',
        "5;e;1",
    ]
    assert read_ordered_rows(spark, land("users/a.csv", *records), "line") == records


@pytest.mark.parametrize("pattern", ["", "*/*.jsonl"])
def test_file_names_are_relative_paths_in_natural_sort_order(
    spark, land, tmp_path, pattern
):
    names = ["day 9/a+b.jsonl", "day 10/a+b.jsonl"]
    for name in names:
        land(f"my books/{name}", "{}")
    feed = Feed(str(tmp_path / "my books" / pattern), Format.JSON_LINES)
    assert read_ordered_rows(spark, feed, "file_name", "line_no") == [
        (name, 1) for name in names
    ]


def test_missing_feed_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        Feed(str(tmp_path / "nowhere"), Format.CSV).read(spark)


def test_archive_with_missing_lines_cannot_round_trip_as_text(snapshot):
    archive_df = snapshot.read("user_lines")
    assert can_round_trip_as_text(archive_df, Format.CSV)
    assert not can_round_trip_as_text(archive_df.filter("line_no != 2"), Format.CSV)


def languages(spark, *rows):
    return {"languages": spark.createDataFrame(rows, TABLES["languages"].schema)}


def test_publish_is_atomic_across_tables(spark, warehouse):
    warehouse.publish(replace=languages(spark, ("en", "English")))
    failing_df = spark.range(1).selectExpr(
        "id AS author_id", "CAST(raise_error('disk full') AS string) AS name"
    )
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.publish(
            replace=languages(spark, ("fr", "French")),
            append={"authors": failing_df},
            progress={"job": 1},
        )
    reopened = Warehouse(spark, warehouse.root)
    assert collect_tuples(reopened.read("languages")) == [("en", "English")]
    assert reopened.progress("job") is None and reopened.read("authors").isEmpty()


def test_concurrent_writer_fails_to_avoid_lost_update(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.publish(replace=languages(spark, ("en", "English")))
    with pytest.raises(FileExistsError):
        concurrent_writer.publish(replace=languages(spark, ("fr", "French")))


def test_reads_latest_upsert_before_and_after_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_UPSERTS", 2)
    warehouse.publish(replace=languages(spark, ("en", "0"), ("fr", "0")))
    initial_df = warehouse.read("languages")
    for version in "1234":
        warehouse.publish(upsert=languages(spark, ("en", version)))
        assert collect_tuples(warehouse.read("languages")) == [
            ("en", version),
            ("fr", "0"),
        ]
    assert collect_tuples(initial_df) == [("en", "0"), ("fr", "0")]


def test_appends_are_compacted_and_empty_writes_are_noops(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 3)
    for code in "abcdef":
        warehouse.publish(append=languages(spark, (code, None)))
    files_before = sorted(warehouse.read("languages").inputFiles())
    assert len({Path(file).parent for file in files_before}) <= 3
    assert collect_tuples(warehouse.read("languages"), "code") == [
        (code,) for code in "abcdef"
    ]
    warehouse.publish(append=languages(spark))
    warehouse.publish(upsert=languages(spark))
    assert sorted(warehouse.read("languages").inputFiles()) == files_before


def test_export_snapshot_preserves_stored_tables(spark, snapshot, tmp_path):
    exported_snapshot = Snapshot(spark, str(tmp_path))
    maintenance.export_snapshot(Warehouse.scratch(snapshot), exported_snapshot)
    for table in STORED_TABLES:
        assert collect_tuples(exported_snapshot.stored(table)) == collect_tuples(
            snapshot.stored(table)
        )
    ids = collect_tuples(exported_snapshot.read("catalog_names"), "name_id")
    assert len(set(ids) - {(None,)}) == len(ids)

"""End-to-end CLI tests, from file ingestion to report output, using synthetic records."""

import pytest

from shelfwise.cli import main
from shelfwise.queries import all_queries
from shelfwise.sources.warehouse import Warehouse
from tests.support.exports import overwrite_tables, collect_tuples


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["list-queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


@pytest.mark.usefixtures("spark")
def test_rejects_unknown_query():
    with pytest.raises(SystemExit, match="list-queries"):
        main(["query", "similar_films", "anywhere"])


def test_ingests_files_and_writes_report(spark, land, tmp_path):
    warehouse_path, export_path, report_path = (
        str(tmp_path / name) for name in ("warehouse", "export", "report")
    )
    feeds = [
        land(
            "books/b.jsonl",
            {"isbn": "A", "isbn13": "X", "title": "Only", "authors": "Al"},
        ),
        land("users/u.csv", "header", "1;;", "2;;"),
        land("ratings/r.csv", "header", "1;A;9", "2;X;6"),
    ]
    assert (
        main(
            [
                "refresh",
                warehouse_path,
                *(feed.path for feed in feeds),
                "--run-id",
                "first",
            ]
        )
        == 0
    )
    assert main(["export-tables", warehouse_path, export_path]) == 0
    assert (
        main(["query", "rating_stats_by_name", export_path, "--out", report_path]) == 0
    )
    assert collect_tuples(
        spark.read.parquet(report_path), "name", "n_readers", "mean_score"
    ) == [("Al", 2, 7.5)]


@pytest.mark.usefixtures("spark")
def test_rejected_file_sets_exit_code_without_blocking_other_files(
    land, tmp_path, capsys
):
    warehouse_path = str(tmp_path / "warehouse")
    users_file = land("users/u.csv", "header", "1;hometown;30")
    ratings_file = land("ratings/r.csv", "header", "1;A;8/10")
    assert (
        main(["append-readers", warehouse_path, users_file.path, ratings_file.path])
        == 1
    )
    assert main(["show", warehouse_path, "users"]) == 0
    assert "hometown" in capsys.readouterr().out


def test_user_with_ratings_cannot_be_deleted_but_can_be_erased(warehouse):
    overwrite_tables(
        warehouse,
        users=[{"user_id": n} for n in (1, 2, 3)],
        ratings=[{"user_id": 1, "isbn": "A"}],
    )
    assert main(["delete", warehouse.root, "users", "1", "2"]) == 1
    assert main(["erase", warehouse.root, "--users", "1"]) == 0
    assert main(["delete", warehouse.root, "users", "3"]) == 0
    reloaded_warehouse = Warehouse(warehouse.spark, warehouse.root)
    assert (
        collect_tuples(reloaded_warehouse.read("users"), "user_id") == [(2,)]
        and reloaded_warehouse.read("ratings").isEmpty()
    )

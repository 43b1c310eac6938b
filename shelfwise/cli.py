"""The command line: one subcommand for each job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfwise.plans import (
    book_load,
    bulk_load,
    deletes,
    flat_catalog,
    maintenance,
    migration,
    reader_load,
    saved_recommender,
)
from shelfwise.queries import all_queries
from shelfwise.schemas import REFERENCED_BY
from shelfwise.session import build_session, scratch_scope
from shelfwise.sources.feeds import Feed, Format
from shelfwise.sources.snapshot import Snapshot
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming import books, readers
from shelfwise.streaming.runner import Stream

MAX_DISPLAY_ROWS = 50

STREAMS = {
    "books": (books.load_books, Format.JSON_LINES),
    "catalog": (books.sync_catalog, Format.JSON_LINES),
    "book-counters": (books.daily_counters, Format.JSON_LINES),
    "similar-books": (books.match_new_books, Format.JSON_LINES),
    "users": (readers.upsert_users, Format.CSV),
    "ratings": (readers.insert_ratings, Format.CSV),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if an all-or-nothing load or delete was refused."""
    args = _build_parser().parse_args(argv)
    with nullcontext() if args.run is list_queries else scratch_scope(build_session()):
        return args.run(args) or 0


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _build_csv_feeds(args: argparse.Namespace) -> tuple[Feed, Feed]:
    return Feed(args.users, Format.CSV), Feed(args.ratings, Format.CSV)


def _show_rows(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _values_to_df(values: Sequence, column: str) -> DataFrame:
    return build_session().createDataFrame([(value,) for value in values], column)


def list_queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:26}{inspect.getdoc(function).splitlines()[0]}")


def query(args: argparse.Namespace) -> None:
    """Run a ready-made query on an export, and show its first rows or save them all."""
    queries = all_queries()
    if args.name not in queries:
        raise SystemExit(f"Unknown query {args.name!r}; see list-queries.")
    result = queries[args.name](build_session(), args.export)
    if args.out:
        result.write.parquet(args.out)
    else:
        _show_rows(result)


def reset(args: argparse.Namespace) -> None:
    """Empty one group of tables, or all, and create those that are missing."""
    maintenance.reset(_open_warehouse(args), args.group)


def import_tables(args: argparse.Namespace) -> None:
    """Replace the stored tables by those of an export."""
    warehouse = _open_warehouse(args)
    maintenance.import_snapshot(warehouse, Snapshot(warehouse.spark, args.export))


def export_tables(args: argparse.Namespace) -> None:
    """Write the stored tables into a new export, for the ready-made queries."""
    warehouse = _open_warehouse(args)
    maintenance.export_snapshot(warehouse, Snapshot(warehouse.spark, args.export))


def show(args: argparse.Namespace) -> None:
    """Show the first rows of a table."""
    warehouse = _open_warehouse(args)
    if args.table not in warehouse:
        raise SystemExit(
            f"No table {args.table!r} has been written to {args.warehouse}."
        )
    _show_rows(warehouse.read(args.table))


def load_books(args: argparse.Namespace) -> None:
    """Upsert JSON Lines files into the raw and typed book tables."""
    _show_rows(
        book_load.load_books(
            _open_warehouse(args),
            Feed(args.books, Format.JSON_LINES),
            args.error_budget,
        )
    )


def migrate(args: argparse.Namespace) -> None:
    """Migrate the typed books into the normalised catalogue."""
    migration.migrate(_open_warehouse(args))


def load_readers(args: argparse.Namespace) -> None:
    """Clean and load CSV files of users and ratings."""
    _show_rows(
        reader_load.load_users_and_ratings(
            _open_warehouse(args), *_build_csv_feeds(args)
        )
    )


def append_readers(args: argparse.Namespace) -> int:
    """Append clean CSV files of users and ratings, each file wholly or not at all."""
    verdicts = bulk_load.append_clean_files(
        _open_warehouse(args), *_build_csv_feeds(args)
    )
    _show_rows(verdicts.orderBy("accepted"))
    return int(not verdicts.filter("NOT accepted").isEmpty())


def append_books(args: argparse.Namespace) -> int:
    """Append clean CSV files of catalogue books, all or nothing."""
    violations = bulk_load.append_books_csv(
        _open_warehouse(args), args.books, args.check_references
    )
    _show_rows(violations)
    return int(not violations.isEmpty())


def import_csv(args: argparse.Namespace) -> int:
    """Append CSV deliveries of books, users and ratings, each wholly or not at all, checking all references."""
    verdicts = bulk_load.import_deliveries(
        _open_warehouse(args), args.books, args.users, args.ratings
    )
    _show_rows(verdicts.orderBy("n_loaded"))
    return int(not verdicts.filter("n_loaded = 0").isEmpty())


def erase(args: argparse.Namespace) -> None:
    """Erase users with all their ratings, and withdraw books from the flat design with theirs."""
    users = _values_to_df(args.users, "user_id bigint") if args.users else None
    deletes.erase(
        _open_warehouse(args),
        users,
        _values_to_df(args.isbn13, "isbn13 string") if args.isbn13 else None,
    )


def withdraw(args: argparse.Namespace) -> None:
    """Withdraw books from the normalised catalogue with their links."""
    deletes.delete_books_with_links(
        _open_warehouse(args), col("isbn13").isin(args.isbn13)
    )


def delete(args: argparse.Namespace) -> int:
    """Delete rows by their keys, unless anything refers to any one of them."""
    key_type = "string" if args.table == "languages" else "bigint"
    keys = _values_to_df(args.keys, "key string").select(col("key").cast(key_type))
    outcome = deletes.delete_unless_referenced(
        _open_warehouse(args), {args.table: deletes.Request(args.table, keys)}
    )
    _show_rows(outcome.orderBy(desc("n_references")))
    return int(not outcome.filter("NOT deleted").isEmpty())


def build_flat(args: argparse.Namespace) -> None:
    """Build the flat book and rating tables."""
    flat_catalog.build(_open_warehouse(args))


def refresh(args: argparse.Namespace) -> None:
    """Load books, migrate, and load readers. The same run id resumes a stopped run."""
    feeds = maintenance.Feeds(
        Feed(args.books, Format.JSON_LINES), *_build_csv_feeds(args)
    )
    print(
        "Steps run:",
        ", ".join(maintenance.refresh(_open_warehouse(args), feeds, args.run_id))
        or "none",
    )


def fit_corpus(args: argparse.Namespace) -> None:
    """Save the vocabulary and vectors of an export's corpus, for recommend and the stream similar-books."""
    warehouse = _open_warehouse(args)
    saved_recommender.fit(
        warehouse, Snapshot(warehouse.spark, args.export).read_spread("book_corpus")
    )


def recommend(args: argparse.Namespace) -> None:
    """Show the books that the fitted corpus suggests for some ISBNs and users."""
    asked = [
        *(("book", isbn) for isbn in args.isbns),
        *(("user", user) for user in args.users),
    ]
    requests = build_session().createDataFrame(asked, "kind string, request string")
    _show_rows(
        saved_recommender.answer(_open_warehouse(args), requests, args.count).orderBy(
            "kind", "request", "rank"
        )
    )


def stream(args: argparse.Namespace) -> None:
    """Work off the files that have landed in a folder since the last run, or keep watching it."""
    job, file_format = STREAMS[args.job]
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job(
        Stream(
            _open_warehouse(args),
            Feed(args.folder, file_format),
            args.files_per_batch,
            trigger,
        )
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Load, recommend and cluster books on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        return added

    command(list_queries)
    command(query, "name", "export").add_argument(
        "--out", help="a new folder for the result, as Parquet"
    )
    command(reset, "warehouse").add_argument(
        "--group", choices=maintenance.TABLE_GROUPS
    )
    command(import_tables, "warehouse", "export")
    command(export_tables, "warehouse", "export")
    command(show, "warehouse", "table")
    command(load_books, "warehouse", "books").add_argument(
        "--error-budget",
        type=int,
        default=book_load.ERROR_BUDGET,
        help="the number of errors that stops a file",
    )
    command(migrate, "warehouse")
    command(load_readers, "warehouse", "users", "ratings")
    command(append_readers, "warehouse", "users", "ratings")
    command(append_books, "warehouse", "books").add_argument(
        "--check-references",
        action="store_true",
        help="refuse books whose publisher or language is not stored",
    )
    command(import_csv, "warehouse", "books", "users", "ratings")
    erasing = command(erase, "warehouse")
    erasing.add_argument("--users", nargs="+", type=int, metavar="USER_ID")
    erasing.add_argument("--isbn13", nargs="+")
    command(withdraw, "warehouse").add_argument("isbn13", nargs="+")
    deleting = command(delete, "warehouse")
    deleting.add_argument("table", choices=REFERENCED_BY)
    deleting.add_argument("keys", nargs="+", help="language codes, or ids")
    command(build_flat, "warehouse")
    command(refresh, "warehouse", "books", "users", "ratings").add_argument(
        "--run-id", required=True
    )
    command(fit_corpus, "warehouse", "export")
    asking = command(recommend, "warehouse")
    asking.add_argument("--isbns", nargs="+", default=[], metavar="ISBN")
    asking.add_argument("--users", nargs="+", default=[], metavar="USER_ID")
    asking.add_argument(
        "--count", type=int, default=5, help="the number of books for each"
    )
    streaming = command(stream, "warehouse", "folder")
    streaming.add_argument("--job", choices=STREAMS, required=True)
    streaming.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "5 minutes"',
    )
    streaming.add_argument("--files-per-batch", type=int)
    return parser

"""Helpers for reading and writing table exports as Python rows and for comparing query results."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shelfwise.queries import sql
from shelfwise.schemas import RELATED, TABLES
from shelfwise.sources.snapshot import EXPORTED_TABLES
from shelfwise.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(28,10)": pa.decimal128(28, 10),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
    RELATED: pa.list_(pa.struct({"rel_type": pa.string(), "rel_value": pa.string()})),
}


@dataclass(frozen=True)
class Export:
    folder: Path

    @cache
    def __getitem__(self, table: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def sql(self, name: str) -> list[dict]:
        """Run the named SQL statement in DuckDB and return its rows."""
        with duckdb.connect() as connection:
            for table in EXPORTED_TABLES:
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{self.folder}/{table}.parquet'"
                )
            cursor = connection.execute(sql.build_statement(name))
            columns = [column[0] for column in cursor.description]
            return [dict(zip(columns, row)) for row in cursor.fetchall()]

    def changed(self, output_dir: Path, **tables: list[dict]) -> Export:
        """Write a copy of this export to ``output_dir``, replacing the given tables."""
        return write_export(
            output_dir, {table: self[table] for table in EXPORTED_TABLES} | tables
        )


def write_export(output_dir: Path, tables: dict[str, list[dict]]) -> Export:
    """Write the tables as Parquet. Missing columns are null and missing tables are empty."""
    for table, ddl in EXPORTED_TABLES.items():
        schema = pa.schema(
            {
                name: _ARROW_TYPES[data_type]
                for name, data_type in re.findall(r"(\w+) (\S+?)(?:, |$)", ddl)
            }
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(table, []), schema),
            output_dir / f"{table}.parquet",
        )
    return Export(output_dir)


def overwrite_tables(warehouse: Warehouse, **tables: list[dict]) -> None:
    """Overwrite warehouse tables with the given rows. Missing columns are null."""
    dfs = {
        name: warehouse.spark.createDataFrame(rows, TABLES[name].schema)
        for name, rows in tables.items()
    }
    warehouse.publish(replace=dfs)


def parametrize_queries(*queries: Callable):
    """Parametrize a test over queries. The ``result`` fixture provides each query's rows."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def collect_concurrently(
    cases: dict[str, Callable[[], DataFrame]],
) -> dict[str, Future]:
    """Collect DataFrames concurrently and return futures, since jobs on small inputs mostly sit idle."""
    pool = ThreadPoolExecutor(6)
    return {
        name: pool.submit(lambda build_df=build_df: collect_dicts(build_df()))
        for name, build_df in cases.items()
    }


def select_columns(rows, *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows and column order match, ignoring row order. Floats use a 1e-9 tolerance."""

    def sort_key(row: dict) -> str:
        return str([value for value in row.values() if not isinstance(value, float)])

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

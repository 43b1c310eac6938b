"""Upserts into keyed tables and surrogate id assignment for new keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from shelfwise.operators.ranking import add_row_numbers
from shelfwise.session import run_in_parallel


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``source`` upserted, replacing the entire row when a key matches."""
    return (
        target.join(source.select(*key), list(key), "left_anti")
        .unionByName(source)
        .select(*target.columns)
    )


def find_changed_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ``source`` rows with no identical row in ``target``. Only digests of target rows are transferred."""
    digest = unhex(sha2(to_json(struct(*target.columns)), 256)).alias("_digest")
    return (
        source.select("*", digest)
        .join(target.select(digest), "_digest", "left_anti")
        .drop("_digest")
    )


def index_latest_lines(
    lines: DataFrame, keys: Sequence[str], order_column: str = "line_id"
) -> DataFrame:
    """Return ``key_name, key, line_id, written`` of the latest line by ``order_column`` for each value of each key.

    Only the keys are shuffled, not whole lines, and hot keys are reduced by map-side aggregation first.
    """
    key_values = create_map(
        *(column for key in keys for column in (lit(key), col(key).cast("string")))
    )
    return (
        lines.select(
            explode(key_values).alias("key_name", "key"),
            "line_id",
            col(order_column).alias("written"),
        )
        .groupBy("key_name", "key")
        .agg(
            max_by("line_id", "written").alias("line_id"),
            F.max("written").alias("written"),
        )
    )


def select_latest_lines(
    lines: DataFrame, latest_index: DataFrame, key: str
) -> DataFrame:
    """Return the ``lines`` that :func:`index_latest_lines` lists for ``key``."""
    return lines.join(
        latest_index.filter(col("key_name") == key).select("line_id"),
        "line_id",
        "left_semi",
    )


def assign_ids(
    new_df: DataFrame, key: Sequence[str], id_column: str, existing_df: DataFrame
) -> DataFrame:
    """Assign consecutive ids to ``new_df`` in key order, starting after the maximum id in ``existing_df``."""
    max_id, numbered = run_in_parallel(
        new_df.sparkSession,
        lambda: existing_df.agg(F.max(id_column)).first()[0],
        lambda: add_row_numbers(new_df, key, id_column),
    )
    return numbered.withColumn(id_column, col(id_column) + (max_id or 0))

"""DataFrame helpers for size-based broadcast joins, bounded sampling and lookups without column name collisions."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from shelfwise.operators.joins import broadcast_if_small
from shelfwise.session import checkpoint_with_metrics

_ROW_BYTES = 64


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def prepare_join_side(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Checkpoint ``df`` and estimate its size, so that joins broadcast it if it is small and shuffle it otherwise.

    ``payload_bytes`` is the size of a row's strings and arrays, if it has any.
    """
    row_bytes = (
        lit(_ROW_BYTES)
        if payload_bytes is None
        else coalesce(payload_bytes, lit(0)) + _ROW_BYTES
    )
    checkpointed, metrics = checkpoint_with_metrics(df, size=F.sum(row_bytes))
    return broadcast_if_small(checkpointed, metrics["size"] or 0, row_bytes=1)


def sample_by_hash(
    df: DataFrame, n_rows: int, sample_size: int, *key_columns: str
) -> DataFrame:
    """Return the ``sample_size`` rows, out of ``n_rows``, with the lowest hash of the unique key ``key_columns``.

    A pre-filter keeps only about twice that many rows, so the final top-k does not grow with the partition count.
    """
    key_hash = xxhash64(*key_columns)
    fraction = (2 * sample_size + 100) / max(n_rows, 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(sample_size)
    )


def add_lookup_column(
    df: DataFrame, name: str, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add column ``name`` to ``df`` with the value looked up by ``join_key``, or null if there is no match.

    ``lookup_df`` must have two columns: a unique key and a value.
    """
    key_column = unique_column_name(df, "key")
    value_column = unique_column_name(df, "value")
    joined = df.join(
        lookup_df.toDF(key_column, value_column), join_key == col(key_column), "left"
    )
    return joined.withColumn(name, col(value_column)).drop(key_column, value_column)

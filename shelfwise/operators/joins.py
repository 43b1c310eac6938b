"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfwise.session import checkpoint_with_count

BROADCAST_BYTES = 64 * 2**20

_BROADCASTS_PER_LOOP = 64
_BUCKETS_PER_TASK = 64
_SLICES_PER_TASK = 8


def lookup(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to ``lookup_df``, which has none.

    Adaptive query execution splits a skewed partition only if both sides are shuffled solely for this join.
    It skips the split when ``lookup_df`` was just aggregated by the join key, or the result is about to be.
    Adding a hash of the key to the join keys gives the join its own partitioning, so the split
    always applies. A side that turns out to be small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    joined = skewed_df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def balanced_lookup(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, rows: int, n_tasks: int
) -> DataFrame:
    """Run an inner :func:`lookup` that spreads the ``rows`` of ``skewed_df`` evenly over at least ``n_tasks`` tasks.

    Rows are counted per hash bucket of the key. Hot buckets are salted, and their ``lookup_df`` rows are replicated
    for each salt. A task holds only its partition of ``lookup_df`` in memory and streams ``skewed_df`` unsorted.
    """
    if n_tasks <= int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return lookup(skewed_df, lookup_df, key)
    bucket = pmod(xxhash64(key), lit(n_tasks * _BUCKETS_PER_TASK)).alias("_bucket")
    required_salts = ceil(count("*") / max(rows / n_tasks / _SLICES_PER_TASK, 1)).alias(
        "_slices"
    )
    hot_buckets = broadcast_if_small(
        *checkpoint_with_count(
            skewed_df.groupBy(bucket).agg(required_salts).filter("_slices > 1")
        )
    )
    n_salts = coalesce("_slices", lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.select("*", bucket).join(hot_buckets, "_bucket", "left")
        return bucketed.select(*df.columns, salt.alias("_slice")).repartition(
            n_tasks, key, "_slice"
        )

    replicated = salt_and_repartition(
        lookup_df, explode(sequence(lit(0), n_salts - 1))
    ).hint("shuffle_hash")
    return (
        salt_and_repartition(skewed_df, pmod(xxhash64(*skewed_df.columns), n_salts))
        .join(replicated, [key, "_slice"])
        .drop("_slice")
    )


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``target`` whose key appears in ``batch``.

    An outer join to a large table always shuffles that table. With this prefilter it is only
    scanned, provided Spark considers the batch keys small enough to broadcast.
    """
    return target.join(batch.select(*key).distinct(), list(key), "left_semi")


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int = 64) -> DataFrame:
    """Hint a broadcast join if ``df`` is small given its row count ``rows``, or a sort-merge join otherwise."""
    return broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df.hint("merge")


def broadcast_if_tiny(df: DataFrame, rows: int) -> DataFrame:
    """Apply a stricter :func:`broadcast_if_small` for joins in a loop, whose broadcasts accumulate on the driver."""
    return broadcast_if_small(df, rows * _BROADCASTS_PER_LOOP)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[object, DataFrame], label: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label`` column that identifies each row's source."""
    return union_all(
        *(df.select(lit(name).alias(label), "*") for name, df in dfs.items())
    )

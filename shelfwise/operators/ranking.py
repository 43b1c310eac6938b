"""Top-k per group and consecutive row numbering, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from shelfwise.session import checkpoint_with_metrics

DECIMALS = 6

_NUM_SALTS = 1024
_ROW_BITS = 33


def round_for_comparison(value: Column | str) -> Column:
    """Round a score or distance so that floating-point summation order does not affect ranking."""
    return F.round(value, DECIMALS)


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in the ``rank`` column.

    Spark's window group limit optimization keeps ``k`` rows per group in each task before the shuffle.
    If ``k`` exceeds its threshold, the groups are salted and limited per salt bucket first.
    """

    def limit_per_group(input_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        return input_df.withColumn(
            rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        ).filter(col(rank) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, [*group_by, pmod(xxhash64(*df.columns), lit(_NUM_SALTS))]
        )
    return limit_per_group(df, group_by)


def best_k(
    df: DataFrame, group_by: Sequence[str], score_col: str, tiebreak_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by rounded ``score_col``, breaking ties by ascending ``tiebreak_col``."""
    return top_k(
        df, group_by, [round_for_comparison(score_col).desc(), tiebreak_col], k
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the first row in sort order."""
    return top_k(df, key_cols, order_by, 1, rank="_rank").drop("_rank")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at ``after + 1``.

    The sort is distributed; only one row count per partition is collected to the driver.
    """
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sorted_df, metrics = checkpoint_with_metrics(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id()),
        last_partition=F.max(partition_id),
    )
    row_counts = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if metrics["last_partition"]
        else {}
    )
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    offset_array = expr("array(" + ", ".join(f"{offset}L" for offset in offsets) + ")")
    return sorted_df.withColumn(
        output_col, get(offset_array, partition_id) + col(output_col) % (1 << _ROW_BITS)
    )

"""Min-max scaling and z-score standardization of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, when

from shelfwise.session import checkpoint_with_metrics

_STATISTICS = {"min": F.min, "max": F.max, "mean": avg, "deviation": stddev_samp}


def scale(df: DataFrame, key_col: str, columns: Mapping[str, str]) -> DataFrame:
    """Return ``key_col`` plus ``<prefix>_minmax`` and ``<prefix>_z`` for each prefix and source column in ``columns``.

    Null, NaN and infinite values become null and are excluded from the statistics. Constant columns scale to 0.
    """
    double_cols = {
        prefix: col(column).cast("double") for prefix, column in columns.items()
    }
    finite_df = df.select(
        key_col,
        *(
            when(F.abs(x) < float("inf"), x).alias(prefix)
            for prefix, x in double_cols.items()
        ),
    )
    agg_exprs = {
        f"{prefix}_{name}": agg_fn(prefix)
        for prefix in columns
        for name, agg_fn in _STATISTICS.items()
    }
    finite_df, stats = checkpoint_with_metrics(finite_df, **agg_exprs)

    scaled_cols = {}
    for prefix in columns:
        min_val, max_val, mean, stddev = (
            stats[f"{prefix}_{name}"] for name in _STATISTICS
        )
        value = col(prefix)
        scaled_cols[f"{prefix}_minmax"] = (
            value - value
            if min_val == max_val
            else (value - min_val) / (max_val - min_val)
        )
        scaled_cols[f"{prefix}_z"] = (
            value - value if min_val == max_val else (value - mean) / stddev
        )
    return finite_df.withColumns(scaled_cols).select(key_col, *scaled_cols)

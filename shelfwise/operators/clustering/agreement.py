"""Agreement metrics for two clusterings of the same points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, when


def build_contingency_table(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return ``first_id, second_id, n_points`` from two ``id, cluster_id`` tables. Null counts as its own label."""
    first = first.selectExpr("id", "cluster_id AS first_id")
    second = second.selectExpr("id", "cluster_id AS second_id")
    return (
        first.join(second, "id")
        .groupBy("first_id", "second_id")
        .agg(count("*").alias("n_points"))
    )


def adjusted_rand(contingency: DataFrame) -> DataFrame:
    """Return one row with the pair counts and adjusted Rand index (Hubert and Arabie 1985) of a contingency table.

    Pairs are counted from group sizes, never materialised. ``n_noise`` counts null labels in the first clustering.
    """
    totals = contingency.cube("first_id", "second_id").agg(
        grouping_id().alias("margin"), F.sum("n_points").alias("n")
    )
    pair_count_expr = "if(n % 2 = 0, n DIV 2 * (n - 1), n DIV 2 * n)"
    metrics = {
        "n_points": ("n", "margin = 3"),
        "n_noise": ("n", "margin = 1 AND first_id IS NULL"),
        "pairs_first": (pair_count_expr, "margin = 1"),
        "pairs_second": (pair_count_expr, "margin = 2"),
        "pairs_both": (pair_count_expr, "margin = 0"),
        "pairs_all": (pair_count_expr, "margin = 3"),
    }
    counts = totals.selectExpr(
        *(
            f"coalesce(sum({expr}) FILTER (WHERE {cond}), 0) AS {name}"
            for name, (expr, cond) in metrics.items()
        )
    )
    expected = F.expr("pairs_first * (pairs_second / pairs_all)")
    ari = (col("pairs_both") - expected) / (
        F.expr("pairs_first / 2 + pairs_second / 2") - expected
    )
    # The index is 0 / 0 exactly when both clusterings are a single cluster, or both contain only singletons.
    is_trivial = F.expr("pairs_first = pairs_second AND pairs_first IN (0, pairs_all)")
    return counts.withColumn(
        "adjusted_rand", when(is_trivial, 1.0).otherwise(ari)
    ).drop("pairs_all")

"""Parameter sweep reports for tuning clustering. Every parameter combination gets a row, even for empty input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, posexplode

from shelfwise.operators.clustering import dbscan, kmeans, neighborhoods

_POINT_TYPES = ("core", "border", "noise")


def dbscan_sweep(
    points: DataFrame, eps: Sequence[float], min_samples: Sequence[int]
) -> DataFrame:
    """Return the cluster count, point counts by type and largest cluster size for each ``eps, min_samples`` pair."""
    labels = dbscan.clusters(
        neighborhoods.find_euclidean_neighborhoods(points, eps, max(min_samples)),
        min_samples,
    )
    param_columns = ["eps_no", "min_samples"]
    metrics = (
        labels.groupBy(*param_columns, "cluster_id")
        .agg(
            *(
                count_if(col("point_type") == point_type).alias(point_type)
                for point_type in _POINT_TYPES
            )
        )
        .groupBy(*param_columns)
        .agg(
            count("cluster_id").alias("n_clusters"),
            *(
                F.sum(point_type).alias(f"n_{point_type}")
                for point_type in _POINT_TYPES
            ),
            expr("max(core + border)").alias("largest_cluster"),
        )
    )
    param_grid = (
        points.sparkSession.range(1)
        .select(posexplode(lit(list(eps))).alias("eps_no", "eps"))
        .withColumn("min_samples", explode(lit(list(min_samples))))
    )
    return (
        param_grid.join(metrics, param_columns, "left")
        .fillna(0)
        .select("eps", *metrics.columns[1:])
    )


def kmeans_sweep(points: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Return the cluster count, sum of squared errors and smallest and largest cluster sizes for each ``k``."""
    metrics = (
        kmeans.kmeans(points, k_values)
        .groupBy("k", "cluster_id")
        .agg(count("*").alias("size"), expr("sum(distance * distance)").alias("error"))
        .groupBy("k")
        .agg(
            count("*").alias("n_clusters"),
            F.sum("error").alias("sse"),
            F.min("size").alias("smallest_cluster"),
            F.max("size").alias("largest_cluster"),
        )
    )
    param_grid = points.sparkSession.range(1).select(
        explode(lit(list(k_values))).alias("k")
    )
    return param_grid.join(metrics, "k", "left").fillna(0)

"""Silhouette scores (Rousseeuw 1987) using squared Euclidean distance, without pairwise point comparisons.

A point's mean squared distance to a cluster equals its squared distance to the centroid plus the cluster's
variance. Appending the standard deviation as an extra coordinate represents each cluster as a single point, so
finding the nearest other cluster is a nearest-neighbour search, regardless of the number of clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    expr,
    get,
    greatest,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shelfwise.operators.arrays import ROUNDING_TOLERANCE
from shelfwise.operators.dense.pivot_tree import PivotTree
from shelfwise.operators.dense.points import Sites
from shelfwise.operators.dense.search import (
    compute_site_core_distances,
    find_sites_within,
)
from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import first_per_key, round_for_comparison, top_k
from shelfwise.session import checkpoint


def silhouettes(
    labelled: DataFrame, dimensions: int, capacity: int | None = None
) -> DataFrame:
    """Return ``id, cluster_id, nearest_cluster_id, silhouette`` for points with columns ``id, vector, cluster_id``.

    The last two columns are null if there is only one cluster. Otherwise a point scores 0 if its cluster is a
    singleton, or if it coincides with both its own and the nearest other cluster. Ties go to the lowest cluster id.
    """
    labelled = checkpoint(
        labelled.selectExpr("id", "vector", "bigint(cluster_id) AS cluster_id")
    )
    coordinates = [get("vector", axis) for axis in range(dimensions)]
    augmented_centre = array(
        *map(avg, coordinates), sqrt(sum(map(var_pop, coordinates)))
    )
    clusters = checkpoint(
        labelled.groupBy("cluster_id").agg(
            augmented_centre.alias("centre"), count("*").alias("size")
        )
    )
    sites = Sites.of(clusters.selectExpr("cluster_id AS id", "centre AS vector"))
    tree = PivotTree.of(sites, capacity)
    members = checkpoint(sites.members())
    separations = lookup(
        members, compute_site_core_distances(tree, 2), "id"
    ).selectExpr("member AS cluster_id", "core AS gap")
    points = checkpoint(
        lookup(labelled, clusters.join(separations, "cluster_id"), "cluster_id")
        .withColumn("vector", array_append("vector", 0.0))
        .withColumn(
            "own",
            expr(
                "aggregate(zip_with(vector, centre, (x, y) -> pow(x - y, 2)), 0D, (a, b) -> a + b)"
            ),
        )
        .drop("centre")
    )
    candidates = top_k(members, ["id"], ["member"], 2).selectExpr(
        "id AS other_id", "member AS nearest_cluster_id"
    )

    def find_nearest_other_cluster(queries: DataFrame, k: int | None) -> DataFrame:
        matches = lookup(
            find_sites_within(tree, queries.select("id", "vector", "radius"), k),
            candidates,
            "other_id",
        )
        other_clusters = matches.join(points.select("id", "cluster_id"), "id").filter(
            "nearest_cluster_id != cluster_id"
        )
        other_clusters = other_clusters.selectExpr(
            "id", "nearest_cluster_id", "distance * distance AS other"
        )
        return first_per_key(
            other_clusters, ["id"], round_for_comparison("other"), "nearest_cluster_id"
        )

    # Bound the first search by the triangle inequality via the point's own cluster.
    # The second search includes all clusters that tie after rounding.
    initial_matches = find_nearest_other_cluster(
        points.filter("gap IS NOT NULL").withColumn(
            "radius", sqrt("own") + col("gap") + ROUNDING_TOLERANCE
        ),
        2,
    )
    widened_queries = points.join(initial_matches, "id").withColumn(
        "radius", sqrt(col("other") + ROUNDING_TOLERANCE) + ROUNDING_TOLERANCE
    )
    nearest = find_nearest_other_cluster(checkpoint(widened_queries), None)
    intra_dist = try_divide(col("own") * col("size"), col("size") - 1)
    inter_dist = col("other")
    max_dist = greatest(intra_dist, inter_dist)
    score = when(
        (col("size") == 1) | (round_for_comparison(max_dist) == 0), 0.0
    ).otherwise((inter_dist - intra_dist) / max_dist)
    joined = points.join(nearest, "id", "left")
    return joined.select(
        "id",
        "cluster_id",
        "nearest_cluster_id",
        when(inter_dist.isNotNull(), score).alias("silhouette"),
    )

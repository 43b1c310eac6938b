"""HDBSCAN (Campello et al. 2013): select the most stable clusters from the full density hierarchy.

The minimum spanning tree under mutual reachability distance yields a dendrogram. Each path along which a
cluster only loses small groups is condensed into one node, whose stability is summed over the path. The optimal
set of these nodes is selected by tree contraction. Every step is a join, an aggregation or a bounded-size
task, and the number of steps is logarithmic in the number of points, regardless of the hierarchy's depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfwise.operators.clustering.dendrogram import EDGES_PER_PIECE, build_dendrogram
from shelfwise.operators.clustering.spanning_tree import build_spanning_tree
from shelfwise.operators.components import connected_components
from shelfwise.operators.dense.pivot_tree import PivotTree
from shelfwise.operators.dense.points import Sites, expand_to_members
from shelfwise.operators.dense.search import compute_site_core_distances
from shelfwise.operators.joins import broadcast_if_tiny, lookup
from shelfwise.operators.ranking import DECIMALS, round_for_comparison
from shelfwise.session import checkpoint, checkpoint_with_metrics

_MIN_DISTANCE = 10.0**-DECIMALS


def hdbscan(
    points: DataFrame,
    min_samples: int,
    min_cluster_size: int,
    capacity: int | None = None,
    edges_per_piece: int = EDGES_PER_PIECE,
) -> DataFrame:
    """Return ``id, cluster_id`` for every point. ``cluster_id`` is the lowest id in the cluster, or null for noise."""
    sites = Sites.of(points)
    tree = PivotTree.of(sites, capacity)
    points_with_core, metrics = checkpoint_with_metrics(
        tree.points.join(
            compute_site_core_distances(tree, min_samples).hint("merge"), "id"
        ),
        cores=count("core"),
    )
    if metrics["cores"] < 2:
        return points.select("id", lit(None).cast("bigint").alias("cluster_id"))

    # A point with enough duplicates is a cluster on its own, represented by a self-loop at its core distance.
    self_loops = points_with_core.filter(col("mass") >= min_cluster_size).selectExpr(
        "id", "id AS other_id", "core AS distance"
    )
    edges = build_spanning_tree(tree.over(points_with_core)).unionByName(self_loops)
    edges = edges.withColumn(
        "distance", greatest(round_for_comparison("distance"), lit(_MIN_DISTANCE))
    )
    nodes, leaves = build_dendrogram(
        edges, points_with_core.select("id", "mass"), edges_per_piece
    )

    # Collapse consecutive merges at the same distance into a single node.
    nodes, leaves = _contract_tree(
        nodes, leaves, sites.count, col("formed") == col("ends")
    )
    is_large = col("size") >= min_cluster_size
    split_flags = (
        nodes.filter(is_large)
        .groupBy("parent")
        .count()
        .selectExpr("parent", "count > 1 AS forks")
    )
    split_flags = broadcast_if_tiny(split_flags, sites.count)
    stability = when(is_large, col("size") / col("formed") - col("size") / col("ends"))
    nodes = checkpoint(
        lookup(nodes, split_flags, "parent", "left").withColumn("stability", stability)
    )
    clusters, leaves = _contract_tree(
        nodes, leaves, sites.count, ~(is_large & col("forks")), "stability"
    )

    labelled = checkpoint(
        lookup(
            leaves,
            _select_subtrees(clusters).toDF("parent", "subtree"),
            "parent",
            "left",
        )
    )
    cluster_ids = (
        labelled.dropna().groupBy("subtree").agg(F.min("id").alias("cluster_id"))
    )
    return expand_to_members(
        lookup(labelled, cluster_ids, "subtree", "left").select("id", "cluster_id"),
        sites.members(),
    )


def _find_tree_components(nodes: DataFrame) -> DataFrame:
    return connected_components(nodes.selectExpr("id", "parent AS other_id"))


def _contract_tree(
    nodes: DataFrame,
    leaves: DataFrame,
    n_leaves: int,
    should_merge: Column,
    *sum_columns: str,
) -> tuple[DataFrame, DataFrame]:
    """Merge the nodes matching ``should_merge`` into their parents.

    Each merged component sums ``sum_columns`` and takes the remaining attributes from its topmost node.
    """
    should_merge = (should_merge & isnotnull("parent")).eqNullSafe(True)
    components = _find_tree_components(nodes.filter(should_merge))

    def remap_ids(df: DataFrame, column: str) -> DataFrame:
        joined = lookup(
            df,
            broadcast_if_tiny(components.toDF(column, "piece"), n_leaves),
            column,
            "left",
        )
        return joined.withColumn(column, coalesce("piece", column)).drop("piece")

    aggregations = (
        (
            F.sum(name)
            if name in sum_columns
            else F.max(when(~should_merge, col(name)))
        ).alias(name)
        for name in nodes.columns
        if name != "id"
    )
    return checkpoint(
        remap_ids(remap_ids(nodes, "id").groupBy("id").agg(*aggregations), "parent")
    ), remap_ids(leaves, "parent")


def _select_subtrees(clusters: DataFrame) -> DataFrame:
    """Return ``id, subtree`` for the selected clusters and their descendants.

    A non-root cluster qualifies if it is at least as stable as the best selection of its descendants.
    It is selected if none of its ancestors qualifies.
    """
    unstable_clusters = _add_descendant_stability(clusters).filter("stability < below")
    roots = clusters.filter("parent IS NULL").select("id")
    components = _find_tree_components(unstable_clusters)
    root_components = lookup(
        components,
        components.join(roots, "id").select("component"),
        "component",
        "left_semi",
    )
    excluded_ids = checkpoint(root_components.select("id").union(roots))
    subtree_nodes = clusters.join(excluded_ids, "id", "left_anti")
    subtrees = _find_tree_components(
        lookup(subtree_nodes, excluded_ids.toDF("parent"), "parent", "left_anti")
    )
    return subtree_nodes.join(subtrees, "id", "left").selectExpr(
        "id", "coalesce(component, id) AS subtree"
    )


def _add_descendant_stability(clusters: DataFrame) -> DataFrame:
    """Add ``below``, the maximum total stability of non-overlapping descendants.

    Uses rake-and-compress tree contraction (Miller and Reif 1985). A cluster is resolved once all its children
    are. If it depends on a single unresolved descendant, its ``target``, then ``below`` is the greater of
    ``least`` and ``offset`` plus the target's best stability. Two such functions compose into one of the same
    form, so each iteration halves the chains of unresolved clusters.
    """
    null_columns = [
        f"CAST(NULL AS double) AS {name}" for name in ("below", "least", "offset")
    ]
    state = clusters.selectExpr(
        "id", "parent", "stability", *null_columns, "CAST(NULL AS bigint) AS target"
    )
    while True:
        child_stats = state.groupBy(col("parent").alias("id")).agg(
            count_if(isnull("below")).alias("n_waiting"),
            expr("max(if(below IS NULL, id, NULL))").alias("waiting"),
            expr("sum(if(below IS NULL, 0, greatest(stability, below)))").alias(
                "settled"
            ),
        )
        raked = state.join(child_stats, "id", "left").withColumns(
            {
                "below": expr(
                    "coalesce(below, if(n_waiting > 0, NULL, coalesce(settled, 0)))"
                ),
                "offset": expr("if(target IS NULL, settled, offset)"),
                "target": expr("coalesce(target, if(n_waiting = 1, waiting, NULL))"),
            }
        )
        targets = state.select(
            col("id").alias("target"), struct(*state.columns).alias("next")
        )
        resolved_expr = "greatest(least, offset + greatest(next.stability, next.below))"
        composed_exprs = {
            "least": "greatest(least, offset + greatest(next.stability, next.least))",
            "offset": "offset + next.offset",
        }
        compressed = raked.join(targets, "target", "left").withColumns(
            {
                name: expr(f"if(next.target IS NULL, {name}, {value})")
                for name, value in composed_exprs.items()
            }
            | {
                "below": expr(
                    f"coalesce(below, if(next.below IS NULL, NULL, {resolved_expr}))"
                ),
                "target": coalesce("next.target", "target"),
            }
        )
        state, metrics = checkpoint_with_metrics(
            compressed.select(*state.columns), waiting=count_if(isnull("below"))
        )
        if not metrics["waiting"]:
            return state

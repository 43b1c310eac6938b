"""Connected components of an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from shelfwise.operators.joins import broadcast_if_tiny, lookup
from shelfwise.session import checkpoint, checkpoint_with_count


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of ``left[i]`` and ``right[i]`` (union-find). ``roots`` maps each element to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Return ``id, component`` for each vertex connected to another vertex by the edges ``id, other_id``.

    Each component is labelled with its lowest id. If the edges have an integer ``layer`` column, each layer is a
    separate graph and all are processed together. Pass ``n_edges`` if the edges are already checkpointed and counted.

    The graph is contracted until no edges remain, so it never has to fit in a single task. Each iteration merges
    every vertex into its neighbour with the lowest hash (randomised contraction, Bögeholz et al. 2020), which
    is expected to remove a constant fraction of the vertices for any topology, including long chains.
    """
    if "layer" not in edges.columns:
        return connected_components(edges.withColumn("layer", lit(0)), n_edges).drop(
            "layer"
        )

    edges = edges.selectExpr(
        "int(layer) AS layer", "bigint(id) AS id", "bigint(other_id) AS other_id"
    )
    edges = edges.filter("id != other_id")
    edges, n_remaining = (
        checkpoint_with_count(edges) if n_edges is None else (edges, n_edges)
    )
    if not n_remaining:
        return edges.withColumnRenamed("other_id", "component")

    merges = []
    while n_remaining:
        merges.append(checkpoint_with_count(_choose_leaders(edges, seed=len(merges))))
        edges, n_remaining = checkpoint_with_count(
            _contract_edges(edges, broadcast_if_tiny(*merges[-1]))
        )

    # Replay the merges in reverse to label each component with an arbitrary member, then relabel with its lowest id.
    labels, n_labels = merges.pop()
    for leaders, n_leaders in reversed(merges):
        final_labels = broadcast_if_tiny(
            labels.toDF("layer", "leader", "later"), n_labels
        )
        joined = lookup(leaders, final_labels, ["layer", "leader"], "left")
        labels = joined.selectExpr("layer", "id", "coalesce(later, leader) AS leader")
        n_labels = n_leaders
    labels = checkpoint(labels) if merges else labels
    min_ids = broadcast_if_tiny(
        labels.groupBy("layer", "leader").agg(F.min("id").alias("component")), n_labels
    )
    return checkpoint(
        lookup(labels, min_ids, ["layer", "leader"]).select("layer", "id", "component")
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each vertex a leader: the vertex with the lowest hash among itself and its neighbours."""
    leader_expr = (
        f"if(xxhash64(id, {seed}) < xxhash64(other_id, {seed}), id, other_id) AS leader"
    )
    endpoints = edges.selectExpr(
        "layer", leader_expr, "explode(array(id, other_id)) AS id"
    )
    return endpoints.groupBy("layer", "id").agg(
        min_by("leader", xxhash64("leader", lit(seed))).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    source_remapped = lookup(edges, leaders, ["layer", "id"]).selectExpr(
        "layer", "other_id AS id", "leader AS moved"
    )
    return (
        lookup(source_remapped, leaders, ["layer", "id"])
        .filter("leader != moved")
        .selectExpr(
            "layer", "least(leader, moved) AS id", "greatest(leader, moved) AS other_id"
        )
        .distinct()
    )

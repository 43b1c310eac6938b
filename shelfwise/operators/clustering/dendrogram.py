"""Parallel construction of a single-linkage dendrogram from a spanning tree.

Edges are ranked by distance and partitioned into equal-sized bands. A band's merges can be computed independently
given the cluster of each edge endpoint after all earlier bands. These clusters are found by divide and conquer: the
connected components of the first half of the bands relabel the second half, then both halves recurse in parallel.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from shelfwise.operators.components import connected_components
from shelfwise.operators.joins import broadcast_if_tiny, lookup
from shelfwise.operators.ranking import add_row_numbers
from shelfwise.session import checkpoint

EDGES_PER_PIECE = 200_000

_MERGE_SCHEMA = (
    "id bigint, formed double, size bigint, nodes array<bigint>, leaves array<bigint>"
)


def build_dendrogram(
    edges: DataFrame, weights: DataFrame, edges_per_piece: int = EDGES_PER_PIECE
) -> tuple[DataFrame, DataFrame]:
    """Return the internal nodes and leaves for ``edges`` (``id, other_id, distance``) and ``weights`` (``id, mass``).

    Each edge produces a node ``id, size, formed, parent, ends``: a cluster of total mass ``size`` that forms at
    distance ``formed`` and merges into its parent at ``ends``. A leaf is ``id, parent``. An edge within a cluster
    produces a node with one child.
    """
    ranked = add_row_numbers(edges, ["distance", "id", "other_id"], "rank", after=-1)
    n_edges = ranked.count()
    n_levels = max(math.ceil(math.log2(n_edges / edges_per_piece)), 1)
    band = f"rank DIV {math.ceil(n_edges / 2**n_levels)} AS band"
    weights = broadcast_if_tiny(weights, weights.count())
    ends = lookup(
        ranked.selectExpr(
            "rank", "distance", band, "explode(array(id, other_id)) AS id"
        ),
        weights,
        "id",
    )
    ends = checkpoint(
        ends.selectExpr(
            "rank",
            "distance",
            "band",
            "id",
            "mass AS size",
            "CAST(NULL AS bigint) AS node",
        )
    )
    for level in reversed(range(n_levels)):
        ends = checkpoint(_propagate_first_half_groups(ends, level, n_edges))

    merges = checkpoint(ends.groupBy("band").applyInArrow(_merge_band, _MERGE_SCHEMA))
    parents = merges.selectExpr(
        "explode(nodes) AS id", "id AS parent", "formed AS ends"
    )
    nodes = merges.select("id", "size", "formed").join(
        broadcast_if_tiny(parents, n_edges), "id", "left"
    )
    return checkpoint(nodes), merges.selectExpr("explode(leaves) AS id", "id AS parent")


def _propagate_first_half_groups(
    ends: DataFrame, level: int, n_edges: int
) -> DataFrame:
    """In each run of ``2 ** (level + 1)`` bands, relabel the second half's endpoints with the first half's clusters."""
    halves = ends.selectExpr(
        "*",
        f"int(shiftright(band, {level + 1})) AS layer",
        f"getbit(band, {level}) = 1 AS late",
    )
    first_half = halves.filter("NOT late")
    edges = first_half.groupBy("layer", "rank").agg(
        F.min("id").alias("id"), F.max("id").alias("other_id")
    )
    vertices = checkpoint(
        first_half.groupBy("layer", "id")
        .agg(F.max("size").alias("size"), F.max("rank").alias("node"))
        .join(
            broadcast_if_tiny(connected_components(edges), n_edges),
            ["layer", "id"],
            "left",
        )
        .withColumn("component", coalesce("component", "id"))
    )
    merged_cluster = struct(
        col("component").alias("id"),
        F.sum("size").alias("size"),
        F.max("node").alias("node"),
    )
    totals = broadcast_if_tiny(
        vertices.groupBy("layer", "component").agg(merged_cluster.alias("grown")),
        n_edges,
    )
    cluster_map = lookup(vertices, totals, ["layer", "component"]).selectExpr(
        "layer", "id", "true AS late", "grown"
    )
    joined = lookup(
        halves, broadcast_if_tiny(cluster_map, n_edges), ["layer", "id", "late"], "left"
    )
    updated_columns = {
        name: coalesce(f"grown.{name}", name) for name in ("id", "size", "node")
    }
    return joined.withColumns(updated_columns).select(ends.columns)


def _merge_band(ends: pa.Table) -> pa.Table:
    """Run Kruskal's algorithm on one band using union-find. A cluster with a null ``node`` is a single point."""
    ends = ends.sort_by("rank").to_pydict()
    size_by_id, node_by_id = (
        dict(zip(ends["id"], ends[column])) for column in ("size", "node")
    )
    parent = {cluster: cluster for cluster in size_by_id}

    def find(cluster: int) -> int:
        while parent[cluster] != cluster:
            parent[cluster] = parent[parent[cluster]]
            cluster = parent[cluster]
        return cluster

    sizes, nodes, leaves = [], [], []
    for rank, src, dst in zip(ends["rank"][::2], ends["id"][::2], ends["id"][1::2]):
        roots = {find(src), find(dst)}
        sizes.append(sum(size_by_id[root] for root in roots))
        nodes.append(
            [node_by_id[root] for root in roots if node_by_id[root] is not None]
        )
        leaves.append([root for root in roots if node_by_id[root] is None])
        new_root = parent[max(roots)] = min(roots)
        size_by_id[new_root], node_by_id[new_root] = sizes[-1], rank
    nodes, leaves = (
        pa.array(column, pa.list_(pa.int64())) for column in (nodes, leaves)
    )
    merges = {"id": ends["rank"][::2], "formed": ends["distance"][::2], "size": sizes}
    return pa.table(merges | {"nodes": nodes, "leaves": leaves})

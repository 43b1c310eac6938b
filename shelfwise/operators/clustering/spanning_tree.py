"""Exact minimum spanning tree of dense points under mutual reachability distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
)

from shelfwise.operators.arrays import values
from shelfwise.operators.components import connected_components
from shelfwise.operators.dense.distances import find_close_pairs
from shelfwise.operators.dense.pivot_tree import PivotTree
from shelfwise.operators.joins import broadcast_if_tiny, lookup, union_all
from shelfwise.operators.ranking import first_per_key
from shelfwise.operators.tiles import Batches
from shelfwise.session import checkpoint_with_count, checkpoint_with_metrics

_LABELLED_EDGE_SCHEMA = (
    "id bigint, label bigint, other_id bigint, other_label bigint, distance double"
)


def build_spanning_tree(tree: PivotTree) -> DataFrame:
    """Return edges ``id, other_id, distance`` spanning the points of ``tree``, which must have a ``core`` distance.

    At any distance threshold the edges give the same connectivity as the complete graph. In Borůvka's
    algorithm, each component selects its shortest outgoing edge, which halves the component count per iteration.
    Tied distances may create a cycle, which is harmless.
    """
    points = tree.points.withColumn("label", col("id"))
    selected_edges = []
    while True:
        shortest_edges, n_edges = _find_shortest_edges(tree.over(points))
        selected_edges.append(shortest_edges.select("id", "other_id", "distance"))
        components = connected_components(
            shortest_edges.selectExpr("label AS id", "other_label AS other_id"), n_edges
        )
        relabelled = lookup(
            points,
            broadcast_if_tiny(components.toDF("label", "component"), n_edges),
            "label",
            "left",
        )
        points, metrics = checkpoint_with_metrics(
            relabelled.withColumn("label", coalesce("component", "label")).drop(
                "component"
            ),
            fragments=count_if(col("id") == col("label")),
        )
        if metrics["fragments"] == 1:
            return union_all(*selected_edges)


def _find_shortest_edges(tree: PivotTree) -> tuple[DataFrame, int]:
    """Return each component's shortest outgoing edge, and the edge count.

    The largest component may be skipped because searching from it is expensive.
    """
    # An edge found within a component's own cells bounds its search radius in all other cells.
    members = tree.points.select("label", lit(np.inf).alias("distance"), "mass")
    best_edges, metrics = checkpoint_with_metrics(
        union_all(
            tree.visit_own_cells(
                _find_nearest_outside_component, _LABELLED_EDGE_SCHEMA
            ),
            members,
        )
        .groupBy("label")
        .agg(
            F.min(struct("distance", "id", "other_id", "other_label")).alias("edge"),
            F.sum("mass").alias("size"),
        )
        .select("label", "edge.*", "size"),
        largest=max_by("label", struct("size", "label")),
        unbounded=count_if(isnull("id")),
        fragments=count("label"),
    )
    if tree.depth == 0:
        return best_edges, metrics["fragments"]
    best_edges = best_edges.filter(col("label") != metrics["largest"]).drop("size")

    def search_other_cells(
        queries: DataFrame, known_edges: DataFrame
    ) -> tuple[DataFrame, int]:
        queries = queries.selectExpr("id", "vector", "core", "label", "cell AS home")
        radii = broadcast_if_tiny(
            known_edges.selectExpr("label", "distance AS radius"), metrics["fragments"]
        )
        eligible_queries = lookup(queries, radii, "label").filter("core < radius")
        new_edges = tree.visit(
            tree.route(eligible_queries).filter("cell != home"),
            _find_nearest_outside_component,
            _LABELLED_EDGE_SCHEMA,
        )
        return checkpoint_with_count(
            first_per_key(
                new_edges.unionByName(known_edges),
                ["label"],
                "distance",
                "id",
                "other_id",
            )
        )

    # A component with no outgoing edge in its own cells gets its bound from an unbounded search from one point.
    if metrics["unbounded"]:
        best_edges, _ = search_other_cells(tree.points.filter("id = label"), best_edges)
    return search_other_cells(tree.points, best_edges)


def _find_nearest_outside_component(stock: pa.Table, batches: Batches) -> Batches:
    for queries, _, query_idx, point_idx, distance in find_close_pairs(
        stock, batches, k=1, per_label=True
    ):
        query_columns = {
            name: values(queries, name)[query_idx] for name in ("id", "label")
        }
        neighbor_columns = {
            f"other_{name}": values(stock, name)[point_idx] for name in ("id", "label")
        }
        yield pa.record_batch(query_columns | neighbor_columns | {"distance": distance})

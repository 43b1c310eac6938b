"""Connected components using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    min_by,
    octet_length,
    when,
    xxhash64,
)

from shelfwise.operators.joins import broadcast_if_small, lookup
from shelfwise.session import checkpoint_with_count, checkpoint_with_metrics

_STEPS_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node connected to another by the ``node, other`` edges.

    Nodes are numbers or strings, and each component is labelled with one of its nodes. Self-loops,
    duplicate edges and edges with a null endpoint are ignored.

    Each iteration contracts every node into its minimum neighbour under some ordering, until no edges
    remain. Under a fixed ordering, a star of any size collapses in two iterations. Switching to a new
    random ordering every few iterations shrinks long chains by a constant fraction each time, so the
    iteration count is logarithmic. No task has to hold a whole component in memory.
    """
    edges, n_edges = checkpoint_with_count(
        edges.select("node", "other").filter("node != other")
    )
    if not n_edges:
        return edges.withColumnRenamed("other", "component")

    mappings = []
    row_bytes = octet_length(concat_ws("", "node", "component")) + 48
    while n_edges:
        mapping, metrics = checkpoint_with_metrics(
            _find_min_neighbors(edges, len(mappings)), size=F.sum(row_bytes)
        )
        mappings.append((mapping, metrics["size"]))
        edges, n_edges = checkpoint_with_count(
            _contract_edges(edges, broadcast_if_small(*mappings[-1], row_bytes=1))
        )

    labels, size_bytes = mappings.pop()
    for prev_mapping, prev_size_bytes in reversed(mappings):
        final_labels = broadcast_if_small(
            labels.toDF("component", "later"), size_bytes, row_bytes=1
        )
        joined = lookup(prev_mapping, final_labels, "component", "left")
        labels = joined.selectExpr("node", "coalesce(later, component) AS component")
        size_bytes = prev_size_bytes
    return labels


def _find_min_neighbors(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        seed = iteration // _STEPS_PER_ORDERING
        return xxhash64(column, lit(seed)) if seed else col(column)

    min_endpoint = when(sort_key("node") < sort_key("other"), col("node")).otherwise(
        col("other")
    )
    endpoints = edges.select(
        min_endpoint.alias("first"), explode(array("node", "other")).alias("node")
    )
    return endpoints.groupBy("node").agg(
        min_by("first", sort_key("first")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    partially_mapped = lookup(edges, mapping, "node").selectExpr(
        "other AS node", "component AS moved"
    )
    return (
        lookup(partially_mapped, mapping, "node")
        .filter("component != moved")
        .selectExpr(
            "least(component, moved) AS node", "greatest(component, moved) AS other"
        )
        .distinct()
    )

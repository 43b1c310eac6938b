"""DBSCAN (Ester et al. 1996) on precomputed neighbourhoods, and cluster hierarchies over multiple ``eps`` values.

The result does not depend on row order: a cluster's id is its lowest core point id, and a border
point is assigned the lowest cluster id among its core neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    isnotnull,
    lead,
    lit,
    posexplode,
    when,
)

from shelfwise.operators.clustering.neighborhoods import Neighborhoods
from shelfwise.operators.components import connected_components
from shelfwise.operators.dense.points import expand_to_members
from shelfwise.operators.joins import lookup
from shelfwise.session import checkpoint, checkpoint_with_metrics

_POINT_TYPE_EXPR = "CASE WHEN core THEN 'core' WHEN beside IS NOT NULL THEN 'border' ELSE 'noise' END AS point_type"


def _compute_counts_and_core_links(
    neighborhoods: Neighborhoods, min_samples: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct point's ``n_neighbors`` and edges to core points, with one ``layer`` per setting."""
    if max(min_samples) > neighborhoods.min_samples:
        raise ValueError(
            f"These neighbourhoods were searched for min_samples up to {neighborhoods.min_samples}."
        )

    def explode_settings(df: DataFrame) -> DataFrame:
        settings = posexplode(lit(list(min_samples))).alias("setting", "min_samples")
        layer_expr = f"eps_no * {len(min_samples)} + setting AS layer"
        return df.select("*", settings).selectExpr(
            "*", layer_expr, "n_neighbors >= min_samples AS core"
        )

    counts = checkpoint(
        neighborhoods.findings.groupBy("eps_no", "id").agg(
            F.sum("found").alias("n_neighbors")
        )
    )
    pairs = lookup(
        neighborhoods.findings.filter("id != other_id"), counts, ["eps_no", "id"]
    )
    pairs = lookup(
        pairs,
        counts.toDF("eps_no", "other_id", "other_neighbors"),
        ["eps_no", "other_id"],
    )
    endpoints = "struct(n_neighbors, id), struct(other_neighbors AS n_neighbors, other_id AS id)"
    ordered_pairs = pairs.selectExpr(
        "eps_no", f"least({endpoints}) AS thin", f"greatest({endpoints}) AS dense"
    )
    edges = explode_settings(ordered_pairs.select("eps_no", "thin.*", "dense")).filter(
        "dense.n_neighbors >= min_samples"
    )
    return explode_settings(counts), edges.selectExpr(
        "layer", "id", "core", "dense.id AS other_id"
    )


def classify_points(neighborhoods: Neighborhoods) -> DataFrame:
    """Return ``id, n_neighbors, point_type`` for every point, without forming clusters."""
    points, edges = _compute_counts_and_core_links(
        neighborhoods, [neighborhoods.min_samples]
    )
    borders = (
        edges.filter("NOT core")
        .groupBy("layer", "id")
        .agg(F.min("other_id").alias("beside"))
    )
    labelled = points.join(borders, ["layer", "id"], "left").selectExpr(
        "id", "eps_no", "n_neighbors", _POINT_TYPE_EXPR
    )
    return expand_to_members(labelled, neighborhoods.members)


def clusters(
    neighborhoods: Neighborhoods, min_samples: Sequence[int] | None = None
) -> DataFrame:
    """Return ``id, eps_no, min_samples, n_neighbors, point_type, cluster_id`` for every point and setting.

    All settings share one neighbour search and one run of connected components. Noise has a null ``cluster_id``.
    """
    points, edges = _compute_counts_and_core_links(
        neighborhoods, min_samples or [neighborhoods.min_samples]
    )
    edges, metrics = checkpoint_with_metrics(edges, between_cores=count_if("core"))
    components = connected_components(edges.filter("core"), metrics["between_cores"])
    borders = (
        lookup(
            edges.filter("NOT core"),
            components.withColumnRenamed("id", "other_id"),
            ["layer", "other_id"],
            "left",
        )
        .groupBy("layer", "id")
        .agg(F.min(coalesce("component", "other_id")).alias("beside"))
    )
    cluster_id_expr = "if(core, coalesce(component, id), beside) AS cluster_id"
    labelled = (
        points.join(components, ["layer", "id"], "left")
        .join(borders, ["layer", "id"], "left")
        .selectExpr(
            "id",
            "eps_no",
            "min_samples",
            "n_neighbors",
            _POINT_TYPE_EXPR,
            cluster_id_expr,
        )
    )
    return expand_to_members(labelled, neighborhoods.members)


def levels(neighborhoods: Neighborhoods) -> DataFrame:
    """Return ``id, level, cluster_id, parent_id``: core point clusters at each increasing ``eps``, from level 1.

    These are cuts of the mutual reachability hierarchy (Campello et al. 2013), which is single linkage
    when ``min_samples`` is 1. ``parent_id`` is the enclosing cluster at the next level.
    """
    points, edges = _compute_counts_and_core_links(
        neighborhoods, [neighborhoods.min_samples]
    )
    parent_cluster_id = lead("cluster_id").over(
        Window.partitionBy("id").orderBy("level")
    )
    hierarchy = (
        points.join(connected_components(edges.filter("core")), ["layer", "id"], "left")
        .selectExpr(
            "id",
            "eps_no + 1 AS level",
            "if(core, coalesce(component, id), NULL) AS cluster_id",
        )
        .withColumn("parent_id", when(isnotnull("cluster_id"), parent_cluster_id))
    )
    return expand_to_members(hierarchy, neighborhoods.members)

"""Radius and k-nearest-neighbour search over dense points."""

from __future__ import annotations

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfwise.operators.arrays import ROUNDING_TOLERANCE, values
from shelfwise.operators.dense import distances
from shelfwise.operators.dense.pivot_tree import PivotTree
from shelfwise.operators.dense.points import Sites, normalize_points, expand_to_members
from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import best_k, round_for_comparison, top_k
from shelfwise.operators.tiles import Batches
from shelfwise.session import checkpoint

_PAIR_SCHEMA = "id bigint, other_id bigint, distance double, other_mass bigint"
_COPIES_PER_TASK = 1024
_RECALL_SAMPLE_SIZE = 4000


def _build_pair_batches(k: int | None, stock: pa.Table, batches: Batches) -> Batches:
    for probes, _, probe_idx, point_idx, distance in distances.find_close_pairs(
        stock, batches, k
    ):
        ids = values(probes, "id")[probe_idx]
        other_ids = values(stock, "id")[point_idx]
        masses = values(stock, "mass")[point_idx]
        yield pa.record_batch(
            {
                "id": ids,
                "other_id": other_ids,
                "distance": distance,
                "other_mass": masses,
            }
        )


def _find_in_cells(
    tree: PivotTree, probes: DataFrame, k: int | None = None
) -> DataFrame:
    """Return ``id, other_id, distance, other_mass`` for all (or ``k`` nearest) points in each probe's cell and radius."""
    return tree.visit(probes, partial(_build_pair_batches, k), _PAIR_SCHEMA)


def find_sites_within(
    tree: PivotTree, queries: DataFrame, k: int | None = None
) -> DataFrame:
    """Return ``id, other_id, distance`` for all sites within each query's ``radius``, or the ``k`` nearest per cell."""
    return _find_in_cells(tree, tree.route(queries), k).drop("other_mass")


def calibrate_reach(
    tree: PivotTree, k: int, recall: float, radius: float = math.inf
) -> float:
    """Estimate the minimum reach at which a fraction ``recall`` of points find all ``k`` nearest within ``radius``.

    The estimate comes from an exact search on a sample of the points, so it applies to this data and tree
    regardless of size. Points with no neighbour within ``radius`` cannot miss any and are excluded.
    """
    if recall >= 1 or tree.depth == 0:
        return 1.0
    sample = checkpoint(
        tree.points.orderBy(xxhash64("id", lit(-1))).limit(_RECALL_SAMPLE_SIZE)
    )
    queries = sample.select(
        "id",
        "vector",
        "cell",
        lit(0.0).alias("least_reach"),
        lit(radius).alias("radius"),
    )
    if radius == math.inf:
        queries = queries.drop("radius").join(
            _compute_search_radii(_find_in_cells(tree, queries, k), k), "id"
        )
    routed = checkpoint(tree.route(queries))
    required_reach = (
        top_k(_find_in_cells(tree, routed, k), ["id"], ["distance", "other_id"], k)
        .filter("id != other_id")
        .join(tree.points.selectExpr("id AS other_id", "cell"), "other_id")
        .join(routed.select("id", "cell", "least_reach"), ["id", "cell"])
        .groupBy("id")
        .agg(F.max("least_reach"))
    )
    reaches = sorted(reach for _, reach in required_reach.collect())
    return (
        min(reaches[math.ceil(recall * len(reaches)) - 1] + ROUNDING_TOLERANCE, 1.0)
        if reaches
        else 1.0
    )


def _compute_search_radii(same_cell_pairs: DataFrame, k: int) -> DataFrame:
    return same_cell_pairs.groupBy("id").agg(
        when(count("*") == k, F.max("distance")).otherwise(math.inf).alias("radius")
    )


def find_nearest_sites(tree: PivotTree, k: int, reach: float = 1.0) -> DataFrame:
    """Find each site's ``k`` nearest, including itself. Its own cell is searched first to bound the search radius."""
    order = ["distance", "other_id"]
    same_cell_pairs = tree.visit_own_cells(
        partial(_build_pair_batches, k), _PAIR_SCHEMA
    )
    if tree.depth == 0:
        return top_k(same_cell_pairs, ["id"], order, k)
    same_cell_pairs = checkpoint(same_cell_pairs)
    queries = tree.points.selectExpr("id", "vector", "cell AS home").join(
        _compute_search_radii(same_cell_pairs, k), "id"
    )
    cross_cell_pairs = _find_in_cells(
        tree, tree.route(queries, reach).filter("cell != home"), k
    )
    return top_k(same_cell_pairs.unionByName(cross_cell_pairs), ["id"], order, k)


def compute_site_core_distances(tree: PivotTree, min_samples: int) -> DataFrame:
    """Return ``id, core``: each site's smallest radius containing ``min_samples`` points, or null if too few exist."""
    cumulative_mass = F.sum("other_mass").over(Window.partitionBy("id").orderBy("rank"))
    return (
        find_nearest_sites(tree, min_samples)
        .withColumn("enough", when(cumulative_mass >= min_samples, col("distance")))
        .groupBy("id")
        .agg(F.min("enough").alias("core"))
    )


def compute_core_distances(
    points: DataFrame, min_samples: int, capacity: int | None = None
) -> DataFrame:
    """Return ``id, core``: each point's distance to its ``min_samples``-th nearest point, including itself."""
    sites = Sites.of(points)
    tree = PivotTree.of(sites, capacity)
    return expand_to_members(
        compute_site_core_distances(tree, min_samples), sites.members()
    )


def find_pairs_within(
    points: DataFrame, eps: float, capacity: int | None = None
) -> DataFrame:
    """Return ``id, other_id, distance``, lower id first, for all pairs whose rounded distance is at most ``eps``."""
    sites = Sites.of(points)
    tree = PivotTree.of(sites, capacity)
    probes = tree.route(
        tree.points.select(
            "id", "vector", lit(eps + ROUNDING_TOLERANCE).alias("radius")
        )
    )
    site_pairs = _find_in_cells(tree, probes).filter(
        (col("id") <= col("other_id")) & (round_for_comparison("distance") <= eps)
    )

    # The result includes every pair of duplicates. Salt the join in proportion to the duplicate count to avoid skew.
    members = checkpoint(
        lookup(sites.members(), sites.table.select("id", "mass"), "id")
    )
    n_salts = ceil(col("other_mass") / _COPIES_PER_TASK)
    other_members = members.toDF("other_id", "other_member", "other_mass")
    return (
        lookup(members, site_pairs, "id")
        .withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
        .join(
            other_members.withColumn("salt", pmod(xxhash64("other_member"), n_salts)),
            ["other_id", "salt"],
        )
        .filter("id != other_id OR member < other_member")
        .selectExpr(
            "least(member, other_member) AS id",
            "greatest(member, other_member) AS other_id",
            "distance",
        )
    )


def find_cosine_neighbors(
    points: DataFrame, k: int, recall: float = 1.0, capacity: int | None = None
) -> DataFrame:
    """Return ``id, other_id, cosine, rank`` for each point's ``k`` nearest other points by cosine similarity.

    At any data size, roughly a fraction ``recall`` of the points get exact results; for the rest, a few
    neighbours are replaced by the next closest. See :func:`calibrate_reach`.
    """
    sites = Sites.of(normalize_points(points))
    tree = PivotTree.of(sites, capacity, split_above=0 if recall < 1 else math.inf)
    reach = calibrate_reach(tree, k + 1, recall)
    members = checkpoint(sites.members())
    # Ties between duplicates are broken by id, so only a site's first k + 1 members can be selected as neighbours.
    top_members = top_k(members, ["id"], ["member"], k + 1).selectExpr(
        "id AS other_id", "member"
    )
    candidates = lookup(find_nearest_sites(tree, k + 1, reach), top_members, "other_id")
    candidates = candidates.selectExpr(
        "id", "member AS other_id", "1 - distance * distance / 2 AS cosine"
    )
    top_candidates = best_k(candidates, ["id"], "cosine", "other_id", k + 1)
    return best_k(
        expand_to_members(top_candidates, members).filter("id != other_id"),
        ["id"],
        "cosine",
        "other_id",
        k,
    )

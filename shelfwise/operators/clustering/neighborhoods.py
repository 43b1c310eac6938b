"""Neighbourhood summaries for density-based clustering that avoid materialising every pair.

In a dense region nearly all pairs of points are neighbours, so each task reduces its pairs to
``findings``: a partial neighbour count per query point, a spanning forest over the known core
points, and the few pairs involving other points. This preserves all counts, clusters and border
points, with a row count proportional to the number of points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    element_at,
    lit,
    rint,
    sort_array,
    transform,
)

from shelfwise.operators.arrays import ROUNDING_TOLERANCE, Pairs, round_half_up, values
from shelfwise.operators.components import connected_components, union_sets
from shelfwise.operators.dense import distances
from shelfwise.operators.dense.pivot_tree import PivotTree
from shelfwise.operators.dense.points import Sites
from shelfwise.operators.dense.search import calibrate_reach
from shelfwise.operators.joins import lookup, union_all
from shelfwise.operators.ranking import DECIMALS
from shelfwise.operators.sparse.search import MemoryLimits, ScoringRule, reduce_pairs
from shelfwise.operators.sparse.vectors import Vectors
from shelfwise.operators.tiles import Batches
from shelfwise.session import checkpoint, checkpoint_with_count

_NEIGHBOR_SCHEMA = "eps_no int, id bigint, other_id bigint, found bigint"

# A cell is dense when this many points, or this fraction of its capacity, lie within eps / 2 of its pivot.
_DENSE_REGION_SIZE = 512
_DENSE_REGION_FRACTION = 1 / 16

# Up to this many points, even dense regions have too few pairs to be worth detecting.
_DENSITY_CHECK_THRESHOLD = 8192


@dataclass(frozen=True)
class Neighborhoods:
    """Neighbourhood summaries of sites (deduplicated points) at each ``eps``, and the ``members`` of each site.

    Each row of ``findings`` is an edge from ``id`` to ``other_id`` at radius ``eps[eps_no]``, and adds ``found``
    to the neighbour count of ``id``. The edges are valid for any ``min_samples`` up to the value stored here.
    """

    members: DataFrame
    findings: DataFrame
    eps: Sequence[float]
    min_samples: int


def find_euclidean_neighborhoods(
    points: DataFrame,
    eps: Sequence[float],
    min_samples: int,
    exact_counts: bool = False,
    recall: float = 1.0,
    capacity: int | None = None,
) -> Neighborhoods:
    """Find the Euclidean neighbourhoods of points with columns ``id, vector``.

    Dense regions are not searched pairwise. By default their clusters are exact, but their counts
    are only guaranteed to reach ``min_samples``. With ``exact_counts`` the counts are exact, and the
    edges can distinguish border points from noise but cannot be used to form clusters.

    A ``recall`` below 1 searches fewer cells: at any dataset size, just enough for roughly that
    fraction of the points to find all of their ``2 * min_samples`` nearest neighbours.
    """
    sites = Sites.of(points)
    tree = PivotTree.of(
        sites, capacity, split_above=0 if recall < 1 else _DENSITY_CHECK_THRESHOLD
    )
    reach = calibrate_reach(
        tree, 2 * min_samples, recall, max(eps) + ROUNDING_TOLERANCE
    )
    summaries = _search_tree(tree, eps, min_samples, exact_counts, reach)
    return Neighborhoods(sites.members(), checkpoint(summaries), eps, min_samples)


def find_cosine_neighborhoods(
    ids: DataFrame,
    vectors: Vectors,
    eps: float,
    min_samples: int,
    limits: MemoryLimits = MemoryLimits(),
) -> Neighborhoods:
    """Find the neighbourhoods of sparse vectors by cosine distance. ``eps`` must be below 1.

    Vectors are deduplicated into sites by a 128-bit fingerprint. Each id without a vector is an isolated site.
    """
    entries = sort_array(
        arrays_zip("terms", transform("weights", lambda weight: rint(weight * 2.0**40)))
    )
    fingerprints = vectors.packed.withColumn("entries", entries).selectExpr(
        "id", "xxhash64(entries)", "xxhash64(1, entries)"
    )
    fingerprints = ids.join(fingerprints.toDF("id", "high", "low"), "id", "left")
    fingerprints = checkpoint(
        fingerprints.selectExpr(
            "id AS member", "struct(high, coalesce(low, id) AS low) AS fingerprint"
        )
    )
    sites = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("member").alias("id"), count("*").alias("mass")
        )
    )

    summaries = reduce_pairs(
        vectors,
        ScoringRule(round(1 - eps, DECIMALS)),
        lambda pairs: _summarize_pairs(
            [eps], min_samples, pairs._replace(measure=1 - pairs.measure)
        ),
        lambda pairs: pairs.selectExpr(
            "0 AS eps_no", "id", "other_id", "mass AS found"
        ),
        _NEIGHBOR_SCHEMA,
        sites.select("id", "mass"),
        limits,
    )
    self_loops = sites.selectExpr(
        "0 AS eps_no", "id", "id AS other_id", "mass AS found"
    )
    members = lookup(fingerprints, sites, "fingerprint").select("member", "id")
    return Neighborhoods(
        members, checkpoint(summaries).unionByName(self_loops), [eps], min_samples
    )


def _search_tree(
    tree: PivotTree,
    eps: Sequence[float],
    min_samples: int,
    exact_counts: bool,
    reach: float,
) -> DataFrame:
    def summarize_cell(indexed_points: pa.Table, batches: Batches) -> Batches:
        for pairs in distances.find_close_pairs(indexed_points, batches):
            yield from _summarize_pairs(eps, min_samples, pairs)

    def search(queries: DataFrame, points: DataFrame) -> DataFrame:
        subset_tree = tree.over(points)
        min_enclosed = (
            min_samples if exact_counts and len(eps) == 1 and tree.depth else None
        )
        routed = subset_tree.route(
            queries.drop("path").withColumn(
                "radius", lit(max(eps) + ROUNDING_TOLERANCE)
            ),
            reach,
            min_enclosed,
        )
        summaries = subset_tree.visit(
            routed.filter("enclosed = 0"), summarize_cell, _NEIGHBOR_SCHEMA
        )
        enclosed = routed.filter("enclosed > 0").selectExpr(
            "0 AS eps_no", "id", "id AS other_id", "enclosed AS found"
        )
        return summaries.unionByName(enclosed) if min_enclosed else summaries

    if tree.depth == 0:
        return search(tree.points, tree.points)

    # Points within eps / 2 of the same pivot are all neighbours of each other.
    near_pivot = element_at("path", -1).distance <= min(eps) / 2
    is_dense = col("count") >= max(
        min(_DENSE_REGION_SIZE, tree.capacity * _DENSE_REGION_FRACTION), min_samples, 2
    )
    dense_cells = (
        tree.points.filter(near_pivot).groupBy("cell").count().filter(is_dense)
    )
    dense_cells, n_dense_cells = checkpoint_with_count(dense_cells.select("cell"))
    if n_dense_cells == 0:
        return search(tree.points, tree.points)

    dense_points = tree.points.filter(near_pivot).join(dense_cells, "cell")
    other_points = checkpoint(tree.points.join(dense_points, "id", "left_anti"))
    if exact_counts:
        return search(tree.points, other_points).unionByName(
            search(tree.points, dense_points)
        )

    # Dense regions with connected pivots belong to the same cluster and need no further comparison.
    pivots = tree.points.filter("id = cell").join(dense_cells, "cell")
    pivot_edges = _search_tree(
        PivotTree.of(Sites.of(pivots), tree.capacity), [min(eps)], 1, False, 1.0
    )
    labels = connected_components(pivot_edges).selectExpr(
        "id AS cell", "component AS label"
    )
    dense_points = checkpoint(
        dense_points.join(labels, "cell", "left").withColumn(
            "label", coalesce("label", "cell")
        )
    )
    eps_index_expr = f"explode(sequence(0, {len(eps) - 1})) AS eps_no"
    dense_edges = dense_points.selectExpr(
        eps_index_expr, "id", "label AS other_id", f"{min_samples}L AS found"
    )
    return union_all(
        dense_edges,
        search(other_points, other_points),
        search(union_all(dense_points, other_points), dense_points),
    )


def _summarize_pairs(eps: Sequence[float], min_samples: int, pairs: Pairs) -> Batches:
    """Reduce a batch of pairs to neighbour counts and edges.

    Memory use scales with the points in these pairs rather than with all indexed points.
    """
    queries, indexed_points, query_idx, point_idx, distance = pairs
    matched_rows = slice(None)
    if len(point_idx) < indexed_points.num_rows:
        matched_rows, point_idx = np.unique(point_idx, return_inverse=True)
    ids = np.concatenate(
        [values(queries, "id"), values(indexed_points, "id")[matched_rows]]
    )
    weights = np.concatenate(
        [values(queries, "mass"), values(indexed_points, "mass")[matched_rows]]
    )
    distance = round_half_up(distance)
    all_idx = np.arange(len(ids))
    for eps_idx, radius in enumerate(eps):
        left = query_idx[distance <= radius]
        right = point_idx[distance <= radius] + queries.num_rows
        neighbor_counts = np.bincount(left, weights[right], len(ids)).astype(np.int64)
        is_known_core = (
            neighbor_counts + np.bincount(right, weights[left], len(ids)) >= min_samples
        )
        is_core_edge = is_known_core[left] & is_known_core[right]
        roots = union_sets(all_idx.copy(), left[is_core_edge], right[is_core_edge])
        output_idx = np.flatnonzero((neighbor_counts > 0) | (roots != all_idx))
        sources = np.concatenate([output_idx, left[~is_core_edge]])
        targets = np.concatenate([roots[output_idx], right[~is_core_edge]])
        yield pa.record_batch(
            {
                "eps_no": np.full(len(sources), eps_idx, dtype=np.int32),
                "id": ids[sources],
                "other_id": ids[targets],
                "found": np.pad(
                    neighbor_counts[output_idx], (0, len(sources) - len(output_idx))
                ),
            }
        )

"""Partition space into cells of bounded size and route each query to the cells within its search radius.

Each point is assigned to the nearest of a sample of pivots. Cells that exceed the capacity are split
recursively with their own pivots, so dense regions get small cells and the tree depth adapts to the
data. The tree is stored as a DataFrame; only its top level is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from shelfwise.operators.arrays import ROUNDING_TOLERANCE, to_matrix, values
from shelfwise.operators.dense.distances import same_label_mask, squared_distances
from shelfwise.operators.dense.points import Sites
from shelfwise.operators.joins import broadcast_if_small, union_all
from shelfwise.operators.ranking import top_k
from shelfwise.operators.tiles import (
    Batches,
    Kernel,
    match_broadcast,
    match_in_all_cells,
    match_in_cells,
    task_count,
)
from shelfwise.session import checkpoint, checkpoint_with_count

FAN_OUT = 256
MIN_FAN_OUT = 16

# A query ball overlaps more cells in higher dimensions, where fewer, larger cells reduce shuffling.
_POINTS_PER_CELL_AND_DIMENSION = 8192
_ELEMENTS_PER_CELL = 2**21

# Splits target an eighth of the capacity, so that a skewed split rarely needs another level.
_HEADROOM = 8
_ROWS_PER_BATCH = 2048
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PivotTree:
    """A spatial index of distinct ``points``, each with its ``cell`` and ``path``, and the ``pivots`` of every level.

    A node is identified by its pivot's id. Depth 0 means the points are known to fit in a single cell.
    """

    points: DataFrame
    count: int
    pivots: tuple[DataFrame, ...]
    capacity: int

    @classmethod
    def of(
        cls, sites: Sites, capacity: int | None = None, split_above: float = math.inf
    ) -> PivotTree:
        """Partition the sites until no cell exceeds ``capacity``, whose default depends on their dimensionality.

        If there are more than ``split_above`` sites, they are split even if they would fit in one cell.
        """
        points = sites.table
        count = sites.count
        dimensions = sites.dimensions
        capacity = capacity or min(
            _POINTS_PER_CELL_AND_DIMENSION * dimensions,
            _ELEMENTS_PER_CELL // dimensions,
        )
        empty_path = (
            "CAST(array() AS array<struct<node: bigint, distance: double>>) AS path"
        )
        pending = points.selectExpr("*", "0L AS cell", empty_path)
        if count <= min(capacity, split_above):
            return cls(pending, count, (), capacity)

        finalized, levels = [], []
        fan_out = min(
            max(math.ceil(_HEADROOM * count / capacity), MIN_FAN_OUT), FAN_OUT
        )
        pivots = pending.orderBy(xxhash64("id")).limit(fan_out)
        while True:
            levels.append(
                checkpoint(pivots.selectExpr("cell", "id AS node", "vector AS pivot"))
            )
            schema = (
                f"{pending.schema.toNullable().toDDL()}, node bigint, distance double"
            )
            assigned = checkpoint(
                _apply_kernel_at_level(
                    len(levels) - 1,
                    pending,
                    levels[-1],
                    _assign_to_nearest_pivot,
                    schema,
                    count,
                )
                .withColumns(
                    {
                        "cell": col("node"),
                        "path": array_append("path", struct("node", "distance")),
                    }
                )
                .drop("node", "distance")
            )
            oversized, n_oversized = checkpoint_with_count(
                assigned.groupBy("cell").count().filter(col("count") > capacity)
            )
            if n_oversized == 0:
                return cls(
                    union_all(*finalized, assigned), count, tuple(levels), capacity
                )
            oversized = broadcast_if_small(oversized, n_oversized)
            finalized.append(assigned.join(oversized, "cell", "left_anti"))
            pending = assigned.join(oversized, "cell", "left_semi")
            sampled = top_k(
                pending, ["cell"], [xxhash64("id", lit(len(levels)))], FAN_OUT
            ).join(oversized, "cell")
            pivots = sampled.filter(f"rank <= ceil({_HEADROOM} * count / {capacity})")

    @property
    def depth(self) -> int:
        return len(self.pivots)

    def over(self, points: DataFrame) -> PivotTree:
        """Return a copy of the tree using ``points``, which may be a subset of its points or have extra columns."""
        return replace(self, points=points)

    def route(
        self,
        queries: DataFrame,
        reach: float = 1.0,
        min_enclosed_mass: int | None = None,
    ) -> DataFrame:
        """Return one row per query and ``cell`` that may contain a point within the query's ``radius``.

        Nodes whose points all have the query's ``label`` are pruned. Traversal stops at a node that lies
        entirely inside the query ball and has a mass of at least ``min_enclosed_mass``; its row reports that
        mass as ``enclosed``. A ``reach`` below 1 also prunes cells that the ball barely overlaps.
        If the queries have a ``least_reach`` column, it is raised to the minimum reach needed to visit each cell.
        """
        queries = queries.withColumn("cell", lit(0).cast("bigint"))
        if self.depth == 0:
            return queries.withColumn("enclosed", lit(0))
        schema = (
            f"{queries.schema.toNullable().toDDL()}, enclosed bigint, arrived boolean"
        )
        nodes, completed = self._node_extents(), []
        for level, pivots in enumerate(self.pivots):
            children = pivots.join(nodes.filter(col("level") == level), "node")
            routed = _apply_kernel_at_level(
                level,
                queries,
                children,
                partial(_descend, reach, min_enclosed_mass),
                schema,
                self.count,
            )
            if level + 1 < self.depth or min_enclosed_mass:
                routed = checkpoint(routed)
            completed.append(routed.filter("arrived").drop("arrived"))
            queries = routed.filter("NOT arrived").drop("enclosed", "arrived")
        return union_all(*completed)

    def visit(
        self,
        probes: DataFrame,
        kernel: Kernel,
        schema: str,
        n_probes: int | None = None,
    ) -> DataFrame:
        """Run ``kernel`` on each probe and the points of its ``cell``."""
        probes = probes.drop("path")
        candidates = self.points.drop("path")
        if self.depth == 0:
            return match_in_all_cells(
                probes.drop("cell"),
                self.count,
                candidates.drop("cell"),
                1,
                kernel,
                schema,
            )
        return match_in_cells(probes, candidates, kernel, schema, n_probes)

    def visit_own_cells(self, kernel: Kernel, schema: str) -> DataFrame:
        """Call :meth:`visit` with the tree's own points as probes and an infinite radius."""
        return self.visit(
            self.points.withColumn("radius", lit(math.inf)), kernel, schema, self.count
        )

    def _node_extents(self) -> DataFrame:
        """Aggregate each node's points: minimum and maximum distance to the pivot, total mass and common label."""
        aggregations = [
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.sum("mass").alias("node_mass"),
            expr("every(size(path) = level + 1)").alias("leaf"),
        ]
        if "label" in self.points.columns:
            aggregations.append(
                expr("if(min(label) = max(label), min(label), NULL)").alias("label")
            )
        path_steps = self.points.select(
            "*", posexplode("path").alias("level", "step")
        ).select("*", "step.*")
        extents = path_steps.groupBy("level", "node").agg(*aggregations)
        return checkpoint(extents) if self.depth > 1 else extents


def _apply_kernel_at_level(
    level: int,
    probes: DataFrame,
    pivots: DataFrame,
    kernel: Kernel,
    schema: str,
    count: int,
) -> DataFrame:
    """Run ``kernel`` on one level. The root has at most ``FAN_OUT`` pivots and is broadcast; the rest are shuffled."""
    if level > 0:
        return match_in_cells(probes, pivots, kernel, schema)
    n_tasks = task_count(probes, count)
    should_repartition = n_tasks <= probes.sparkSession.sparkContext.defaultParallelism
    return match_broadcast(
        probes.repartition(n_tasks, "id") if should_repartition else probes,
        pivots,
        kernel,
        schema,
    )


def _slice_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _assign_to_nearest_pivot(pivots: pa.Table, batches: Batches) -> Batches:
    pivots = pivots.sort_by("node")
    for batch in _slice_batches(batches):
        sq_distances = squared_distances(to_matrix(batch), to_matrix(pivots, "pivot"))
        nearest = values(pivots, "node")[sq_distances.argmin(axis=1)]
        distance = np.sqrt(sq_distances.min(axis=1))
        yield batch.append_column("node", pa.array(nearest)).append_column(
            "distance", pa.array(distance)
        )


def _descend(
    reach: float, min_enclosed_mass: int | None, children: pa.Table, batches: Batches
) -> Batches:
    pivots = to_matrix(children, "pivot")
    pivot_distances = np.sqrt(squared_distances(pivots, pivots)) + np.eye(len(pivots))
    inner, outer, mass = (
        values(children, column) for column in ("inner", "outer", "node_mass")
    )
    low, high = 1 - _TOLERANCE, 1 + _TOLERANCE
    for batch in _slice_batches(batches):
        sq_distances = squared_distances(to_matrix(batch), pivots)
        radius = values(batch, "radius")[:, None]
        distance = np.sqrt(sq_distances)
        # A child's points lie beyond the bisecting hyperplane between its pivot and the query's nearest pivot.
        plane_distance = (
            sq_distances * low - sq_distances.min(axis=1, keepdims=True) * high
        ) / (2 * pivot_distances[sq_distances.argmin(axis=1)])
        shell_distance = np.maximum(distance * low - outer, inner - distance * high)
        query, child = np.nonzero(
            (plane_distance <= reach * radius)
            & (shell_distance <= radius)
            & ~same_label_mask(batch, children)
        )
        enclosed = (distance[query, child] + outer[child]) * high < radius[
            query, 0
        ] - ROUNDING_TOLERANCE
        enclosed &= mass[child] >= (min_enclosed_mass or np.inf)
        routed = batch.take(query)
        routed = routed.set_column(
            routed.column_names.index("cell"),
            "cell",
            pa.array(values(children, "node")[child]),
        )
        if "least_reach" in routed.column_names:
            min_reach = np.maximum(
                values(routed, "least_reach"),
                plane_distance[query, child] / (radius[query, 0] + _TOLERANCE),
            )
            routed = routed.set_column(
                routed.column_names.index("least_reach"),
                "least_reach",
                pa.array(min_reach),
            )
        routed = routed.append_column("enclosed", pa.array(mass[child] * enclosed))
        yield routed.append_column(
            "arrived", pa.array(values(children, "leaf")[child] | enclosed)
        )

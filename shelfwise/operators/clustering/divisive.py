"""Divisive clustering (bisecting k-means): repeatedly split the cluster with the largest squared error."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from shelfwise.operators.dense.blocks import Blocks, map_points
from shelfwise.operators.dense.distances import squared_distances
from shelfwise.session import checkpoint

# The two centroids of each split, keyed by the path of the cluster being split.
Splits = dict[str, np.ndarray]


@dataclass(frozen=True)
class _ScatterStats:
    """The size, mean and scatter matrix of a set of points. Instances are merged as in Chan et al. (1979)."""

    size: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> _ScatterStats:
        mean = vectors.sum(axis=0) / max(len(vectors), 1)
        return cls(len(vectors), mean, (vectors - mean).T @ (vectors - mean))

    def __add__(self, other: _ScatterStats) -> _ScatterStats:
        size = self.size + other.size
        delta = other.mean - self.mean
        weight = other.size / max(size, 1)
        between_scatter = np.outer(delta, delta) * self.size * weight
        return _ScatterStats(
            size,
            self.mean + delta * weight,
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def error(self) -> float:
        return float(np.trace(self.scatter))

    def starting_centres(self) -> np.ndarray:
        """Return initial centroids one standard deviation either side of the mean along the principal axis.

        This ensures that neither child cluster is empty.
        """
        variances, axes = np.linalg.eigh(self.scatter / self.size)
        offset = (
            axes[:, -1]
            * np.sqrt(variances[-1])
            * np.sign(axes[np.abs(axes[:, -1]).argmax(), -1])
        )
        return np.stack([self.mean - offset, self.mean + offset])


def divisive_clusters(
    points: DataFrame, k: int, min_error: float, tolerance: float = 0.02
) -> DataFrame:
    """Return ``id, cluster_id, path`` after splitting until there are ``k`` clusters or no error exceeds ``min_error``.

    ``path`` has a 0 or 1 for each split from the root to the point's cluster. A split is refined by k-means
    until the fraction of its points that would be reassigned is at most ``tolerance``. Whenever a new split
    is needed, splits for all clusters that lack one are computed in the same passes.
    """
    splits: Splits = {}
    with Blocks.cached(points) as blocks:
        root_stats = blocks.summarize(
            lambda _, vectors: _ScatterStats.of(vectors), _ScatterStats.__add__
        )
        leaves, split_cache = {"": root_stats} if root_stats else {}, {}
        while len(leaves) < k:
            divisible = {
                path: leaf for path, leaf in leaves.items() if leaf.error > min_error
            }
            if not divisible:
                break
            split_path = max(divisible, key=lambda path: divisible[path].error)
            if split_path not in split_cache:
                seeds = {
                    path: leaf.starting_centres()
                    for path, leaf in divisible.items()
                    if path not in split_cache
                }
                split_cache |= _bisect_leaves(blocks, splits, seeds, tolerance)
            splits[split_path], leaves[split_path + "0"], leaves[split_path + "1"] = (
                split_cache[split_path]
            )
            del leaves[split_path]

    def assign_paths(_, vectors: np.ndarray) -> dict:
        paths = np.empty(len(vectors), dtype=object)
        for path, rows in _assign_to_leaves(splits, vectors, np.arange(len(vectors))):
            paths[rows] = path
        return {"path": pa.array(paths, pa.string())}

    assignments = checkpoint(map_points(points, assign_paths, "path string"))
    cluster_ids = assignments.groupBy("path").agg(F.min("id").alias("cluster_id"))
    return assignments.join(broadcast(cluster_ids), "path").select(
        "id", "cluster_id", "path"
    )  # At most k ids.


def _assign_to_leaves(
    splits: Splits, vectors: np.ndarray, rows: np.ndarray, path: str = ""
) -> Iterator[tuple[str, np.ndarray]]:
    if path not in splits:
        yield path, rows
        return
    sides = _assign_split_sides(vectors[rows], splits[path])
    for side in (0, 1):
        yield from _assign_to_leaves(
            splits, vectors, rows[sides == side], f"{path}{side}"
        )


def _assign_split_sides(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return squared_distances(vectors, centroids).argmin(axis=1)


def _bisect_leaves(
    blocks: Blocks, splits: Splits, seeds: Splits, tolerance: float
) -> dict[str, tuple]:
    """Run 2-means on several leaves at once. Return each leaf's centroids and the statistics of its two children."""

    def compute_split_stats(
        active: Splits, previous: dict[str, tuple], _, vectors: np.ndarray
    ) -> np.ndarray:
        rows_by_leaf = dict(_assign_to_leaves(splits, vectors, np.arange(len(vectors))))
        stats = []
        for path, centroids in active.items():
            members = vectors[rows_by_leaf[path]]
            sides = _assign_split_sides(members, centroids)
            n_reassigned = (
                np.count_nonzero(
                    sides != _assign_split_sides(members, previous[path][0])
                )
                if path in previous
                else len(members)
            )
            stats.append(
                [
                    n_reassigned,
                    _ScatterStats.of(members[sides == 0]),
                    _ScatterStats.of(members[sides == 1]),
                ]
            )
        return np.array(stats, dtype=object)

    active, results = seeds, {}
    while active:
        stats = blocks.summarize(partial(compute_split_stats, active, results))
        unconverged = {}
        for (path, centroids), (n_reassigned, *children) in zip(active.items(), stats):
            if n_reassigned > tolerance * sum(child.size for child in children):
                results[path] = (centroids, *children)
                unconverged[path] = np.stack([child.mean for child in children])
        active = unconverged
    return results

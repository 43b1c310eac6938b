"""Centroid-based clustering of dense points: k-means and cosine k-medoids.

Each pass aggregates cluster totals locally, so only the k centres are transferred, not the points.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit

from shelfwise.operators.arrays import to_list_column, round_half_up
from shelfwise.operators.dense.blocks import Blocks, map_points
from shelfwise.operators.dense.distances import squared_distances
from shelfwise.operators.dense.points import normalize_points
from shelfwise.operators.ranking import DECIMALS


def find_nearest_centre(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centre index and distance. Ties after rounding go to the lowest index."""
    distances = np.sqrt(squared_distances(vectors, centres))
    nearest = round_half_up(distances).argmin(axis=1)
    return nearest, distances[np.arange(len(vectors)), nearest]


def compute_cluster_totals(
    vectors: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return one row per cluster: its vector count followed by the element-wise sum of its vectors."""
    return np.column_stack(
        [np.bincount(labels, column, k) for column in (None, *vectors.T)]
    )


def update_centres(centres: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. Empty clusters keep their previous centre."""
    return np.where(
        totals[:, :1] > 0, totals[:, 1:] / np.maximum(totals[:, :1], 1), centres
    )


def kmeans(
    points: DataFrame, k_values: Sequence[int], max_iterations: int = 20
) -> DataFrame:
    """Run Lloyd's algorithm for each ``k`` in shared passes and return ``id, k, cluster_id, distance``.

    Centres are initialised to the first ``k`` distinct vectors by id, which makes the result reproducible.
    """

    def compute_block_totals(
        models: list[np.ndarray], _, vectors: np.ndarray
    ) -> np.ndarray:
        return np.vstack(
            [
                compute_cluster_totals(
                    vectors, find_nearest_centre(vectors, m)[0], len(m)
                )
                for m in models
            ]
        )

    with Blocks.cached(points) as blocks:
        initial_points = blocks.first_distinct(max(k_values))
        models = [initial_points[1][:k] for k in k_values] if initial_points else []
        for _ in range(max_iterations if initial_points else 0):
            old_centres = np.vstack(models)
            new_centres = update_centres(
                old_centres, blocks.summarize(partial(compute_block_totals, models))
            )
            if np.array_equal(old_centres, new_centres):
                break
            models = np.split(
                new_centres, np.cumsum([len(model) for model in models[:-1]], dtype=int)
            )

    def assign_clusters(_, vectors: np.ndarray) -> dict:
        labels, distances = zip(
            *(find_nearest_centre(vectors, model) for model in models)
        )
        return {
            "cluster_id": to_list_column(np.column_stack(labels)),
            "distance": to_list_column(np.column_stack(distances)),
        }

    return (
        map_points(
            points, assign_clusters, "cluster_id array<bigint>, distance array<double>"
        )
        .withColumn("k", lit(list(k_values)))
        .select("id", inline(arrays_zip("k", "cluster_id", "distance")))
        .withColumn("cluster_id", col("cluster_id").cast("int"))
    )


def kmedoids(points: DataFrame, k: int, tolerance: float = 0.002) -> DataFrame:
    """Cluster the points around ``k`` medoids by cosine distance and return ``id, medoid_id, cosine``.

    A candidate's total cosine similarity to a cluster equals its dot product with the cluster's
    vector sum, so the exact best medoid is found in two passes without pairwise comparisons.
    Medoids are updated until none can reduce its cluster's total distance by more than the
    relative ``tolerance``.
    """
    normalized_points = normalize_points(points)

    def compute_block_totals(medoids: np.ndarray, _, vectors: np.ndarray) -> np.ndarray:
        return compute_cluster_totals(
            vectors, squared_distances(vectors, medoids).argmin(axis=1), len(medoids)
        )

    def find_medoid_candidates(
        medoids: np.ndarray, sums: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> list[tuple]:
        labels = squared_distances(vectors, medoids).argmin(axis=1)
        similarity = np.einsum("ij,ij->i", vectors, sums[labels])
        order = np.lexsort((ids, -similarity))
        best_candidates = [(-np.inf,)] * len(medoids)
        for row in order[np.unique(labels[order], return_index=True)[1]]:
            best_candidates[labels[row]] = (
                similarity[row],
                -ids[row],
                tuple(vectors[row]),
            )
        return best_candidates

    with Blocks.cached(normalized_points) as blocks:
        medoid_ids, medoids = blocks.first_distinct(k, DECIMALS) or ([], [])
        improving = len(medoids) > 0
        while improving:
            improving = False
            sizes, sums = np.hsplit(
                blocks.summarize(partial(compute_block_totals, medoids)), [1]
            )
            candidates = blocks.summarize(
                partial(find_medoid_candidates, medoids, sums),
                lambda a, b: list(map(max, a, b)),
            )
            for cluster, (similarity, negated_id, vector) in enumerate(candidates):
                if (
                    similarity - medoids[cluster] @ sums[cluster]
                    > tolerance * (sizes[cluster, 0] - similarity) + 1e-7
                ):
                    improving |= medoid_ids[cluster] != -negated_id
                    medoid_ids[cluster], medoids[cluster] = -negated_id, vector

    def assign_clusters(_, vectors: np.ndarray) -> dict:
        labels = squared_distances(vectors, medoids).argmin(axis=1)
        return {
            "medoid_id": medoid_ids[labels],
            "cosine": np.einsum("ij,ij->i", vectors, medoids[labels]),
        }

    return map_points(
        normalized_points, assign_clusters, "medoid_id bigint, cosine double"
    )

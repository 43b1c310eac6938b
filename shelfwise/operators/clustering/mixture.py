"""A Gaussian mixture with full covariances, fitted by expectation-maximisation.

MLlib's implementation uses raw densities, which underflow for outliers, and does not regularise a
component that collapses onto duplicate points. This one works in log space and regularises the covariances.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.arrays import HASH_MULTIPLIER, to_list_column
from shelfwise.operators.clustering.kmeans import (
    compute_cluster_totals,
    update_centres,
    find_nearest_centre,
)
from shelfwise.operators.dense.blocks import Blocks, map_points

_RIDGE = 1e-6
_NUM_INITS = 5
_LLOYD_PASSES = 4


@dataclass(frozen=True)
class GaussianMixture:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def expect(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's membership probabilities and log density (the E-step)."""
        log_probs = np.empty((len(vectors), len(self.weights)))
        for component, (mean, factor) in enumerate(
            zip(self.means, np.linalg.cholesky(self.covariances))
        ):
            whitened = (vectors - mean) @ np.linalg.inv(factor).T
            log_probs[:, component] = (
                -np.einsum("ij,ij->i", whitened, whitened) / 2
                - np.log(factor.diagonal()).sum()
            )
        log_probs += np.log(self.weights) - vectors.shape[1] * np.log(2 * np.pi) / 2
        max_log_prob = log_probs.max(axis=1, keepdims=True)
        scaled_probs = np.exp(log_probs - max_log_prob)
        total = scaled_probs.sum(axis=1, keepdims=True)
        return scaled_probs / total, (max_log_prob + np.log(total)).ravel()

    def moments(self, vectors: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
        """Return each component's weighted sum of outer products ``v v'``, where ``v = (1, vector - mean)``."""
        offsets = (
            np.column_stack([np.ones(len(vectors)), vectors - mean])
            for mean in self.means
        )
        return np.stack(
            [
                (offset.T * weight) @ offset
                for offset, weight in zip(offsets, probabilities.T)
            ]
        )

    def maximize(self, moments: np.ndarray) -> GaussianMixture:
        soft_counts = moments[:, 0, 0] + 1e-12
        shift = moments[:, 0, 1:] / soft_counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / soft_counts[:, None, None]
            - shift[:, :, None] * shift[:, None, :]
        )
        ridge = _RIDGE + 1e-12 * np.trace(moments, axis1=1, axis2=2) / soft_counts
        covariances += ridge[:, None, None] * np.eye(shift.shape[1])
        return GaussianMixture(
            soft_counts / soft_counts.sum(), self.means + shift, covariances
        )


def fit(
    points: DataFrame, k: int, tolerance: float = 1e-3, max_iterations: int = 1000
) -> GaussianMixture | None:
    """Fit ``k`` components to all points, or return None if the input is empty.

    Converges when both the change in mean log density and the fraction of points whose most likely component
    changed are at most ``tolerance``. Raises ``RuntimeError`` if it does not converge within ``max_iterations``.
    """

    def compute_block_stats(
        model: GaussianMixture, prev_model: GaussianMixture, _, vectors: np.ndarray
    ) -> tuple:
        (probs, log_density), (prev_probs, prev_log_density) = model.expect(
            vectors
        ), prev_model.expect(vectors)
        n_reassigned = np.count_nonzero(
            probs.argmax(axis=1) != prev_probs.argmax(axis=1)
        )
        log_likelihood_gain = (log_density - prev_log_density).sum()
        return model.moments(vectors, probs), np.array(
            [len(vectors), n_reassigned, log_likelihood_gain]
        )

    with Blocks.cached(points) as blocks:
        model = prev_model = _initialize_mixture(blocks, k)
        if model is None:
            return None
        for _ in range(max_iterations):
            moments, (n_points, *deltas) = blocks.summarize(
                partial(compute_block_stats, model, prev_model),
                lambda a, b: tuple(map(np.add, a, b)),
            )
            if model is not prev_model and np.abs(deltas).max() <= tolerance * n_points:
                return model
            prev_model, model = model, model.maximize(moments)
    raise RuntimeError(
        f"The mixture has not converged after {max_iterations} iterations."
    )


def _initialize_mixture(blocks: Blocks, k: int) -> GaussianMixture | None:
    """Initialise spherical components from the best of several k-means++ runs (Arthur and Vassilvitskii 2007).

    The runs share their passes over all points. Each centre is chosen by weighted sampling: the point with
    the smallest exponential variate divided by its weight is selected.
    """

    def sample_centres(
        run_centres: np.ndarray | None, ids: np.ndarray, vectors: np.ndarray
    ) -> list[tuple]:
        candidates = []
        for run in range(_NUM_INITS):
            weights = (
                1
                if run_centres is None
                else find_nearest_centre(vectors, run_centres[run])[1] ** 2 + 1e-200
            )
            keys = (
                -np.log(
                    _hash_to_uniform(
                        ids,
                        seed=run * k
                        + (0 if run_centres is None else run_centres.shape[1]),
                    )
                )
                / weights
            )
            candidates.append((keys.min(), tuple(vectors[keys.argmin()])))
        return candidates

    def compute_totals_and_errors(
        run_centres: np.ndarray, _, vectors: np.ndarray
    ) -> np.ndarray:
        assignments = (find_nearest_centre(vectors, centres) for centres in run_centres)
        return np.array(
            [
                compute_cluster_totals(
                    np.column_stack([vectors, distances**2]), labels, k
                )
                for labels, distances in assignments
            ]
        )

    run_centres = None
    for _ in range(k):
        samples = blocks.summarize(
            partial(sample_centres, run_centres), lambda a, b: list(map(min, a, b))
        )
        if samples is None:
            return None
        centres = np.array([[vector] for _, vector in samples])
        run_centres = (
            centres if run_centres is None else np.hstack([run_centres, centres])
        )
    for _ in range(_LLOYD_PASSES):
        sums = blocks.summarize(partial(compute_totals_and_errors, run_centres))
        run_centres = np.array(
            [
                update_centres(centres, totals[:, :-1])
                for centres, totals in zip(run_centres, sums)
            ]
        )

    errors = sums[:, :, -1].sum(axis=1)
    dimensions = run_centres.shape[2]
    variance = errors.min() / sums[0, :, 0].sum() / dimensions
    covariances = np.tile((variance + _RIDGE) * np.eye(dimensions), (k, 1, 1))
    return GaussianMixture(np.full(k, 1 / k), run_centres[errors.argmin()], covariances)


def _hash_to_uniform(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash each id to a uniform value between 0 and 1, independent of partitioning."""
    hashes = ids.astype(np.uint64)
    for _ in range(3):
        hashes = (
            (hashes ^ (hashes >> np.uint64(31))) + np.uint64(seed + 1)
        ) * HASH_MULTIPLIER
    return ((hashes >> np.uint64(12)) + 0.5) / 2.0**52


def predict_memberships(points: DataFrame, model: GaussianMixture | None) -> DataFrame:
    """Return ``id, cluster_id, probabilities, log_density`` for each point."""

    def predict_block(_, vectors: np.ndarray) -> dict:
        probabilities, log_density = model.expect(vectors)
        labels = probabilities.argmax(axis=1).astype(np.int32)
        return {
            "cluster_id": labels,
            "probabilities": to_list_column(probabilities),
            "log_density": log_density,
        }

    return map_points(
        points,
        predict_block,
        "cluster_id int, probabilities array<double>, log_density double",
    )


def components(spark: SparkSession, model: GaussianMixture | None) -> DataFrame:
    """Return the fitted parameters, one row per component."""
    parameters = (
        zip(model.weights.tolist(), model.means.tolist(), model.covariances.tolist())
        if model
        else []
    )
    schema = "cluster_id int, weight double, mean array<double>, covariance array<array<double>>"
    return spark.createDataFrame(
        [(cluster_id, *row) for cluster_id, row in enumerate(parameters)], schema
    )

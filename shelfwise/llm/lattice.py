"""Locality-sensitive hashing (LSH) of unit vectors to points of the E8 lattice (Jegou et al. 2008).

E8 is the best known quantiser in eight dimensions, so its cells separate fewer close pairs than cubes of
the same volume. Each hash table randomly projects a vector to blocks of eight coordinates, and the nearest
lattice points of all blocks define its home cell. Multi-probe lookups also check the nearest cells that
differ from the home cell in one block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from shelfwise.llm.text import mix64

# The 240 shortest vectors of E8: the offsets from a lattice point to its neighbouring cells.
E8_ROOTS = np.array(
    [root for root in product((-1.0, 0.0, 1.0), repeat=8) if root.count(0.0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if root.count(0.5) % 2 == 0]
)

# Candidate cell widths for tuning, each expressed as the per-coordinate standard deviation, in lattice units, of
# the difference between the projections of a pair at the similarity threshold.
_SPREADS = (0.08, 0.09, 0.1, 0.11, 0.12)
_NUM_TRIALS = 4000


def decode(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point along the last axis by decoding two cosets of D8 (Conway and Sloane 1982)."""
    int_points = _decode_d8(points)
    half_int_points = _decode_d8(points - 0.5) + 0.5
    int_is_closer = ((points - int_points) ** 2).sum(axis=-1) <= (
        (points - half_int_points) ** 2
    ).sum(axis=-1)
    return np.where(int_is_closer[..., None], int_points, half_int_points)


def _decode_d8(points: np.ndarray) -> np.ndarray:
    """Round to integers; if their sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.copysign(1, error)


def compute_probe_cells(
    projected: np.ndarray, probes: int, weights: np.ndarray
) -> np.ndarray:
    """Return each row's home cell key, followed by the keys of the ``probes`` nearest neighbouring cells.

    A key is the dot product of a lattice point's doubled coordinates and the random ``weights``.
    """
    home_points = decode(projected)
    home_keys = ((2 * home_points).astype(np.int64) * weights).sum(axis=(1, 2))[:, None]
    key_offsets = (weights @ (2 * E8_ROOTS.T).astype(np.int64)).ravel()
    probe_scores = ((projected - home_points).reshape(-1, 8) @ E8_ROOTS.T).reshape(
        len(projected), -1
    )
    keys = [home_keys]
    for _ in range(probes):
        nearest_idx = probe_scores.argmax(axis=1, keepdims=True)
        np.put_along_axis(probe_scores, nearest_idx, -np.inf, axis=1)
        keys.append(home_keys + key_offsets[nearest_idx])
    return np.hstack(keys)


def meet(left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
    """Check each row for a collision: either side's home cell is in the other's ``compute_probe_cells`` keys."""
    return ((left_keys == right_keys[:, :1]) | (right_keys == left_keys[:, :1])).any(
        axis=1
    )


@dataclass(frozen=True)
class LatticeTables:
    tables: int
    blocks: int
    probes: int
    scale: float
    seed: int

    @classmethod
    def tuned(
        cls, min_cells: float, threshold: float, recall: float, probes: int, seed: int
    ) -> LatticeTables:
        """Choose the coarsest tables that spread unrelated vectors over at least ``min_cells`` cells.

        Uses enough tables to reach ``recall`` at ``threshold``. A Gaussian projection turns a distance
        into Gaussian noise regardless of the data, so the collision probabilities of both similar and
        unrelated pairs are estimated by simulation.
        """
        rng = np.random.default_rng(seed)
        distance = math.sqrt(max(2 - 2 * threshold, 1e-4))

        def estimate_collision_prob(spread: float, blocks: int, probes: int) -> float:
            points = rng.uniform(0, 2, (_NUM_TRIALS, blocks, 8))
            weights = _generate_hash_weights(rng, blocks)
            perturbed = points + rng.normal(0, spread, points.shape)
            collisions = meet(
                compute_probe_cells(points, probes, weights),
                compute_probe_cells(perturbed, probes, weights),
            ).sum()
            return (collisions + 1) / (_NUM_TRIALS + 2)

        def evaluate_spread(spread: float) -> tuple[float, float, int]:
            random_collision_prob = estimate_collision_prob(
                spread / distance * math.sqrt(2), blocks=1, probes=0
            )
            blocks = math.ceil(
                math.log(max(min_cells, 2)) / -math.log(random_collision_prob)
            )
            return random_collision_prob**-blocks, spread, blocks

        _, spread, blocks = min(map(evaluate_spread, _SPREADS))
        tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(-estimate_collision_prob(spread, blocks, probes))
        )
        return cls(tables, blocks, probes, spread / distance, seed)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the ``compute_probe_cells`` keys of same-dimension unit vectors, concatenated across tables.

        Vectors of a different dimension hash to different cells.
        """
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        keys = []
        for _ in range(self.tables):
            projection = rng.normal(
                0, self.scale, (unit_vectors.shape[1], 8 * self.blocks)
            )
            projected = unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
            table_keys = compute_probe_cells(
                projected.reshape(-1, self.blocks, 8),
                self.probes,
                _generate_hash_weights(rng, self.blocks),
            )
            keys.append(table_keys + rng.integers(2**63))
        return mix64(np.hstack(keys).view(np.uint64)).view(np.int64)


def _generate_hash_weights(rng: np.random.Generator, blocks: int) -> np.ndarray:
    return rng.integers(2**63, size=(blocks, 8))

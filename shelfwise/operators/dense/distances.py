"""Euclidean distances between probes (query points) and the points of a single cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfwise.operators.arrays import Pairs, Rows, to_matrix, rank_in_runs, values
from shelfwise.operators.tiles import Batches

# Sized so that a distance matrix fits in the CPU cache.
_PROBES_PER_BATCH = 512
_POINTS_PER_BOX = 512

_PAIRS_PER_PORTION = 500_000
_DOT_PRODUCT_ERROR = 1e-12
_NO_LABEL = np.iinfo(np.int64).min

# Parallel arrays of probe row indices, candidate row indices and distances.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
_EMPTY_MATCHES = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute each point's squared distance to a few centres, using differences to stay accurate at any magnitude."""
    sq_distances = np.zeros((len(centres), len(points)))
    for point_coords, centre_coords in zip(np.ascontiguousarray(points.T), centres.T):
        sq_distances += (point_coords - centre_coords[:, None]) ** 2
    return sq_distances.T


def same_label_mask(probes: Rows, candidates: Rows) -> np.ndarray:
    """Return a mask of the probe-candidate pairs with the same ``label``. Missing labels never match."""
    return values(probes, "label", _NO_LABEL)[:, None] == values(
        candidates, "label", _NO_LABEL + 1
    )


def find_close_pairs(
    candidates: pa.Table,
    batches: Batches,
    k: int | None = None,
    per_label: bool = False,
) -> Iterator[Pairs]:
    """Yield the pairs within each probe's ``radius``, with their distances.

    If ``k`` is set, keep only each probe's ``k`` nearest. Candidates with the probe's ``label`` are
    skipped. If the points have a ``core`` distance, a pair's distance is at least that of either core.
    Set ``per_label`` when only each label's nearest pairs matter: its probes then share a shrinking radius.
    """
    boxes = list(
        _split_into_boxes(to_matrix(candidates), np.arange(candidates.num_rows))
    )
    for probes in batches:
        search = _BatchSearch(probes, candidates, boxes, per_label)
        for matches in search.everything() if k is None else [search.nearest(k)]:
            yield Pairs(probes, candidates, *matches)


class _BoundingBox:
    """A group of nearby points, pruned together when their bounding box is outside a probe's radius."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.points, self.rows = points, rows
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.origin = np.median(points, axis=0)
        shifted = points - self.origin
        self.factors = np.vstack(
            [
                -2 * shifted.T,
                _squared_norms(shifted) * (1 - _DOT_PRODUCT_ERROR),
                np.ones(len(rows)),
            ]
        )

    def gaps(self, probes: np.ndarray) -> np.ndarray:
        return np.sqrt(_squared_norms(probes - probes.clip(self.low, self.high)))

    def estimates(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower bounds on the squared distances, from a matrix product, and each probe's maximum error."""
        shifted = probes - self.origin
        sq_norms = _squared_norms(shifted)
        sq_distances = (
            np.column_stack(
                [shifted, np.ones(len(probes)), sq_norms * (1 - _DOT_PRODUCT_ERROR)]
            )
            @ self.factors
        )
        return sq_distances, 4 * _DOT_PRODUCT_ERROR * (
            sq_norms + self.factors[-2].max()
        )


def _split_into_boxes(points: np.ndarray, rows: np.ndarray) -> Iterator[_BoundingBox]:
    if len(rows) <= _POINTS_PER_BOX:
        yield _BoundingBox(points, rows)
        return
    for half in np.array_split(np.argsort(points[:, points.var(axis=0).argmax()]), 2):
        yield from _split_into_boxes(points[half], rows[half])


class _BatchSearch:
    """Search state for one batch of probes over the bounding boxes of a cell."""

    def __init__(
        self, probes: Rows, candidates: Rows, boxes: list[_BoundingBox], per_label: bool
    ):
        self.boxes = boxes
        self.vectors = to_matrix(probes)
        self.radius = values(probes, "radius")
        self.gaps = np.stack([box.gaps(self.vectors) for box in boxes])
        self.ids = values(candidates, "id")
        self.own_cores = values(probes, "core", 0.0)
        self.cores = values(candidates, "core", 0.0)
        self.own_labels = (
            values(probes, "label", _NO_LABEL)
            if "label" in probes.column_names
            else None
        )
        self.labels = values(candidates, "label", _NO_LABEL + 1)
        self.team = (
            np.unique(self.own_labels, return_inverse=True)[1]
            if per_label
            else np.arange(probes.num_rows)
        )

    def everything(self) -> Iterator[Matches]:
        buffer = []
        for box, box_distances in zip(self.boxes, self.gaps):
            for matches in self._measure(box, box_distances <= self.radius):
                buffer.append(matches)
                if _count_matches(buffer) >= _PAIRS_PER_PORTION:
                    yield _concat_matches(buffer)
                    buffer = []
        yield _concat_matches(buffer)

    def nearest(self, k: int) -> Matches:
        """Find each probe's ``k`` nearest points, searching its closest box first to shrink the radius for the rest."""
        is_closest_box = self.gaps.argmin(axis=0) == np.arange(len(self.boxes))[:, None]
        matches = []
        for pass_mask in (is_closest_box, ~is_closest_box):
            for box, box_distances, probe_mask in zip(self.boxes, self.gaps, pass_mask):
                matches += self._measure(
                    box, probe_mask & (box_distances <= self.radius), k
                )
                if _count_matches(matches) > 3 * k * len(self.radius):
                    matches = [self._cut(matches, k)]
            matches = [self._cut(matches, k)]
        return matches[0]

    def _measure(
        self, box: _BoundingBox, active: np.ndarray, k: int | None = None
    ) -> Iterator[Matches]:
        """Prefilter candidates for the ``active`` probes by estimated distance, then compute exact distances."""
        labels = self.labels[box.rows]
        if self.own_labels is not None and labels.min() == labels.max():
            active = active & (self.own_labels != labels[0])
        active = np.flatnonzero(active & (self.own_cores <= self.radius))
        for start in range(0, len(active), _PROBES_PER_BATCH):
            rows = active[start : start + _PROBES_PER_BATCH]
            sq_distances, error = box.estimates(self.vectors[rows])
            is_candidate = sq_distances <= self.radius[rows, None] ** 2
            if self.own_labels is not None:
                is_candidate &= self.own_labels[rows, None] != labels
            if k is not None and np.count_nonzero(is_candidate) > 8 * k * len(rows):
                sq_cores = self.cores[box.rows] ** 2 * (1 - _DOT_PRODUCT_ERROR)
                sq_distances = np.where(
                    is_candidate, np.maximum(sq_distances, sq_cores), np.inf
                )
                kth = (
                    sq_distances.min(axis=1)
                    if k == 1
                    else np.partition(sq_distances, k - 1, axis=1)[:, k - 1]
                )
                is_candidate &= sq_distances <= (kth + error)[:, None]

            probe_idx, point_idx = np.divmod(
                np.flatnonzero(is_candidate), len(box.rows)
            )
            distance = np.sqrt(
                _squared_norms(self.vectors[rows[probe_idx]] - box.points[point_idx])
            )
            probe_idx = rows[probe_idx]
            point_idx = box.rows[point_idx]
            distance = np.maximum(
                distance, np.maximum(self.own_cores[probe_idx], self.cores[point_idx])
            )
            in_radius = distance <= self.radius[probe_idx]
            yield probe_idx[in_radius], point_idx[in_radius], distance[in_radius]

    def _cut(self, found: list[Matches], k: int) -> Matches:
        """Keep each probe's ``k`` nearest, breaking ties by lowest id, and shrink its radius to the k-th distance."""
        probe_idx, point_idx, distance = _concat_matches(found)
        order = np.lexsort((self.ids[point_idx], distance, probe_idx))
        rank = rank_in_runs(probe_idx[order])
        kth = order[rank == k - 1]
        selected = order[rank < k]
        group_radius = np.full(len(self.radius), np.inf)
        np.minimum.at(group_radius, self.team[probe_idx[kth]], distance[kth])
        self.radius = np.minimum(self.radius, group_radius[self.team])
        return probe_idx[selected], point_idx[selected], distance[selected]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _count_matches(chunks: list[Matches]) -> int:
    return sum(len(probe_idx) for probe_idx, _, _ in chunks)


def _concat_matches(chunks: list[Matches]) -> Matches:
    return tuple(map(np.concatenate, zip(_EMPTY_MATCHES, *chunks)))

"""An R-tree over the count vectors of sets, used for the similarity join within one tile.

The elements of a set are hashed into buckets, and the per-bucket counts form the set's count vector.
In each bucket, two sets share at most the smaller of their counts, so the sum of the element-wise minima
bounds their overlap. The upper corners of two bounding boxes bound it for all the vectors they contain
(Zhang et al. 2017, "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes").
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from shelfwise.llm.text import RaggedArray

FANOUT = 8

_ELEMENTS_PER_BATCH = 2**20


class BoundingBoxes(NamedTuple):
    """One level of an R-tree. The children of box ``i`` start at index ``i * FANOUT`` in the level below."""

    corner: np.ndarray
    smallest_set: np.ndarray
    largest_set: np.ndarray

    def parents(self) -> BoundingBoxes:
        offsets = np.arange(0, len(self.corner), FANOUT)
        return BoundingBoxes(
            np.maximum.reduceat(self.corner, offsets),
            np.minimum.reduceat(self.smallest_set, offsets),
            np.maximum.reduceat(self.largest_set, offsets),
        )


def build_count_vectors(sets: RaggedArray, bucket_bits: int) -> np.ndarray:
    """Build a count vector for each set of hashes. The leading ``bucket_bits`` of a hash select its bucket."""
    buckets = (sets.values >> np.uint64(64 - bucket_bits)).view(np.int64)
    counts = np.bincount(
        (sets.owners() << bucket_bits) + buckets,
        minlength=len(sets.sizes) << bucket_bits,
    )
    return counts.astype(np.min_scalar_type(counts.max())).reshape(len(sets.sizes), -1)


def meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``threshold``, given two sets' overlap and summed sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def find_candidate_pairs(
    vectors: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the (left, right) row pairs that the overlap bound cannot prune, using a dual-tree traversal.

    The two sides must be disjoint or identical. In a self-join, each pair of distinct rows is returned once.
    """
    is_self_join = left_rows[0] == right_rows[0]
    height = 1
    while FANOUT**height < max(len(left_rows), len(right_rows)):
        height += 1
    left_rows, left_levels = _bulk_load(vectors, left_rows, height)
    right_rows, right_levels = (
        (left_rows, left_levels)
        if is_self_join
        else _bulk_load(vectors, right_rows, height)
    )

    left = right = np.zeros(1, dtype=np.int64)
    left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
    for left_boxes, right_boxes in zip(reversed(left_levels), reversed(right_levels)):
        left = np.add.outer(left * FANOUT, left_child).ravel()
        right = np.add.outer(right * FANOUT, right_child).ravel()
        is_valid = (
            (left < len(left_boxes.corner))
            & (right < len(right_boxes.corner))
            & ((left <= right) | ~is_self_join)
        )
        left, right = left[is_valid], right[is_valid]
        max_overlap = _compute_pair_sums(
            np.minimum, left_boxes.corner, right_boxes.corner, left, right
        )
        max_overlap = np.minimum(
            max_overlap,
            np.minimum(left_boxes.largest_set[left], right_boxes.largest_set[right]),
        )
        is_candidate = meets_jaccard_threshold(
            max_overlap,
            left_boxes.smallest_set[left] + right_boxes.smallest_set[right],
            threshold,
        )
        left = left[is_candidate]
        right = right[is_candidate]
    left, right = left_rows[left], right_rows[right]
    return left[left != right], right[left != right]


def compute_intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of each pair of sets, using bitmaps of the elements in multiple sets."""
    if not len(left) or not len(sets.values):
        return np.zeros(len(left), dtype=np.int64)
    _, element_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    word, bit = np.divmod(
        (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]], 64
    )
    bitmaps = np.zeros((len(sets.sizes), is_shared.sum() // 64 + 1), dtype=np.uint64)
    np.add.at(
        bitmaps,
        (sets.owners()[is_shared[element_ids]], word),
        np.uint64(1) << bit.view(np.uint64),
    )
    return _compute_pair_sums(
        lambda a, b: np.bitwise_count(a & b), bitmaps, bitmaps, left, right
    )


def _bulk_load(
    vectors: np.ndarray, rows: np.ndarray, height: int
) -> tuple[np.ndarray, list[BoundingBoxes]]:
    """Return the rows in leaf order and the tree levels bottom-up. Nodes split on their widest axis or on set size."""

    def sort_in_leaf_order(node_rows: np.ndarray, child_size: int) -> np.ndarray:
        if child_size == 1:
            return node_rows
        coords = np.column_stack(
            [vectors[node_rows], vectors[node_rows].sum(axis=1, dtype=np.int64)]
        )
        node_rows = node_rows[
            np.argsort(coords[:, np.ptp(coords, axis=0).argmax()], kind="stable")
        ]
        children = np.split(node_rows, range(child_size, len(node_rows), child_size))
        return np.concatenate(
            [sort_in_leaf_order(child, child_size // FANOUT) for child in children]
        )

    rows = sort_in_leaf_order(rows, FANOUT ** (height - 1))
    sizes = vectors[rows].sum(axis=1, dtype=np.int64)
    levels = [BoundingBoxes(vectors[rows], sizes, sizes)]
    while len(levels) < height:
        levels.append(levels[-1].parents())
    return rows, levels


def _compute_pair_sums(
    combine: Callable,
    left_matrix: np.ndarray,
    right_matrix: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    sums = np.empty(len(left), dtype=np.int64)
    batch_size = _ELEMENTS_PER_BATCH // left_matrix.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        sums[batch] = combine(left_matrix[left[batch]], right_matrix[right[batch]]).sum(
            axis=1
        )
    return sums

"""Brute-force reference implementations of clustering, using a full distance matrix of points sorted by id."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache

import numpy as np

from tests.support.exports import Export


@cache
def points(export: Export) -> tuple[list[int], np.ndarray]:
    rows = sorted(
        (row["book_id"], row["embedding"])
        for row in export["book_vectors"]
        if len(row["embedding"] or []) == 16
        and np.isfinite(np.array(row["embedding"], dtype=float)).all()
    )
    return [row[0] for row in rows], np.array([row[1] for row in rows]).reshape(-1, 16)


def load_unit_vectors(export: Export) -> tuple[list[int], np.ndarray]:
    ids, vectors = points(export)
    norms = np.linalg.norm(vectors, axis=1)
    return [ids[i] for i in np.flatnonzero(norms)], vectors[norms > 0] / norms[
        norms > 0, None
    ]


def pairwise_distances(
    vectors: np.ndarray, others: np.ndarray | None = None
) -> np.ndarray:
    others = vectors if others is None else others
    return (
        np.array([np.linalg.norm(vectors - other, axis=1) for other in others])
        .reshape(len(others), len(vectors))
        .T
    )


def connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def dbscan(
    ids: list[int], distances: np.ndarray, eps: float, min_samples: int
) -> list[dict]:
    is_neighbor = (distances.round(6) <= eps) | np.eye(len(ids), dtype=bool)
    is_core = is_neighbor.sum(axis=1) >= min_samples
    components = connected_components(is_neighbor & is_core & is_core[:, None])
    rows = []
    for i, book_id in enumerate(ids):
        cluster_id = min(
            (ids[root] for root in components[is_neighbor[i] & is_core]), default=None
        )
        point_type = (
            "core" if is_core[i] else "noise" if cluster_id is None else "border"
        )
        n_neighbors = int(is_neighbor[i].sum())
        rows.append(
            {
                "book_id": book_id,
                "n_neighbors": n_neighbors,
                "point_type": point_type,
                "cluster_id": cluster_id,
            }
        )
    return rows


def levels(
    ids: list[int], distances: np.ndarray, thresholds: list[float], min_samples: int
) -> list[dict]:
    labels_by_level = [
        [
            row["cluster_id"] if row["point_type"] == "core" else None
            for row in dbscan(ids, distances, eps, min_samples)
        ]
        for eps in thresholds
    ]
    return [
        {
            "book_id": book_id,
            "level": level,
            "cluster_id": cluster_id,
            "parent_id": None if cluster_id is None else parent_id,
        }
        for level, (labels, parent_labels) in enumerate(
            zip(labels_by_level, [*labels_by_level[1:], [None] * len(ids)]), 1
        )
        for book_id, cluster_id, parent_id in zip(ids, labels, parent_labels)
    ]


def _prim_order(reachability: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return Prim's visit order and each point's incoming edge weight. Components are contiguous in this order."""
    order = []
    edge_weights = []
    min_distances = np.full(len(reachability), np.inf)
    unvisited = np.arange(len(reachability))
    while len(unvisited):
        order.append(unvisited[min_distances[unvisited].argmin()])
        edge_weights.append(min_distances[order[-1]])
        unvisited = unvisited[unvisited != order[-1]]
        min_distances = np.minimum(min_distances, reachability[order[-1]])
    return np.array(order), np.array(edge_weights)


def hdbscan(ids: list[int], distances: np.ndarray, size: int = 5) -> list[dict]:
    """Run HDBSCAN top-down.

    Remove each cluster's heaviest spanning tree edges until several components, or none, have at least ``size`` points.
    """
    labels = dict.fromkeys(ids)
    if len(ids) >= size:
        core_distances = np.sort(distances, axis=1)[:, size - 1]
        order, edge_weights = _prim_order(
            np.maximum(np.maximum(distances, core_distances), core_distances[:, None])
            .round(6)
            .clip(1e-6)
        )

        def select_clusters(
            members: np.ndarray, birth_distance: float
        ) -> tuple[float, list[np.ndarray]]:
            stability, large_components = 0.0, [members]
            while len(large_components) == 1:
                remaining = large_components[0]
                max_weight = edge_weights[remaining[1:]].max()
                components = np.split(
                    remaining,
                    np.flatnonzero(edge_weights[remaining[1:]] == max_weight) + 1,
                )
                large_components = [
                    component for component in components if len(component) >= size
                ]
                stability += (
                    len(remaining)
                    - (len(large_components[0]) if len(large_components) == 1 else 0)
                ) * (1 / max_weight - 1 / birth_distance)
            children = [
                select_clusters(component, max_weight) for component in large_components
            ]
            child_stability = sum(total for total, _ in children)
            if stability >= child_stability and birth_distance < np.inf:
                return stability, [members]
            return child_stability, [
                cluster for _, selected in children for cluster in selected
            ]

        for cluster in select_clusters(np.arange(len(ids)), np.inf)[1]:
            labels |= {ids[i]: ids[order[cluster].min()] for i in order[cluster]}
    return [
        {"book_id": book_id, "cluster_id": label} for book_id, label in labels.items()
    ]


def first_distinct(vectors: np.ndarray, count: int) -> np.ndarray:
    return np.array(list(dict.fromkeys(map(tuple, vectors)))[:count])


def lloyd(vectors: np.ndarray, k: int) -> tuple[list[int], list[float]]:
    if not len(vectors):
        return [], []
    centroids = first_distinct(vectors, k)
    for _ in range(21):
        distances = pairwise_distances(vectors, centroids)
        labels = distances.round(6).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = vectors[labels == cluster].mean(axis=0)
    return labels.tolist(), distances[np.arange(len(labels)), labels].tolist()


@cache
def text_vectors(export: Export) -> tuple[list[int], list[str], np.ndarray]:
    """Return the cleaned corpus's sorted book ids, sorted terms and dense TF-IDF matrix."""
    ids = sorted(row["book_id"] for row in export.sql("clean_corpus"))
    weights = export.sql("tfidf")
    terms = sorted({row["term"] for row in weights})
    row_index, column_index = (
        {key: i for i, key in enumerate(keys)} for keys in (ids, terms)
    )
    matrix = np.zeros((len(ids), len(terms)))
    for row in weights:
        matrix[row_index[row["book_id"]], column_index[row["term"]]] = row["weight"]
    return ids, terms, matrix


def top_five_indices(scores: np.ndarray, count: int = 5) -> list[int]:
    """Return the indices of the top ``count`` positive rounded scores, breaking ties by lowest index."""
    return [
        i
        for i in np.argsort(-scores.round(6), kind="stable")[:count]
        if scores[i].round(6) > 0
    ]


def neighbor_recall(
    result: list[dict], ids: list[int], unit_vectors: np.ndarray, k: int
) -> float:
    """Assert that each point has ``k`` ranked neighbors with correct cosine similarities, and return recall@k."""
    index_by_id = {book_id: i for i, book_id in enumerate(ids)}
    neighbors_by_id = defaultdict(list)
    hits = []
    for row in sorted(
        result, key=lambda row: (-round(row["cosine"], 6), row["other_id"])
    ):
        neighbors_by_id[row["book_id"]].append(row)
    for book_id, vector in zip(ids, unit_vectors):
        cosines, rows = unit_vectors @ vector, neighbors_by_id[book_id]
        top_cosines = np.sort(np.delete(cosines, index_by_id[book_id]))[-k:]
        neighbor_indices = [index_by_id[row["other_id"]] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, len(top_cosines) + 1))
        assert len(set(neighbor_indices) - {index_by_id[book_id]}) == len(top_cosines)
        assert np.allclose(
            [row["cosine"] for row in rows],
            cosines[neighbor_indices],
            rtol=0,
            atol=1e-12,
        )
        hits.extend(cosines[neighbor_indices].round(6) >= top_cosines[:1].round(6))
    return np.mean(hits or [1])


def check_approximate_dbscan(
    result: list[dict],
    ids: list[int],
    distances: np.ndarray,
    eps: float,
    min_samples: int,
):
    """Compare with exact DBSCAN, allowing a few missed points and cluster splits but no false core points or merges."""
    actual = sorted(result, key=lambda row: row["book_id"])
    expected = dbscan(ids, distances, eps, min_samples)
    assert [row["book_id"] for row in actual] == ids
    confusion_matrix = Counter()
    cluster_overlaps = defaultdict(Counter)
    for actual_row, expected_row, point_distances in zip(actual, expected, distances):
        confusion_matrix[expected_row["point_type"], actual_row["point_type"]] += 1
        assert (actual_row["cluster_id"] is None) == (
            actual_row["point_type"] == "noise"
        )
        if actual_row["point_type"] == "core":
            assert (
                expected_row["point_type"] == "core"
                and actual_row["cluster_id"] <= actual_row["book_id"]
            )
            assert (
                expected[ids.index(actual_row["cluster_id"])]["cluster_id"]
                == expected_row["cluster_id"]
            )
            cluster_overlaps[expected_row["cluster_id"]][actual_row["cluster_id"]] += 1
        if actual_row["point_type"] == "border":
            neighbors = (
                actual[i] for i in np.flatnonzero(point_distances.round(6) <= eps)
            )
            assert any(
                row["point_type"] == "core"
                and row["cluster_id"] == actual_row["cluster_id"]
                for row in neighbors
            )
    n_core, n_border = (
        sum(row["point_type"] == point_type for row in expected)
        for point_type in ("core", "border")
    )
    assert confusion_matrix["core", "core"] >= 0.95 * n_core
    assert confusion_matrix["core", "noise"] + confusion_matrix[
        "border", "noise"
    ] <= 0.05 * (n_core + n_border)
    assert (
        sum(max(overlaps.values()) for overlaps in cluster_overlaps.values())
        >= 0.9 * n_core
    )


def silhouettes(
    ids: list[int], distances: np.ndarray, labels: list[int | None]
) -> list[dict]:
    members = {
        label: np.flatnonzero(np.array(labels) == label)
        for label in sorted(set(labels) - {None})
    }
    rows = []
    for book_id, squared_distances, label in zip(ids, distances**2, labels):
        if label is not None:
            mean_distances = {
                other: squared_distances[indices].mean()
                for other, indices in members.items()
                if other != label
            }
            nearest = min(
                mean_distances,
                key=lambda other: round(mean_distances[other], 6),
                default=None,
            )
            score = None
            if mean_distances:
                intra_distance = squared_distances[members[label]].sum() / max(
                    len(members[label]) - 1, 1
                )
                inter_distance = mean_distances[nearest]
                is_degenerate = (
                    len(members[label]) == 1
                    or round(max(intra_distance, inter_distance), 6) == 0
                )
                score = (
                    0.0
                    if is_degenerate
                    else (inter_distance - intra_distance)
                    / max(intra_distance, inter_distance)
                )
            rows.append(
                {
                    "book_id": book_id,
                    "cluster_id": label,
                    "nearest_cluster_id": nearest,
                    "silhouette": score,
                }
            )
    return rows

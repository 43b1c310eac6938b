"""Test dense embedding queries against brute-force distance matrices."""

import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from shelfwise.queries import embeddings
from tests.support import plain_clusters as plain
from tests.support.exports import assert_same_rows, parametrize_queries, select_columns


@pytest.fixture(scope="module")
def ids(export) -> list[int]:
    return plain.points(export)[0]


@pytest.fixture(scope="module")
def vectors(export) -> np.ndarray:
    return plain.points(export)[1]


@pytest.fixture(scope="module")
def apart(vectors) -> np.ndarray:
    return plain.pairwise_distances(vectors)


def column_in_id_order(rows: list[dict], ids: list[int], column: str) -> np.ndarray:
    """Return a column's values in ``ids`` order, asserting that there is exactly one row per ID."""
    sorted_rows = sorted(rows, key=lambda row: row["book_id"])
    assert [row["book_id"] for row in sorted_rows] == ids
    return np.array([row[column] for row in sorted_rows])


@parametrize_queries(embeddings.eps_neighbors)
def test_eps_neighbors(result, ids, apart):
    pairs = np.argwhere(np.triu(apart.round(6) <= 0.5, 1))
    assert_same_rows(
        result,
        [{"id_a": ids[a], "id_b": ids[b], "distance": apart[a, b]} for a, b in pairs],
    )


@parametrize_queries(embeddings.core_distances)
def test_core_distances(result, ids, apart):
    assert_same_rows(
        result,
        [
            {"book_id": book_id, "core_distance": np.sort(row)[4]}
            for book_id, row in zip(ids, apart)
        ],
    )


@parametrize_queries(embeddings.dbscan_point_types)
def test_dbscan_point_types(result, ids, apart):
    assert_same_rows(
        result,
        select_columns(
            plain.dbscan(ids, apart, 0.5, 5), "book_id", "n_neighbors", "point_type"
        ),
    )


@parametrize_queries(embeddings.dbscan_vectors)
def test_dbscan_clusters(result, ids, apart):
    assert_same_rows(
        result,
        select_columns(
            plain.dbscan(ids, apart, 0.5, 5), "book_id", "point_type", "cluster_id"
        ),
    )


@parametrize_queries(embeddings.dbscan_approx)
def test_approximate_dbscan_clusters(result, ids, apart):
    plain.check_approximate_dbscan(result, ids, apart, 0.5, 5)


@parametrize_queries(embeddings.dbscan_sweep)
def test_dbscan_sweep(result, ids, apart):
    expected = []
    for eps in ("0.3", "0.5", "0.8"):
        for min_samples in (3, 5, 10):
            rows = plain.dbscan(ids, apart, float(eps), min_samples)
            type_counts = Counter(row["point_type"] for row in rows)
            sizes = Counter(
                row["cluster_id"] for row in rows if row["cluster_id"] is not None
            )
            expected.append(
                {
                    "eps": Decimal(eps),
                    "min_samples": min_samples,
                    "n_clusters": len(sizes),
                }
                | {
                    f"n_{point_type}": type_counts[point_type]
                    for point_type in ("core", "border", "noise")
                }
                | {"largest_cluster": max(sizes.values(), default=0)}
            )
    assert_same_rows(result, expected)


@parametrize_queries(embeddings.hdbscan_levels)
def test_hdbscan_levels(result, ids, apart):
    assert_same_rows(result, plain.levels(ids, apart, [0.3, 0.5, 0.8], 5))


@parametrize_queries(embeddings.agglomerative_levels)
def test_single_linkage_levels(result, ids, apart):
    expected = plain.levels(ids, apart, [0.25, 0.5, 0.75, 1.0], 1)
    assert_same_rows(
        select_columns(result, "book_id", "level", "cluster_id", "parent_id"), expected
    )
    sizes = Counter((row["level"], row["cluster_id"]) for row in expected)
    assert all(
        row["cluster_size"] == sizes[row["level"], row["cluster_id"]] for row in result
    )


@parametrize_queries(embeddings.hdbscan_clusters)
def test_hdbscan_clusters(result, ids, apart):
    assert_same_rows(result, plain.hdbscan(ids, apart))


@parametrize_queries(embeddings.vector_neighbors_approx)
def test_cosine_neighbors(result, export):
    assert plain.neighbor_recall(result, *plain.load_unit_vectors(export), k=10) >= 0.9


@parametrize_queries(embeddings.kmeans_lloyd)
def test_kmeans(result, ids, vectors):
    expected = zip(ids, *plain.lloyd(vectors, 8))
    assert_same_rows(
        result,
        [dict(zip(("book_id", "cluster_id", "distance"), row)) for row in expected],
    )


@parametrize_queries(embeddings.kmeans_sweep)
def test_kmeans_sweep(result, vectors):
    expected = []
    for k in (2, 4, 8, 16):
        labels, distances = plain.lloyd(vectors, k)
        sizes = Counter(labels).values()
        size_stats = {
            "smallest_cluster": min(sizes, default=0),
            "largest_cluster": max(sizes, default=0),
        }
        expected.append(
            {
                "k": k,
                "n_clusters": len(sizes),
                "sse": math.fsum(distance**2 for distance in distances),
                **size_stats,
            }
        )
    assert_same_rows(result, expected)


def dbscan_and_kmeans_labels(ids, vectors, distance_matrix) -> list[tuple]:
    return list(
        zip(
            (row["cluster_id"] for row in plain.dbscan(ids, distance_matrix, 0.5, 5)),
            plain.lloyd(vectors, 8)[0],
        )
    )


@parametrize_queries(embeddings.cluster_silhouettes)
def test_silhouettes(result, ids, vectors, apart):
    labels_by_method = zip(
        ("dbscan", "kmeans"), zip(*dbscan_and_kmeans_labels(ids, vectors, apart))
    )
    expected = [
        {"method": method} | row
        for method, labels in labels_by_method
        for row in plain.silhouettes(ids, apart, labels)
    ]
    assert_same_rows(result, expected)


@parametrize_queries(embeddings.book_map)
def test_book_map_matches_dbscan_labels_and_pca_projection(result, ids, vectors, apart):
    columns = "book_id", "point_type", "cluster_id"
    assert_same_rows(
        select_columns(result, *columns),
        select_columns(plain.dbscan(ids, apart, 0.5, 5), *columns),
    )
    if ids:
        centered = vectors - vectors.mean(axis=0)
        for column, axis in zip("xy", np.linalg.svd(centered, full_matrices=False).Vh):
            expected = centered @ axis * np.sign(axis[np.abs(axis).round(6).argmax()])
            assert column_in_id_order(result, ids, column) == pytest.approx(
                expected, abs=1e-8
            )


@parametrize_queries(embeddings.cluster_overlap)
def test_cluster_overlap(result, ids, vectors, apart):
    contingency = Counter(dbscan_and_kmeans_labels(ids, vectors, apart)).items()
    assert_same_rows(
        result,
        [
            {"dbscan_cluster_id": a, "kmeans_cluster_id": b, "n_points": n}
            for (a, b), n in contingency
        ],
    )


@parametrize_queries(embeddings.compare_clusterings)
def test_adjusted_rand_index(result, ids, vectors, apart):
    labels = dbscan_and_kmeans_labels(ids, vectors, apart)
    pairs_dbscan, pairs_kmeans, pairs_both = (
        sum(
            math.comb(n, 2)
            for n in Counter(label[selector] for label in labels).values()
        )
        for selector in (0, 1, slice(2))
    )
    expected_index = pairs_dbscan * pairs_kmeans / max(math.comb(len(ids), 2), 1)
    max_index = (pairs_dbscan + pairs_kmeans) / 2
    expected = {
        "n_points": len(ids),
        "n_noise": sum(label[0] is None for label in labels),
    }
    expected |= {
        "pairs_dbscan": pairs_dbscan,
        "pairs_kmeans": pairs_kmeans,
        "pairs_both": pairs_both,
    }
    assert_same_rows(
        result,
        [
            expected
            | {
                "adjusted_rand": (
                    (pairs_both - expected_index) / (max_index - expected_index)
                    if max_index != expected_index
                    else 1
                )
            }
        ],
    )


@parametrize_queries(embeddings.kmedoids)
def test_kmedoids_assigns_nearest_medoid_and_is_near_optimal(result, export):
    ids, unit_vectors = plain.load_unit_vectors(export)
    medoid_ids = column_in_id_order(result, ids, "medoid_id")
    cosines = column_in_id_order(result, ids, "cosine")
    initial_medoids = plain.first_distinct(unit_vectors.round(9), 8)
    assert len(set(medoid_ids)) == len(initial_medoids)
    for medoid_id in set(medoid_ids):
        members = unit_vectors[medoid_ids == medoid_id]
        medoid = unit_vectors[ids.index(medoid_id)]
        assert medoid_ids[ids.index(medoid_id)] == medoid_id
        assert cosines[medoid_ids == medoid_id] == pytest.approx(members @ medoid)
        assert (cosines >= unit_vectors @ medoid - 1e-9).all()
        assert (1 - members @ medoid).sum() <= (1 - members @ members.T).sum(
            axis=0
        ).min() * 1.01 + 1e-6
    assert (
        cosines.sum()
        >= sum(max(initial_medoids @ vector) for vector in unit_vectors) - 1e-6
    )


@parametrize_queries(embeddings.divisive_clusters)
def test_divisive_splits_are_greedy_and_converged(result, ids, vectors):
    paths = column_in_id_order(result, ids, "path")
    cluster_ids = column_in_id_order(result, ids, "cluster_id")

    def get_subtree_vectors(path: str) -> np.ndarray:
        return vectors[np.char.startswith(paths, path)]

    def compute_sse(path: str) -> float:
        return get_subtree_vectors(path).var(axis=0).sum() * len(
            get_subtree_vectors(path)
        )

    leaves = set(paths)
    max_leaf_sse = max(map(compute_sse, leaves), default=0)
    assert len(leaves) == 8 or (len(leaves) < 8 and max_leaf_sse <= 1)
    assert all(
        set(cluster_ids[paths == path]) == {ids[(paths == path).argmax()]}
        for path in leaves
    )
    for parent_path in {path[:depth] for path in leaves for depth in range(len(path))}:
        children = [get_subtree_vectors(parent_path + side) for side in "01"]
        centroids = np.array([child.mean(axis=0) for child in children])
        n_stable = sum(
            (plain.pairwise_distances(child, centroids).argmin(axis=1) == side).sum()
            for side, child in enumerate(children)
        )
        assert n_stable >= 0.95 * len(get_subtree_vectors(parent_path))
        assert compute_sse(parent_path) >= max(max_leaf_sse, 1)


def log_gaussian(vectors: np.ndarray, mean, covariance) -> np.ndarray:
    centered = vectors - mean
    squared_mahalanobis = (centered * np.linalg.solve(covariance, centered.T).T).sum(
        axis=1
    )
    return (
        -(squared_mahalanobis + np.linalg.slogdet(2 * np.pi * np.array(covariance))[1])
        / 2
    )


def refit_component_log_prob(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    covariance = np.cov(vectors.T, aweights=weights, ddof=0) + 1e-6 * np.eye(16)
    return log_gaussian(vectors, np.average(vectors, 0, weights), covariance) + np.log(
        weights.mean()
    )


@parametrize_queries(embeddings.gaussian_mixture)
def test_mixture_converges_and_fits_better_than_single_gaussian(result, ids, vectors):
    probabilities = column_in_id_order(result, ids, "probabilities").reshape(-1, 8)
    labels = column_in_id_order(result, ids, "cluster_id")
    log_density = column_in_id_order(result, ids, "log_density")
    assert (
        np.allclose(probabilities.sum(axis=1), 1)
        and (labels == probabilities.argmax(axis=1)).all()
        and np.isfinite(log_density).all()
    )
    if ids:
        assert (
            log_density.mean()
            > refit_component_log_prob(vectors, np.ones(len(ids))).mean()
        )
        refit_labels = np.argmax(
            [
                refit_component_log_prob(vectors, weights + 1e-300)
                for weights in probabilities.T
            ],
            axis=0,
        )
        assert (refit_labels != labels).mean() <= 0.02


@parametrize_queries(embeddings.mixture_components)
def test_mixture_components_preserve_mean_and_variance(result, vectors):
    assert [row["cluster_id"] for row in result] == list(
        range(8 if len(vectors) else 0)
    )
    if result:
        weights, means, covariances = (
            np.array([row[column] for row in result])
            for column in ("weight", "mean", "covariance")
        )
        assert weights @ means == pytest.approx(vectors.mean(axis=0))
        second_moments = weights @ (means**2 + covariances.diagonal(axis1=1, axis2=2))
        assert second_moments == pytest.approx((vectors**2).mean(axis=0), abs=1e-4)

"""Test text clustering and approximate search queries against dense matrices of the full corpus."""

import math
from collections import defaultdict

import numpy as np
import pytest

from shelfwise.queries import corpus_clusters, features, similarity
from tests.support import plain_clusters as plain
from tests.support.exports import assert_same_rows, parametrize_queries, select_columns


@pytest.fixture(scope="module")
def cosines(export) -> np.ndarray:
    matrix = plain.text_vectors(export)[2]
    return matrix @ matrix.T


@pytest.fixture(scope="module")
def labels(export, cosines) -> list[dict]:
    return plain.dbscan(plain.text_vectors(export)[0], 1 - cosines, 0.6, 5)


@pytest.fixture(scope="module")
def clusters(labels) -> dict[int, list[int]]:
    """Map each cluster id to the matrix row indices of its members, excluding noise points."""
    members = defaultdict(list)
    for idx, row in enumerate(labels):
        members[row["cluster_id"]].append(idx)
    return {
        cluster_id: indices
        for cluster_id, indices in members.items()
        if cluster_id is not None
    }


@parametrize_queries(corpus_clusters.dbscan_books)
def test_text_clusters(result, labels):
    assert_same_rows(result, labels)


@parametrize_queries(corpus_clusters.similar_books_in_cluster)
def test_neighbors_within_clusters(result, export, cosines, clusters):
    ids, expected = plain.text_vectors(export)[0], []
    for cluster_id, indices in clusters.items():
        for idx in indices:
            candidates = [other_idx for other_idx in indices if other_idx != idx]
            for rank, match_idx in enumerate(
                plain.top_five_indices(cosines[idx, candidates]), 1
            ):
                pair = {
                    "book_id": ids[idx],
                    "other_id": ids[candidates[match_idx]],
                    "cluster_id": cluster_id,
                }
                expected.append(
                    pair | {"rank": rank, "cosine": cosines[idx, candidates[match_idx]]}
                )
    assert_same_rows(result, expected)


@parametrize_queries(corpus_clusters.cluster_profiles)
def test_cluster_profiles(result, export, labels, clusters):
    ids, terms, matrix = plain.text_vectors(export)
    expected = [
        {
            "cluster_id": cluster_id,
            "n_books": len(indices),
            "n_core": sum(labels[idx]["point_type"] == "core" for idx in indices),
            "top_terms": [terms[idx] for idx in plain.top_five_indices(centroid)],
            "typical_book_id": ids[
                indices[(matrix[indices] @ centroid).round(6).argmax()]
            ],
        }
        for cluster_id, indices in clusters.items()
        for centroid in [matrix[indices].mean(axis=0)]
    ]
    assert_same_rows(result, expected)


@parametrize_queries(corpus_clusters.dbscan_numeric)
def test_numeric_feature_clusters(result, export):
    scaled = [
        (row["book_id"], row["rating_z"], row["count_z"])
        for row in export.sql("scale_numeric")
    ]
    scaled = sorted(row for row in scaled if None not in row)
    distances = plain.pairwise_distances(np.array([row[1:] for row in scaled]))
    expected = plain.dbscan([row[0] for row in scaled], distances, 0.1, 5)
    assert_same_rows(
        result, select_columns(expected, "book_id", "point_type", "cluster_id")
    )


@parametrize_queries(corpus_clusters.kmeans_books)
def test_kmeans_converges_with_lower_inertia_than_round_robin(result, export):
    ids, _, matrix = plain.text_vectors(export)
    nonzero_indices = np.flatnonzero(matrix.any(axis=1))
    rows = sorted(result, key=lambda row: row["book_id"])
    assert [row["book_id"] for row in rows] == [ids[idx] for idx in nonzero_indices]

    def compute_squared_distances(
        assignments: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        cluster_ids, centroid_indices = np.unique(assignments, return_inverse=True)
        centroids = np.array(
            [
                matrix[nonzero_indices[assignments == cluster]].mean(axis=0)
                for cluster in cluster_ids
            ]
        )
        sq_distances = (
            1 - 2 * (matrix @ centroids.T)[nonzero_indices] + (centroids**2).sum(axis=1)
        )
        return sq_distances[
            np.arange(len(centroid_indices)), centroid_indices
        ], sq_distances.min(axis=1)

    if rows:
        assignments = np.array([row["cluster_id"] for row in rows])
        assigned_sq_distances, min_sq_distances = compute_squared_distances(assignments)
        assert [row["distance"] for row in rows] == pytest.approx(
            np.sqrt(np.abs(assigned_sq_distances)), abs=1e-6
        )
        assert (assigned_sq_distances <= min_sq_distances + 1e-9).mean() >= 0.95
        assert set(assignments) <= set(range(8)) and len(set(assignments)) >= 4
        assert (
            assigned_sq_distances.sum()
            < compute_squared_distances(np.arange(len(rows)) % 8)[0].sum()
        )


@parametrize_queries(similarity.cosine_pairs_approx)
def test_approximate_pairs_have_no_false_positives_and_high_recall(result, export):
    exact_rows = export.sql("cosine_pairs")
    actual_pairs = {(row["id_a"], row["id_b"]) for row in result}
    assert_same_rows(
        result,
        [row for row in exact_rows if (row["id_a"], row["id_b"]) in actual_pairs],
    )
    for min_cosine, max_miss_rate in ((0.5, 0.1), (0.8, 0.02)):
        expected_pairs = {
            (row["id_a"], row["id_b"])
            for row in exact_rows
            if row["cosine"] >= min_cosine
        }
        assert len(expected_pairs - actual_pairs) <= math.ceil(
            max_miss_rate * len(expected_pairs)
        )


@parametrize_queries(similarity.similar_books_approx)
def test_approximate_neighbors_match_exact_search_even_at_low_similarity(
    result, export, cosines
):
    idx_by_id = {
        book_id: idx for idx, book_id in enumerate(plain.text_vectors(export)[0])
    }
    assert_same_rows(result, export.sql("similar_books"))
    for row in result:
        assert row["book_id"] != row["other_id"] and 1 <= row["rank"] <= 5
        assert (
            0
            < row["cosine"]
            == pytest.approx(
                cosines[idx_by_id[row["book_id"]], idx_by_id[row["other_id"]]]
            )
        )


@parametrize_queries(features.lemmatize_tokens)
def test_lemmas_align_with_tokens(result, export):
    tokens = {row["book_id"]: row["tokens"] for row in export.sql("tokenize_books")}
    assert sorted(row["book_id"] for row in result) == sorted(tokens)
    lemma_by_token = {"mice": "mouse", "goes": "go", "glass": "glass"}
    for row in result:
        pairs = list(zip(tokens[row["book_id"]], row["lemmas"], strict=True))
        assert row["n_changed"] == sum(token != lemma for token, lemma in pairs)
        assert all(
            lemma_by_token.setdefault(token, lemma) == lemma for token, lemma in pairs
        )

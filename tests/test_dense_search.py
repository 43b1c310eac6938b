"""Test dense search and clustering over many small cells against a brute-force distance matrix."""

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.operators.arrays import to_list_column
from shelfwise.operators.clustering import (
    dbscan,
    dendrogram,
    hdbscan,
    kmeans,
    mixture,
    neighborhoods,
)
from shelfwise.operators.clustering.silhouette import silhouettes
from shelfwise.operators.components import connected_components
from shelfwise.operators.dense import blocks, distances, pivot_tree, search
from shelfwise.operators.dense.pivot_tree import PivotTree
from shelfwise.operators.dense.points import Sites
from shelfwise.session import checkpoint
from tests.support import plain_clusters as plain
from tests.support.exports import (
    assert_same_rows,
    select_columns,
    collect_dicts,
    collect_concurrently,
)

CAPACITY = 48


def sample() -> np.ndarray:
    """Generate blobs of three densities, a lattice with tied distances, noise, and duplicates (a third of the rows)."""
    rng = np.random.default_rng(3)
    blobs = [
        rng.normal(center, std, (70, 3))
        for center, std in ((1, 0.08), (3, 0.3), (-2, 0.6))
    ]
    lattice = [[8 + x / 2, y / 2, 0] for x in range(6) for y in range(4)]
    return rng.permutation(
        np.vstack(
            [*blobs, lattice, rng.uniform(-6, 6, (30, 3)), np.full((130, 3), 3.5)]
        )
    )


VECTORS = sample()
IDS = list(range(len(VECTORS)))
DISTANCE_MATRIX = plain.pairwise_distances(VECTORS)


@pytest.fixture(scope="module")
def points(spark):
    return checkpoint(
        spark.createDataFrame(
            enumerate(VECTORS.tolist()), "id bigint, vector array<double>"
        )
    )


@pytest.fixture(scope="module")
def found(points):
    def find_neighborhoods(eps: list[float], **options):
        return neighborhoods.find_euclidean_neighborhoods(
            points, eps, 5, capacity=CAPACITY, **options
        )

    return collect_concurrently(
        {
            "stable": lambda: hdbscan.hdbscan(points, 5, 5, CAPACITY),
            "stable_in_bands": lambda: hdbscan.hdbscan(
                points, 5, 5, edges_per_piece=60
            ),
            "pairs": lambda: search.find_pairs_within(points, 0.5, CAPACITY),
            "cores": lambda: search.compute_core_distances(points, 5, CAPACITY),
            "by_cosine": lambda: search.find_cosine_neighbors(
                points, 10, capacity=CAPACITY
            ),
            "rough_by_cosine": lambda: search.find_cosine_neighbors(
                points, 10, recall=0.9, capacity=CAPACITY
            ),
            "silhouettes": lambda: silhouettes(
                points.selectExpr("*", "id % 300 AS cluster_id"), 3, CAPACITY
            ),
            "types": lambda: dbscan.classify_points(
                find_neighborhoods([0.5], exact_counts=True)
            ),
            "clusters": lambda: dbscan.clusters(find_neighborhoods([0.5])),
            "rough_clusters": lambda: dbscan.clusters(
                find_neighborhoods([0.5], recall=0.98)
            ),
            "levels": lambda: dbscan.levels(find_neighborhoods([0.3, 0.5, 0.8])),
        }
    )


def rows_with_book_id(future, *columns: str) -> list[dict]:
    return select_columns(
        (row | {"book_id": row["id"]} for row in future.result()), "book_id", *columns
    )


def test_pairs_within_radius(found):
    pairs = np.argwhere(np.triu(DISTANCE_MATRIX.round(6) <= 0.5, 1)).tolist()
    assert_same_rows(
        found["pairs"].result(),
        [{"id": a, "other_id": b, "distance": DISTANCE_MATRIX[a, b]} for a, b in pairs],
    )


def test_core_distances(found):
    assert_same_rows(
        found["cores"].result(),
        [
            {"id": point_id, "core": np.sort(DISTANCE_MATRIX[point_id])[4]}
            for point_id in IDS
        ],
    )


def test_cosine_neighbors_are_exact_by_default(found):
    rows = rows_with_book_id(found["by_cosine"], "other_id", "rank", "cosine")
    assert (
        plain.neighbor_recall(
            rows, IDS, VECTORS / np.linalg.norm(VECTORS, axis=1, keepdims=True), k=10
        )
        == 1
    )


def test_approximate_cosine_neighbors_meet_target_recall_across_cells(found):
    rows = rows_with_book_id(found["rough_by_cosine"], "other_id", "rank", "cosine")
    assert (
        0.9
        <= plain.neighbor_recall(
            rows, IDS, VECTORS / np.linalg.norm(VECTORS, axis=1, keepdims=True), k=10
        )
        < 1
    )


def test_silhouettes_with_many_small_and_identical_clusters(found):
    rows = rows_with_book_id(
        found["silhouettes"], "cluster_id", "nearest_cluster_id", "silhouette"
    )
    assert_same_rows(
        rows,
        plain.silhouettes(IDS, DISTANCE_MATRIX, [point_id % 300 for point_id in IDS]),
    )


def test_silhouettes_are_null_for_single_cluster(points):
    rows = collect_dicts(silhouettes(points.selectExpr("*", "7 AS cluster_id"), 3))
    assert [(row["nearest_cluster_id"], row["silhouette"]) for row in rows] == [
        (None, None)
    ] * len(IDS)


def test_mixture_fit_raises_if_not_converged(points):
    with pytest.raises(RuntimeError, match="not converged after 2"):
        mixture.fit(points, 2, tolerance=0, max_iterations=2)


def test_neighbor_counts_are_exact_in_dense_cells(found):
    expected = select_columns(
        plain.dbscan(IDS, DISTANCE_MATRIX, 0.5, 5),
        "book_id",
        "n_neighbors",
        "point_type",
    )
    assert_same_rows(
        rows_with_book_id(found["types"], "n_neighbors", "point_type"), expected
    )


def test_dbscan_clusters(found):
    expected = select_columns(
        plain.dbscan(IDS, DISTANCE_MATRIX, 0.5, 5),
        "book_id",
        "point_type",
        "cluster_id",
    )
    assert_same_rows(
        rows_with_book_id(found["clusters"], "point_type", "cluster_id"), expected
    )


def test_approximate_dbscan_has_one_sided_error(found):
    plain.check_approximate_dbscan(
        rows_with_book_id(found["rough_clusters"], "point_type", "cluster_id"),
        IDS,
        DISTANCE_MATRIX,
        0.5,
        5,
    )


def test_dbscan_levels(found):
    expected = plain.levels(IDS, DISTANCE_MATRIX, [0.3, 0.5, 0.8], 5)
    assert_same_rows(
        rows_with_book_id(found["levels"], "level", "cluster_id", "parent_id"), expected
    )


@pytest.mark.parametrize("run", ["stable", "stable_in_bands"])
def test_hdbscan_clusters(found, run):
    assert_same_rows(
        rows_with_book_id(found[run], "cluster_id"), plain.hdbscan(IDS, DISTANCE_MATRIX)
    )


def test_hdbscan_clusters_with_tied_edge_weights(spark):
    starts = (0, 9, 30, 38.25, 100)
    vectors = np.array(
        [[start + step] for start in starts for step in range(8)] + [[50.0]]
    )
    points_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    labels_df = hdbscan.hdbscan(checkpoint(points_df), 3, 3, edges_per_piece=2).toDF(
        "book_id", "cluster_id"
    )
    assert_same_rows(
        collect_dicts(labels_df),
        plain.hdbscan(
            list(range(len(vectors))), plain.pairwise_distances(vectors), size=3
        ),
    )


def test_dendrogram_takes_logarithmic_steps_with_one_percent_of_edges_per_task(
    points, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        dendrogram,
        "connected_components",
        lambda edges: calls.append(1) or connected_components(edges),
    )
    monkeypatch.setattr(distances, "_POINTS_PER_BOX", 20)
    labels_df = hdbscan.hdbscan(points, 5, 5, edges_per_piece=3).toDF(
        "book_id", "cluster_id"
    )
    assert_same_rows(collect_dicts(labels_df), plain.hdbscan(IDS, DISTANCE_MATRIX))
    assert len(calls) <= 8


@pytest.mark.parametrize("offset", [0, 1e6])
@pytest.mark.parametrize(
    ("radius", "k"), [(0.5, None), (0.5, 3), (np.inf, 1), (np.inf, 3)]
)
def test_bounding_box_pruning_preserves_all_pairs(monkeypatch, offset, radius, k):
    monkeypatch.setattr(distances, "_POINTS_PER_BOX", 60)
    monkeypatch.setattr(distances, "_PAIRS_PER_PORTION", 100)
    labels = np.arange(len(IDS)) % 4
    vectors = VECTORS + offset * (labels[:, None] % 2)
    cell = pa.table(
        {
            "id": IDS,
            "vector": to_list_column(vectors),
            "label": labels,
            "radius": np.full(len(IDS), radius),
        }
    )
    chunks = distances.find_close_pairs(cell, iter(cell.to_batches()), k)
    distance_matrix = plain.pairwise_distances(vectors)
    is_candidate = (distance_matrix <= radius) & (labels != labels[:, None])
    sorted_neighbors = (
        [b for b in np.argsort(distance_matrix[a], kind="stable") if is_candidate[a, b]]
        for a in IDS
    )
    expected = [
        (a, b) for a, neighbors in enumerate(sorted_neighbors) for b in neighbors[:k]
    ]
    assert sorted(
        pair for chunk in chunks for pair in zip(chunk.probe, chunk.item)
    ) == sorted(expected)


def test_deep_pivot_tree_respects_cell_capacity_and_gives_exact_results(
    points, monkeypatch
):
    monkeypatch.setattr(pivot_tree, "FAN_OUT", 4)
    sites = Sites.of(points)
    tree = PivotTree.of(sites, CAPACITY)
    assert tree.depth > 1
    assert tree.points.groupBy("cell").count().filter(f"count > {CAPACITY}").isEmpty()
    core_distances = collect_dicts(search.compute_site_core_distances(tree, 5))
    assert len(core_distances) == sites.count
    assert_same_rows(
        core_distances,
        [
            {"id": row["id"], "core": np.sort(DISTANCE_MATRIX[row["id"]])[4]}
            for row in core_distances
        ],
    )


def test_kmeans_matches_reference_with_tree_aggregation(points, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARTIALS", 2)
    labels_df = kmeans.kmeans(points.repartition(5), [3]).orderBy("id")
    assert [row["cluster_id"] for row in collect_dicts(labels_df)] == plain.lloyd(
        VECTORS, 3
    )[0]

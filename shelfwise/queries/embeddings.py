"""Nearest-neighbour search and clustering on the dense book embeddings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfwise.operators.clustering import (
    agreement,
    dbscan,
    divisive,
    hdbscan,
    kmeans,
    mixture,
    neighborhoods,
    sweeps,
)
from shelfwise.operators.clustering.silhouette import silhouettes
from shelfwise.operators.dense import search
from shelfwise.operators.dense.points import select_valid_points
from shelfwise.operators.dense.projection import project_onto_principal_axes
from shelfwise.operators.joins import lookup, union_with_label
from shelfwise.queries._inputs import rename_id_to_book_id
from shelfwise.session import checkpoint, run_in_parallel
from shelfwise.sources.snapshot import Snapshot
from shelfwise.sources.warehouse import Warehouse

DIMENSIONS = 16
EPS = 0.5
EPS_LEVELS = (0.3, 0.5, 0.8)
MIN_SAMPLES = 5
N_CLUSTERS = 8

# Recall targets: the fraction of points for which an approximate search must find all near neighbours.
NEIGHBOR_RECALL = 0.9
DENSITY_RECALL = 0.98

_LABEL_COLUMNS = ["book_id", "point_type", "cluster_id"]


def _load_points(spark: SparkSession, folder: str) -> DataFrame:
    return select_valid_points(
        Snapshot(spark, folder).read("book_vectors"), "book_id", "embedding", DIMENSIONS
    )


def _density_clusters(points: DataFrame, recall: float = 1.0) -> DataFrame:
    return dbscan.clusters(
        neighborhoods.find_euclidean_neighborhoods(
            points, [EPS], MIN_SAMPLES, recall=recall
        )
    )


def _dbscan_levels(
    points: DataFrame, eps_levels: Sequence[float], min_samples: int
) -> DataFrame:
    return rename_id_to_book_id(
        dbscan.levels(
            neighborhoods.find_euclidean_neighborhoods(points, eps_levels, min_samples)
        )
    )


def eps_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of embeddings within a distance of 0.5."""
    return search.find_pairs_within(_load_points(spark, folder), EPS).toDF(
        "id_a", "id_b", "distance"
    )


def core_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the smallest eps at which each embedding is a core point, for choosing eps from a k-distance plot."""
    return search.compute_core_distances(_load_points(spark, folder), MIN_SAMPLES).toDF(
        "book_id", "core_distance"
    )


def vector_neighbors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's ten approximate nearest neighbours by cosine similarity."""
    neighbors = search.find_cosine_neighbors(
        _load_points(spark, folder), 10, NEIGHBOR_RECALL
    )
    return rename_id_to_book_id(neighbors).select(
        "book_id", "other_id", "rank", "cosine"
    )


def dbscan_point_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbour count and point type (core, border or noise)."""
    eps_neighborhoods = neighborhoods.find_euclidean_neighborhoods(
        _load_points(spark, folder), [EPS], MIN_SAMPLES, exact_counts=True
    )
    return rename_id_to_book_id(dbscan.classify_points(eps_neighborhoods)).select(
        "book_id", "n_neighbors", "point_type"
    )


def dbscan_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the embeddings with DBSCAN, labelling outliers as noise."""
    return rename_id_to_book_id(_density_clusters(_load_points(spark, folder))).select(
        *_LABEL_COLUMNS
    )


def dbscan_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate :func:`dbscan_vectors` by probing fewer cells.

    The search may miss neighbours but never returns false positives.
    """
    return rename_id_to_book_id(
        _density_clusters(_load_points(spark, folder), DENSITY_RECALL)
    ).select(*_LABEL_COLUMNS)


def dbscan_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise DBSCAN clusters and noise over a 3x3 grid of eps and min_samples values."""
    results = sweeps.dbscan_sweep(_load_points(spark, folder), EPS_LEVELS, (3, 5, 10))
    return results.withColumn("eps", col("eps").cast("decimal(2,1)"))


def hdbscan_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the density hierarchy at three eps values and return the clusters with their parents."""
    return _dbscan_levels(_load_points(spark, folder), EPS_LEVELS, MIN_SAMPLES)


def hdbscan_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of varying density with HDBSCAN, which needs no distance threshold."""
    return rename_id_to_book_id(
        hdbscan.hdbscan(_load_points(spark, folder), MIN_SAMPLES, min_cluster_size=5)
    )


def agglomerative_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return single-linkage clusters at four distance thresholds, for plotting a dendrogram."""
    levels = checkpoint(
        _dbscan_levels(
            _load_points(spark, folder), (0.25, 0.5, 0.75, 1.0), min_samples=1
        )
    )
    sizes = levels.groupBy("level", "cluster_id").agg(count("*").alias("cluster_size"))
    levels_with_sizes = lookup(levels, sizes, ["level", "cluster_id"])
    return levels_with_sizes.select(
        "book_id", "level", "cluster_id", "cluster_size", "parent_id"
    )


def kmeans_lloyd(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings into eight clusters using k-means with deterministic initialisation."""
    return rename_id_to_book_id(
        kmeans.kmeans(_load_points(spark, folder), [N_CLUSTERS])
    ).drop("k")


def kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report the k-means error for 2, 4, 8 and 16 clusters."""
    return sweeps.kmeans_sweep(_load_points(spark, folder), (2, 4, 8, 16))


def kmedoids(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings into eight clusters by cosine distance, each with a book as its medoid."""
    return rename_id_to_book_id(
        kmeans.kmedoids(_load_points(spark, folder), N_CLUSTERS)
    )


def divisive_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Build eight clusters by divisive (top-down) clustering and include each book's split path."""
    return rename_id_to_book_id(
        divisive.divisive_clusters(
            _load_points(spark, folder), N_CLUSTERS, min_error=1.0
        )
    )


def gaussian_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an eight-component Gaussian mixture and return each book's soft memberships.

    The model is saved as ``mixture_components``.
    """
    points = _load_points(spark, folder)
    model = mixture.fit(points, N_CLUSTERS)
    Warehouse.scratch(Snapshot(spark, folder)).publish(
        replace={"mixture_components": mixture.components(spark, model)}
    )
    return rename_id_to_book_id(mixture.predict_memberships(points, model))


def mixture_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the component weights, means and covariances of the :func:`gaussian_mixture` model."""
    return mixture.components(
        spark, mixture.fit(_load_points(spark, folder), N_CLUSTERS)
    )


def cluster_silhouettes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each clustered book's silhouette score for :func:`dbscan_vectors` and :func:`kmeans_lloyd`."""
    points = _load_points(spark, folder)

    def score_labels(labels: DataFrame) -> DataFrame:
        return rename_id_to_book_id(
            silhouettes(
                points.join(labels.filter("cluster_id IS NOT NULL"), "id"), DIMENSIONS
            )
        )

    scores = run_in_parallel(
        spark,
        lambda: score_labels(_density_clusters(points)),
        lambda: score_labels(kmeans.kmeans(points, [N_CLUSTERS])),
    )
    return union_with_label(dict(zip(("dbscan", "kmeans"), scores)), "method")


def book_map(spark: SparkSession, folder: str) -> DataFrame:
    """Project the embeddings onto the first two principal components and add DBSCAN labels for a scatter plot."""
    points = _load_points(spark, folder)
    projected, labels = run_in_parallel(
        spark,
        lambda: project_onto_principal_axes(points, ["x", "y"]),
        lambda: _density_clusters(points),
    )
    return rename_id_to_book_id(projected.join(labels, "id")).select(
        "book_id", "x", "y", "point_type", "cluster_id"
    )


def _contingency(spark: SparkSession, folder: str) -> DataFrame:
    points = _load_points(spark, folder)
    labels = run_in_parallel(
        spark,
        lambda: _density_clusters(points),
        lambda: kmeans.kmeans(points, [N_CLUSTERS]),
    )
    return agreement.build_contingency_table(*labels)


def cluster_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contingency table of DBSCAN clusters, including noise, against k-means clusters."""
    return _contingency(spark, folder).toDF(
        "dbscan_cluster_id", "kmeans_cluster_id", "n_points"
    )


def compare_clusterings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the adjusted Rand index between :func:`dbscan_vectors` and :func:`kmeans_lloyd`."""
    metrics = agreement.adjusted_rand(_contingency(spark, folder))
    return metrics.withColumnsRenamed(
        {"pairs_first": "pairs_dbscan", "pairs_second": "pairs_kmeans"}
    )

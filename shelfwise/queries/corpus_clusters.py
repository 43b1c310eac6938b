"""Clustering of the book corpus by text and numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.clustering import dbscan, neighborhoods
from shelfwise.operators.clustering.sparse_kmeans import sparse_kmeans
from shelfwise.operators.dense.points import select_valid_points
from shelfwise.plans import corpus
from shelfwise.plans.text_clusters import TextClusters
from shelfwise.queries._inputs import rename_id_to_book_id, corpus_books
from shelfwise.queries.features import scale_numeric


def _text_clusters(
    spark: SparkSession, folder: str, spelled_out: bool = False
) -> TextClusters:
    return TextClusters.by_density(
        corpus_books(spark, folder), eps=0.6, min_samples=5, spelled_out=spelled_out
    )


def dbscan_books(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster books by text with DBSCAN, labelling outliers as noise."""
    return rename_id_to_book_id(_text_clusters(spark, folder).labels)


def similar_books_in_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clustered book's five nearest neighbours within its cluster."""
    return rename_id_to_book_id(_text_clusters(spark, folder).neighbors_within(5))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text cluster's size, top five terms and most representative book."""
    return _text_clusters(spark, folder, spelled_out=True).profiles(5)


def kmeans_books(spark: SparkSession, folder: str) -> DataFrame:
    """Group books into eight clusters with k-means on their TF-IDF vectors."""
    return rename_id_to_book_id(
        sparse_kmeans(corpus.vectors(corpus_books(spark, folder)), 8)
    )


def dbscan_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster books by standardised rating and popularity with DBSCAN, labelling outliers as noise."""
    features = scale_numeric(spark, folder).selectExpr(
        "book_id", "array(rating_z, count_z) AS place"
    )
    eps_neighborhoods = neighborhoods.find_euclidean_neighborhoods(
        select_valid_points(features, "book_id", "place", 2), eps=[0.1], min_samples=5
    )
    return rename_id_to_book_id(dbscan.clusters(eps_neighborhoods)).select(
        "book_id", "point_type", "cluster_id"
    )

"""Text-based book clustering, with cluster profiles and within-cluster recommendations."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    min_by,
    sort_array,
    struct,
)

from shelfwise.operators.clustering import dbscan, neighborhoods
from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import best_k, round_for_comparison
from shelfwise.operators.sparse.search import nearest_neighbors
from shelfwise.operators.sparse.vectors import Vectors
from shelfwise.plans import corpus
from shelfwise.session import checkpoint


@dataclass(frozen=True)
class TextClusters:
    """Cluster ``labels`` (``id, n_neighbors, point_type, cluster_id``) and TF-IDF ``vectors`` for a set of books."""

    labels: DataFrame
    vectors: Vectors

    @classmethod
    def by_density(
        cls, books: DataFrame, eps: float, min_samples: int, spelled_out: bool = True
    ) -> TextClusters:
        """Cluster books with DBSCAN using cosine distance. A book with an empty vector has only itself as a neighbour.

        ``spelled_out`` keeps terms as strings, which only :meth:`profiles` needs. The search always uses term ids.
        """
        encoded_vectors, vectors = (
            corpus.numbered_and_spelled(books)
            if spelled_out
            else [corpus.vectors(books)] * 2
        )
        ids = books.select(col("book_id").alias("id"))
        labels = dbscan.clusters(
            neighborhoods.find_cosine_neighborhoods(
                ids, encoded_vectors, eps, min_samples
            )
        )
        return cls(
            labels.select("id", "n_neighbors", "point_type", "cluster_id"), vectors
        )

    def _members(self) -> DataFrame:
        return checkpoint(
            self.labels.filter("cluster_id IS NOT NULL").select(
                "id", "cluster_id", "point_type"
            )
        )

    def neighbors_within(self, k: int) -> DataFrame:
        """Return each clustered book's ``k`` nearest neighbours within its cluster.

        Terms are prefixed with the cluster id so that books in different clusters never match.
        """
        members = self._members()
        terms_expr = "transform(terms, term -> concat(cluster_id, ' ', term)) AS terms"
        prefixed_vectors = self.vectors.packed.join(members, "id").selectExpr(
            "id", terms_expr, "weights"
        )
        neighbors = nearest_neighbors(replace(self.vectors, packed=prefixed_vectors), k)
        return neighbors.join(members, "id").select(
            "id", "other_id", "cluster_id", "rank", "cosine"
        )

    def profiles(self, n_terms: int) -> DataFrame:
        """Return each cluster's book and core point counts, top centroid terms, and book closest to the centroid."""
        members = self._members()
        sizes = members.groupBy("cluster_id").agg(
            count("*").alias("n_books"),
            count_if(col("point_type") == "core").alias("n_core"),
        )
        postings = self.vectors.weights_with(members)
        weight_sums = postings.groupBy("cluster_id", "term").agg(
            F.sum("weight").alias("total")
        )
        centroids = checkpoint(
            lookup(weight_sums, sizes, "cluster_id").withColumn(
                "mean", expr("total / n_books")
            )
        )
        top_terms = (
            best_k(centroids, ["cluster_id"], "mean", "term", n_terms)
            .groupBy("cluster_id", "n_books", "n_core")
            .agg(
                sort_array(collect_list(struct("rank", "term")))["term"].alias(
                    "top_terms"
                )
            )
        )
        representative_books = (
            lookup(postings, centroids, ["cluster_id", "term"])
            .groupBy("cluster_id", "id")
            .agg(expr("sum(weight * mean)").alias("closeness"))
            .groupBy("cluster_id")
            .agg(
                min_by("id", struct(-round_for_comparison("closeness"), "id")).alias(
                    "typical_book_id"
                )
            )
        )
        return top_terms.join(representative_books, "cluster_id")

"""K-means over sparse unit vectors. Centres have one dimension per vocabulary term, so they stay in a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, expr, lit

from shelfwise.operators.joins import broadcast_if_small, lookup, union_all
from shelfwise.operators.sparse.vectors import Vectors
from shelfwise.session import checkpoint, checkpoint_with_metrics

_LEAVE_ONE_OUT_PASSES = 5

# Below this document frequency, shuffling a term's weights is cheaper than broadcasting its cluster sums.
_COMMON_TERM_THRESHOLD = 8
_MAX_COMMON_TERMS = 2**18


def sparse_kmeans(vectors: Vectors, k: int, tolerance: float = 0.03) -> DataFrame:
    """Cluster sparse vectors and return ``id, cluster_id, distance``, where ``distance`` is to the cluster's centre.

    Converges when the fraction of vectors closer to another centre is at most ``tolerance``.

    Initial clusters are assigned by hashing the id. A sparse vector is closest to any centre it contributes
    to, which would keep that assignment from changing. The first passes therefore use leave-one-out
    costs (Hartigan 1975), followed by standard Lloyd iterations, which always converge.
    """
    next_sizes = _build_per_cluster_array(k, "count_if(next_id = {c})")
    leave_one_out_costs = _build_per_cluster_array(
        k,
        "gaps[{c}] * sizes[{c}] / greatest(sizes[{c}] + if(cluster_id = {c}, -1, 1), 1)",
    )
    initial_labels = (
        vectors.weights()
        .select("id")
        .distinct()
        .selectExpr("id", f"int(pmod(xxhash64(id), {k})) AS next_id")
    )
    labels, metrics = checkpoint_with_metrics(initial_labels, sizes=next_sizes)
    n_vectors = sum(metrics["sizes"])
    common_terms, rare_weights = _split_terms_by_frequency(vectors)

    for iteration in count(1):
        current_labels = broadcast_if_small(
            labels.selectExpr("id", "next_id AS cluster_id"), n_vectors
        )
        assignments = (
            _squared_distances_to_means(
                _compute_cluster_dot_products(
                    vectors, common_terms, rare_weights, current_labels, k
                ),
                metrics["sizes"],
            )
            .withColumn(
                "costs",
                (
                    leave_one_out_costs
                    if iteration <= _LEAVE_ONE_OUT_PASSES
                    else col("gaps")
                ),
            )
            .selectExpr(
                "id",
                "cluster_id",
                "sqrt(gaps[cluster_id]) AS distance",
                "gaps[cluster_id] > array_min(gaps) + 1e-12 AS unsettled",
                "int(array_position(costs, array_min(costs)) - 1) AS next_id",
            )
        )
        labels, metrics = checkpoint_with_metrics(
            assignments, sizes=next_sizes, unsettled=count_if("unsettled")
        )
        if iteration > 1 and metrics["unsettled"] <= tolerance * n_vectors:
            return labels.select("id", "cluster_id", "distance")


def _split_terms_by_frequency(vectors: Vectors) -> tuple[DataFrame, DataFrame]:
    """Return the most frequent terms, capped so their sums can be broadcast, and the weights of all other terms."""
    weights = vectors.weights()
    term_counts = checkpoint(
        weights.groupBy("term").count().filter(col("count") >= _COMMON_TERM_THRESHOLD)
    )
    min_count = _COMMON_TERM_THRESHOLD
    while term_counts.filter(col("count") >= min_count).count() > _MAX_COMMON_TERMS:
        min_count *= 2
    common_terms = term_counts.filter(col("count") >= min_count).select("term")
    return common_terms, checkpoint(
        weights.join(broadcast(common_terms), "term", "left_anti")
    )


def _compute_cluster_dot_products(
    vectors: Vectors,
    common_terms: DataFrame,
    rare_weights: DataFrame,
    labels: DataFrame,
    k: int,
) -> DataFrame:
    """Return ``id, dots, cluster_id``, where ``dots`` holds the vector's dot product with each cluster's sum.

    Cluster sums for ``common_terms`` are broadcast. Only ``rare_weights`` are shuffled by term, with
    few rows per key regardless of the vocabulary size.
    """
    cluster_weights = [
        expr(f"if(cluster_id = {cluster}, weight, 0)") for cluster in range(k)
    ]
    common_weights = vectors.weights_with(labels).join(
        broadcast(common_terms), "term", "left_semi"
    )
    common_sums = common_weights.groupBy("term").agg(
        array(*map(F.sum, cluster_weights)).alias("total")
    )
    rare_sums = array(
        *(F.sum(weight).over(Window.partitionBy("term")) for weight in cluster_weights)
    )
    parts = vectors.weights().join(broadcast(common_sums), "term"), lookup(
        rare_weights, labels, "id"
    ).withColumn("total", rare_sums)
    dot_products = _build_per_cluster_array(k, "sum(weight * total[{c}])")
    return (
        union_all(*parts)
        .groupBy("id")
        .agg(dot_products.alias("dots"))
        .join(labels, "id")
    )


def _squared_distances_to_means(
    dot_products: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Add ``gaps``, each vector's squared distance to every cluster mean (null for empty clusters)."""
    k = len(sizes)
    # The squared norm of a cluster's sum equals the total of its members' dot products with that sum.
    dot_products, metrics = checkpoint_with_metrics(
        dot_products,
        squares=_build_per_cluster_array(k, "sum(if(cluster_id = {c}, dots[{c}], 0))"),
    )
    distance_template = "abs(1 - try_divide(2 * dots[{c}] - try_divide(squares[{c}], sizes[{c}]), sizes[{c}]))"
    with_stats = dot_products.withColumns(
        {"sizes": lit(list(sizes)), "squares": lit(list(metrics["squares"]))}
    )
    return with_stats.withColumn("gaps", _build_per_cluster_array(k, distance_template))


def _build_per_cluster_array(k: int, template: str) -> Column:
    """Build an array of one expression per cluster ``{c}``. Unlike a higher-order function, it supports codegen."""
    return expr(
        "array(" + ", ".join(template.format(c=cluster) for cluster in range(k)) + ")"
    )

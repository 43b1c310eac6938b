"""Text similarity between books: hybrid rankings, term contributions and similarity matrices for heatmaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_zip_with,
)

from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import best_k, round_for_comparison
from shelfwise.operators.sparse import tfidf
from shelfwise.operators.sparse.search import ScoringRule, nearest_neighbors
from shelfwise.operators.sparse.vectors import Vectors, explode_vectors
from shelfwise.plans import corpus
from shelfwise.session import checkpoint, run_in_parallel


def hybrid_neighbors(
    books: DataFrame,
    k: int,
    min_cosine: float,
    text_weight: float = 0.8,
    rating_weight: float = 0.1,
    popularity_weight: float = 0.1,
) -> DataFrame:
    """Return each book's top ``k`` neighbors by a weighted sum of text cosine and their scaled rating and popularity."""
    vectors, rating_features = run_in_parallel(
        books.sparkSession,
        lambda: corpus.vectors(books),
        lambda: corpus.scale_rating_features(books),
    )
    bonus = rating_weight * col("rating_minmax") + popularity_weight * col(
        "count_minmax"
    )
    bonuses = rating_features.fillna(0.0).select(
        col("book_id").alias("id"), bonus.alias("bonus")
    )
    return nearest_neighbors(
        vectors, k, ScoringRule(min_cosine, cosine_weight=text_weight), bonuses
    )


def top_contributing_terms(pairs: DataFrame, vectors: Vectors, k: int) -> DataFrame:
    """Return each pair's top ``k`` shared terms by ``contribution`` to its ``cosine``, with their ``share`` of it."""
    weights = vectors.packed.select(
        "id", map_from_arrays("terms", "weights").alias("own")
    )
    products = map_zip_with(
        "own", "other", lambda _, weight, other_weight: weight * other_weight
    )
    contributions = (
        lookup(pairs.join(weights, "id"), weights.toDF("other_id", "other"), "other_id")
        .select(
            "id", "other_id", "cosine", explode(products).alias("term", "contribution")
        )
        .filter("contribution IS NOT NULL")
    )
    ranked = best_k(contributions, ["id", "other_id"], "contribution", "term", k)
    return ranked.selectExpr(
        "id",
        "other_id",
        "term",
        "rank",
        "contribution",
        "contribution / cosine AS share",
    )


def _gram_matrix(ids: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return ``row, col, dot`` for all pairs of ``ids``.

    Keep ``ids`` small: it bounds both the matrix size and the number of pairs per term in the self-join.
    """
    grid = ids.agg(collect_list("id").alias("ids")).selectExpr(
        "explode(ids) AS row", "ids"
    )
    dot_products = (
        vectors.toDF("row", "term", "weight")
        .join(vectors.toDF("col", "term", "other_weight"), "term")
        .groupBy("row", "col")
        .agg(expr("sum(weight * other_weight)").alias("dot"))
    )
    return (
        grid.selectExpr("row", "explode(ids) AS col")
        .join(dot_products, ["row", "col"], "left")
        .fillna(0.0, ["dot"])
    )


def most_rated_matrix(books: DataFrame, size: int) -> DataFrame:
    """Return ``row_id, col_id, cosine`` for all pairs of the ``size`` most rated books, fitting IDF on all books."""
    top_ids = (
        books.orderBy(desc_nulls_last("n_ratings"), "book_id")
        .limit(size)
        .select(col("book_id").alias("id"))
    )
    top_ids, (term_counts, vocabulary) = run_in_parallel(
        books.sparkSession,
        lambda: checkpoint(top_ids),
        lambda: tfidf.fit(corpus.tokens(books)),
    )
    weights = tfidf.weights(term_counts.join(broadcast(top_ids), "id"), vocabulary)
    return _gram_matrix(top_ids, checkpoint(weights.drop("tf"))).toDF(
        "row_id", "col_id", "cosine"
    )


def tag_matrix(books: DataFrame, size: int) -> DataFrame:
    """Return ``row_tag, col_tag, n_pairs, mean_cosine`` between the books of the ``size`` most frequent tags.

    The sum of pairwise cosines between two tags' books equals the dot product of the tags' summed
    vectors, minus the self-pairs. This avoids a cross join of books.
    """
    book_tags = books.selectExpr(
        "book_id", "explode(array_distinct(tags)) AS id"
    ).filter("id != ''")
    book_tags, vectors = run_in_parallel(
        books.sparkSession, lambda: checkpoint(book_tags), lambda: corpus.vectors(books)
    )
    top_tags = checkpoint(
        book_tags.groupBy("id").count().orderBy(desc("count"), "id").limit(size)
    )
    book_tags = book_tags.join(broadcast(top_tags), "id", "left_semi")
    book_vectors = vectors.packed.withColumnRenamed("id", "book_id")
    tag_vectors = checkpoint(
        explode_vectors(book_tags.join(book_vectors, "book_id"))
        .groupBy("id", "term")
        .agg(F.sum("weight"))
    )
    self_pairs = (
        book_tags.toDF("row", "book_id")
        .join(book_tags.toDF("col", "book_id"), "book_id")
        .join(book_vectors.select("book_id", lit(1).alias("own")), "book_id", "left")
        .groupBy("row", "col")
        .agg(count("*").alias("n_both"), F.sum("own").alias("own"))
    )
    return (
        _gram_matrix(top_tags, tag_vectors)
        .join(broadcast(top_tags.toDF("row", "n_row")), "row")
        .join(broadcast(top_tags.toDF("col", "n_col")), "col")
        .join(self_pairs, ["row", "col"], "left")
        .fillna(0, ["n_both", "own"])
        .withColumn("n_pairs", expr("n_row * n_col - n_both"))
        .select(
            "row",
            "col",
            "n_pairs",
            round_for_comparison(expr("try_divide(abs(dot - own), n_pairs)")),
        )
        .toDF("row_tag", "col_tag", "n_pairs", "mean_cosine")
    )

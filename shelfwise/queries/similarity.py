"""Text similarity queries over books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.functions import words
from shelfwise.operators.joins import lookup
from shelfwise.operators.sparse import tfidf
from shelfwise.operators.sparse.search import (
    ScoringRule,
    nearest_neighbors,
    similar_pairs,
)
from shelfwise.operators.sparse.vectors import Vectors
from shelfwise.plans import catalog_views, corpus, similarity
from shelfwise.queries._inputs import rename_id_to_book_id, corpus_books
from shelfwise.sources.snapshot import Snapshot

N_NEIGHBORS = 5
MIN_PAIR_COSINE = 0.5
WEAK_COSINE_THRESHOLD = 0.1

_RANKING_COLUMNS = ["book_id", "other_id", "rank", "cosine"]


def _vectors(spark: SparkSession, folder: str) -> Vectors:
    return corpus.vectors(corpus_books(spark, folder))


def similar_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's five nearest neighbours by TF-IDF cosine similarity."""
    return rename_id_to_book_id(
        nearest_neighbors(_vectors(spark, folder), N_NEIGHBORS)
    ).select(*_RANKING_COLUMNS)


def similar_books_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact :func:`similar_books` result for callers that would accept an approximation.

    The exact search already prunes candidates that cannot outrank a book's fifth neighbour. No similarity
    threshold is applied, as it would leave books that have no close match without recommendations.
    """
    return similar_books(spark, folder)


def similar_books_stemmed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute :func:`similar_books` on stemmed tokens, so singular and plural forms count as one term."""
    stems = corpus.stems(corpus.tokens(corpus_books(spark, folder))).selectExpr(
        "id", "stems AS tokens"
    )
    return rename_id_to_book_id(
        nearest_neighbors(tfidf.vectors(*tfidf.fit(stems)), N_NEIGHBORS)
    ).select(*_RANKING_COLUMNS)


def similar_books_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's top five matches with cosine similarity of at least 0.1, boosted by rating and popularity."""
    ranked = similarity.hybrid_neighbors(
        corpus_books(spark, folder), N_NEIGHBORS, min_cosine=WEAK_COSINE_THRESHOLD
    )
    return rename_id_to_book_id(ranked).select(*_RANKING_COLUMNS, "score")


def explain_similar_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three shared terms that contribute most to each match in :func:`similar_books`."""
    encoded_vectors, string_vectors = corpus.numbered_and_spelled(
        corpus_books(spark, folder)
    )
    return rename_id_to_book_id(
        similarity.top_contributing_terms(
            nearest_neighbors(encoded_vectors, N_NEIGHBORS), string_vectors, 3
        )
    )


def similar_catalog_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of each catalogue book with a synopsis."""
    catalog = Snapshot(spark, folder).catalog()
    documents = catalog_views.book_documents(catalog)
    tokens = documents.select(
        col("book_id").alias("id"), words.tokenize("text").alias("tokens")
    )
    ranked = nearest_neighbors(tfidf.vectors(*tfidf.fit(tokens)), N_NEIGHBORS)
    ranked_with_isbn13 = lookup(
        ranked,
        catalog.books.selectExpr("book_id AS other_id", "isbn13 AS other_isbn13"),
        "other_id",
    )
    return rename_id_to_book_id(ranked_with_isbn13).select(
        "book_id", "other_id", "other_isbn13", "rank", "cosine"
    )


def cosine_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of books with cosine similarity of at least 0.5."""
    return similar_pairs(_vectors(spark, folder), ScoringRule(MIN_PAIR_COSINE)).toDF(
        "id_a", "id_b", "cosine"
    )


def cosine_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact :func:`cosine_pairs` result for callers that would accept an approximation.

    The exact search already prunes every posting that cannot lead to a similarity of 0.5. Further pruning is
    avoided because it could drop an arbitrary fraction of the pairs just above that threshold.
    """
    return cosine_pairs(spark, folder)


def similarity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cosine similarity matrix of the 50 most rated books."""
    return similarity.most_rated_matrix(corpus_books(spark, folder), 50)


def tag_similarity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean cosine similarity between books for each pair of the 20 most frequent tags."""
    return similarity.tag_matrix(corpus_books(spark, folder), 20)

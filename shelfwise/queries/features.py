"""Text and numeric features of the book corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import lemmas
from shelfwise.operators.ranking import best_k
from shelfwise.operators.sparse.tfidf import weights
from shelfwise.plans import corpus
from shelfwise.queries._inputs import rename_id_to_book_id, corpus_books
from shelfwise.sources.snapshot import Snapshot
from shelfwise.sources.warehouse import Warehouse

N_KEYWORDS = 5


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.tokens(corpus_books(spark, folder))


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Drop incomplete books and deduplicate the rest."""
    books = corpus.clean(Snapshot(spark, folder).read("book_corpus"))
    return books.select("book_id", "isbn", "title", "author", "n_copies")


def tokenize_books(spark: SparkSession, folder: str) -> DataFrame:
    """Split each book's text into lowercase alphabetic tokens and remove stop words."""
    return rename_id_to_book_id(_tokens(spark, folder))


def stem_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Stem each book's tokens by removing plural suffixes."""
    return rename_id_to_book_id(corpus.stems(_tokens(spark, folder)))


def lemmatize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce each book's tokens to their lemmas."""
    return rename_id_to_book_id(lemmas.lemmatize(_tokens(spark, folder)))


def lemmatize_by_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Map each book's tokens to lemmas using ``lemma_dictionary``, leaving unlisted tokens unchanged."""
    lemma_dictionary = lemmas.parse_lemma_dictionary(
        Snapshot(spark, folder).read("lemma_dictionary")
    )
    return rename_id_to_book_id(
        lemmas.lemmatize(_tokens(spark, folder), lemma_dictionary)
    )


def term_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return every term with its frequencies and IDF."""
    return corpus.vocabulary(corpus_books(spark, folder)).drop("term_no")


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a sparse, L2-normalised TF-IDF vector for each book."""
    return rename_id_to_book_id(corpus.weights(corpus_books(spark, folder)))


def book_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's top five terms by TF-IDF weight."""
    ranked = best_k(
        corpus.weights(corpus_books(spark, folder)),
        ["id"],
        "weight",
        "term",
        N_KEYWORDS,
    )
    return rename_id_to_book_id(ranked).select("book_id", "term", "rank", "weight")


def tfidf_new_books(spark: SparkSession, folder: str) -> DataFrame:
    """Save the corpus vocabulary, and vectorise the typed records with the saved copy."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(snapshot)
    warehouse.publish(replace={"vocabulary": term_vocabulary(spark, folder)})
    term_counts = corpus.record_term_counts(snapshot.read_spread("typed_books"), "isbn")
    return weights(term_counts, warehouse.read("vocabulary")).selectExpr(
        "id AS isbn", "term", "weight"
    )


def scale_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Apply min-max and z-score scaling to each book's average rating and rating count."""
    return corpus.scale_rating_features(
        corpus.clean(Snapshot(spark, folder).read("book_corpus"))
    )

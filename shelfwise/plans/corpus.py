"""Feature engineering for the reading-site corpus: cleaning, tokenization, TF-IDF and feature scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    sha2,
    size,
    transform,
    unhex,
    when,
    zip_with,
)

from shelfwise.functions import words
from shelfwise.functions.strings import has_content
from shelfwise.operators.scaling import scale
from shelfwise.operators.sparse import tfidf
from shelfwise.operators.sparse.vectors import Vectors


def clean(corpus: DataFrame) -> DataFrame:
    """Drop books without a title or description, then deduplicate on those two columns.

    Keeps the lowest ``book_id`` of each group and adds the group size as ``n_copies``. The aggregation
    shuffles only a hash of each text, and duplicates are partially aggregated before the shuffle.
    """
    books_with_text = corpus.filter(has_content("title") & has_content("description"))
    digest = unhex(sha2(concat(sha2("title", 256), "description"), 256))
    deduplicated = books_with_text.groupBy(digest).agg(
        F.min("book_id").alias("book_id"), count("*").alias("n_copies")
    )
    return corpus.join(deduplicated.select("book_id", "n_copies"), "book_id")


def tokens(books: DataFrame) -> DataFrame:
    """Tokenize each book's title, tags and description, returning ``id, tokens``."""
    text = words.document("title", "tags", "description")
    return books.select(
        col("book_id").alias("id"), words.tokenize(text).alias("tokens")
    )


def stems(tokenized: DataFrame) -> DataFrame:
    """Stem the tokens in ``id, tokens`` rows, returning ``id, stems, n_changed``."""
    stemmed = tokenized.withColumn("stems", transform("tokens", words.stem))
    changed = array_compact(
        zip_with("tokens", "stems", lambda token, stem: when(token != stem, True))
    )
    return stemmed.select(
        "id", "stems", size(changed).cast("bigint").alias("n_changed")
    )


def vocabulary(books: DataFrame) -> DataFrame:
    """Fit a vocabulary on the books, returning ``term, df, n_occurrences, idf, term_no``."""
    return tfidf.fit(tokens(books))[1]


def weights(books: DataFrame) -> DataFrame:
    """Return each book's L2-normalised TF-IDF weights as ``id, term, tf, weight``."""
    return tfidf.weights(*tfidf.fit(tokens(books)))


def vectors(books: DataFrame, use_string_terms: bool = False) -> Vectors:
    """Return the :func:`weights` as search vectors. Set ``use_string_terms`` for reports that display terms."""
    return tfidf.vectors(*tfidf.fit(tokens(books)), use_string_terms)


def numbered_and_spelled(books: DataFrame) -> list[Vectors]:
    """Return the :func:`vectors` with integer-encoded terms for search, and with string terms for reports."""
    return tfidf.build_encoded_and_string_vectors(*tfidf.fit(tokens(books)))


def record_term_counts(typed_books: DataFrame, id_column: str) -> DataFrame:
    """Count terms in the typed records with a title and a synopsis, for weighting with a fitted vocabulary."""
    books_with_text = typed_books.filter(has_content("title") & has_content("synopsis"))
    corpus = books_with_text.selectExpr(
        f"{id_column} AS book_id",
        "title",
        "subjects AS tags",
        "synopsis AS description",
    )
    return tfidf.term_counts(tokens(corpus))


def scale_rating_features(books: DataFrame) -> DataFrame:
    """Apply min-max and z-score scaling to the average rating and the rating count."""
    return scale(books, "book_id", {"rating": "avg_rating", "count": "n_ratings"})

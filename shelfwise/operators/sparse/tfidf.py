"""TF-IDF from token lists: term frequency times ``ln((N + 1) / (df + 1))``, L2-normalized per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    ln,
    monotonically_increasing_id,
    sort_array,
    sqrt,
)

from shelfwise.operators.joins import lookup
from shelfwise.operators.sparse.vectors import Vectors
from shelfwise.session import checkpoint, checkpoint_with_count


def term_counts(tokens: DataFrame) -> DataFrame:
    """Compute ``id, terms, counts`` from ``id, tokens``, run-length encoding the sorted tokens to avoid a shuffle."""
    run_ends_expr = "filter(sequence(0, size(tokens)), i -> i > 0 AND NOT tokens[i - 1] <=> get(tokens, i))"
    return (
        tokens.withColumn("tokens", sort_array("tokens"))
        .withColumn("ends", expr(run_ends_expr))
        .selectExpr(
            "id",
            "transform(ends, i -> tokens[i - 1]) AS terms",
            "transform(ends, (i, run) -> i - coalesce(get(ends, run - 1), 0L)) AS counts",
        )
    )


def _explode_term_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "id", inline(arrays_zip("terms", "counts")).alias("term", "tf")
    )


def fit(tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the term counts and the vocabulary (``term, df, n_occurrences, idf, term_no``)."""
    counts, n_documents = checkpoint_with_count(term_counts(tokens))
    vocabulary = (
        _explode_term_counts(counts)
        .groupBy("term")
        .agg(count("*").alias("df"), F.sum("tf").alias("n_occurrences"))
        .withColumn("idf", ln((n_documents + 1) / (col("df") + 1)))
        .withColumn("term_no", monotonically_increasing_id())
    )
    return counts, checkpoint(vocabulary)


def _raw_weights(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return lookup(
        _explode_term_counts(counts), vocabulary.filter("idf > 0"), "term"
    ).withColumn("weight", expr("tf * idf"))


def weights(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``id, term, tf, weight``, dropping out-of-vocabulary terms and terms with an IDF of 0."""
    # A window is safe here: all of a document's terms came from a single row.
    norm = sqrt(F.sum(expr("weight * weight")).over(Window.partitionBy("id")))
    return _raw_weights(counts, vocabulary).select(
        "id", "term", "tf", (col("weight") / norm).alias("weight")
    )


def vectors(
    counts: DataFrame, vocabulary: DataFrame, use_string_terms: bool = False
) -> Vectors:
    """Return the :func:`weights` as searchable vectors. Terms are integer-encoded unless ``use_string_terms`` is set."""
    term = col("term" if use_string_terms else "term_no")
    return Vectors.of_texts(_raw_weights(counts, vocabulary).withColumn("term", term))


def build_encoded_and_string_vectors(
    counts: DataFrame, vocabulary: DataFrame
) -> list[Vectors]:
    """Build the :func:`vectors` with integer-encoded terms for search and with string terms for reporting."""
    return Vectors.of_texts_by(_raw_weights(counts, vocabulary), "term_no", "term")

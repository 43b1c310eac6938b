"""Queries that run the operators with production settings, given a Spark session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from shelfwise.llm import language_id, packing, toxicity, url_filter
from shelfwise.llm.decontamination import flag_contamination
from shelfwise.llm.embedding_dedup import find_near_duplicates
from shelfwise.llm.jaccard_join import find_similarity_components
from shelfwise.llm.line_dedup import remove_repeated_runs
from shelfwise.llm.tokenization import tokenize

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model, holding out the labels for a quarter of the documents."""
    return toxicity.fit(docs, labels.filter(~_in_fold(2, folds=4)))


def tokenize_documents(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of ``ids`` with checksums. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )


def apply_url_rules(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, resolving its declared aliases and crawler ``redirects``."""
    aliases = url_filter.extract_aliases(pages).unionByName(
        redirects.select("url", "target")
    )
    return url_filter.classify_urls(
        pages, url_filter.build_rule_table(pages.sparkSession, URL_RULES), aliases
    )


def find_jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_similarity_components(
        table(spark, folder, "documents"), width=3, threshold=0.9
    )


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the first occurrence."""
    cleaned = remove_repeated_runs(
        table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", size("removed_lines").cast("bigint").alias("n_lines_removed"), "text"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents to measure accuracy."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _in_fold(0, folds=5).alias("held_out")
    )
    return language_id.identify_language(
        docs, language_id.fit(docs.filter("NOT held_out"))
    ).drop("text", "lang")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels to measure accuracy."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score(
        docs, train_toxicity_model(docs, table(spark, folder, "labels"))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(2, folds=4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into training sequences, returning each chunk's position and token checksum."""
    return packing.pack(
        tokenize_documents(table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def detect_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and ids, and maximum containment."""
    return flag_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "nvl(array_max(leaks.containment), 0) AS containment",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def find_embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9, keeping the first in each cluster."""
    return find_near_duplicates(table(spark, folder, "embeddings"), threshold=0.9)

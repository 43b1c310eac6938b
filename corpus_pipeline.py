"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

The input tables are ``documents``, ``labels`` and ``benchmark``. Each stage reads the previous stage's output
from a Parquet checkpoint, so losing an executor never recomputes more than one stage.

All stages accept nulls in any column, duplicate rows, texts of any length and empty tables; see each operator
for how these are handled. Columns outside the ``documents`` schema are ignored.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from shelfwise.llm import packing, queries, toxicity
from shelfwise.llm.decontamination import flag_contamination
from shelfwise.llm.jaccard_join import drop_near_duplicates
from shelfwise.llm.line_dedup import remove_repeated_runs
from shelfwise.session import build_session, checkpoint_step, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic. Null and empty texts are kept."""
    model = queries.train_toxicity_model(
        docs, queries.table(spark, tables_dir, "labels")
    )
    return (
        toxicity.score(docs, model)
        .filter(col("score") < queries.TOXICITY_THRESHOLD)
        .select(DOCUMENT_COLUMNS)
    )


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and recompute ``n_chars``. Drop a document only if the removal leaves it blank."""
    has_removed_lines = size("removed_lines") > 0
    return (
        remove_repeated_runs(docs.select(DOCUMENT_COLUMNS))
        .filter(~has_removed_lines | col("text").rlike(r"(?U)\S"))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (5-word shingles, Jaccard >= 0.8) and all texts without words."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return (
        flag_contamination(docs, queries.table(spark, tables_dir, "benchmark"))
        .filter("size(leaks) = 0")
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Return each document's chunks with their token ``ids`` and positions. Null text yields only the end token."""
    return packing.pack(queries.tokenize_documents(docs), queries.SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed chunks."""
    docs = queries.table(spark, tables_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_step(spark, partial(stage, spark, docs, tables_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        packing.sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Test the pipeline on synthetic documents with injected cases, and the predefined queries on the sample tables."""

import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfwise.llm import queries
from shelfwise.session import checkpoint
from tests.llm.support import make_df, random_words
from tests.support.exports import collect_dicts, collect_concurrently

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def planted() -> tuple[list[tuple], list[tuple]]:
    """Generate documents and benchmark items. Successive stages should drop IDs 100-103, 200, 300 and 400."""
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        return " ".join(random_words(rng, n_words))

    texts = {doc_id: make_text(150) for doc_id in range(30)} | {
        30: None,
        31: "",
        32: make_text(30_000),
        None: make_text(9),
    }
    item = make_text(25)
    texts |= {100 + n: f"{make_text(80)} you stupid worthless idiot" for n in range(4)}
    texts |= {
        33: f"{texts[2]}\nits own line",
        200: texts[0],
        300: f"{texts[1]} and more",
        400: f"{make_text(900)} {item}",
    }
    docs = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    return [*docs, docs[5]], [(1, item), (2, None)]


def write_tables(
    spark, folder, docs: list[tuple], items: list[tuple], labels: list[tuple]
) -> str:
    make_df(spark, docs, DOCUMENTS_SCHEMA, "removed_lines").write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    with ThreadPoolExecutor() as pool:
        empty_run = pool.submit(
            lambda: corpus_pipeline.run(
                spark, write_tables(spark, tmp_path / "empty", [], [], [])
            )
        )
        folder = write_tables(
            spark,
            tmp_path / "planted",
            *planted(),
            [(0, 0), (1, 0), (100, 1), (101, 1), (30, None)],
        )
        docs, outputs = queries.table(spark, folder, "documents"), []
        for _, stage in corpus_pipeline.PIPELINE_STAGES:
            docs = checkpoint(stage(spark, docs, folder))
            outputs.append(collect_dicts(docs))
            docs = docs.selectExpr(
                "*", "'junk' AS leaks", "'junk' AS removed_lines", "'junk' AS node"
            )
        assert empty_run.result().isEmpty() and empty_run.result().columns == list(
            outputs[-1][0]
        )

    clean_ids = {*range(34), None}
    id_diffs = [{row["doc_id"] for row in rows} ^ clean_ids for rows in outputs]
    assert id_diffs == [{200, 300, 400}, {300, 400}, {400}, set(), set()]
    assert all(
        list(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS for rows in outputs[:-1]
    )
    assert len(outputs[-2]) == len(clean_ids)
    assert [
        (row["text"], row["n_chars"]) for row in outputs[-2] if row["doc_id"] == 33
    ] == [("its own line", 12)]
    assert all(
        row["ids_crc32"] == zlib.crc32(row["ids"])
        and row["offset"] + row["length"] <= 2048
        for row in outputs[-1]
    )


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def found(spark, folder):
    classifiers = queries.document_languages, queries.toxicity_scores
    return collect_concurrently(
        {query: lambda query=query: query(spark, folder) for query in classifiers}
    )


def read_ground_truth(folder: str, table: str, column: str) -> dict:
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=["doc_id", column])
    return dict(zip(*rows.to_pydict().values()))


def test_held_out_language_accuracy(found, folder):
    rows = found[queries.document_languages].result()
    languages = read_ground_truth(folder, "documents", "lang")
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.99
    )


def test_held_out_toxicity_precision_and_recall(found, folder):
    rows = found[queries.toxicity_scores].result()
    labels = read_ground_truth(folder, "labels", "toxic")
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    eval_pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    toxic, predicted = np.array(eval_pairs, dtype=bool).T
    assert toxic[predicted].mean() >= 0.9 and predicted[toxic].mean() >= 0.9

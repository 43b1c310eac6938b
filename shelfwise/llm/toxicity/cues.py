"""Cue (word and word-prefix) features. Lexicons are sets of cues, and the classifier learns a weight for each cue."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit, log

from shelfwise.llm import text
from shelfwise.llm.text import KeySet, RaggedArray, Words

STEM_BYTES = range(4, 9)
MAX_OCCURRENCES = 3

_NO_CUE = 0
_MIN_EVIDENCE = 8.0
_MIN_PRECISION = 0.5


class CueCounts(NamedTuple):
    """A sparse text-by-cue count matrix in COO format, with counts capped at ``MAX_OCCURRENCES``."""

    row: np.ndarray
    cue: np.ndarray
    count: np.ndarray


def extract_words(texts: pa.Array) -> Words:
    return text.words(text.to_normalized_bytes(texts))


def _iter_word_and_stem_cues(
    hashes: np.ndarray, prefixes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the word hashes, then the stems of each length. Words too short for a stem get ``_NO_CUE``."""
    yield hashes
    for length in STEM_BYTES:
        yield (prefixes & text.LOW_BYTE_MASKS[length]) * (
            prefixes > text.LOW_BYTE_MASKS[min(length, 7)]
        )


def lexicon_to_cues(entries: Sequence[str]) -> np.ndarray:
    """Convert a word list to distinct whole-word cues."""
    words = extract_words(pa.array(entries, pa.string()))
    return np.unique(next(_iter_word_and_stem_cues(words.hashes, words.heads)))


def find(texts: pa.Array, vocabulary: KeySet) -> CueCounts:
    words = extract_words(texts)
    positions, cues = map(
        np.concatenate,
        zip(*map(vocabulary.find, _iter_word_and_stem_cues(words.hashes, words.heads))),
    )
    rows = np.searchsorted(np.cumsum(words.counts), positions, side="right")
    flat_indices, counts = np.unique(
        rows * len(vocabulary.keys) + cues, return_counts=True
    )
    return CueCounts(
        *np.divmod(flat_indices, max(len(vocabulary.keys), 1)),
        np.minimum(counts, MAX_OCCURRENCES),
    )


def select_predictive_cues(
    examples: DataFrame, toxic_rate: float, limit: int
) -> np.ndarray:
    """Return the top ``limit`` cues associated with a high ``target``, ranked by log-likelihood ratio.

    Words are deduplicated per text, so a stem is counted once for each distinct word that starts with it.
    """
    base_rate = min(max(toxic_rate, 1e-3), 0.5)
    n_clean = greatest(col("n") - col("toxic"), lit(1e-9))
    llr = expr(f"toxic * ln(toxic / n / {base_rate}D)") + n_clean * log(
        n_clean / col("n") / (1 - base_rate)
    )
    ranked_cues = (
        examples.select("text", "target")
        .mapInArrow(_aggregate_cue_counts, "cue bigint, toxic double, n bigint")
        .filter(col("cue") != _NO_CUE)
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .filter(col("toxic") >= _MIN_PRECISION * col("n"))
        .select("cue", F.round(llr, 6).alias("evidence"))
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "cue")
    )
    return np.array([row.cue for row in ranked_cues.take(limit)], dtype=np.int64).view(
        np.uint64
    )


def _aggregate_cue_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def deduplicate_words(batch: pa.RecordBatch) -> pa.Table:
        words = extract_words(batch["text"])
        rows = RaggedArray(words.counts, words.hashes).owners()
        first_idx = np.unique(words.hashes + rows.view(np.uint64), return_index=True)[1]
        key_columns = {"word": words.hashes[first_idx], "head": words.heads[first_idx]}
        return pa.table(
            key_columns
            | {
                "toxic": batch["target"].take(rows[first_idx]),
                "n": np.ones_like(first_idx),
            }
        )

    cue_counts = (
        pa.table(
            {"cue": cues.view(np.int64), "toxic": counts["toxic"], "n": counts["n"]}
        )
        for counts in text.partial_sum_by_key(
            map(deduplicate_words, text.slice_batches(batches)), ["word", "head"]
        )
        for cues in _iter_word_and_stem_cues(
            counts["word"].to_numpy(), counts["head"].to_numpy()
        )
    )
    for counts in text.partial_sum_by_key(cue_counts, ["cue"]):
        yield from counts.to_batches()


class TrainingExamples(NamedTuple):
    """Training texts grouped by identical cue counts, with each group's size (``n``) and target sum (``toxic``)."""

    hits: CueCounts
    n: np.ndarray
    toxic: np.ndarray

    def with_imagined(
        self, cue_indices: np.ndarray, count: int, targets: np.ndarray
    ) -> TrainingExamples:
        """Return these examples plus one synthetic example per given cue, containing only that cue ``count`` times."""
        synthetic_hits = (
            len(self.n) + np.arange(len(cue_indices)),
            cue_indices,
            np.full(len(cue_indices), count),
        )
        hits = CueCounts(*map(np.append, self.hits, synthetic_hits))
        return TrainingExamples(
            hits,
            np.append(self.n, np.ones(len(cue_indices))),
            np.append(self.toxic, targets),
        )


def collect_examples(examples: DataFrame, vocabulary: KeySet) -> TrainingExamples:
    """Collect the cue counts of a bounded sample (``text, target``) to the driver."""

    def encode(texts: pa.Array) -> pa.Array:
        row, cue, count = find(texts, vocabulary)
        return RaggedArray(
            np.bincount(row, minlength=len(texts)), cue * (MAX_OCCURRENCES + 1) + count
        ).to_arrow()

    encoded = examples.select(
        text.make_text_udf(encode, "array<bigint>")("text").alias("hits"), "target"
    )
    rows = sorted(
        encoded.groupBy("hits")
        .agg(F.count("*").alias("n"), F.sum("target").alias("toxic"))
        .collect()
    )
    row_indices = np.repeat(np.arange(len(rows)), [len(row.hits) for row in rows])
    codes = np.array([code for row in rows for code in row.hits], dtype=np.int64)
    totals = (
        np.array([(row.n, row.toxic) for row in rows], dtype=float)
        .reshape(-1, 2)
        .round(6)
    )
    return TrainingExamples(
        CueCounts(row_indices, *np.divmod(codes, MAX_OCCURRENCES + 1)), *totals.T
    )

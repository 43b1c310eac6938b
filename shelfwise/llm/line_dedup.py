"""Deduplicate runs of lines across a corpus using winnowing (Schleimer et al. 2003).

A *window* is a minimal run of lines that is long enough to be removed. Its fingerprint is its lowest
line hash, so identical runs always have the same fingerprint, and neighbouring windows usually share
one. Positions are joined on fingerprint, and each match is extended backwards and forwards to the
boundaries of its windows. A longer duplicate run is fully covered by its consecutive windows.

Each position is compared only with the earliest position that has the same extension, found by
aggregation. This avoids pairwise comparisons, so a line shared by a third of all documents costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    nvl,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from shelfwise.llm.frames import (
    add_lookup_column,
    prepare_join_side,
    unique_column_name,
)
from shelfwise.llm.text import mark_run_starts, limit_arrow_batch_size, slice_batches
from shelfwise.operators.arrays import to_list_column, rank_in_runs
from shelfwise.operators.joins import lookup
from shelfwise.session import checkpoint

MIN_WORDS = 51

_MAX_ID = 2**63 - 1
_FINGERPRINT_SCHEMA = (
    "id bigint, text_key bigint, fingerprint bigint, around array<bigint>, "
    "windows array<struct<back bigint, ahead bigint, first_line bigint, last_line bigint>>"
)


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove later occurrences of repeated runs of lines, and list their zero-based numbers in ``removed_lines``.

    A run qualifies if it has at least ``min_lines`` lines, ``min_chars`` characters or ``min_words`` words,
    so a copied paragraph is removed but a common greeting is kept. Words are split on whitespace, and lines
    are trimmed before comparison. Blank lines are ignored when matching and removed with the preceding line.
    Occurrences are ordered by integer id, then by position in the text; the first occurrence of a line is
    always kept.

    Every row is returned. Null and blank texts are unchanged, a fully duplicated text becomes blank, and
    texts are processed in full regardless of length. Null ids sort last, and rows that share an id are
    ordered by text hash. Rows with the same id and text are treated as one document and get the same result.
    An existing ``removed_lines`` column is overwritten; other columns pass through. Empty input returns an
    empty DataFrame.
    """
    if min_lines < 1 or min_chars < 1 or min_words < 1:
        raise ValueError("min_lines, min_chars and min_words must be positive")
    sort_id = nvl(col(id_column).cast("bigint"), lit(_MAX_ID))
    doc_key = [sort_id.alias("id"), xxhash64(text_column).alias("text_key")]
    fingerprint_batches = partial(
        _compute_fingerprints,
        min_lines=min_lines,
        min_chars=min_chars,
        min_words=min_words,
    )
    texts = limit_arrow_batch_size(docs).select(
        *doc_key, col(text_column).alias("text")
    )
    fingerprints = checkpoint(
        texts.mapInArrow(fingerprint_batches, _FINGERPRINT_SCHEMA)
    )
    duplicate_lines = prepare_join_side(
        _find_duplicate_lines(fingerprints, min_lines), 4 * size("lines")
    )
    annotated = add_lookup_column(
        docs, "removed_lines", struct(*doc_key), duplicate_lines
    )

    lines_column = unique_column_name(docs, "lines")
    removed_lines = col("removed_lines")
    retained_lines = array_except(
        sequence(lit(0), size(lines_column) - 1), removed_lines
    )
    deduplicated_text = array_join(
        transform(retained_lines, lambda i: get(lines_column, i)), "\n"
    )
    return (
        annotated.withColumn(
            lines_column, when(removed_lines.isNotNull(), split(text_column, "\n"))
        )
        .withColumn(
            text_column,
            when(removed_lines.isNull(), col(text_column)).otherwise(deduplicated_text),
        )
        .withColumn("removed_lines", coalesce(removed_lines, array()))
        .drop(lines_column)
    )


def _find_duplicate_lines(fingerprints: DataFrame, min_lines: int) -> DataFrame:
    """Return ``document, lines``: the line numbers of all windows that also occur at an earlier position."""
    repeated_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    windows = checkpoint(
        fingerprints.join(prepare_join_side(repeated_fingerprints), "fingerprint")
        .select("id", "text_key", "fingerprint", "around", inline("windows"))
        .selectExpr(
            "fingerprint",
            f"xxhash64(slice(around, {min_lines} - back, back + 1 + ahead)) AS extension",
            "struct(id, text_key, first_line, last_line) AS place",
        )
    )
    first_occurrences = windows.groupBy("fingerprint", "extension").agg(
        F.min("place").alias("earliest")
    )
    return (
        lookup(windows, first_occurrences, ["fingerprint", "extension"])
        .filter("place > earliest")
        .select("place.*")
        .selectExpr(
            "struct(id, text_key) AS document",
            "explode(sequence(int(first_line), int(last_line))) AS line",
        )
        .groupBy("document")
        .agg(sort_array(collect_set("line")).alias("lines"))
    )


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], min_lines: int, min_chars: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per fingerprint line, with the surrounding line hashes and the windows that selected it."""
    for batch in slice_batches(batches):
        doc_lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        trimmed = pc.utf8_trim_whitespace(doc_lines.flatten())
        doc_idx = pc.list_parent_indices(doc_lines).to_numpy()
        char_counts = pc.utf8_length(trimmed).to_numpy()
        nonblank_idx = np.flatnonzero(char_counts)
        line_numbers = rank_in_runs(doc_idx)[nonblank_idx]
        doc_idx = doc_idx[nonblank_idx]
        line_bytes = (
            trimmed.take(nonblank_idx).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, line_bytes), np.uint64, len(nonblank_idx)
        ).view(np.int64)

        # Lines with at least min_chars characters already qualify, so skip counting their words.
        word_counts = np.zeros(len(nonblank_idx), np.int64)
        is_short = char_counts[nonblank_idx] < min_chars
        word_counts[is_short] = (
            pc.utf8_split_whitespace(trimmed.take(nonblank_idx[is_short]))
            .value_lengths()
            .to_numpy()
        )

        is_doc_end = np.roll(mark_run_starts(doc_idx), -1)
        end_with_blanks = (
            np.where(
                is_doc_end,
                doc_lines.value_lengths().to_numpy()[doc_idx],
                np.roll(line_numbers, -1),
            )
            - 1
        )
        selected, first, last = winnow(
            hashes,
            char_counts[nonblank_idx],
            doc_idx,
            min_lines,
            min_chars,
            word_counts,
            min_words,
        )
        windows = pa.StructArray.from_arrays(
            [
                selected - first,
                last - selected,
                line_numbers[first],
                end_with_blanks[last],
            ],
            ["back", "ahead", "first_line", "last_line"],
        )
        fingerprint_idx, offsets = np.unique(selected, return_index=True)
        offsets = np.append(offsets, len(windows)).astype(np.int32)
        context_hashes = hashes.take(
            np.add.outer(fingerprint_idx, np.arange(1 - min_lines, min_lines)),
            mode="clip",
        )
        yield (
            batch.select(["id", "text_key"])
            .take(doc_idx[fingerprint_idx])
            .append_column("fingerprint", pa.array(hashes[fingerprint_idx]))
            .append_column("around", to_list_column(context_hashes))
            .append_column("windows", pa.ListArray.from_arrays(offsets, windows))
        )


def winnow(
    hashes: np.ndarray,
    char_counts: np.ndarray,
    doc_idx: np.ndarray,
    min_lines: int,
    min_chars: int,
    word_counts: np.ndarray | None = None,
    min_words: int = MIN_WORDS,
) -> np.ndarray:
    """Return the fingerprint, first and last line indices of every window, sorted by fingerprint index.

    A window meets a length threshold, but would not with its first line removed, or would not with its last.
    """
    word_counts = np.zeros_like(char_counts) if word_counts is None else word_counts
    char_offsets, word_offsets = (
        np.concatenate([[0], np.cumsum(counts)])
        for counts in (char_counts, word_counts)
    )

    def meets_min_length(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        has_min_chars = char_offsets[end] - char_offsets[start] >= min_chars
        return has_min_chars | (word_offsets[end] - word_offsets[start] >= min_words)

    windows_by_length = []
    for length in range(1, min_lines + 1):
        first = np.arange(len(hashes) - length + 1)
        last = first + length - 1
        is_long_enough = meets_min_length(first, last + 1) | (length == min_lines)
        is_minimal = ~(
            meets_min_length(first + 1, last + 1) & meets_min_length(first, last)
        )
        last = last[is_long_enough & is_minimal & (doc_idx[first] == doc_idx[last])]
        rightmost_minimum = last - hashes[
            np.subtract.outer(last, np.arange(length))
        ].argmin(axis=1)
        windows_by_length.append([rightmost_minimum, last - length + 1, last])
    windows = np.concatenate(windows_by_length, axis=1)
    return windows[:, np.argsort(windows[0], kind="stable")]

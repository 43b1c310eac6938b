"""Compute 64-bit word and shingle hashes for full texts, operating on Arrow buffers inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfwise.operators.arrays import HASH_MULTIPLIER, expand_ranges, slice_by_budget

BATCH_BYTES = 2**22
SLICE_BYTES = 2**19
SPACE = ord(" ")

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit load.
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)

_ROWS_BEFORE_SUMMING = 2**19
_WHITESPACE_TO_SPACE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


class RaggedArray(NamedTuple):
    """Variable-length lists, one per text, stored as list sizes and a flat array of values."""

    sizes: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        return cls(
            lists.value_lengths().to_numpy().astype(np.int64),
            lists.flatten().to_numpy().view(np.uint64),
        )

    def to_arrow(self) -> pa.ListArray:
        offsets = np.append(self.starts(), len(self.values)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.values.view(np.int64))

    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, rows: np.ndarray, starts: np.ndarray | None = None) -> RaggedArray:
        """Select the lists at ``rows``. Pass precomputed :meth:`starts` when calling this repeatedly."""
        sizes = self.sizes.take(rows)
        starts = self.starts() if starts is None else starts
        shifts = np.repeat(starts.take(rows) - (np.cumsum(sizes) - sizes), sizes)
        return RaggedArray(sizes, self.values.take(shifts + np.arange(len(shifts))))

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        totals = np.zeros(len(self.sizes), dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.starts()[non_empty], dtype=dtype
        )
        return totals

    def as_sets(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        sorted_values = self.values.copy()
        starts = self.starts()[self.sizes > 0]
        for start, end in pairwise([*starts.tolist(), len(sorted_values)]):
            sorted_values[start:end].sort()
        is_first = mark_run_starts(sorted_values)
        is_first[starts] = True
        return RaggedArray(
            RaggedArray(self.sizes, is_first).sums(), sorted_values[is_first]
        )


class Words(NamedTuple):
    """Word counts per text, plus each word's hash, first eight bytes, offset in the flat buffer and byte length."""

    counts: np.ndarray
    hashes: np.ndarray
    heads: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class KeySet:
    """Sorted 64-bit keys with a bitmap prefilter that rejects most non-members before the binary search."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        bits = min(len(self.keys).bit_length() + 7, 24)
        self._shift = np.uint64(64 - bits)
        self._taken = np.zeros(2**bits, dtype=bool)
        self._taken[self._slots(self.keys)] = True

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return ((values * HASH_MULTIPLIER) >> self._shift).view(np.int64)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``values`` that are in the set and their corresponding indices in ``keys``."""
        candidates = np.flatnonzero(self._taken.take(self._slots(values)))
        key_indices = np.searchsorted(self.keys, values[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == values[candidates]
        return candidates[is_match], key_indices[is_match]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def limit_arrow_batch_size(texts: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size to ``BATCH_BYTES`` unless already configured, and return ``texts``.

    By default a batch of documents can reach 64 MB, and the JVM and the Python worker each hold several off-heap
    copies. The setting does not affect results and is not restored, because most results are evaluated lazily.
    """
    conf = texts.sparkSession.conf
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(conf_key, None) is None:
        conf.set(conf_key, BATCH_BYTES)
    return texts


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``size`` bytes each, without splitting any text."""
    return slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), size
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of ``text`` each to bound task memory."""
    return (batch[rows] for batch in batches for rows in slices(batch["text"]))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a text column."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in slices(texts)])

    return arrow_udf(apply, return_type)


def partial_sum_by_key(
    tables: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield partial sums of the non-key columns by ``keys`` in bounded memory. A key may appear more than once."""

    def sum_by_key(parts: list[pa.Table]) -> pa.Table:
        value_columns = [name for name in parts[0].column_names if name not in keys]
        sums = (
            pa.concat_tables(parts)
            .group_by(keys, use_threads=False)
            .aggregate([(name, "sum") for name in value_columns])
        )
        return sums.rename_columns({f"{name}_sum": name for name in value_columns})

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > _ROWS_BEFORE_SUMMING:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > _ROWS_BEFORE_SUMMING // 2:
                yield buffer.pop()
    if buffer:
        yield sum_by_key(buffer)
    buffer.clear()
    pa.default_memory_pool().release_unused()


def _to_padded_bytes(texts: pa.Array, translation_table: bytes) -> RaggedArray:
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    sizes = pc.binary_length(padded).to_numpy().astype(np.int64)
    raw_bytes = padded.buffers()[2][: sizes.sum()].to_pybytes() if len(texts) else b""
    return RaggedArray(
        sizes, np.frombuffer(raw_bytes.translate(translation_table), np.uint8)
    )


def to_cased_bytes(texts: pa.Array) -> RaggedArray:
    """Encode each text as UTF-8, padded with a space on both sides, replacing ASCII whitespace with spaces."""
    return _to_padded_bytes(texts, _WHITESPACE_TO_SPACE)


def to_ascii_lower_bytes(texts: pa.Array) -> RaggedArray:
    """Like :func:`to_cased_bytes`, but also lowercase A-Z."""
    return _to_padded_bytes(texts, _WHITESPACE_TO_SPACE.lower())


def to_normalized_bytes(texts: pa.Array) -> RaggedArray:
    """Encode each text as lowercase, space-padded UTF-8, replacing all but letters, marks and digits with spaces."""
    return _to_padded_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "),
        _PUNCTUATION_TO_SPACE,
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset of a byte array as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))


def words(texts: RaggedArray) -> Words:
    """Split space-padded text bytes on spaces and hash each word."""
    boundaries = np.flatnonzero(mark_run_starts(texts.values == SPACE))[1:]
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    windows = sliding_uint64_view(texts.values)

    def hash_blocks(blocks: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(blocks + bytes_left.view(np.uint64) * HASH_MULTIPLIER)

    prefixes = windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = hash_blocks(prefixes, lengths)

    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_indices, block_indices = expand_ranges(np.ones_like(long_words), n_tail_blocks)
    remaining = lengths[long_words][word_indices] - 8 * block_indices
    tail_blocks = windows[
        starts[long_words][word_indices] + 8 * block_indices
    ] & LOW_BYTE_MASKS.take(remaining, mode="clip")
    hashes[long_words] += RaggedArray(
        n_tail_blocks, hash_blocks(tail_blocks, remaining)
    ).sums(np.uint64)
    return Words(
        np.diff(np.searchsorted(starts, np.cumsum(texts.sizes)), prepend=0),
        hashes,
        prefixes,
        starts,
        lengths,
    )


def shingles(text_words: Words, width: int) -> RaggedArray:
    """Hash each text's ``width``-word shingles in order. A shorter text has one shingle, or none if it has no words."""
    counts = text_words.counts
    hashes = text_words.hashes
    text_starts = np.cumsum(counts) - counts
    rolling_hashes = hashes.copy()
    for step in range(1, width):
        short_text_starts = text_starts[(counts > 0) & (counts <= step)]
        short_text_hashes = rolling_hashes[short_text_starts]
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes[:-step] += hashes[step:]
        rolling_hashes[short_text_starts] = short_text_hashes
    sizes = np.maximum(counts - width + 1, counts > 0)
    return RaggedArray(
        sizes, mix64(rolling_hashes[expand_ranges(text_starts, sizes)[1]])
    )

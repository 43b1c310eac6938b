"""Tokenize documents into chunks of token ids that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from shelfwise.llm.text import (
    RaggedArray,
    to_cased_bytes,
    limit_arrow_batch_size,
    slices,
    words,
)
from shelfwise.operators.arrays import expand_ranges

ID_TYPE = np.dtype("<u4")

_BYTES_PER_ENCODE = 2**12
_REMEMBERED_SPELLINGS = 2**18
_REMEMBERED_WORDS = 2**21
_IDS_PER_SLOT = 6
_SEPARATOR = "\n"
_PLAIN_WORD = r"\A[A-Za-zÀ-ÖØ-öø-ž]+[.,!?;:]*\z"
_PROBE_TEXT = " It's  TWO\tWords,\nnot 12. Déjà?! Yes: no; Well... "


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns the id column and ``piece, start, length, ids`` for each chunk. Only a document's last chunk can be
    shorter than ``capacity``. ``start`` is the chunk's token offset in the document, and ``ids`` holds
    little-endian uint32 values. The ``tokenizers`` JSON file is read on the driver; executors need no copy.

    Null and empty texts produce one chunk containing only ``end_id``. Each row is a separate document, even
    if its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = docs.sparkSession.sparkContext.broadcast(
        _CachingEncoder(Tokenizer.from_file(tokenizer_file))
    )
    texts = docs.select(
        col(id_column).alias("id"), coalesce(text_column, lit("")).alias("text")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text"]):
                yield _split_into_pieces(
                    batch["id"][rows],
                    encoder.value.encode(batch["text"][rows]),
                    capacity,
                    end_id,
                )

    chunk_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    return (
        limit_arrow_batch_size(texts)
        .mapInArrow(tokenize_batches, StructType([texts.schema["id"], *chunk_schema]))
        .withColumnRenamed("id", id_column)
    )


class _CachingEncoder:
    """Tokenizer wrapper with a per-worker word cache, used only if the tokenizer discards whitespace.

    A probe text detects this, and whether the tokenizer is also case-insensitive and splits off punctuation.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def matches_probe_encoding(probe_words: Iterable[str]) -> bool:
            return self._ids(_PROBE_TEXT) == list(
                chain.from_iterable(map(self._ids, probe_words))
            )

        self.by_word = matches_probe_encoding(_PROBE_TEXT.split())
        self.simplifies = matches_probe_encoding(
            _normalize_words(pa.array(_PROBE_TEXT.split())).to_pylist()
        )
        if self.by_word:
            tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self.spellings = _WordTokenCache(_REMEMBERED_SPELLINGS)
        self.words = _WordTokenCache(_REMEMBERED_WORDS)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self.by_word:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return RaggedArray(
                np.array(list(map(len, encoded))),
                np.fromiter(chain.from_iterable(encoded), ID_TYPE),
            )
        if not self.simplifies:
            return self.words.encode(texts, self._encode_new)
        return self.spellings.encode(
            texts,
            lambda uncached: self.words.encode(
                _normalize_words(uncached), self._encode_new
            ),
        )

    def _encode_new(self, uncached: pa.Array) -> RaggedArray:
        batches = (
            _SEPARATOR.join(uncached[rows].to_numpy(False)) + _SEPARATOR
            for rows in slices(uncached, _BYTES_PER_ENCODE)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), ID_TYPE)
        is_separator = ids == self.tokenizer.token_to_id(_SEPARATOR)
        return RaggedArray(
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1, ids[~is_separator]
        )


class _WordTokenCache:
    """Bounded, direct-mapped cache from words to token ids.

    A word's hash determines its slot, which stores that hash and an offset into the pool. Each pool entry is a
    token count followed by the token ids. A collision evicts the older word, and the cache resets when the pool fills.
    """

    def __init__(self, n_slots: int):
        self.slots, self.room = n_slots, 0

    def encode(
        self, texts: pa.Array, encode_uncached: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Tokenize ``texts`` word by word, calling ``encode_uncached`` on the distinct words missing from the cache."""
        if self.room < self.slots // 4:
            self.hashes, self.places = np.zeros(self.slots, np.uint64), np.zeros(
                self.slots, np.uint32
            )
            self.pool, self.room = (
                np.empty(self.slots * _IDS_PER_SLOT, ID_TYPE),
                self.slots * _IDS_PER_SLOT,
            )
        text_words = words(text_bytes := to_cased_bytes(texts))
        slots = text_words.hashes.view(np.int64) & (self.slots - 1)
        offsets = self.places.take(slots)
        misses = np.flatnonzero(self.hashes.take(slots) != text_words.hashes)

        _, first_indices, inverse = np.unique(
            text_words.hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        uncached_bytes = RaggedArray(text_words.lengths, text_bytes.values).take(
            unique_misses, text_words.starts
        )
        offsets[misses] = self._stored(
            encode_uncached(_as_binary(uncached_bytes).view(pa.string()))
        )[inverse]
        to_cache = unique_misses[np.unique(slots[unique_misses], return_index=True)[1]]
        self.hashes[slots[to_cache]], self.places[slots[to_cache]] = (
            text_words.hashes[to_cache],
            offsets[to_cache],
        )

        sizes = self.pool.take(offsets).astype(np.int64)
        return RaggedArray(
            RaggedArray(text_words.counts, sizes).sums(),
            self.pool.take(expand_ranges(offsets + 1, sizes)[1]),
        )

    def _stored(self, tokens: RaggedArray) -> np.ndarray:
        entries = np.insert(tokens.values, tokens.starts(), tokens.sizes)
        used = len(self.pool) - self.room
        if len(entries) > self.room:
            self.pool = np.resize(self.pool, used + len(entries))
        self.pool[used : used + len(entries)] = entries
        self.room = len(self.pool) - used - len(entries)
        return used + tokens.starts() + np.arange(len(tokens.sizes))


def _as_binary(lists: RaggedArray) -> pa.Array:
    offsets = np.cumulative_sum(
        lists.sizes * lists.values.itemsize, include_initial=True
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(lists.values)]
    return pa.Array.from_buffers(pa.binary(), len(lists.sizes), buffers)


def _normalize_words(raw_words: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert a space before trailing punctuation, in plain Latin-script words only."""
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(raw_words), r"[.,!?;:]+\z", r" \0"
    )
    return pc.if_else(
        pc.match_substring_regex(raw_words, _PLAIN_WORD), normalized, raw_words
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.values, np.cumsum(tokens.sizes), end_id)
    sizes = tokens.sizes + 1
    rows, chunk_indices = expand_ranges(np.zeros_like(sizes), -(-sizes // capacity))
    lengths = np.minimum(sizes[rows] - chunk_indices * capacity, capacity)
    columns = [
        doc_ids.take(rows),
        chunk_indices.astype(np.int32),
        chunk_indices * capacity,
        lengths,
        _as_binary(RaggedArray(lengths, ids)),
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])

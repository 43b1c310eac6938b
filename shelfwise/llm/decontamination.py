"""Find benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long document. As in LSH
Ensemble (Zhu et al. 2016), items are therefore partitioned by size, and each partition converts the
containment threshold to a lower bound on Jaccard similarity. To keep that bound high regardless of document
length, each partition scans documents in overlapping windows of twice its maximum item size. Each partition
uses as many hash functions as its bound requires. An item that collides with a window under any hash
function is a candidate, and is verified against the exact shingles of the whole document.

Items shorter than a shingle are matched exactly against the document's word n-grams of the same length.

The search runs map-side on the documents; only the matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from shelfwise.llm.frames import add_lookup_column, prepare_join_side
from shelfwise.llm.text import (
    KeySet,
    RaggedArray,
    Words,
    to_normalized_bytes,
    limit_arrow_batch_size,
    shingles,
    slice_batches,
    words,
)
from shelfwise.operators.arrays import expand_ranges
from shelfwise.operators.joins import union_all
from shelfwise.session import checkpoint

BLOCK_BYTES = 2**25

_SIGNATURE_BYTES = 1024
_MIN_STRIDE_BITS = 3


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``leaks`` to ``docs``: the ``item_id`` and ``containment`` of the ``items`` (``item_id, text``) in each text.

    Containment is the fraction of an item's distinct ``width``-word shingles that occur in the text, ignoring
    case and punctuation. Every reported item meets ``threshold``. The false negative rate is at most ``miss_rate``
    for items that meet it within a single passage, and higher for items scattered across the text.

    Items are indexed in blocks with an estimated size of ``block_bytes``. Blocks are broadcast one at a
    time, and each requires one pass over the documents.

    Every row is returned and evaluated on its full text only, so ids may be null or duplicated. Null and blank
    texts never match, on either side. An item with fewer than ``width`` words matches every text that contains
    all its words consecutively. Duplicate items count once, and ``item_id`` may be null. Other columns pass
    through, but an existing ``leaks`` column is overwritten. Either table may be empty.
    """
    if width < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "width must be positive, and threshold and miss_rate between 0 and 1"
        )
    items = items.filter("text IS NOT NULL").select(
        "item_id", "text", xxhash64("text").alias("item_key")
    )
    distinct_items = items.select("item_key", "text").distinct()
    total_bytes = (
        distinct_items.agg(F.sum(octet_length("text") + _SIGNATURE_BYTES)).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    texts = limit_arrow_batch_size(docs).select(
        xxhash64(text_column).alias("text_key"), col(text_column).alias("text")
    )

    matches = []
    for block in range(n_blocks):
        block_items = distinct_items.filter(
            pmod("item_key", lit(n_blocks)) == block
        ).toArrow()
        matches.append(
            _search_index(texts, _ItemIndex(block_items, width, threshold, miss_rate))
        )
    leaks = (
        union_all(*matches)
        .join(items.drop("text"), "item_key")
        .groupBy("text_key")
        .agg(sort_array(collect_set(struct("item_id", "containment"))).alias("leaks"))
    )
    flagged = add_lookup_column(
        docs,
        "leaks",
        xxhash64(text_column),
        prepare_join_side(leaks, octet_length(to_json("leaks"))),
    )
    return flagged.withColumn("leaks", coalesce("leaks", array()))


def _search_index(texts: DataFrame, index: _ItemIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from broadcast_index.value.search(batch)

    matches = checkpoint(
        texts.mapInArrow(search, "text_key bigint, item_key bigint, containment double")
    )
    broadcast_index.destroy()
    return matches


class _SizePartition:
    """Inverted index from MinHash value to items, for items with at most ``stride`` shingles."""

    def __init__(
        self,
        sets: RaggedArray,
        item_indices: np.ndarray,
        stride: int,
        threshold: float,
        miss_rate: float,
    ):
        sizes = sets.sizes[item_indices]
        self.stride = stride
        self.least_overlap = threshold * sizes.min()
        min_jaccard = self.least_overlap / (
            2 * stride + sizes.min() - self.least_overlap
        )
        n_hashes = math.ceil(math.log(miss_rate) / math.log1p(-min_jaccard))
        self.multipliers = (
            np.random.default_rng(stride).integers(
                2**32, size=n_hashes, dtype=np.uint32
            )
            | 1
        )

        elements = sets.take(item_indices).values.astype(np.uint32)
        offsets = np.cumsum(sizes) - sizes
        keys = self._keys(
            np.array(
                [
                    np.minimum.reduceat(elements * factor, offsets)
                    for factor in self.multipliers
                ]
            )
        )
        self.known = KeySet(keys)
        self.holders = RaggedArray(
            np.unique(keys, return_counts=True)[1],
            item_indices[np.argsort(keys) % len(item_indices)],
        )
        self.first_holder = self.holders.starts()

    @staticmethod
    def _keys(minhashes: np.ndarray) -> np.ndarray:
        """Encode MinHash values (one row per hash function) as keys with the function index in the high bits."""
        return (
            np.arange(len(minhashes), dtype=np.uint64)[:, None] << np.uint64(32)
            | minhashes
        ).ravel()

    def agreements(
        self, text_shingles: RaggedArray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index and matching key indices of each text with a window whose MinHash is in the index."""
        n_strides = np.where(
            text_shingles.sizes >= int(self.least_overlap),
            -(-text_shingles.sizes // self.stride),
            0,
        )
        text_idx, stride_idx = expand_ranges(np.zeros_like(n_strides), n_strides)
        positions = np.minimum(
            np.add.outer(np.arange(self.stride), stride_idx * self.stride),
            text_shingles.sizes[text_idx] - 1,
        )
        shingle_matrix = text_shingles.values.astype(np.uint32).take(
            positions + text_shingles.starts()[text_idx]
        )
        minhashes = np.array(
            [(shingle_matrix * factor).min(axis=0) for factor in self.multipliers]
        )
        next_stride = np.arange(len(text_idx)) + (stride_idx + 1 < n_strides[text_idx])
        match_idx, key_idx = self.known.find(
            self._keys(np.minimum(minhashes, minhashes.take(next_stride, axis=1)))
        )
        rows = text_idx.take(match_idx, mode="wrap")
        return (
            (row, np.unique(key_idx[rows == row])) for row in np.unique(rows).tolist()
        )

    def items_with(self, keys: np.ndarray) -> np.ndarray:
        return np.unique(self.holders.take(keys, self.first_holder).values)


class _ShortItemIndex:
    """Inverted index from shingle to items, for items of exactly ``width`` words (a single shingle each)."""

    def __init__(self, sets: RaggedArray, item_indices: np.ndarray, width: int):
        keys = sets.take(item_indices).values
        self.width = width
        self.known = KeySet(keys)
        self.holders = RaggedArray(
            np.unique(keys, return_counts=True)[1], item_indices[np.argsort(keys)]
        )
        self.first_holder = self.holders.starts()

    def matches(self, text_words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and item indices of each distinct pair where the text contains the item."""
        text_shingles = shingles(text_words, self.width)
        match_idx, key_idx = self.known.find(text_shingles.values)
        n_keys = len(self.known.keys)
        rows, keys = np.divmod(
            np.unique(text_shingles.owners()[match_idx] * n_keys + key_idx), n_keys
        )
        items = self.holders.take(keys, self.first_holder)
        return rows.repeat(items.sizes), items.values


class _ItemIndex:
    """Index for one block of items: exact shingle sets, MinHash signatures by size, and short items by word count."""

    def __init__(self, items: pa.Table, width: int, threshold: float, miss_rate: float):
        self.width, self.threshold = width, threshold
        self.item_keys = items["item_key"].to_numpy()
        item_words = words(to_normalized_bytes(items["text"].combine_chunks()))
        self.sets = shingles(item_words, width).as_sets()
        self.set_starts = self.sets.starts()
        self.short = [
            _ShortItemIndex(
                self.sets, np.flatnonzero(item_words.counts == n_words), n_words
            )
            for n_words in np.unique(item_words.counts).tolist()
            if 0 < n_words < width
        ]
        long_items = np.flatnonzero(item_words.counts >= width)
        size_bits = (
            np.ceil(np.log2(self.sets.sizes[long_items]))
            .astype(int)
            .clip(min=_MIN_STRIDE_BITS)
        )
        self.partitions = [
            _SizePartition(
                self.sets, long_items[size_bits == bits], 2**bits, threshold, miss_rate
            )
            for bits in np.unique(size_bits).tolist()
        ]

    def search(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text_words = words(to_normalized_bytes(batch["text"]))
        text_shingles = shingles(text_words, self.width)
        offsets = text_shingles.starts()
        text_keys = batch["text_key"].to_numpy()
        for short_index in self.short:
            rows, items = short_index.matches(text_words)
            if len(rows):
                columns = [text_keys[rows], self.item_keys[items], np.ones(len(rows))]
                yield pa.record_batch(columns, ["text_key", "item_key", "containment"])
        for partition in self.partitions:
            for row, keys in partition.agreements(text_shingles):
                items = partition.items_with(keys)
                scores = self._containment(
                    items,
                    text_shingles.values[
                        offsets[row] : offsets[row] + text_shingles.sizes[row]
                    ],
                )
                if (is_match := scores >= self.threshold).any():
                    columns = [
                        np.full(is_match.sum(), text_keys[row]),
                        self.item_keys[items[is_match]],
                        scores[is_match],
                    ]
                    yield pa.record_batch(
                        columns, ["text_key", "item_key", "containment"]
                    )

    def _containment(self, items: np.ndarray, text_shingles: np.ndarray) -> np.ndarray:
        (sizes, item_shingles), sorted_shingles = self.sets.take(
            items, self.set_starts
        ), np.sort(text_shingles)
        return (
            RaggedArray(
                sizes,
                sorted_shingles.take(
                    np.searchsorted(sorted_shingles, item_shingles), mode="clip"
                )
                == item_shingles,
            ).sums()
            / sizes
        )

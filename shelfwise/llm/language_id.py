"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share the same size and hash
functions, and are stored slot by slot with one bit per language. The bitwise AND of an n-gram's slots
is therefore a mask of all languages that contain it. A text is classified as the language with the
most hits, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    inline,
    lit,
    shiftrightunsigned,
    struct,
)

from shelfwise.llm import text
from shelfwise.llm.text import RaggedArray
from shelfwise.session import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_COUNT_SCHEMA = "language string, gram bigint, n bigint"
_NUM_HASHES = 3
_BITMAP_BITS = 32768
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    ``masks[plane, slot]`` packs that slot's bits for eight languages. ``languages`` is sorted by
    amount of training text, largest first.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams in each language's filter, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.languages)))
        ngram_counts = np.zeros((len(texts), 1))
        for ngrams in _hash_ngrams(texts, self.orders):
            ngram_counts[:, 0] += ngrams.sizes
            step = ngrams.values >> np.uint64(32)
            masks = np.full((len(self.masks), len(step)), 0xFF, dtype=np.uint8)
            slot = ngrams.values
            for _ in range(_NUM_HASHES):
                masks &= self.masks.take(
                    slot.view(np.int64) & (self.masks.shape[1] - 1), axis=1
                )
                slot += step
            for language_idx in range(len(self.languages)):
                plane, bit = divmod(language_idx, 8)
                hits[:, language_idx] += RaggedArray(
                    ngrams.sizes, masks[plane] >> bit & 1
                ).sums(np.int32)
        fp_rates = self.false_positive_rates
        return (
            (hits / np.maximum(ngram_counts, 1) - fp_rates)
            / np.maximum(1 - fp_rates, 1e-9)
        ).clip(0, 1)

    def decide(self, texts: pa.Array) -> pa.StructArray:
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        scores = np.column_stack([self.shares(texts), np.zeros(len(texts))])
        best_idx = np.where(has_letters, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, scores[np.arange(len(texts)), best_idx]], ["language", "score"]
        )


def fit(
    labelled_docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    orders: Sequence[int] = (3, 5),
    slot_bits: int = 22,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Build Bloom filters of ``2 ** slot_bits`` slots from the n-gram counts of all labelled texts.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_frequency`` and at least ``min_ratio`` times its frequency in any other language. The first
    condition bounds the filter's load at any corpus size; the second excludes noise from quotations
    and mislabelled rows. Rows with a null label or no text are ignored, and duplicate rows are counted
    each time. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    samples = labelled_docs.select(
        col(language_column).cast("string").alias("language"),
        col(text_column).alias("text"),
    )
    partial_counts = (
        text.limit_arrow_batch_size(samples)
        .dropna()
        .mapInArrow(partial(_count_ngrams, orders=orders), _NGRAM_COUNT_SCHEMA)
    )
    counts = checkpoint(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    totals_df = (
        counts.groupBy("language")
        .agg(F.sum("n").alias("total"))
        .orderBy(desc("total"), "language")
    )
    totals = dict(totals_df.take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")

    languages, num_slots = tuple(totals), 2**slot_bits
    masks = np.zeros((-(-len(languages) // 8), num_slots), dtype=np.uint8)
    bits_set = np.zeros(len(languages))
    bitmaps = (
        _build_bloom_bitmaps(
            _select_frequent_ngrams(counts, totals, min_frequency, min_ratio), num_slots
        ).collect()
        if totals
        else []
    )
    for language, start, bitmap in bitmaps:
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")[
            :num_slots
        ]
        language_idx = languages.index(language)
        masks[language_idx // 8, start : start + len(bits)] |= bits << language_idx % 8
        bits_set[language_idx] += np.count_nonzero(bits)
    return LanguageFilters(
        languages, tuple(orders), masks, (bits_set / num_slots) ** _NUM_HASHES
    )


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams that are frequent in that language.

    Each row is classified independently on its full text. Null texts and texts with no letters get
    ``und`` with score 0, as does every text if ``filters`` has no languages. Ties, including texts with
    no matches, resolve to the language with the most training text. Existing ``lang_pred`` and ``score``
    columns are overwritten; other columns pass through. Empty input returns an empty DataFrame.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    predict_udf = text.make_text_udf(
        lambda texts: broadcast_filters.value.decide(texts),
        "language string, score double",
    )
    predictions = text.limit_arrow_batch_size(docs).withColumn(
        "lang_pred", predict_udf(text_column)
    )
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.language"), "score": col("lang_pred.score")}
    )


def _hash_ngrams(texts: pa.Array, orders: Sequence[int]) -> Iterator[RaggedArray]:
    """Yield the hashed byte n-grams for each order, after normalizing texts to single spaces around words."""
    normalized = text.to_normalized_bytes(texts)
    is_space = normalized.values == text.SPACE
    keep_mask = ~is_space | text.mark_run_starts(is_space)
    keep_mask[normalized.starts()] = True
    sizes = RaggedArray(normalized.sizes, keep_mask).sums()
    byte_windows = text.sliding_uint64_view(normalized.values[keep_mask])
    ends = np.cumsum(sizes)
    for order in orders:
        in_bounds = np.ones(len(byte_windows), dtype=bool)
        in_bounds[ends[:, None] - np.minimum.outer(sizes, np.arange(1, order))] = False
        yield RaggedArray(
            np.maximum(sizes - order + 1, 0),
            text.mix64((byte_windows & text.LOW_BYTE_MASKS[order])[in_bounds]),
        )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    def iter_slice_counts() -> Iterator[pa.Table]:
        for batch in batches:
            for language in batch["language"].unique():
                for batch_slice in text.slice_batches(
                    [batch.filter(pc.equal(batch["language"], language))]
                ):
                    for ngrams in _hash_ngrams(batch_slice["text"], orders):
                        hashes, n = np.unique(
                            ngrams.values.view(np.int64), return_counts=True
                        )
                        yield pa.table(
                            {
                                "language": pa.repeat(language, len(n)),
                                "gram": hashes,
                                "n": n,
                            }
                        )

    for counts in text.partial_sum_by_key(iter_slice_counts(), ["language", "gram"]):
        yield from counts.to_batches()


def _select_frequent_ngrams(
    counts: DataFrame, totals: dict[str, int], min_frequency: float, min_ratio: float
) -> DataFrame:
    language_total = create_map(
        *(lit(item) for entry in totals.items() for item in entry)
    )[col("language")]
    return (
        counts.withColumn("frequency", col("n") / language_total)
        .filter(col("frequency") >= min_frequency)
        .groupBy("gram")
        .agg(
            collect_list(struct("language", "frequency")).alias("uses"),
            F.max("frequency").alias("highest"),
        )
        .select("gram", "highest", inline("uses"))
        .filter(col("frequency") >= min_ratio * col("highest"))
    )


def _build_bloom_bitmaps(frequent_ngrams: DataFrame, num_slots: int) -> DataFrame:
    """Return each filter as ``language, start, bitmap`` chunks, mapping n-grams to slots by double hashing."""
    base_hash = col("gram").bitwiseAND(_LOW_32_BITS_MASK)
    step = shiftrightunsigned("gram", 32)
    slot = explode(
        array(*((base_hash + i * step) % num_slots for i in range(_NUM_HASHES)))
    )
    bit_offset = col("slot") % _BITMAP_BITS
    return (
        frequent_ngrams.select("language", slot.alias("slot"))
        .groupBy("language", (col("slot") - bit_offset).alias("start"))
        .agg(bitmap_construct_agg(bit_offset))
    )

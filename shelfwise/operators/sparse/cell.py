"""Cosine similarity of sparse unit vectors within one task, using an inverted index with prefix-norm pruning.

Terms are ordered from common to rare. A vector's *prefix norm* (``reach``) at a term is the L2 norm
of its entries up to that term. The dot product of two prefixes is at most the product of their norms
(Anastasiu and Karypis 2014). Each posting list is therefore sorted by prefix norm, and a probe (query
vector) scans it only while that product exceeds a *cutoff*. This skips most postings of common terms,
whose prefix norms are small. The partial dot product underestimates the cosine by less than the cutoff.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.operators.arrays import (
    HASH_MULTIPLIER,
    ROUNDING_TOLERANCE,
    expand_ranges,
    flatten_list_column,
    split_batches,
    slice_by_budget,
    rank_in_runs,
    release_memory,
    round_half_up,
    values,
    replace_list_elements,
)
from shelfwise.operators.tiles import Batches

# Batch sizes chosen so that each step's arrays fit in the CPU cache.
_ENTRIES_PER_BATCH = 10_000
_PRODUCTS_PER_BATCH = 100_000

# Computing one exact dot product costs about as much as scanning this many postings.
_PAIR_COST = 24

# A hash table uses about 100 bytes per term, so terms are encoded in this many ranges to limit peak memory.
_TERM_RANGES = 8

# Quantization levels for a posting's prefix norm, which is rounded up and stored in two bytes.
_REACH_STEPS = 65_000

# Break-even point for a dense accumulator, in postings: a fixed cost per probe term, plus one per this many items.
_ACCUMULATOR_TERM_COST = 100
_ACCUMULATOR_ROWS_PER_POSTING = 64

_LIST_COLUMNS = ("terms", "weights", "owned", "excluded")


class CandidatePairs(NamedTuple):
    """Sorted (probe, item) pairs with lower and upper bounds on their cosine similarity."""

    probe: np.ndarray
    item: np.ndarray
    at_least: np.ndarray
    at_most: np.ndarray


class _SparseEntries:
    """Entries of a small batch of vectors, sorted by row and term id. Entries with term id -1 are dropped."""

    def __init__(self, rows: pa.RecordBatch):
        row, term = flatten_list_column(rows, "terms")
        order = np.argsort(row << 32 | term, kind="stable")[
            np.count_nonzero(term < 0) :
        ]
        self.rows = rows
        self.row = row[order]
        self.term = term[order].astype(np.int64)
        self.key = self.row << 32 | self.term
        self.weight = rows["weights"].flatten().to_numpy()[order]
        self.size = np.bincount(self.row, minlength=rows.num_rows)
        self.start = np.cumsum(self.size) - self.size
        self.reach = _prefix_norms(self.weight, self.start[self.row])

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, entry_values, len(self.size))

    def find(self, row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up (row, term) pairs and return the input indices and entry indices of the matches."""
        lookup_keys = row << 32 | term
        pos = np.searchsorted(self.key[:-1], lookup_keys)
        matched = np.flatnonzero(self.key[pos] == lookup_keys)
        return matched, pos[matched]


def _segmented_cumsum(addends: np.ndarray, segment_starts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum within each segment, given the segment start index of every element."""
    running_total = np.cumsum(addends)
    return running_total - (running_total - addends)[segment_starts]


def _prefix_norms(weight: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    return np.sqrt(_segmented_cumsum(weight**2, row_starts) + 1e-9)


class _Items:
    """Entries of all corpus vectors, sorted by item id and term id. ``rows`` holds the remaining columns.

    Entries are processed in chunks, since full-size temporary arrays would use several times their memory.
    """

    def __init__(self, corpus: pa.Table, vocabulary: pa.Array):
        id_order = pc.sort_indices(corpus["id"]).to_numpy()
        metadata = corpus.select(
            [name for name in corpus.column_names if name not in _LIST_COLUMNS]
        )
        self.rows = metadata.combine_chunks().to_batches()[0].take(id_order)
        self.size = (
            pc.list_value_length(corpus["terms"]).to_numpy()[id_order].astype(np.int32)
        )
        self.start = np.cumsum(self.size, dtype=np.int32) - self.size
        starts = self.start[np.argsort(id_order)]
        n_entries = self.size.sum()
        self.term = np.empty(n_entries, np.int32)
        self.weight = np.empty(n_entries)
        is_term_partitioned = "owned" in corpus.column_names
        self.owned = (
            np.zeros(n_entries, bool)
            if is_term_partitioned
            else np.broadcast_to(True, n_entries)
        )
        for batch in split_batches(corpus.to_batches(), "terms", _PRODUCTS_PER_BATCH):
            _, pos = expand_ranges(
                starts[: len(batch)], batch["terms"].value_lengths().to_numpy()
            )
            entries = _SparseEntries(batch)
            self.term[pos], self.weight[pos] = entries.term, entries.weight
            if is_term_partitioned:
                row, term = flatten_list_column(batch, "owned")
                self.owned[
                    pos[
                        entries.find(row, np.searchsorted(vocabulary.to_numpy(), term))[
                            1
                        ]
                    ]
                ] = True
            starts = starts[len(batch) :]

    def find(self, row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_SparseEntries.find`, using a vectorized binary search. The given rows must be non-empty."""
        pos = self.start[row]
        last = self.start[row] + self.size[row] - 1
        for bit in reversed(range(int((last - pos).max(initial=0)).bit_length())):
            pos += (self.term[np.minimum(pos + (2**bit - 1), last)] < term) * 2**bit
        matched = np.flatnonzero(self.term[np.minimum(pos, last)] == term)
        return matched, pos[matched]

    def runs(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield chunks of whole rows as (entry slice, row of each entry, offset of that row within the chunk)."""
        for row_slice in slice_by_budget(self.size, _PRODUCTS_PER_BATCH):
            row = np.repeat(
                np.arange(row_slice.start, row_slice.stop), self.size[row_slice]
            )
            offset = self.start[row_slice.start]
            yield slice(offset, offset + len(row)), row, self.start[row] - offset

    def reaching(self, least: float) -> np.ndarray:
        """Return a mask of the entries whose prefix norm is ``least`` or greater, within rounding tolerance."""
        mask = np.empty(len(self.term), bool)
        for chunk, _, row_starts in self.runs():
            mask[chunk] = (
                _prefix_norms(self.weight[chunk], row_starts)
                >= least - ROUNDING_TOLERANCE
            )
        return mask

    def prefix_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the vector prefix ending at each entry."""
        hashes = np.empty(len(self.term), np.uint64)
        for chunk, _, row_starts in self.runs():
            mixed = np.rint(self.weight[chunk] * 2.0**40).astype(np.int64) + (
                self.term[chunk].astype(np.int64) << 41
            )
            mixed = mixed.astype(np.uint64)
            for _ in range(3):
                mixed ^= mixed >> np.uint64(31)
                mixed *= HASH_MULTIPLIER
            hashes[chunk] = _segmented_cumsum(mixed, row_starts)
        return hashes


def _shared_term_entries(
    side: _SparseEntries | _Items,
    rows: np.ndarray,
    other: _SparseEntries | _Items,
    other_rows: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the pair index and the entry index on both sides for every term shared by a pair of rows."""
    pair, entry = expand_ranges(side.start[rows], side.size[rows])
    matched, other_entry = other.find(other_rows[pair], side.term[entry])
    return pair[matched], entry[matched], other_entry


class _Postings:
    """Inverted index of the entries selected by ``index_mask``, sorted by term and descending prefix norm.

    Postings only provide cosine bounds, so float32 is sufficient: its error is far below ``ROUNDING_TOLERANCE``.
    Rounding a prefix norm up is safe because it can only make a probe scan more postings.
    Entries are scattered into their posting lists and then sorted in place, which avoids a second copy.
    """

    def __init__(self, items: _Items, index_mask: np.ndarray, n_terms: int):
        self.size = np.zeros(n_terms, np.int32)
        for chunk, _, _ in items.runs():
            np.add.at(self.size, items.term[chunk][index_mask[chunk]], np.int32(1))
        self.item, self.weight, self.reach = (
            np.empty(self.size.sum(), dtype) for dtype in ("i4", "f4", "u2")
        )
        self.unposted_reach = np.zeros(len(items.size), np.float32)
        # Posting lists are filled back to front, so these end offsets become start offsets once they are full.
        self.start = np.cumsum(self.size, dtype=np.int32)
        for chunk, row, row_starts in items.runs():
            term = items.term[chunk]
            weight = items.weight[chunk]
            is_indexed = index_mask[chunk]
            prefix_norm = np.nextafter(
                _prefix_norms(weight, row_starts).astype(np.float32), np.inf
            )
            np.maximum.at(
                self.unposted_reach, row[~is_indexed], prefix_norm[~is_indexed]
            )
            entry = np.flatnonzero(is_indexed)[np.argsort(term[is_indexed])]
            np.subtract.at(self.start, term[entry], np.int32(1))
            pos = self.start[term[entry]] + rank_in_runs(term[entry])
            self.item[pos], self.weight[pos] = row[entry], weight[entry]
            self.reach[pos] = np.ceil(
                prefix_norm[entry].astype(np.float64) * _REACH_STEPS
            )
        self._sort_lists()

    def _sort_lists(self) -> None:
        chunk_starts = np.arange(0, len(self.item), _PRODUCTS_PER_BATCH, dtype=np.int32)
        for low, high in pairwise(
            np.unique([*np.searchsorted(self.start, chunk_starts), len(self.start)])
        ):
            term = np.repeat(np.arange(low, high), self.size[low:high])
            chunk = slice(self.start[low], self.start[low] + len(term))
            order = np.argsort((term << 16) - self.reach[chunk])
            for column in (self.item, self.weight, self.reach):
                column[chunk] = column[chunk][order]

    def depths(self, probes: _SparseEntries, cutoff: np.ndarray) -> np.ndarray:
        """Return the scan depth per probe entry: the number of postings whose prefix-norm product meets ``cutoff``."""
        min_norm = cutoff[probes.row] / probes.reach
        starts, depth = (
            column[probes.term].astype(np.int64) for column in (self.start, self.size)
        )
        depth *= min_norm <= 1 + ROUNDING_TOLERANCE
        min_norm *= _REACH_STEPS
        truncated = np.flatnonzero(depth)
        truncated = truncated[
            self.reach[starts[truncated] + depth[truncated] - 1] < min_norm[truncated]
        ]
        # Vectorized binary search for the first posting below min_norm. Each of these lists ends below it.
        min_norm = min_norm[truncated]
        pos = starts[truncated]
        last = starts[truncated] + depth[truncated] - 1
        for bit in reversed(range(int(depth[truncated].max(initial=0)).bit_length())):
            pos += (
                self.reach[np.minimum(pos + (2**bit - 1), last)] >= min_norm
            ) * 2**bit
        depth[truncated] = pos - starts[truncated]
        return depth


class CellIndex:
    """Index of a cell's vectors, sorted by id. If an ``owned`` column is present, only those terms are indexed.

    Members must not reference the index: workers are reused and rarely collect cycles, so indexes would leak.
    The constructor consumes the ``batches`` list so that each column is freed once it has been loaded.
    If all probes require a cosine of at least ``min_cosine``, entries that no probe would scan are not indexed.
    """

    def __init__(self, batches: list[pa.RecordBatch], min_cosine: float = 0.0):
        self.vocabulary = _encode_terms(batches)
        release_memory()
        self.items = _Items(pa.Table.from_batches(batches), self.vocabulary)
        batches.clear()
        rows = self.items.rows
        self.owned = self.items.owned
        self.bonus = (
            values(rows, "bonus", 0.0)
            if "bonus" in rows.column_names
            else np.broadcast_to(0.0, len(rows))
        )
        self._least_reach = min_cosine / 2
        self._postings: dict[int | None, _Postings] = {}
        self._selections: dict[bytes, _Postings] = {}

    def postings(self, rivals: int | None) -> _Postings:
        """Return postings, pruning prefixes shared with ``rivals`` higher-ranked items to avoid scoring every duplicate."""
        if rivals not in self._postings:
            release_memory()
            index_mask = self.owned.copy()
            if self._least_reach > 0:
                index_mask &= self.items.reaching(self._least_reach)
            if rivals is not None:
                index_mask[self._outdone(rivals)] = False
            release_memory()
            # Most values of `rivals` prune the same entries, so cache by mask to share the postings.
            cache_key = np.packbits(index_mask).tobytes()
            if cache_key not in self._selections:
                self._selections[cache_key] = _Postings(
                    self.items, index_mask, len(self.vocabulary)
                )
            self._postings[rivals] = self._selections[cache_key]
        return self._postings[rivals]

    def _outdone(self, rivals: int) -> np.ndarray:
        frequent_hashes = _find_frequent_hashes(rivals, self.items.prefix_hashes())
        if not len(frequent_hashes):
            return np.empty(0, np.int64)
        hashes = self.items.prefix_hashes()
        entry = np.flatnonzero(self.owned & pc.is_in(hashes, frequent_hashes))
        hashes = hashes[entry]
        bonus = self.bonus[np.searchsorted(self.items.start, entry, side="right") - 1]
        order = np.lexsort((-bonus, hashes))
        bonus = bonus[order]
        rank = rank_in_runs(hashes[order])
        excess = np.flatnonzero(rank >= rivals)
        # An item is outranked by one with an equal bonus and a lower id, or a bonus margin above the rounding tolerance.
        tied = bonus[excess - rivals] == bonus[excess]
        margin = bonus[excess - rank[excess] + rivals - 1] - bonus[excess]
        return entry[order[excess[tied | (margin > ROUNDING_TOLERANCE)]]]

    def probe_groups(
        self, batches: Batches, k: int | None = None
    ) -> Iterator[ProbeBatch]:
        """Encode the probes and yield them in small batches. ``k`` is the maximum number of matches needed per probe."""
        for batch in batches:
            batch = _encode_list_column(
                _encode_list_column(batch, "terms", self.vocabulary),
                "excluded",
                self.items.rows["id"],
            )
            order = pc.sort_indices(batch["excluded"].value_lengths()).to_numpy()
            for row_slice in slice_by_budget(
                batch["terms"].value_lengths().to_numpy()[order] + 4, _ENTRIES_PER_BATCH
            ):
                yield ProbeBatch(self, batch.take(order[row_slice]), k)


def _encode_terms(batches: list[pa.RecordBatch]) -> pa.Array:
    """Replace the terms in ``batches`` with term ids, updating the list in place, and return the vocabulary."""
    vocabulary, term_ids = _build_frequency_ordered_vocabulary(
        pa.Table.from_batches(batches)
    )
    for i, batch in enumerate(batches):
        batch_term_ids, term_ids = np.split(term_ids, [len(batch["terms"].flatten())])
        batches[i] = replace_list_elements(batch, "terms", batch_term_ids)
    return vocabulary


def _build_frequency_ordered_vocabulary(
    corpus: pa.Table,
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms, most frequent first, and the term id of each entry."""
    terms, term_ids = _dictionary_encode(pc.list_flatten(corpus["terms"]))
    if "owned" in corpus.column_names:
        # Term-partitioned cells must agree on the term order, so their terms are already global ranks.
        order = pc.sort_indices(terms).to_numpy()
    else:
        doc_freq = np.zeros(len(terms), np.int32)
        total_weight = np.zeros(len(terms))
        remaining_ids = term_ids
        for batch in split_batches(corpus.to_batches(), "terms", _PRODUCTS_PER_BATCH):
            weight = batch["weights"].flatten().to_numpy()
            batch_term_ids, remaining_ids = np.split(remaining_ids, [len(weight)])
            np.add.at(doc_freq, batch_term_ids, np.int32(1))
            np.add.at(total_weight, batch_term_ids, weight)
        order = np.lexsort((round_half_up(total_weight), -doc_freq))
    term_rank = np.empty(len(terms), np.int32)
    term_rank[order] = np.arange(len(terms), dtype=np.int32)
    for batch_term_ids in np.array_split(
        term_ids, len(term_ids) // _PRODUCTS_PER_BATCH + 1
    ):
        batch_term_ids[:] = term_rank[batch_term_ids]
    return terms.take(order), term_ids


def _dictionary_encode(terms: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms in arbitrary order and the dictionary index of each input term."""
    sample = (
        pa.chunked_array([chunk[::100] for chunk in terms.chunks], terms.type)
        .unique()
        .sort()
    )
    range_ids = np.zeros(len(terms), np.uint8)
    for bound in sample[:: len(sample) // _TERM_RANGES + 1][1:]:
        range_ids += pc.greater_equal(terms, bound).fill_null(False).to_numpy()
    dictionaries = []
    term_ids = np.empty(len(terms), np.int32)
    for range_id in range(range_ids.max(initial=0) + 1):
        in_range = range_ids == range_id
        encoded = (
            terms.filter(in_range)
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        term_ids[in_range] = encoded.indices.to_numpy() + sum(map(len, dictionaries))
        dictionaries.append(encoded.dictionary)
        release_memory()
    return pa.concat_arrays(dictionaries), term_ids


def _find_frequent_hashes(threshold: int, hashes: np.ndarray) -> pa.Array:
    """Return the distinct hashes that occur more than ``threshold`` times. Sorts ``hashes`` in place."""
    hashes.sort()
    return pa.array(
        hashes[threshold:][hashes[threshold:] == hashes[:-threshold]]
    ).unique()


def _encode_list_column(
    rows: pa.RecordBatch, column: str, dictionary: pa.Array
) -> pa.RecordBatch:
    """Replace each element of a list column with its index in ``dictionary``, or -1 if it is missing.

    The hash table is built on the batch side, since a batch has far fewer distinct values than a cell.
    """
    encoded = rows[column].flatten().dictionary_encode(null_encoding="encode")
    codes = pc.index_in(dictionary, encoded.dictionary).fill_null(-1).to_numpy()
    code_to_index = np.full(len(encoded.dictionary), -1, np.int32)
    code_to_index[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
    return replace_list_elements(rows, column, pc.take(code_to_index, encoded.indices))


class ProbeBatch(_SparseEntries):
    """A batch of query vectors, each compared with all items in a cell except those in its ``excluded`` list."""

    def __init__(self, cell: CellIndex, rows: pa.RecordBatch, k: int | None):
        super().__init__(rows)
        self._items = cell.items
        self._width = cell.items.rows.num_rows
        probe, item = flatten_list_column(rows, "excluded")
        self._excluded = (probe * self._width + item)[item >= 0]
        duplicate_limit = None
        if k is not None:
            # Grow the limit in coarse steps so that batches can share cached postings.
            duplicate_limit = 2 * k
            while (
                duplicate_limit < k + np.bincount(probe[item >= 0], minlength=1).max()
            ):
                duplicate_limit *= 16
        self._postings = cell.postings(duplicate_limit)

    def skim(self, min_cosine: np.ndarray, max_depth: int) -> Iterator[CandidatePairs]:
        """Prescan up to ``max_depth`` postings per term, for probes whose full scan would be much longer.

        Yields the pairs that meet their probe's ``min_cosine`` on these postings alone.
        """
        full_depth = self._postings.depths(self, min_cosine)
        depth = np.minimum(full_depth, max_depth)
        return self._read(
            depth * (self.row_sums(full_depth - 3 * depth) > 0)[self.row],
            np.ones(len(min_cosine)),
            min_cosine + 1,
        )

    def candidates(self, min_cosine: np.ndarray) -> Iterator[CandidatePairs]:
        """Yield all pairs that could meet their probe's ``min_cosine``. Each probe's pairs are yielded together.

        Scanning down to half the cutoff prunes most candidates, and is used when cheaper than scoring them exactly.
        """
        shallow = self._postings.depths(self, min_cosine)
        deep = self._postings.depths(self, min_cosine / 2)
        use_deep = self.row_sums(deep - _PAIR_COST * shallow) < 0
        return self._read(
            np.where(use_deep[self.row], deep, shallow),
            np.where(use_deep, min_cosine / 2, min_cosine),
            min_cosine,
        )

    def _read(
        self, depth: np.ndarray, cutoff: np.ndarray, threshold: np.ndarray
    ) -> Iterator[CandidatePairs]:
        """Scan to ``depth`` and yield pairs whose partial sum plus the bound on the remainder meets ``threshold``."""
        overhead = (
            _ACCUMULATOR_TERM_COST * self.row_sums(depth > 0)
            + self._width // _ACCUMULATOR_ROWS_PER_POSTING
        )
        use_dense = self.row_sums(depth) > np.clip(
            overhead, 10 * _ACCUMULATOR_TERM_COST, _PRODUCTS_PER_BATCH
        )
        dense_sums = (
            self._tallied_sums(np.flatnonzero(use_dense), depth, cutoff, threshold)
            if use_dense.any()
            else ()
        )
        for pair_keys, partial_sums in chain(
            self._sorted_sums(depth * ~use_dense[self.row]), dense_sums
        ):
            if not len(pair_keys):
                continue
            excluded_pos = np.searchsorted(pair_keys[:-1], self._excluded)
            partial_sums[excluded_pos[pair_keys[excluded_pos] == self._excluded]] = (
                -np.inf
            )
            probe = pair_keys // self._width
            item = pair_keys - probe * self._width
            upper_bound = (
                partial_sums
                + np.maximum(cutoff[probe], self._postings.unposted_reach[item])
                + ROUNDING_TOLERANCE
            )
            selected = np.flatnonzero(upper_bound >= threshold[probe])
            yield CandidatePairs(
                probe[selected],
                item[selected],
                partial_sums[selected] - ROUNDING_TOLERANCE,
                upper_bound[selected],
            )

    def _sorted_sums(
        self, depth: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pair keys and partial sums for probes with short scans, using batched sort-based aggregation."""
        postings = self._postings
        scan_sizes = self.row_sums(depth)
        for row_slice in slice_by_budget(scan_sizes, _PRODUCTS_PER_BATCH):
            if scan_sizes[row_slice].any():
                chunk = slice(
                    *np.searchsorted(self.row, [row_slice.start, row_slice.stop])
                )
                entry, pos = expand_ranges(
                    postings.start[self.term[chunk]], depth[chunk]
                )
                pair_keys = (self.row[chunk] * self._width)[entry] + postings.item[pos]
                yield _sum_by_key(
                    pair_keys, self.weight[chunk][entry] * postings.weight[pos]
                )

    def _tallied_sums(
        self,
        probes: np.ndarray,
        depth: np.ndarray,
        cutoff: np.ndarray,
        threshold: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pair keys and partial sums for long scans. A dense accumulator avoids storing or sorting products."""
        postings = self._postings
        accumulator = np.empty(self._width)
        partially_indexed = np.flatnonzero(
            postings.unposted_reach > cutoff[probes].min()
        )
        pair_keys, partial_sums, n_buffered = [], [], 0
        for probe in probes:
            entries = self.start[probe] + np.flatnonzero(
                depth[self.start[probe] :][: self.size[probe]]
            )
            starts = postings.start[self.term[entries]]
            ends = starts + depth[entries]
            accumulator.fill(0)
            for posting_slice, weight in zip(
                map(slice, starts, ends), self.weight[entries]
            ):
                np.add.at(
                    accumulator,
                    postings.item[posting_slice],
                    weight * postings.weight[posting_slice],
                )
            if (
                min_partial_sum := threshold[probe]
                - cutoff[probe]
                - 2 * ROUNDING_TOLERANCE
            ) > 0:
                is_candidate = accumulator >= min_partial_sum
                is_candidate[partially_indexed] = accumulator[partially_indexed] != 0
            else:
                is_candidate = np.zeros(self._width, bool)
                for posting_slice in map(slice, starts, ends):
                    is_candidate[postings.item[posting_slice]] = True
            item = np.flatnonzero(is_candidate)
            pair_keys.append(probe * self._width + item)
            partial_sums.append(accumulator[item])
            n_buffered += len(item)
            if n_buffered >= _PRODUCTS_PER_BATCH or probe == probes[-1]:
                yield np.concatenate(pair_keys), np.concatenate(partial_sums)
                pair_keys, partial_sums, n_buffered = [], [], 0

    def multiply(
        self, probe: np.ndarray, item: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pair's exact cosine, shared term count, and item entry index of the rarest shared term."""
        items, cosine, (n_common, rarest_entry) = (
            self._items,
            np.zeros(len(probe)),
            np.zeros((2, len(probe)), dtype=np.int64),
        )
        # Look up the item's terms in the probe, or swap sides if the item has far more terms.
        swap_sides = items.size[item] > 4 * self.size[probe]
        for chunk in slice_by_budget(
            np.minimum(self.size[probe], items.size[item]), _PRODUCTS_PER_BATCH // 4
        ):
            forward, reverse = (
                chunk.start + np.flatnonzero(swap_sides[chunk] == flag)
                for flag in (False, True)
            )
            pair, item_entry, probe_entry = _shared_term_entries(
                items, item[forward], self, probe[forward]
            )
            rev_pair, rev_probe_entry, rev_item_entry = _shared_term_entries(
                self, probe[reverse], items, item[reverse]
            )
            pair = np.r_[forward[pair], reverse[rev_pair]]
            probe_entry = np.r_[probe_entry, rev_probe_entry]
            item_entry = np.r_[item_entry, rev_item_entry]
            np.add.at(cosine, pair, self.weight[probe_entry] * items.weight[item_entry])
            np.add.at(n_common, pair, 1)
            np.maximum.at(rarest_entry, pair, item_entry)
        return cosine, n_common, rarest_entry


def _sum_by_key(keys: np.ndarray, addends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and their sums. Indices are packed into the low bits to avoid a slower ``argsort``."""
    index_bits = len(keys).bit_length()
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    keys = packed >> index_bits
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]), len(keys) - 1)
    return keys[ends], np.diff(
        np.cumsum(addends[packed & ((1 << index_bits) - 1)])[ends], prepend=0
    )

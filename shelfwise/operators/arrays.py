"""NumPy helpers for vectorised operations inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.operators.ranking import DECIMALS

Rows = pa.Table | pa.RecordBatch

# Exceeds the maximum rounding error, so widening a bound by this amount preserves ties.
ROUNDING_TOLERANCE = 2 * 10.0**-DECIMALS

# Fibonacci hashing constant (2**64 divided by the golden ratio), which spreads out consecutive integers.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Pairs(NamedTuple):
    """A batch of search results: row indices into ``probes`` and ``stock``, with a distance or cosine per pair."""

    probes: Rows
    stock: Rows
    probe: np.ndarray
    item: np.ndarray
    measure: np.ndarray


def values(rows: Rows, column: str, default: float | None = None) -> np.ndarray:
    """Return a column as a NumPy array. If given, ``default`` fills nulls or a missing column."""
    if default is None:
        return rows[column].to_numpy(zero_copy_only=False)
    if column not in rows.column_names:
        return np.full(rows.num_rows, default)
    return rows[column].fill_null(default).to_numpy(zero_copy_only=False)


def to_matrix(rows: Rows, column: str = "vector") -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return pc.list_flatten(rows[column]).to_numpy().reshape(rows.num_rows, -1)


def to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def flatten_list_column(
    batch: pa.RecordBatch, column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parent row indices and elements."""
    return (
        pc.list_parent_indices(batch[column]).to_numpy(),
        batch[column].flatten().to_numpy(),
    )


def replace_list_elements(
    batch: pa.RecordBatch, column: str, elements: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return ``batch`` with the elements of a list column replaced, preserving list lengths."""
    offsets = batch[column].offsets.to_numpy()
    lists = pa.ListArray.from_arrays(offsets - offsets[0], elements)
    return batch.set_column(batch.column_names.index(column), column, lists)


def round_half_up(numbers: np.ndarray) -> np.ndarray:
    """Round half up to ``DECIMALS`` places, as Spark does for comparisons."""
    scale = 10.0**DECIMALS
    return np.floor(numbers * scale + 0.5) / scale


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and position of every element in the given ranges."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(lengths) + lengths)[range_indices],
    )


def rank_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    positions = np.arange(len(keys))
    is_run_start = np.ones(len(keys), dtype=bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return positions - np.maximum.accumulate(np.where(is_run_start, positions, 0))


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to approximately ``budget``."""
    if len(sizes):
        boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // budget)) + 1
        yield from map(slice, [0, *boundaries], [*boundaries, len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by a list column's element count, since Spark batches thousands of rows regardless of size."""
    for batch in batches:
        for row_slice in slice_by_budget(
            batch[column].value_lengths().to_numpy(), budget
        ):
            yield batch[row_slice]


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy each retain freed memory that the other cannot reuse."""
    # PyArrow always releases the default pool, so make each pool the default in turn, ending with the original.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()

"""Pack chunks into fixed-size sequences by minimum bin slack (Gupta and Ho 1999; Fleszar and Hindi 2002).

Each bin takes the longest remaining chunk, then the combination of other chunks that leaves the least slack,
found by subset-sum dynamic programming on a bitset. Chunks of equal length are interchangeable, so planning
needs only a length histogram, and each packing pattern is applied to as many bins as the counts allow.
Planning cost therefore depends on the capacity rather than the corpus size, and packing is global across all chunks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from shelfwise.llm.frames import prepare_join_side
from shelfwise.operators.joins import broadcast_if_small
from shelfwise.session import checkpoint

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_bin",
    "first_sequence",
    "first_offset",
)


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Given a length histogram, yield each packing pattern (chunks per length) and the number of bins using it."""
    remaining = Counter(length_counts)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = Counter(
            [longest, *find_best_fill(lengths, remaining, capacity - longest)]
        )
        remaining[longest] += 1
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= num_bins * per_bin
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, num_bins


def find_best_fill(
    lengths: list[int], available: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the available chunk lengths with the largest sum that fits in ``capacity``.

    ``lengths`` must be sorted in ascending order. Longer chunks are preferred.
    """
    candidates = (
        lengths[index]
        for index in reversed(range(bisect_right(lengths, capacity)))
        for _ in range(min(available[lengths[index]], capacity // lengths[index]))
    )
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in candidates:
        steps.append((length, reachable))
        reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not (prev_reachable >> total) & 1:
            selected.append(length)
            total -= length
    return selected


def pack(chunks: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``, packed contiguously within ``capacity``.

    Chunks of equal length are ordered by a hash of the whole row, so the result does not depend on
    partitioning. Duplicate rows each get their own position. Chunks whose length is null, below 1 or above
    ``capacity`` get nulls. Existing ``sequence_id`` and ``offset`` columns are overwritten; other columns
    pass through. Empty input returns an empty DataFrame.
    """
    length = col(length_column).cast("bigint")
    row_hash = xxhash64(*_get_hashable_columns(chunks))
    hashed_rows = checkpoint(
        chunks.select(coalesce(length, lit(0)), row_hash, struct("*")).toDF(
            "length", "lot", "row"
        )
    )
    is_valid_length = col("length").between(1, capacity)
    length_counts = dict(
        hashed_rows.filter(is_valid_length).groupBy("length").count().collect()
    )
    slots = _slots(length_counts, capacity)
    slots_df = broadcast_if_small(
        chunks.sparkSession.createDataFrame(slots), len(slots)
    )
    assignments = (
        _rank_within_length(hashed_rows, length_counts)
        .join(
            slots_df,
            expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
        )
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) DIV per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
        .unionByName(
            hashed_rows.filter(~is_valid_length).select("row"), allowMissingColumns=True
        )
    )
    output_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return assignments.select(output_row.alias("row")).select("row.*")


def sequences(packed: DataFrame) -> DataFrame:
    """Build training rows from packed chunks: ``sequence_id``, concatenated token ``ids`` and chunk ``offsets``."""
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(struct("offset", "ids"))).alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.offset").alias("offsets"),
        )
    )


def _get_hashable_columns(df: DataFrame) -> list:
    """Return the columns that Spark can hash, excluding map and variant types."""
    return [
        df[index]
        for index, (_, dtype) in enumerate(df.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]


def _build_int64_schema(*names: str) -> pa.Schema:
    return pa.schema(dict.fromkeys(names, pa.int64()))


def _slots(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table mapping each length's rank ranges to a run of identical bins and a start offset within them."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, per_bin in pattern.items():
            slot = (
                length,
                next_rank[length],
                next_rank[length] + num_bins * per_bin,
                per_bin,
                sequence_id,
                offset,
            )
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            next_rank[length] += num_bins * per_bin
            offset += length * per_bin
        sequence_id += num_bins
    return pa.Table.from_pylist(slots, _build_int64_schema(*_SLOT_COLUMNS))


def _rank_within_length(df: DataFrame, length_counts: Mapping[int, int]) -> DataFrame:
    """Assign a zero-based ``rank`` to the rows of each length in ``length_counts``.

    Salting avoids skew by limiting each window partition to about the square root of that length's row count.
    """
    salt_counts = pa.table(
        [list(length_counts), list(map(isqrt, length_counts.values()))],
        schema=_build_int64_schema("length", "salts"),
    )
    salted = df.join(
        broadcast_if_small(
            df.sparkSession.createDataFrame(salt_counts), len(salt_counts)
        ),
        "length",
    )
    salted = salted.withColumn("salt", pmod("lot", "salts"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("earlier"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("lot")) - 1
    )
    return salted.join(prepare_join_side(rank_offsets), ["length", "salt"]).withColumn(
        "rank", col("earlier") + local_rank
    )

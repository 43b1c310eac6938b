"""Co-locate probes with their candidate rows in tasks of bounded size.

A search partitions its candidates (``stock``) into cells that fit in memory. A skewed cell, with more than
one task's share of the probes, is salted: its probes are hashed into slices by ``id`` and its candidates are
replicated to each slice. The ``kernel`` receives the candidates once and the probes as a stream of batches.
When every probe must scan all of several cells, each tile pairs one cell with one block of probes.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from shelfwise.operators.arrays import release_memory, values
from shelfwise.operators.joins import broadcast_if_small, union_all
from shelfwise.session import checkpoint, checkpoint_with_count, run_in_parallel

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[pa.Table, Batches], Batches]

MIN_PROBES_PER_TASK = 500
MAX_PROBES_PER_TASK = 250_000
BYTES_PER_BLOCK = 32 * 2**20

_ROWS_PER_STEP = 500
_BYTES_PER_BATCH = 2 * 2**20

# Spark sends 10,000 rows to Python per batch, so chunks of this size total about 2.5 MB.
_BYTES_PER_PIECE = 256


def task_count(df: DataFrame, probes: int) -> int:
    """Return a task count that keeps all cores busy while bounding the number of probes per task on both sides."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        min(
            n_cores * math.ceil(probes / MAX_PROBES_PER_TASK / n_cores),
            probes // MIN_PROBES_PER_TASK,
        ),
        1,
    )


def match_in_all_cells(
    probes: DataFrame,
    n_probes: int,
    stock: DataFrame,
    cells: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Partition ``stock`` into a few ``cells``, sized by the caller to fit in memory, and run every probe in each."""
    if cells > 1:
        return _cross_join_blocks(
            probes.coalesce(task_count(probes, n_probes)), stock, cells, kernel, schema
        )
    n_slices = task_count(probes, n_probes)
    probes, stock = (
        side.selectExpr("*", "0L AS cell", f"{n_slices} AS slices")
        for side in (probes, stock)
    )
    return _run_tiles(
        probes,
        stock,
        lambda df: df.repartitionById(n_slices, expr("int(slice)")),
        kernel,
        schema,
    )


def _cross_join_blocks(
    probes: DataFrame, stock: DataFrame, cells: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Checkpoint each cell and each block of probes as a single row, then cross join them.

    Both sides are written once, whereas a shuffle would write every probe once per cell. Joined rows are streamed
    to Python in small chunks; otherwise a worker would buffer several whole tiles besides the current one.
    A task's tiles arrive grouped by cell, so the kernel initializes each cell once for all blocks in that task.
    """

    def pack_cell(batches: Batches) -> Batches:
        return _pack_batches(batches, "stock", math.inf)

    def pack_probes(batches: Batches) -> Batches:
        return _pack_batches(batches, "probes", BYTES_PER_BLOCK)

    def process_partition(batches: Batches) -> Batches:
        chunks = (chunk.as_py() for batch in batches for chunk in batch["piece"])
        # A tile's first chunk identifies its cell. The rest are read directly from the iterator, bypassing groupby.
        for _, tiles in groupby(chunks):
            probe_batches = _read_probe_blocks(tiles, chunks)
            yield from kernel(
                pa.Table.from_batches(_unpack_batches(chunks)), probe_batches
            )
            # Drain any probes the kernel left unread to advance to the next cell.
            deque(probe_batches, maxlen=0)
            release_memory()

    partitioned = stock.repartitionById(
        cells, pmod(xxhash64("id"), lit(cells)).cast("int")
    )
    stock, probes = run_in_parallel(
        probes.sparkSession,
        partial(
            checkpoint,
            partitioned.mapInArrow(pack_cell, "stock array<binary>"),
            rows_per_file=1,
        ),
        partial(
            checkpoint,
            probes.mapInArrow(pack_probes, "probes array<binary>"),
            rows_per_file=1,
        ),
    )
    named_cells = stock.select(
        array(col("_metadata.file_name").cast("binary")).alias("name"), "stock"
    )
    tiles = named_cells.crossJoin(probes.hint("shuffle_replicate_nl"))
    return tiles.select(
        explode(concat("name", "stock", "probes")).alias("piece")
    ).mapInArrow(process_partition, schema)


def _read_probe_blocks(tiles: Iterator[bytes], chunks: Iterator[bytes]) -> Batches:
    """Yield the probes of one cell's ``tiles``. The first tile's candidates are already read; later copies are skipped."""
    for tile_index, _ in enumerate(tiles):
        while tile_index and sum(map(len, takewhile(len, chunks))):
            pass
        yield from _unpack_batches(chunks)


def _rebatch_by_size(batches: Batches) -> Batches:
    """Regroup rows into batches of about ``_BYTES_PER_BATCH`` bytes."""
    buffered, n_bytes = [], 0
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            buffered.append(batch.slice(start, _ROWS_PER_STEP))
            n_bytes += buffered[-1].nbytes
            if n_bytes >= _BYTES_PER_BATCH:
                yield pa.concat_batches(buffered)
                buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _pack_batches(batches: Batches, column: str, target_bytes: float) -> Batches:
    """Serialize about ``target_bytes`` per row as a list of chunks. An empty chunk ends each batch, another the list.

    The chunks are views of one growing buffer, since concatenating them at the end would double the row's memory use.
    """

    def build_row() -> pa.RecordBatch:
        offsets = np.concatenate([[0], *end_offsets, [len(buffer)]]).astype(np.int32)
        chunks = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(buffer)],
        )
        release_memory()
        return pa.record_batch(
            {column: pa.ListArray.from_arrays([0, len(chunks)], chunks)}
        )

    buffer, end_offsets, n_bytes = bytearray(), [], 0
    for batch in _rebatch_by_size(batches):
        start = len(buffer)
        buffer += _serialize_batch(batch)
        end_offsets.append(
            np.r_[
                start + _BYTES_PER_PIECE : len(buffer) : _BYTES_PER_PIECE,
                len(buffer),
                len(buffer),
            ]
        )
        n_bytes += batch.nbytes
        if n_bytes >= target_bytes:
            yield build_row()
            buffer, end_offsets, n_bytes = bytearray(), [], 0
    if end_offsets:
        yield build_row()


def _serialize_batch(batch: pa.RecordBatch) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def _unpack_batches(chunks: Iterator[bytes]) -> Batches:
    """Lazily deserialize the batches of the next :func:`_pack_batches` row."""
    while data := b"".join(takewhile(len, chunks)):
        yield from pa.ipc.open_stream(
            data, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def match_in_cells(
    probes: DataFrame,
    stock: DataFrame,
    kernel: Kernel,
    schema: str,
    n_probes: int | None = None,
) -> DataFrame:
    """Run ``kernel`` on the probes and candidates of each ``cell``. Pass ``n_probes`` if already checkpointed and counted."""
    probes, total_probes = (
        checkpoint_with_count(probes) if n_probes is None else (probes, n_probes)
    )
    # Cells vary in cost, so double the task count to balance the load across cores.
    n_tasks = 2 * task_count(probes, total_probes)
    probes_per_task = max(math.ceil(total_probes / n_tasks), MIN_PROBES_PER_TASK)
    slice_counts, n_cells = checkpoint_with_count(
        probes.groupBy("cell").agg(ceil(count("*") / probes_per_task).alias("slices"))
    )
    slice_counts = broadcast_if_small(slice_counts, n_cells)
    partition_id = pmod(F.hash("cell") + col("slice"), lit(n_tasks)).cast("int")
    probes, stock = (
        side.join(slice_counts, "cell").select(*side.columns, "slices")
        for side in (probes, stock)
    )
    return _run_tiles(
        probes,
        stock,
        lambda df: df.repartitionById(n_tasks, partition_id),
        kernel,
        schema,
    )


def _run_tiles(
    probes: DataFrame,
    stock: DataFrame,
    repartition: Callable[[DataFrame], DataFrame],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run ``kernel`` on each slice. Both inputs need a ``cell`` column, and its ``slices`` count as their last column."""
    probe_columns = probes.columns[:-1]
    candidate_columns = stock.columns[:-1]
    salted = union_all(
        stock.selectExpr("*", "explode(sequence(0, slices - 1)) AS slice", "0 AS side"),
        probes.selectExpr("*", "pmod(xxhash64(id), slices) AS slice", "1 AS side"),
    ).drop("slices")

    def process_partition(batches: Batches) -> Batches:
        candidates_by_tile = {}
        for (cell, slice_id, side), group in groupby(
            _split_sorted_batches(batches), key=lambda keyed_batch: keyed_batch[0]
        ):
            if side == 0:
                candidate_batches = (
                    batch.select(candidate_columns) for _, batch in group
                )
                candidates_by_tile = {
                    (cell, slice_id): pa.Table.from_batches(
                        candidate_batches
                    ).combine_chunks()
                }
            elif (cell, slice_id) in candidates_by_tile:
                # Give the kernel the only reference to the candidates, so it can free them after converting them.
                yield from kernel(
                    candidates_by_tile.pop((cell, slice_id)),
                    (batch.select(probe_columns) for _, batch in group),
                )
            release_memory()

    return (
        repartition(salted)
        .sortWithinPartitions("cell", "slice", "side")
        .mapInArrow(process_partition, schema)
    )


def _split_sorted_batches(
    batches: Batches,
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split sorted batches wherever the ``cell, slice, side`` key changes."""
    for batch in batches:
        keys = np.column_stack(
            [values(batch, column) for column in ("cell", "slice", "side")]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(keys)]):
            yield keys[start].tolist(), batch.slice(start, end - start)


def match_broadcast(
    probes: DataFrame, stock: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Run ``kernel`` on each probe partition, broadcasting ``stock``, which must have a small, fixed size bound."""
    broadcast = probes.sparkSession.sparkContext.broadcast(
        stock.toArrow().combine_chunks()
    )
    return probes.mapInArrow(
        lambda batches: (
            kernel(broadcast.value, batches) if len(broadcast.value) else iter(())
        ),
        schema,
    )

"""Test how search probes and cells are distributed across Spark tasks."""

import multiprocessing
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from shelfwise.operators.arrays import to_list_column, release_memory
from shelfwise.operators.sparse.scoring import ScoringRule, best_matches
from shelfwise.operators.tiles import _pack_batches, _unpack_batches, match_in_all_cells
from tests.support.stages import recorded_stages


def test_more_cells_add_tiles_without_growing_them_or_shuffling_probes(spark):
    def count_rows(cell, batches):
        yield pa.record_batch(
            {"items": [len(cell)], "probes": [sum(map(len, batches))]}
        )

    cores = spark.sparkContext.defaultParallelism
    probes = spark.range(1000 * cores, numPartitions=cores)
    with recorded_stages(spark) as stages:
        tiles = match_in_all_cells(
            probes,
            1000 * cores,
            spark.range(90),
            3,
            count_rows,
            "items long, probes long",
        ).collect()
    assert sum(tile.items * tile.probes for tile in tiles) == 90 * 1000 * cores
    assert max(tile.probes for tile in tiles) == 1000
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 90


def test_workers_receive_tiles_in_small_batches(spark, monkeypatch):
    def count_pairs(cell, batches):
        yield pa.record_batch({"pairs": [len(cell) * sum(map(len, batches))]})

    def check_batch_size(batch):
        assert batch.nbytes < 8 * 2**20
        return batch

    input_df = spark.range(100_000, numPartitions=2).selectExpr(
        "id", "transform(sequence(1, 40), i -> xxhash64(id, i)) v"
    )
    map_in_arrow = type(input_df).mapInArrow
    monkeypatch.setattr(
        type(input_df),
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        ),
    )
    tiles = match_in_all_cells(
        input_df, 100_000, input_df, 2, count_pairs, "pairs long"
    ).collect()
    assert sum(tile.pairs for tile in tiles) == 100_000**2


def memory_of_packing() -> float:
    """Return peak memory usage while packing a table, as a multiple of its size. Run in a fresh process."""
    table = pa.table({"weight": np.random.default_rng(1).random(8_000_000)})
    tracemalloc.start()
    (packed,) = _pack_batches(iter(table.to_batches(10_000)), "stock", np.inf)
    peak_bytes = (
        tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()
    )
    assert pa.Table.from_batches(
        _unpack_batches(iter(packed["stock"][0].as_py()))
    ).equals(table)
    return peak_bytes / table.nbytes


def test_cell_packing_avoids_second_copy():
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        assert pool.apply(memory_of_packing) < 1.7


def test_task_initializes_each_cell_once_for_all_probe_blocks(spark, settings):
    def count_rows(cell, batches):
        yield pa.record_batch(
            {"items": [len(cell)], "probes": [sum(map(len, batches))]}
        )

    def count_items_only(cell, batches):
        yield pa.record_batch({"items": [len(cell)]})

    settings({"spark.sql.files.openCostInBytes": "1"})
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        match_args = spark.range(4000, numPartitions=4), 4000, spark.range(90), 3
        calls = match_in_all_cells(
            *match_args, count_rows, "items long, probes long"
        ).collect()
        item_only_calls = match_in_all_cells(
            *match_args, count_items_only, "items long"
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert [call.probes for call in calls] == [4000] * 3
    assert (
        sum(call.items for call in calls)
        == sum(call.items for call in item_only_calls)
        == 90
    )


def memory_kept_after_searches() -> float:
    """Return the maximum memory retained between searches, as a multiple of the cell size. Run in a fresh process."""

    def measure_rss_bytes() -> int:
        release_memory()
        return 1024 * int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    ids = np.arange(80_000)
    pool_backend = pa.default_memory_pool().backend_name
    list_columns = {
        "excluded": ids[:, None],
        "terms": np.random.default_rng(1)
        .integers(1, 20_000, (len(ids), 25))
        .cumsum(axis=1),
        "weights": np.full((len(ids), 25), 0.2),
    }
    cell = pa.table(
        {"id": ids}
        | {name: to_list_column(matrix) for name, matrix in list_columns.items()}
    )
    chunks = next(_pack_batches(iter(cell.to_batches()), "stock", np.inf))["stock"][
        0
    ].as_py()
    rss_samples = [measure_rss_bytes()]
    for _ in range(3):
        matches = best_matches(
            ScoringRule(),
            5,
            pa.Table.from_batches(_unpack_batches(iter(chunks))),
            iter(cell[:1000].to_batches()),
        )
        assert sum(map(len, matches)) == 5000
        rss_samples.append(measure_rss_bytes())
    assert pa.default_memory_pool().backend_name == pool_backend
    return (max(rss_samples) - rss_samples[0]) / cell.nbytes


def test_cell_memory_is_released_to_os_after_search():
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        assert pool.apply(memory_kept_after_searches) < 0.5

"""Build connected components of linked rows from candidate cells, without materializing all pairs.

Rows with identical content collapse into one *node*, with the row count in ``copies``. The calling
operator assigns nodes to *cells* (candidate buckets) and provides a function that finds links within
a cell. Cells too large for one task are split into blocks, and each pair of blocks is compared in a
*tile*. A tile emits one row per linked node, regardless of how many links it finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfwise.llm.components import connected_components
from shelfwise.llm.frames import prepare_join_side
from shelfwise.llm.text import mark_run_starts, partial_sum_by_key
from shelfwise.operators.arrays import values
from shelfwise.operators.components import union_sets
from shelfwise.operators.joins import lookup
from shelfwise.session import checkpoint

Batches = Iterable[pa.RecordBatch]

# Takes a tile and the row indices of its two blocks, and returns the row indices of each linked pair exactly once.
# The two blocks may be the same.
FindLinks = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def link_cells(
    members: DataFrame,
    weight: Column,
    block_weight: int,
    find_links: FindLinks,
    preprocess: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Find links within each cell of ``members`` (``cell, node, copies`` plus any columns ``find_links`` reads).

    Returns ``node, other, n_links``: spanning edges that preserve the connectivity of the links, and partial
    counts of the rows linked to each node. ``preprocess`` may add columns to the members after the shuffle.
    """
    cell_weight = F.sum(least(weight, lit(block_weight)))
    block_counts = members.groupBy("cell").agg(
        ceil(cell_weight / block_weight).alias("blocks")
    )
    tiles = (
        lookup(
            members,
            prepare_join_side(block_counts.filter("blocks > 1")),
            "cell",
            "left",
        )
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn(
            "tile",
            least("block", "partner") * col("blocks") + greatest("block", "partner"),
        )
        .drop("blocks", "partner")
    )

    def search_partition(batches: Batches) -> Batches:
        tile_links = (
            _search_tile(tile, find_links)
            for tile in _rebatch_by_tile(preprocess(batches))
            if len(tile) > 1
        )
        for table in partial_sum_by_key(
            (pa.table(links) for links in tile_links if links), ["node", "other"]
        ):
            yield from table.to_batches()

    sorted_tiles = tiles.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile"
    )
    return checkpoint(
        sorted_tiles.mapInArrow(
            search_partition, "node bigint, other bigint, n_links bigint"
        )
    )


def assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``node, class, component_id, n_links`` for nodes whose rows are linked to at least one other row.

    ``nodes`` has columns ``node, copies, first_id``, and ``links`` comes from ``link_cells``. ``class``
    uniquely identifies a component even when ids are null or duplicated. The result has already been
    passed through ``prepare_join_side``.
    """
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("outside"))
    linked_nodes = degrees.join(connected_components(links), "node")
    assignments = checkpoint(
        nodes.join(linked_nodes, "node", "left")
        .selectExpr(
            "node",
            "first_id",
            "coalesce(component, node) AS class",
            "copies - 1 + nvl(outside, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    component_ids = assignments.groupBy("class").agg(
        F.min("first_id").alias("component_id")
    )
    return prepare_join_side(
        lookup(assignments, component_ids, "class").select(
            "node", "class", "component_id", "n_links"
        )
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    def iter_tile_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            cells = values(batch, "cell")
            tiles = values(batch, "tile")
            starts = np.flatnonzero(
                mark_run_starts(cells) | mark_run_starts(tiles)
            ).tolist()
            for start, end in pairwise([*starts, len(batch)]):
                if end - start > 1 or start == 0 or end == len(batch):
                    yield (cells[start], tiles[start]), batch.slice(start, end - start)

    for _, group in groupby(iter_tile_slices(), key=itemgetter(0)):
        slices = [batch_slice for _, batch_slice in group]
        yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)


def _search_tile(
    tile: pa.RecordBatch, find_links: FindLinks
) -> dict[str, np.ndarray] | None:
    blocks = values(tile, "block")
    left, right = find_links(
        tile,
        np.flatnonzero(blocks == blocks.min()),
        np.flatnonzero(blocks == blocks.max()),
    )
    if not len(left):
        return None
    nodes = values(tile, "node")
    copies = values(tile, "copies")
    n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = union_sets(np.arange(len(tile)), left, right)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    is_linked = n_links > 0
    return {
        "node": nodes[is_linked],
        "other": min_nodes[roots[is_linked]],
        "n_links": n_links[is_linked].astype(np.int64),
    }

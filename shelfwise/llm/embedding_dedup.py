"""Find near-duplicate embeddings using multi-probe E8 lattice LSH, verifying candidates by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    posexplode,
    when,
    xxhash64,
)

from shelfwise.llm import lattice, linking
from shelfwise.llm.lattice import LatticeTables
from shelfwise.llm.text import RaggedArray
from shelfwise.operators.arrays import to_list_column, to_matrix, values
from shelfwise.session import checkpoint, checkpoint_with_count

BLOCK_ROWS = 1024

_RANDOM_COLLISIONS_PER_CELL = 128
_ROWS_PER_BATCH = 1024
_HASHED_SCHEMA = "node bigint, copies bigint, vector binary, cells array<bigint>"


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    probes: int = 3,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate embeddings, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they collide in a lattice cell and their double-precision cosine similarity is at least
    ``threshold``. The collision probability is about ``recall`` at the threshold and higher for more similar pairs,
    regardless of input size: cells get finer as the input grows, and extra hash tables compensate.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the lowest id in the connected component,
    and the row with that id is ``kept``. Identical vectors are searched once, and skewed cells are split into tiles.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked, nor are
    vectors of different lengths. Duplicate rows are treated like any other exact match. A row with a null id is
    linked as usual but never labels a component; rows that share an id are each evaluated on their own vector.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold and recall must be between 0 and 1")
    vector = col("vector")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    df = embeddings.select(
        col(id_column).alias("id"), col(vector_column).alias("vector")
    )
    df = df.withColumn("node", when(is_valid, xxhash64(vector)))
    nodes, n_nodes = checkpoint_with_count(
        df.filter("node IS NOT NULL")
        .groupBy("node", "vector")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
    )

    tables = LatticeTables.tuned(
        n_nodes / _RANDOM_COLLISIONS_PER_CELL, threshold, recall, probes, seed
    )
    number_type = (
        np.float32 if dict(df.dtypes)["vector"] == "array<float>" else np.float64
    )
    hashed = nodes.mapInArrow(
        partial(_hash_to_cells, tables=tables, number_type=number_type), _HASHED_SCHEMA
    )
    per_table = probes + 1
    cell_members = (
        checkpoint(hashed)
        .select("*", posexplode("cells").alias("place", "cell"))
        .withColumn("at_home", col("place") % per_table == 0)
        .withColumn(
            "cells", expr(f"slice(cells, 1, place - place % {per_table} + {per_table})")
        )
        .drop("place")
    )
    find_pairs = partial(
        _find_similar_pairs,
        threshold=threshold,
        per_table=per_table,
        number_type=number_type,
    )
    links = linking.link_cells(cell_members, lit(1), block_rows, find_pairs)
    component = coalesce("component_id", "id")
    return df.join(linking.assign_components(nodes, links), "node", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = np.divide(
        vectors, np.abs(vectors).max(axis=1, keepdims=True), dtype=np.float64
    )
    return scaled / np.sqrt(np.vecdot(scaled, scaled))[:, None]


def _hash_to_cells(
    batches: linking.Batches, tables: LatticeTables, number_type: type
) -> Iterator[pa.RecordBatch]:
    """Yield nodes with their ``cells`` and their vectors as raw bytes, which are far cheaper to shuffle than arrays."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            lengths = chunk["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                same_length_rows = chunk.filter(lengths == length)
                vectors = to_matrix(same_length_rows).astype(number_type)
                yield (
                    same_length_rows.select(["node", "copies"])
                    .append_column(
                        "vector", pa.array([vector.tobytes() for vector in vectors])
                    )
                    .append_column(
                        "cells",
                        to_list_column(tables.cells(_normalize_vectors(vectors))),
                    )
                )


def _find_similar_pairs(
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
    per_table: int,
    number_type: type,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similar pairs that first collide in this cell. ``cells`` lists a row's cells up to this hash table."""
    is_primary = values(tile, "at_home")
    (primary_rows,) = is_primary.nonzero()
    if not len(primary_rows):
        return primary_rows, primary_rows
    unit_vectors = _normalize_vectors(
        np.frombuffer(b"".join(values(tile, "vector")), number_type).reshape(
            len(tile), -1
        )
    )
    src, dst = np.divmod(
        np.flatnonzero(unit_vectors[primary_rows] @ unit_vectors.T >= threshold),
        len(tile),
    )
    src = primary_rows[src]
    dedup_mask = ~is_primary[dst] | (src < dst)
    if left[0] != right[0]:
        dedup_mask &= np.isin(src, left) != np.isin(dst, left)
    src, dst = src[dedup_mask], dst[dedup_mask]
    if not len(src):
        return src, dst

    # Rows that probe each other's primary cell collide twice in one table; emit the pair from the lower cell key.
    *prev_tables, current_cells = (
        RaggedArray.from_arrow(tile["cells"])
        .values.reshape(len(tile), -1, per_table)
        .swapaxes(0, 1)
    )
    dst_primary_cell = current_cells[dst, :1]
    is_duplicate = (current_cells[src] == dst_primary_cell).any(axis=1) & (
        dst_primary_cell[:, 0] < current_cells[src, 0]
    )
    src, dst = src[~is_duplicate], dst[~is_duplicate]
    for table in prev_tables:
        no_collision = ~lattice.meet(table[src], table[dst])
        src, dst = src[no_collision], dst[no_collision]
    return src, dst

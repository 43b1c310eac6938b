"""Synthetic test data builders and pure Python reference implementations of shared operator logic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally. Test inputs include them all with dummy values to expose name collisions.
CLASHING_COLUMNS = "id node text_key key_0 value_0 class_0 lines_0 row lot cell count rank score leaks label path host".split()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame with dummy columns whose names collide with the operators' own."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    return df.withColumns(
        {
            name: lit("junk")
            for name in (*CLASHING_COLUMNS, *extra_columns)
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string", *extra_columns)


def random_words(
    rng: random.Random, count: int, letters: str = ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def shingle_set(words: Sequence, width: int) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def component_min_ids(ids: Sequence, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def as_tuples(rows: Iterable[dict | tuple], *columns: str) -> list[tuple]:
    """Return rows as tuples in a deterministic order, projecting dict rows to ``columns`` if given."""
    return sorted(
        (
            row if isinstance(row, tuple) else tuple(map(row.get, columns or row))
            for row in rows
        ),
        key=str,
    )

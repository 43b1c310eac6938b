"""Validation, normalization and deduplication of points."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    col,
    exists,
    forall,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)

from shelfwise.operators.joins import lookup
from shelfwise.session import checkpoint_with_metrics


def select_valid_points(
    df: DataFrame, id_column: str, vector_column: str, dimensions: int
) -> DataFrame:
    """Return ``id, vector`` in double precision for rows whose vector has exactly ``dimensions`` values, all finite."""
    is_finite = forall(vector_column, lambda x: F.abs(x) < float("inf"))
    # Adding zero normalizes -0.0 to 0.0, so that equal vectors have equal hashes.
    vector = transform(vector_column, lambda x: x.cast("double") + 0.0)
    valid_df = df.filter((array_size(vector_column) == dimensions) & is_finite)
    return valid_df.select(col(id_column).alias("id"), vector.alias("vector"))


def normalize_points(points: DataFrame) -> DataFrame:
    """Scale each vector to unit length. Zero vectors have no direction and are dropped."""
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    normalized = zip_with(
        "vector",
        array_repeat(norm, array_size("vector")),
        lambda x, divisor: x / divisor,
    )
    return points.filter(exists("vector", lambda x: x != 0)).select(
        "id", normalized.alias("vector")
    )


@dataclass(frozen=True)
class Sites:
    """Points deduplicated by vector, so that duplicates add no search cost.

    ``table`` has one row per distinct vector (a site), with the lowest ``id`` of its points and their count as ``mass``.
    """

    points: DataFrame
    table: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, points: DataFrame) -> Sites:
        distinct = points.groupBy("vector").agg(
            F.min("id").alias("id"), F.count("*").alias("mass")
        )
        table, metrics = checkpoint_with_metrics(
            distinct, count=F.count("id"), dimensions=F.max(size("vector"))
        )
        return cls(points, table, metrics["count"], metrics["dimensions"] or 1)

    def members(self) -> DataFrame:
        """Return each point's id as ``member``, with the ``id`` of its site."""
        duplicates = self.table.filter("mass > 1").select("vector", "id")
        joined = lookup(
            self.points.withColumnRenamed("id", "member"), duplicates, "vector", "left"
        )
        return joined.selectExpr("member", "coalesce(id, member) AS id")


def expand_to_members(results: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each site's results for all its members, replacing ``id`` with the member's id."""
    return lookup(members, results, "id").drop("id").withColumnRenamed("member", "id")

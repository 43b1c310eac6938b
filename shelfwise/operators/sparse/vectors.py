"""L2-normalized sparse vectors, each packed into a single row unless it exceeds the row size limit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    size,
    sort_array,
    struct,
)

from shelfwise.operators.arrays import flatten_list_column, split_batches
from shelfwise.operators.joins import lookup, union_all
from shelfwise.operators.tiles import Batches, task_count
from shelfwise.session import checkpoint, checkpoint_with_count, checkpoint_with_metrics

if TYPE_CHECKING:
    from shelfwise.operators.sparse.term_index import TermIndex

ENTRIES_PER_ROW = 500_000

_ENTRIES_PER_CHUNK = 200_000
_L2_NORM_EXPR = "sqrt(sum(weight * weight)) AS length"


def explode_vectors(
    packed: DataFrame, keep_columns: Sequence[str] = ("id",)
) -> DataFrame:
    """Explode packed vectors into one row per entry, with ``keep_columns``, ``term`` and ``weight``."""
    return packed.select(
        *keep_columns, inline(arrays_zip("terms", "weights")).alias("term", "weight")
    )


@dataclass(frozen=True)
class Vectors:
    """Up to ``count`` packed ``id, terms, weights`` rows with ``entries`` in total, plus any ``oversized`` vectors.

    An oversized vector, such as a book rated by every user, stays exploded as ``id, term, weight`` rows.
    Persisted vectors may include a prebuilt ``index``, which top-k searches would otherwise have to build.
    """

    packed: DataFrame
    count: int
    entries: int
    oversized: DataFrame | None = None
    index: TermIndex | None = None

    @classmethod
    def of(cls, weights: DataFrame, entries_per_row: int = ENTRIES_PER_ROW) -> Vectors:
        """Build L2-normalized vectors from ``id, term, weight`` rows, allowing any number of rows per id."""
        sizes = weights.groupBy("id").agg(
            F.count("*").alias("size"), expr(_L2_NORM_EXPR)
        )
        oversized_stats, n_oversized = checkpoint_with_count(
            sizes.filter(col("size") > entries_per_row)
        )
        if n_oversized == 0:
            return cls.of_texts(weights)
        oversized = lookup(weights, oversized_stats, "id").selectExpr(
            "id", "term", "weight / length AS weight"
        )
        return replace(
            cls.of_texts(lookup(weights, oversized_stats, "id", "left_anti")),
            oversized=checkpoint(oversized),
        )

    @classmethod
    def of_texts(cls, weights: DataFrame) -> Vectors:
        """Like :meth:`of`, but without the size check: a document's terms came from one row, so they fit in one."""
        return cls.of_texts_by(weights, "term")[0]

    @classmethod
    def of_texts_by(cls, weights: DataFrame, *term_columns: str) -> list[Vectors]:
        """Apply :meth:`of_texts` to each of ``term_columns`` (alternative encodings of the same terms) in one pass."""
        term_exprs = (f"entries.{column} AS {column}" for column in term_columns)
        packed, metrics = checkpoint_with_metrics(
            weights.groupBy("id")
            .agg(
                collect_list(struct(*term_columns, "weight")).alias("entries"),
                expr(_L2_NORM_EXPR),
            )
            .selectExpr(
                "id",
                *term_exprs,
                "transform(entries.weight, x -> x / length) AS weights",
            ),
            count=F.count("id"),
            entries=F.sum(size("weights")),
        )
        projections = (
            packed.selectExpr("id", f"{column} AS terms", "weights")
            for column in term_columns
        )
        return [
            cls(projection, metrics["count"], metrics["entries"] or 0)
            for projection in projections
        ]

    def weights(self) -> DataFrame:
        """Return ``id, term, weight`` for every entry."""
        return (
            explode_vectors(self.packed)
            if self.oversized is None
            else explode_vectors(self.packed).unionByName(self.oversized)
        )

    def weights_with(self, details: DataFrame) -> DataFrame:
        """Return the :meth:`weights` inner-joined with ``details`` on ``id``."""
        joined = explode_vectors(self.packed.join(details, "id"), details.columns)
        return (
            joined
            if self.oversized is None
            else joined.unionByName(lookup(self.oversized, details, "id"))
        )

    def longer_than(self, n_entries: int) -> Vectors:
        """Return the packed vectors with more than ``n_entries`` entries."""
        long_vectors = self.packed.filter(size("terms") > n_entries)
        packed, metrics = checkpoint_with_metrics(
            long_vectors, count=F.count("id"), entries=F.sum(size("terms"))
        )
        return Vectors(packed, metrics["count"], metrics["entries"] or 0)

    def heaviest(self, n_entries: int) -> Vectors:
        """Truncate each packed vector to its ``n_entries`` highest weights, without renormalizing."""
        top_entries = F.slice(
            sort_array(arrays_zip("weights", "terms"), asc=False), 1, n_entries
        )
        truncated_columns = {
            column: col("kept")[column] for column in ("terms", "weights")
        }
        packed = (
            self.packed.withColumn("kept", top_entries)
            .withColumns(truncated_columns)
            .drop("kept")
        )
        return Vectors(packed, self.count, min(self.entries, self.count * n_entries))

    def packed_up_to(self, entries_per_row: int) -> Vectors:
        """Apply a lower row size limit, moving the vectors that exceed it to ``oversized``."""
        is_oversized = size("terms") > entries_per_row
        oversized, n_entries = checkpoint_with_count(
            replace(self, packed=self.packed.filter(is_oversized)).weights()
        )
        return (
            replace(self, packed=self.packed.filter(~is_oversized), oversized=oversized)
            if n_entries
            else self
        )

    def weighted_sums(
        self, components: DataFrame, entries_per_row: int = ENTRIES_PER_ROW
    ) -> Vectors:
        """For each ``id`` in ``components``, return the normalized sum of its ``other_id`` vectors times ``factor``.

        A null factor contributes nothing. A packed sum lists all its components in ``excluded``, null factor or not.
        """
        sizes = self.packed.selectExpr("id", "size(terms) AS count")
        if self.oversized is not None:
            sizes = union_all(sizes, self.oversized.groupBy("id").count())
        sum_sizes, metrics = checkpoint_with_metrics(
            lookup(components, sizes.toDF("other_id", "size"), "other_id")
            .groupBy("id")
            .agg(
                expr("sum(if(factor IS NULL, 0, size))").alias("size"),
                F.count("*").alias("n_parts"),
            )
            .filter("size > 0")
            .withColumn("long", col("size") + col("n_parts") > entries_per_row),
            count=F.count("id"),
            entries=F.sum("size"),
            long=count_if("long"),
        )
        oversized = None
        if metrics["long"]:
            oversized = self._spread_sums(
                lookup(components.dropna(), sum_sizes.filter("long"), "id", "left_semi")
            )
        scaled_expr = "if(factor IS NULL, NULL, struct(terms, transform(weights, x -> x * factor) AS weights)) AS part"
        concatenated = (
            lookup(components, sum_sizes.filter("NOT long"), "id", "left_semi")
            .repartition(task_count(components, metrics["count"]), "id")
            .transform(
                lookup, self.packed.withColumnRenamed("id", "other_id"), "other_id"
            )
            .selectExpr("id", "other_id", scaled_expr)
            .groupBy("id")
            .agg(
                collect_list("other_id").alias("excluded"),
                collect_list("part").alias("parts"),
            )
            .selectExpr(
                "id",
                "excluded",
                "flatten(parts.terms) AS terms",
                "flatten(parts.weights) AS weights",
            )
        )
        packed = concatenated.mapInArrow(
            _sum_and_normalize, concatenated.schema.toNullable()
        )
        return Vectors(packed, metrics["count"], metrics["entries"] or 0, oversized)

    def _spread_sums(self, components: DataFrame) -> DataFrame:
        sums = checkpoint(
            lookup(
                components,
                self.weights().withColumnRenamed("id", "other_id"),
                "other_id",
            )
            .groupBy("id", "term")
            .agg(expr("sum(factor * weight)").alias("weight"))
        )
        norms = sums.groupBy("id").agg(expr(_L2_NORM_EXPR))
        return checkpoint(
            lookup(sums, norms, "id").selectExpr(
                "id", "term", "weight / length AS weight"
            )
        )


def _sum_and_normalize(batches: Batches) -> Batches:
    """Sum the weights of duplicate terms within each row, then L2-normalize the row."""
    for batch in split_batches(batches, "terms", _ENTRIES_PER_CHUNK):
        terms = batch["terms"].flatten().dictionary_encode()
        row_indices, weights = flatten_list_column(batch, "weights")
        keys, inverse = np.unique(
            row_indices << 32 | terms.indices.to_numpy(), return_inverse=True
        )
        row_indices = keys >> 32
        sums = np.bincount(inverse, weights)
        offsets = np.searchsorted(row_indices, np.arange(batch.num_rows + 1))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "excluded": batch["excluded"],
                "terms": pa.ListArray.from_arrays(
                    offsets, terms.dictionary.take(keys & 0xFFFFFFFF)
                ),
                "weights": pa.ListArray.from_arrays(
                    offsets,
                    sums / np.sqrt(np.bincount(row_indices, sums**2))[row_indices],
                ),
            }
        )

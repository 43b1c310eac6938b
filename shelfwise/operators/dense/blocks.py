"""Points cached as matrix blocks, for iterative algorithms that fit a small model over many passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfwise.operators.arrays import to_matrix, values
from shelfwise.operators.tiles import Batches
from shelfwise.session import has_few_splits, repartition_if_few_splits

MAX_PARTIALS = 256

# Below this many points, launching extra tasks takes longer than scanning the data.
_REPARTITION_THRESHOLD = 20_000

SummaryFunction = Callable[[np.ndarray, np.ndarray], object]


def map_points(
    points: DataFrame, columns: Callable[[np.ndarray, np.ndarray], dict], schema: str
) -> DataFrame:
    """Return ``id`` and the ``columns`` computed from each batch's ids and vector matrix."""

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"id": batch["id"], **columns(values(batch, "id"), to_matrix(batch))}
            )

    return points.mapInArrow(map_batches, f"id bigint, {schema}")


@dataclass(frozen=True)
class Blocks:
    table: DataFrame
    partitions: int

    @classmethod
    @contextmanager
    def cached(cls, points: DataFrame) -> Iterator[Blocks]:
        """Cache the points for the duration of the context. A lost block is recomputed from its source."""

        def serialize_blocks(batches: Batches) -> Batches:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "ids": [values(batch, "id").tobytes()],
                        "vectors": [to_matrix(batch).tobytes()],
                    }
                )

        if has_few_splits(points) and points.count() >= _REPARTITION_THRESHOLD:
            points = repartition_if_few_splits(points, "id").sortWithinPartitions("id")
        table = points.mapInArrow(
            serialize_blocks, "ids binary, vectors binary"
        ).persist()
        try:
            yield cls(table, table.rdd.getNumPartitions())
        finally:
            table.unpersist()

    def summarize(self, summary: SummaryFunction, combine: Callable = np.add):
        """Aggregate a fixed-size ``summary`` of each block's ids and vectors. Return None if there are no points.

        Summaries are combined in partition order, so sums are exactly reproducible. At most
        ``MAX_PARTIALS`` partial results reach the driver, regardless of the number of partitions.
        """

        def combine_and_serialize(partition_id: int, partials) -> dict:
            return {
                "part": [partition_id],
                "partial": [cloudpickle.dumps(reduce(combine, partials))],
            }

        def summarize_partition(batches: Batches) -> Batches:
            partials = []
            for batch in batches:
                for ids, vectors in zip(batch["ids"], batch["vectors"]):
                    ids = np.frombuffer(ids.as_buffer(), dtype=np.int64)
                    partials.append(
                        summary(
                            ids,
                            np.frombuffer(vectors.as_buffer()).reshape(len(ids), -1),
                        )
                    )
            if partials:
                yield pa.record_batch(
                    combine_and_serialize(TaskContext.get().partitionId(), partials)
                )

        def deserialize_partials(table: pa.Table):
            return map(cloudpickle.loads, table.sort_by("part")["partial"].to_pylist())

        def combine_bucket(bucket: pa.Table) -> pa.Table:
            return pa.table(
                combine_and_serialize(
                    bucket["lane"][0].as_py(), deserialize_partials(bucket)
                )
            )

        schema = "part bigint, partial binary"
        partials = self.table.mapInArrow(summarize_partition, schema)
        if self.partitions > MAX_PARTIALS:
            buckets = partials.withColumn("lane", col("part") % MAX_PARTIALS).groupBy(
                "lane"
            )
            partials = buckets.applyInArrow(combine_bucket, schema)
        collected = partials.toArrow()
        return (
            reduce(combine, deserialize_partials(collected))
            if collected.num_rows
            else None
        )

    def first_distinct(self, count: int, decimals: int | None = None):
        """Return the ids and vectors of the first ``count`` distinct vectors by id, or None if there are no points."""

        def take_distinct(ids: np.ndarray, vectors: np.ndarray):
            order = np.argsort(ids)
            dedup_keys = (
                vectors[order]
                if decimals is None
                else vectors[order].round(decimals) + 0.0
            )
            selected = order[
                np.sort(np.unique(dedup_keys, axis=0, return_index=True)[1])[:count]
            ]
            return ids[selected], vectors[selected]

        return self.summarize(
            take_distinct,
            lambda left, right: take_distinct(*map(np.concatenate, zip(left, right))),
        )

"""Exactly-once writes of streaming micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.joins import filter_by_batch_keys
from shelfwise.operators.merge import index_latest_lines
from shelfwise.schemas import APPLIED_LINES
from shelfwise.session import checkpoint, scratch_scope
from shelfwise.sources.feeds import Feed
from shelfwise.sources.warehouse import Warehouse

# Maps a micro-batch and its batch ID to the keyword arguments of ``Warehouse.publish``.
Step = Callable[[DataFrame, int], dict]


def unapplied_lines(
    warehouse: Warehouse, job: str, lines: DataFrame, *keys: str
) -> DataFrame:
    """Return the batch's ``index_latest_lines`` entries that are newer than any ``job`` has applied for their key.

    Rows stored by other writers never block a line. Publish the result as ``applied_lines`` along with the changes.
    """
    join_keys = list(APPLIED_LINES.key)
    latest = index_latest_lines(lines, keys, "written").withColumn("stream", lit(job))
    applied = (
        warehouse.read("applied_lines")
        .filter(col("stream") == job)
        .withColumnRenamed("written", "applied")
    )
    joined = latest.join(
        filter_by_batch_keys(applied, latest, join_keys), join_keys, "left"
    )
    return checkpoint(
        joined.filter("applied IS NULL OR written > applied").drop("applied")
    )


@dataclass(frozen=True)
class Stream:
    """Streams a feed into a warehouse. By default, a run processes all available data and then stops."""

    warehouse: Warehouse
    feed: Feed
    files_per_batch: int | None = None
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )

    def lines(self) -> DataFrame:
        return self.feed.stream(self.warehouse.spark, self.files_per_batch)

    def for_each_batch(self, job: str, process_batch: Step) -> StreamingQuery:
        """Start a query that publishes the result of ``process_batch`` for each batch of numbered records."""
        file_count_key = f"{job}_files"

        def process_numbered_batch(batch_df: DataFrame, batch_id: int) -> dict:
            records, n_files = self.feed.records(
                batch_df, self.warehouse.progress(file_count_key, 0)
            )
            return process_batch(records, batch_id) | {
                "progress": {file_count_key: n_files}
            }

        return self.publish(job, self.lines(), process_numbered_batch)

    def publish(
        self,
        job: str,
        rows: DataFrame,
        process_batch: Step,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume ``job``, publishing the result of ``process_batch`` for each micro-batch of ``rows``.

        Spark replays a batch if the query stopped before committing it. The batch ID is
        published together with the tables, so replays are detected and writes are idempotent.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > self.warehouse.progress(job, -1):
                with scratch_scope(self.warehouse.spark):
                    changes = process_batch(batch_df, batch_id)
                    changes.setdefault("progress", {})[job] = batch_id
                    self.warehouse.publish(**changes)
            else:
                # A replayed batch must still be fully consumed, or a stateful query would not commit its state.
                batch_df.write.format("noop").mode("append").save()

        return (
            rows.writeStream.foreachBatch(write_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{job}")
            .trigger(**self.trigger)
            .start()
        )

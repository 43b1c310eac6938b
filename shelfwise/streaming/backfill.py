"""Backfill a streaming job's tables by replaying an archived feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.joins import lookup
from shelfwise.session import scratch_path
from shelfwise.sources import replay
from shelfwise.sources.feeds import Feed, Format
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.runner import Stream


def backfill(
    warehouse: Warehouse,
    archive_df: DataFrame,
    job: Callable[[Stream], StreamingQuery],
    as_files: Format | None = None,
    num_periods: int = 2,
) -> None:
    """Replay the archive in consecutive arrival-time periods, running ``job`` after each.

    Each run stops once it has processed the available data, and the next resumes from its saved progress.
    With ``as_files``, each file is delivered within a single period, in that format if conversion is lossless.
    """
    timestamped_df = archive_df.withColumn(
        "second", expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', landed_at)")
    )
    min_ts, max_ts = (
        ts or 0 for ts in timestamped_df.agg(F.min("second"), F.max("second")).first()
    )
    if as_files:
        timestamped_df = lookup(
            archive_df,
            timestamped_df.groupBy("file_name").agg(F.max("second").alias("second")),
            "file_name",
        )
    is_text_format = as_files in replay.TEXT_FORMATS.values()
    landing_format = (
        replay.replay_format(archive_df, as_files) if is_text_format else Format.ARCHIVE
    )
    feed = Feed(scratch_path(warehouse.spark, "landing"), landing_format)

    for period in range(num_periods):
        period_df = timestamped_df.filter(
            f"(second - {min_ts}) * {num_periods} DIV {max_ts - min_ts + 1} = {period}"
        )
        replay.write_to_feed(period_df.select(*archive_df.columns), feed)
        job(Stream(warehouse, feed)).awaitTermination()

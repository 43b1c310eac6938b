"""Read a feed as numbered records: ``line_id, file_name, line_no, landed_at, line``.

A feed is either raw text files (JSON Lines or CSV) or their Parquet archive, which already has these
columns. Text files of any size are read in splits. ``file_name`` is the path relative to the feed root,
or the partition value for a file delivered in parts under a ``file_name=<name>`` directory.

``line_id`` orders the whole feed. A ``line_offset=<n>`` directory in a file's path means that ``n``
records precede the file. Other files are ordered by name using natural sort, which compares numbers
by value. Sequence numbers, epoch timestamps and year-first dates therefore all sort correctly.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)

from shelfwise.functions import csv_records
from shelfwise.functions.strings import null_if_empty, strip_carriage_return
from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import add_row_numbers
from shelfwise.schemas import FEED_LINES, column_names
from shelfwise.session import checkpoint_with_metrics, repartition_if_few_splits
from shelfwise.sources import files, splits

IDS_PER_FILE = 10**10

_NUMBER_WIDTH = 24


class Format(Enum):
    JSON_LINES = "jsonl"
    CSV = "csv"
    ARCHIVE = "archive"


@dataclass(frozen=True)
class Feed:
    """A feed's location (file, directory or glob pattern) and format."""

    path: str
    format: Format

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the feed."""
        files.require_paths_exist(spark, self.path)
        return self.records(self._scan(spark, spark.read))[0].drop("written")

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream incoming files, oldest first, with at least ``file_name``, ``landed_at`` and ``line``.

        Late files can only be detected by name, so a file with no number in its name and no explicit
        offset fails the query.
        """
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        lines_df = self._scan(spark, spark.readStream.options(**options))
        if self.format is Format.ARCHIVE:
            return lines_df
        is_orderable = isnotnull("line_offset") | col("file_name").rlike(
            r"[0-9](?<!\.bz2|\.lz4)"
        )
        sequence_error = raise_error(
            concat(lit("No sequence number in the name of "), "file_name")
        )
        return lines_df.withColumn(
            "file_name", when(is_orderable, col("file_name")).otherwise(sequence_error)
        )

    def records(
        self, batch_df: DataFrame, file_count: int = 0
    ) -> tuple[DataFrame, int]:
        """Number the records in a :meth:`stream` batch and return them with the updated count of numbered files.

        A batch has no knowledge of future files, so ``line_id`` may only be ordered within the batch.
        Use the additional ``written`` column to compare records across batches.
        """
        if self.format is Format.ARCHIVE:
            return (
                repartition_if_few_splits(batch_df, "line_id").withColumn(
                    "written", _write_order_key(lit(""), "line_id")
                ),
                file_count,
            )

        # Line order is only available during the scan, so capture and checkpoint it here.
        has_unpaired_quote = (
            csv_records.has_unpaired_quote(col("line"))
            if self.format is Format.CSV
            else lit(False)
        )
        lines_df, metrics = checkpoint_with_metrics(
            batch_df.withColumns(
                {"seq": monotonically_increasing_id(), "unpaired": has_unpaired_quote}
            ),
            unpaired=count_if("unpaired"),
            unplaced=count_if(isnull("line_offset")),
        )
        records_df = (
            splits.number_quoted_records(lines_df)
            if metrics["unpaired"]
            else splits.number_lines(lines_df)
        )
        offset = col("line_offset")
        write_order = _write_order_key(lit(""), "line_id")
        if metrics["unplaced"]:
            file_names_df = (
                lines_df.select("file_name")
                .distinct()
                .withColumn("file_order", _natural_sort_key(col("file_name")))
            )
            file_numbers_df = add_row_numbers(
                file_names_df, ["file_order"], "file_no", after=file_count - 1
            )
            records_df = lookup(records_df, file_numbers_df, "file_name")
            file_count = file_count + file_numbers_df.count()
            write_order = when(
                offset.isNull(), _write_order_key(col("file_order"), "line_no")
            ).otherwise(write_order)
            offset = coalesce(offset, col("file_no") * IDS_PER_FILE)
        derived_columns = {
            "line_id": offset + col("line_no"),
            "line": strip_carriage_return(col("line")),
        }
        return (
            records_df.withColumns(derived_columns).select(
                *column_names(FEED_LINES), write_order.alias("written")
            ),
            file_count,
        )

    def reports(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Tag quarantine and report rows with the feed path so file names do not collide across feeds."""
        return {
            name: df.withColumn("feed", lit(self.path)) for name, df in tables.items()
        }

    def _scan(self, spark: SparkSession, reader) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        if self.format is Format.ARCHIVE:
            return reader.schema(FEED_LINES).parquet(self.path)
        file_name = coalesce(
            _partition_value("file_name"), _relative_path(files.depth(spark, self.path))
        )
        return reader.text(self.path, lineSep="\n").select(
            url_decode(replace(file_name, lit("+"), lit("%2B"))).alias("file_name"),
            _partition_value("line_offset").cast("bigint").alias("line_offset"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("landed_at"),
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("block"),
            _drop_invalid_utf8(col("value")).alias("line"),
        )


def _partition_value(name: str) -> Column:
    return null_if_empty(regexp_extract("_metadata.file_path", f"/{name}=([^/]+)/", 1))


def _relative_path(depth: int) -> Column:
    """Strip the first ``depth`` components from the file path, always keeping the base name."""
    return regexp_extract(
        "_metadata.file_path",
        rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{0,{depth}}}/(.+)",
        1,
    )


def _natural_sort_key(name: Column) -> Column:
    """Build a string sort key that orders the numbers in ``name`` numerically."""
    padded = regexp_replace(name, "[0-9]+", "0" * _NUMBER_WIDTH + "$0")
    return concat(
        regexp_replace(padded, f"0*([0-9]{{{_NUMBER_WIDTH},}})", "$1"), lit("\n"), name
    )


def _write_order_key(file_order: Column, position_col: str) -> Column:
    return struct(file_order.alias("file_order"), col(position_col).alias("position"))


def _drop_invalid_utf8(line: Column) -> Column:
    """Remove invalid UTF-8 from ``line``, preserving existing U+FFFD characters via line feed placeholders."""
    replacement = lit("\N{REPLACEMENT CHARACTER}")
    line_feed = lit("\n")
    repaired = make_valid_utf8(replace(line, replacement, line_feed))
    return when(is_valid_utf8(line), line).otherwise(
        replace(replace(repaired, replacement), line_feed, replacement)
    )

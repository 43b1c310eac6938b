"""Number the lines and CSV records of files read in parallel splits.

Each line carries its split key (``file_name, path, block``) and its order within the split (``seq``).
State from earlier in the file is derived from one summary row per split, so no window partition is
larger than a split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    inline,
    last,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfwise.functions.csv_records import is_record
from shelfwise.functions.strings import strip_carriage_return
from shelfwise.operators.joins import broadcast_if_small, lookup
from shelfwise.session import (
    checkpoint,
    checkpoint_with_count,
    repartition_if_few_splits,
)

# Maximum safe row size. Lines of a larger record are left unmerged, and each is treated as malformed.
MAX_RECORD_BYTES = 2**27

_SPLIT_COLUMNS = ["file_name", "path", "block"]
_LINE_COLUMNS = ["path", "block", "seq", "line_offset", "landed_at", "line"]


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file."""
    summaries_df = lines_df.groupBy(*_SPLIT_COLUMNS).agg(
        count("*").alias("size"), F.min("seq").alias("first_seq")
    )
    offsets_df = summaries_df.select(
        *_SPLIT_COLUMNS,
        (_over_preceding_splits(F.sum("size")) - col("first_seq") + 1).alias("shift"),
    )
    return (
        repartition_if_few_splits(lines_df, "seq")
        .join(_checkpoint_summaries(offsets_df), _SPLIT_COLUMNS)
        .withColumn("line_no", col("seq") + col("shift"))
    )


def number_quoted_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records with multiline quoted fields and add each record's ``line_no``.

    Only files containing a line with an ``unpaired`` quote are shuffled.
    """
    with_state_df = lines_df.join(
        _checkpoint_summaries(_quote_states(lines_df)), _SPLIT_COLUMNS
    )
    single_line_df = with_state_df.filter("NOT has_quotes").withColumn(
        "line_no", col("seq") + col("shift")
    )
    records_df = checkpoint(
        _merge_spans(checkpoint(_with_spans(with_state_df.filter("has_quotes"))))
    )
    offsets_df = (
        records_df.groupBy(*_SPLIT_COLUMNS)
        .count()
        .select(*_SPLIT_COLUMNS, _over_preceding_splits(F.sum("count")).alias("before"))
    )
    numbered_df = records_df.join(offsets_df, _SPLIT_COLUMNS).withColumn(
        "line_no", col("before") + _running_aggregate(count("*"))
    )
    return numbered_df.drop("before").unionByName(
        single_line_df.select("file_name", *_LINE_COLUMNS, "line_no")
    )


def _checkpoint_summaries(summaries_df: DataFrame) -> DataFrame:
    return broadcast_if_small(*checkpoint_with_count(summaries_df), row_bytes=1024)


def _over_preceding_splits(aggregate: Column) -> Column:
    """Evaluate ``aggregate`` over the summaries of the file's preceding splits, defaulting to 0."""
    window = (
        Window.partitionBy("file_name")
        .orderBy("path", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(aggregate.over(window), lit(0))


def _running_aggregate(aggregate: Column) -> Column:
    return aggregate.over(
        Window.partitionBy(*_SPLIT_COLUMNS)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _is_record_when_wrapped(prefix: str, suffix: str) -> Column:
    return is_record(
        concat(lit(prefix), strip_carriage_return(col("line")), lit(suffix))
    )


def _quote_state_after_line() -> Column:
    """Return 1 if a line can only open a quoted field, 0 if it can only close one, or null if context-dependent.

    Lines with an unpaired quote alternate between opening and closing a field. A stray quote would flip
    that parity for the rest of the file, so unambiguous lines are used to resynchronise it.
    """
    can_open = _is_record_when_wrapped("", '"')
    can_close = _is_record_when_wrapped('"', "")
    return when(col("unpaired") & ~(can_open & can_close), can_open.cast("int"))


def _quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute each split's initial state: the count of preceding unpaired quotes and whether parity is flipped."""
    quote_marker = when(
        col("unpaired"), struct("seq", _quote_state_after_line().alias("open"))
    )
    summaries_df = lines_df.groupBy(*_SPLIT_COLUMNS).agg(
        count("*").alias("size"),
        F.min("seq").alias("first_seq"),
        sort_array(collect_list(quote_marker)).alias("marks"),
    )
    parity_flips = transform(
        "marks.open",
        lambda state, index: (col("quotes_before") + index + 1 + state) % 2,
    )
    return summaries_df.withColumn(
        "quotes_before", _over_preceding_splits(F.sum(size("marks")))
    ).select(
        *_SPLIT_COLUMNS,
        "quotes_before",
        _over_preceding_splits(
            last(try_element_at(array_compact(parity_flips), lit(-1)), ignorenulls=True)
        ).alias("reversed"),
        (_over_preceding_splits(F.sum("size")) - col("first_seq") + 1).alias("shift"),
        (F.max(size("marks")).over(Window.partitionBy("file_name")) > 0).alias(
            "has_quotes"
        ),
    )


def _with_spans(lines_df: DataFrame) -> DataFrame:
    """Assign one ``span`` ID to the lines of each quoted field, with ``fits`` marking those valid in their position."""
    quote_count = col("quotes")
    has_unpaired_quote = col("unpaired")
    in_quotes = col("inside")
    parity_flip = coalesce(
        _running_aggregate(
            last((quote_count + _quote_state_after_line()) % 2, ignorenulls=True)
        ),
        "reversed",
    )
    is_valid_fragment = (
        when(has_unpaired_quote & in_quotes, _is_record_when_wrapped("", '"'))
        .when(has_unpaired_quote, _is_record_when_wrapped('"', ""))
        .when(in_quotes, _is_record_when_wrapped('"', '"'))
    )
    return (
        lines_df.withColumn(
            "quotes",
            col("quotes_before") + _running_aggregate(count_if(has_unpaired_quote)),
        )
        .withColumn("inside", (quote_count + parity_flip) % 2 == 1)
        .select(
            "file_name",
            *_LINE_COLUMNS,
            when(in_quotes, quote_count)
            .when(has_unpaired_quote, quote_count - 1)
            .alias("span"),
            is_valid_fragment.alias("fits"),
            "unpaired",
        )
    )


def _merge_spans(lines_df: DataFrame) -> DataFrame:
    """Merge each closed, well-formed span into one record. Other spans come from stray quotes and stay unmerged."""
    span_key = ["file_name", "span"]
    span_lines_df = lines_df.filter("span IS NOT NULL")
    span_checks_df = span_lines_df.groupBy(*span_key).agg(
        (every("fits") & (count_if("unpaired") == 2)).alias("whole"),
        (F.sum(octet_length("line") + 1) <= MAX_RECORD_BYTES).alias("holdable"),
    )
    checked_lines_df = lookup(
        span_lines_df, span_checks_df.filter("whole"), span_key, "left"
    )
    malformed_line = when(
        col("holdable").eqNullSafe(False) & ~col("unpaired"), concat(lit('"'), "line")
    )
    unmerged_line_key = when(
        ~col("holdable").eqNullSafe(True), struct("path", "block", "seq")
    )
    records_df = (
        checked_lines_df.withColumn("line", coalesce(malformed_line, "line"))
        .groupBy(*span_key, unmerged_line_key)
        .agg(sort_array(collect_list(struct(*_LINE_COLUMNS))).alias("parts"))
        .select("file_name", "parts", inline(F.slice("parts", 1, 1)))
        .withColumn("line", array_join("parts.line", "\n"))
    )
    return (
        lines_df.filter("span IS NULL")
        .select("file_name", *_LINE_COLUMNS)
        .union(records_df.drop("parts"))
    )

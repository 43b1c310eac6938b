"""Format chosen and rejected conversations for preference training.

Uses only built-in DataFrame and SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    replace,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shelfwise.operators.joins import lookup, union_with_label
from shelfwise.session import checkpoint

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that formats each turn as ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def escaped(self, text: Column) -> Column:
        """Escape turn markers in ``text`` with a zero-width space to prevent turn injection."""
        for marker in (self.start, self.end):
            text = replace(
                text, lit(marker), lit(f"{marker[:1]}\N{ZERO WIDTH SPACE}{marker[1:]}")
            )
        return text

    def rendered(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return concat(
                lit(self.start),
                turn["role"],
                lit("\n"),
                turn["text"],
                lit(f"{self.end}\n"),
            )

        return array_join(transform(turns, render_turn), "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the character span of each ``trained_role`` text and its end marker in ``rendered(turns)``."""

        def accumulate_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + len(self.start) + length(turn["role"]) + 1
            end = start + length(turn["text"]) + len(self.end)
            extended_mask = array_append(
                acc["mask"], struct(start.alias("start"), end.alias("end"))
            )
            mask = when(turn["role"] == self.trained_role, extended_mask).otherwise(
                acc["mask"]
            )
            return struct((end + 1).alias("length"), mask.alias("mask"))

        initial = struct(lit(0), array()).cast(
            "struct<length: int, mask: array<struct<start: int, end: int>>>"
        )
        return aggregate(turns, initial, accumulate_turn)["mask"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair conversations by id and split each pair into a shared prompt and two completions.

    Both inputs have the id column and ``turn, role, text``. Returns the id column and
    ``part, status, n_prompt_turns, prompt, chosen, chosen_mask, rejected, rejected_mask``.
    The prompt is the longest common prefix of turns that match on number, role and text, rendered once.
    Each completion contains the remaining turns of its side, and its mask lists the end-exclusive character
    spans to compute the loss on. ``status`` is ``ok`` or the reason the pair is invalid for training:
    ``identical``, ``no_prompt``, or ``no_answer`` if a completion has no turn with the trained role.

    Each pair produces one row with ``part`` 0, unless its turn numbers reach ``turns_per_part``. Longer
    conversations are split so that no task has to hold all their turns; concatenate the rows in ``part`` order.

    Null roles and texts are treated as empty, and texts are never truncated. A null turn number is treated
    as 0. Rows are deduplicated, and distinct turns with the same number are ordered by role and text. Turns
    with a null id are dropped. A missing side is treated as an empty conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    turn_number = coalesce(col("turn").cast("bigint"), lit(0))
    escaped_fields = (
        template.escaped(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    )
    columns = [
        col(id_column).alias("id"),
        floor(turn_number / turns_per_part).alias("part"),
        struct(turn_number.alias("number"), *escaped_fields).alias("turn"),
    ]
    turns = union_with_label(
        {"chosen": chosen.select(columns), "rejected": rejected.select(columns)}, "side"
    )
    sorted_turns = (
        sort_array(collect_set(when(col("side") == side, col("turn")))).alias(side)
        for side in SIDES
    )
    turn_matches = zip_with(
        *SIDES, lambda chosen_turn, rejected_turn: chosen_turn.eqNullSafe(rejected_turn)
    )
    parts = checkpoint(
        turns.filter("id IS NOT NULL")
        .groupBy("id", "part")
        .agg(*sorted_turns)
        .withColumn(
            "common",
            array_position(array_append(turn_matches, False), False).cast("int") - 1,
        )
    )

    def get_completion_turns(side: str) -> Column:
        return F.slice(side, col("n_prompt_turns") + 1, size(side))

    return (
        lookup(parts, _find_divergence_points(parts, template), "id")
        .withColumn(
            "n_prompt_turns",
            when(col("part") > col("fork.part"), 0).otherwise(col("common")),
        )
        .select(
            col("id").alias(id_column),
            "part",
            "status",
            "n_prompt_turns",
            template.rendered(F.slice("chosen", 1, col("n_prompt_turns"))).alias(
                "prompt"
            ),
            template.rendered(get_completion_turns("chosen")).alias("chosen"),
            template.loss_mask(get_completion_turns("chosen")).alias("chosen_mask"),
            template.rendered(get_completion_turns("rejected")).alias("rejected"),
            template.loss_mask(get_completion_turns("rejected")).alias("rejected_mask"),
        )
    )


def _find_divergence_points(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return ``id, fork, status`` per pair, where ``fork`` is the position of the first differing turn, if any."""

    def make_position(index: Column) -> Column:
        return struct("part", index.cast("int").alias("index"))

    def find_last_answer(side: str) -> Column:
        from_end = array_position(reverse(f"{side}.role"), template.trained_role)
        return F.max(
            when(from_end > 0, make_position(size(f"{side}.role") - from_end))
        ).alias(f"{side}_answer")

    sides_differ = col("common") < greatest(*(size(f"{side}.role") for side in SIDES))
    status_sql = """CASE WHEN fork IS NULL THEN 'identical'
                     WHEN fork = opening THEN 'no_prompt'
                     WHEN chosen_answer >= fork AND rejected_answer >= fork THEN 'ok'
                     ELSE 'no_answer' END AS status"""
    return (
        parts.groupBy("id")
        .agg(
            F.min(when(sides_differ, make_position(col("common")))).alias("fork"),
            F.min(make_position(lit(0))).alias("opening"),
            *map(find_last_answer, SIDES),
        )
        .selectExpr("id", "fork", status_sql)
    )

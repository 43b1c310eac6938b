"""An inverted index partitioned into cells, for vector collections too large to scan in full for each query.

Postings are sorted by term and descending prefix norm (``reach``, see :mod:`cell`), then range-partitioned
into equally sized cells. Rare terms share a cell, while a common term spans many. A query is routed only to
cells where its prefix norm times the cell's maximum prefix norm meets the match threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    rint,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)

from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import top_k
from shelfwise.operators.sparse.scoring import ScoringRule
from shelfwise.operators.sparse.vectors import explode_vectors
from shelfwise.session import checkpoint, checkpoint_with_metrics, run_in_parallel

RARE_TERM_POSTINGS = 256

# Directory filters in search order. Each pass raises the pruning threshold for the next.
SEARCH_PASS_FILTERS = ("rare", "NOT rare AND band = 0", "NOT rare AND band > 0")


@dataclass(frozen=True)
class TermIndex:
    """Term ``ranks`` from common to rare, the candidates in each cell (``stock``) and the cell ``directory``.

    With ``for_top_k``, each match is scored at the pair's rarest shared term, so a vector can be truncated after
    the term it is routed for. A newly built index also retains its ``items`` in the :meth:`prepared` format.
    """

    ranks: DataFrame
    stock: DataFrame
    directory: DataFrame
    for_top_k: bool
    items: DataFrame | None = None

    @classmethod
    def build(
        cls,
        items: DataFrame,
        entries_per_cell: int,
        rule: ScoringRule,
        among_themselves: bool,
        rivals: int | None = None,
    ) -> TermIndex:
        """Index the postings of the packed ``items`` that can produce a match under ``rule``.

        For a top-k search, ``rivals`` is the maximum number of matches a query requests plus those it excludes,
        which caps the postings needed per identical prefix. These duplicates are numbered so that a query with
        few exclusions can skip the cells needed only by queries with many, such as those of very active readers.
        """
        ranks = checkpoint(
            explode_vectors(items)
            .groupBy("term")
            .count()
            .filter(col("count") > int(among_themselves))
            .orderBy(desc("count"), "term")
            .selectExpr(
                "term",
                "monotonically_increasing_id() AS rank",
                f"count <= {RARE_TERM_POSTINGS} AS rare",
            )
        )
        ranked = _with_ranked_entries(items, ranks)
        postings = _explode_candidate_entries(
            ranked.drop("excluded").withColumn("size", size("entries")),
            lit(rule.least_sought),
        )
        duplicate_keys = [
            column
            for column in ("term", "prefix", "bonus")
            if column in postings.columns
        ]
        postings = (
            top_k(postings, duplicate_keys, ["id"], rivals, "copy")
            if rivals
            else postings.withColumn("copy", lit(1))
        )
        postings, metrics = checkpoint_with_metrics(
            postings.select("id", "size", "term", "rare", "reach", "copy"),
            entries=F.sum("size"),
        )
        n_cells = math.ceil((metrics["entries"] or 1) / entries_per_cell)
        partitioned = postings.repartitionByRange(
            n_cells, "rare", xxhash64("term"), "term", desc("reach"), "id"
        )
        postings = checkpoint(
            partitioned.withColumn("cell", spark_partition_id().cast("bigint"))
        )

        assignments = postings.groupBy("id", "cell").agg(
            collect_list("term").alias("owned"), F.max("term").alias("last")
        )
        candidates, directory = run_in_parallel(
            items.sparkSession,
            lambda: checkpoint(
                _route_vectors_to_cells(
                    assignments, ranked.drop("excluded"), rivals is not None
                )
            ),
            lambda: checkpoint(_build_cell_directory(postings)),
        )
        return cls(ranks, candidates, directory, rivals is not None, ranked)

    def prepared(self, queries: DataFrame) -> DataFrame:
        """Convert packed queries to the format expected by :meth:`route`."""
        return _with_ranked_entries(queries, self.ranks)

    def route(
        self,
        queries: DataFrame,
        min_cosine: Column,
        pass_filter: str = "true",
        k: int = 1,
    ) -> DataFrame:
        """Return one probe per query and cell that could hold a top-``k`` match meeting ``min_cosine``."""
        entries = _explode_candidate_entries(
            queries.withColumn("n_excluded", size("excluded")), min_cosine
        )
        assignments = (
            lookup(
                entries.drop("rare", "excluded"),
                self.directory.filter(pass_filter),
                "term",
            )
            .filter(f"reach * best_reach >= need AND first_copy <= {k} + n_excluded")
            .select("id", "term", explode(sequence("low", "high")).alias("cell"))
            .groupBy("id", "cell")
            .agg(F.max("term").alias("last"))
        )
        return _route_vectors_to_cells(assignments, queries, self.for_top_k)


def _with_ranked_entries(packed: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the vectors with ``entries`` sorted from common to rare, each with its prefix norm and prefix hash."""
    prefix_window = Window.partitionBy("id").orderBy("rank")
    entry = struct(
        col("rank").alias("term"),
        "weight",
        "rare",
        sqrt(F.sum(expr("weight * weight")).over(prefix_window)).alias("reach"),
        bit_xor(xxhash64("rank", rint(col("weight") * 2.0**40)))
        .over(prefix_window)
        .alias("prefix"),
    )
    entries = (
        lookup(explode_vectors(packed), ranks, "term")
        .withColumn("entry", entry)
        .groupBy("id")
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    return checkpoint(entries.join(packed.drop("terms", "weights"), "id"))


def _explode_candidate_entries(ranked: DataFrame, min_cosine: Column) -> DataFrame:
    return (
        ranked.select("*", min_cosine.alias("need"), inline("entries"))
        .drop("entries")
        .filter("reach >= need")
    )


def _build_cell_directory(postings: DataFrame) -> DataFrame:
    """Group each term's cells into bands of doubling width, so even the most frequent term needs few rows."""
    first_cell = F.min("cell").over(Window.partitionBy("term"))
    return (
        postings.groupBy("term", "rare", "cell")
        .agg(F.max("reach").alias("best_reach"), F.min("copy").alias("first_copy"))
        .withColumn("band", floor(log2(col("cell") - first_cell + 1)))
        .groupBy("term", "rare", "band")
        .agg(
            F.max("best_reach").alias("best_reach"),
            F.min("first_copy").alias("first_copy"),
            F.min("cell").alias("low"),
            F.max("cell").alias("high"),
        )
    )


def _route_vectors_to_cells(
    assignments: DataFrame, ranked: DataFrame, prefixes_only: bool
) -> DataFrame:
    vectors = ranked.selectExpr(
        "* EXCEPT (entries)", "entries.term AS terms", "entries.weight AS weights"
    )
    routed = assignments.join(vectors.hint("merge"), "id")
    if prefixes_only:
        prefix_length = array_position("terms", col("last")).cast("int")
        routed = routed.withColumns(
            {
                column: F.slice(column, 1, prefix_length)
                for column in ("terms", "weights")
            }
        )
    return routed.drop("last")

"""Exact cosine similarity search over sparse vectors.

Joining postings on term produces a number of pairs that is quadratic in the term's frequency. This
module shuffles only result pairs. Items are partitioned into cells that fit in one task, and the
search strategy depends on the measured input size:

* while the cell count is comparable to the number of terms per vector, each query scans every cell,
  pruning with a score lower bound from an initial search of the highest-weighted terms;
* with more cells, a :class:`TermIndex` routes each query only to the cells that hold its terms;
* a query too long for the index is sent to each cell with only the terms present in that cell;
* an item too long for the index is compared only with queries for which it could still rank. The few
  items too long for any task are joined to those queries on term.

All strategies return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shelfwise.operators.arrays import ROUNDING_TOLERANCE, Pairs, values
from shelfwise.operators.joins import lookup, union_all
from shelfwise.operators.ranking import best_k, round_for_comparison
from shelfwise.operators.sparse import scoring
from shelfwise.operators.sparse.scoring import ScoringRule
from shelfwise.operators.sparse.term_index import SEARCH_PASS_FILTERS, TermIndex
from shelfwise.operators.sparse.vectors import ENTRIES_PER_ROW, Vectors, explode_vectors
from shelfwise.operators.tiles import (
    Batches,
    Kernel,
    match_in_all_cells,
    match_in_cells,
)
from shelfwise.session import checkpoint

# Entries per item used to compute score lower bounds. A query may be a sum of vectors, so it uses twice as many.
_TOP_WEIGHTED_ENTRIES = 6

# Below this cell count, each cell holds enough of a query's close matches to find a tight lower bound locally.
_CELLS_FOR_LOWER_BOUNDS = 4


@dataclass(frozen=True)
class MemoryLimits:
    """Memory limits that select the execution strategy of an exact search without affecting its results."""

    entries_per_cell: int = 2_000_000
    cells_without_index: int = 64
    entries_per_row: int = ENTRIES_PER_ROW
    # The index replicates a vector once per term, so it needs a lower row size limit.
    entries_per_indexed_row: int = 8192

    def cells(self, items: Vectors) -> int:
        return max(math.ceil(items.entries / self.entries_per_cell), 1)

    def need_index(self, items: Vectors) -> bool:
        return self.cells(items) > self.cells_without_index


def top_matches(
    queries: Vectors, items: Vectors, k: int, limits: MemoryLimits = MemoryLimits()
) -> DataFrame:
    """Return ``id, other_id, cosine, n_common, score, rank`` for the ``k`` nearest items to each query.

    Ties on the rounded score are broken by ``other_id``.
    """
    no_exclusions = array().cast(ArrayType(items.packed.schema["id"].dataType))
    queries = replace(
        queries, packed=queries.packed.withColumn("excluded", no_exclusions)
    )
    return _search_top_k(queries, items, k, ScoringRule(), limits)


def nearest_neighbors(
    vectors: Vectors,
    k: int,
    rule: ScoringRule = ScoringRule(),
    bonuses: DataFrame | None = None,
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Return each vector's :func:`top_matches`, excluding itself. ``bonuses`` has one ``id, bonus`` row per vector."""
    vectors = _exclude_self_matches(vectors, bonuses)
    return _search_top_k(
        vectors, vectors, k, rule, limits, _oversized_self_pairs(vectors), bonuses
    )


def nearest_neighbors_for_ids(
    ids: DataFrame, vectors: Vectors, k: int, limits: MemoryLimits = MemoryLimits()
) -> DataFrame:
    """Return :func:`nearest_neighbors` only for the vectors with the given distinct ``id`` values."""
    queries = _exclude_self_matches(vectors, ids)
    return _search_top_k(
        queries, vectors, k, ScoringRule(), limits, _oversized_self_pairs(queries)
    )


def top_matches_for_weighted_sums(
    components: DataFrame, items: Vectors, k: int, limits: MemoryLimits = MemoryLimits()
) -> DataFrame:
    """Return :func:`top_matches` for each of the :meth:`Vectors.weighted_sums`, excluding its component items."""
    sums = items.weighted_sums(components, limits.entries_per_row)
    if limits.cells(items) > 1:
        # A multi-cell search reads its queries more than once, and summing them on the fly would need a second worker.
        sums = replace(sums, packed=checkpoint(sums.packed))
    return _search_top_k(
        sums, items, k, ScoringRule(), limits, components.select("id", "other_id")
    )


def build_reusable_index(
    items: Vectors, limits: MemoryLimits = MemoryLimits()
) -> TermIndex:
    """Build an index that can be persisted and reused by any top-k search of ``items`` with the same ``limits``."""
    indexable_items = items.packed.filter(
        size("terms") <= limits.entries_per_indexed_row
    )
    return TermIndex.build(
        indexable_items,
        limits.entries_per_cell,
        ScoringRule(),
        False,
        rivals=2 * limits.entries_per_row,
    )


def similar_pairs(
    vectors: Vectors, rule: ScoringRule, limits: MemoryLimits = MemoryLimits()
) -> DataFrame:
    """Return ``id, other_id, cosine``, lower id first, for all pairs that meet a positive ``min_cosine``."""

    def emit(pairs: Pairs) -> Batches:
        ids = values(pairs.probes, "id")[pairs.probe]
        other_ids = values(pairs.stock, "id")[pairs.item]
        is_ordered = ids < other_ids
        yield pa.record_batch(
            {
                "id": ids[is_ordered],
                "other_id": other_ids[is_ordered],
                "cosine": pairs.measure[is_ordered],
            }
        )

    def emit_joined(pairs: DataFrame) -> DataFrame:
        return pairs.filter("id < other_id").select("id", "other_id", "cosine")

    return reduce_pairs(
        vectors,
        rule,
        emit,
        emit_joined,
        "id bigint, other_id bigint, cosine double",
        limits=limits,
    )


def reduce_pairs(
    vectors: Vectors,
    rule: ScoringRule,
    emit: Callable[[Pairs], Batches],
    emit_joined: Callable[[DataFrame], DataFrame],
    schema: str,
    details: DataFrame | None = None,
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Pass every matching ordered pair to ``emit`` within the task that finds it, avoiding a shuffle of the pairs.

    Pairs involving oversized vectors are passed to ``emit_joined`` as a DataFrame. If ``details`` is given,
    the vectors are filtered to the ``id`` values in that table and enriched with its columns.
    """

    def kernel(candidates: pa.Table, batches: Batches) -> Batches:
        return chain.from_iterable(
            map(emit, scoring.find_pairs_above_threshold(rule, candidates, batches))
        )

    vectors = _exclude_self_matches(vectors, details)
    if limits.need_index(vectors):
        vectors = vectors.packed_up_to(limits.entries_per_indexed_row)
        index = TermIndex.build(
            vectors.packed, limits.entries_per_cell, rule, among_themselves=True
        )
        matches = match_in_cells(
            index.route(index.items, lit(rule.least_sought)),
            index.stock,
            kernel,
            schema,
        )
    else:
        matches = match_in_all_cells(
            vectors.packed,
            vectors.count,
            vectors.packed,
            limits.cells(vectors),
            kernel,
            schema,
        )
    if vectors.oversized is None:
        return matches
    candidate_weights = explode_vectors(
        _prune_by_upper_bound(vectors.packed, vectors.oversized, lit(rule.least_sought))
    )
    mixed_pairs = checkpoint(
        _join_oversized_pairs(candidate_weights, vectors.oversized, rule)
    )
    reversed_pairs = mixed_pairs.toDF("other_id", "id", "cosine", "n_common")
    oversized_pairs = _join_oversized_pairs(
        vectors.oversized, vectors.oversized, rule
    ).filter("id != other_id")
    return union_all(
        matches,
        emit_joined(
            _with_details(
                union_all(mixed_pairs, reversed_pairs, oversized_pairs), details
            )
        ),
    )


def _exclude_self_matches(vectors: Vectors, details: DataFrame | None) -> Vectors:
    packed = vectors.packed.withColumn("excluded", array("id"))
    oversized = vectors.oversized
    if details is not None:
        packed = packed.join(details, "id")
        oversized = (
            None if oversized is None else lookup(oversized, details, "id", "left_semi")
        )
    return replace(vectors, packed=packed, oversized=oversized)


def _oversized_self_pairs(vectors: Vectors) -> DataFrame | None:
    return (
        None
        if vectors.oversized is None
        else vectors.oversized.selectExpr("id", "id AS other_id").distinct()
    )


def _with_details(pairs: DataFrame, details: DataFrame | None) -> DataFrame:
    return (
        pairs
        if details is None
        else lookup(pairs, details.withColumnRenamed("id", "other_id"), "other_id")
    )


def _search_top_k(
    queries: Vectors,
    items: Vectors,
    k: int,
    rule: ScoringRule,
    limits: MemoryLimits,
    excluded: DataFrame | None = None,
    bonuses: DataFrame | None = None,
) -> DataFrame:
    """Run a top-k search. Packed queries skip the items in their ``excluded`` column; oversized ones use the argument."""
    id_type, other_id_type = (
        side.packed.schema["id"].dataType.simpleString() for side in (queries, items)
    )
    schema = f"id {id_type}, other_id {other_id_type}, cosine double, n_common bigint, score double"
    max_bonus = (
        0.0 if bonuses is None else bonuses.agg(F.max("bonus")).first()[0] or 0.0
    )
    search = _TopKSearch(k, rule, limits, schema, max_bonus, bonuses)

    packed_queries = queries.packed
    exploded_queries = []
    long_items = None
    if limits.need_index(items):
        is_indexable = size("terms") <= limits.entries_per_indexed_row
        long_items = items.longer_than(limits.entries_per_indexed_row)
        long_queries = (
            long_items
            if queries is items
            else queries.longer_than(limits.entries_per_indexed_row)
        )
        packed_queries = queries.packed.filter(is_indexable)
        matches = search.in_waves(
            packed_queries,
            packed_queries if queries is items else items.packed.filter(is_indexable),
            items.index,
        )
        exploded_queries += (
            [_ExplodedQueries.of(long_queries.packed)] if long_queries.count else []
        )
    else:
        matches = search.in_all_cells(search.with_first_floors(queries, items), items)
    if queries.oversized is not None:
        excluded_pairs = (
            matches.select("id", "other_id").limit(0) if excluded is None else excluded
        )
        exploded_queries.append(_ExplodedQueries(queries.oversized, excluded_pairs))

    return search.best(
        union_all(
            *search.completed(
                matches, packed_queries, exploded_queries, items, long_items
            )
        )
    )


@dataclass(frozen=True)
class _ExplodedQueries:
    """Queries as ``id, term, weight`` rows, with the ``id, other_id`` pairs to exclude from their results."""

    weights: DataFrame
    excluded: DataFrame

    @classmethod
    def of(cls, packed: DataFrame) -> _ExplodedQueries:
        return cls(
            explode_vectors(packed),
            packed.select("id", explode("excluded").alias("other_id")),
        )


@dataclass(frozen=True)
class _TopKSearch:
    """Strategies for one top-k search. Each returns a superset of its top-k pairs as rows of ``schema``."""

    k: int
    rule: ScoringRule
    limits: MemoryLimits
    schema: str
    top_bonus: float
    bonuses: DataFrame | None

    @property
    def kernel(self) -> Kernel:
        return partial(scoring.best_matches, self.rule, self.k)

    @property
    def need(self) -> Column:
        """The minimum cosine required to beat a query's score lower bound (``floor``)."""
        required_cosine = (
            col("floor") - self.top_bonus - ROUNDING_TOLERANCE
        ) / self.rule.cosine_weight
        return greatest(required_cosine, lit(self.rule.least_sought))

    def best(self, found: DataFrame) -> DataFrame:
        return best_k(found, ["id"], "score", "other_id", self.k)

    def with_floors(self, queries: DataFrame, ranked: DataFrame) -> DataFrame:
        lower_bounds = ranked.filter(col("rank") == self.k).select(
            "id", round_for_comparison("score").alias("floor")
        )
        return queries.join(lower_bounds, "id", "left")

    def in_all_cells(self, queries: Vectors, items: Vectors) -> DataFrame:
        n_cells = self.limits.cells(items)
        return match_in_all_cells(
            queries.packed,
            queries.count,
            items.packed,
            n_cells,
            self.kernel,
            self.schema,
        )

    def with_first_floors(self, queries: Vectors, items: Vectors) -> Vectors:
        """Add a lower bound (``floor``) on each query's k-th best score from the top-weighted terms, if worthwhile.

        A query's close matches are spread across cells, so each cell alone would have a weak pruning threshold
        and scan most of its postings. Dropping terms can only lower a cosine, so no match is lost.
        """
        truncated_items = items.heaviest(_TOP_WEIGHTED_ENTRIES)
        if (
            self.limits.cells(items) < _CELLS_FOR_LOWER_BOUNDS
            or 2 * truncated_items.entries > items.entries
        ):
            return queries
        ranked = self.best(
            self.in_all_cells(
                queries.heaviest(2 * _TOP_WEIGHTED_ENTRIES), truncated_items
            )
        )
        return replace(queries, packed=self.with_floors(queries.packed, ranked))

    def in_waves(
        self, queries: DataFrame, items: DataFrame, index: TermIndex | None
    ) -> DataFrame:
        """Search the index in passes, rare terms first, so that early matches prune most cells of the common terms.

        A cell scores a pair only up to the terms it holds, so the maximum across cells is the exact score.
        """
        if index is None or self.bonuses is not None:
            max_candidates = self.k + (
                queries.agg(F.max(size("excluded"))).first()[0] or 0
            )
            index = TermIndex.build(
                items,
                self.limits.entries_per_cell,
                self.rule,
                queries is items,
                max_candidates,
            )
        prepared_queries = (
            index.items
            if queries is items and index.items is not None
            else index.prepared(queries)
        )
        max_aggs = [
            F.max(column).alias(column) for column in ("cosine", "n_common", "score")
        ]

        ranked = queries.sparkSession.createDataFrame(
            [], f"{self.schema}, rank int"
        ).limit(0)
        for pass_filter in SEARCH_PASS_FILTERS:
            probes = index.route(
                self.with_floors(prepared_queries, ranked),
                self.need,
                pass_filter,
                self.k,
            )
            matches = match_in_cells(probes, index.stock, self.kernel, self.schema)
            ranked = checkpoint(
                self.best(
                    union_all(ranked, matches).groupBy("id", "other_id").agg(*max_aggs)
                )
            )
        return ranked.drop("rank")

    def completed(
        self,
        found: DataFrame,
        packed_queries: DataFrame,
        exploded_queries: list[_ExplodedQueries],
        items: Vectors,
        long: Vectors | None,
    ) -> Iterator[DataFrame]:
        """Yield the matches already ``found`` for ``packed_queries``, then those involving long or oversized vectors."""
        has_long_items = long is not None and long.count > 0
        if has_long_items or items.oversized is not None:
            ranked = checkpoint(self.best(found))
            found = ranked.drop("rank")
            packed_queries = self.with_floors(packed_queries, ranked)
        yield found
        if has_long_items:
            yield self.cut_to_cells(
                _ExplodedQueries.of(
                    _prune_by_upper_bound(packed_queries, long.weights(), self.need)
                ),
                long,
            )
        for queries in exploded_queries:
            yield self.cut_to_cells(queries, items)
        if items.oversized is not None:
            for queries in (
                *exploded_queries,
                _ExplodedQueries.of(
                    _prune_by_upper_bound(packed_queries, items.oversized, self.need)
                ),
            ):
                yield self.joined(queries, items.oversized)

    def cut_to_cells(self, queries: _ExplodedQueries, items: Vectors) -> DataFrame:
        """Return each query's top ``k`` per cell of packed items, sending a cell only the terms in its vocabulary."""
        cell = pmod(xxhash64("other_id"), lit(self.limits.cells(items))).alias("cell")
        candidates = items.packed.withColumn("other_id", col("id")).select(
            *items.packed.columns, cell
        )
        vocabulary = candidates.select(
            "cell", explode("terms").alias("term")
        ).distinct()
        exclusions = queries.excluded.groupBy("id", cell).agg(
            collect_list("other_id").alias("excluded")
        )
        probes = (
            lookup(queries.weights, vocabulary, "term")
            .groupBy("id", "cell")
            .agg(collect_list(struct("term", "weight")).alias("entries"))
            .join(exclusions, ["id", "cell"], "left")
            .withColumn("excluded", coalesce("excluded", array()))
            .selectExpr(
                "id",
                "cell",
                "excluded",
                "entries.term AS terms",
                "entries.weight AS weights",
            )
        )
        return match_in_cells(probes, candidates, self.kernel, self.schema)

    def joined(self, queries: _ExplodedQueries, oversized: DataFrame) -> DataFrame:
        pairs = _join_oversized_pairs(queries.weights, oversized, self.rule)
        pairs = pairs.join(queries.excluded, ["id", "other_id"], "left_anti")
        score = self.rule.cosine_weight * col("cosine") + (
            0.0 if self.bonuses is None else col("bonus")
        )
        return _with_details(pairs, self.bonuses).select(
            "id", "other_id", "cosine", "n_common", score.alias("score")
        )


def _prune_by_upper_bound(
    packed: DataFrame, weights: DataFrame, min_cosine: Column
) -> DataFrame:
    """Keep the ``packed`` vectors that could meet ``min_cosine``, given each term's maximum in ``weights``."""
    max_weights = weights.groupBy("term").agg(F.max("weight").alias("ceiling"))
    bounds = (
        lookup(explode_vectors(packed), max_weights, "term")
        .groupBy("id")
        .agg(expr("sum(weight * ceiling)").alias("bound"))
    )
    return checkpoint(
        packed.join(bounds, "id").filter(col("bound") >= min_cosine).drop("bound")
    )


def _join_oversized_pairs(
    weights: DataFrame, oversized: DataFrame, rule: ScoringRule
) -> DataFrame:
    """Return ``id, other_id, cosine, n_common`` for matches against the few ``oversized`` vectors, joining on term."""
    return (
        lookup(weights, oversized.toDF("other_id", "term", "other_weight"), "term")
        .groupBy("id", "other_id")
        .agg(
            expr("sum(weight * other_weight)").alias("cosine"),
            count("*").alias("n_common"),
        )
        .filter(round_for_comparison("cosine") >= rule.min_cosine)
    )

"""Exact Jaccard similarity self-join of documents on word shingles, using count-vector R-trees.

Shingles are hashed into groups, and each document is represented by its vector of group counts. An
R-tree over these vectors prunes pairs, using the sum of element-wise minima as an upper bound on
the intersection size. The remaining candidate pairs are verified exactly (``count_tree``).

A single tree over the whole corpus would have to compare almost all of its bounding boxes, so the
corpus is first partitioned into cells, each with its own tree, such that every similar pair shares a cell:

1. Two similar sets differ in at most ``allowance`` elements, and so in at most that many groups.
   With each set's group digests sorted by ascending corpus frequency, the prefixes of length
   ``allowance + 1`` of two similar sets must overlap (prefix filtering).
2. A document with more than ``allowance`` digests unique to it cannot match any other. This prunes
   most documents, regardless of shared boilerplate, and their text is never shuffled.
3. The remaining documents are assigned to the cell of each digest in their prefix. Digests with the
   same ``holder`` (the lowest node containing them) map to one cell, so near-duplicates are compared
   once or a few times rather than once per shared digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfwise.llm import count_tree, linking
from shelfwise.llm.frames import (
    add_lookup_column,
    prepare_join_side,
    unique_column_name,
)
from shelfwise.llm.linking import Batches
from shelfwise.llm.text import (
    RaggedArray,
    mark_run_starts,
    limit_arrow_batch_size,
    to_ascii_lower_bytes,
    shingles,
    slice_batches,
    words,
)
from shelfwise.operators.ranking import top_k
from shelfwise.session import checkpoint

BLOCK_SHINGLES = 2**18

_SETS_PER_BLOCK = 512
_GROUPS_PER_DIFFERENCE = 1.5
_MIN_GROUP_BITS = 4
_LEVEL_BITS = 6
_DIGEST_SCHEMA = "node bigint, level bigint, allowance bigint, digests array<bigint>"


def find_similarity_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` for every row of ``docs``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Its shingle set contains the
    distinct sequences of ``width`` words, or a single shingle of all words if it has fewer. Two rows
    are linked if the Jaccard similarity of their sets is at least ``threshold``. ``component_id`` is
    the lowest id in the connected component, and ``n_links`` is the number of other rows linked
    directly. There are no false negatives; shingles and whole sets are identified by 64-bit hashes.

    Null and blank texts have no shingles and no links. Texts are never truncated. Duplicate rows are
    treated like any other exact match. Rows with a null id are linked as usual but never supply the
    ``component_id``, and rows that share an id are each compared by their own text. Other columns are
    ignored. Empty input returns an empty DataFrame.

    Exact duplicates add no comparisons. A group of *distinct* but mutually similar texts requires an
    all-pairs comparison to count its links. This runs in tiles of two blocks, each with about
    ``block_shingles`` shingles.
    """
    profiles, components = _run_similarity_join(
        docs,
        _JaccardKernel.of(width, threshold),
        id_column,
        text_column,
        block_shingles,
    )
    return profiles.join(components, "node", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        coalesce("component_id", "id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each component from ``find_similarity_components``.

    Null ids sort last, ties are broken by text hash, and duplicate rows are reduced to one. Rows with
    no words are always kept. All columns are preserved.
    """
    profiles, components = _run_similarity_join(
        docs,
        _JaccardKernel.of(width, threshold),
        id_column,
        text_column,
        BLOCK_SHINGLES,
    )
    component_lookup = prepare_join_side(
        profiles.join(components, "node").select("text_key", "class").distinct()
    )
    label_column = unique_column_name(docs, "class")
    rank_column = unique_column_name(docs, "rank")
    labelled = add_lookup_column(
        docs, label_column, xxhash64(text_column), component_lookup
    )
    order_by = [col(id_column).asc_nulls_last(), xxhash64(text_column)]
    deduplicated = top_k(
        labelled.filter(col(label_column).isNotNull()),
        [label_column],
        order_by,
        1,
        rank_column,
    ).drop(rank_column)
    return (
        labelled.filter(col(label_column).isNull())
        .union(deduplicated)
        .drop(label_column)
    )


@dataclass(frozen=True)
class _JaccardKernel:
    """Executor-side computations for a given shingle width and similarity threshold."""

    width: int
    threshold: Fraction

    @classmethod
    def of(cls, width: int, threshold: float) -> _JaccardKernel:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        return cls(width, Fraction(threshold).limit_denominator(10**6))

    def sets(self, batch: pa.RecordBatch) -> RaggedArray:
        return shingles(
            words(to_ascii_lower_bytes(batch["text"])), self.width
        ).as_sets()

    def differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the maximum size of the symmetric difference with a similar set."""
        return sizes * self.threshold.denominator // self.threshold.numerator - sizes

    def level(self, sizes: np.ndarray) -> np.ndarray:
        """Return the level for each set size. A pair is compared in the smaller set's ``2 ** level`` groups."""
        num_groups = _GROUPS_PER_DIFFERENCE * (self.differences(sizes) + 1)
        return np.maximum(
            np.ceil(np.log2(num_groups)).astype(np.int64), _MIN_GROUP_BITS
        )

    def levels(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, level and allowance for every level at which a set could match another."""
        max_level = self.level(sizes)
        min_level = self.level(
            sizes * self.threshold.numerator // self.threshold.denominator
        )
        all_levels = np.arange(2**_LEVEL_BITS)
        row_idx, level = np.nonzero(
            (min_level[:, None] <= all_levels)
            & (all_levels <= max_level[:, None])
            & (sizes[:, None] > 0)
        )
        max_allowance = (2.0**level / _GROUPS_PER_DIFFERENCE).astype(np.int64) - 1
        return (
            row_idx,
            level,
            np.minimum(self.differences(sizes)[row_idx], max_allowance),
        )

    def profiles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = self.sets(batch)
            row_idx, level, allowance = self.levels(sets.sizes)
            offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            yield (
                batch.select(["id", "text_key"])
                .append_column(
                    "node",
                    pa.array(sets.sums(np.uint64).view(np.int64), mask=sets.sizes == 0),
                )
                .append_column("n_shingles", pa.array(sets.sizes))
                .append_column(
                    "allowances",
                    pa.MapArray.from_arrays(
                        offsets, pa.array(level), pa.array(allowance)
                    ),
                )
            )

    def digests(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = self.sets(batch)
            row_idx, level, allowance = self.levels(sets.sizes)
            sets = sets.take(row_idx)
            digests = _compute_group_digests(sets, level, allowance).to_arrow()
            nodes = sets.sums(np.uint64).view(np.int64)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "level": level,
                    "allowance": allowance,
                    "digests": digests,
                }
            )

    def with_sets(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "shingles", self.sets(batch).to_arrow()
            )

    def links(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sets = RaggedArray.from_arrow(tile["shingles"])
        count_vectors = count_tree.build_count_vectors(
            sets, int(self.level(sets.sizes.min())) + 1
        )
        left, right = count_tree.find_candidate_pairs(
            count_vectors, left, right, self.threshold
        )
        is_first_shared_cell = (
            count_tree.compute_intersection_sizes(
                RaggedArray.from_arrow(tile["earlier_cells"]), left, right
            )
            == 0
        )
        left = left[is_first_shared_cell]
        right = right[is_first_shared_cell]
        overlaps = count_tree.compute_intersection_sizes(sets, left, right)
        is_similar = count_tree.meets_jaccard_threshold(
            overlaps, sets.sizes[left] + sets.sizes[right], self.threshold
        )
        return left[is_similar], right[is_similar]


def _compute_group_digests(
    sets: RaggedArray, level: np.ndarray, allowance: np.ndarray
) -> RaggedArray:
    """Compute a digest for each non-empty group of each sorted set, with the level in its low bits.

    A set with at most ``allowance`` non-empty groups may share no digest with a similar set, in which
    case that set meets the same condition. All such sets get a common sentinel digest, so they are
    still compared.
    """
    is_group_start = mark_run_starts(
        sets.values >> np.repeat(64 - level, sets.sizes).view(np.uint64)
    )
    is_group_start[sets.starts()] = True
    num_groups = RaggedArray(sets.sizes, is_group_start).sums()
    digests = RaggedArray(
        num_groups, np.add.reduceat(sets.values, np.flatnonzero(is_group_start))
    )
    needs_sentinel = num_groups <= allowance
    sums = np.insert(digests.values, digests.starts()[needs_sentinel], 0)
    sizes = num_groups + needs_sentinel
    return RaggedArray(
        sizes, sums << np.uint64(_LEVEL_BITS) | np.repeat(level, sizes).view(np.uint64)
    )


def _run_similarity_join(
    docs: DataFrame,
    kernel: _JaccardKernel,
    id_column: str,
    text_column: str,
    block_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    """Run the self-join and return each row's shingle profile and the components of the linked nodes."""
    texts = limit_arrow_batch_size(docs).select(
        col(id_column).alias("id"), col(text_column).alias("text")
    )
    texts = texts.withColumn("text_key", xxhash64("text"))
    profile_schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, text_key bigint, "
        "node bigint, n_shingles bigint, allowances map<bigint, bigint>"
    )
    profiles = checkpoint(texts.mapInArrow(kernel.profiles, profile_schema))
    nodes = checkpoint(
        profiles.select("*", explode("allowances").alias("level", "allowance"))
        .groupBy("node", "n_shingles", "level", "allowance")
        .agg(
            count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.min("text_key").alias("text_key"),
        )
    )
    digest_counts = checkpoint(
        _count_digest_frequencies(
            texts.select("text").mapInArrow(kernel.digests, _DIGEST_SCHEMA)
        )
    )

    unique_counts = digest_counts.filter("digest IS NULL").selectExpr(
        "holder AS node", "level", "frequency AS own"
    )
    candidate_nodes = nodes.join(unique_counts, ["node", "level"], "left").filter(
        "nvl(own, 0) <= allowance"
    )
    candidate_keys = prepare_join_side(
        candidate_nodes.select("text_key", "node", "n_shingles", "copies").distinct()
    )
    candidates = checkpoint(
        texts.join(candidate_keys, "text_key")
        .drop("id", "text_key")
        .dropDuplicates(["node"])
    )

    cells = _assign_cells(
        candidates.select("text").mapInArrow(kernel.digests, _DIGEST_SCHEMA),
        digest_counts,
    )
    members = (
        candidates.join(prepare_join_side(cells, 8 * size("cells")), "node")
        .select("*", posexplode("cells").alias("place", "cell"))
        .selectExpr(
            "cell",
            "node",
            "copies",
            "n_shingles",
            "text",
            "slice(cells, 1, place) AS earlier_cells",
        )
    )
    weight = greatest("n_shingles", lit(block_shingles // _SETS_PER_BLOCK))
    links = linking.link_cells(
        members, weight, block_shingles, kernel.links, kernel.with_sets
    )
    return profiles, linking.assign_components(
        nodes.select("node", "copies", "first_id").dropDuplicates(["node"]), links
    )


def _count_digest_frequencies(digests: DataFrame) -> DataFrame:
    """Return each repeated ``digest`` with its lowest node (``holder``) and its ``frequency``.

    Digests that occur only once are aggregated into one row per holder and level, with a null ``digest``.
    """
    return (
        digests.select("node", explode("digests").alias("digest"))
        .groupBy("digest")
        .agg(F.min("node").alias("holder"), count("*").alias("n"))
        .selectExpr(
            "holder",
            f"digest & {2**_LEVEL_BITS - 1} AS level",
            "if(n > 1, digest, NULL) AS digest",
            "n",
        )
        .groupBy("holder", "level", "digest")
        .agg(F.sum("n").alias("frequency"))
    )


def _assign_cells(digests: DataFrame, digest_counts: DataFrame) -> DataFrame:
    """Return ``node, cells``: the sorted holders of the repeated digests in each node's rarest-first prefix."""
    node_digests = digests.selectExpr(
        "node",
        "level",
        "size(digests) - allowance - 1 AS spare",
        "explode(digests) AS digest",
    )
    return (
        node_digests.join(
            digest_counts.select("digest", "frequency", "holder"), "digest"
        )
        .groupBy("node", "level", "spare")
        .agg(sort_array(collect_list(struct("frequency", "holder"))).alias("rarest"))
        .filter("size(rarest) > spare")
        .selectExpr(
            "node",
            "explode(array_distinct(slice(rarest.holder, 1, size(rarest) - spare))) AS cell",
        )
        .groupBy("node")
        .agg(sort_array(collect_set("cell")).alias("cells"))
    )

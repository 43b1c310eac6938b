"""Compare each sparse search strategy, forced by low memory limits, with a dense cosine similarity matrix."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.operators.clustering import dbscan, neighborhoods
from shelfwise.operators.ranking import best_k
from shelfwise.operators.sparse import scoring, search
from shelfwise.operators.sparse.search import MemoryLimits, ScoringRule
from shelfwise.operators.sparse.vectors import Vectors
from tests.support import plain_clusters as plain
from tests.support.exports import (
    assert_same_rows,
    select_columns,
    collect_dicts,
    collect_concurrently,
)

LIMITS_BY_STRATEGY = {
    "few_cells": MemoryLimits(entries_per_cell=400, entries_per_row=60),
    "term_index": MemoryLimits(
        entries_per_cell=700, cells_without_index=0, entries_per_indexed_row=30
    ),
}
SIZE, TERMS = 240, 90


def sample() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate term weights, ranking bonuses and reader scores.

    The weights include a high-frequency term and two dense rows, and a third of the rows are duplicates.
    A score of -1 marks an item as read but not rated.
    """
    rng = np.random.default_rng(5)
    weights = rng.integers(1, 4, (SIZE, TERMS)) * (
        rng.random((SIZE, TERMS)) < 0.9 / np.arange(1, TERMS + 1)
    )
    weights[np.arange(SIZE), np.arange(SIZE) % TERMS] += 2
    weights[::3] = weights[1]
    weights[[4, 200]] = rng.integers(1, 9, (2, TERMS))
    scores = rng.choice([0, -1, 3, 10], (40, SIZE), p=[0.985, 0.005, 0.005, 0.005])
    scores[0, :200] = 5
    scores[1, ::3], scores[1, 1] = -1, 7
    return weights, rng.choice([0.0, 0.05, 0.2], SIZE), scores


WEIGHTS, BONUSES, SCORES = sample()
UNIT_VECTORS = WEIGHTS / np.linalg.norm(WEIGHTS, axis=1, keepdims=True)
COSINES = UNIT_VECTORS @ UNIT_VECTORS.T * (1 - np.eye(SIZE))


def entries(spark, matrix: np.ndarray, schema: str):
    rows = [
        (int(row), int(column), float(matrix[row, column]))
        for row, column in np.argwhere(matrix)
    ]
    return spark.createDataFrame(rows, schema)


def make_low_similarity_vectors(spark) -> Vectors:
    """Build 50 vector pairs with cosine similarity 0.517, spread evenly over 12 shared terms."""
    term_expr = "if(n < 12, concat_ws(':', id DIV 2, n), concat_ws('-', id, n)) AS term"
    df = spark.range(100).selectExpr("id", "explode(sequence(0, 20)) AS n")
    return Vectors.of_texts(
        df.selectExpr("id", term_expr, "if(n < 12, 1, 1.116D) AS weight")
    )


@pytest.fixture(scope="module", params=LIMITS_BY_STRATEGY)
def found(request, spark):
    limits = LIMITS_BY_STRATEGY[request.param]
    vectors = Vectors.of(
        entries(spark, WEIGHTS, "id bigint, term string, weight double"),
        limits.entries_per_row,
    )
    factors_df = entries(
        spark, SCORES, "id bigint, other_id bigint, factor double"
    ).replace(-1, None, "factor")
    bonuses_df = spark.createDataFrame(
        enumerate(BONUSES.tolist()), "id bigint, bonus double"
    )
    find_neighbors = partial(search.nearest_neighbors, vectors, 5, limits=limits)
    return collect_concurrently(
        {
            "neighbors": find_neighbors,
            "blended": lambda: find_neighbors(
                ScoringRule(0.1, cosine_weight=0.8), bonuses_df
            ),
            "strong": lambda: find_neighbors(ScoringRule(0.8)),
            "sums": lambda: search.top_matches_for_weighted_sums(
                factors_df, vectors, 5, limits
            ),
            "pairs": lambda: search.similar_pairs(vectors, ScoringRule(0.5), limits),
            "seeds": lambda: search.nearest_neighbors_for_ids(
                spark.range(3, 7), vectors, 5, limits
            ),
            "barely": lambda: search.similar_pairs(
                make_low_similarity_vectors(spark), ScoringRule(0.5), limits
            ),
            "clusters": lambda: dbscan.clusters(
                neighborhoods.find_cosine_neighborhoods(
                    spark.range(SIZE), vectors, 0.25, 4, limits
                )
            ),
        }
    )


def build_expected_ranking(scores: np.ndarray, cosines: np.ndarray) -> list[dict]:
    return [
        {"id": row, "other_id": int(other), "rank": rank, "cosine": cosines[row, other]}
        for row in range(len(scores))
        for rank, other in enumerate(plain.top_five_indices(scores[row]), 1)
    ]


def select_ranking_columns(rows: list[dict]) -> list[dict]:
    return select_columns(rows, "id", "other_id", "rank", "cosine")


def expected_pairs_above(min_cosine: float) -> list[dict]:
    pairs = np.argwhere(np.triu(COSINES.round(6) >= min_cosine)).tolist()
    return [{"id": a, "other_id": b, "cosine": COSINES[a, b]} for a, b in pairs]


def test_nearest_neighbors(found):
    rows = found["neighbors"].result()
    assert_same_rows(
        select_ranking_columns(rows), build_expected_ranking(COSINES, COSINES)
    )
    assert all(
        row["n_common"]
        == np.count_nonzero(WEIGHTS[row["id"]] * WEIGHTS[row["other_id"]])
        for row in rows
    )


def test_ranking_includes_bonuses(found):
    scores = np.where(COSINES.round(6) >= 0.1, 0.8 * COSINES + BONUSES, 0)
    assert_same_rows(
        select_ranking_columns(found["blended"].result()),
        build_expected_ranking(scores, COSINES),
    )


def test_min_cosine_excludes_only_neighbors_below_threshold(found):
    expected = [
        row
        for row in build_expected_ranking(COSINES, COSINES)
        if round(row["cosine"], 6) >= 0.8
    ]
    assert_same_rows(select_ranking_columns(found["strong"].result()), expected)


def test_neighbors_for_selected_ids_match_full_search(found):
    assert_same_rows(
        select_ranking_columns(found["seeds"].result()),
        [row for row in build_expected_ranking(COSINES, COSINES) if 3 <= row["id"] < 7],
    )


def expected_top_unscored_neighbors() -> list[dict]:
    sums = SCORES.clip(0) @ UNIT_VECTORS
    cosines = (
        sums @ UNIT_VECTORS.T / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)
    )
    return build_expected_ranking(cosines * (SCORES == 0), cosines)


def test_weighted_sum_matches_exclude_component_vectors(found):
    assert_same_rows(
        select_ranking_columns(found["sums"].result()),
        expected_top_unscored_neighbors(),
    )


def test_each_similar_pair_is_returned_once(found):
    assert_same_rows(found["pairs"].result(), expected_pairs_above(0.5))


def test_finds_all_pairs_just_above_threshold(found):
    pairs = sorted((row["id"], row["other_id"]) for row in found["barely"].result())
    assert pairs == [(n, n + 1) for n in range(0, 100, 2)]


def test_oversized_queries_shuffle_only_top_k_per_cell(spark, monkeypatch):
    limits = MemoryLimits(entries_per_cell=700, entries_per_row=1)
    shuffle_counts = []
    items = Vectors.of_texts(
        entries(spark, WEIGHTS, "id bigint, term string, weight double")
    )
    factors_df = entries(
        spark, SCORES, "id bigint, other_id bigint, factor double"
    ).replace(-1, None, "factor")
    monkeypatch.setattr(
        search,
        "best_k",
        lambda df, *args: shuffle_counts.append(df.count()) or best_k(df, *args),
    )
    assert_same_rows(
        select_ranking_columns(
            collect_dicts(
                search.top_matches_for_weighted_sums(factors_df, items, 5, limits)
            )
        ),
        expected_top_unscored_neighbors(),
    )
    assert (
        sum(shuffle_counts)
        <= len(SCORES) * 5 * limits.cells(items)
        < len(SCORES) * SIZE / 10
    )


def test_dbscan_counts_duplicate_vectors_as_neighbors(found):
    rows = [row | {"book_id": row["id"]} for row in found["clusters"].result()]
    expected = plain.dbscan(list(range(SIZE)), 1 - COSINES, 0.25, 4)
    assert_same_rows(
        select_columns(rows, "book_id", "n_neighbors", "point_type", "cluster_id"),
        expected,
    )


@pytest.mark.parametrize("seed", range(20))
def test_single_cell_scoring_matches_dense_reference_with_ties(seed):
    rng = np.random.default_rng(seed)
    size, n_terms = 400, rng.choice([3, 30, 300])
    term_mask = rng.random((size, n_terms)) < rng.choice([0.5, 3]) / np.arange(
        1, n_terms + 1
    )
    term_mask[np.arange(size), rng.integers(n_terms, size=size)] = True
    weights = (term_mask * rng.integers(1, rng.choice([2, 11]), (size, n_terms)))[
        rng.zipf(1.1, size) % size
    ]
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    # Some bonuses differ by less than the rounding precision, so the tie must go to the lower id.
    bonuses = rng.integers(rng.choice([1, 50]), size=size) * rng.choice([1.03e-7, 1e-2])
    excluded = rng.random((size, size)) < rng.choice([0, 0.01, 0.9], (size, 1))
    cell = pa.table(
        {
            "id": np.arange(size),
            "terms": [np.flatnonzero(row) for row in unit_vectors],
            "weights": [row[row > 0] for row in unit_vectors],
            "excluded": [np.flatnonzero(row) for row in excluded],
            "bonus": bonuses,
        }
    )
    rule = ScoringRule(rng.choice([1e-6, 0.3]), cosine_weight=0.8)
    cosines = unit_vectors @ unit_vectors.T
    match_mask = (cosines.round(6) >= rule.min_cosine) & ~excluded

    actual = pa.Table.from_batches(
        scoring.best_matches(rule, 5, cell, iter(cell.to_batches()))
    ).to_pylist()
    expected = build_expected_ranking((0.8 * cosines + bonuses) * match_mask, cosines)
    assert_same_rows(
        *(
            select_columns(rows, "id", "other_id", "cosine")
            for rows in (actual, expected)
        )
    )
    assert (
        sum(
            len(pairs.probe)
            for pairs in scoring.find_pairs_above_threshold(
                rule, cell, iter(cell.to_batches())
            )
        )
        == match_mask.sum()
    )


def make_series_sample() -> np.ndarray:
    """Generate term weights for 20 series of 12 texts.

    Each text has about 20 low-weight common terms, and all but every seventh have two series-specific terms.
    """
    rng = np.random.default_rng(7)
    series_weights = np.repeat(
        np.repeat(np.eye(20), 12, axis=0), 2, axis=1
    ) * rng.integers(5, 20, (SIZE, 40))
    series_weights[::7] = 0
    return np.hstack([series_weights, rng.random((SIZE, 100)) < 0.2])


def test_multi_cell_search_uses_score_lower_bounds_without_losing_matches(
    spark, monkeypatch
):
    weights = make_series_sample()
    probe_dfs = []
    original_match = search.match_in_all_cells
    items = Vectors.of_texts(
        entries(spark, weights, "id bigint, term string, weight double")
    )
    factors_df = entries(
        spark, SCORES, "id bigint, other_id bigint, factor double"
    ).replace(-1, None, "factor")
    monkeypatch.setattr(
        search,
        "match_in_all_cells",
        lambda df, *args: probe_dfs.append(df) or original_match(df, *args),
    )
    rows = collect_dicts(
        search.top_matches_for_weighted_sums(
            factors_df, items, 5, MemoryLimits(entries_per_cell=1000)
        )
    )

    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    sums = SCORES.clip(0) @ unit_vectors
    cosines = (
        sums @ unit_vectors.T / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)
    )
    assert_same_rows(
        select_ranking_columns(rows),
        build_expected_ranking(cosines * (SCORES == 0), cosines),
    )
    assert probe_dfs[-1].filter("floor > 0.4").count() > len(SCORES) / 2

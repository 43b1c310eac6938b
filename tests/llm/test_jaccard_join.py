"""Test the Jaccard join against a brute-force comparison of all pairs. All texts are synthetic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from shelfwise.llm import count_tree, jaccard_join
from shelfwise.llm.jaccard_join import drop_near_duplicates, find_similarity_components
from shelfwise.llm.text import RaggedArray
from tests.llm.support import (
    as_tuples,
    documents,
    component_min_ids,
    random_words,
    shingle_set,
)
from tests.support.exports import collect_concurrently


def sample() -> list[tuple]:
    """Generate near-duplicates, a transitive chain, pairs at the thresholds, shared boilerplate and edge cases."""
    rng = random.Random(2)
    base, chain, boundary, footer, long_doc = (
        random_words(rng, count) for count in (120, 200, 30, 40, 120_000)
    )
    texts = [
        [word if rng.random() > 0.012 else "edited" for word in base] for _ in range(70)
    ]
    texts += [chain[start : start + 100] for start in range(0, 100, 4)]
    texts += [boundary[:length] for length in range(1, 31)]
    texts += [random_words(rng, rng.randint(1, 60)) + footer for _ in range(50)] + [
        long_doc,
        long_doc[500:],
    ]
    rows = list(enumerate(map(" ".join, texts), 10))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (5, "Hi\tTHERE"),
        (6, "hi there "),
        (7, "É"),
        (8, "é"),
    ]
    return [
        *rows,
        *edge_cases,
        rows[75],
        (None, rows[0][1]),
        (None, "alone"),
        (5, rows[100][1]),
        (-9, "hi\xa0there"),
    ]


ROWS = sample()


def brute_force(width: int, percent: int) -> list[tuple]:
    ids, sets = zip(
        *(
            (doc_id, shingle_set((text or "").encode().lower().split(), width))
            for doc_id, text in ROWS
        )
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(ROWS)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    degrees = Counter(row for edge in edges for row in edge)
    return [
        (ids[row], len(sets[row]), min_id, degrees[row])
        for row, min_id in enumerate(component_min_ids(ids, edges))
    ]


@pytest.fixture(scope="module")
def found(spark):
    docs = documents(spark, ROWS, "n_shingles", "component_id")
    return collect_concurrently(
        {
            "strict": lambda: find_similarity_components(docs, 3, 0.9),
            "in_small_tiles": lambda: find_similarity_components(
                docs, 5, 0.8, block_shingles=1500
            ),
            "kept": lambda: drop_near_duplicates(docs),
            "no_rows": lambda: find_similarity_components(documents(spark, [])),
        }
    )


@pytest.mark.parametrize(
    ("run", "width", "percent"), [("strict", 3, 90), ("in_small_tiles", 5, 80)]
)
def test_components_and_degrees_match_brute_force(found, run, width, percent):
    assert as_tuples(found[run].result()) == as_tuples(brute_force(width, percent))


def test_keeps_one_row_per_component_and_preserves_columns(spark, found):
    components = brute_force(5, 80)
    rows = found["kept"].result()
    assert {row["doc_id"] for row in rows} == {
        component for _, _, component, _ in components
    }
    assert len(rows) == len(set(as_tuples(rows))) and set(
        as_tuples(rows, "doc_id", "text")
    ) <= set(ROWS)
    assert list(rows[0]) == documents(spark, [], "n_shingles", "component_id").columns
    assert {row["class_0"] for row in rows} == {"junk"}


def test_empty_input(found):
    assert found["no_rows"].result() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similarity_components(documents(spark, []), threshold=0)


@pytest.mark.parametrize("split", [None, 3, 90])
def test_count_tree_returns_exactly_the_pairs_within_count_bound(split):
    rng = np.random.default_rng(1)
    points = rng.poisson(rng.choice([3, 4, 12], (200, 1)), (200, 16)).astype(np.uint8)
    rows = np.arange(len(points))
    sides = (rows, rows) if split is None else (rows[:split], rows[split:])
    expected = [
        (a, b)
        for a, b in product(*sides)
        if a < b
        and 10 * np.minimum(points[a], points[b]).sum()
        >= 7 * np.maximum(points[a], points[b]).sum()
    ]
    pairs = zip(*count_tree.find_candidate_pairs(points, *sides, Fraction(7, 10)))
    assert sorted(tuple(sorted(pair)) for pair in pairs) == expected != []


def test_similar_sets_skewed_into_one_group_share_a_digest():
    sets = RaggedArray(
        np.array([9, 10]), np.array([*range(1, 10), *range(1, 11)], dtype=np.uint64)
    )
    left, right = (
        jaccard_join._compute_group_digests(sets, np.array([4, 4]), np.array([1, 1]))
        .to_arrow()
        .to_pylist()
    )
    assert set(left) & set(right)

"""Test lattice hashing against the full cosine similarity matrix."""

import numpy as np
import pytest

from shelfwise.llm import lattice
from shelfwise.llm.embedding_dedup import find_near_duplicates
from shelfwise.llm.lattice import LatticeTables
from tests.llm.support import as_tuples, make_df, component_min_ids
from tests.support.exports import collect_concurrently

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
]

# (vec_id, embedding, expected n_links, expected component_id)
CASES = [
    *((n, embedding, 0, n) for n, embedding in enumerate(INVALID_EMBEDDINGS * 2)),
    (20, [1.0, 0.0], 3, 20),
    (20, [1.0, 0.0], 3, 20),
    (21, [1e300, 1e298], 3, 20),
    (None, [1e-300, 0.0], 3, 20),
    (21, [-1.0, 0.0], 0, 21),
    (22, [1.0, 0.0, 0.0], 0, 22),
    (23, [0.88, 0.48], 0, 23),
]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(cosine: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    base, noise = np.random.default_rng(1).normal(size=(2, count, 64))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


def crowd() -> np.ndarray:
    """Generate a near-duplicate cluster with some exact duplicates, a transitively linked arc and unrelated vectors."""
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=64) + rng.normal(0, 0.08, (300, 64))
    arc = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(0, 3, 0.23)],
        ((0, 0), (0, 62)),
    )
    return rng.permutation(
        np.vstack([cluster, cluster[:20], arc, rng.normal(size=(1200, 64))])
    )


@pytest.fixture(scope="module")
def found(spark):
    def run_search(rows, **options):
        return find_near_duplicates(
            make_df(
                spark, rows, "vec_id bigint, embedding array<double>", "vector", "kept"
            ),
            **options
        )

    return collect_concurrently(
        {
            "crowd": lambda: run_search(enumerate(crowd().tolist()), block_rows=100),
            "barely": lambda: run_search(
                enumerate(np.vstack(make_pairs_with_cosine(0.9001, 1000)).tolist())
            ),
            "cases": lambda: run_search(case[:2] for case in CASES),
            "no_rows": lambda: run_search([]),
        }
    )


def test_counts_each_edge_once_across_hash_tables_and_tiles(found):
    vectors = normalize_rows(crowd())
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    min_ids = component_min_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (row, int(adjacency[row].sum()), min_id, row == min_id)
        for row, min_id in enumerate(min_ids)
    ]
    assert as_tuples(found["crowd"].result()) == as_tuples(expected)


def test_recall_at_similarity_threshold(found):
    rows = found["barely"].result()
    assert all(
        row["n_links"] <= 1 and row["component_id"] % 1000 == row["vec_id"] % 1000
        for row in rows
    )
    assert np.mean([row["n_links"] for row in rows]) >= 0.95


def test_edge_cases(found):
    expected = [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, _, n_links, component in CASES
    ]
    assert as_tuples(found["cases"].result()) == as_tuples(expected)
    assert found["no_rows"].result() == []


def test_decode_returns_nearest_lattice_point():
    points = np.random.default_rng(3).uniform(-5, 5, (2000, 8))
    nearest = lattice.decode(points)
    assert (
        len(lattice.E8_ROOTS) == 240
        and ((points - nearest) @ lattice.E8_ROOTS.T <= 1 + 1e-9).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()


@pytest.mark.parametrize("cells", [10, 10**3, 10**6])
def test_finer_cells_preserve_recall(cells):
    tables = LatticeTables.tuned(cells, threshold=0.9, recall=0.98, probes=3, seed=0)
    left, right = (
        tables.cells(side).reshape(1000, -1, 4).swapaxes(0, 1)
        for side in make_pairs_with_cosine(0.9, 1000)
    )
    assert np.any(list(map(lattice.meet, left, right)), axis=0).mean() >= 0.95
    assert (left[:, 1:, 0] == left[:, :-1, 0]).mean() <= 2 / cells + 1e-3

"""Test the memory usage of sparse search tasks during and after execution."""

import gc
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.operators.arrays import Pairs, to_list_column
from shelfwise.operators.clustering import neighborhoods
from shelfwise.operators.sparse import cell, scoring, search, vectors
from shelfwise.operators.sparse.scoring import ScoringRule
from shelfwise.queries import corpus_clusters, similarity

ROWS, WIDTH = 40_000, 25


@pytest.fixture(scope="module")
def stock() -> pa.Table:
    rng = np.random.default_rng(1)
    weights = rng.random((ROWS, WIDTH))
    return pa.table(
        {
            "id": np.arange(ROWS),
            "excluded": to_list_column(np.arange(ROWS)[:, None]),
            "terms": to_list_column(
                rng.integers(1, 2000, (ROWS, WIDTH)).cumsum(axis=1)
            ),
            "weights": to_list_column(
                weights / np.linalg.norm(weights, axis=1, keepdims=True)
            ),
        }
    )


@pytest.fixture
def bytes_per_entry(stock):
    """Yield a function returning current and peak bytes per entry. Cyclic GC is disabled to simulate a busy worker."""
    gc.disable()
    tracemalloc.start()
    yield lambda: [size / (ROWS * WIDTH) for size in tracemalloc.get_traced_memory()]
    tracemalloc.stop()
    gc.enable()


def test_consecutive_top_k_searches_release_cell_memory(stock, bytes_per_entry):
    for _ in range(3):
        assert (
            sum(
                map(
                    len,
                    scoring.best_matches(
                        ScoringRule(), 5, stock, iter(stock[:10].to_batches())
                    ),
                )
            )
            == 50
        )
    retained, peak = bytes_per_entry()
    assert retained < 2 and peak < 64


def test_sum_and_normalize_processes_large_batch_in_chunks(stock, bytes_per_entry):
    assert (
        sum(
            len(batch["terms"].flatten())
            for batch in vectors._sum_and_normalize(stock.to_batches())
        )
        == ROWS * WIDTH
    )
    assert bytes_per_entry()[1] < 24


def test_consecutive_pair_searches_release_cell_memory(stock, bytes_per_entry):
    for _ in range(3):
        assert sum(
            len(pairs.probe)
            for pairs in scoring.find_pairs_above_threshold(
                ScoringRule(0.05), stock, iter(stock[:10].to_batches())
            )
        )
    retained, peak = bytes_per_entry()
    assert retained < 2 and peak < 64


def test_top_k_search_builds_cell_without_copying_entries(stock, bytes_per_entry):
    assert (
        sum(
            map(
                len,
                scoring.best_matches(
                    ScoringRule(), 5, stock, iter(stock[:10].to_batches())
                ),
            )
        )
        == 50
    )
    assert bytes_per_entry()[1] < 38


def test_score_bonuses_do_not_increase_peak_memory(stock, bytes_per_entry):
    boosted_items = stock.append_column("bonus", pa.array(np.linspace(0, 0.2, ROWS)))
    assert (
        sum(
            map(
                len,
                scoring.best_matches(
                    ScoringRule(0.01, 0.8),
                    5,
                    boosted_items,
                    iter(stock[:10].to_batches()),
                ),
            )
        )
        == 50
    )
    assert bytes_per_entry()[1] < 38


def test_pair_search_builds_cell_without_copying_entries(stock, bytes_per_entry):
    assert sum(
        len(pairs.probe)
        for pairs in scoring.find_pairs_above_threshold(
            ScoringRule(0.05), stock, iter(stock[:10].to_batches())
        )
    )
    assert bytes_per_entry()[1] < 38


def test_chunked_string_terms_give_same_matches_without_extra_memory(
    stock, bytes_per_entry
):
    def find_match_ids(table: pa.Table) -> list[int]:
        batches = scoring.best_matches(
            ScoringRule(), 5, table, iter(table[:10].to_batches())
        )
        return pa.Table.from_batches(batches)["other_id"].to_pylist()

    string_terms_table = stock.set_column(
        2, "terms", stock["terms"].cast(pa.list_(pa.string()))
    )
    assert find_match_ids(
        pa.Table.from_batches(string_terms_table.to_batches(max_chunksize=3000))
    ) == find_match_ids(stock)
    assert bytes_per_entry()[1] < 38


def test_cell_postings_are_shared_across_exclusion_list_sizes(stock, bytes_per_entry):
    excluded_ids = pa.array([list(range(n_books)) for n_books in (1, 20, 300, 5000)])
    probe_batches = (
        stock[:4].set_column(1, "excluded", excluded_ids).to_batches(max_chunksize=1)
    )
    assert (
        sum(
            map(len, scoring.best_matches(ScoringRule(), 5, stock, iter(probe_batches)))
        )
        == 20
    )
    assert bytes_per_entry()[1] < 44


def test_input_terms_are_freed_before_cell_copies_weights(stock, monkeypatch):
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    items_cls = cell._Items
    monkeypatch.setattr(
        cell,
        "_Items",
        lambda *args: allocated_bytes.append(pa.total_allocated_bytes())
        or items_cls(*args),
    )
    batches = scoring.best_matches(
        ScoringRule(0.01, 0.8),
        5,
        stock.take(np.arange(ROWS)),
        iter(stock[:10].to_batches()),
    )
    assert sum(map(len, batches)) == 50
    assert (allocated_bytes[0] - baseline_bytes) / (ROWS * WIDTH) < 12


def test_cell_uses_under_25_bytes_per_entry_during_search(stock, bytes_per_entry):
    batches = scoring.best_matches(
        ScoringRule(), 5, stock, iter(stock[:10].to_batches())
    )
    assert len(next(batches)) == 50
    assert bytes_per_entry()[0] < 25


def test_high_threshold_pair_search_does_not_retain_unused_postings(
    stock, bytes_per_entry
):
    duplicate_probes = stock[:10].set_column(
        1, "excluded", to_list_column(np.full((10, 1), -1))
    )
    pair_chunks = scoring.find_pairs_above_threshold(
        ScoringRule(0.9), stock, iter(duplicate_probes.to_batches())
    )
    assert next(pair_chunks).item.tolist() == list(range(10))
    assert bytes_per_entry()[0] < 23


def test_summarizing_few_pairs_does_not_allocate_cell_sized_arrays(
    stock, bytes_per_entry
):
    sites = pa.record_batch({"id": stock["id"].chunk(0), "mass": pa.repeat(2, ROWS)})
    pairs = Pairs(
        sites[:2],
        sites,
        np.array([0, 0, 1]),
        np.array([700, 30_000, 9]),
        np.full(3, 0.1),
    )
    (summary,) = neighborhoods._summarize_pairs([0.5], 3, pairs)
    assert bytes_per_entry()[1] < 0.2
    rows = zip(*summary.select(["id", "other_id", "found"]).to_pydict().values())
    assert sorted(rows) == [
        (0, 0, 4),
        (0, 700, 0),
        (0, 30_000, 0),
        (1, 1, 2),
        (1, 9, 0),
    ]


def test_probe_with_all_terms_does_not_load_all_postings_at_once(
    stock, bytes_per_entry
):
    terms = np.arange(2000 * WIDTH)[None, :]
    weights = np.full(terms.shape, terms.size**-0.5)
    probe = pa.table(
        {
            "id": [-1],
            "excluded": [[-1]],
            "terms": to_list_column(terms),
            "weights": to_list_column(weights),
        }
    )
    (matches,) = scoring.best_matches(ScoringRule(), 5, stock, iter(probe.to_batches()))
    assert bytes_per_entry()[1] < 38
    weight_sums = (
        stock["weights"].chunk(0).flatten().to_numpy().reshape(ROWS, WIDTH).sum(axis=1)
    )
    assert sorted(matches["other_id"].to_pylist()) == sorted(
        np.argsort(-weight_sums)[:5]
    )


@pytest.fixture
def searched_terms(monkeypatch) -> set[str]:
    """Record the data types of the ``terms`` columns passed to search workers."""
    dtypes = set()
    original_match = search.match_in_all_cells

    def record_dtypes_and_match(probes_df, n_probes, items_df, *args):
        dtypes.update(dict(df.dtypes)["terms"] for df in (probes_df, items_df))
        return original_match(probes_df, n_probes, items_df, *args)

    monkeypatch.setattr(search, "match_in_all_cells", record_dtypes_and_match)
    return dtypes


def test_explanations_search_on_term_ids_and_return_words(
    spark, awkward_export, searched_terms
):
    rows = similarity.explain_similar_books(spark, str(awkward_export.folder)).collect()
    assert rows and all(row.term.isalpha() for row in rows)
    assert searched_terms == {"array<bigint>"}


def test_cluster_profiles_search_on_term_ids_and_return_words(
    spark, awkward_export, searched_terms
):
    rows = corpus_clusters.cluster_profiles(spark, str(awkward_export.folder)).collect()
    assert rows and all(term.isalpha() for row in rows for term in row.top_terms)
    assert searched_terms == {"array<bigint>"}

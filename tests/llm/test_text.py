"""Tests for word and shingle hashing, using Python's built-in split as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import text
from tests.llm.support import shingle_set

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x1c\xa0\0aaaaaaAbÉé,", max_size=60), max_size=6
)


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    shingle_sets = text.shingles(
        text.words(text.to_ascii_lower_bytes(pa.array(texts, pa.string()))), width
    ).as_sets()
    hashed = [set(values) for values in shingle_sets.to_arrow().to_pylist()]
    expected = [
        shingle_set((doc or "").encode().lower().split(), width) for doc in texts
    ]
    assert shingle_sets.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_normalization_ignores_unicode_case_and_punctuation():
    punctuated, plain = (
        text.words(text.to_normalized_bytes(pa.array([doc])))
        for doc in ("«ÉTÉ», l’été—42!", "été l été 42")
    )
    assert (
        punctuated.hashes.tolist() == plain.hashes.tolist()
        and punctuated.counts.tolist() == [4]
    )


def test_long_word_hashes_depend_on_every_byte():
    words = ["a" * 40, "a" * 41, *("a" * i + "b" + "a" * (39 - i) for i in range(40))]
    assert len(
        set(text.words(text.to_ascii_lower_bytes(pa.array(words))).hashes)
    ) == len(words)


def test_key_set_matches_only_its_keys():
    values = np.arange(5000, dtype=np.uint64)
    positions, key_indices = text.KeySet(values[::7]).find(values)
    assert positions.tolist() == values[::7].tolist() and key_indices.tolist() == list(
        range(len(positions))
    )
    assert not len(text.KeySet(values[:0]).find(values)[0])


def test_partial_sums_preserve_total_across_buffer_flushes(monkeypatch):
    monkeypatch.setattr(text, "_ROWS_BEFORE_SUMMING", 10)
    partial_sums = list(
        text.partial_sum_by_key(
            (pa.table({"key": [n, n % 3], "n": [1, 2]}) for n in range(40)), ["key"]
        )
    )
    assert (
        len(partial_sums) > 1
        and sum(pa.concat_tables(partial_sums)["n"].to_pylist()) == 120
    )

"""Test tokenization against the underlying tokenizer, and packing against brute force. All texts are synthetic."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import packing, tokenization
from shelfwise.llm.tokenization import ID_TYPE, tokenize
from tests.llm.support import as_tuples, documents, make_df, random_words
from tests.support.exports import collect_concurrently

CAPACITY = 64
TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def sample() -> list[tuple]:
    rng = random.Random(6)
    texts = [" ".join(random_words(rng, rng.randint(1, 25))) for _ in range(200)] + [
        "a copy"
    ] * 100
    texts += [
        None,
        "",
        " \n\t",
        "a " * 63,
        "a " * 64,
        "ΣΑΣ e\u0301 \u0301x\xa0y\x1cz it 's <|endoftext|>!",
    ]
    texts.append("lorem ipsum " * 60_000)
    return [*enumerate(texts), (0, texts[0]), (1, "another text"), (None, "nameless")]


ROWS = sample()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def found(spark):
    def tokenize_rows(rows: list[tuple] = ROWS, name: str = TOKENIZERS[0]):
        return tokenize(
            documents(spark, rows, "length", "ids"),
            tokenizer_file(name),
            CAPACITY,
            end_id=0,
        )

    lengths = make_df(
        spark,
        [(length,) for length in (None, 0, -1, 11, 10, 4, 4, 6, 6)],
        "length int",
        "offset",
        "salt",
    )
    return collect_concurrently(
        {name: lambda name=name: tokenize_rows(name=name) for name in TOKENIZERS}
        | {
            "packed": lambda: packing.pack(tokenize_rows(), CAPACITY),
            "sequences": lambda: packing.sequences(
                packing.pack(tokenize_rows(ROWS[::-1]), CAPACITY)
            ),
            "odd_lengths": lambda: packing.pack(lengths, 10),
            "no_rows": lambda: packing.pack(tokenize_rows([]), CAPACITY),
        }
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunks_match_full_text_tokenization(found, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        chunks = np.split(ids, range(CAPACITY, len(ids), CAPACITY))
        expected += [
            (doc_id, i, i * CAPACITY, len(chunk), chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]
    assert as_tuples(found[name].result()) == as_tuples(expected)


def test_word_cache_overflow_does_not_change_tokens(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_SPELLINGS", 16)
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 64)
    tokenizer, tokenizer_copy = (
        Tokenizer.from_file(tokenizer_file(TOKENIZERS[0])) for _ in range(2)
    )
    encoder = tokenization._CachingEncoder(tokenizer_copy)
    for text in [
        f"{text.title()}, {text}. <|ENDOFTEXT|> IT'S" for _, text in ROWS[:200]
    ]:
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == tokenizer.encode(text).ids
        )


def test_packing_is_contiguous_optimal_and_independent_of_row_order(found):
    rows = found["packed"].result()
    sequences = defaultdict(bytes)
    assert as_tuples(rows, "doc_id", "piece", "start", "length", "ids") == as_tuples(
        found[TOKENIZERS[0]].result()
    )
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert len(sequences[row["sequence_id"]]) == row["offset"] * ID_TYPE.itemsize
        assert row["offset"] + row["length"] <= CAPACITY
        sequences[row["sequence_id"]] += row["ids"]
    assert sorted(sequences) == list(
        range(-(-sum(row["length"] for row in rows) // CAPACITY))
    )
    assert {
        row["sequence_id"]: row["ids"] for row in found["sequences"].result()
    } == sequences


def test_invalid_lengths_get_null_offsets(found):
    expected = [(10, 0), (6, 0), (6, 0), (4, 6), (4, 6)] + [
        (length, None) for length in (None, 0, -1, 11)
    ]
    rows = found["odd_lengths"].result()
    assert as_tuples(rows, "length", "offset", "salt") == as_tuples(
        (*row, "junk") for row in expected
    )
    assert found["no_rows"].result() == []


@pytest.mark.parametrize("seed", range(30))
def test_best_fill_matches_brute_force(seed):
    rng = random.Random(seed)
    lengths = rng.choices(range(5, 40), k=9)
    capacity = rng.randrange(70)
    selected = packing.find_best_fill(sorted(set(lengths)), Counter(lengths), capacity)
    sums = (sum(subset) for size in range(10) for subset in combinations(lengths, size))
    assert sum(selected) == max(
        total for total in sums if total <= capacity
    ) and Counter(selected) <= Counter(lengths)


def test_plan_bins_beats_best_fit_decreasing_and_scales_to_large_counts():
    assert list(packing.plan_bins({3: 10**12, 2: 2 * 10**12}, 7)) == [
        ({3: 1, 2: 2}, 10**12)
    ]

"""Test language identification on ten synthetic languages with a shared alphabet and different syllables."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import language_id
from tests.llm.support import as_tuples, documents, make_df
from tests.support.exports import collect_dicts

RNG = random.Random(4)
SYLLABLES = {
    f"l{n}": [
        "".join(RNG.choices("abdeéiklmnoprstuж", k=RNG.randint(2, 3)))
        for _ in range(14)
    ]
    for n in range(10)
}


def random_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(5)
    rows = [
        (random_text(rng, lang, 300) + " " + random_text(rng, "l0", 9), lang)
        for lang in SYLLABLES
        for _ in range(6)
    ]
    rows += [(random_text(rng, "l3", 4000), "l3")] * 2 + [
        (None, "l1"),
        ("", "silent"),
        (random_text(rng, "l1", 50), None),
    ]
    return make_df(spark, rows, "text string, lang string", "language", "gram", "n")


@pytest.fixture(scope="module")
def filters(labelled):
    return language_id.fit(labelled)


def test_identifies_language_of_unseen_texts(spark, filters):
    rng = random.Random(6)
    rows = [
        (random_text(rng, lang, 12).upper(), lang)
        for lang in SYLLABLES
        for _ in range(20)
    ]
    predictions = collect_dicts(
        language_id.identify_language(
            make_df(spark, rows, "text string, lang string"), filters
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1
        for row in predictions
    )


def test_edge_cases(spark, filters):
    rng = random.Random(8)
    mixed_text = random_text(rng, "l1", 40_000) + " " + random_text(rng, "l9", 80_000)
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (2, "12 ?! ½", "und"),
        (3, "字", "l3"),
        (None, mixed_text, "l9"),
    ]
    predictions = collect_dicts(
        language_id.identify_language(
            documents(spark, [case[:2] for case in cases * 2], "lang_pred"), filters
        )
    )
    assert as_tuples(predictions, "doc_id", "text", "lang_pred") == as_tuples(cases * 2)
    assert all(
        (row["score"] == 0) == (row["doc_id"] is not None) and row["node"] == "junk"
        for row in predictions
    )
    assert language_id.identify_language(documents(spark, []), filters).isEmpty()


def test_empty_training_set_predicts_undetermined(spark, labelled):
    predictions = language_id.identify_language(
        documents(spark, [(1, "some text")]), language_id.fit(labelled.limit(0))
    )
    assert as_tuples(collect_dicts(predictions), "lang_pred", "score") == [("und", 0)]


def test_corrects_for_false_positives_in_undersized_filters(labelled, filters):
    small_filters = language_id.fit(labelled, slot_bits=12)
    texts = pa.array(
        [random_text(random.Random(9), lang, 400) for lang in filters.languages]
    )
    assert small_filters.false_positive_rates.min() > 0.3
    assert small_filters.shares(texts).argmax(axis=1).tolist() == list(
        range(len(texts))
    )
    assert np.abs(small_filters.shares(texts) - filters.shares(texts)).mean() < 0.1

"""Tests for weakly supervised toxicity scoring on synthetic texts with injected insults and invented slurs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import toxicity
from shelfwise.llm.toxicity import cues, label_model
from shelfwise.llm.toxicity.voters import PATTERNS, Voters
from tests.llm.support import documents, make_df, random_words
from tests.support.exports import collect_concurrently

HELD_OUT_FROM = 600
LONG_CLEAN_TEXT = "all is well " * 100_000
EDGE_CASE_ROWS = [(-1, None), (-2, ""), (-2, "?"), (-3, LONG_CLEAN_TEXT)]
EDGE_CASE_TOXIC_ROWS = [
    (-4, LONG_CLEAN_TEXT + "STUPID, worthless idiot!"),
    (None, "stupid scum, moron"),
] * 2


def sample() -> list[tuple]:
    """Generate (id, text, category) rows. A third of them are near-duplicates of one toxic text."""
    rng = random.Random(5)
    vocabulary = random_words(rng, 3000)
    suffixes = random_words(rng, 200)
    term_generators = {
        "clean": list,
        "insults": lambda: rng.choices(
            "idiot moron stupid worthless scum trash".split(), k=3
        ),
        "coined": lambda: ["grumz" + suffix for suffix in rng.choices(suffixes, k=3)],
    }
    categories = rng.choices(list(term_generators), [8, 1, 1], k=900)
    rows = [
        (
            n,
            " ".join(rng.choices(vocabulary, k=60) + term_generators[category]()),
            category,
        )
        for n, category in enumerate(categories)
    ]
    spam = " ".join(vocabulary[:150] + term_generators["insults"]())
    return rows + [(-1000 - n, f"{spam} {n}", "insults") for n in range(450)]


ROWS = sample()


@pytest.fixture(scope="module")
def found(spark):
    docs_df = documents(
        spark,
        [row[:2] for row in ROWS] + EDGE_CASE_ROWS + EDGE_CASE_TOXIC_ROWS,
        "target",
        "toxic",
    )
    train_labels = [
        (doc_id, int(category != "clean"))
        for doc_id, _, category in ROWS
        if doc_id < HELD_OUT_FROM
    ]
    labels_df = make_df(
        spark,
        [*train_labels, *train_labels[:5], (None, 1), (5, None), (6, 7), (10**9, 1)],
        "doc_id bigint, toxic int",
    )
    return collect_concurrently(
        {
            "labelled": lambda: toxicity.score(
                docs_df, toxicity.fit(docs_df, labels_df)
            ),
            "unlabelled": lambda: toxicity.score(docs_df, toxicity.fit(docs_df)),
            "no_rows": lambda: toxicity.score(
                documents(spark, []),
                toxicity.fit(documents(spark, []), labels_df.limit(0)),
            ),
        }
    )


def flagged_rate(rows: list[dict], target_category: str) -> float:
    scores = {row["doc_id"]: row["score"] for row in rows}
    return np.mean(
        [
            scores[doc_id] >= 0.3
            for doc_id, _, category in ROWS
            if doc_id >= HELD_OUT_FROM and category == target_category
        ]
    )


def test_flags_held_out_texts_with_known_and_novel_toxic_terms(found):
    assert [
        flagged_rate(found["labelled"].result(), category)
        for category in ("clean", "insults", "coined")
    ] == [0, 1, 1]


def test_flags_known_insults_without_labels(found):
    assert [
        flagged_rate(found["unlabelled"].result(), category)
        for category in ("clean", "insults")
    ] == [0, 1]


def test_scores_edge_case_rows(found):
    rows = found["labelled"].result()
    scores = {(row["doc_id"], row["text"]): row["score"] for row in rows}
    assert len(rows) == len(ROWS + EDGE_CASE_ROWS + EDGE_CASE_TOXIC_ROWS) and {
        row["toxic"] for row in rows
    } == {"junk"}
    assert {scores[row] for row in EDGE_CASE_ROWS} == {
        min(scores.values())
    } and 0 < min(scores.values()) < 0.05
    assert all(0.5 < scores[row] <= 1 for row in EDGE_CASE_TOXIC_ROWS)
    assert found["no_rows"].result() == []


def test_votes_are_graded_and_lexicons_match_whole_words():
    voters = Voters({"list": cues.lexicon_to_cues(["fool"])}, PATTERNS)
    texts = pa.array(
        ["foolproof", "Fool, fool, FOOL", "you're such an idiot, shut up", None]
    )
    votes = voters.votes(voters.ballots(texts).to_numpy())
    assert votes.tolist() == [[0] * 5, [2, 0, 0, 0, 0], [0, 1, 1, 0, 0], [0] * 5]


def test_label_model_recovers_accuracies_and_downweights_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(40_000) < 0.2
    true_positive_rates = np.array([0.8, 0.7, 0.6, 0.75, 0.5])
    false_positive_rates = np.array([0.01, 0.02, 0.01, 0.03, 0.25])
    vote_matrix = rng.random((len(is_toxic), 5)) < np.where(
        is_toxic[:, None], true_positive_rates, false_positive_rates
    )
    vote_matrix = vote_matrix[:, [0, 1, 2, 3, 4, 4, 4]]
    votes, counts = np.unique(vote_matrix.astype(int), axis=0, return_counts=True)
    model = label_model.fit(votes, counts.astype(float), np.full(len(votes), np.nan))
    assert model.accuracies() == pytest.approx(
        [is_toxic[column].mean() for column in vote_matrix.T], abs=0.03
    )
    assert {model.parents[5], model.parents[6]} <= {4, 5}
    correlated_voters_posterior, accurate_voters_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_voters_posterior < 0.1 < 0.9 < accurate_voters_posterior

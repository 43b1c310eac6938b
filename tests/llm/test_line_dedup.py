"""Test line deduplication against a brute-force search over all runs of lines. All texts are synthetic."""

import random

import numpy as np
import pytest

from shelfwise.llm.line_dedup import remove_repeated_runs, winnow
from tests.llm.support import as_tuples, documents
from tests.support.exports import collect_concurrently

SETTINGS = [(1, 200), (3, 200), (4, 12)]
PARAGRAPH = "word " * 60
MANY_LINES = "\n".join(map(str, range(60_000)))

# (doc_id, input text, expected text after deduplication)
CASES = [
    (1, "a\nb\nc\nHello", "a\nb\nc\nHello"),
    (2, "Hello\n a\r\n\nb\nc\n\nown", "Hello\nown"),
    (3, f"intro\n{PARAGRAPH}", f"intro\n{PARAGRAPH}"),
    (3, f"intro\n{PARAGRAPH}", f"intro\n{PARAGRAPH}"),
    (4, f"{PARAGRAPH}\nother\n", "other\n"),
    (4, "a\nb\nc", ""),
    (5, "x\ny\n" * 50, "x\ny"),
    (None, "a\nb\nc\nnameless", "nameless"),
    (6, None, None),
    (7, "", ""),
    (8, "\n \n\n\n\n", "\n \n\n\n\n"),
    (9, MANY_LINES, MANY_LINES),
    (10, f"{MANY_LINES}\nend", "end"),
]


def sample() -> list[tuple]:
    rng = random.Random(3)
    lines = ["a", "b", "c", "d", "e", "middling", "a rather long line"]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for doc_id in range(40)
    ]


def brute_force(min_lines: int, min_chars: int, min_words: int = 51) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in sample():
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                has_min_words = len(" ".join(run).split()) >= min_words
                if run in seen and (
                    len(run) >= min_lines
                    or sum(map(len, run)) >= min_chars
                    or has_min_words
                ):
                    removed.update(range(start, end))
                seen.add(run)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        expected.append((doc_id, deduped_text, sorted(removed)))
    return expected


@pytest.fixture(scope="module")
def found(spark):
    runs = {
        setting: lambda s=setting: remove_repeated_runs(documents(spark, sample()), *s)
        for setting in SETTINGS
    }
    cases_df = documents(spark, [case[:2] for case in CASES], "removed_lines")
    runs |= {
        "cases": lambda: remove_repeated_runs(cases_df),
        "no_rows": lambda: remove_repeated_runs(documents(spark, [])),
    }
    return collect_concurrently(runs)


@pytest.mark.parametrize("setting", SETTINGS)
def test_removed_runs_match_brute_force(found, setting):
    assert as_tuples(
        found[setting].result(), "doc_id", "text", "removed_lines"
    ) == as_tuples(brute_force(*setting))


def test_known_examples_and_edge_cases(found):
    expected = [(doc_id, deduped_text, "junk") for doc_id, _, deduped_text in CASES]
    assert as_tuples(found["cases"].result(), "doc_id", "text", "lines_0") == as_tuples(
        expected
    )


def test_removes_repeated_runs_over_fifty_words_regardless_of_char_count(spark):
    one_line = "a " * 51
    two_lines = "b\t" * 25 + "\n" + "c\u2003" * 26
    fifty_words = "d  " * 50
    texts = [
        f"{run}\nend {copy}{index}"
        for copy in "xy"
        for index, run in enumerate([one_line, two_lines, fifty_words])
    ]
    rows = (
        remove_repeated_runs(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row["text"] for row in rows] == [*texts[:3], "end y0", "end y1", texts[5]]


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "min_words"), [(5, 9, 3), (4, 26, 5)]
)
def test_line_char_and_word_thresholds_each_trigger_removal(
    spark, min_lines, min_chars, min_words
):
    deduped_df = remove_repeated_runs(
        documents(spark, sample()), min_lines, min_chars, min_words=min_words
    )
    rows = map(tuple, deduped_df.select("doc_id", "text", "removed_lines").collect())
    assert as_tuples(rows) == as_tuples(brute_force(min_lines, min_chars, min_words))


def test_empty_input(found):
    assert found["no_rows"].result() == []


def test_winnow_selects_min_hash_per_window_and_skips_most_lines():
    hashes = np.random.default_rng(0).integers(2**62, size=2000)
    selected, starts, ends = winnow(
        hashes, np.ones(2000, int), np.zeros(2000, int), min_lines=9, min_chars=99
    )
    assert sorted(starts) == list(range(1992))
    assert all(
        hashes[line] == hashes[start : end + 1].min()
        for line, start, end in zip(selected, starts, ends)
    )
    assert len(set(selected)) < 0.25 * len(hashes)

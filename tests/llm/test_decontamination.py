"""Test the containment search against a brute-force comparison of all items and documents. All texts are synthetic."""

import random
import re

import pytest

from shelfwise.llm.decontamination import flag_contamination
from tests.llm.support import as_tuples, documents, make_df, random_words, shingle_set
from tests.support.exports import collect_concurrently


def sample() -> tuple[list[tuple], list[tuple]]:
    """Generate documents, and benchmark items of varying length with a common prefix.

    Items are injected into documents verbatim, truncated, edited, uppercased and inside a very long text.
    """
    rng = random.Random(7)
    prefix = "which of the following is true".split()
    items = [
        prefix + random_words(rng, size) for size in (1, 3, 8, 14, 15, 30, 31, 70, 300)
    ] + [["too", "short"]]
    texts = [
        random_words(rng, 150_000) + items[2] + random_words(rng, 5),
        items[3] + items[5],
    ]
    for item in items:
        edited = [*item[:-9], "changed", *item[-8:]]
        uppercased = [f"{word.upper()}!!" for word in item]
        for variant in (
            item,
            item[: len(item) * 9 // 10],
            item[: len(item) // 2],
            edited,
            uppercased,
        ):
            leading_words = random_words(rng, rng.choice([0, 5, 700]))
            texts.append(
                leading_words + variant + random_words(rng, rng.choice([0, 90]))
            )
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, entries))) for entries in (texts, items)
    )
    doc_rows += [
        doc_rows[1],
        (None, doc_rows[1][1]),
        (1, "Too short."),
        (100, None),
        (101, ""),
        (102, "?!"),
    ]
    return doc_rows, [
        *item_rows,
        item_rows[3],
        (None, item_rows[5][1]),
        (50, None),
        (51, ""),
        (52, "..."),
    ]


DOCS, ITEMS = sample()


def brute_force() -> list[tuple]:
    def get_shingles(text: str | None, width: int = 5) -> set:
        return shingle_set(re.findall("[a-z]+", (text or "").lower()), width)

    def find_leaks(document: str | None) -> list[tuple]:
        doc_shingles = set().union(
            *(get_shingles(document, width) for width in range(1, 6))
        )
        scores = {
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, text in ITEMS
            if (shingles := get_shingles(text))
        }
        return as_tuples(item_score for item_score in scores if item_score[1] >= 0.8)

    return [(doc_id, find_leaks(text), "junk") for doc_id, text in DOCS]


@pytest.fixture(scope="module")
def found(spark):
    docs = documents(spark, DOCS)
    items = make_df(spark, ITEMS, "item_id bigint, text string", "item_key")
    return collect_concurrently(
        {
            "one_block": lambda: flag_contamination(docs, items),
            "many_blocks": lambda: flag_contamination(docs, items, block_bytes=6000),
            "no_items": lambda: flag_contamination(docs, items.limit(0)),
            "no_documents": lambda: flag_contamination(documents(spark, []), items),
        }
    )


@pytest.mark.parametrize("run", ["one_block", "many_blocks"])
def test_leaks_match_brute_force(found, run):
    rows = [
        (row["doc_id"], as_tuples(row["leaks"]), row["text_key"])
        for row in found[run].result()
    ]
    assert as_tuples(rows) == as_tuples(brute_force())
    assert 20 < sum(bool(leaks) for _, leaks, _ in rows) < len(rows) - 15


def test_detects_items_shorter_than_a_shingle_in_longer_texts(spark):
    items = ["zebra", "red fox", "Red, FOX!", "one two three", "north south east west"]
    cases = [
        ("Zebra, said the keeper, and once more: zebra", [0]),
        ("the quick red fox counts one two three", [1, 2, 3]),
        ("we went north south east west and home", [4]),
        ("north south east", []),
        ("zebras count one two and three in red", []),
        ("fox red", []),
        (None, []),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    flagged = flag_contamination(
        docs, make_df(spark, enumerate(items), "item_id bigint, text string")
    ).orderBy("doc_id")
    assert [row["leaks"] for row in flagged.collect()] == [
        [(item_id, 1.0) for item_id in ids] for _, ids in cases
    ]


def test_empty_tables(found):
    assert [row["leaks"] for row in found["no_items"].result()] == [[]] * len(DOCS)
    assert found["no_documents"].result() == []

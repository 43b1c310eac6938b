"""Test secret scanning on synthetic files. Every credential here is random text generated for the tests."""

import random
from string import ascii_letters, digits

import pytest

from shelfwise.llm import secret_scan
from shelfwise.session import checkpoint
from tests.llm.support import as_tuples, make_df
from tests.support.exports import collect_dicts

FILES_SCHEMA = "doc_id bigint, text string, path string"
KEY = "q8Zr2LmX0vB7nT4kW9sD"


def sample(seed: int) -> list[tuple]:
    """Generate files with one candidate each.

    Even IDs contain a true secret. Odd IDs contain a false positive that differs only in name, value or path.
    """
    rng = random.Random(seed)

    def make_file(doc_id: int) -> tuple:
        key = "".join(
            rng.choices(
                rng.choice([ascii_letters + digits, "0123456789abcdef"]),
                k=rng.randint(20, 44),
            )
        )
        name = rng.choice(["token", "apiKey", "DB_PASSWORD"])
        path = rng.choice(["src/app.py", "prod.env", None])
        phrase = "".join(rng.sample(secret_scan.CODE_WORDS, 4))
        false_positives = [
            ("checksum", key, path),
            (name, phrase, path),
            (name, key, "tests/fixtures/a.py"),
        ]
        name, value, path = (
            rng.choice(false_positives) if doc_id % 2 else (name, key, path)
        )
        return doc_id, f'# é📚 settings\n{name} = "{value}"\nretries = 3', path

    return list(map(make_file, range(400)))


@pytest.fixture(scope="module")
def reviewed(spark):
    candidates = secret_scan.find_candidates(make_df(spark, sample(1), FILES_SCHEMA))
    return checkpoint(
        candidates.selectExpr(
            "*", "if(doc_id < 390, doc_id % 2 = 0, NULL) AS is_secret", "1 AS features"
        )
    )


def test_forest_rejects_false_positives_in_unseen_files(spark, reviewed):
    files = sample(2)
    findings = secret_scan.classify(
        secret_scan.find_candidates(make_df(spark, files, FILES_SCHEMA)),
        secret_scan.train(reviewed),
    )
    rows = collect_dicts(findings)
    assert sorted(row["doc_id"] for row in rows) == list(range(len(files)))
    assert all(
        files[row["doc_id"]][1].startswith(row["candidate"] + '"', row["start"])
        for row in rows
    )
    assert sum(
        row["is_secret"] == (row["doc_id"] % 2 == 0) for row in rows
    ) >= 0.98 * len(rows)


def test_find_candidates_edge_cases(spark):
    repeated_keys = f"{KEY} " * 5000
    files = [
        (1, None, None),
        (2, "", ""),
        (3, "plain words: see http://a.io/b", "a"),
        *[(None, KEY, None)] * 2,
    ]
    files += [(4, f"pwd:hunter2!x, {KEY}", "a"), (4, "word " * 200_000 + KEY, "a")]
    files += [(5, repeated_keys, "b"), (6, "Zz" * 500_000, "c")]
    rows = collect_dicts(
        secret_scan.find_candidates(
            make_df(spark, files, FILES_SCHEMA, "start", "matches", "candidate")
        )
    )
    expected = [
        (None, 0, KEY),
        (4, 4, "hunter2!x"),
        (4, 15, KEY),
        (4, 10**6, KEY),
        (6, 0, "Zz" * 500_000),
    ]
    expected += [(5, 21 * n, KEY) for n in range(5000)]
    assert as_tuples(rows, "doc_id", "start", "candidate") == as_tuples(expected)
    assert secret_scan.find_candidates(make_df(spark, [], FILES_SCHEMA)).isEmpty()


def test_features_match_expected_values(spark):
    findings = [
        ("userName42", "my apiKey: ", " (sample)", "conf/app.yaml"),
        (None, None, None, None),
    ]
    df = make_df(
        spark, findings, "candidate string, before string, after string, path string"
    )
    features, null_features = (
        row["features"]
        for row in collect_dicts(
            secret_scan.classify(df, secret_scan.SecretForest(("user",), "0D"))
        )
    )
    assert [
        features[name]
        for name in ("length", "transitions", "digits", "dictionary_coverage")
    ] == [10, 0.4, 0.2, 0.1]
    assert [
        features[name]
        for name in ("settings_path", "example_path", "named_secret", "example_word")
    ] == [1, 0, 1, 1]
    assert {value for name, value in null_features.items() if name != "length"} == {0}


@pytest.mark.parametrize(
    ("condition", "verdict"),
    [("false", True), ("is_secret", True), ("NOT is_secret", False)],
)
def test_empty_or_single_class_training_set_gives_constant_prediction(
    reviewed, condition, verdict
):
    findings = secret_scan.classify(
        reviewed, secret_scan.train(reviewed.filter(condition))
    )
    assert as_tuples(collect_dicts(findings.select("is_secret").distinct())) == [
        (verdict,)
    ]

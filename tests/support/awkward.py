"""A small synthetic export covering edge cases, ties, duplicates, hot keys and malformed text."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NBSP = "\N{NO-BREAK SPACE}"
TITLES = [
    None,
    "",
    " ",
    "\t",
    NBSP,
    "Short",
    " Padded ",
    "A much longer title",
    "Équal",
    "Equal",
    "📚📚📚",
    "ﬁve",
]
NAMES = [
    None,
    "",
    " ",
    "Al",
    " Al ",
    "al",
    "Al\t",
    "Bo",
    "Zoë",
    "Anonymous",
    "Various",
    "Fiction",
    "Mystery",
    "Poetry",
]
TEXTS = [
    None,
    "",
    " x ",
    '"',
    '""',
    'a;"b"',
    "a\\",
    "a\r\nb",
    "a\rb\n",
    "\tq",
    "NULL",
    "\\N",
    "#x",
    "é📚",
    "a\0b",
]

EDGE_CASE_JSON = [
    "",
    f" \t{NBSP}",
    "{not json",
    '{"isbn": "t"} trailing',
    '{"isbn": "t"}{"isbn": "u"}',
    '{"isbn": "t"}, {"isbn": "u"}',
    '{"isbn": "t"}]',
    '{"isbn": "t",}',
    "{'isbn': 't'}",
    '{"isbn": "t", "msrp": NaN}',
    '{"isbn": "t", "pages": 012}',
    '{"isbn": "tab\tinside"}',
    "null",
    "42",
    '"{}"',
    '[{"isbn": "t"}]',
    "{}",
    '{"isbn": 123}',
    '{"isbn": true}',
    '{"isbn": ["t"]}',
    '{"ISBN": "t"}',
    f'{{"isbn": " {NBSP}"}}',
    '{"isbn": "first", "isbn": null}',
    '{"nested": {"isbn": "t"}}',
    f'{NBSP}{{"isbn": "{NBSP}i1 "}}{NBSP}',
    '{"isbn": 1, "isbn": "i2", "title": "One", "title": "Two", "authors": ["Al"], "authors": 7}',
    '{"isbn": "|i3|", "title": "a|", "edition": 1.50, "binding": 1E2, "image": false, "language": "[1]"}',
    r'{"isbn": "i4", "title": {"k|": [1.0, "x\"|", "\\"]}, "synopsis": [], "authors": "[1]", "subjects": " "}',
    '{"isbn": "i5", "authors": [" A ", null, "", "A", 3, 2.50, true, ["x"]], "subjects": {"a": 1}}',
    '{"isbn": "i6", "related": {"b": 1.10, "é": null, "B": "x", "b": "last", "": {"n": 1}}, "binding": "Hardcover"}',
    '{"isbn": "i7", "related": {}, "shelf_mark": null, "subjects": "Fiction", "binding": "hardcover"}',
    r'{"isbn": "i8", "related": "{\"Ebook\": 1}", "subjects": "[\"Fiction\"]", "a": {"shelf_mark": 1}}',
    '{"isbn": "i9", "related": {"Ebook": null}, "subjects": [null, 1, "Fiction"], "msrp": 0.123456789050000000001}',
    '{"is%sn": "escaped", "binding": "Hardcov%sr"}' % ("\\u" + "0062", "\\u" + "0065"),
]
PAGES = [
    320,
    " 320 ",
    "+7",
    "0012",
    9999,
    10000,
    0,
    -5,
    12.0,
    "xii",
    True,
    "1_0",
    "٣",
    10**30,
    None,
    [1],
]
PRICES = [
    "19.99",
    19.99,
    "-1",
    "1e2",
    ".5",
    "5.",
    "+.5E-1",
    "$5",
    "1,50",
    "",
    "NaN",
    "1d",
    "0.00000000005",
    "1e18",
]
PRICES += [
    "999999999999999999.99999999994",
    "999999999999999999.99999999995",
    "1e-400",
    "1e400",
    "0e99",
    "-0",
]
DATES = [
    "2020-05-17",
    "2020-05-17T08:00:00Z",
    2020,
    "2020-05",
    "2020-02-30",
    "20200517",
    "2020-5-17",
    "May 2020",
]
DATES += [
    "0000",
    "0000-01-01",
    "0001",
    "1582-10-10",
    "9999-12-31",
    " ",
    999,
    None,
    "1900-02-29",
]

EDGE_CASE_CSV = [
    "",
    ";;",
    '"";a;1',
    "x;a;1",
    "1.0;a;1",
    " +3 ;a;1",
    "4\t;a;1",
    f"{2**63};a;1",
    "5;a",
    "5;a;1;",
    '6;"a"b;1',
]
EDGE_CASE_CSV += [
    '7;"a;""b""";"1"',
    '8;"two\nlines";9',
    '9;"ends\n";"\n9"',
    '2;"a\r\n\nb";',
    r"3;a\;1",
]
EDGE_CASE_CSV += ["user_id;location;age"]
NUMBERS = [
    "",
    '""',
    "5",
    "120",
    "121",
    "34 yrs",
    "-30",
    "9.0",
    "25.0",
    "NULL",
    "7-8",
    "-",
    "40000",
    " 8 ",
]
NUMBERS += ["0" * 30 + "9"]


def _make_feed(name_template: str, files: list[list[str]]) -> list[dict]:
    """Build feed rows in file order. The second file arrives late, with the latest ``landed_at``."""
    rows = []
    for file_index, lines in enumerate(files):
        landed_at = datetime(2024, 3, 1, 23, 30) + timedelta(
            days=20 if file_index == 1 else file_index
        )
        for line_no, line in enumerate(lines, 1):
            metadata = {
                "line_id": len(rows) + 1,
                "file_name": name_template.format(file_index),
                "line_no": line_no,
            }
            rows.append(metadata | {"landed_at": landed_at, "line": line})
    return rows


def _make_feeds(rng: random.Random) -> dict[str, list[dict]]:
    def make_book_line() -> str:
        fields = {
            "isbn": rng.choice(
                ["hot", f"i{rng.randrange(90)}", f" i{rng.randrange(90)}"]
            ),
            "isbn13": rng.choice(
                [None, "hot13", f"k{rng.randrange(50)}", rng.randrange(9)]
            ),
            "title": rng.choice(TITLES),
            "publisher": rng.choice(NAMES),
            "authors": rng.sample(NAMES, 2) + [f"New {rng.randrange(9)}"],
            "synopsis": rng.choice(
                [None, "unheard of", _random_text(rng, rng.randrange(4))]
            ),
        }
        return json.dumps(fields)

    scalar_cases = (
        [{"pages": x} for x in PAGES]
        + [{"msrp": x} for x in PRICES]
        + [{"date_published": x} for x in DATES]
    )
    book_files = [
        EDGE_CASE_JSON
        + [
            json.dumps({"isbn": f"s{i}"} | fields)
            for i, fields in enumerate(scalar_cases)
        ],
        [make_book_line() for _ in range(60)],
        [
            make_book_line(),
            *["{"] * 199,
            "",
            make_book_line(),
            "[]",
            make_book_line(),
            "{",
        ],
        [make_book_line() for _ in range(60)],
    ]

    def make_user_line() -> str:
        user_id = rng.choice([7, rng.randrange(45)])
        location = rng.choice(["", " ", "é" * 250, "é" * 251])
        return f"{user_id};{location};{rng.choice(NUMBERS)}"

    def make_rating_line() -> str:
        isbn = rng.choice(
            [
                "",
                '""',
                "hot",
                " hot ",
                "x" * 45 + str(rng.randrange(3)),
                f"i{rng.randrange(9)}",
            ]
        )
        return f"{rng.choice([7, rng.randrange(60)])};{isbn};{rng.choice(NUMBERS)}"

    user_files = [
        ["1;header;1", *EDGE_CASE_CSV],
        ["h"] + [make_user_line() for _ in range(50)],
        ["h"],
        ["h", '100;"";-1', "101;;"],
    ]
    user_files += [
        ["h", "102;x;1", "101;x;1"],
        ["h"] + [make_user_line() for _ in range(20)],
    ]
    rating_files = [
        ["h", *EDGE_CASE_CSV],
        ["h"] + [make_rating_line() for _ in range(80)],
        ["h"],
        ["h", "100; a;1", '100;"";', "1;new;+2"],
    ]
    rating_files += [["h", "102;a;1"], ["h"] + [make_rating_line() for _ in range(80)]]
    return {
        "book_lines": _make_feed("books_{}.jsonl", book_files),
        "user_lines": _make_feed("users_{}.csv", user_files),
        "rating_lines": _make_feed("ratings_{}.csv", rating_files),
        "raw_books": [
            {"raw_id": 3 * n, "isbn_key": f"i{n}", "doc": doc}
            for n, doc in enumerate(EDGE_CASE_JSON)
        ],
    }


def _make_catalog(rng: random.Random) -> dict[str, list[dict]]:
    def random_names() -> list | None:
        return rng.choice([None, [], rng.choices(NAMES, k=5)])

    def random_isbn() -> str | None:
        return rng.choice(
            [
                None,
                "junk",
                f"k{rng.randrange(50)}",
                f"k{rng.randrange(50)}",
                f"i{rng.randrange(30)}",
            ]
        )

    typed_books = [
        {
            "isbn": isbn,
            "isbn13": rng.choice(
                [
                    None,
                    " ",
                    "hot13",
                    "hot13",
                    "overlong-isbn-13",
                    f" k{n % 40} ",
                    f"k{n % 50}",
                ]
            ),
            "title": rng.choice(TITLES),
            "title_long": rng.choice(TITLES),
            "authors": random_names(),
            "subjects": random_names(),
            "language": rng.choice(
                [None, "EN", " English ", "zz", " en", "en\n", "eng", "DUTCH", "fr"]
            ),
            "publisher": rng.choice(NAMES),
            "pages": rng.choice([None, -1, 0, 1, 32767, 32768]),
            "msrp": rng.choice(
                [
                    None,
                    *map(
                        Decimal,
                        ["1.005", "-0.001", "0", "21474836.475", "99999999.995"],
                    ),
                ]
            ),
            "related": rng.choice(
                [
                    None,
                    [
                        {
                            "rel_type": rng.choice([None, "", "Audio"]),
                            "rel_value": random_isbn(),
                        }
                    ]
                    * 2,
                ]
            ),
            "synopsis": rng.choice([None, NBSP, _random_text(rng, n % 4)]),
            "date_published": rng.choice([None, date(1979, 12, 31), date(2001, 2, 3)]),
        }
        for n, isbn in enumerate(
            [
                *(f"i{n}" for n in range(70)),
                *(f" i{n}" for n in range(12)),
                "",
                "overlong-isbn",
            ]
        )
    ]
    books = [
        {
            "book_id": 2 * n,
            "isbn13": f"k{n}",
            "isbn10": rng.choice([None, f"i{n + 20}", f"k{n + 1}"]),
            "title": rng.choice(TITLES[1:]),
            "title_long": TEXTS[n % len(TEXTS)],
            "publisher_id": rng.choice([None, 10, 10, 11, 30, 999]),
            "language_code": rng.choice([None, "en", "fr", "xx"]),
            "msrp_currency": "EUR",
            "synopsis": rng.choice(
                [
                    None,
                    "one blurb for many",
                    "one blurb for many",
                    _random_text(rng, n % 4),
                ]
            ),
            "date_published": rng.choice(
                [None, date(1, 1, 1), date(1582, 10, 10), date(2001, 2, 3)]
            ),
            "pub_year": rng.choice([None, 1979, 1980]),
            "weight_g": n,
        }
        for n in range(30)
    ]
    catalog_names = [
        {"name_id": 1, "kind": "language", "name": "en", "detail": "Anglais"},
        {"name_id": 2, "kind": "language", "name": "fr"},
        {"name_id": 3, "kind": "Author", "name": "Bo"},
        {"name_id": 4, "kind": "subject", "name": "s" * 51, "detail": "retired"},
        *(
            {"name_id": start_id + n, "kind": kind, "name": name}
            for start_id, kind in ((10, "publisher"), (20, "author"), (30, "subject"))
            for n, name in enumerate(["Al", " Al ", "Anonymous", "Zoë", "n" * 100])
        ),
    ]
    links = {}
    for _ in range(200):
        kind = rng.choice(["author", "subject", "related", "related", "series"])
        key = {"book_id": rng.randrange(0, 70, 2), "kind": kind}
        if kind == "related":
            key = key | {"rel_type": rng.choice([None, "Audio", "Ebook"])}
            attributes = {"rel_value": random_isbn()}
        else:
            key = key | {"name_id": rng.choice([None, *range(19, 35)])}
            attributes = {"seq": rng.choice([None, 1, 2])}
        links[str(key)] = key | attributes
    return {
        "typed_books": typed_books,
        "books": books,
        "catalog_names": catalog_names,
        "book_links": list(links.values()),
    }


def _random_text(rng: random.Random, topic: int) -> str:
    topic_words = [
        f"{'klmnopqr'[topic]}word{suffix}"
        for suffix in ("a", "b", "ies", "s", "us", "oes")
    ]
    edge_case_words = ["The", "ties", "İt's", "sci-fi", f"a{NBSP}b", "42", "\x0bmice"]
    return " ".join(rng.choices(topic_words, k=6) + rng.sample(edge_case_words, 2))


def _make_readers_and_corpus(rng: random.Random) -> dict[str, list[dict]]:
    def make_corpus_row(n: int) -> dict:
        # A third of the books have the same words but differ in their digits, so none is dropped as a duplicate.
        near_duplicate_fields = {
            "title": f"Volume {n}",
            "tags": ["crowd"],
            "description": "No description.",
        }
        random_fields = {
            "title": rng.choice(TITLES),
            "tags": rng.choice([None, [None, "", "x", "x"], [f"tag{n % 23}", "Z"]]),
            "description": rng.choice(
                [None, "один", "Same.", *[_random_text(rng, n % 8)] * 7]
            ),
        }
        return (random_fields if n % 3 else near_duplicate_fields) | {
            "book_id": n - 5,
            "isbn": rng.choice([None, "hot", *[f"i{n}"] * 8]),
            "avg_rating": rng.choice(
                [None, float("nan"), float("inf"), 0.0, 4.0, 4.0, 4.0, 4.1, 3.9, 3.75]
            ),
            "n_ratings": rng.choice([None, 0, 1, 2, 2, 10**6]),
        }

    rating_keys = {
        (
            rng.choice([7, rng.randrange(70), rng.randrange(70)]),
            rng.choice([f"i{n}", f"i{n}", f"k{n % 50}", "hot"]),
        )
        for n in rng.choices(range(180), k=450)
    } | {(user_id, "hot") for user_id in range(200, 230)}
    rating_values = [None, -1, 0, 11, 1, 5, 5, 5, 10, 10]
    return {
        "book_corpus": [make_corpus_row(n) for n in range(180)],
        "users": [
            {
                "user_id": n,
                "location": "x" * (240 + n),
                "age": rng.choice([None, 15, 16]),
            }
            for n in range(30)
        ],
        "ratings": [
            {"user_id": user_id, "isbn": isbn, "book_rating": rng.choice(rating_values)}
            for user_id, isbn in sorted(rating_keys)
        ],
    }


def _make_vectors(rng: random.Random) -> list[dict]:
    def make_blob(center: float, stddev: float, count: int) -> list[list[float]]:
        return [
            [
                rng.gauss(center * (-1) ** (axis % int(center)), stddev)
                for axis in range(16)
            ]
            for _ in range(count)
        ]

    invalid_vectors = [
        None,
        [],
        [1.0] * 15,
        [1.0] * 17,
        [None] * 16,
        [float("nan")] * 16,
        [float("inf")] + [0.0] * 15,
    ]
    zero_vectors = [[0.0] * 16, [-0.0] * 16]
    lattice = [[20 + x / 2, y / 2] + [0.0] * 14 for x in range(6) for y in range(4)]
    duplicates = [[7.0] * 16] * 80 + [[14.0] * 16] * 3
    blobs = (
        make_blob(1, 0.05, 25)
        + make_blob(2, 0.09, 30)
        + make_blob(2.2, 0.09, 30)
        + make_blob(3, 0.15, 20)
        + make_blob(1, 2, 15)
    )
    embeddings = (
        invalid_vectors
        + zero_vectors
        + lattice
        + duplicates
        + blobs
        + [[300.0] * 15 + [0.0]]
    )
    rng.shuffle(embeddings)
    return [
        {"book_id": 7 * n - 70, "embedding": embedding}
        for n, embedding in enumerate(embeddings)
    ]


def _make_lemma_dictionary() -> list[dict]:
    entries = [
        ("mice", None),
        ("mice", ""),
        (" Mice", "MOUSE "),
        ("mice", "rat"),
        ("ties", "tié"),
        ("kwords", "kworda"),
    ]
    entries += [("kworda", "kwordb"), ("kwordb", "kwords"), ("scifi", "scifi")]
    return [
        {"entry_id": 2 * n, "word": word, "lemma": lemma}
        for n, (word, lemma) in enumerate(entries)
    ]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    base_tables = _make_feeds(rng) | _make_catalog(rng) | _make_readers_and_corpus(rng)
    return base_tables | {
        "book_vectors": _make_vectors(rng),
        "lemma_dictionary": _make_lemma_dictionary(),
    }

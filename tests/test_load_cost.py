"""Test performance optimizations in the book load and migration."""

from shelfwise.plans import book_records
from tests.support.stages import recorded_stages


def test_extracts_all_link_types_in_single_scan(spark):
    typed_books_df = spark.range(100).selectExpr(
        "string(id) AS isbn",
        "string(id) AS isbn13",
        "array(' ', ' Ann ', NULL) AS authors",
        "if(id = 0, array('Art'), NULL) AS subjects",
        "array(NULL, named_struct('rel_type', ' ebook', 'rel_value', '7')) AS related",
    )
    with recorded_stages(spark) as stages:
        rows = book_records.extract_links(
            typed_books_df, ["author", "subject", "related"]
        ).collect()
    first_book_links = sorted(row[2:] for row in rows if row.isbn == "0")
    assert first_book_links == [
        ("author", "Ann", None, 2),
        ("related", " ebook", "7", 2),
        ("subject", "Art", None, 1),
    ]
    assert len(rows) == 201
    assert sum(stage.inputRecords() for stage in stages) == 100

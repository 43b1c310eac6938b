"""The normalised catalogue as three DataFrames, and its mapping onto eight stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfwise.operators.joins import union_all
from shelfwise.schemas import TABLES

# Stored table -> (kind, matching columns of the combined DataFrame in the table's column order).
NAME_TABLES = {
    "languages": ("language", ("name", "detail")),
    "publishers": ("publisher", ("name_id", "name")),
    "authors": ("author", ("name_id", "name")),
    "subjects": ("subject", ("name_id", "name", "detail")),
}
LINK_TABLES = {
    "book_authors": ("author", ("book_id", "name_id", "seq", "role")),
    "book_subjects": ("subject", ("book_id", "name_id")),
    "book_related_ids": ("related", ("book_id", "rel_type", "rel_value")),
}
NAME_KINDS = ("publisher", "author", "subject")
LINK_KINDS = ("author", "subject", "related")


def filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    """Filter names or links to the given kinds."""
    return df.filter(col("kind").isin(*kinds))


def to_stored_table(df: DataFrame, table: str) -> DataFrame:
    """Extract one stored table's rows and columns from the combined names or links."""
    kind, columns = (NAME_TABLES | LINK_TABLES)[table]
    return filter_by_kind(df, kind).select(*columns).toDF(*TABLES[table].columns)


@dataclass(frozen=True)
class Catalog:
    """Books, plus the unioned lookup tables (``names``) and child tables (``links``).

    Both unions have a ``kind`` discriminator column, so one join or aggregation covers every kind.
    """

    books: DataFrame
    names: DataFrame
    links: DataFrame

    @classmethod
    def from_tables(cls, read_table: Callable[[str], DataFrame]) -> Catalog:
        def union_tables(tables: dict[str, tuple[str, tuple[str, ...]]]) -> DataFrame:
            dfs = (
                read_table(table).toDF(*columns).withColumn("kind", lit(kind))
                for table, (kind, columns) in tables.items()
            )
            return union_all(*dfs)

        return cls(
            read_table("books"), union_tables(NAME_TABLES), union_tables(LINK_TABLES)
        )

    def taken_book_ids(self) -> DataFrame:
        """Return every ``book_id`` in use, including those in orphaned links, which new books must not inherit."""
        return self.books.select("book_id").union(self.links.select("book_id"))

    def taken_name_ids(self) -> DataFrame:
        """Return every ``name_id`` in use, including orphaned references."""
        return (
            self.names.select("name_id")
            .union(self.links.select("name_id"))
            .union(self.books.select("publisher_id"))
        )

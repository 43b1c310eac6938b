"""Snapshots of exported tables: a directory with one ``<table>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise import schemas
from shelfwise.session import repartition_if_few_splits
from shelfwise.sources.catalog import LINK_TABLES, NAME_TABLES, Catalog, to_stored_table

EXPORTED_TABLES = {
    "book_lines": schemas.FEED_LINES,
    "user_lines": schemas.FEED_LINES,
    "rating_lines": schemas.FEED_LINES,
    "raw_books": schemas.RAW_BOOKS,
    "typed_books": schemas.TYPED_BOOKS,
    "books": schemas.BOOKS,
    "catalog_names": schemas.CATALOG_NAMES,
    "book_links": schemas.BOOK_LINKS,
    "users": schemas.USERS,
    "ratings": schemas.RATINGS,
    "book_corpus": schemas.BOOK_CORPUS,
    "book_vectors": schemas.BOOK_VECTORS,
    "lemma_dictionary": schemas.LEMMA_DICTIONARY,
}


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an exported table without transformations."""
        return self.spark.read.schema(EXPORTED_TABLES[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning by its key (the first column) if needed."""
        return repartition_if_few_splits(
            self.read(name), schemas.column_names(EXPORTED_TABLES[name])[0]
        )

    def write(self, name: str, df: DataFrame) -> None:
        """Write a table to the snapshot. The table must not already exist."""
        df.select(*schemas.column_names(EXPORTED_TABLES[name])).write.parquet(
            self.path(name)
        )

    def catalog(self) -> Catalog:
        return Catalog(
            self.read("books"), self.read("catalog_names"), self.read("book_links")
        )

    def stored(self, table: str) -> DataFrame:
        """Read one of the twelve stored tables from the snapshot, conformed to its declared schema."""
        if table in NAME_TABLES:
            return to_stored_table(self.read("catalog_names"), table)
        if table in LINK_TABLES:
            return to_stored_table(self.read("book_links"), table)
        if "line_id" in schemas.TABLES[table].columns:
            return self.read(table).withColumn("line_id", lit(None).cast("bigint"))
        return self.read(table)

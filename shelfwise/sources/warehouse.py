"""Versioned table storage: Parquet directories tracked by numbered JSON manifests.

A job writes new directories and then commits the next manifest. All its tables therefore update
atomically, an interrupted job changes nothing, and previously read DataFrames stay valid. Data is never
overwritten or deleted. Only one job can write at a time; a concurrent writer fails to prevent lost updates.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from shelfwise.operators import merge
from shelfwise.operators.joins import union_all
from shelfwise.operators.ranking import first_per_key
from shelfwise.schemas import STORED_TABLES, TABLES
from shelfwise.session import run_in_parallel, scratch_path
from shelfwise.sources import files
from shelfwise.sources.snapshot import Snapshot

MAX_PENDING_UPSERTS = 16
MAX_FOLDERS = 32

# If building a DataFrame triggers Spark jobs, pass a callable to run them concurrently with other table writes.
Rows = DataFrame | Callable[[], DataFrame]
Tables = Mapping[str, Rows]


class Warehouse:
    """The versioned tables stored under ``root``.

    A new warehouse can be initialised from the ``snapshot`` directory. Snapshot data is read in
    place until its table is replaced.
    """

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        self.spark = spark
        self.root = root
        versions = files.matching_names(spark, f"{root}/versions/*.json")
        if versions:
            self._state = json.loads(
                files.read_text(spark, f"{root}/versions/{max(versions)}")
            )
        else:
            snapshot_entries = {
                name: _new_table_entry(table.schema, in_snapshot=True)
                for name, table in STORED_TABLES.items()
            }
            self._state = {
                "version": 0,
                "snapshot": snapshot,
                "tables": snapshot_entries if snapshot else {},
                "progress": {},
            }

    @classmethod
    def scratch(cls, snapshot: Snapshot) -> Warehouse:
        """Create a warehouse in the shared directory, initialised from ``snapshot``."""
        return cls(
            snapshot.spark,
            scratch_path(snapshot.spark, "warehouse"),
            str(snapshot.folder),
        )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def progress(self, job: str, default: Any = None) -> Any:
        """Return the progress that ``job`` last committed with its tables."""
        return self._state["progress"].get(job, default)

    def empty(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the declared schema of ``table``."""
        return self.spark.createDataFrame([], TABLES[table].schema).limit(0)

    def read(self, table: str) -> DataFrame:
        """Read the current version of ``table``. A declared table that was never written is empty."""
        if table not in self:
            return self.empty(table)
        entry = self._state["tables"][table]
        scan = partial(self._scan, table)
        base_dfs = [scan(*entry["folders"])] if entry["folders"] else []
        if entry["in_snapshot"]:
            base_dfs.append(Snapshot(self.spark, self._state["snapshot"]).stored(table))
        if not entry["upserts"]:
            return union_all(*base_dfs)
        updates_df = union_all(
            *(
                scan(folder).withColumn("_age", lit(-i))
                for i, folder in enumerate(entry["upserts"])
            )
        )
        if len(entry["upserts"]) > 1:
            updates_df = first_per_key(updates_df, TABLES[table].key, "_age")
        return merge.upsert(
            union_all(*base_dfs), updates_df.drop("_age"), TABLES[table].key
        )

    def merged(self, rows: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return each named table with the given rows upserted, without committing the result."""
        return {
            table: merge.upsert(self.read(table), updates_df, TABLES[table].key)
            for table, updates_df in rows.items()
        }

    def publish(
        self,
        *,
        replace: Tables | None = None,
        append: Tables | None = None,
        upsert: Tables | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit changes to multiple tables along with a job's ``progress``.

        ``append`` and ``upsert`` write only the given rows, and leave the data unchanged if there are none.
        Upserts are merged on read and compacted into the table once they exceed ``MAX_PENDING_UPSERTS``.
        When an append would exceed ``MAX_FOLDERS``, the smaller half of the directories is compacted into one.
        """
        tables_by_mode = {"replace": replace, "append": append, "upsert": upsert}
        writes = {
            table: partial(self._changed_entry, table, mode, rows)
            for mode, tables in tables_by_mode.items()
            for table, rows in (tables or {}).items()
        }
        state = copy.deepcopy(self._state)
        state["tables"].update(
            zip(writes, run_in_parallel(self.spark, *writes.values()))
        )
        state["progress"].update(progress or {})
        state["version"] += 1
        files.create_text_atomically(
            self.spark,
            f"{self.root}/versions/{state['version']:012d}.json",
            json.dumps(state, indent=1),
        )
        self._state = state

    def _changed_entry(self, table: str, mode: str, rows: Rows) -> dict[str, Any]:
        """Write one table's changes and return its entry for the next manifest."""
        rows = rows() if callable(rows) else rows
        entry = copy.deepcopy(self._state["tables"].get(table))
        if entry and mode == "upsert" and len(entry["upserts"]) >= MAX_PENDING_UPSERTS:
            rows = self.merged({table: rows})[table]
            mode = "replace"
        if not entry or mode == "replace":
            schema = (
                TABLES[table].schema
                if table in TABLES
                else rows.schema.toNullable().toDDL()
            )
            return _new_table_entry(schema) | {"folders": [self._write(table, rows)[0]]}

        folders = entry["upserts" if mode == "upsert" else "folders"]
        if mode == "append" and len(folders) >= MAX_FOLDERS:
            folders.sort(
                key=lambda folder: files.size(self.spark, f"{self.root}/{folder}"),
                reverse=True,
            )
            rows = union_all(self._scan(table, *folders[len(folders) // 2 :]), rows)
            del folders[len(folders) // 2 :]
        folder, row_count = self._write(table, rows)
        if row_count:
            folders.append(folder)
        return entry

    def _scan(self, table: str, *folders: str) -> DataFrame:
        schema = self._state["tables"][table]["schema"]
        reader = self.spark.read.schema(
            TABLES[table].schema if table in TABLES else schema
        )
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))

    def _write(self, table: str, rows: DataFrame) -> tuple[str, int]:
        folder = f"{table}/{uuid.uuid4().hex}"
        observation = Observation()
        rows = rows.select(*TABLES[table].columns) if table in TABLES else rows
        rows.observe(observation, count(lit(1)).alias("rows")).write.parquet(
            f"{self.root}/{folder}"
        )
        return folder, observation.get["rows"]


def _new_table_entry(schema: str, in_snapshot: bool = False) -> dict[str, Any]:
    return {"schema": schema, "in_snapshot": in_snapshot, "folders": [], "upserts": []}

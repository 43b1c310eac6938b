"""Spark session setup, shared scratch storage and fault-tolerant checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from shelfwise.sources.files import resolve_hadoop_path

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_REPARTITION_TASKS = 64

_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_paths")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any existing session."""
    builder = SparkSession.builder.appName("shelfwise").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir}/shelfwise-{sc.applicationId}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    path = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scratch_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this context, invalidating DataFrames that read them."""
    created_paths = []
    token = _scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def checkpoint(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared directory so it survives executor loss.

    Unlike ``DataFrame.checkpoint``, Parquet supports column pruning and gives the optimiser
    accurate size statistics instead of estimates that compound across iterations.
    """
    path = scratch_path(df.sparkSession, "step")
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``step`` and delete its intermediate results."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        result_df = step()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the named aggregates over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, rows=count(lit(1)))
    return checkpointed_df, metrics["rows"]


def _target_partition_count(df: DataFrame) -> int:
    return min(df.sparkSession.sparkContext.defaultParallelism, _MAX_REPARTITION_TASKS)


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a scan has so few splits that one large row group would leave most cores idle."""
    return df.rdd.getNumPartitions() < 2 * _target_partition_count(df)


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few splits to parallelise expensive per-row work. Otherwise avoid the shuffle."""
    return (
        df.repartition(_target_partition_count(df), key) if has_few_splits(df) else df
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

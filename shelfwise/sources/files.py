"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of files and directories matching a path or glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def depth(spark: SparkSession, pattern: str) -> int:
    """Count the components of the absolute path before the first one containing a wildcard."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    absolute_path = file_system.makeQualified(hadoop_path).toUri().getPath()
    return re.sub(r"(?s)/[^/]*[*?\[{].*", "", absolute_path).rstrip("/").count("/")


def require_paths_exist(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` if any path is missing."""
    missing = [path for path in paths if not matching_names(spark, path)]
    if missing:
        raise FileNotFoundError(f"Input not found: {', '.join(missing)}")


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if the path already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)

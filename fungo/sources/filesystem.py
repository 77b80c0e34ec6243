"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from fungo.errors import DataError


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``DataError`` if the path or glob pattern matches nothing."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise DataError(f"There is nothing at {path}.")


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names. A file yields its own name, and a missing path an empty list."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint_paths(spark: SparkSession, paths: list[str]) -> str:
    """Return a short hash of the paths, modification times and sizes, to detect moves, rewrites and appends."""
    metadata = []
    for path in paths:
        fs, hadoop_path = resolve_path(spark, path)
        status = fs.getFileStatus(hadoop_path)
        summary = fs.getContentSummary(hadoop_path)
        metadata.append(
            (
                status.getPath().toString(),
                status.getModificationTime(),
                summary.getLength(),
            )
        )
    return hashlib.sha256(json.dumps(metadata).encode()).hexdigest()[:16]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(spark, path, json.dumps(document, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()

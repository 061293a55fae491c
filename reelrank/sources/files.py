"""File operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they work on any location Spark can read.
"""

from __future__ import annotations

import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def list_files(spark: SparkSession, path: str) -> set[tuple[str, int, int]]:
    """Return the path, size and modification time of each file at or under ``path``, if any."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_stats = set()
    pending = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending:
        for entry in fs.listStatus(pending.pop()):
            if entry.isDirectory():
                pending.append(entry.getPath())
            else:
                file_stats.add(
                    (
                        entry.getPath().toString(),
                        entry.getLen(),
                        entry.getModificationTime(),
                    )
                )
    return file_stats


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename_to_final_path(spark: SparkSession, source_path: str, path: str) -> None:
    """Rename a fully written file or folder to ``path``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, source_path)[1], hadoop_path
    ):
        raise FileExistsError(f"cannot publish {path}: another writer got there first")


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any existing file or folder at ``path`` into a sibling ``_superseded`` folder."""
    if exists(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        archive_dir = posixpath.join(parent, "_superseded")
        make_folder(spark, archive_dir)
        rename_to_final_path(spark, path, f"{archive_dir}/{name}-{uuid.uuid4().hex}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small UTF-8 file, overwriting any existing contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named folder owned by this run. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

"""Helpers for small metadata files and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or ``None``."""
    statuses = _glob_statuses(spark, pattern)
    return statuses[-1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, target_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    _, temp_path = _get_filesystem_and_path(spark, f"{folder}/.{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name}")


def move_if_present(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder within its file system, if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) and not fs.rename(
        hadoop_path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {path} to {target}.")


class TemporaryFolder:
    """A uniquely named folder, deleted by ``remove`` or when Spark stops. Its parent is kept."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

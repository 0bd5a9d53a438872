"""Helpers for small metadata files on any file system in the session's Hadoop configuration."""

import fnmatch
import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on every node."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names matching a glob in a small directory, or [] if it does not exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(fnmatch.filter(names, pattern))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically. Raise FileExistsError if it already exists."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        filesystem.delete(temp_path, False)
        raise FileExistsError(path)


class ManagedDirectory:
    """A uniquely named directory owned by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Delete the directory immediately."""
        self.remove_among([self.path])

    def remove_among(self, paths: Iterable[str]) -> None:
        """Delete each given path that is this directory or one of its direct subdirectories."""
        candidates = {path for path in paths if path.startswith(self.path)}
        children = (
            list_names(self._spark, self.path, "*") if candidates - {self.path} else []
        )
        for path in candidates & {
            self.path,
            *(f"{self.path}/{name}" for name in children),
        }:
            filesystem, hadoop_path = _get_fs_and_path(self._spark, path)
            filesystem.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        filesystem, hadoop_path = _get_fs_and_path(self._spark, self.path)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)

"""Helpers for small metadata files on any Hadoop file system configured in Spark."""

import json
import uuid

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, _HADOOP_PATH)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def count(spark: SparkSession, location: str) -> int:
    """Count the files at `location` recursively."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getFileCount()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI that resolves identically on every node."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a new file, failing if `location` already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class CommitLog:
    """A directory of immutable, atomically committed JSON entries, versioned from 1.

    Supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = 0

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        # Versions are contiguous, so an exponential search avoids listing a large directory.
        step = 1
        while step:
            if exists(self._spark, self._location(candidate := self._known + step)):
                self._known, step = candidate, step * 2
            else:
                step //= 2
        return self._known

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the log is empty."""
        version = self.latest_number()
        return self.get(version) if version else None

    def get(self, version: int) -> dict:
        """Read the entry for `version`."""
        file_system, path = _get_filesystem_and_path(
            self._spark, self._location(version)
        )
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, entry: dict) -> None:
        """Commit `entry` as the next version."""
        self.put(self.latest_number() + 1, entry)

    def put(self, version: int, entry: dict) -> None:
        """Commit `entry` as `version`, failing if that version already exists."""
        file_system, path = _get_filesystem_and_path(
            self._spark, self._location(version)
        )
        temp_location = f"{self._folder}/draft-{uuid.uuid4().hex}"
        create_file(self._spark, temp_location, json.dumps(entry, indent=1).encode())
        _, temp_path = _get_filesystem_and_path(self._spark, temp_location)
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(
                f"Another writer has committed {self._location(version)}"
            )

    def _location(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

"""Helpers for small control files and process-owned folders on any file system Spark is configured for."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Folders allocated by this process, which are the only ones it may delete.
_own_folders: set[str] = set()

# The partition of a write that holds rows to be inspected and then discarded.
TEMP_PARTITION = "aside"


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and the fully qualified Path for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of a path."""
    return get_filesystem_and_path(spark, path)[1].toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or any match of a glob pattern, exists."""
    filesystem, path = get_filesystem_and_path(spark, pattern)
    return bool(filesystem.globStatus(path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def allocate_folder(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``, marked as owned so that this process may later delete it."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _own_folders.add(path)
    return path


def is_owned_folder(path: str) -> bool:
    return path in _own_folders


def list_owned_folders(parent: str) -> set[str]:
    """Return the paths from ``allocate_folder`` under ``parent`` that have not been deleted yet."""
    return {path for path in _own_folders.copy() if path.rpartition("/")[0] == parent}


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder from ``allocate_folder``. Raises ValueError for any other path."""
    filesystem, folder = get_filesystem_and_path(spark, _require_owned(path))
    filesystem.delete(folder, True)
    _own_folders.discard(path)


def remove_temp_partition(spark: SparkSession, path: str) -> None:
    """Delete the ``TEMP_PARTITION`` of a folder from ``allocate_folder``. Raises ValueError for any other path."""
    filesystem, partition_path = get_filesystem_and_path(
        spark, f"{_require_owned(path)}/part={TEMP_PARTITION}"
    )
    filesystem.delete(partition_path, True)


def _require_owned(path: str) -> str:
    if path not in _own_folders:
        raise ValueError(f"{path} was not made by this process")
    return path


class Folder:
    """Lists a folder, and reads and atomically creates small text files in it."""

    def __init__(self, spark: SparkSession, path: str):
        self._filesystem, self._path = get_filesystem_and_path(spark, path)
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, sorted by path."""
        return [
            entry.getPath().getName()
            for entry in self._filesystem.globStatus(self._child(pattern))
        ]

    def has(self, name: str) -> bool:
        return self._filesystem.exists(self._child(name))

    def read(self, name: str) -> str:
        stream = self._filesystem.open(self._child(name))
        try:
            return stream.readAllBytes().decode("utf-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write to a temporary file and rename it into place. Raises if the target already exists."""
        temp_path = self._child(f"{name}.draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._filesystem.exists(target_path) or not self._filesystem.rename(
            temp_path, target_path
        ):
            self._filesystem.delete(temp_path, False)
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._new_path(self._path, name)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return Folder(spark, parent + "/").read(name)

"""Path utilities for any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, a file stream silently skips files at least a week older than the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


class DirectoryEntry(NamedTuple):
    """A directory entry, with the ``uri`` that Spark uses to identify it."""

    name: str
    uri: str
    is_folder: bool
    modified_millis: int


class SharedPath:
    """A Hadoop path wrapper for the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def is_local(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._fs.getUri().getScheme() == "file"

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, without URI escaping."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[DirectoryEntry]:
        """List the directory's files and subdirectories, including hidden ones."""
        return [
            DirectoryEntry(
                path.getName(),
                str(path.toUri()),
                status.isDirectory(),
                status.getModificationTime(),
            )
            for status in self._fs.listStatus(self._path)
            for path in [status.getPath()]
        ]

    def modified(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def set_modified(self, millis: int) -> None:
        """Set the file's modification time."""
        self._fs.setTimes(self._path, millis, -1)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def rename(self, target: SharedPath) -> None:
        """Move the path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if the path already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a small file atomically, so readers never see partial contents."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid4().hex}.draft")
        temp_path.write_text(text)
        temp_path.rename(self)

    def remove(self) -> None:
        """Recursively delete the file or directory. Use only on paths the caller created."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory on application exit. Use only on paths the caller created."""
        self._fs.deleteOnExit(self._path)

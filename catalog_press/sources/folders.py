"""List folders and manage small marker files on any file system that Spark can write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its path. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(os.fspath(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at a path relative to this folder."""
        return self._files.exists(self._to_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def file_size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if ``name`` is not a regular file."""
        path = self._to_path(self._path, name)
        return (
            self._files.getFileStatus(path).getLen()
            if self._files.isFile(path)
            else None
        )

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of each file directly in the folder, excluding marker and hidden files."""
        statuses = (
            self._files.listStatus(self._path) if self._files.exists(self._path) else []
        )
        return [
            status.getLen()
            for status in statuses
            if status.isFile() and status.getPath().getName()[0] not in "._"
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._to_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._to_path(self._path, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


class NewFolder(Folder):
    """A uniquely named folder created by this run. A run may only delete folders that it created."""

    def __init__(self, parent: Folder, label: str):
        self.name = f"{label}_{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self.make()

    def release(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def release_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._files.deleteOnExit(self._path)

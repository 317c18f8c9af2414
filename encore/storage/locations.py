"""Hadoop file system paths, for listing folders and reading and writing small files."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

PathLike = str | os.PathLike


class Location:
    """A file or folder, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self.spark = spark
        self.path = os.fspath(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __fspath__(self) -> str:
        return self.path

    def __str__(self) -> str:
        return self.path

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        statuses = (
            self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def file_stamps(self) -> Iterator[tuple[str, int, int]]:
        """Yield the path, size and modification time of every file at or under this location."""
        statuses = self.file_system.listFiles(self.hadoop_path, True)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, content: str) -> None:
        self.create_bytes(content.encode())

    def _draft(self, content: bytes):
        """Write the content to a hidden temporary file next to this location and return its path."""
        temp_file = Location(
            self.spark, posixpath.join(posixpath.dirname(self.path), f"_{uuid4()}")
        )
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_file.hadoop_path

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically."""
        if not self.file_system.rename(self._draft(content), self.hadoop_path):
            raise OSError(f"could not create {self}")

    def replace_text(self, content: str) -> None:
        """Create or overwrite a small pointer file by renaming a temporary file over it."""
        jvm, fs = self.spark._jvm, self.file_system
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_class = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(
            self._draft(content.encode()), self.hadoop_path, rename_options
        )

    def create_temporary_folder(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion when Spark exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.file_system.mkdirs(self.hadoop_path)
        self.file_system.deleteOnExit(self.hadoop_path)

    @contextmanager
    def as_temporary_folder(self) -> Iterator[Location]:
        """Create this folder, which must not exist, and delete it when the context exits."""
        self.create_temporary_folder()
        try:
            yield self
        finally:
            self.file_system.delete(self.hadoop_path, True)
            self.file_system.cancelDeleteOnExit(self.hadoop_path)

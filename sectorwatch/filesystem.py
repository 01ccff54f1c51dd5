"""Path utilities for any file system Spark is configured for: HDFS, an object store or local disk."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True, order=True)
class DirectoryEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    is_file: bool
    size: int
    modified_ms: int


class HadoopPath:
    """A file or directory accessed through Spark's Hadoop configuration.

    Intended for listings, small marker files and renames. Use Spark to read and write table data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @property
    def name(self) -> str:
        """The final path component."""
        return self._hadoop_path.getName()

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        qualified_path = self._fs.makeQualified(self._hadoop_path)
        return HadoopPath(self.spark, qualified_path.getParent().toString())

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped so that Spark's readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toString().rstrip("/")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes, summed recursively for a directory, or 0 if the path does not exist."""
        return (
            self._fs.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def entries(self, name_glob: str = "*") -> Iterator[DirectoryEntry]:
        """Yield the direct children that match ``name_glob``, or nothing if the directory does not exist."""
        if not self._fs.isDirectory(self._hadoop_path):
            return
        name_filter = self._java("org.apache.hadoop.fs.GlobFilter")(name_glob)
        for status in self._fs.listStatus(self._hadoop_path, name_filter):
            yield DirectoryEntry(
                status.getPath().getName(),
                status.isFile(),
                status.getLen(),
                status.getModificationTime(),
            )

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")

    def read_first_line(self) -> str:
        """Read a UTF-8 file up to its first line feed."""
        with closing(self._fs.open(self._hadoop_path)) as stream:
            scanner = self._java("java.util.Scanner")(stream, "UTF-8").useDelimiter(
                "\n"
            )
            return scanner.next() if scanner.hasNext() else ""

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file; see ``write_bytes``."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(temp_file._hadoop_path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    def write_joined(self, parts: Iterable[HadoopPath], prefix: str = "") -> None:
        """Create a file by writing ``prefix`` and then streaming the contents of ``parts`` into it."""
        copy_bytes = self._java("org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._fs.create(self._hadoop_path, False)) as target:
            target.write(prefix.encode())
            for part in parts:
                with closing(part._fs.open(part._hadoop_path)) as source:
                    copy_bytes(source, target, 1 << 20, False)

    def move_to(self, target: HadoopPath) -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target.parent._hadoop_path)
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._hadoop_path)

    def make_own_folder(self, prefix: str) -> ManagedDirectory:
        """Create a uniquely named subdirectory that the caller can delete."""
        directory = ManagedDirectory(
            self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path
        )
        directory.make_folder()
        return directory

    def make_temporary_folder(self, prefix: str) -> ManagedDirectory:
        """Create a temporary subdirectory that is deleted on application exit unless removed earlier."""
        directory = self.make_own_folder(prefix)
        self._fs.deleteOnExit(directory._hadoop_path)
        return directory


class ManagedDirectory(HadoopPath):
    """A directory created by ``make_own_folder``. This is the only path type that supports deletion."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)

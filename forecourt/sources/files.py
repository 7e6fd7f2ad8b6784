"""Utilities for small files and folders on any Hadoop file system: local, HDFS, object stores."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"([*?\[\]{}\\])")


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return _GLOB_CHARACTER.sub(r"\\\1", path)


def find_hidden_paths(spark: SparkSession, *patterns: str) -> list[str]:
    """Find paths that Spark's readers skip as hidden among the matching files and folder trees.

    Empty files, such as ``_SUCCESS``, contain no data and are excluded.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsc.hadoopConfiguration()

    def glob_status(pattern: str) -> list:
        return (
            hadoop_path(pattern).getFileSystem(conf).globStatus(hadoop_path(pattern))
            or []
        )

    hidden = []
    for pattern in patterns:
        files = (status for status in glob_status(pattern) if status.isFile())
        hidden += [
            file for file in files if file.getPath().getName().startswith(("_", "."))
        ]
        while len(glob_status(f"{pattern}/*")):
            hidden += glob_status(f"{pattern}/[_.]*")
            pattern += "/[^_.]*"
    with_data = (status for status in hidden if status.isDirectory() or status.getLen())
    return sorted({status.getPath().toString() for status in with_data})


class Folder:
    """A folder accessed through the session's Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any session."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._files.exists(self._entry(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the name that sorts last among the glob matches, or ``None`` if none match."""
        matches = self._files.globStatus(
            self._hadoop_path(f"{literal_path(self.path)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"{uuid4().hex}.unfinished")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A randomly named temporary folder. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._files.delete(self._hadoop_path(self.path), True)

"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def count_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching each name from the JVM."""
    return len(df._jdf.inputFiles())


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a table, this is its total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class Folder:
    """A Hadoop ``FileSystem`` wrapper whose methods take paths relative to a root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(root).toString()

    def url(self, path: str) -> str:
        """Return the fully qualified URL of ``path``, or ``path`` itself if already qualified."""
        return path if ":/" in path else f"{self.root}/{path}"

    def exists(self, path: str = "") -> bool:
        return self._system.exists(self._path(path))

    def existing(self) -> Folder:
        if not self.exists():
            raise FileNotFoundError(f"{self.root} doesn't exist")
        return self

    def names(self, path: str) -> list[str]:
        """Return the sorted entry names directly under ``path``, or ``[]`` if it doesn't exist."""
        entries = self._system.listStatus(self._path(path)) if self.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified(self, path: str) -> float | None:
        """Return the modification time in epoch seconds, or ``None`` if the file doesn't exist."""
        try:
            return (
                self._system.getFileStatus(self._path(path)).getModificationTime()
                / 1000
            )
        except Py4JJavaError:
            if self.exists(path):
                raise
            return None

    def read(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write(self, path: str, content: str | bytes) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> bool:
        return self._system.rename(self._path(path), self._path(new_path))

    def remove_file(self, path: str) -> None:
        self._system.delete(self._path(path), False)

    def _path(self, path: str):
        return self._hadoop_path(self.url(path))

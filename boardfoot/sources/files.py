"""Basic file operations on any file system that Spark is configured for."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from boardfoot.session import unique_id


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take relative paths and never delete anything."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.url = self._files.makeQualified(path).toString().rstrip("/")

    def url_of(self, path: str) -> str:
        """Return the fully qualified URL of a relative path."""
        return f"{self.url}/{path}"

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path(path))

    def list(self, path: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        )

    def modified_at(self, path: str) -> float:
        """Return the modification time of a file or folder, in seconds since the Unix epoch."""
        return self._files.getFileStatus(self._path(path)).getModificationTime() / 1000

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file with the same guarantees as ``create``."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{unique_id()}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(self.url_of(path))

    def _path(self, path: str) -> JavaObject:
        return self._path_class(self.url_of(path))

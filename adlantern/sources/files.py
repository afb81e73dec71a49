"""File operations that the DataFrame API lacks, for any file system Spark can access."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str = ""):
        return self._path_type(f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any session."""
        return self._system.makeQualified(self._entry()).toString()

    def holds(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._system.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List a subdirectory's non-hidden entries, sorted. Return an empty list if it doesn't exist."""
        if not self.holds(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._entry(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the rest from the JVM."""
        matches = self._system.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._entry(f".draft-{uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.holds(name) or not self._system.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"another writer created {self.path}/{name}")


class TemporaryFolder(Folder):
    """A randomly named temporary directory, deleted when the Spark application exits if not before."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/adlantern-{uuid4().hex}")
        self._system.mkdirs(self._entry())
        self._system.deleteOnExit(self._entry())

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._entry(), True)
        self._system.cancelDeleteOnExit(self._entry())

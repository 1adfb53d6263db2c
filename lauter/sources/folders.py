"""Marker files and directory checks, using the same Hadoop file systems as Spark."""

import json

from pyspark.sql import SparkSession


class Folder:
    """A directory on any storage the session can access. For marker files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self.file_system = self.hadoop_path().getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self.file_system.makeQualified(self.hadoop_path()).toString()

    def hadoop_path(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path())

    def has(self, name: str = "") -> bool:
        return self.file_system.exists(self.hadoop_path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the direct children of this directory or ``subfolder``; empty if it is missing."""
        if not self.has(subfolder):
            return []
        children = self.file_system.listStatus(self.hadoop_path(subfolder))
        return sorted(child.getPath().getName() for child in children)

    def write_note(self, name: str, payload: dict) -> None:
        stream = self.file_system.create(self.hadoop_path(name), True)
        try:
            stream.write(json.dumps(payload).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> dict | None:
        """Read a JSON marker file, returning None if it is missing or partially written."""
        if not self.has(name):
            return None
        stream = self.file_system.open(self.hadoop_path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

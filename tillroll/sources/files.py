"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = self._hadoop_path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = location

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toString()

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.location}/{name}")

    def move_to(self, location: str) -> None:
        """Move the directory within the same file system. The destination must not already exist."""
        target_path = self._hadoop_path(location)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(self._path, target_path):
            raise OSError(f"Could not move {self.location} to {location}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")

    def _hadoop_path(self, location: str):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(location)


class ManagedFolder(Folder):
    """A new directory with a random name. These are the only directories that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

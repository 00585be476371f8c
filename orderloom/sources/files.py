"""File operations for table storage, on any file system Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def move_to(self, location: str) -> None:
        """Move this file or folder to `location`. Raises `FileExistsError` if the target exists."""
        target = StoragePath(self._spark, location)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(location)

    def discard(self) -> None:
        """Delete this folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Delete this folder when the application exits. Use only on folders created by the current run."""
        self._files.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically. Raises `FileExistsError` if it already exists."""
        folder = self.location.rpartition("/")[0]
        temp_path = StoragePath(self._spark, f"{folder}/{uuid.uuid4().hex}.draft")._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.location)

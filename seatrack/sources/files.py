"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._file_system.create(self._path, True)) as stream:
            stream.write(text.encode())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def publish_as(self, target: HadoopPath) -> None:
        """Rename a fully written file to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"Cannot publish {self} as {target}")


class UniqueFolder(HadoopPath):
    """A directory named with a newly generated UUID. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}{uuid.uuid4()}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

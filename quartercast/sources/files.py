"""Hadoop file system operations that the Spark DataFrame API does not provide."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on storage shared by all cluster nodes."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this file or folder, including subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file; raise ``FileExistsError`` if the path exists."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self._claim(temp_path)
        finally:
            self._files.delete(temp_path, False)

    def _claim(self, temp_path) -> None:
        """Atomically link or rename ``temp_path`` to this path, failing if this path exists."""
        try:
            if self._files.getUri().getScheme() == "file":
                # A POSIX rename silently overwrites an existing target; a hard link fails instead.
                link, source = (
                    self._files.pathToFile(p).toPath() for p in (self._path, temp_path)
                )
                self._spark._jvm.java.nio.file.Files.createLink(link, source)
            elif not self._files.rename(temp_path, self._path):
                raise OSError(f"Could not create {self}")
        except (OSError, Py4JJavaError) as error:
            if self._files.exists(self._path):
                raise FileExistsError(self._location) from error
            raise


class OwnedFolder(SharedPath):
    """A uniquely named folder owned by this run. A run only deletes folders that it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class TemporaryFolder(OwnedFolder):
    """A new, empty folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

"""File utilities for any storage that Spark can access, built on the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, identified by a local path or a URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (entry.getPath().getName() for entry in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        file_system, path = self._resolve()
        folder = self.path.rpartition("/")[0]
        _, temp_path = Location(
            self.spark, f"{folder}/_draft-{uuid.uuid4().hex}"
        )._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path} exists already")

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths the caller created in this run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

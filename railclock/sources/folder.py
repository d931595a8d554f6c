"""Utilities for managing small control files on any file system accessible to the Spark session."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from railclock.sources.address import S3_CONF_PREFIX, StorageLocation


def get_storage_location(spark: SparkSession, uri: str) -> StorageLocation:
    """Return a ``StorageLocation`` that lets executor tasks open ``uri`` with the session's storage settings."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    return StorageLocation(
        uri,
        (
            dict(hadoop_conf.getPropsWithPrefix(S3_CONF_PREFIX))
            if uri.startswith("s3")
            else None
        ),
    )


class Folder:
    """A directory accessed through the session's Hadoop connectors and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _fs(self):
        return self._at().getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so that it resolves consistently on every node."""
        return self._fs.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._at(name))

    def count(self, name: str = "") -> int:
        """Count the immediate children of a subdirectory."""
        return len(self._fs.listStatus(self._at(name))) if self.exists(name) else 0

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's immediate children."""
        statuses = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under a subdirectory, recursively."""
        return (
            self._fs.getContentSummary(self._at(name)).getLength()
            if self.exists(name)
            else 0
        )

    def make(self, name: str = "") -> None:
        """Create a subdirectory if it does not exist."""
        if not self.exists(name):
            self._fs.mkdirs(self._at(name))

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Fails if the target exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target exists."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        self.make(target.rpartition("/")[0])
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    def remove(self, name: str = "") -> None:
        """Delete a file or directory recursively. Use only on paths the caller created during the current run."""
        self._fs.delete(self._at(name), True)

"""Utilities for small metadata files and directory listings on any Hadoop-compatible file system."""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_SAMPLED_FILES = 64


class Folder:
    """A folder on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def fingerprint(self) -> str:
        """Hash the path, size and modification time of every file at or below this path, which may be a glob."""
        file_metadata = []
        for entry in self._fs.globStatus(self._location) or []:
            files = self._fs.listFiles(entry.getPath(), True)
            while files.hasNext():
                file = files.next()
                file_metadata.append(
                    (
                        file.getPath().toString(),
                        file.getLen(),
                        file.getModificationTime(),
                    )
                )
        return hashlib.sha256(
            repr((self.path, sorted(file_metadata))).encode()
        ).hexdigest()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._fs.rename(temp_path, self._child(name)):
            error_type = FileExistsError if self.contains(name) else OSError
            raise error_type(f"Could not create {self.path}/{name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Like `create_temporary`, but delete the subfolder when the context exits."""
        temp_dir = self._new_path(self.create_temporary(prefix))
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)
            self._fs.cancelDeleteOnExit(temp_dir)

    def _child(self, name: str):
        return self._new_path(self._location, name)


def estimate_total_bytes(spark: SparkSession, uris: Sequence[str]) -> int:
    """Estimate the files' total size. Each lookup costs a request, so long lists are sampled at even intervals."""
    path_class, uri_class = (
        getattr(spark._jvm, name)
        for name in ("org.apache.hadoop.fs.Path", "java.net.URI")
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    sampled_paths = [
        path_class(uri_class(uri))
        for uri in sorted(uris)[:: 1 + len(uris) // _MAX_SAMPLED_FILES]
    ]
    sizes = [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        for path in sampled_paths
    ]
    return sum(sizes) * len(uris) // max(len(sizes), 1)

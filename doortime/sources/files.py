"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not cover."""

import copy
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory on any file system available through the session's Hadoop config."""

    def __init__(self, spark: SparkSession, uri: str):
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Qualify the path, since the catalog and the readers resolve relative paths differently.
        self._path = self._fs.makeQualified(path)
        self.uri = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.uri, child._path = join(self.uri, name), self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def create_marker(self) -> None:
        """Create a marker file. It is empty, so readers can never observe a partial write."""
        self._fs.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()


class TemporaryFolder(Location):
    """A randomly named temporary directory, deleted by :meth:`remove` or on JVM exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, join(parent, f"{prefix}-{uuid.uuid4().hex}"))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def join(base_uri: str, *segments: str) -> str:
    """Append path segments to a base URI."""
    return "/".join([base_uri.rstrip("/"), *segments])


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List files recursively with their ``file_id`` (URI), ``file_name``, ``bytes``, ``modified``.

    Reads only metadata and omits empty files. Raises if the path does not exist.
    """
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select(
            "_metadata.file_path", "_metadata.file_name", "length", "modificationTime"
        )
        .toDF("file_id", "file_name", "bytes", "modified")
    )

"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import json
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import SparkSession


class Directory:
    """A directory on the file system resolved from its path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def address(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._child(name))

    def length(self, name: str) -> int:
        """Return the file size in bytes, or 0 if the file does not exist."""
        return (
            self._fs.getFileStatus(self._child(name)).getLen()
            if self.exists(name)
            else 0
        )

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in matches)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class TemporaryDirectory(Directory):
    """A temporary directory under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tillhouse-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)


class Journal:
    """An append-only log of small JSON entries in one directory, numbered from 1 without gaps."""

    def __init__(self, spark: SparkSession, path: str):
        self._directory = Directory(spark, path)

    def last_number(self) -> int:
        """Find the latest entry number by binary search, as listing a year of per-minute entries would be slow."""

        def is_missing(number: int) -> bool:
            return not self._directory.exists(_entry_filename(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def path(self, number: int) -> str:
        return f"{self._directory.path}/{_entry_filename(number)}"

    def read(self, number: int) -> dict:
        return json.loads(self._directory.read_text(_entry_filename(number)))

    def write(self, number: int, entry: dict) -> None:
        self._directory.publish_text(_entry_filename(number), json.dumps(entry))


def _entry_filename(number: int) -> str:
    return f"{number:012d}.json"

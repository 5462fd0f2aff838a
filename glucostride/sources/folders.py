"""Folder operations and atomic writes on any Hadoop file system.

Like Spark's own streaming checkpoints, these writes rely on an atomic rename.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark's file sources do."""
        return self._fs.makeQualified(self._path).toString().rstrip("/")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def create(self) -> "Folder":
        """Create the folder if the path does not exist."""
        if not self.exists():
            self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return sorted entry names, excluding hidden entries that Spark's readers ignore."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to the folder, failing if it already exists."""
        stream = self._fs.create((self / name)._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, target: "Folder") -> None:
        """Atomically rename the folder, failing if `target` already exists."""
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another job meanwhile")
        if not self._fs.exists(target_parent := target._path.getParent()):
            self._fs.mkdirs(target_parent)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def staged(self) -> Iterator["Folder"]:
        """Yield a hidden sibling folder for staging, and rename it to this path on success.

        A failed write leaves only the staging folder, which readers ignore. Nothing is ever
        overwritten: the commit fails if this folder already exists.
        """
        staging = self.parent / f"_{uuid.uuid4().hex}"
        yield staging
        staging.rename(self)

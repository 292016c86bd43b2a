"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


class Folder:
    """A path wrapper exposing the Hadoop FileSystem calls that the sinks need. It does not support deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rsplit("/", 1)[0])

    def uri(self) -> str:
        """Return the fully qualified URI, for Spark APIs that treat a path without a scheme as local."""
        return self._files.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def is_published(self) -> bool:
        return (self / COMMIT_MARKER).exists()

    def published(self, prefix: str) -> list[str]:
        """Return the sorted names of the committed subfolders that start with ``prefix``."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        markers = self._files.globStatus(
            Folder(self.spark, f"{escaped_path}/{prefix}*/{COMMIT_MARKER}")._location
        )
        return sorted(
            marker.getPath().toString().split("/")[-2] for marker in markers or []
        )

    def set_modified(self, time_ms: int) -> None:
        self._files.setTimes(self._location, time_ms, -1)

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. Fails if it exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_as(self, target: Folder) -> None:
        """Rename this folder to ``target``, then write a commit marker, since object store renames are not atomic.

        Uncommitted output left at ``target`` by an interrupted attempt is moved to a hidden sibling folder.
        """
        self._files.mkdirs(target._location.getParent())
        if target.exists() and not target.is_published():
            target._rename(target.parent / f"_incomplete-{uuid.uuid4().hex}")
        self._rename(target)
        target.write_text(COMMIT_MARKER, "")

    def _rename(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}")


class StagingFolder(Folder):
    """A hidden, randomly named folder that this process owns and can therefore safely delete."""

    def __init__(self, parent: Folder) -> None:
        super().__init__(parent.spark, f"{parent.path}/_draft-{uuid.uuid4().hex}")

    def publish_as(self, target: Folder) -> None:
        super().publish_as(target)
        self.path, self._location = target.path, target._location

    def discard(self) -> None:
        self._files.delete(self._location, True)


@contextmanager
def drafting(parent: Folder) -> Iterator[Folder]:
    """Yield a staging location for folders awaiting commit. Anything left in it is deleted on exit."""
    staging = StagingFolder(parent)
    try:
        yield staging / "content"
    finally:
        staging.discard()

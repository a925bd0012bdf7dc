"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._location = self._hadoop_path(path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, glob: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob."""
        return sorted(entry.getPath().getName() for entry in self._entries(glob))

    def count(self, glob: str) -> int:
        """Count the entries that match a glob. Cheaper than fetching their names."""
        return len(self._entries(glob))

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._fs.exists(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not exist."""
        if self.has(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(posixpath.join(self.path, new_name))

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._fs.makeQualified(self._location).depth()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, which may be a glob."""
        matches = self._fs.globStatus(self._location) or []
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    @contextmanager
    def drafting(self, name: str, *, supersede: bool = False) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``name`` if the block succeeds.

        ``name`` must not exist unless ``supersede`` is set, which keeps it as ``_superseded-*``.
        """
        suffix = uuid.uuid4().hex
        yield posixpath.join(self.path, f"_draft-{suffix}")
        if supersede and self.has(name):
            self.rename(name, f"_superseded-{name}-{suffix}")
        self.rename(f"_draft-{suffix}", name)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        staging_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(staging_name, name)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        self._fs.deleteOnExit(self._entry(name))
        return posixpath.join(self.path, name)

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the block exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        try:
            yield posixpath.join(self.path, name)
        finally:
            self._fs.delete(self._entry(name), True)

    def _entries(self, glob: str):
        if not self._fs.exists(self._location):
            return []
        return self._fs.listStatus(self._location, self._glob_filter(glob))

    def _entry(self, name: str):
        return self._hadoop_path(posixpath.join(self.path, name))

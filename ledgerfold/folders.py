"""Directory operations on any file system that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's file listings skip names that start with an underscore, so streams never read staged files.
_STAGING_DIR = "_drafts"


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names may be relative paths.

    It only ever deletes the randomly named temporary paths that it generated itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(path)
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether this directory exists."""
        return self.holds("")

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names of this directory or a subdirectory, or an empty list if it is missing."""
        if not self.holds(subdir):
            return []
        statuses = self._files.listStatus(self._hadoop_path(self / subdir))
        # Join the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def make(self, name: str = "") -> None:
        """Create this directory or a subdirectory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self / name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        if self._files.exists(target):
            raise FileExistsError(self / new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            raise OSError(f"Could not rename {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        """Read a small metadata file as text."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small metadata file."""
        with self.staged(name) as path:
            stream = self._files.create(self._hadoop_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary name, and delete anything at that path when the block exits."""
        name = f"{prefix}{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._hadoop_path(self / name), True)

    def until_exit(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted on application exit, and return its name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self.make(name)
        self._files.deleteOnExit(self._hadoop_path(self / name))
        return name

    @contextmanager
    def staged(self, name: str) -> Iterator[str]:
        """Yield a unique staging path that is renamed to `name` on success and deleted on failure."""
        with self.temporary(f"{_STAGING_DIR}/") as staging_name:
            yield self / staging_name
            self.rename(staging_name, name)

    def drafts(self) -> list[str]:
        """List the uncommitted `staged` paths: writes in progress and leftovers from killed runs."""
        return [self / f"{_STAGING_DIR}/{name}" for name in self.names(_STAGING_DIR)]

    def _java_class(self, name: str):
        return getattr(self._jvm, name)

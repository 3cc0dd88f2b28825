"""Directory operations on any file system that Spark supports, via the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory, which may not exist yet. Intended only for metadata and small marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, as Spark reports it for files inside."""
        return self._fs.makeQualified(self._at()).toString()

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the entry names in sorted order, excluding the hidden ones that Spark also skips."""
        entries = self._fs.listStatus(self._at(name)) if self.exists(name) else ()
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_empty(self) -> bool:
        """Return whether there are no visible entries. Listing stops at the first visible one."""
        entries = self._fs.listStatusIterator(self._at())
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return False
        return True

    def make(self, name: str) -> None:
        """Create an empty directory."""
        self._fs.mkdirs(self._at(name))

    def move_in(self, staging_path: str, name: str) -> None:
        """Rename output staged by this run to its final name, which must not already exist.

        If two directory renames race for the same name, the later directory ends up nested inside
        the earlier one, and that call raises ``FileExistsError``.
        """
        self._fs.mkdirs(self._at(name).getParent())
        self._require_free(name)
        if not self._fs.rename(self._hadoop_path(staging_path), self._at(name)):
            self._require_free(name)
            raise OSError(f"could not publish {self.path}/{name}")
        self._require_free(f"{name}/{staging_path.rpartition('/')[2]}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file atomically, never overwriting an existing one."""
        with self.publishing(name) as staging_path:
            stream = self._fs.create(self._hadoop_path(staging_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield a unique hidden path in this directory, and delete it recursively on exit."""
        name = f"_tmp-{uuid.uuid4().hex}"
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._at(name), True)

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, and rename it to ``name`` once the write has succeeded."""
        self._require_free(name)
        with self.temporary() as staging_path:
            yield staging_path
            self.move_in(staging_path, name)

    def _require_free(self, name: str) -> None:
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")


@contextmanager
def create_folder_atomically(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``path`` on success. ``path`` must not exist."""
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    with Folder(spark, parent if separator else ".").publishing(name) as staging_path:
        yield staging_path

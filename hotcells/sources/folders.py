"""Directory operations and atomic publishing on Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. It need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        self._location = self._hadoop_class("Path")(self.path)
        self._files = self._location.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)
        return self

    def children(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Folder) -> None:
        """Atomically rename this directory. If two writers race for the same target, one fails."""
        target.require_absent()
        self._files.mkdirs(target._location.getParent())
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        gateway = self._spark.sparkContext._gateway
        no_overwrite = gateway.new_array(self._hadoop_class("Options$Rename"), 0)
        file_context.rename(self._location, target._location, no_overwrite)

    def temporary_child(self, name: str) -> TemporaryFolder:
        """Create a subdirectory that is deleted on application exit."""
        return TemporaryFolder(self, name)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging subdirectory, deleted on exit with any remaining contents."""
        staging_dir = self._make_child(f"_draft-{uuid.uuid4().hex}")
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._location, True)

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a staging path and, on success, atomically rename any output to this directory."""
        self.require_absent()
        parent = self._files.makeQualified(self._location).getParent().toString()
        with Folder(self._spark, parent).staging() as staging_dir:
            content_dir = staging_dir / "content"
            yield content_dir
            if content_dir.exists():
                content_dir.move_to(self)

    def _make_child(self, name: str) -> Folder:
        child = self / name
        child.require_absent()
        return child.create()

    def _hadoop_class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")


class TemporaryFolder(Folder):
    """A temporary directory that this object creates and owns, and can therefore safely delete."""

    def __init__(self, parent: Folder, name: str) -> None:
        super().__init__(parent._spark, parent._make_child(name).path)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

"""Hadoop file system utilities for listing, renaming and atomic publishing."""

import posixpath
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None for a directory."""
        status = self._system.getFileStatus(self._path(path))
        return status.getLen() if status.isFile() else None

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under `path`."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri_path(self, path: str) -> str:
        """Return the absolute path, percent-encoded as in Spark's file URIs."""
        return self._system.makeQualified(self._path(path)).toUri().getRawPath()

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under `directory` that match `pattern`, or an empty list if it does not exist."""
        statuses = self._system.globStatus(self._path(f"{directory}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string. A Py4J call per path would slow a stream as batches accumulate.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            self._java("scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
            .split("\0")
        )

    def partitions(self, directory: str, column: str, values: Collection) -> list[str]:
        """Return the existing partition paths for the given values of `column`. Values are not escaped."""
        return (
            self.glob(directory, f"{column}={{{','.join(map(str, values))}}}")
            if values
            else []
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"Could not publish {target}. Is another job writing to the same place?"
            )

    def update(self, source: str, target: str) -> None:
        """Atomically rename the file `source` to `target`, overwriting `target` if it exists."""
        source_path = self._path(source)
        target_path = self._path(target)
        if not self._system.exists(target_path) and self._system.rename(
            source_path, target_path
        ):
            return
        rename_option = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        context_cls = self._java("org.apache.hadoop.fs.FileContext")
        context_cls.getFileContext(
            self._system.getUri(), self._system.getConf()
        ).rename(source_path, target_path, options)


def new_staging_path(parent: str) -> str:
    """Return a unique staging path under `parent` that readers ignore."""
    return posixpath.join(parent, "unpublished", uuid.uuid4().hex)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging directory and atomically rename it to `target` on success.

    An interrupted job leaves behind only a directory under `unpublished`.
    """
    fs = HadoopFileSystem(spark, target)
    staging_path = new_staging_path(posixpath.dirname(target.rstrip("/")))
    yield staging_path
    fs.rename(staging_path, target)

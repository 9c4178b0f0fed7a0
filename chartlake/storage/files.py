"""Directory listings and small metadata files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a path, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing directory."""
        return (
            self.exists(path)
            and self._files.getFileStatus(self._path(path)).isDirectory()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, in the format Spark reports for input files."""
        return (
            self._path(self._files.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's direct children; empty if it is missing."""
        return sorted(status.getPath().getName() for status in self._list(folder))

    def size(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for a path."""
        summary = self._files.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def any_data_file(self, folder: str) -> str | None:
        """Return the path of one data file, if any, ignoring marker and hidden files."""
        names = (status.getPath().getName() for status in self._data_files(folder))
        return next((f"{folder}/{name}" for name in names), None)

    def data_file_sizes(self, folder: str) -> list[int]:
        """Return the size in bytes of each data file, ignoring marker and hidden files."""
        return [status.getLen() for status in self._data_files(folder)]

    def matching_names(self, pattern: str) -> set[str]:
        """Return the distinct basenames matching a glob pattern, without recursing into matches."""
        statuses = self._files.globStatus(self._path(pattern))
        if not statuses:
            return set()
        # Fetch all paths as one string; a Py4J call per path is much slower than the listing.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        lang = self._jvm.java.lang
        objects = lang.reflect.Array.newInstance(lang.Object().getClass(), len(paths))
        lang.System.arraycopy(paths, 0, objects, 0, len(paths))
        joined_paths = self._jvm.org.apache.commons.lang3.StringUtils.join(
            objects, "\0"
        )
        return {path.rpartition("/")[2] for path in joined_paths.split("\0")}

    def read_note(self, path: str) -> str | None:
        """Read a metadata file, returning ``None`` if it is missing or partially written."""
        if not self.exists(path):
            return None
        stream = self._files.open(self._path(path))
        try:
            content = bytes(stream.readAllBytes())
        finally:
            stream.close()
        return content[:-1].decode() if content.endswith(b"\n") else None

    def write_note(self, path: str, text: str = "") -> None:
        """Write a single-line metadata file. The trailing newline marks the write as complete."""
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(f"{text}\n".encode())
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a unique temporary directory and delete only that directory on exit."""
        folder = f"{parent}/job-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def _data_files(self, folder: str) -> Iterator:
        for status in self._list(folder):
            if status.isFile() and not status.getPath().getName().startswith(
                ("_", ".")
            ):
                yield status

    def _list(self, folder: str):
        return self._files.listStatus(self._path(folder)) if self.exists(folder) else []

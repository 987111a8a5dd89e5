"""Helpers for folders and small text files on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def glob_literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the fully qualified URI, in the format Spark uses for scanned file paths."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return (
            self._relative(self._files.listStatus(self._path)) if self.exists() else []
        )

    def descendants(self) -> list[str]:
        """Recursively list the relative paths of all files and folders, including hidden ones."""
        paths = []
        pattern = glob_literal(self._files.makeQualified(self._path).toString()) + "/*"
        while matches := self._relative(
            self._files.globStatus(self._new_path(pattern))
        ):
            paths, pattern = paths + matches, pattern + "/*"
        return paths

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._new_path(self._path, name)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must be on the same file system and not exist yet."""
        target = self._new_path(path)
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"Could not move {self._path.toString()} to {path}")

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. Use only on folders this run created."""
        self._files.deleteOnExit(self._path)

    def remove_early(self) -> None:
        """Delete the folder now, but only if it was marked with ``remove_at_exit``."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)

    def _relative(self, statuses: object) -> list[str]:
        # Fetch the listing as one string, "{path,path}", to avoid three Py4J calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        root = self._files.makeQualified(self._path).toString().rstrip("/")
        return sorted(f",{listing[1:-1]}".split(f",{root}/")[1:])

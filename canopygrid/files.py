"""File utilities that resolve the file system from the path's scheme."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from urllib.parse import quote

import pyarrow.fs as arrow_fs
from pyspark.sql import SparkSession

from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)


class Location:
    """A file or directory, accessed using the session's Hadoop configuration.

    Methods take paths relative to this location.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(os.fspath(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def _at(self, name: str):
        return self._new_path(self._path, name) if name else self._path

    def is_folder(self, name: str = "") -> bool:
        return self._fs.isDirectory(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.is_folder(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(folder))
        )

    def fingerprint(self) -> str:
        """Return a fingerprint of every file's path, size and modification time, recursively."""
        pattern = (
            self._new_path(escape_glob(self.uri)) if self.is_folder() else self._path
        )
        stack = list(self._fs.globStatus(pattern) or [])
        files = []
        while stack:
            entry = stack.pop()
            if entry.isDirectory():
                stack += self._fs.listStatus(entry.getPath())
            else:
                path = entry.getPath().toString()
                files.append((path, entry.getLen(), entry.getModificationTime()))
        return f"{self.uri}: {hashlib.sha256(repr(sorted(files)).encode()).hexdigest()}"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.is_file(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._new_path(self._path, name), True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_task_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI with PyArrow, as the Hadoop client is unavailable inside tasks."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:(\w+):(?://([^/]*))?)?(.*)", uri
    ).groups()
    if scheme in (None, "file"):
        return arrow_fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(path)}")

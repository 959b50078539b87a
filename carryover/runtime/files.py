"""Small-file I/O through the Hadoop FileSystem API, supporting any file system Spark can read."""

from __future__ import annotations

import uuid
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's relative path, size and modification time."""

    name: str
    size: int
    changed: int


class Folder:
    """A folder on shared storage. Names are paths relative to the folder and may contain slashes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(self._conf)

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri_of(self, name: str) -> str:
        """Return a file's fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._locate(name)).toUri().toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def has_file(self, name: str) -> bool:
        return self.exists(name) and self._fs.getFileStatus(self._locate(name)).isFile()

    def qualified_path(self) -> str:
        """Return the folder's canonical, fully qualified path."""
        if self._fs.getUri().getScheme() == "file":
            return Path(self.absolute_path()).resolve().as_uri()
        return self._fs.makeQualified(self._locate("")).toString().rstrip("/")

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without a scheme or percent-encoding."""
        return self._fs.makeQualified(self._locate("")).toUri().getPath()

    def names_in(self, name: str) -> list[str]:
        """List the entries of a subfolder, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        ]

    def files_named(self, pattern: str) -> list[FileInfo]:
        """Recursively list files that match a glob pattern or are inside a matching subfolder."""
        root = self.absolute_path().rstrip("/")
        files = set()
        matches = []
        glob_prefix = ""
        while len(self._fs.globStatus(self._locate(f"{glob_prefix}*"))):
            matches += self._fs.globStatus(self._locate(glob_prefix + pattern))
            glob_prefix += "*/"
        while matches:
            if (status := matches.pop()).isDirectory():
                matches += self._fs.listStatus(status.getPath())
            else:
                name = status.getPath().toUri().getPath()[len(root) + 1 :]
                files.add(FileInfo(name, status.getLen(), status.getModificationTime()))
        return sorted(files)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise FileExistsError rather than overwrite an existing file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        self._fs.mkdirs(self._locate(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise (FileExistsError if self.exists(new_name) else OSError)(
                f"Can't create {self.path_of(new_name)}"
            )

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))


class TempFolder(Folder):
    """A uniquely named temporary folder created by this process. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/carryover-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._locate(""))

    def remove(self) -> None:
        self._fs.delete(self._locate(""), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._locate(""))

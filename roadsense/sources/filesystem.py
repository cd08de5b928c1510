"""File operations built on the Hadoop FileSystem API, so they work on any storage the cluster can access."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_globs(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.url: str = self._fs.makeQualified(path).toString().rstrip("/")

    def _path(self, name: str = ""):
        return self._hadoop_path(f"{self.url}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._path())

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path, or the file size if the path is a file."""
        return self._fs.getContentSummary(self._path()).getLength()

    def subfolders(self) -> list[str]:
        entries = self._fs.listStatus(self._path()) if self.holds("") else []
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def split_root(self) -> tuple[str, str]:
        """Return the filesystem's root URL and this directory's absolute path within it."""
        absolute_path = self._path().toUri().getPath().rstrip("/")
        return f"{self.url.removesuffix(absolute_path)}/", absolute_path

    def last_number(self, pattern: str) -> int:
        """Find the highest file number by exponential search, avoiding a listing. Assumes gapless numbering from 1."""
        number, step = 0, 1
        while step:
            if self.holds(pattern.format(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Raise ``FileExistsError`` if the destination exists."""
        if self.holds(new_name):
            raise FileExistsError(f"{self.url}/{new_name}")
        if not self._fs.rename(self._path(old_name), self._path(new_name)):
            raise OSError(f"cannot rename {old_name} to {new_name} in {self.url}")


class TemporaryFolder(Folder):
    """A randomly named temporary directory under ``parent``. This is the only kind of folder that is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path(), True)

    def remove_at_exit(self) -> None:
        self.create()
        self._fs.deleteOnExit(self._path())

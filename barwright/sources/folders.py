"""Folder operations through the Spark session's Hadoop FileSystem client."""

import posixpath
import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A handle to a folder that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        path = self._new_path(location)
        self._system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(path).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or folder exists."""
        return self._system.exists(self._path(name))

    def create(self, name: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(name))

    def subfolders(self, name: str = "", pattern: str = "*") -> list[str]:
        """Return the sorted names of the folders in `name` that match a glob pattern."""
        glob_filter = self._hadoop.GlobFilter(pattern)
        statuses = self._system.listStatus(self._path(name), glob_filter)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._system.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_dir: str, name: str) -> None:
        """Atomically rename `staging_dir` to `name`. Raise FileExistsError if `name` exists."""
        conflict = self.exists(name) or not self._system.rename(
            self._path(staging_dir), self._path(name)
        )
        # If a concurrent writer creates the target first, the rename nests `staging_dir` inside it.
        if conflict or self.exists(f"{name}/{posixpath.basename(staging_dir)}"):
            raise FileExistsError(f"{self.uri}/{name} already exists")

"""Folder operations on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Writer option that makes Spark write a _SUCCESS file, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Object stores have high per-request latency, so requests are issued concurrently.
MAX_PARALLEL_REQUESTS = 16


def validate_name(name: str) -> str:
    """Return a batch or load name, raising ``ValueError`` if it is not a safe folder name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"a batch name is a letter or digit, then those or '_.-': {name!r}"
        )
    return name


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Folder:
    """A folder whose entries are addressed by relative path. Used for metadata operations only."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._configuration = sc._jsc.hadoopConfiguration()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._file_system = root.getFileSystem(self._configuration)
        self._root = self._file_system.makeQualified(root)
        self.path: str = self._root.toString().rstrip("/")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Defaults to the folder itself."""
        return self._file_system.exists(self._entry(name))

    def size(self, name: str = "") -> int:
        """Return the size of an entry in bytes. Defaults to the folder itself."""
        return self._file_system.getContentSummary(self._entry(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        statuses = self._matching(pattern)
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def _matching(self, pattern: str):
        path = self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        return self._file_system.globStatus(path) or ()

    def hidden_data(self) -> list[str]:
        """Recursively list non-empty entries that Spark's readers skip as hidden."""
        candidates, parent_glob = [], ""
        while self._matching(f"{parent_glob}*"):
            candidates += self.glob(f"{parent_glob}[_.]*")
            parent_glob += "[!_.]*/"
        hidden = (
            name for name in candidates if not re.search(r"(\A|/)_[^/]*=[^/]*\Z", name)
        )
        return [name for name in hidden if self.size(name)]

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        self._file_system.mkdirs(self._root)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        stream = self._file_system.create(self._entry(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, creating the destination's parent folders."""
        target = self._entry(new_name)
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._entry(name), target):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def move_all(self, renames: Mapping[str, str]) -> None:
        """Rename multiple entries concurrently."""
        with ThreadPoolExecutor(MAX_PARALLEL_REQUESTS) as pool:
            list(pool.map(self.move, renames.keys(), renames.values()))

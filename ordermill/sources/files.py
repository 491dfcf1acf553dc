"""Read and write small control files on any Hadoop-compatible file system."""

import json
import threading
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._as_path(str(location))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.url = self._system.makeQualified(root).toString()

    def _path(self, rel_path: str):
        return self._as_path(f"{self.url}/{rel_path}")

    def exists(self, rel_path: str) -> bool:
        return self._system.exists(self._path(rel_path))

    def names(self, rel_path: str) -> list[str]:
        """Return a subfolder's sorted, non-hidden entries, or an empty list if it doesn't exist."""
        entries = (
            self._system.listStatus(self._path(rel_path))
            if self.exists(rel_path)
            else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, rel_path: str) -> str:
        stream = self._system.open(self._path(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        if self.exists(rel_path):
            raise FileExistsError(f"{self.url}/{rel_path}")
        parent, _, _ = rel_path.rpartition("/")
        temp_path = self._path(f"{parent}/.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(rel_path)):
            raise FileExistsError(f"{self.url}/{rel_path}")

    def remove(self, rel_path: str) -> None:
        self._system.delete(self._path(rel_path), True)

    def create_until_exit(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        path = self._as_path(self.url)
        if self._system.exists(path):
            raise FileExistsError(self.url)
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)


class Journal:
    """A single-writer log of numbered JSON files in a subfolder. The latest is the current state."""

    def __init__(self, folder: Folder, rel_path: str):
        self._folder = folder
        self._relative = rel_path
        self._lock = threading.Lock()
        names = folder.names(rel_path)
        self._number = int(names[-1].removesuffix(".json")) if names else 0
        self.latest: dict | None = (
            json.loads(folder.read_text(self._file(0))) if names else None
        )

    @property
    def latest_url(self) -> str:
        return f"{self._folder.url}/{self._file(0)}"

    def _file(self, offset: int) -> str:
        return f"{self._relative}/{self._number + offset:012d}.json"

    def catch_up(self) -> None:
        """Advance to the latest entry, reading any appended by other instances."""
        with self._lock:
            while self._folder.exists(self._file(1)):
                self._number += 1
                self.latest = json.loads(self._folder.read_text(self._file(0)))

    def append(self, entry: dict) -> None:
        """Append an entry. Raises FileExistsError if another writer appended one first."""
        with self._lock:
            self._folder.create_text(self._file(1), json.dumps(entry))
            self._number += 1
            self.latest = entry

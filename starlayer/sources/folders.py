"""Basic file operations for any Hadoop-compatible file system."""

import json
import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every session."""
        return self._fs.makeQualified(self._location).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._location).depth()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._fs.exists(self._location)

    def require(self) -> "Folder":
        """Return ``self``, or raise ``FileNotFoundError`` if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"There is no file or folder {self.path}")
        return self

    def create(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        entries = self._fs.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, without fetching the other names."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        matches = self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file."""
        temp_path = self._entry(f"_{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, self._entry(name))

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _rename(self, source, target) -> None:
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"Cannot rename {source.toString()} to {target.toString()}")


class OwnFolder(Folder):
    """A uniquely named subdirectory owned by the current run. Only these directories are ever moved or deleted.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *error) -> None:
        self.remove()

    def hand_over(self, name: str, target: Folder) -> None:
        """Move the entry ``name`` to ``target``, which must not already exist."""
        self._fs.mkdirs(target._location.getParent())
        self._rename(self._entry(name), target._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.create()
        self._fs.deleteOnExit(self._location)


class MetadataLog:
    """A persistent, append-only log of small JSON records in which the latest is current. Assumes a single writer."""

    _RECORDS = "[0-9]*.json"

    def __init__(self, folder: Folder):
        self.folder = folder

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if the log is empty."""
        name = self.folder.last_name(self._RECORDS)
        return json.loads(self.folder.read_text(name)) if name else {}

    def add(self, record: dict) -> None:
        """Append ``record`` to the log."""
        name = self.folder.last_name(self._RECORDS)
        next_version = int(name.removesuffix(".json")) + 1 if name else 1
        self.folder.write_text(
            f"{next_version:010d}.json", json.dumps(record, indent=1)
        )

"""Hadoop file system operations that Spark's readers and writers do not provide."""

import os
import uuid
from collections.abc import Sequence
from contextlib import closing
from threading import Lock

from pyspark.sql import SparkSession

# Rename can overwrite on some file systems. This lock only prevents races within one process.
_rename_lock = Lock()


class FileSystemClient:
    """Directory listings, sizes and small-file I/O using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in query plans."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at the location."""
        fs, path = self._locate(location)
        return fs.exists(path)

    def children(self, folder: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        fs, path = self._locate(folder)
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return [status.getPath().getName() for status in statuses]

    def partitions(self, folder: str, partition_cols: Sequence[str]) -> list[str]:
        """List the relative partition paths under a directory, or ``[""]`` if unpartitioned."""
        if not partition_cols:
            return [""]
        return [
            f"{name}/{subpath}".rstrip("/")
            for name in sorted(self.children(folder))
            if name.startswith(f"{partition_cols[0]}=")
            for subpath in self.partitions(f"{folder}/{name}", partition_cols[1:])
        ]

    def size(self, folder: str) -> tuple[int, int]:
        """Return the file count and total bytes under a directory, or zeros if it is missing."""
        fs, path = self._locate(folder)
        if not fs.exists(path):
            return 0, 0
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, location: str) -> str:
        """Read a small file into a string."""
        fs, path = self._locate(location)
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def publish_text(self, location: str, text: str) -> bool:
        """Atomically create a file with the given text. Return False if it already exists."""
        fs, path = self._locate(self.qualified(location))
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        published = (
            _try_hard_link(temp_path, path)
            if fs.getUri().getScheme() == "file"
            else None
        )
        if published is None:
            with _rename_lock:
                published = not fs.exists(path) and fs.rename(temp_path, path)
        fs.delete(temp_path, False)
        if not published and not fs.exists(path):
            raise OSError(f"{location} could not be written")
        return published

    def remove(self, folder: str) -> None:
        """Recursively delete a directory. Use only on directories the caller created."""
        fs, path = self._locate(folder)
        fs.delete(path, True)

    def _locate(self, location: str):
        path = self._hadoop_path(location)
        return path.getFileSystem(self._settings), path


def _try_hard_link(source_path, target_path) -> bool | None:
    """Hard-link a local or mounted file. Return False if the target exists, None if unsupported.

    Unlike a rename, a link never overwrites a file that another process has just created.
    """
    try:
        os.link(source_path.toUri().getPath(), target_path.toUri().getPath())
    except FileExistsError:
        return False
    except OSError:
        return None
    return True

"""Basic file operations on any Hadoop file system available to the Spark session."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import DataFrame, SparkSession

# Object store listings have high latency but parallelize well.
_LISTING_THREADS, _FOLDERS_PER_CALL = 16, 32


@dataclass(frozen=True)
class FolderEntry:
    """A file or folder whose ``path`` is relative to the listing root. Any other metadata requires a JVM call."""

    path: str
    _statuses: JavaObject
    _index: int

    def is_folder(self) -> bool:
        return self._status.isDirectory()

    def size(self) -> int:
        return self._status.getLen()

    @cached_property
    def _status(self) -> JavaObject:
        return self._statuses[self._index]


class Folder:
    """A path on one of the session's Hadoop file systems. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if the folder does not exist."""
        return (
            sorted(entry.path for entry in self.entries_of([""]))
            if self.is_folder()
            else []
        )

    def entries_of(self, folders: Sequence[str]) -> Iterator[FolderEntry]:
        """List the entries of ``folders``, which are given as paths relative to this folder."""
        root = self.full_path().rstrip("/")
        bridge = _get_path_bridge(self.spark._jvm)

        def list_batch(batch: Sequence[str]) -> list[FolderEntry]:
            statuses = self._files.listStatus(
                bridge.to_jvm(f"{root}/{folder}" for folder in batch)
            )
            return [
                FolderEntry(path[len(root) + 1 :], statuses, i)
                for i, path in enumerate(bridge.paths_of(statuses))
            ]

        batches = [
            folders[start : start + _FOLDERS_PER_CALL]
            for start in range(0, len(folders), _FOLDERS_PER_CALL)
        ]
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            return chain.from_iterable(
                (pool.map if len(batches) > 1 else map)(list_batch, batches)
            )

    def uri(self) -> str:
        """Return the fully qualified URI, with special characters percent-encoded."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the URI for PyArrow, which uses the s3 scheme instead of Hadoop's s3a."""
        return re.sub(r"\As3a:", "s3:", self.uri())

    def full_path(self) -> str:
        """Return the fully qualified path without percent-encoding, as Spark expects it."""
        return self._files.makeQualified(self._location).toString()

    def is_smaller_than(self, n_bytes: int) -> bool:
        """Return whether the files under this path total less than ``n_bytes``. Listing stops at that threshold."""
        total_bytes = 0
        entries = self._files.listFiles(self._location, True)
        while total_bytes < n_bytes and entries.hasNext():
            total_bytes += entries.next().getLen()
        return total_bytes < n_bytes

    def mark(self, name: str) -> None:
        """Create an empty marker file. Because it has no content, creation is atomic even on an object store."""
        self._files.create((self / name)._location, True).close()

    def remove(self) -> None:
        """Delete the folder recursively. Use only for temporary data that the library created in the current run."""
        self._files.delete(self._location, True)


class _PathBridge:
    """Transfers paths to and from the JVM as one delimited string, avoiding a Py4J call per path."""

    def __init__(self, jvm: JVMView) -> None:
        self._split = jvm.org.apache.commons.lang3.StringUtils.split
        self._as_sequence = jvm.scala.Predef.genericWrapArray
        self._as_paths = jvm.org.apache.hadoop.util.StringUtils.stringToPath
        self._paths_of = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths

    def to_jvm(self, paths: Iterable[str]) -> JavaObject:
        return self._as_paths(self._split("\0".join(paths), "\0"))

    def paths_of(self, statuses: JavaObject) -> list[str]:
        return list(
            filter(
                None,
                self._as_sequence(self._paths_of(statuses)).mkString("\0").split("\0"),
            )
        )


_get_path_bridge = cache(_PathBridge)


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files. ``DataFrame.inputFiles`` would fetch their names from the JVM one by one."""
    return len(df._jdf.inputFiles())

"""Datasets with atomic commits, so readers never see a partial write.

Spark's overwrite mode clears a folder before writing to it, so a concurrent reader or a crash mid-write finds the
data missing. Here each write goes to its own folder and becomes visible only once its commit marker exists::

    services/
        _commits/000000001-5f2c9a1e.replace
        _commits/000000002-b07d33c4.append
        commit=000000001-5f2c9a1e/part-....csv
        commit=000000002-b07d33c4/part-....csv

This module never deletes or renames files, so in-flight reads of superseded folders can always finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from trackloom.session import empty_dataframe
from trackloom.sources.folders import Folder

# CSV with a header row and quotes escaped by doubling. Spark's defaults would trim values and escape with a backslash.
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# With a nullValue that never occurs, an unquoted empty field is read as null and a quoted one as an empty string.
READ_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": "\0",
    },
}
# Multiline CSV files are not splittable and are read by a single task, so cap the number of rows per file.
_MAX_ROWS_PER_FILE = {"parquet": 0, "csv": 200_000}


class ConcurrentWriteError(RuntimeError):
    """Raised when a dataset is modified during a write that was derived from it."""


class WriteMode(StrEnum):
    """How a commit affects previously committed data."""

    APPEND = "append"
    REPLACE = "replace"
    REPLACE_PARTITIONS = "replace-partitions"
    FOLD = "fold"


@dataclass(frozen=True)
class Commits:
    """Tracks the numbered commit folders under a path and the markers that determine which are active."""

    spark: SparkSession
    path: str

    def new_folder(self) -> str:
        """Return an unused folder for the next write. A random suffix avoids collisions between retries and shards."""
        markers = self._markers.names()
        commit_number = int(markers[-1].partition("-")[0]) + 1 if markers else 1
        return f"{self.path}/commit={commit_number:09d}-{uuid.uuid4().hex[:8]}"

    def batch_folder(self, batch_id: int) -> str | None:
        """Return an unused folder for a micro-batch, or None if it is already committed. Needs no directory listing."""
        for name in (f"{batch_id + 1:09d}-{attempt:08d}" for attempt in count()):
            if (self._markers / f"{name}.{WriteMode.APPEND}").exists():
                return None
            if not Folder(self.spark, f"{self.path}/commit={name}").exists():
                return f"{self.path}/commit={name}"

    def plan_fold(self) -> tuple[list[str], str]:
        """Return the active folders and the target folder to compact them into.

        The target's name sorts directly after theirs and encodes the current number of commit markers.
        """
        markers = self._markers.names()
        name = f"{markers[-1].partition('-')[0]}-of{len(markers):09d}-{uuid.uuid4().hex[:8]}"
        return self._folders_of(markers), f"{self.path}/commit={name}"

    def version(self) -> int:
        return len(self._markers.names())

    def commit(self, folder: str, mode: WriteMode) -> None:
        """Make a fully written folder visible to readers."""
        self._markers.mark(f"{folder.rpartition('=')[2]}.{mode}")

    def current_folders(self) -> list[str]:
        """Return the active commit folders, or their partition folders if any partitions have been replaced."""
        return self._folders_of(self._markers.names())

    def _folders_of(self, markers: list[str]) -> list[str]:
        commits = self._since_last_replacement(markers)
        if all(mode != WriteMode.REPLACE_PARTITIONS for _, mode in commits):
            return [folder for folder, _ in commits]
        by_partition: dict[str, list[str]] = {}
        for folder, mode in commits:
            for partition in (
                name for name in Folder(self.spark, folder).names() if "=" in name
            ):
                retained_folders = (
                    by_partition.get(partition, []) if mode == WriteMode.APPEND else []
                )
                by_partition[partition] = [*retained_folders, f"{folder}/{partition}"]
        return [folder for folders in by_partition.values() for folder in folders]

    def _since_last_replacement(
        self, markers: list[str]
    ) -> list[tuple[str, WriteMode]]:
        commits = []
        for n_prior_markers, marker in enumerate(markers):
            name, _, mode = marker.partition(".")
            # Ignore a compaction that missed a slower concurrent writer's commit, so that commit is never lost.
            if mode == WriteMode.FOLD and f"-of{n_prior_markers:09d}-" not in name:
                continue
            if mode in (WriteMode.REPLACE, WriteMode.FOLD):
                commits.clear()
            commits.append((f"{self.path}/commit={name}", WriteMode(mode)))
        return commits

    @property
    def _markers(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_commits")


@dataclass(frozen=True)
class WriteResult:
    """The row count and output folder of a single write."""

    n_rows: int
    folder: str


@dataclass(frozen=True)
class Dataset:
    """A dataset with a fixed schema, stored as Parquet or as CSV with a header row.

    Attributes:
        partition_by: Partition column. Each value gets its own folder and can be read independently.
        sort_by: Columns to sort by within each file.
        gather: Whether to shuffle before writing to reduce the files per partition. Best disabled for large rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    gather: bool = True

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows without modifying existing data. Nothing is committed if ``df`` is empty."""
        result = self._write(df)
        if result.n_rows:
            self._commits.commit(result.folder, WriteMode.APPEND)
        return result

    def append_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Append a micro-batch from the dataset's only streaming writer. Return False if it is already committed."""
        folder = self._commits.batch_folder(batch_id)
        if folder and self._write(df, folder).n_rows:
            self._commits.commit(folder, WriteMode.APPEND)
        return bool(folder)

    def fold(self, transform: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Compact all commits into a single equivalent commit. Concurrent appends are safe."""
        if self.version():
            source_folders, target_folder = self._commits.plan_fold()
            self._write(transform(self._read(source_folders)), target_folder)
            self._commits.commit(target_folder, WriteMode.FOLD)

    def replace(self, df: DataFrame) -> WriteResult:
        """Overwrite the dataset with ``df``, which may be derived from the dataset itself."""
        result = self._write(df)
        self._commits.commit(result.folder, WriteMode.REPLACE)
        return result

    def replace_partitions(
        self,
        df: DataFrame,
        extra_partitions: Sequence[object] = (),
        based_on: int | None = None,
    ) -> WriteResult:
        """Overwrite only the partitions present in ``df`` or listed in ``extra_partitions``.

        Raises:
            ConcurrentWriteError: If ``based_on`` is given and no longer matches the current :meth:`version`.
        """
        if self.partition_by is None:
            raise ValueError(f"{self.path} has no partitions")
        result = self._write(df)
        for value in extra_partitions:
            Folder(self.spark, f"{result.folder}/{self.partition_by}={value}").mark(
                "_replaced"
            )
        if based_on is not None and based_on != self.version():
            raise ConcurrentWriteError(
                f"{self.path} changed while it was being written"
            )
        self._commits.commit(result.folder, WriteMode.REPLACE_PARTITIONS)
        return result

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._commits.version()

    def folders(self) -> list[str]:
        """Return the folders that make up the current snapshot."""
        return self._commits.current_folders()

    def read(self) -> DataFrame:
        """Read a snapshot of the committed rows, empty if there are none. Later commits do not affect it."""
        return self._read(self.folders())

    def read_written(self, result: WriteResult) -> DataFrame:
        """Read the rows of a single write."""
        return self._read([result.folder] if result.n_rows else [])

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the dataset's columns in schema order."""
        return df.to(self.schema.toNullable())

    @property
    def _commits(self) -> Commits:
        return Commits(self.spark, self.path)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.options(
            basePath=self.path, **READ_OPTIONS[self.file_format]
        )
        return self.conform(reader.load(folders, self.file_format, self.schema))

    def _write(self, df: DataFrame, folder: str | None = None) -> WriteResult:
        observation = Observation()
        folder = folder or self._commits.new_folder()
        options = {
            "maxRecordsPerFile": _MAX_ROWS_PER_FILE[self.file_format],
            **WRITE_OPTIONS[self.file_format],
        }
        self._laid_out(df).observe(observation, F.count("*").alias("n")).write.save(
            folder, self.file_format, partitionBy=self.partition_by, **options
        )
        return WriteResult(observation.get["n"], folder)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = self.conform(df)
        sort_cols = list(self.sort_by)
        if self.partition_by:
            # Rebalancing coalesces each small partition into one file and splits large ones across many tasks.
            df = df.hint("rebalance", self.partition_by) if self.gather else df
            sort_cols.insert(0, self.partition_by)
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts by key.

    An upsert writes only its own rows, so its cost does not grow with the table; rows are deduplicated by key
    on read. Once more than ``max_loads`` upserts have accumulated, they are compacted into one commit.

    Attributes:
        winners: Selects the rows to keep for each key. The choice must depend only on the row values, which
            makes upserts order-independent and idempotent.
    """

    dataset: Dataset
    winners: Callable[[DataFrame], DataFrame]
    max_loads: int = 16

    def upsert(self, df: DataFrame) -> None:
        self.dataset.append(self.winners(self.dataset.conform(df)))
        if len(self.dataset.folders()) > self.max_loads:
            self.dataset.fold(self.winners)

    def read(self) -> DataFrame:
        return self.dataset.conform(self.winners(self.dataset.read()))


def count_table_rows(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, with its name in the ``name_col`` column and its row count in ``n_rows``."""
    counts = (
        df.select(lit(name).alias(name_col), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)

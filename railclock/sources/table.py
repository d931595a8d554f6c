"""Versioned Parquet tables with atomic commits.

Plain Parquet has no MERGE, and an overwrite destroys data that the same job is still reading. So every
write goes to a new directory, and a small numbered manifest then lists the directories that make up the table::

    <table>/data/write=<id>/[<date column>=<date>/]part-*.parquet
    <table>/versions/<number>.json

A job that fails before committing its manifest leaves the table unchanged, and unaffected partitions
keep their files. A table supports one writer at a time and any number of readers.

``reclaim`` deletes only unreferenced directories written by the current process. Those left by earlier
processes are listed by ``unused_folders`` for storage-level cleanup.
"""

import copy
import json
import time
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from railclock.sources.folder import Folder

# Partitions are named by ISO date. These sentinels cover null dates and unpartitioned tables.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
UNPARTITIONED = ""

# Default retention for replaced data, so that readers that started before a commit can finish.
READER_GRACE_PERIOD = timedelta(minutes=15)

# Per table, the data directories written by this process and the time at which each became unreferenced.
_WRITTEN_BY_PROCESS: dict[str, dict[str, float | None]] = defaultdict(dict)


class Load(NamedTuple):
    """An idempotency key: a source and an increasing sequence number. A table commits each load at most once."""

    source: str
    number: int

    @classmethod
    def at(cls, source: str, load_time: date | datetime) -> "Load":
        """Return the load for a date or minute, numbered yyyyMMddHHmm."""
        return cls(source, int(f"{load_time:%Y%m%d%H%M}"))


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. Version 0 represents a table that does not exist yet."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def used_folders(self) -> set[str]:
        """Return the data directories referenced by this version."""
        return {folder for folders in self.folders.values() for folder in folders}

    def holds(self, load: Load | None) -> bool:
        """Return whether this load, or a later one from the same source, has been committed."""
        return load is not None and self.loads.get(load.source, -1) >= load.number


class Table:
    """A versioned table, optionally partitioned by a date column and sorted by another within each partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self._folder = Folder(spark, path)
        self._latest = TableVersion()
        self._follows_writes = True

    def pinned(self) -> "Table":
        """Return a snapshot pinned to the current version, for consistent reads during concurrent writes."""
        self.version()
        snapshot = copy.copy(self)
        snapshot._follows_writes = False
        return snapshot

    def version(self, version_number: int | None = None) -> TableVersion:
        """Return the given version, by default the latest."""
        if version_number is None:
            if self._follows_writes and self._folder.exists(
                _version_file_path(self._latest.number + 1)
            ):
                self._latest = self.version(self._last_number(self._latest.number + 1))
            return self._latest
        return (
            TableVersion(
                **json.loads(self._folder.read(_version_file_path(version_number)))
            )
            if version_number
            else TableVersion()
        )

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return self.version().number > 0

    def holds(self, load: Load | None) -> bool:
        """Return whether this load, or a later one from the same source, has been committed."""
        return self.version().holds(load)

    def partitions(self) -> set[str]:
        """Return the names of the table's partitions."""
        return set(self.version().folders)

    def changed_since(self, version_number: int) -> set[str]:
        """Return the partitions added, rewritten or dropped since the given version."""
        old_folders = self.version(version_number).folders
        new_folders = self.version().folders
        return {
            name
            for name in old_folders.keys() | new_folders.keys()
            if old_folders.get(name) != new_folders.get(name)
        }

    def partition_name(self) -> Column:
        """Return an expression for each row's partition name."""
        if not self.partition_by:
            return lit(UNPARTITIONED)
        return expr(f"coalesce(string(`{self.partition_by}`), '{NULL_PARTITION}')")

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition names in ``df``: at most one per calendar day."""
        if not self.partition_by:
            return {UNPARTITIONED}
        return {
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, by default all, at the current version. Later writes do not affect the result."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(version.schema)
        names = version.folders if partitions is None else partitions
        paths = [
            f"{self.path}/data/{folder}"
            for name in sorted(names)
            for folder in version.folders.get(name, [])
        ]
        if not paths:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the partitions from ``start_date`` to ``end_date``, inclusive."""
        return self.read(
            {
                name
                for name in self.partitions() - {NULL_PARTITION}
                if start_date <= date.fromisoformat(name) <= end_date
            }
        )

    def together_with(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Union ``df`` with any existing rows in the given partitions, by default all."""
        existing_partitions = (
            self.partitions()
            if partitions is None
            else self.partitions().intersection(partitions)
        )
        return (
            df.unionByName(self.read(existing_partitions))
            if existing_partitions
            else df
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        load: Load | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        base = self.version()
        if base.holds(load):
            return
        new_folders = self._write(df)
        if partitions is None:
            retained_folders = {}
        elif unexpected_partitions := new_folders.keys() - set(partitions):
            raise ValueError(
                f"rows for {sorted(unexpected_partitions)} lie outside the partitions being replaced"
            )
        else:
            retained_folders = {
                name: folders
                for name, folders in base.folders.items()
                if name not in partitions
            }
        if retained_folders:
            self._check_columns(base, df)
        self._publish(
            replace(
                base,
                schema=df.schema.jsonValue(),
                folders=retained_folders | new_folders,
            ),
            load,
            notes,
        )

    def append(
        self, df: DataFrame, load: Load | None = None, notes: Mapping | None = None
    ) -> None:
        """Append ``df`` without rewriting existing data."""
        base = self.version()
        if base.holds(load):
            return
        if base.folders:
            self._check_columns(base, df)
        # Rebalance to avoid small files: an append often has just a few rows from each task of a large scan.
        new_folders = self._write(df if self.partition_by else df.hint("rebalance"))
        merged_folders = {
            name: base.folders.get(name, []) + folders
            for name, folders in new_folders.items()
        }
        self._publish(
            replace(
                base,
                schema=df.schema.jsonValue(),
                folders=base.folders | merged_folders,
            ),
            load,
            notes,
        )

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop the given partitions from the table."""
        base = self.version()
        retained_folders = {
            name: folders
            for name, folders in base.folders.items()
            if name not in partitions
        }
        if retained_folders != base.folders:
            self._publish(replace(base, folders=retained_folders))

    def compact(self, max_fragments: int = 1) -> None:
        """Rewrite partitions that appends have fragmented across more than ``max_fragments`` directories."""
        fragmented_partitions = {
            name
            for name, folders in self.version().folders.items()
            if len(folders) > max_fragments
        }
        if fragmented_partitions:
            self.replace(self.read(fragmented_partitions), fragmented_partitions)

    def unused_folders(self) -> list[str]:
        """List data directories that the latest version does not reference: replaced, dropped or uncommitted."""
        referenced = self.version().used_folders()
        all_folders = (
            folder
            for write_dir in self._folder.names("data")
            for (folder,) in self._folders_of(write_dir).values()
        )
        return [
            f"{self.path}/data/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def reclaim(self, grace_period: timedelta = READER_GRACE_PERIOD) -> int:
        """Delete directories written by this process and unreferenced for ``grace_period``; return the bytes freed.

        Output of its failed writes is deleted immediately, since no reader has seen it. Call only between writes.
        """
        unreferenced_since = _WRITTEN_BY_PROCESS[self.path]
        freed_bytes = 0
        referenced = self.version().used_folders()
        for folder in unreferenced_since.keys() - referenced:
            if (
                unreferenced_since[folder] is not None
                and unreferenced_since[folder]
                <= time.time() - grace_period.total_seconds()
            ):
                write_dir = f"data/{folder.partition('/')[0]}"
                freed_bytes += self._folder.size(f"data/{folder}")
                self._folder.remove(f"data/{folder}")
                if self._folder.count(write_dir) == self._folder.exists(
                    f"{write_dir}/_SUCCESS"
                ):
                    self._folder.remove(write_dir)
                del unreferenced_since[folder]
        return freed_bytes

    def stored_rows(self) -> DataFrame:
        """Return one zero-column row for each row in the table's data files, including unreferenced files."""
        if not self._folder.exists("data"):
            return self.spark.range(0).select()
        reader = self.spark.read.schema(StructType()).options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.parquet(f"{self.path}/data")

    def _last_number(self, known_version: int) -> int:
        """Find the latest version number by exponential search, which relies on versions having no gaps."""
        step = 1
        while self._folder.exists(_version_file_path(known_version + step)):
            known_version = known_version + step
            step = 2 * step
        while step := step // 2:
            known_version += step * self._folder.exists(
                _version_file_path(known_version + step)
            )
        return known_version

    def _check_columns(self, base: TableVersion, df: DataFrame) -> None:
        table_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(base.schema)
        }
        if mismatched_columns := table_dtypes.items() ^ set(df.dtypes):
            raise ValueError(
                f"the new rows and those of {self.path} differ in the columns {sorted(mismatched_columns)}"
            )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Distribute and sort rows across write tasks."""
        if not self.partition_by:
            return df
        # Unlike repartition, the rebalance hint lets Spark split a skewed date across many tasks.
        sort_columns = filter(None, [self.partition_by, self.cluster_by])
        return df.hint("rebalance", self.partition_by).sortWithinPartitions(
            *sort_columns
        )

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        unreferenced_since = _WRITTEN_BY_PROCESS[self.path]
        unreferenced_since[write_dir] = 0
        self._laid_out(df).write.parquet(
            f"{self.path}/data/{write_dir}", partitionBy=self.partition_by
        )
        if new_folders := self._folders_of(write_dir):
            del unreferenced_since[write_dir]
            unreferenced_since.update({folder: 0 for (folder,) in new_folders.values()})
        return new_folders

    def _folders_of(self, write_dir: str) -> dict[str, list[str]]:
        if not self.partition_by:
            return {UNPARTITIONED: [write_dir]}
        prefix = f"{self.partition_by}="
        names = self._folder.names(f"data/{write_dir}")
        return {
            name.removeprefix(prefix): [f"{write_dir}/{name}"]
            for name in names
            if name.startswith(prefix)
        }

    def _publish(
        self,
        pending_version: TableVersion,
        load: Load | None = None,
        notes: Mapping | None = None,
    ) -> None:
        version = replace(
            pending_version,
            number=pending_version.number + 1,
            loads=pending_version.loads | dict([load] if load else []),
            notes={**pending_version.notes, **(notes or {})},
        )
        self._folder.publish(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        self._latest = version
        unreferenced_since = _WRITTEN_BY_PROCESS[self.path]
        referenced = version.used_folders()
        unreferenced_since.update(
            {
                folder: time.time()
                for folder in unreferenced_since.keys() - referenced
                if unreferenced_since[folder] is None
            }
        )
        unreferenced_since.update(dict.fromkeys(unreferenced_since.keys() & referenced))


def _version_file_path(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"

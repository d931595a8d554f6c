"""The data lake: JSON files that land under ``datafiles/`` and are archived under ``processed/``.

File listings are DataFrames, and a load archives exactly the files that it listed and read. Spark reads file
contents through the session's own connectors. Executor tasks list, write and move files, which Spark cannot do,
and fetch the few files that its readers skip, such as empty ones, which must be reported as corrupt.
"""

import posixpath
import re
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, rlike, startswith, substr

from railclock.sources import object_tasks
from railclock.sources.folder import Folder, get_storage_location
from railclock.sources.packed import CompactedArchive
from railclock.sources.scratch import materialize

LANDING_DIR = "datafiles"
ARCHIVE_DIR = "processed"

_LISTING_SCHEMA = "file_path string, modified_at timestamp, n_bytes bigint"


def is_landed_file() -> Column:
    """True if ``file_path`` is eligible for ingestion: a ``.json`` file directly in the landing directory."""
    return rlike("file_path", lit(rf"\A{LANDING_DIR}/[^/]*\.json\z"))


def decode_file_bodies(files_df: DataFrame) -> DataFrame:
    """Decode each file's ``body`` from binary to string, or to null if it is not valid UTF-8."""
    return files_df.withColumn("body", expr("try_validate_utf8(string(body))"))


class Lake:
    """The files under one root directory on shared storage.

    Staging files, the compacted archive and superseded files are stored outside the root in ``annex``, an
    auxiliary directory on the same file system that defaults to ``<root>.annex``.
    """

    def __init__(self, spark: SparkSession, root: str, annex: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root).uri().rstrip("/")
        if not annex and not urlsplit(self.root).path:
            raise ValueError(
                f"a lake that fills all of {self.root} needs an annex elsewhere"
            )
        self.annex = (
            Folder(spark, annex).uri().rstrip("/") if annex else f"{self.root}.annex"
        )
        self._root_address, self._annex_address = get_storage_location(
            spark, self.root
        ), get_storage_location(spark, self.annex)

    def superseded(self) -> "Lake":
        """Return a lake of the files that were replaced during archiving by others of the same name."""
        return Lake(
            self.spark, f"{self.annex}/{object_tasks.SUPERSEDED_DIR}", self.annex
        )

    def packed(self) -> CompactedArchive:
        """Return the table that archived files are compacted into."""
        return CompactedArchive(self.spark, f"{self.annex}/packed")

    def files(self, prefix: str = "") -> DataFrame:
        """Recursively list ``file_path``, ``modified_at`` and ``n_bytes`` of files whose path starts with ``prefix``.

        The listing is materialized eagerly, so it is unaffected by files that land or move afterwards.
        """
        top_level_df = self._contents(prefix.rpartition("/")[0]).filter(
            startswith("file_path", lit(prefix))
        )
        repartitioned_df = top_level_df.repartition(
            self.spark.sparkContext.defaultParallelism, "file_path"
        )
        return materialize(
            self._open_folders(repartitioned_df, recursive=True), "listing"
        )

    def landed_files(self) -> DataFrame:
        """Return a materialized listing of the files awaiting ingestion, with the same schema as ``files``."""
        return materialize(self.scan_landed(), "listing")

    def scan_landed(self) -> DataFrame:
        """Like ``landed_files``, but lazy: every action lists the directory again. For callers that persist it."""
        return self._contents(LANDING_DIR).filter(is_landed_file())

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add each listed file's text as ``body``, or null if it is not valid UTF-8."""
        return decode_file_bodies(self.read_bytes(listing_df))

    def read_bytes(self, listing_df: DataFrame) -> DataFrame:
        """Add each listed file's bytes as ``body``."""
        bounds = (
            "min(file_path)",
            "max(file_path)",
            "unix_millis(min(modified_at))",
            "unix_millis(max(modified_at))",
        )
        min_path, max_path, min_mtime_millis, max_mtime_millis = listing_df.selectExpr(
            *bounds
        ).first()
        files_df = listing_df.withColumn("body", lit(None).cast("binary"))
        if min_path is not None:
            readable_df = self._readable(
                posixpath.dirname(posixpath.commonprefix([min_path, max_path])),
                min_mtime_millis,
                max_mtime_millis,
            )
            skipped_df = listing_df.join(readable_df, "file_path", "left_anti")
            fetched_df = skipped_df.mapInArrow(
                partial(object_tasks.read_files, self._root_address), files_df.schema
            )
            files_df = listing_df.join(readable_df, "file_path").unionByName(fetched_df)
        return files_df

    def put(self, files_df: DataFrame) -> None:
        """Write each row's ``body`` to its ``file_path``."""
        contents_df = files_df.selectExpr("file_path", "binary(body)")
        contents_df.foreachPartition(
            partial(object_tasks.put_files, self._root_address, self._annex_address)
        )

    def move(self, moves_df: DataFrame) -> None:
        """Move listed files to their ``target`` paths; a null target marks a file as superseded.

        Files that were modified or removed since they were listed are skipped.
        """
        move_args_df = moves_df.selectExpr(
            "file_path", "unix_millis(modified_at)", "n_bytes", "target"
        )
        repartitioned_df = move_args_df.repartition(
            self.spark.sparkContext.defaultParallelism, "file_path"
        )
        repartitioned_df.foreachPartition(
            partial(object_tasks.move_files, self._root_address, self._annex_address)
        )

    def _contents(self, folder: str) -> DataFrame:
        """List a directory's immediate files and subdirectories."""
        null_columns = [
            expr("timestamp(NULL) AS modified_at"),
            expr("bigint(NULL) AS n_bytes"),
        ]
        folder_df = self.spark.range(1, numPartitions=1).select(
            lit(f"{folder}/").alias("file_path"), *null_columns
        )
        return self._open_folders(folder_df, recursive=False)

    def _open_folders(self, listing_df: DataFrame, recursive: bool) -> DataFrame:
        return listing_df.mapInArrow(
            partial(object_tasks.open_folders, self._root_address, recursive),
            _LISTING_SCHEMA,
        )

    def _readable(
        self, folder: str, min_mtime_millis: int, max_mtime_millis: int
    ) -> DataFrame:
        """Return ``file_path`` and ``body`` of Spark-readable files under ``folder`` modified in the given range."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self.root}/{folder}")
        files_df = self.spark.read.load(
            escaped_path, "binaryFile", recursiveFileLookup=True
        )
        mtime_range = f"BETWEEN timestamp_millis({min_mtime_millis}) AND timestamp_millis({max_mtime_millis})"
        # Hadoop cannot open a file with a colon in its name.
        return files_df.filter(
            f"length > 0 AND modificationTime {mtime_range} AND _metadata.file_name NOT LIKE '%:%'"
        ).select(
            substr("path", lit(len(self.root) + 2)).alias("file_path"),
            col("content").alias("body"),
        )

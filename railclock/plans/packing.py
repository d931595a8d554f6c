"""Compact the archive's small files into a table from which each file can be restored byte for byte.

Compaction never deletes the originals. ``find_redundant_originals`` lists those whose compacted copy has been read
back and verified, so storage cleanup can safely remove them: a backfill reads compacted and uncompacted files alike.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_extract, sha2, startswith

from railclock.functions.times import collection_time, utc_date
from railclock.sources.lake import ARCHIVE_DIR, Lake
from railclock.sources.packed import LISTING_COLUMNS, CompactedArchive
from railclock.sources.scratch import temporary_results

_FILE_VERSION_KEY = ["file_path", "content_sha256"]


def _list_archived_files(lake: Lake) -> DataFrame:
    return lake.files(f"{ARCHIVE_DIR}/").filter("endswith(file_path, '.json')")


def read_files_with_metadata(lake: Lake, listing: DataFrame) -> DataFrame:
    """Read each listed file's ``body``, adding its ``content_sha256`` and the ``stamp_date`` from its name, if any."""
    files = lake.read_bytes(listing).withColumn(
        "stamp", regexp_extract("file_path", r"(.{16})\.json\z", 1)
    )
    metadata_columns = {
        "content_sha256": sha2("body", 256),
        "stamp_date": utc_date(collection_time("stamp")),
    }
    return files.withColumns(metadata_columns).drop("stamp")


def compact_archive(lake: Lake) -> None:
    """Add archived ``.json`` files that are missing from the lake's compacted table, regardless of their content.

    Only new files are read and only their date partitions are rewritten, in a single commit, so an interrupted run
    is safe to retry. If a path reappears with different content, the table keeps both versions.
    """
    table = lake.packed()
    with temporary_results(lake.spark, "packing") as scratch:
        listing = _list_archived_files(lake)
        if table.exists():
            listing = scratch.store(
                listing.join(table.read(), LISTING_COLUMNS, "left_anti")
            )
            if listing.isEmpty():
                return
        rows = scratch.store(
            read_files_with_metadata(lake, listing).withColumn(
                "packing", lit(table.version().number + 1)
            )
        )
        dates = table.partitions_of(rows)
        if table.exists():
            rows = rows.unionByName(
                table.read(dates).join(rows, _FILE_VERSION_KEY, "left_anti")
            )
        table.replace(rows, dates)


def find_redundant_originals(lake: Lake) -> DataFrame:
    """List the archived files that match a compacted copy, verified by hashing the bytes of both."""
    copies = (
        lake.packed()
        .read()
        .select("file_path", sha2("body", 256).alias("content_sha256"))
    )
    return (
        read_files_with_metadata(lake, _list_archived_files(lake))
        .join(copies, _FILE_VERSION_KEY, "left_semi")
        .select(*LISTING_COLUMNS, "content_sha256")
    )


def restore_files(table: CompactedArchive, lake: Lake, prefix: str = "") -> None:
    """Restore the latest version of each compacted file whose path starts with ``prefix``, skipping existing files."""
    with temporary_results(lake.spark, "restore"):
        matching_files = table.latest().filter(startswith("file_path", lit(prefix)))
        lake.put(matching_files.join(lake.files(prefix), "file_path", "left_anti"))

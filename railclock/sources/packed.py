"""Archived files compacted into table rows: a few large files per day instead of one every five minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from railclock.operators.joins import null_safe_join
from railclock.sources.table import Table

# The file metadata in a listing. Files that match on these columns are treated as identical.
LISTING_COLUMNS = ["file_path", "modified_at", "n_bytes"]

_CONTENT_PER_FILE = 64 << 20


class CompactedArchive(Table):
    """One row per distinct content of each path, partitioned by the ``stamp_date`` in the file name.

    Each row has the ``LISTING_COLUMNS``, the bytes as ``body``, their ``content_sha256``, and ``packing``, the
    number of the last compaction run that saw this content.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by="stamp_date")

    def latest(self) -> DataFrame:
        """Return the most recently compacted content for each path."""
        df = self.read()
        path_stats_df = df.groupBy("file_path").agg(
            F.max("packing").alias("last_packing"), count("*").alias("n_contents")
        )
        multi_version_df = path_stats_df.filter("n_contents > 1").drop("n_contents")
        latest_df = df.join(multi_version_df, "file_path", "left").filter(
            "packing = coalesce(last_packing, packing)"
        )
        return latest_df.drop("last_packing")

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        # Repartition explicitly, or Spark would split a task holding many small dates and fragment each across files.
        file_counts_df = rows.groupBy("stamp_date").agg(
            expr(f"sum(n_bytes) DIV {_CONTENT_PER_FILE} + 1 AS n_files")
        )
        bucket = expr("pmod(xxhash64(file_path), n_files)")
        repartitioned_df = null_safe_join(
            rows, file_counts_df, ["stamp_date"]
        ).repartition("stamp_date", bucket)
        return repartitioned_df.sortWithinPartitions("stamp_date", "file_path").drop(
            "n_files"
        )

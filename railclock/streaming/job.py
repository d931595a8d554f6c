"""Base class and shared helpers for streaming jobs.

Files can land days late and late records must not be dropped, so no watermark could ever evict state from
Spark's state store. Jobs keep their state in date-partitioned tables instead. A micro-batch reads and
rewrites only the affected partitions, and each table commits a batch at most once, so replay after a
failure is idempotent. Data that a running job has replaced is cleaned up after each batch.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from railclock.session import set_default_conf
from railclock.sources.table import READER_GRACE_PERIOD, Load, Table

# Compact a partition once more than this many batches have appended to it: four hours of collections.
_MAX_PIECES = 48
_MIN_LISTING_TASKS = 16


def create_file_stream_reader(
    spark: SparkSession, max_file_age: str, max_bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that tracks seen file names up to ``max_file_age`` and ignores older files."""
    # Limit listing parallelism: by default Spark would launch one task per small file in a batch.
    parallelism = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    set_default_conf(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(parallelism),
    )
    reader = spark.readStream.option("maxFileAge", max_file_age)
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if max_bytes_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``folder``, regardless of file age."""
    return (
        create_file_stream_reader(spark, "36500d", max_bytes_per_batch)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one directory and resumes from there."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.reader_grace = READER_GRACE_PERIOD
        self._tables: list[Table] = []
        self.quarantine = self.table("quarantine", "set_aside_on")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Register and return a table in the job's directory."""
        self._tables.append(Table(self.spark, f"{self.folder}/{name}", partition_by))
        return self._tables[-1]

    def set_aside(self, rows: DataFrame, load: Load) -> None:
        """Append a batch's rejected rows to the quarantine table under the current UTC date."""
        self.quarantine.append(
            rows.withColumn("set_aside_on", lit(datetime.now(UTC).date())), load
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, load: Load) -> None:
        """Update the job's tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as '5 minutes', or with ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.prepare(*streams).writeStream.trigger(**trigger)
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .start()
        )

    def drain(self, *streams: DataFrame) -> None:
        """Process all input that has arrived since the last checkpoint, then stop."""
        self.start(*streams).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, number: int) -> None:
        self.process(batch_df, Load("stream", number))
        for table in self._tables:
            table.compact(_MAX_PIECES)
            table.reclaim(self.reader_grace)


class BatchHistory:
    """Rows from earlier micro-batches, tagged by batch number so that a replayed batch does not read its own rows."""

    def __init__(self, table: Table):
        self.table = table

    def before(
        self, load: Load, dates: Collection[str], template_df: DataFrame
    ) -> DataFrame:
        """Read rows added to ``dates`` before ``load``; ``template_df`` supplies the schema of an empty history."""
        if not self.table.exists():
            return template_df.limit(0)
        return (
            self.table.read(dates)
            .filter(f"batch_number < {load.number}")
            .drop("batch_number")
        )

    def add(self, rows: DataFrame, load: Load) -> None:
        """Append a batch's rows to the history."""
        self.table.append(
            rows.withColumn("batch_number", lit(load.number).cast("bigint")), load
        )

"""Replay historical data through a streaming job, for example to backfill a new job."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, width_bucket

from railclock.session import overridden, run_concurrently
from railclock.sources.folder import Folder
from railclock.sources.scratch import new_scratch_path
from railclock.streaming.job import StreamJob, read_parquet_stream

# Tasks read whole row groups. This data compresses so well that each file would otherwise be a single row group.
_ROW_GROUPS = {"parquet.block.row.count.limit": "10000"}
# Snapshots compress about 20x, so Spark's default of 128 MB would load gigabytes of rows into one task.
_TASK_BYTES = 16 << 20


def with_delivery_index(rows: DataFrame, arrival: str, deliveries: int) -> DataFrame:
    """Add a zero-based ``delivery`` index by bucketing ``arrival`` into ``deliveries`` equal time intervals."""
    arrival_seconds = unix_seconds(col(arrival).cast("timestamp"))
    min_seconds, max_seconds = rows.agg(
        F.min(arrival_seconds), F.max(arrival_seconds)
    ).first()
    bucket = (
        width_bucket(
            arrival_seconds,
            lit(min_seconds or 0),
            lit((max_seconds or 0) + 1),
            lit(deliveries),
        )
        - 1
    )
    return rows.withColumn("delivery", coalesce(bucket, lit(0)))


class ReplaySource:
    """A file stream source that splits a table into deliveries and moves them to a landing folder one at a time."""

    def __init__(self, rows: DataFrame, arrival: str, deliveries: int):
        spark = rows.sparkSession
        self._folder = Folder(spark, new_scratch_path(spark, "feed"))
        indexed_rows = with_delivery_index(rows, arrival, deliveries)
        # Scan once per delivery, because a partitioned write would make every task sort and spill all its rows.
        for (number,) in indexed_rows.select("delivery").distinct().collect():
            delivery = indexed_rows.filter(col("delivery") == number).drop("delivery")
            delivery.write.options(**_ROW_GROUPS).parquet(
                f"{self._folder.path}/waiting/delivery={number}"
            )
        landing_path = f"{self._folder.path}/landed"
        if self._folder.exists("waiting/delivery=0"):
            self._folder.make("landed")
        else:
            # Deliver empty input too, so that the job still creates its output tables.
            rows.write.parquet(landing_path)
        self.n_bytes = self._folder.size()
        self.stream = read_parquet_stream(spark, landing_path, rows.schema)

    def deliver(self, number: int) -> None:
        """Move a delivery to the landing folder, if it has any rows."""
        if self._folder.exists(f"waiting/delivery={number}"):
            self._folder.rename(f"waiting/delivery={number}", f"landed/{number}")


def _get_task_size_settings(spark: SparkSession, history_bytes: int) -> dict[str, str]:
    """Return settings that scale task count rather than task size, omitting any already set on the session."""
    # AQE coalesces small shuffle partitions, but cannot split those of an aggregation or a window.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        history_bytes // _TASK_BYTES + 1,
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_partitions,
    }
    return {
        key: str(value)
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def replay(
    job: StreamJob, tables: Sequence[DataFrame], arrival: str, deliveries: int = 3
) -> DataFrame:
    """Stream entire tables through a job in ``arrival`` order and return its result.

    The job stops after each delivery and resumes from its checkpoint for the next. Its tables have no concurrent
    readers, so replaced data is deleted immediately. Unlike a live micro-batch, a delivery grows with the
    history, so the session uses a fixed task size for scans and shuffles during the replay.
    """
    job.reader_grace = timedelta()
    sources = run_concurrently(
        job.spark, [partial(ReplaySource, rows, arrival, deliveries) for rows in tables]
    )
    with overridden(
        job.spark,
        _get_task_size_settings(job.spark, sum(source.n_bytes for source in sources)),
    ):
        for number in range(deliveries):
            for source in sources:
                source.deliver(number)
            job.drain(*(source.stream for source in sources))
    return job.result()

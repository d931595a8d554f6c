"""Streaming jobs. Each replays a full stored table in several batches, restarting between batches."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railclock.sources.datasets import read_dataset, snapshots, read_staged_table
from railclock.sources.lake import Lake
from railclock.sources.scratch import new_scratch_path
from railclock.streaming.forecast_positions import ForecastPositionJoiner
from railclock.streaming.job import StreamJob
from railclock.streaming.lake_ingest import LakeIngest
from railclock.streaming.marts import DelayMarts
from railclock.streaming.monitors import (
    DelayAlerts,
    OriginDelayWindows,
    TrackingSessions,
)
from railclock.streaming.records import (
    LiveBoard,
    RecordDeduplicator,
    StopStateUpserter,
    WatermarkDeduplicator,
)
from railclock.streaming.replay import replay, with_delivery_index

# Jobs that do not quarantine records read only the entry fields they need.
_NEXT_STOP_FIELDS = ("code", "eta", "diff_min")
_STOP_TIME_FIELDS = ("code", "eta", "arrival", "departure")


def _replay(
    job: Callable[[SparkSession, str], StreamJob], rows: DataFrame
) -> DataFrame:
    spark = rows.sparkSession
    return replay(
        job(spark, new_scratch_path(spark, "stream")), [rows], arrival="landed_at"
    )


def stream_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each lake file exactly once, as it lands, into a table of flattened stops."""
    num_deliveries = 2
    objects_df = with_delivery_index(
        read_dataset(spark, data_dir, "lake_files"), "modified_at", num_deliveries
    )
    job = LakeIngest(
        Lake(spark, new_scratch_path(spark, "lake")), new_scratch_path(spark, "stream")
    )
    for delivery_index in range(num_deliveries):
        job.lake.put(objects_df.filter(col("delivery") == delivery_index))
        job.ingest_available()
    return job.result()


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records regardless of how often or how late they arrive."""
    return _replay(RecordDeduplicator, snapshots(spark, data_dir))


def stream_dedupe_within_watermark(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Deduplicate records, using a watermark to evict state. Records over two hours late are quarantined."""
    job = WatermarkDeduplicator(
        spark,
        state or new_scratch_path(spark, "stream"),
        max_lateness=timedelta(hours=2),
    )
    return replay(job, [snapshots(spark, data_dir, ["code"])], arrival="landed_at")


def stream_core_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state for each run and stop."""
    return _replay(StopStateUpserter, snapshots(spark, data_dir))


def stream_delay_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update both delay marts on each micro-batch and return the stop series."""
    return _replay(DelayMarts, snapshots(spark, data_dir, _STOP_TIME_FIELDS))


def stream_live_train_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train's latest status, next stop, delay and position."""
    return _replay(LiveBoard, snapshots(spark, data_dir, _NEXT_STOP_FIELDS))


def stream_origin_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live delays by origin over one-hour sliding windows."""
    return _replay(OriginDelayWindows, snapshots(spark, data_dir, _NEXT_STOP_FIELDS))


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert each time a run becomes severely delayed, and clear it when the run recovers."""
    return _replay(DelayAlerts, snapshots(spark, data_dir, _NEXT_STOP_FIELDS))


def stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each run's observations, splitting at gaps in feed coverage."""
    return _replay(TrackingSessions, snapshots(spark, data_dir).drop("times"))


def stream_join_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each arrival forecast to the train's position at the time of the forecast."""
    fact_dfs = [
        read_staged_table(spark, data_dir, "time_fact"),
        read_staged_table(spark, data_dir, "position_fact"),
    ]
    return replay(
        ForecastPositionJoiner(spark, new_scratch_path(spark, "stream")),
        fact_dfs,
        arrival="load_date",
    )

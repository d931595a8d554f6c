"""Queries that build flattened stops and star schema tables directly from snapshots."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railclock.operators import records, star
from railclock.operators.stops import build_run_stops, stored_numbering
from railclock.session import run_concurrently
from railclock.sources.datasets import snapshots
from railclock.sources.scratch import new_scratch_path
from railclock.sources.table import Table

log = logging.getLogger(__name__)


def quarantine_unusable(rows: DataFrame, folder: str | None = None) -> Table:
    """Quarantine full snapshots missing a collection time or service date, appending to ``folder`` or a new table."""
    quarantine_table = Table(
        rows.sparkSession, folder or new_scratch_path(rows.sparkSession, "quarantine")
    )
    quarantine_table.append(records.get_rejected_snapshots(rows))
    log.info("Unusable records are quarantined in %s", quarantine_table.path)
    return quarantine_table


def _materialize_stop_numbers(rows: DataFrame) -> DataFrame:
    return stored_numbering(records.get_valid_entries(rows))


def flatten_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten snapshots to one typed row per train, collection and stop. Invalid timestamps become null."""
    return records.flatten_stop_times(snapshots(spark, data_dir))


def number_run_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct stops of each run in timetable order."""
    return build_run_stops(snapshots(spark, data_dir), "station")


def build_time_fact(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Build the time fact with surrogate keys and quarantine rejected records."""
    snapshots_df = snapshots(spark, data_dir)
    stops_df, _ = run_concurrently(
        spark,
        [
            partial(_materialize_stop_numbers, snapshots_df),
            partial(quarantine_unusable, snapshots_df, quarantine),
        ],
    )
    return star.time_fact(snapshots_df, stops_df).drop("entry_position")


def build_position_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the position fact with the same keys as the time fact."""
    snapshots_df = snapshots(spark, data_dir)
    return star.position_fact(
        snapshots_df, _materialize_stop_numbers(snapshots_df)
    ).drop("station_code")


def build_train_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train dimension with each train's origin-destination pairs, flagging the current pair."""
    return star.train_dim(snapshots(spark, data_dir))


def build_station_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension with each station code's names, flagging the current name."""
    return star.station_dim(snapshots(spark, data_dir))


def build_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from observed service dates, with year, month, day and weekday."""
    return star.date_dim(snapshots(spark, data_dir))


def build_route_stop_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route-stop dimension with each train's numbered stops and their join key to the time fact."""
    snapshots_df = snapshots(spark, data_dir)
    return star.route_stop_dim(snapshots_df, build_run_stops(snapshots_df))


def star_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct merge keys in each of the six star schema tables."""
    return star.compute_star_statistics(snapshots(spark, data_dir))


def time_fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five time fact rows displayed as a preview of a load's output."""
    return star.preview_time_fact(snapshots(spark, data_dir))

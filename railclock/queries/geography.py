"""Queries for train movement and station network analysis."""

from pyspark.sql import DataFrame, SparkSession

from railclock.analytics import movement, network
from railclock.operators.delays import stop_delay_series
from railclock.operators.records import extract_gps_fixes
from railclock.operators.stops import build_run_stops
from railclock.sources.datasets import snapshots
from railclock.sources.scratch import materialize


def _materialize_run_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(build_run_stops(snapshots(spark, data_dir)), "stops")


def position_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid GPS fix per train and collection, rather than one per stop as in the position fact."""
    return extract_gps_fixes(snapshots(spark, data_dir), "speed", "direction")


def run_distance_and_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tracked distance and speed of each run."""
    return movement.compute_distance_and_speed(snapshots(spark, data_dir))


def standstill_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when and where trains were stationary across multiple collections."""
    return movement.find_standstill_episodes(snapshots(spark, data_dir))


def slow_zone_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeds on a 1/16-degree grid."""
    return movement.build_slow_zone_grid(snapshots(spark, data_dir))


def position_delay_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position with the delay at the train's most recently reached stop."""
    snapshots_df = snapshots(spark, data_dir)
    return movement.build_position_delay_trace(
        snapshots_df, stop_delay_series(snapshots_df)
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the station graph."""
    return network.components(_materialize_run_stops(spark, data_dir))


def fastest_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest scheduled ride time from the busiest station to every other station."""
    return network.compute_fastest_ride_times(_materialize_run_stops(spark, data_dir))


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each station, weighted by run count."""
    return network.compute_station_importance(_materialize_run_stops(spark, data_dir))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late arrival back to the arrival where its delay originated."""
    return network.knock_on_chains(
        materialize(stop_delay_series(snapshots(spark, data_dir)), "series")
    )

"""Delay datasets and the reports built on them."""

from pyspark.sql import DataFrame, SparkSession

from railclock.analytics import estimates, journeys, punctuality, stations
from railclock.operators import delays
from railclock.operators.star import get_current_station_names
from railclock.operators.stops import build_run_stops
from railclock.sources.datasets import snapshots
from railclock.sources.scratch import materialize


def stop_delay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay at each reached stop and its change in minutes since the previous stop."""
    return delays.stop_delay_series(snapshots(spark, data_dir))


def final_stop_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's last reached stop, its delay at that stop and its route."""
    return delays.final_stop_per_run(snapshots(spark, data_dir))


def delay_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often runs end more than 0, 5, 15, 30 and 60 minutes late."""
    return punctuality.delay_frequency(final_stop_per_run(spark, data_dir))


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the highest mean final delay."""
    return punctuality.worst_routes(final_stop_per_run(spark, data_dir))


def punctuality_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up punctuality by day, month, year and overall, per origin and for the whole network."""
    return punctuality.calendar_rollup(final_stop_per_run(spark, data_dir))


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arrival delays by weekday and hour."""
    return punctuality.delay_by_weekday_hour(stop_delay_series(spark, data_dir))


def route_punctuality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's punctuality over a rolling week with the preceding week."""
    return punctuality.route_trend(final_stop_per_run(spark, data_dir))


def train_late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive delayed runs per train."""
    return punctuality.late_streaks(final_stop_per_run(spark, data_dir))


def sample_runs_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 10% sample of runs, stratified by route."""
    return punctuality.sample_runs_by_route(
        materialize(final_stop_per_run(spark, data_dir), "final-stops")
    )


def train_stop_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical delay profile along each train's stops."""
    return journeys.stop_delay_profile(stop_delay_series(spark, data_dir))


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay added or recovered between consecutive stations."""
    return journeys.segment_delay_gain(stop_delay_series(spark, data_dir))


def run_delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay onset, peak and recovery for each delayed run."""
    return journeys.delay_recovery(stop_delay_series(spark, data_dir))


def run_completion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run by whether it arrived, stopped reporting or never departed."""
    return journeys.classify_run_completion(snapshots(spark, data_dir))


def timetable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each train's stop sequence and start time."""
    return journeys.build_timetable_history(build_run_stops(snapshots(spark, data_dir)))


def estimate_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival estimate error by forecast horizon."""
    snapshots_df = snapshots(spark, data_dir)
    return estimates.compute_accuracy_by_horizon(
        snapshots_df, delays.stop_delay_series(snapshots_df)
    )


def estimate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of each stop's arrival data."""
    return estimates.build_arrival_change_log(snapshots(spark, data_dir))


def station_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and tail delay and the share of delayed arrivals at each station."""
    snapshots_df = snapshots(spark, data_dir)
    statistics = stations.delay_statistics(delays.stop_delay_series(snapshots_df))
    return stations.with_station_names(
        statistics, get_current_station_names(snapshots_df)
    )


def station_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and scheduled dwell times at each station."""
    return stations.compute_dwell_times(snapshots(spark, data_dir))


def station_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and scheduled headways between arrivals at each station."""
    return stations.headways(materialize(stop_delay_series(spark, data_dir), "series"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scheduled connections at each station and those missed because of delays."""
    return stations.missed_connections(
        materialize(stop_delay_series(spark, data_dir), "series")
    )

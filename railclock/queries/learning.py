"""Machine learning queries. Each trains a model on the snapshots and applies it to them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from railclock.analytics.stations import delay_statistics
from railclock.models import final_delay, late_run, track_paths, unusual_runs
from railclock.models.carryover import fit_delay_carryover
from railclock.models.holdout import label_arrivals
from railclock.models.station_kinds import cluster_stations
from railclock.operators.delays import stop_delay_series
from railclock.sources.datasets import snapshots
from railclock.sources.scratch import materialize

log = logging.getLogger(__name__)


def predict_final_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier weeks, predict the final delay at each stop in the last week, and log error metrics."""
    arrivals_df = label_arrivals(snapshots(spark, data_dir))
    predictions_df = materialize(
        final_delay.predict_holdout(arrivals_df), "predictions"
    )
    log.info(
        "Final delay forecast: %s",
        final_delay.evaluate_predictions(predictions_df).asDict(),
    )
    return predictions_df


def predict_late_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pre-departure probability that each run in the last week ends late, and log evaluation metrics."""
    arrivals_df = label_arrivals(snapshots(spark, data_dir))
    predictions_df = materialize(
        late_run.holdout_predictions(arrivals_df), "predictions"
    )
    log.info("Late run forecast: %s", late_run.quality(predictions_df).asDict())
    return predictions_df.drop("base_rate")


def delay_carryover_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much delay carries over from one stop to the next for each train."""
    return fit_delay_carryover(stop_delay_series(snapshots(spark, data_dir)))


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their delay statistics."""
    return cluster_stations(
        delay_statistics(stop_delay_series(snapshots(spark, data_dir)))
    )


def detect_unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run by its largest deviation from the train's baseline, flagging incidents and feed faults."""
    snapshots_df = snapshots(spark, data_dir)
    return unusual_runs.score_runs(
        unusual_runs.extract_run_signals(snapshots_df, stop_delay_series(snapshots_df))
    )


def reconstruct_track_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the track between adjacent stations as map points, each with its mean delay."""
    snapshots_df = snapshots(spark, data_dir)
    return track_paths.build_track_paths(
        track_paths.match_fixes_to_legs(snapshots_df, stop_delay_series(snapshots_df))
    )

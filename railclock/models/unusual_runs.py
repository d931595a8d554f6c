"""Detect runs whose delay or speed is anomalous for their train.

Each run yields several observations, such as its delay at a station. The baseline is the median of the
same observation across the train's runs, and the spread comes from the interquartile range, so both are
robust to the anomalies being detected. The fewer runs a train has, the more weight network-wide statistics get.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    expr,
    greatest,
    lit,
    median,
    percentile,
    percentile_approx,
    struct,
    when,
)

from railclock.analytics.movement import with_position_deltas
from railclock.functions.geo import is_valid_speed
from railclock.operators.joins import null_safe_join
from railclock.operators.records import extract_gps_fixes
from railclock.schemas import RUN_KEY, STOP_KEY
from railclock.sources.scratch import materialize


class Signal(NamedTuple):
    """Scoring settings for a signal: its minimum spread and the likely cause of an unusually high or low value."""

    least_spread: float
    if_high: str | None
    if_low: str | None


SIGNALS = {
    # Minutes late at a station.
    "delay": Signal(4.0, if_high="incident", if_low=None),
    # Minutes lost since the previous stop.
    "time_lost": Signal(2.5, if_high="incident", if_low=None),
    # Minutes recovered since the previous stop. Timetables have little slack, so a large value means a bad timestamp.
    "time_won": Signal(2.5, if_high="feed_fault", if_low=None),
    # Median reported speed while moving, in km/h.
    "cruising_speed": Signal(8.0, if_high="feed_fault", if_low="incident"),
    # Maximum speed implied by two consecutive positions, in km/h.
    "position_jump": Signal(40.0, if_high="feed_fault", if_low=None),
}

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def extract_run_signals(snapshots: DataFrame, series: DataFrame) -> DataFrame:
    """Return the ``observed`` value per run, ``signal`` and, for the delay signals, ``station_code``."""
    delta = "(delay_minutes - previous_delay_minutes)"
    stop_signals = series.selectExpr(
        *STOP_KEY,
        "delay_minutes AS delay",
        f"if({delta} < 0, 0, {delta}) AS time_lost",
        f"time_lost - {delta} AS time_won",
    )
    movement_signals = (
        with_position_deltas(extract_gps_fixes(snapshots, "speed"))
        .groupBy(*RUN_KEY)
        .agg(
            median(when(is_valid_speed() & (col("speed") > 1), col("speed"))).alias(
                "cruising_speed"
            ),
            expr("max(3600 * step_km / step_seconds) AS position_jump"),
        )
    )
    observations = stop_signals.unionByName(movement_signals, allowMissingColumns=True)
    return observations.unpivot(STOP_KEY, list(SIGNALS), "signal", "observed").dropna(
        subset="observed"
    )


def _signal_attribute(field: str) -> Column:
    values = (
        lit(value)
        for name, signal in SIGNALS.items()
        for value in (name, getattr(signal, field))
    )
    return create_map(*values)[col("signal")]


def score_runs(
    observations: DataFrame, threshold: float = 5.0, network_runs: float = 2.0
) -> DataFrame:
    """Return one row per run with its most anomalous observation.

    ``score`` is that observation's absolute robust z-score against the ``usual`` value. At or above ``threshold``,
    ``is_unusual`` is true and ``likely_cause`` is 'incident' or 'feed_fault'. The baseline is a weighted average of
    the train's and the network's quartiles, with the network weighted as ``network_runs`` other runs of the train.
    ``train_weight`` is the train's weight, and ``compared_with`` names the dominant source, 'train' or 'network'.
    """
    observations = materialize(observations, "readings")
    quartiles = [0.25, 0.5, 0.75]
    network_stats = observations.groupBy("signal").agg(
        percentile_approx("observed", quartiles).alias("network")
    )
    # Each window partition has at most one observation per service date.
    window = Window.partitionBy("train_id", "signal", "station_code")
    n_peers = count("*").over(window) - 1
    train_stats = {
        "own": percentile("observed", quartiles).over(window),
        "train_weight": n_peers / (n_peers + network_runs),
    }
    with_baseline = null_safe_join(
        observations.withColumns(train_stats), network_stats, ["signal"]
    ).selectExpr(
        "*",
        "zip_with(own, network, (a, b) -> train_weight * a + (1 - train_weight) * b) AS quartiles",
        "if(train_weight >= 0.5, 'train', 'network') AS compared_with",
    )
    spread = greatest(
        expr(f"(quartiles[2] - quartiles[0]) / {_IQR_PER_SIGMA}D"),
        _signal_attribute("least_spread"),
    )
    z_score = expr("observed - quartiles[1]") / spread
    cause = when(z_score > 0, _signal_attribute("if_high")).otherwise(
        _signal_attribute("if_low")
    )
    scored_observation = struct(
        when(cause.isNull(), 0.0).otherwise(F.abs(z_score)).alias("score"),
        "signal",
        "station_code",
        "observed",
        expr("quartiles[1] AS usual"),
        "compared_with",
        "train_weight",
        cause.alias("cause"),
    )
    return (
        with_baseline.groupBy(*RUN_KEY)
        .agg(F.max(scored_observation).alias("worst"))
        .select(*RUN_KEY, "worst.*")
        .withColumn("is_unusual", col("score") >= threshold)
        .selectExpr("* EXCEPT (cause)", "if(is_unusual, cause, NULL) AS likely_cause")
    )

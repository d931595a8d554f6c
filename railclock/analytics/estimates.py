"""Accuracy and change history of the feed's arrival estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from railclock.functions.delays import share
from railclock.functions.times import seconds_between
from railclock.operators.records import is_reached, parse_stop_times, get_valid_entries
from railclock.operators.sequences import build_change_log
from railclock.schemas import STOP_KEY


def compute_accuracy_by_horizon(
    snapshots: DataFrame,
    series: DataFrame,
    horizons: Sequence[int] = (0, 5, 15, 30, 60, 120),
) -> DataFrame:
    """Compute ETA error against the actual arrivals in ``series``, grouped by forecast horizon in minutes."""
    pending = get_valid_entries(snapshots).filter(~is_reached())
    forecasts = parse_stop_times(
        pending.select(*STOP_KEY, "collected_at", "entry_position", "arrival_eta")
    ).distinct()
    arrivals = series.filter("arrival_eta IS NOT NULL").selectExpr(
        *STOP_KEY, "arrival_eta AS arrived_at", "collected_at AS seen_at"
    )
    lead_seconds = seconds_between("collected_at", "arrival_eta")
    horizon = coalesce(
        *(
            when(lead_seconds >= minutes * 60, minutes)
            for minutes in sorted(horizons, reverse=True)
        )
    )
    return (
        forecasts.join(arrivals, STOP_KEY)
        .select(
            when(expr("collected_at < seen_at"), horizon).alias("horizon_minutes"),
            seconds_between("arrived_at", "arrival_eta").alias("error_seconds"),
        )
        .filter("horizon_minutes IS NOT NULL")
        .groupBy("horizon_minutes")
        .agg(
            expr("count(*) AS n_forecasts"),
            expr("avg(error_seconds) / 60 AS mean_error_minutes"),
            expr("avg(abs(error_seconds)) / 60 AS mean_abs_error_minutes"),
            share(expr("abs(error_seconds) <= 5 * 60")).alias("within_5_share"),
        )
    )


def build_arrival_change_log(snapshots: DataFrame) -> DataFrame:
    """Build a change log of each stop's arrival data, with one row per validity interval."""
    state_columns = ["arrival_eta", "arrival_scheduled", "reached"]
    entries = (
        get_valid_entries(snapshots)
        .filter("is_first_visit")
        .withColumn("reached", is_reached())
    )
    observations = parse_stop_times(
        entries.select(*STOP_KEY, "collected_at", *state_columns)
    ).distinct()
    change_log = build_change_log(observations, STOP_KEY, "collected_at", state_columns)
    return change_log.selectExpr(
        *STOP_KEY, "valid_from", "valid_to", *state_columns, "n_rows AS n_collections"
    )

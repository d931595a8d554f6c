"""Build the two delay datasets directly from snapshots: the delay at every reached stop and at each run's last one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, lag, last

from railclock.functions.times import minutes_between
from railclock.operators.merge import deduplicate_by_key
from railclock.operators.records import (
    STOP_TIME_COLUMNS,
    get_records_with_stops,
    get_valid_entries,
)
from railclock.operators.stops import number_stop_states, stop_states
from railclock.schemas import ROUTE_KEY, RUN_KEY, STOP_KEY

FINAL_STOP_COLUMNS = [
    "station_code",
    "stop_number",
    *STOP_TIME_COLUMNS,
    "delay_minutes",
]
ROUTE_COLUMN_RENAMES = dict(zip(["from_loc", "to_loc"], ROUTE_KEY))


def with_delays(
    arrivals: DataFrame, run_window: WindowSpec, forward_fill: bool = False
) -> DataFrame:
    """Add each arrival's delay in minutes, the delay at the previous stop, and the difference.

    If the previous delay is null, the difference equals the full delay. With
    ``forward_fill``, the run's last non-null delay is used as the previous delay.
    """
    if forward_fill:
        preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
        previous_delay = last("delay_minutes", ignorenulls=True).over(preceding_window)
    else:
        previous_delay = lag("delay_minutes").over(run_window)
    return (
        arrivals.withColumn(
            "delay_minutes", minutes_between("arrival_scheduled", "arrival_eta")
        )
        .withColumn("previous_delay_minutes", previous_delay)
        .selectExpr(
            "*",
            "delay_minutes - coalesce(previous_delay_minutes, 0) AS delay_diff_minutes",
        )
    )


def build_series_from_stops(
    stops: DataFrame, forward_fill: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the delay series from numbered stop states: one row per reached stop, retaining the ``keep`` columns."""
    arrivals = stops.filter("reached IS NOT NULL").selectExpr(
        *STOP_KEY,
        "stop_number",
        *(f"reached.{name}" for name in ("collected_at", *STOP_TIME_COLUMNS)),
        *keep,
    )
    return with_delays(
        arrivals, Window.partitionBy(*RUN_KEY).orderBy("stop_number"), forward_fill
    )


def stop_delay_series(snapshots: DataFrame, forward_fill: bool = False) -> DataFrame:
    """Return the delay at every reached stop and its change in minutes since the previous stop."""
    return build_series_from_stops(
        number_stop_states(stop_states(get_valid_entries(snapshots))), forward_fill
    )


def get_current_routes(snapshots: DataFrame) -> DataFrame:
    """Return the origin, destination and collection time of each train's latest record with stops."""
    by_route = (
        get_records_with_stops(snapshots)
        .withColumnsRenamed(ROUTE_COLUMN_RENAMES)
        .groupBy("train_id", *ROUTE_KEY)
    )
    return deduplicate_by_key(
        by_route.agg(expr("max(collected_at) AS seen_at")),
        ["train_id"],
        prefer=["seen_at"],
    )


def get_last_arrivals(series: DataFrame) -> DataFrame:
    """Return the row with the highest stop number for each run, even if its delay is null."""
    return deduplicate_by_key(
        series.selectExpr(*RUN_KEY, *FINAL_STOP_COLUMNS),
        RUN_KEY,
        prefer=["stop_number"],
    )


def with_routes(runs: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the route of each run's train; null for a train that has none."""
    return runs.join(
        routes.selectExpr("train_id", *ROUTE_KEY), "train_id", "left"
    ).selectExpr(*runs.columns, *ROUTE_KEY)


def final_stop_per_run(snapshots: DataFrame) -> DataFrame:
    """Return one row per run with its last reached stop, the delay there and its train's current route."""
    return with_routes(
        get_last_arrivals(stop_delay_series(snapshots)), get_current_routes(snapshots)
    )

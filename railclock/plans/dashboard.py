"""Dashboard reports, computed from the stored marts without reading the raw snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from railclock.analytics import journeys, network, punctuality, stations
from railclock.plans.publishing import PUBLISHED_NAMES
from railclock.plans.warehouse import FINAL_STOPS, STOP_SERIES, Warehouse
from railclock.schemas import ROUTE_KEY

# Maps each report name to its source mart and the function that computes it.
REPORTS = {
    "delay_frequency": (FINAL_STOPS, punctuality.delay_frequency),
    "worst_routes": (FINAL_STOPS, punctuality.worst_routes),
    "punctuality_calendar_rollup": (FINAL_STOPS, punctuality.calendar_rollup),
    "route_punctuality_trend": (FINAL_STOPS, punctuality.route_trend),
    "train_late_streaks": (FINAL_STOPS, punctuality.late_streaks),
    "station_delays": (STOP_SERIES, stations.delay_statistics),
    "station_headways": (STOP_SERIES, stations.headways),
    "missed_connections": (STOP_SERIES, stations.missed_connections),
    "delay_by_weekday_hour": (STOP_SERIES, punctuality.delay_by_weekday_hour),
    "train_stop_delay_profile": (STOP_SERIES, journeys.stop_delay_profile),
    "segment_delay_gain": (STOP_SERIES, journeys.segment_delay_gain),
    "run_delay_recovery": (STOP_SERIES, journeys.delay_recovery),
    "knock_on_delay_chains": (STOP_SERIES, network.knock_on_chains),
}


def report(
    warehouse: Warehouse,
    name: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Compute one of the ``REPORTS`` over an inclusive range of service dates. Only those dates are read.

    If the report has a ``station_code`` column, the station's current name is added.
    """
    mart, compute_report = REPORTS[name]
    result = compute_report(
        warehouse.marts(mart).read_between(start_date or date.min, end_date or date.max)
    )
    if "station_code" in result.columns:
        return stations.with_station_names(result, warehouse.core("station_dim").read())
    return result


def summarize_published_routes(spark: SparkSession, namespace: str) -> DataFrame:
    """Compute each route's run, delayed run and stop counts and its maximum delay from the published marts."""
    stop_series, runs = (
        spark.table(f"{namespace}.{PUBLISHED_NAMES[name]}")
        for name in (STOP_SERIES, FINAL_STOPS)
    )
    run_stats = stop_series.groupBy("train_instance_id").agg(
        expr("count(*) AS n"), expr("max(delay_minutes) AS worst")
    )
    return (
        runs.join(run_stats, "train_instance_id")
        .groupBy(*ROUTE_KEY)
        .agg(
            expr("count(*) AS n_runs"),
            expr("count_if(arrival_eta > arrival_scheduled) AS n_delayed_runs"),
            expr("sum(n) AS n_stops"),
            expr("max(worst) AS max_stop_delay"),
        )
    )

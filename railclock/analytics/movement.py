"""Reports on train positions. Each window partition holds one run's distinct GPS fixes, at most one per minute."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, floor, lag, when

from railclock.functions.geo import great_circle_km, is_valid_speed
from railclock.functions.times import seconds_between
from railclock.operators.records import extract_gps_fixes, next_stop
from railclock.operators.sequences import join_as_of, assign_sequence_ids
from railclock.schemas import RUN_KEY


def with_position_deltas(gps_fixes: DataFrame) -> DataFrame:
    """Add ``step_km`` and ``step_seconds`` since the run's previous GPS fix; both are null for the first fix."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("collected_at")
    prev_lat, prev_lng, prev_time = (
        lag(name).over(run_window) for name in ("latitude", "longitude", "collected_at")
    )
    return gps_fixes.withColumns(
        {
            "step_km": great_circle_km(
                prev_lat, prev_lng, col("latitude"), col("longitude")
            ),
            "step_seconds": seconds_between(prev_time, "collected_at"),
        }
    )


def compute_distance_and_speed(snapshots: DataFrame) -> DataFrame:
    """Compute each run's tracked distance, mean speed and maximum reported speed."""
    runs = (
        with_position_deltas(extract_gps_fixes(snapshots, "speed"))
        .groupBy(*RUN_KEY)
        .agg(
            expr("count(*) AS n_fixes"),
            expr("coalesce(sum(step_km), 0) AS distance_km"),
            expr("coalesce(sum(step_seconds), 0) div 60 AS tracked_minutes"),
            F.max(when(is_valid_speed(), col("speed"))).alias("max_reported_speed"),
        )
    )
    mean_speed = "try_divide(distance_km, tracked_minutes / 60) AS mean_speed_kmh"
    return runs.selectExpr(
        *RUN_KEY,
        "n_fixes",
        "distance_km",
        "tracked_minutes",
        mean_speed,
        "max_reported_speed",
    )


def find_standstill_episodes(
    snapshots: DataFrame, max_speed_kmh: float = 1, max_gap_minutes: int = 10
) -> DataFrame:
    """Find periods when a train was stationary for at least two GPS fixes, with its location and next stop."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("collected_at")
    is_stationary = col("speed").between(0, max_speed_kmh)
    within_max_gap = (
        seconds_between(lag("collected_at").over(run_window), "collected_at")
        <= max_gap_minutes * 60
    )
    gps_fixes = extract_gps_fixes(
        snapshots, "speed", when(is_stationary, next_stop("code")).alias("next_code")
    )
    return (
        assign_sequence_ids(
            gps_fixes, RUN_KEY, "collected_at", continues=is_stationary & within_max_gap
        )
        .filter(is_stationary)
        .groupBy(*RUN_KEY, "stretch")
        .agg(
            expr("min(collected_at) AS started_at"),
            expr("max(collected_at) AS ended_at"),
            expr("count(*) AS n_fixes"),
            expr(
                "min_by(struct(latitude, longitude, next_code), collected_at) AS place"
            ),
        )
        .filter("n_fixes >= 2")
        .selectExpr(*RUN_KEY, "started_at", "ended_at", "n_fixes", "place.*")
    )


def build_slow_zone_grid(
    snapshots: DataFrame, cells_per_degree: int = 16, slow_kmh: float = 20
) -> DataFrame:
    """Compute mean speed and the share of low-speed GPS fixes per latitude/longitude grid cell."""
    cell_columns = {
        "cell_y": floor(col("latitude") * cells_per_degree).cast("int"),
        "cell_x": floor(col("longitude") * cells_per_degree).cast("int"),
    }
    return (
        extract_gps_fixes(snapshots.filter(is_valid_speed()), "speed")
        .withColumns(cell_columns)
        .groupBy(*cell_columns)
        .agg(
            expr("count(*) AS n_fixes"),
            count_distinct(*RUN_KEY).alias("n_runs"),
            expr("avg(speed) AS mean_speed"),
            expr(f"avg(int(speed < {slow_kmh})) AS slow_share"),
        )
    )


def build_position_delay_trace(snapshots: DataFrame, series: DataFrame) -> DataFrame:
    """Enrich each GPS fix with the delay at the train's most recently reached stop, using an as-of join."""
    arrivals = series.filter("delay_minutes IS NOT NULL").selectExpr(
        *RUN_KEY,
        "arrival_eta AS collected_at",
        "struct(stop_number, station_code, delay_minutes, arrival_eta) AS event",
    )
    return join_as_of(
        extract_gps_fixes(snapshots), arrivals, RUN_KEY, "collected_at"
    ).select(
        *RUN_KEY,
        "collected_at",
        "latitude",
        "longitude",
        expr("event.station_code AS last_station_code"),
        expr("event.delay_minutes AS last_delay_minutes"),
        seconds_between("event.arrival_eta", "collected_at").alias(
            "seconds_since_arrival"
        ),
    )

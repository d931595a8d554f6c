"""Estimate the track geometry between adjacent stations from the GPS fixes of many runs.

A single run has only a few fixes between two stations, but each run samples different locations.
Timestamps assign fixes to legs and locate the stations. They cannot order the fixes within a leg, because
trains also stop between stations, so fixes are ordered by their distances from the two stations instead.
Nearby fixes from both directions are then aggregated into one path point: their median, which is robust to outliers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from railclock.functions.geo import great_circle_km
from railclock.functions.times import minutes_between, seconds_between
from railclock.operators.joins import null_safe_join
from railclock.operators.records import extract_gps_fixes
from railclock.operators.sequences import join_as_of
from railclock.schemas import RUN_KEY
from railclock.sources.scratch import materialize

SEGMENT_KEY = ["from_code", "to_code"]

# A fix is an outlier if the path through it exceeds this multiple of the straight-line distance between the stations.
_MAX_DETOUR = 3


def match_fixes_to_legs(snapshots: DataFrame, series: DataFrame) -> DataFrame:
    """Match GPS fixes to the leg between consecutive stops of a run, interpolating ``delay_minutes`` between them.

    ``progress`` is the elapsed fraction of the leg's travel time; it is 0 while the train dwells at the first stop.
    """
    run_window = Window.partitionBy(*RUN_KEY).orderBy("stop_number")
    next_stop = lead(
        struct("stop_number", "station_code", "arrival_eta", "delay_minutes")
    ).over(run_window)
    departure_delay = minutes_between("departure_scheduled", "departure_estimated")
    leg_sql = """struct(
        stop_number, station_code AS from_code, departure_estimated AS left_at, leaving_delay,
        following.station_code AS to_code, following.arrival_eta AS arrived_at, following.delay_minutes AS end_delay
    ) AS event"""
    legs = (
        series.withColumns({"following": next_stop, "leaving_delay": departure_delay})
        .filter(
            "following.stop_number = stop_number + 1 AND departure_estimated < following.arrival_eta"
        )
        .selectExpr(
            *RUN_KEY, "least(arrival_eta, departure_estimated) AS collected_at", leg_sql
        )
    )
    elapsed_seconds = greatest(seconds_between("left_at", "collected_at"), lit(0))
    delay_sql = (
        "leaving_delay + progress * (end_delay - leaving_delay) AS delay_minutes"
    )
    return (
        join_as_of(extract_gps_fixes(snapshots), legs, RUN_KEY, "collected_at")
        .select("*", "event.*")
        .filter("collected_at <= arrived_at")
        .withColumn(
            "progress", elapsed_seconds / seconds_between("left_at", "arrived_at")
        )
        .selectExpr(*SEGMENT_KEY, "progress", "latitude", "longitude", delay_sql)
    )


def _median(column: str) -> Column:
    # Average the two middle values. Taking the lower latitude and the lower longitude may give a point off the track.
    return (percentile_approx(column, 0.5) - percentile_approx(-col(column), 0.5)) / 2


def _median_point() -> Column:
    medians = [_median(name).alias(name) for name in ("latitude", "longitude")]
    return struct(
        *medians,
        expr("count(*) AS n_fixes"),
        expr("avg(delay_minutes) AS mean_delay_minutes")
    )


def _distance_km_from(point: Column) -> Column:
    return great_circle_km(
        point["latitude"], point["longitude"], col("latitude"), col("longitude")
    )


def estimate_station_locations(matched_fixes: DataFrame) -> DataFrame:
    """Estimate a ``point`` for each ``station_code`` from the fixes closest in time to the stops there.

    Fixes are bucketed by twentieths of a leg. Buckets with few fixes are penalised, as they are less robust to outliers.
    """
    station_code = expr("if(progress <= 0.5, from_code, to_code) AS station_code")
    bucket = expr("ceil(20 * least(progress, 1 - progress)) AS step")
    candidates = matched_fixes.groupBy(station_code, bucket).agg(
        _median_point().alias("point")
    )
    nearest_point = expr(
        "min_by(point, struct(step + 6 / pow(point.n_fixes, 2), step)) AS point"
    )
    return candidates.groupBy("station_code").agg(nearest_point)


def build_track_paths(
    matched_fixes: DataFrame, fixes_per_point: int = 5, km_per_point: float = 2.5
) -> DataFrame:
    """Build a polyline of numbered points for each pair of adjacent stations, from the lower code to the higher.

    Endpoints come from ``estimate_station_locations``, so segments connect on a map. In between, a segment
    gets one point per ``km_per_point``, provided it has enough fixes. Each point has its distance along the
    segment, its fix count and the mean train delay at that location. ``n_stray_fixes`` counts the
    fixes excluded as outliers across the whole segment.
    """
    fixes = materialize(matched_fixes, "placed-fixes")
    undirected = fixes.withColumns(
        {"from_code": least(*SEGMENT_KEY), "to_code": greatest(*SEGMENT_KEY)}
    )
    segments = undirected.groupBy(*SEGMENT_KEY).agg(
        expr("count_if(progress > 0) AS n_underway")
    )
    stations = estimate_station_locations(fixes)
    for code_column, end in zip(SEGMENT_KEY, ("start", "finish")):
        segments = null_safe_join(
            segments, stations.toDF(code_column, end), [code_column], "inner"
        )
    direct_km = great_circle_km(
        *(
            col(end)[axis]
            for end in ("start", "finish")
            for axis in ("latitude", "longitude")
        )
    )
    n_points = ceil(
        least(col("n_underway") / fixes_per_point, direct_km / km_per_point)
    )
    segments = materialize(segments.withColumn("n_points", n_points), "lines")

    from_km = _distance_km_from(col("start"))
    to_km = _distance_km_from(col("finish"))
    bucket = when(
        from_km + to_km <= _MAX_DETOUR * direct_km,
        floor(col("n_points") * from_km / (from_km + to_km)),
    )
    interior_points = (
        null_safe_join(
            undirected.filter("progress > 0"), segments, SEGMENT_KEY, "inner"
        )
        .filter((from_km > 0) & (to_km > 0))
        .groupBy(*SEGMENT_KEY, bucket.alias("slot"))
        .agg(_median_point().alias("point"))
    )
    endpoints = segments.selectExpr(
        *SEGMENT_KEY, "stack(2, -1L, start, n_points + 1, finish) AS (slot, point)"
    )
    n_outliers = F.sum(expr("if(slot IS NULL, n_fixes, 0)")).over(
        Window.partitionBy(*SEGMENT_KEY)
    )
    point_columns = ["point_number", "latitude", "longitude", "path_km"]
    path_window = Window.partitionBy(*SEGMENT_KEY).orderBy("slot")
    return (
        interior_points.unionByName(endpoints)
        .select("*", "point.*")
        .withColumn("n_stray_fixes", n_outliers)
        .filter("slot IS NOT NULL")
        .withColumn(
            "step_km",
            coalesce(_distance_km_from(lag("point").over(path_window)), lit(0.0)),
        )
        .withColumns(
            {
                "point_number": row_number().over(path_window),
                "path_km": F.sum("step_km").over(path_window),
            }
        )
        .select(
            *SEGMENT_KEY,
            *point_columns,
            "n_fixes",
            "mean_delay_minutes",
            "n_stray_fixes"
        )
    )

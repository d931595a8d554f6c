"""Run-level reports: delay accumulation and recovery, completion status and timetable changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    expr,
    first,
    lag,
    mode,
    row_number,
    struct,
    when,
)

from railclock.functions.delays import (
    LATE_THRESHOLD_MINUTES,
    mean_minutes,
    total_minutes,
)
from railclock.functions.times import SECONDS_PER_DAY
from railclock.operators.records import get_valid_entries, get_valid_records
from railclock.operators.sequences import build_change_log
from railclock.operators.stops import number_stop_states, stop_states
from railclock.schemas import RUN_KEY

_HAS_DELAY_VALUE = "delay_minutes IS NOT NULL"


def stop_delay_profile(series: DataFrame) -> DataFrame:
    """Compute delay statistics per train and station, flagging each train's stop with the largest mean increase."""
    station_stats = (
        series.filter(_HAS_DELAY_VALUE)
        .groupBy("train_id", "station_code")
        .agg(
            mode("stop_number", deterministic=True).alias("usual_stop_number"),
            expr("count(*) AS n_runs"),
            mean_minutes("delay_minutes").alias("mean_delay"),
            expr("stddev_samp(delay_minutes) AS stddev_delay"),
            mean_minutes("delay_diff_minutes").alias("mean_delay_diff"),
        )
    )
    rank_window = Window.partitionBy("train_id").orderBy(
        desc("mean_delay_diff"), "station_code"
    )
    return station_stats.withColumn(
        "is_worst_stop", row_number().over(rank_window) == 1
    )


def build_legs(series: DataFrame) -> DataFrame:
    """Pair consecutive stops with known delays as ``from_code``, ``to_code`` and ``gain`` (delay change in minutes)."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("stop_number")
    return (
        series.withColumn(
            "before",
            lag(struct("station_code", "stop_number", "delay_minutes")).over(
                run_window
            ),
        )
        .filter("before.stop_number = stop_number - 1")
        .selectExpr(
            *RUN_KEY,
            "before.station_code AS from_code",
            "station_code AS to_code",
            "delay_minutes - before.delay_minutes AS gain",
        )
        .filter("gain IS NOT NULL")
    )


def segment_delay_gain(series: DataFrame) -> DataFrame:
    """Aggregate the minutes lost and recovered on each segment between adjacent stations."""
    return (
        build_legs(series)
        .groupBy("from_code", "to_code")
        .agg(
            expr("count(*) AS n_legs"),
            expr("count(DISTINCT train_id) AS n_trains"),
            mean_minutes("gain").alias("mean_gain"),
            expr("max(gain) AS max_gain"),
            total_minutes(expr("if(gain > 0, gain, 0)")).alias("minutes_lost"),
            total_minutes(expr("if(gain < 0, -gain, 0)")).alias("minutes_recovered"),
        )
    )


def delay_recovery(
    series: DataFrame, late_minutes: float = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Find the onset, peak and recovery stops for each run whose delay exceeded ``late_minutes``."""
    is_late = col("delay_minutes") > late_minutes
    peak_window = Window.partitionBy(*RUN_KEY).orderBy(
        desc("delay_minutes"), "stop_number"
    )
    stop = struct("stop_number", "station_code", "delay_minutes")
    return (
        series.filter(_HAS_DELAY_VALUE)
        .withColumn("peak", first(stop).over(peak_window))
        .groupBy(*RUN_KEY, "peak")
        .agg(
            F.min(when(is_late, stop)).alias("onset"),
            F.min(when(~is_late & expr("stop_number > peak.stop_number"), stop)).alias(
                "recovery"
            ),
            expr("max_by(delay_minutes, stop_number) AS last_delay"),
        )
        .filter("onset IS NOT NULL")
        .selectExpr(
            *RUN_KEY,
            "onset.station_code AS onset_code",
            "peak.station_code AS peak_code",
            "peak.delay_minutes AS peak_delay",
            "recovery.station_code AS recovery_code",
            "recovery.stop_number - peak.stop_number AS stops_to_recover",
            "last_delay",
            "peak.delay_minutes - last_delay AS recovered_minutes",
        )
    )


def classify_run_completion(snapshots: DataFrame) -> DataFrame:
    """Classify runs as arrived, lost or not departed, so incomplete runs are not mistaken for on-time ones."""
    status = "CASE WHEN bool_or(arrived) THEN 'arrived' WHEN bool_or(departed) THEN 'lost' ELSE 'not_departed' END"
    runs = (
        get_valid_records(snapshots)
        .groupBy(*RUN_KEY)
        .agg(
            expr(f"{status} AS run_status"),
            expr("count(DISTINCT collected_at) AS n_records"),
            expr("min(collected_at) AS first_collected_at"),
            expr("max(collected_at) AS last_collected_at"),
        )
    )
    progress = (
        number_stop_states(stop_states(get_valid_entries(snapshots)))
        .groupBy(*RUN_KEY)
        .agg(
            expr("count(*) AS n_stops"),
            expr("count(reached) AS n_reached"),
            expr("max_by(reached IS NOT NULL, stop_number) AS is_terminal"),
        )
    )
    return runs.join(progress, RUN_KEY, "left").fillna(
        {"n_stops": 0, "n_reached": 0, "is_terminal": False}
    )


def get_run_stop_patterns(stops: DataFrame) -> DataFrame:
    """Return each run's station ``codes`` in stop order and first scheduled departure in seconds after midnight."""
    midnight = f"{SECONDS_PER_DAY}L * unix_date(train_instance_date)"
    return stops.groupBy(*RUN_KEY).agg(
        expr(
            "sort_array(collect_list(struct(stop_number, station_code))).station_code AS codes"
        ),
        expr(f"unix_seconds(min(departure_scheduled)) - {midnight} AS start_seconds"),
    )


def build_timetable_history(stops: DataFrame) -> DataFrame:
    """Return each version of a train's stop sequence and start time, with its effective service date range."""
    patterns = get_run_stop_patterns(stops).withColumn(
        "stop_codes", array_join("codes", ">")
    )
    versions = build_change_log(
        patterns, ["train_id"], "train_instance_date", ["stop_codes", "start_seconds"]
    )
    return versions.withColumnRenamed("n_rows", "n_runs")

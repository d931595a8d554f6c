"""Station-level reports. Hubs can cause data skew, so no report sorts or pairs a station's arrivals in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from railclock.functions.delays import to_whole_seconds
from railclock.functions.times import seconds_between
from railclock.operators.joins import null_safe_join
from railclock.operators.range_count import count_in_range
from railclock.operators.records import STOP_TIME_COLUMNS, is_reached, get_valid_entries
from railclock.operators.sequences import get_distinct_timestamps
from railclock.operators.stops import get_latest_stop_entries
from railclock.schemas import STOP_KEY

_STATION_DAY_KEY = ["station_code", "train_instance_date"]


def delay_statistics(series: DataFrame) -> DataFrame:
    """Compute the counts, mean, maximum and exact percentiles of delays per station.

    Percentiles are computed from a histogram of distinct delay values. Delays are whole seconds, so the
    histogram stays small regardless of how many arrivals a station has.
    """
    histogram = series.groupBy("station_code", "delay_minutes").agg(
        expr("count(*) AS arrivals"),
        expr("count(delay_minutes) AS known"),
        F.sum(to_whole_seconds("delay_minutes")).alias("delay_seconds"),
        F.sum(to_whole_seconds("delay_diff_minutes")).alias("diff_seconds"),
    )
    station_window = Window.partitionBy("station_code")
    cumulative = histogram.withColumns(
        {
            "at_or_below": F.sum("known").over(station_window.orderBy("delay_minutes")),
            "all_known": F.sum("known").over(station_window),
        }
    )

    def percentile(percent: int) -> Column:
        return expr(
            f"min(delay_minutes) FILTER (WHERE 100 * at_or_below >= {percent} * all_known)"
        )

    return cumulative.groupBy("station_code").agg(
        expr("sum(arrivals) AS n_arrivals"),
        expr("sum(known) AS n_known"),
        expr("try_divide(sum(delay_seconds), sum(known)) / 60 AS mean_delay"),
        expr("max(delay_minutes) AS max_delay"),
        percentile(50).alias("median_delay"),
        percentile(90).alias("p90_delay"),
        expr("try_divide(sum(diff_seconds), sum(known)) / 60 AS mean_delay_diff"),
        expr(
            "try_divide(sum(if(delay_minutes > 0, known, 0)), sum(known)) AS delayed_share"
        ),
    )


def with_station_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add a ``station`` column after ``station_code``. The ``names`` lookup must have one ``station`` per ``code``."""
    columns = df.columns
    columns.insert(columns.index("station_code") + 1, "station")
    return null_safe_join(
        df, names.selectExpr("code AS station_code", "station"), ["station_code"]
    ).select(*columns)


def compute_dwell_times(snapshots: DataFrame) -> DataFrame:
    """Compute actual and scheduled dwell times and departure delays per station.

    Uses each stop's latest entry after arrival, because the departure time is not known until then.
    """
    stop_durations = get_latest_stop_entries(
        get_valid_entries(snapshots).filter(is_reached()), *STOP_TIME_COLUMNS
    ).select(
        "station_code",
        seconds_between("arrival_eta", "departure_estimated").alias("dwell"),
        seconds_between("arrival_scheduled", "departure_scheduled").alias("planned"),
        seconds_between("departure_scheduled", "departure_estimated").alias(
            "departure_delay"
        ),
    )
    return (
        stop_durations.filter("dwell >= 0 AND planned >= 0")
        .groupBy("station_code")
        .agg(
            expr("count(*) AS n_calls"),
            expr("avg(dwell) AS mean_dwell_seconds"),
            expr("avg(planned) AS mean_planned_seconds"),
            expr("max(dwell) AS max_dwell_seconds"),
            expr("count_if(dwell > planned) AS n_overruns"),
            expr("avg(departure_delay) AS mean_departure_delay_seconds"),
        )
    )


def headways(series: DataFrame) -> DataFrame:
    """Compute actual and scheduled headways between consecutive arrivals, per station and service date.

    An arrival is bunched if its actual headway is less than half the scheduled headway.
    """
    partition_keys = ["station_code", "is_real"]
    arrivals = series.filter("delay_minutes IS NOT NULL").selectExpr(
        "station_code",
        "struct(train_id, train_instance_date) AS run",
        "stack(2, true, unix_seconds(arrival_eta), false, unix_seconds(arrival_scheduled)) AS (is_real, second)",
    )
    # For arrivals tied on the same second, the first gets the gap since the previous timestamp and the rest get zero.
    gap = "if(run = leader, second - previous.second, 0)"
    gaps = (
        null_safe_join(
            arrivals,
            get_distinct_timestamps(arrivals, partition_keys, "second", "run"),
            [*partition_keys, "second"],
        )
        .groupBy("station_code", "run")
        .agg(
            expr(f"max({gap}) FILTER (WHERE is_real) AS gap"),
            expr(f"max({gap}) FILTER (WHERE NOT is_real) AS planned"),
        )
    )
    return gaps.groupBy("station_code", "run.train_instance_date").agg(
        expr("count(*) AS n_arrivals"),
        expr("avg(gap) AS mean_gap_seconds"),
        expr("avg(planned) AS mean_planned_gap_seconds"),
        expr("count_if(2 * gap < planned) AS n_bunched"),
    )


def missed_connections(
    series: DataFrame, change_minutes: int = 5, max_wait_minutes: int = 30
) -> DataFrame:
    """Count scheduled connections and those missed due to delays, per station and service date.

    A connection is another train's departure, scheduled ``change_minutes`` to ``max_wait_minutes`` after
    an arrival. It is missed if the actual transfer time is less than ``change_minutes``. An arrival that
    misses all its connections counts as stranded.
    """
    transfer_seconds = change_minutes * 60
    # Count departures for all trains and for the arriving train, then subtract to exclude same-train connections.
    train_scopes = "explode(array(NULL, train_id)) AS only_train"
    join_keys = ["station_code", "only_train"]
    arrivals = series.filter(
        "arrival_scheduled IS NOT NULL AND arrival_eta IS NOT NULL"
    ).selectExpr(
        *STOP_KEY,
        train_scopes,
        f"unix_seconds(arrival_scheduled) + {transfer_seconds} AS start",
        f"unix_seconds(arrival_eta) + {transfer_seconds} AS bound",
    )
    departures = series.filter(
        "departure_scheduled IS NOT NULL AND departure_estimated IS NOT NULL"
    ).selectExpr(
        "station_code",
        train_scopes,
        "unix_seconds(departure_scheduled) AS second",
        "unix_seconds(departure_estimated) AS value",
    )
    counts = count_in_range(
        arrivals, departures, join_keys, length=max_wait_minutes * 60 - transfer_seconds
    )
    per_arrival = (
        null_safe_join(arrivals, counts, [*join_keys, "start", "bound"], "inner")
        .groupBy(*STOP_KEY)
        .agg(
            expr("sum(if(only_train IS NULL, n_in_range, -n_in_range)) AS offered"),
            expr("sum(if(only_train IS NULL, n_below, -n_below)) AS missed"),
        )
    )
    return (
        per_arrival.filter("offered > 0")
        .groupBy(*_STATION_DAY_KEY)
        .agg(
            expr("sum(offered) AS n_connections"),
            expr("sum(missed) AS n_missed"),
            expr("count(*) AS n_arrivals"),
            expr("count_if(missed = offered) AS n_stranded"),
        )
    )

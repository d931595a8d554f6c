"""Punctuality reports by delay threshold, route and time period.

Unless noted otherwise, ``final_stops`` is the output of ``final_stop_per_run`` or the persisted data mart.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from railclock.functions.delays import mean_minutes, share, total_minutes
from railclock.functions.times import utc_date, utc_second_of_day, weekday_name
from railclock.operators.sequences import assign_sequence_ids, stratified_sample
from railclock.schemas import ROUTE_KEY, RUN_KEY

_HAS_DELAY_VALUE = "delay_minutes IS NOT NULL"


def _additive_run_aggregates() -> list[Column]:
    """Return additive counts and sums that can be rolled up to a coarser grain."""
    return [
        expr("count(*) AS n_runs"),
        expr("count(delay_minutes) AS n_known"),
        expr("count_if(delay_minutes > 0) AS n_delayed"),
        total_minutes("delay_minutes").alias("total_delay"),
    ]


def delay_frequency(
    final_stops: DataFrame, thresholds: Sequence[int] = (0, 5, 15, 30, 60)
) -> DataFrame:
    """Count runs whose final delay exceeds each threshold in minutes. Null delays are neither late nor on time."""

    def build_threshold_metrics(threshold: int) -> Column:
        is_delayed = col("delay_minutes") > threshold
        return struct(
            lit(threshold).alias("threshold_minutes"),
            count("*").alias("n_runs"),
            count("delay_minutes").alias("n_known"),
            count_if(is_delayed).alias("n_delayed"),
            share(is_delayed).alias("delayed_share"),
            mean_minutes(when(is_delayed, col("delay_minutes"))).alias(
                "mean_delay_when_delayed"
            ),
        )

    return final_stops.agg(
        array(*map(build_threshold_metrics, thresholds)).alias("rows")
    ).select(inline("rows"))


def worst_routes(final_stops: DataFrame, top: int = 10) -> DataFrame:
    """Return the routes with the highest mean final delay, ranked from 1."""
    routes = (
        final_stops.filter(_HAS_DELAY_VALUE)
        .groupBy(*ROUTE_KEY)
        .agg(
            expr("count(*) AS n_runs"),
            mean_minutes("delay_minutes").alias("mean_delay_minutes"),
            expr("max(delay_minutes) AS max_delay_minutes"),
            share(expr("delay_minutes > 0")).alias("delayed_share"),
        )
    )
    sort_key = -col("mean_delay_minutes")
    top_routes = routes.orderBy(sort_key, *ROUTE_KEY).limit(top)
    ranking = top_routes.agg(
        sort_array(collect_list(struct(sort_key, *routes.columns))).alias("routes")
    )
    ranked = ranking.selectExpr("posexplode(routes) AS (place, route)")
    return ranked.selectExpr(
        "place + 1 AS route_rank", *(f"route.{name}" for name in routes.columns)
    )


def calendar_rollup(final_stops: DataFrame) -> DataFrame:
    """Roll up punctuality by day, month, year and overall, per origin and across all origins."""
    periods = """stack(4,
        'day', train_instance_date,
        'month', trunc(train_instance_date, 'month'),
        'year', trunc(train_instance_date, 'year'),
        'all', NULL
    ) AS (period_level, period_start)"""
    return (
        final_stops.groupBy(
            "train_instance_date", col("departing_location").alias("origin")
        )
        .agg(*_additive_run_aggregates())
        .selectExpr("*", periods)
        .selectExpr(
            "*",
            "stack(2, false, origin, true, NULL) AS (all_origins, departing_location)",
        )
        .groupBy("period_level", "period_start", "all_origins", "departing_location")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_runs", "n_known", "n_delayed")),
            expr("try_divide(sum(total_delay), sum(n_known)) AS mean_delay_minutes"),
        )
    )


def delay_by_weekday_hour(series: DataFrame) -> DataFrame:
    """Aggregate stop delays by the UTC weekday and hour of the scheduled arrival."""
    time_buckets = {
        "day_of_week": weekday_name(utc_date("arrival_scheduled")),
        "hour_of_day": (utc_second_of_day("arrival_scheduled") / 3600).cast("int"),
    }
    return (
        series.filter(_HAS_DELAY_VALUE)
        .withColumns(time_buckets)
        .groupBy(*time_buckets)
        .agg(
            expr("count(*) AS n_arrivals"),
            count_distinct(*RUN_KEY).alias("n_runs"),
            mean_minutes("delay_minutes").alias("mean_delay_minutes"),
            share(expr("delay_minutes > 0")).alias("delayed_share"),
        )
    )


def route_trend(final_stops: DataFrame) -> DataFrame:
    """Compute rolling seven-day punctuality per route, alongside the mean delay of the prior seven days."""
    daily_stats = (
        final_stops.filter(_HAS_DELAY_VALUE)
        .groupBy(*ROUTE_KEY, "train_instance_date")
        .agg(*_additive_run_aggregates())
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("day_number")
    week_window = route_window.rangeBetween(-6, 0)
    prior_week_window = route_window.rangeBetween(-13, -7)
    total_runs = F.sum("n_runs")
    total_delay = F.sum("total_delay")
    return daily_stats.withColumn(
        "day_number", unix_date("train_instance_date")
    ).select(
        *ROUTE_KEY,
        "train_instance_date",
        "n_runs",
        total_runs.over(week_window).alias("week_runs"),
        (total_delay.over(week_window) / total_runs.over(week_window)).alias(
            "week_mean_delay"
        ),
        (F.sum("n_delayed").over(week_window) / total_runs.over(week_window)).alias(
            "week_delayed_share"
        ),
        (
            total_delay.over(prior_week_window) / total_runs.over(prior_week_window)
        ).alias("prior_week_mean_delay"),
    )


def late_streaks(final_stops: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find streaks of consecutive delayed runs per train. Runs with a null delay do not break a streak."""
    train_window = Window.partitionBy("train_id").orderBy("train_instance_date")
    runs = final_stops.filter(_HAS_DELAY_VALUE).withColumn(
        "is_last", lead("train_instance_date").over(train_window).isNull()
    )
    is_delayed = expr("delay_minutes > 0")
    return (
        assign_sequence_ids(
            runs, ["train_id"], "train_instance_date", continues=is_delayed
        )
        .filter(is_delayed)
        .groupBy("train_id", "stretch")
        .agg(
            expr("min(train_instance_date) AS first_date"),
            expr("max(train_instance_date) AS last_date"),
            expr("count(*) AS n_runs"),
            total_minutes("delay_minutes").alias("total_delay_minutes"),
            expr("bool_or(is_last) AS is_ongoing"),
        )
        .filter(col("n_runs") >= min_runs)
        .drop("stretch")
    )


def sample_runs_by_route(
    final_stops: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of runs, stratified by route. Weights sum to the total number of runs."""
    sampled_runs = stratified_sample(
        final_stops.select(*RUN_KEY, *ROUTE_KEY, "delay_minutes"),
        ROUTE_KEY,
        RUN_KEY,
        one_in_n,
        seed,
    )
    weight = "stratum_size / n_drawn AS weight"
    return sampled_runs.selectExpr(
        *RUN_KEY, *ROUTE_KEY, "delay_minutes", "stratum_size AS stratum_runs", weight
    )

"""Derive each run's stops from the many snapshots that list them.

A stop appears in every collection, nearly always unchanged. Each operator here first deduplicates
those entries with a hash aggregation before the shuffle, and only then parses and sorts. Windows over
a run therefore see one row per stop, regardless of the number of duplicates or collections.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, isnotnull, isnull, row_number, when

from railclock.operators.records import (
    STOP_TIME_COLUMNS,
    is_reached,
    parse_stop_times,
    get_valid_entries,
)
from railclock.schemas import RUN_KEY, STOP_KEY
from railclock.sources.scratch import materialize

SCHEDULE_COLUMNS = ["arrival_scheduled", "departure_scheduled"]

# Collection minute and entry position are packed into one number because hash aggregation needs fixed-width types.
_COLLECTION_RANK_EXPR = "shiftleft(unix_seconds(collected_at) div 60, 30)"


def aggregate_stop_entries(
    entries: DataFrame, *fields: str, keep_uncoded: bool = False
) -> DataFrame:
    """Aggregate to one row per stop and combination of ``fields``, with ``n_entries`` and parsed stop times.

    The minimum ``first_rank`` identifies the earliest entry and the maximum ``last_rank`` the latest.
    Within a record, both prefer the entry listed first. Entries without a station code are dropped by default.
    """
    aggregated = (
        entries.filter("true" if keep_uncoded else "station_code IS NOT NULL")
        .groupBy(*STOP_KEY, *fields)
        .agg(
            expr("count(*) AS n_entries"),
            expr("min(collected_at) AS first_collected_at"),
            expr(f"min({_COLLECTION_RANK_EXPR} + entry_position) AS first_rank"),
            expr(f"max({_COLLECTION_RANK_EXPR} - entry_position) AS last_rank"),
        )
    )
    # Repartition by run once so the downstream grouping by stop and all run windows need no further shuffle.
    return parse_stop_times(aggregated).repartition(*RUN_KEY)


def get_latest_stop_entries(entries: DataFrame, *fields: str) -> DataFrame:
    """Return one row per stop with the ``fields`` of its latest entry."""
    latest = expr(f"max_by(struct({', '.join(fields)}), last_rank) AS latest")
    return (
        aggregate_stop_entries(entries, *fields)
        .groupBy(*STOP_KEY)
        .agg(latest)
        .selectExpr(*STOP_KEY, "latest.*")
    )


def with_stop_numbers(stops: DataFrame) -> DataFrame:
    """Number each run's stops from 1 in schedule order. The origin has a null arrival and sorts first."""
    schedule_window = Window.partitionBy(*RUN_KEY).orderBy(
        *SCHEDULE_COLUMNS, "station_code"
    )
    return stops.withColumn("stop_number", row_number().over(schedule_window))


def number_stops(entries: DataFrame, *fields: str) -> DataFrame:
    """Return one row per run and station with its latest ``fields`` and schedule, and its ``stop_number``."""
    return with_stop_numbers(
        get_latest_stop_entries(entries, *fields, *SCHEDULE_COLUMNS)
    )


def build_run_stops(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Apply ``number_stops`` to the valid records in ``snapshots``."""
    return number_stops(get_valid_entries(snapshots), *fields)


def _latest_schedule_expr() -> Column:
    return expr(f"max_by(struct({', '.join(SCHEDULE_COLUMNS)}), last_rank) AS latest")


def number_stops_with_names(entries: DataFrame) -> DataFrame:
    """Return each stop's ``stop_number`` and ``names``. A run's entries without a code form one unnumbered stop."""
    aggregated = aggregate_stop_entries(
        entries, "station", *SCHEDULE_COLUMNS, keep_uncoded=True
    )
    stops = aggregated.groupBy(*STOP_KEY).agg(
        _latest_schedule_expr(), expr("collect_set(struct(station)) AS names")
    )
    schedule_window = Window.partitionBy(*RUN_KEY).orderBy(
        isnull("station_code"), *SCHEDULE_COLUMNS, "station_code"
    )
    stop_number = when(isnotnull("station_code"), row_number().over(schedule_window))
    return stops.select("*", "latest.*").select(
        *STOP_KEY, "names", stop_number.alias("stop_number")
    )


def stored_numbering(entries: DataFrame) -> DataFrame:
    """Eagerly materialize each stop's ``stop_number`` and ``n_entries`` for the fact table joins.

    Spark can then plan those joins from the actual size, and avoids shuffling the entries if the result is small.
    """
    aggregations = _latest_schedule_expr(), expr("sum(n_entries) AS n_entries")
    stops = (
        aggregate_stop_entries(entries, *SCHEDULE_COLUMNS)
        .groupBy(*STOP_KEY)
        .agg(*aggregations)
        .select("*", "latest.*")
    )
    return materialize(
        with_stop_numbers(stops).select(*STOP_KEY, "stop_number", "n_entries"), "stops"
    )


def stop_states(entries: DataFrame) -> DataFrame:
    """Compute the mergeable per-stop state needed for the delay series.

    ``listed`` is the stop's latest schedule. ``reached`` is its first entry that reports the arrival, ordered
    by scheduled arrival (nulls first), collection time and entry position, or null if there is none.
    """
    reached = is_reached()
    # Null out estimates until the stop is reached: they change in every snapshot and would prevent deduplication.
    masked_estimates = {
        name: when(reached, col(name))
        for name in ("arrival_eta", "departure_estimated")
    }
    aggregated = aggregate_stop_entries(
        entries.withColumns({"is_reached": reached, **masked_estimates}),
        "is_reached",
        *STOP_TIME_COLUMNS,
    )
    arrival_struct = """struct(
        arrival_scheduled, first_rank, first_collected_at AS collected_at,
        arrival_eta, departure_estimated, departure_scheduled
    )"""
    return combine_stop_states(
        aggregated.selectExpr(
            *STOP_KEY,
            "struct(last_rank, arrival_scheduled, departure_scheduled) AS listed",
            f"if(is_reached, {arrival_struct}, NULL) AS reached",
        )
    )


def combine_stop_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per stop. Input order and duplicates do not affect the result."""
    return states.groupBy(*STOP_KEY).agg(
        expr("max(listed) AS listed"), expr("min(reached) AS reached")
    )


def number_stop_states(states: DataFrame) -> DataFrame:
    """Return each stop with its schedule, ``stop_number`` and ``reached`` entry."""
    return with_stop_numbers(
        states.selectExpr(
            *STOP_KEY, *(f"listed.{name}" for name in SCHEDULE_COLUMNS), "reached"
        )
    )

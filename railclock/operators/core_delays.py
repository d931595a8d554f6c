"""Build the delay datasets from the core tables, where runs and stops are identified by surrogate keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr

from railclock.operators.delays import (
    FINAL_STOP_COLUMNS,
    ROUTE_COLUMN_RENAMES,
    with_delays,
)
from railclock.operators.merge import deduplicate_by_key
from railclock.operators.records import STOP_TIME_COLUMNS
from railclock.schemas import ETA_ARRIVED, ROUTE_KEY, RUN_KEY

_SERIES_KEY = ["train_instance_id", "train_stop_id"]
_STOP_COLUMNS = ["station_code", "stop_number"]
_ARRIVAL_COLUMNS = [
    "train_stop_record_id",
    "train_id",
    "train_instance_id",
    "arrival_eta",
    "departure_estimated",
    "departure_scheduled",
    "train_instance_date",
    "arrival_scheduled",
    "train_stop_id",
]


def is_native_time_fact(time_fact: DataFrame) -> bool:
    """Return whether this package staged the time fact. If so, it has stop columns and no run id spans dates."""
    return "first_arrival" in time_fact.columns


def first_arrivals(time_fact: DataFrame) -> DataFrame:
    """Return the first row that reports an arrival for each ``train_instance_id`` and ``train_stop_id``."""
    columns, order_by = [*_ARRIVAL_COLUMNS, "collected_at"], [
        "arrival_scheduled",
        "collected_at",
        "train_stop_record_id",
    ]
    if is_native_time_fact(time_fact):
        # As in ``stop_delay_series``: skip null codes, and if a station is visited twice, either may be the arrival.
        stop_times = {name: col(f"first_arrival.{name}") for name in STOP_TIME_COLUMNS}
        arrivals = time_fact.filter(
            "station_code IS NOT NULL AND first_arrival IS NOT NULL"
        ).withColumns(stop_times)
        columns = [*columns, *_STOP_COLUMNS]
    else:
        arrivals = time_fact.filter(f"eta = '{ETA_ARRIVED}'")
    other_columns = [name for name in columns if name not in (*_SERIES_KEY, *order_by)]
    return (
        arrivals.groupBy(*_SERIES_KEY)
        .agg(expr(f"min(struct({', '.join(order_by + other_columns)})) AS earliest"))
        .selectExpr(
            *(name if name in _SERIES_KEY else f"earliest.{name}" for name in columns)
        )
    )


def series_of_arrivals(
    arrivals: DataFrame, route_stops: DataFrame | None = None
) -> DataFrame:
    """Build the delay series from ``first_arrivals``. Pass ``route_stops`` if the arrivals lack the stop columns."""
    with_stops = (
        arrivals
        if route_stops is None
        else arrivals.join(route_stops, "train_stop_id", "left")
    )
    run_window = Window.partitionBy("train_instance_id").orderBy(
        "stop_number", "train_stop_id"
    )
    return with_delays(
        with_stops.selectExpr(*_ARRIVAL_COLUMNS, *_STOP_COLUMNS, "collected_at"),
        run_window,
    )


def last_stops(series: DataFrame) -> DataFrame:
    """Return the last reached stop for each ``train_instance_id`` in a delay series."""
    # Bitwise NOT reverses the id order, so a single max covers all three sort keys and the lowest id breaks ties.
    candidates = series.selectExpr(
        "train_instance_id",
        *RUN_KEY,
        *FINAL_STOP_COLUMNS,
        "~train_stop_id AS tie_break",
    )
    latest = deduplicate_by_key(
        candidates,
        ["train_instance_id"],
        prefer=["stop_number", "arrival_eta", "tie_break"],
    )
    return latest.drop("tie_break")


def routes(train_dim: DataFrame) -> DataFrame:
    """Select each train's route from the core train dimension, using the mart column names."""
    return train_dim.withColumnsRenamed(ROUTE_COLUMN_RENAMES).selectExpr(
        "train_id", *ROUTE_KEY
    )

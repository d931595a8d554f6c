"""Edge-case tests for reports and audits, using synthetic rows and hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from railclock.queries import delays, quality
from tests.awkward_data import LOADS
from tests.builders import (
    SERVICE_DATE,
    at,
    format_clock_time,
    make_finished_run,
    make_snapshot,
    stop,
    collect_sorted_tuples,
)


def day(offset: int) -> date:
    return SERVICE_DATE + timedelta(days=offset)


def test_only_on_time_run_ends_late_streak(spark, data_folder):
    delays_by_day = {0: 1, 1: 2, 4: 0.5, 5: 0, 6: 9, 7: 9, 8: -1, 9: 3, 11: 3, 12: 4}
    unknown_delay_run = make_snapshot(
        "1", "23:00", [stop("B", ("13:00", None), day=day(10))], day(10)
    )
    runs = [make_finished_run("1", n, [delay]) for n, delay in delays_by_day.items()]
    input_dir = data_folder(train_snapshots=[unknown_delay_run, *runs])
    assert collect_sorted_tuples(delays.train_late_streaks(spark, input_dir)) == [
        ("1", day(0), day(4), 3, 3.5, False),
        ("1", day(9), day(12), 3, 10.0, True),
    ]


def test_five_minute_delay_counts_as_recovery_but_not_onset(spark, data_folder):
    runs = {
        "never behind": [5, 5],
        "recovers": [5, 6, 9, 9, 5],
        "relapses": [6, 0, 8, 7],
    }
    input_dir = data_folder(
        train_snapshots=[
            make_finished_run(train, 0, stop_delays)
            for train, stop_delays in runs.items()
        ]
    )
    assert collect_sorted_tuples(delays.run_delay_recovery(spark, input_dir)) == [
        ("recovers", SERVICE_DATE, "C", "D", 9.0, "F", 2, 5.0, 4.0),
        ("relapses", SERVICE_DATE, "B", "D", 8.0, None, None, 7.0, 1.0),
    ]


def test_rolling_window_spans_seven_calendar_days_including_days_without_runs(
    spark, data_folder
):
    runs = [("1", 0, 10), ("1", 6, 0), ("2", 6, 2), ("1", 7, 4), ("1", 14, 0)]
    input_dir = data_folder(
        train_snapshots=[
            make_finished_run(train, n, [delay]) for train, n, delay in runs
        ]
    )
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            delays.route_punctuality_trend(spark, input_dir)
        )
    ] == [
        (day(0), 1, 1, 10.0, 1.0, None),
        (day(6), 2, 3, 4.0, 2 / 3, None),
        (day(7), 1, 3, 2.0, 2 / 3, 10.0),
        (day(14), 1, 1, 0.0, 0.0, 2.0),
    ]


def test_planned_dwell_is_not_an_overrun_and_negative_dwell_is_excluded(
    spark, data_folder
):
    def make_stop_snapshot(train, collected, arrival, departure, eta="ARR"):
        return make_snapshot(
            train, collected, [stop("B", ("12:00", arrival), ("12:02", departure), eta)]
        )

    planned_dwell = make_stop_snapshot("1", "13:00", "12:01", "12:03")
    negative_dwell = make_stop_snapshot("2", "13:00", "12:05", "12:04")
    corrected = [
        make_stop_snapshot("3", "13:00", "12:00", "12:30"),
        make_stop_snapshot("3", "13:05", "12:00", "12:02:01"),
    ]
    zero_dwell = make_stop_snapshot("4", "13:00", "12:02", "12:02")
    not_arrived = make_stop_snapshot("3", "13:10", "12:00", "12:50", "arr")
    input_dir = data_folder(
        train_snapshots=[
            planned_dwell,
            planned_dwell,
            negative_dwell,
            *corrected,
            zero_dwell,
            not_arrived,
        ]
    )
    assert collect_sorted_tuples(delays.station_dwell_times(spark, input_dir)) == [
        ("B", 3, 241 / 3, 120.0, 121, 1, 61 / 3)
    ]


def test_forecast_accuracy_at_horizon_boundaries(spark, data_folder):
    def make_forecast(collected, estimate, eta=None):
        return make_snapshot(
            "1",
            format_clock_time(collected),
            [stop("B", ("13:00", format_clock_time(estimate)), eta=eta)],
        )

    included = [
        make_forecast(35, 65),
        make_forecast(35, 65),
        make_forecast(40, 54.5),
        make_forecast(50, 55),
        make_forecast(58, 58),
    ]
    excluded = [
        make_forecast(59, 58),
        make_forecast(65, 60, "ARR"),
        make_forecast(70, 75),
    ]
    assert collect_sorted_tuples(
        delays.estimate_accuracy_by_horizon(
            spark, data_folder(train_snapshots=included + excluded)
        )
    ) == [
        (0, 1, -2.0, 2.0, 1.0),
        (5, 2, -5.25, 5.25, 0.5),
        (30, 1, 5.0, 5.0, 1.0),
    ]


def test_collection_health_reports_missing_days_and_records_over_five_minutes_late(
    spark, data_folder
):
    on_time = make_snapshot("1", "00:00", landed_at=at("00:05"))
    late = make_snapshot("1", "00:04", landed_at=at("00:09:01"))
    records = [
        on_time,
        late,
        late,
        make_snapshot("1", "10:00"),
        make_snapshot("1", "23:59", day=day(2)),
    ]
    assert collect_sorted_tuples(
        quality.collection_health(spark, data_folder(train_snapshots=records))
    ) == [
        (day(0), 2, 167, 3, 1, 1, 301),
        (day(1), 0, 288, 0, 0, 0, None),
        (day(2), 1, 287, 1, 0, 0, 0),
    ]


def test_schema_drift_classifies_each_path_and_type_in_valid_landed_files(
    spark, data_folder
):
    bodies = {
        "datafiles/1.json": '[{"lat": 1, "Lat": {"deep": 1}}, {"lat": 2.5, "times": [7, {"arrival": {"x": null}}]}]',
        "datafiles/2.json": '[{"lat": 3}, {"lat": "4"}, {"lat": null}]',
        "datafiles/3.json": '[{"cut": 1}',
        "processed/4.json": '[{"old": 1}]',
    }
    files = [
        {"file_path": path, "modified_at": at(f"0{path[-6]}:00"), "body": body}
        for path, body in bodies.items()
    ]
    assert collect_sorted_tuples(
        quality.lake_schema_drift(spark, data_folder(lake_files=files))
    ) == [
        ("Lat", "object", 1, 1, at("01:00"), "unknown"),
        ("lat", "null", 1, 1, at("02:00"), "ok"),
        ("lat", "number", 3, 2, at("01:00"), "ok"),
        ("lat", "string", 1, 1, at("02:00"), "mistyped"),
        ("times", "array", 1, 1, at("01:00"), "ok"),
        ("times.arrival", "object", 1, 1, at("01:00"), "ok"),
        ("times.arrival.x", "null", 1, 1, at("01:00"), "unknown"),
    ]


@pytest.fixture
def staged_folder(data_folder):
    def make_rows(columns, *values):
        return [
            dict(zip(["load_date", *columns.split()], (LOADS[load], *rest)))
            for load, *rest in values
        ]

    facts = [(0, 1, 10, 100, "1", SERVICE_DATE)] * 2 + [
        (0, 2, 11, 101, "2", None),
        (1, 3, 11, 101, "3", None),
    ]
    stops = [
        (0, 100, "1", "A"),
        (1, 100, "1", "A"),
        (1, 101, "2", None),
        (1, 101, "2", "a"),
    ]
    id_columns = "train_stop_record_id train_instance_id train_stop_id"
    return data_folder(
        staged_time_fact=make_rows(
            f"{id_columns} train_id train_instance_date", *facts
        ),
        staged_position_fact=make_rows("train_stop_record_id", (0, 1), (0, 3), (0, 3)),
        staged_route_stop_dim=make_rows("train_stop_id train_id station_code", *stops),
        staged_train_dim=make_rows("train_id", (0, "1"), (0, "1"), (0, "3"), (1, "2")),
        staged_station_dim=make_rows("code", (0, "A")),
        staged_date_dim=make_rows("train_instance_date", (1, str(SERVICE_DATE))),
    )


def test_surrogate_key_audit_ignores_duplicates_and_counts_null_as_distinct_value(
    spark, staged_folder
):
    assert collect_sorted_tuples(quality.surrogate_key_audit(spark, staged_folder)) == [
        ("train_instance_id", 11, 2, 2, 2, LOADS[0]),
        ("train_stop_id", 101, 2, 2, 1, LOADS[1]),
    ]


def test_foreign_keys_match_only_rows_from_same_or_earlier_load(spark, staged_folder):
    assert collect_sorted_tuples(
        quality.star_integrity_audit(spark, staged_folder)
    ) == [
        ("date", LOADS[0], 3, 1, 2, 1),
        ("date", LOADS[1], 1, 1, 0, 0),
        ("record", LOADS[0], 3, 0, 2, 1),
        ("route_stop", LOADS[0], 3, 0, 1, 1),
        ("route_stop", LOADS[1], 1, 0, 0, 0),
        ("station", LOADS[0], 1, 0, 0, 0),
        ("station", LOADS[1], 3, 1, 1, 1),
        ("train", LOADS[0], 3, 0, 1, 1),
        ("train", LOADS[1], 1, 0, 0, 0),
    ]

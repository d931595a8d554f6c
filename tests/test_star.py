"""Tests for stop numbering, surrogate keys, the star schema and delay tables, using hand-calculated examples."""

import logging

import pytest

from railclock.functions.keys import NATURAL_KEY_COLUMNS, surrogate_key
from railclock.operators import star
from railclock.operators.delays import final_stop_per_run, stop_delay_series
from railclock.operators.stops import build_run_stops
from railclock.queries import star as queries
from railclock.queries.quality import validate_snapshots
from railclock.session import overridden
from railclock.sources.table import Table
from tests.builders import (
    at,
    make_df,
    make_snapshot,
    snapshots,
    stop,
    collect_sorted_tuples,
    make_sample_snapshots,
)


@pytest.fixture
def records(spark):
    return snapshots(spark, make_sample_snapshots())


def test_star_schema_row_counts(records):
    assert (
        collect_sorted_tuples(star.compute_star_statistics(records))
        == collect_sorted_tuples(
            star.compute_table_statistics(star.build_star_schema(records))
        )
        == [
            ("date_dim", 1, 1),
            ("position_fact", 6, 6),
            ("route_stop_dim", 6, 6),
            ("station_dim", 4, 4),
            ("time_fact", 12, 12),
            ("train_dim", 2, 2),
        ]
    )


def test_delay_series_uses_first_report_of_each_arrival(records):
    delay_columns = ["delay_minutes", "previous_delay_minutes", "delay_diff_minutes"]
    assert collect_sorted_tuples(
        stop_delay_series(records),
        "train_id",
        "stop_number",
        "station_code",
        "collected_at",
        *delay_columns
    ) == [
        ("60", 1, "A", at("12:10"), None, None, None),
        ("60", 2, "B", at("12:40"), 5.5, None, 5.5),
        ("60", 3, "C", at("14:45"), -1.0, 5.5, -6.5),
        ("61", 1, "C", at("14:45"), None, None, None),
        ("61", 2, "X", at("14:45"), None, None, None),
        ("61", 3, "A", at("14:45"), 10.0, None, 10.0),
    ]


def test_final_stops(records):
    columns = [
        "train_id",
        "arrival_eta",
        "arrival_scheduled",
        "departing_location",
        "final_arrival_destination",
    ]
    assert collect_sorted_tuples(final_stop_per_run(records), *columns) == [
        ("60", at("12:59"), at("13:00"), "A", "C"),
        ("61", at("14:40"), at("14:30"), "C", "A"),
    ]


@pytest.mark.parametrize(
    ("bridge_unknown", "expected"), [(False, (None, 10.0)), (True, (4.0, 6.0))]
)
def test_null_delay_resets_previous_delay_unless_forward_filled(
    spark, bridge_unknown, expected
):
    stops = [
        stop("A", ("10:00", "10:04")),
        stop("B", ("11:00", None)),
        stop("C", ("12:00", "12:10")),
    ]
    series_df = stop_delay_series(
        snapshots(spark, [make_snapshot("1", "13:00", stops)]), bridge_unknown
    )
    assert collect_sorted_tuples(
        series_df.filter("stop_number = 3"),
        "previous_delay_minutes",
        "delay_diff_minutes",
    ) == [expected]


def test_stops_are_numbered_by_latest_schedule_and_first_visit(spark):
    origin = stop("O", None, ("09:00", None))
    initial_stops = [
        origin,
        stop("B", ("10:00", None)),
        stop("Dropped", ("10:30", None)),
        stop("C", ("11:00", None)),
    ]
    updated_stops = [
        stop("B", ("12:00", None)),
        stop(None, ("09:30", None)),
        stop("C", ("11:00", None)),
        stop("B"),
        origin,
    ]
    stops_df = build_run_stops(
        snapshots(
            spark,
            [
                make_snapshot("1", "09:10", updated_stops),
                make_snapshot("1", "09:05", initial_stops),
            ],
        )
    )
    assert collect_sorted_tuples(stops_df, "stop_number", "station_code") == [
        (1, "O"),
        (2, "Dropped"),
        (3, "C"),
        (4, "B"),
    ]


def test_surrogate_keys_distinguish_column_boundaries_and_nulls(spark):
    values = [
        ("1", "12"),
        ("11", "2"),
        ("112", ""),
        ("112", None),
        (None, "112"),
        (None, None),
        ("", ""),
    ]
    keys = [
        key
        for (key,) in collect_sorted_tuples(
            make_df(spark, "a string, b string", values).select(surrogate_key("a", "b"))
        )
    ]
    assert len(set(keys)) == len(values)
    assert min(keys) >= 0


def test_surrogate_keys_map_one_to_one_to_natural_keys_across_tables(
    spark, awkward_dir
):
    fact_rows = queries.build_time_fact(spark, awkward_dir).toArrow().to_pylist()
    positions_df = queries.build_position_fact(spark, awkward_dir).withColumnRenamed(
        "collected_at_t", "collected_at"
    )
    other_rows = (
        positions_df.toArrow().to_pylist()
        + queries.build_route_stop_dim(spark, awkward_dir).toArrow().to_pylist()
    )
    for key, columns in NATURAL_KEY_COLUMNS.items():
        fact_key_pairs, other_key_pairs = (
            {
                (row[key], tuple(row[column] for column in columns))
                for row in rows
                if key in row
            }
            for rows in (fact_rows, other_rows)
        )
        ids, natural_keys = map(set, zip(*fact_key_pairs))
        assert len(ids) == len(natural_keys) == len(fact_key_pairs)
        assert min(ids) >= 0
        assert other_key_pairs and other_key_pairs <= fact_key_pairs


def test_surrogate_keys_are_independent_of_batch_and_time_zone(spark, records):
    def collect_ids(df):
        return collect_sorted_tuples(
            star.numbered_tables(df)["time_fact"].filter("train_id = '61'"),
            *NATURAL_KEY_COLUMNS
        )

    full_batch_ids = collect_ids(records)
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert collect_ids(records.filter("train_id = '61'")) == full_batch_ids


@pytest.mark.parametrize("query", [queries.build_time_fact, validate_snapshots])
def test_invalid_records_are_quarantined_intact(
    spark, data_folder, tmp_path, caplog, query
):
    invalid_records = [
        make_snapshot("7", "10:00", [stop("A")], collected_at="noon"),
        make_snapshot("8", "10:00", instance=None),
    ]
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    with caplog.at_level(logging.INFO, "railclock"):
        query(
            spark,
            data_folder(train_snapshots=make_sample_snapshots() + invalid_records),
            quarantine.path,
        )
    assert quarantine.path in caplog.text
    assert collect_sorted_tuples(
        quarantine.read(), "train_id", "collected_at", "times.code", "reason"
    ) == [
        ("7", "noon", ["A"], "bad_stamp"),
        ("8", "2025-08-16_10_00", [], "bad_date"),
    ]


def test_preview_returns_first_rows_of_time_fact(spark, awkward_dir):
    sort_columns = ["train_instance_date", "train_id", "collected_at", "entry_position"]
    valid_df = queries.flatten_stop_times(spark, awkward_dir).dropna(
        subset=sort_columns
    )
    assert (
        collect_sorted_tuples(
            queries.time_fact_preview(spark, awkward_dir), *sort_columns
        )
        == collect_sorted_tuples(valid_df, *sort_columns)[:5]
    )

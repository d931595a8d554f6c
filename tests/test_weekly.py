"""Tests for the weekly job across two cycles, covering normal runs, failure recovery and backfills."""

import shutil
from datetime import date, datetime

import pytest

from railclock.operators.delays import final_stop_per_run, stop_delay_series
from railclock.operators.star import compute_table_statistics
from railclock.plans.backfill import backfill
from railclock.plans.history import join_core_facts
from railclock.plans.reconciliation import reconcile
from railclock.plans.staging import CORRUPT_FILES
from railclock.plans.warehouse import FINAL_STOPS, MARTS, STOP_SERIES, Warehouse
from railclock.plans.weekly import STAGE_DEPENDENCIES, Cycle
from railclock.queries.lake import maintain_keyed_core
from railclock.schemas import STAR_TABLES
from railclock.sources.folder import Folder
from railclock.sources.lake import Lake
from tests.builders import (
    read_lake_contents,
    write_lake_file,
    make_snapshot,
    snapshots,
    stop,
    collect_sorted_tuples,
)
from tests.comparison import assert_matches_sql, assert_same_rows

FIRST = date(2025, 8, 17)
SECOND = date(2025, 8, 24)
THIRD = datetime(2025, 8, 24, 6, 30)

ORIGIN = stop("A", None, ("11:00", "11:00"))
MIDDLE = stop("B", ("12:00", "12:04"))
END = stop("C", ("13:00", "13:09"))
# The first week's stop list omits the origin, so the second week's load renumbers the run's stops.
FIRST_WEEK_RECORDS = [
    make_snapshot("1", "12:10", [MIDDLE, END | {"eta": "50 min"}], lat=45.0, lng=-73.0)
]
SECOND_WEEK_RECORDS = [make_snapshot("1", "13:10", [ORIGIN, MIDDLE, END], to_loc="Z")]
LATE_RECORDS = [make_snapshot("2", "12:10", [ORIGIN, MIDDLE], lat=46.0, lng=-74.0)]


def open_lake_and_warehouse(spark, base_dir) -> tuple[Lake, Warehouse]:
    return Lake(spark, f"{base_dir}/lake"), Warehouse.under(
        spark, f"{base_dir}/warehouse"
    )


def get_core_and_mart_tables(warehouse):
    return [*map(warehouse.core, STAR_TABLES), *map(warehouse.marts, MARTS)]


@pytest.fixture(scope="module")
def after_one_week(spark, tmp_path_factory):
    """Return the base directory of a lake and warehouse with the first cycle complete and the second week's files pending."""
    base_dir = tmp_path_factory.mktemp("one-week")
    lake, warehouse = open_lake_and_warehouse(spark, base_dir)
    write_lake_file(lake, "datafiles/first.json", FIRST_WEEK_RECORDS)
    Cycle(lake, warehouse, FIRST).run()
    # The truncated JSON file is synthetic test data.
    for name, content in {
        "second": SECOND_WEEK_RECORDS,
        "copy": SECOND_WEEK_RECORDS + FIRST_WEEK_RECORDS,
        "late": LATE_RECORDS,
        "cut": "[{",
    }.items():
        write_lake_file(lake, f"datafiles/{name}.json", content)
    return base_dir


@pytest.fixture(scope="module")
def after_two_weeks(spark, after_one_week, tmp_path_factory):
    base_dir = shutil.copytree(
        after_one_week, tmp_path_factory.mktemp("two-weeks") / "site"
    )
    Cycle(*open_lake_and_warehouse(spark, base_dir), SECOND).run()
    return base_dir


def test_train_run_spanning_two_cycles_matches_single_load(spark, after_two_weeks):
    lake, warehouse = open_lake_and_warehouse(spark, after_two_weeks)
    accepted_df = snapshots(spark, FIRST_WEEK_RECORDS + SECOND_WEEK_RECORDS)
    assert_same_rows(
        warehouse.marts(STOP_SERIES).read(), stop_delay_series(accepted_df)
    )
    assert_same_rows(
        warehouse.marts(FINAL_STOPS).read(), final_stop_per_run(accepted_df)
    )

    time_fact_df, position_fact_df = (
        warehouse.core(name).read() for name in ("time_fact", "position_fact")
    )
    assert collect_sorted_tuples(
        time_fact_df, "count(*)", "count(DISTINCT train_stop_record_id)"
    ) == [(5, 5)]
    matched_df = position_fact_df.join(
        time_fact_df, "train_stop_record_id", "left_semi"
    )
    assert collect_sorted_tuples(matched_df, "train_id", "stop_number") == [
        ("1", 2),
        ("1", 3),
    ]
    assert all(path.startswith("processed/") for path in read_lake_contents(lake))


def test_late_record_is_loaded_only_into_position_fact_and_simple_dimensions(
    spark, after_two_weeks
):
    _, warehouse = open_lake_and_warehouse(spark, after_two_weeks)
    table_names = ("time_fact", "route_stop_dim", "position_fact", "train_dim")
    assert [
        warehouse.core(name).read().filter("train_id = '2'").count()
        for name in table_names
    ] == [0, 0, 2, 1]


def test_cycle_resumed_after_each_write_failure_matches_uninterrupted_cycle(
    spark, after_one_week, after_two_weeks, tmp_path, monkeypatch
):
    base_dir = shutil.copytree(after_one_week, tmp_path / "site")
    original_publish = Folder.publish
    failed_writes = set()

    def fail_on_first_attempt(self, name, text):
        if (self.path, name) not in failed_writes:
            failed_writes.add((self.path, name))
            raise ConnectionError("storage is down")
        original_publish(self, name, text)

    monkeypatch.setattr(Folder, "publish", fail_on_first_attempt)
    while (
        cycle := Cycle(*open_lake_and_warehouse(spark, base_dir), SECOND)
    ).finished_stages() != list(STAGE_DEPENDENCIES):
        if not cycle.finished_stages():
            assert "datafiles/second.json" in read_lake_contents(cycle.lake)
        try:
            cycle.run()
        except ConnectionError:
            continue

    lake, warehouse = open_lake_and_warehouse(spark, after_two_weeks)
    assert len(failed_writes) > len(STAGE_DEPENDENCIES) + 2 * len(STAR_TABLES) + len(
        MARTS
    )
    assert read_lake_contents(cycle.lake) == read_lake_contents(lake)
    for resumed_table, expected_table in zip(
        get_core_and_mart_tables(cycle.warehouse), get_core_and_mart_tables(warehouse)
    ):
        assert_same_rows(resumed_table.read(), expected_table.read())
    assert collect_sorted_tuples(
        cycle.warehouse.quarantine(CORRUPT_FILES).read(), "file_path"
    ) == [("datafiles/cut.json",)]


def test_cycle_completes_previous_cycle_and_loads_nothing_without_new_files(
    spark, after_one_week, tmp_path
):
    lake, warehouse = open_lake_and_warehouse(
        spark, shutil.copytree(after_one_week, tmp_path / "site")
    )
    Cycle(lake, warehouse, SECOND).run(["staging"])
    assert {
        table.version().number for table in get_core_and_mart_tables(warehouse)
    } == {1}

    Cycle(lake, warehouse, THIRD).run()
    assert Cycle(lake, warehouse, SECOND).consumed_files().count() == 4
    assert Cycle(lake, warehouse, THIRD).consumed_files().isEmpty()
    assert {
        table.version().number for table in get_core_and_mart_tables(warehouse)
    } == {2}


@pytest.mark.parametrize(
    ("accept_late", "delays"), [(False, [(4.0,)]), (True, [(1.0,)])]
)
def test_late_record_rewrites_its_partition_only_if_accepted(
    spark, after_two_weeks, tmp_path, accept_late, delays
):
    lake, warehouse = open_lake_and_warehouse(
        spark, shutil.copytree(after_two_weeks, tmp_path / "site")
    )
    write_lake_file(
        lake,
        "datafiles/later.json",
        [make_snapshot("1", "12:05", [stop("B", ("12:00", "12:01"))])],
    )
    Cycle(lake, warehouse, THIRD, accept_late).run()
    assert bool(warehouse.core("time_fact").changed_since(2)) == accept_late
    assert (
        collect_sorted_tuples(
            warehouse.marts(STOP_SERIES).read().filter("station_code = 'B'"),
            "delay_minutes",
        )
        == delays
    )


def test_stage_and_cycle_order_is_enforced(spark, after_two_weeks):
    lake_and_warehouse = open_lake_and_warehouse(spark, after_two_weeks)
    with pytest.raises(ValueError, match="cannot run archive before staging"):
        Cycle(*lake_and_warehouse, THIRD).run(["archive"])
    with pytest.raises(ValueError, match="cannot begin after"):
        Cycle(*lake_and_warehouse, date(2025, 8, 10)).run()
    with pytest.raises(ValueError, match="unknown stages"):
        Cycle(*lake_and_warehouse, THIRD).run(["publish"])


def test_backfill_recovers_late_record_without_moving_files(
    spark, after_two_weeks, tmp_path
):
    lake, warehouse = open_lake_and_warehouse(
        spark, shutil.copytree(after_two_weeks, tmp_path / "site")
    )
    original_files = read_lake_contents(lake)
    report_df = backfill(lake, warehouse).drop("train_instance_date")
    assert collect_sorted_tuples(report_df) == [
        ("1", 2, 0, 0, 3, 9.0),
        ("2", 1, 1, 0, 2, 4.0),
    ]
    all_snapshots_df = snapshots(
        spark, FIRST_WEEK_RECORDS + SECOND_WEEK_RECORDS + LATE_RECORDS
    )
    assert_same_rows(
        warehouse.marts(STOP_SERIES).read(), stop_delay_series(all_snapshots_df)
    )
    assert read_lake_contents(lake) == original_files


def test_backfill_preserves_records_from_superseded_file(lake, warehouse):
    for cycle_date, train, collected_time in [
        (FIRST, "9", "12:10"),
        (SECOND, "10", "12:15"),
    ]:
        write_lake_file(
            lake, "datafiles/a.json", [make_snapshot(train, collected_time, [MIDDLE])]
        )
        Cycle(lake, warehouse, cycle_date).run()
    assert list(read_lake_contents(lake)) == ["processed/a.json"]
    assert collect_sorted_tuples(
        backfill(lake, warehouse), "train_id", "n_records", "n_lost"
    ) == [("10", 1, 0), ("9", 1, 0)]
    assert collect_sorted_tuples(warehouse.marts(FINAL_STOPS).read(), "train_id") == [
        ("10",),
        ("9",),
    ]


def test_backfill_with_data_loss_requires_allow_loss_and_reports_lost_records(
    spark, after_one_week, tmp_path, lake
):
    _, warehouse = open_lake_and_warehouse(
        spark, shutil.copytree(after_one_week, tmp_path / "site")
    )
    write_lake_file(lake, "processed/other.json", LATE_RECORDS)
    with pytest.raises(ValueError, match="records that no file has"):
        backfill(lake, warehouse)
    assert warehouse.core("time_fact").version().number == 1
    report_df = backfill(lake, warehouse, allow_loss=True)
    assert collect_sorted_tuples(report_df, "train_id", "n_records", "n_lost") == [
        ("1", 0, 1),
        ("2", 1, 0),
    ]


def test_core_keys_are_unique_with_repeat_visits_null_station_codes_and_late_records(
    spark, lake, warehouse
):
    # Only the second visit to B reports an arrival, which the marts must still include.
    loop_stops = [
        ORIGIN,
        MIDDLE | {"eta": "5 min"},
        stop(None),
        stop(None, eta="1 h"),
        stop("B", ("14:00", "14:30")),
    ]
    on_time_records = [make_snapshot("1", "15:00", loop_stops, lat=45.0, lng=-73.0)]
    for cycle_date, records in [
        (FIRST, on_time_records * 2),
        (SECOND, on_time_records + LATE_RECORDS),
    ]:
        write_lake_file(lake, f"datafiles/{cycle_date}.json", records)
        Cycle(lake, warehouse, cycle_date).run()
        stats_df = compute_table_statistics(
            {name: warehouse.core(name).read() for name in STAR_TABLES}
        )
        assert stats_df.filter("n_rows != n_keys").isEmpty()

    assert collect_sorted_tuples(
        join_core_facts(warehouse),
        "train_id",
        "station_code",
        "in_time_fact",
        "eta",
        "latitude",
    ) == [
        ("1", None, True, "ARR", 45.0),
        ("1", "A", True, "ARR", 45.0),
        ("1", "B", True, "5 min", 45.0),
        ("2", "A", False, None, 46.0),
        ("2", "B", False, None, 46.0),
    ]
    assert collect_sorted_tuples(
        warehouse.core("position_fact").read().filter("train_id = '2'"), "stop_number"
    ) == [(1,), (2,)]
    assert_same_rows(
        warehouse.marts(STOP_SERIES).read(),
        stop_delay_series(snapshots(spark, on_time_records)),
    )


def test_joined_facts_match_reference_sql(spark, awkward_dir):
    facts_df = maintain_keyed_core(spark, awkward_dir)
    n_rows = assert_matches_sql(
        facts_df.drop("train_stop_record_id"),
        "maintain_keyed_core_without_keys",
        awkward_dir,
    )
    assert (
        facts_df.select("train_stop_record_id").dropna().distinct().count()
        == n_rows
        > 0
    )


def test_reconcile_accounts_for_all_consumed_records_and_raises_on_missing_ones(
    spark, after_two_weeks, tmp_path
):
    _, warehouse = open_lake_and_warehouse(
        spark, shutil.copytree(after_two_weeks, tmp_path / "site")
    )
    assert collect_sorted_tuples(reconcile(warehouse)) == [
        ("datafiles/copy.json", "loaded", SECOND, 2, 0, 0, 1, 0, 1, 1),
        ("datafiles/cut.json", "corrupt", SECOND, 0, 0, 0, 0, 0, 0, 0),
        ("datafiles/first.json", "loaded", FIRST, 1, 0, 0, 0, 0, 1, 1),
        ("datafiles/late.json", "loaded", SECOND, 1, 0, 0, 0, 1, 0, 0),
        ("datafiles/second.json", "loaded", SECOND, 1, 0, 0, 1, 0, 0, 0),
    ]
    time_fact = warehouse.core("time_fact")
    time_fact.replace(time_fact.read().filter("station_code = 'A'"))
    with pytest.raises(ValueError, match="first.json"):
        reconcile(warehouse)
    assert reconcile(warehouse, since=SECOND).count() == 4

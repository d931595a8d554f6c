"""Tests for merging dated staging loads into core and for incremental mart refreshes matching a full rebuild."""

from datetime import date, timedelta

import pyarrow as pa
import pytest

from railclock.plans.core import read_load_metrics, merge_loads
from railclock.plans.marts import merge_and_refresh, refresh_marts
from railclock.plans.warehouse import FINAL_STOPS, MARTS, STOP_SERIES, Warehouse
from railclock.sources.folder import Folder
from railclock.sources.table import Table
from tests.awkward_data import LOADS, SCHEMAS
from tests.builders import at, collect_sorted_tuples
from tests.comparison import assert_same_rows

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (
    date(2025, 11, 17) + timedelta(days=n) for n in range(4)
)


def make_time_fact_row(
    load, record_id, collection_time, day=MONDAY, run=1, stop=1, late=0
) -> dict:
    """Build a staged time fact row with an arrival delay of ``late`` minutes."""
    return {
        "load_date": LOADS[load],
        "train_stop_record_id": record_id,
        "train_id": str(run),
        "train_instance_id": run,
        "train_instance_date": day,
        "train_stop_id": stop,
        "collected_at": collection_time and at(collection_time),
        "eta": "ARR",
        "arrival_scheduled": at("08:00"),
        "arrival_eta": at("08:00") + timedelta(minutes=late),
    }


def make_staged_loads(spark, **tables):
    return {
        name: spark.createDataFrame(
            pa.Table.from_pylist(rows, SCHEMAS[f"staged_{name}"])
        )
        for name, rows in tables.items()
    }


@pytest.fixture
def overlapping_loads(spark):
    first_load = [
        make_time_fact_row(0, 1, "10:00"),
        make_time_fact_row(0, 2, "11:00"),
        make_time_fact_row(0, 2, "11:00", late=7),
        make_time_fact_row(0, 9, None),
    ]
    second_load = [
        make_time_fact_row(1, 2, "11:00", late=3),
        make_time_fact_row(1, 3, "09:00"),
        make_time_fact_row(1, 1, "12:00", TUESDAY),
    ]
    return make_staged_loads(spark, time_fact=first_load + second_load)


@pytest.mark.parametrize(
    ("accept_late", "rows", "second_account"),
    [
        (
            False,
            [(1, TUESDAY, at("08:00")), (2, MONDAY, at("08:07"))],
            (3, 0, 2, 0, 1, 2),
        ),
        (
            True,
            [
                (1, TUESDAY, at("08:00")),
                (2, MONDAY, at("08:03")),
                (3, MONDAY, at("08:00")),
            ],
            (3, 0, 0, 1, 2, 3),
        ),
    ],
)
def test_merge_handles_late_rows_corrections_and_partition_changes(
    warehouse, overlapping_loads, accept_late, rows, second_account
):
    for _ in range(2):
        merge_loads(warehouse, overlapping_loads, accept_late=accept_late)
    core = warehouse.core("time_fact")
    assert (
        collect_sorted_tuples(
            core.read(), "train_stop_record_id", "train_instance_date", "arrival_eta"
        )
        == rows
    )
    assert core.version().number == 2
    assert [
        metrics[2:] for metrics in collect_sorted_tuples(read_load_metrics(warehouse))
    ] == [(4, 1, 0, 2, 0, 2), second_account]
    rejected = warehouse.quarantine("time_fact").read()
    assert collect_sorted_tuples(rejected, "train_stop_record_id", "reason") == [
        (9, "no_collection_time")
    ]


def test_empty_core_table_has_no_watermark(spark, warehouse):
    merge_loads(
        warehouse,
        make_staged_loads(
            spark,
            time_fact=[
                make_time_fact_row(0, 1, None),
                make_time_fact_row(1, 2, "10:00"),
            ],
        ),
    )
    assert collect_sorted_tuples(
        warehouse.core("time_fact").read(), "train_stop_record_id"
    ) == [(2,)]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    station_rows = [
        ("A", "Old", LOADS[0]),
        ("A", "New", LOADS[1]),
        (None, "Nameless", LOADS[1]),
    ]
    loads = make_staged_loads(
        spark,
        station_dim=[
            dict(zip(["code", "station", "load_date"], row)) for row in station_rows
        ],
    )
    core = warehouse.core("station_dim")
    original_publish = Folder.publish
    merge_loads(warehouse, loads, LOADS[:1])

    def fail_core_publish(folder, name, text):
        if folder.path == core.path:
            raise OSError("storage is down")
        original_publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Folder, "publish", fail_core_publish)
        merge_loads(warehouse, loads)
    assert collect_sorted_tuples(core.read(), "station") == [("Old",)]

    merge_loads(warehouse, loads)
    assert collect_sorted_tuples(core.read(), "station") == [("New",)]
    assert collect_sorted_tuples(
        warehouse.quarantine("station_dim").read(), "station", "reason"
    ) == [("Nameless", "no_key")]


def route_stop(load, stop, stop_number) -> dict:
    return {
        "load_date": LOADS[load],
        "train_id": "1",
        "train_stop_id": stop,
        "stop_number": stop_number,
    }


def route(load, train_id, destination) -> dict:
    return {
        "load_date": LOADS[load],
        "train_id": train_id,
        "from_loc": "A",
        "to_loc": destination,
    }


def assert_marts_match_full_rebuild(warehouse, rebuild_dir):
    rebuilt = Warehouse.under(
        warehouse.spark, str(rebuild_dir), core=warehouse.core_dir
    )
    refresh_marts(rebuilt)
    for name in MARTS:
        assert_same_rows(warehouse.marts(name).read(), rebuilt.marts(name).read())


def test_dimension_changes_rewrite_only_affected_partitions(spark, warehouse, tmp_path):
    facts = [
        make_time_fact_row(0, 1, "10:00", stop=1, late=2),
        make_time_fact_row(0, 2, "10:00", stop=2, late=9),
        make_time_fact_row(0, 3, "10:00", TUESDAY, run=2, stop=3),
        make_time_fact_row(0, 4, "10:00", WEDNESDAY, run=3, stop=4),
        make_time_fact_row(1, 5, "11:00", THURSDAY, run=4, stop=4),
    ]
    renumbered_stops = [route_stop(0, 1, 1), route_stop(0, 2, 2), route_stop(1, 1, 3)]
    changed_routes = [route(0, "2", "B"), route(1, "2", "C")]
    merge_and_refresh(
        warehouse,
        make_staged_loads(
            spark,
            time_fact=facts,
            route_stop_dim=renumbered_stops,
            train_dim=changed_routes,
        ),
    )

    series = warehouse.marts(STOP_SERIES)
    final_stops = warehouse.marts(FINAL_STOPS)
    assert collect_sorted_tuples(
        series.read([str(MONDAY)]), "stop_number", "delay_diff_minutes"
    ) == [(2, 9.0), (3, -7.0)]
    assert collect_sorted_tuples(
        final_stops.read([str(TUESDAY)]), "final_arrival_destination"
    ) == [("C",)]
    assert series.changed_since(1) == {str(MONDAY), str(THURSDAY)}
    assert final_stops.changed_since(1) == {str(MONDAY), str(TUESDAY), str(THURSDAY)}
    assert_marts_match_full_rebuild(warehouse, tmp_path / "fresh")

    refresh_marts(warehouse)
    assert series.version().number == final_stops.version().number == 2


def test_refresh_with_unchanged_routes_skips_unaffected_final_stop_partitions(
    spark, warehouse, monkeypatch
):
    facts = [
        make_time_fact_row(0, 1, "10:00"),
        make_time_fact_row(0, 2, "10:00", TUESDAY, run=2),
        make_time_fact_row(1, 3, "11:00", WEDNESDAY, run=3),
    ]
    routes = [
        route(0, "1", "B"),
        route(1, "1", "B"),
        route(1, "3", "C"),
        route(2, "2", "D"),
    ]
    loads = make_staged_loads(
        spark, time_fact=facts, route_stop_dim=[], train_dim=routes
    )
    partitions_read = []
    original_read = Table.read

    def spy_read(table, partitions=None):
        if table.path == warehouse.marts(FINAL_STOPS).path:
            partitions_read[-1].update(
                table.partitions() if partitions is None else partitions
            )
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    for load in LOADS[:3]:
        partitions_read.append(set())
        merge_loads(warehouse, loads, [load])
        refresh_marts(warehouse)
    # The last load adds the first route for train 2, whose Tuesday run previously had none.
    assert partitions_read[1:] == [{str(WEDNESDAY)}, {str(TUESDAY)}]
    assert collect_sorted_tuples(
        warehouse.marts(FINAL_STOPS).read(), "final_arrival_destination"
    ) == [("B",), ("C",), ("D",)]


def test_run_id_in_two_partitions_keeps_one_row_per_stop(spark, warehouse, tmp_path):
    # The last load reassigns the retained row's ID to another run, so the duplicate from the other date replaces it.
    facts = [
        make_time_fact_row(0, 1, "10:00"),
        make_time_fact_row(1, 2, "11:00", TUESDAY),
        make_time_fact_row(2, 1, "12:00", WEDNESDAY, run=2),
    ]
    loads = make_staged_loads(spark, time_fact=facts, route_stop_dim=[], train_dim=[])
    merge_and_refresh(warehouse, loads)
    rows = collect_sorted_tuples(
        warehouse.marts(STOP_SERIES).read(), "train_instance_id", "train_instance_date"
    )
    assert rows == [(1, TUESDAY), (2, WEDNESDAY)]
    assert_marts_match_full_rebuild(warehouse, tmp_path / "fresh")


def test_layers_require_distinct_directories(spark, tmp_path):
    with pytest.raises(ValueError, match="folder of its own"):
        Warehouse.under(spark, str(tmp_path), core=f"{tmp_path}/staging/")

"""Tests for cleaning up replaced data and intermediate results, and for publishing marts."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from railclock.plans import marts
from railclock.plans.core import merge_loads
from railclock.plans.marts import refresh_marts
from railclock.plans.retention import expire_partitions
from railclock.plans.storage import reclaim_storage
from railclock.plans.weekly import Cycle
from railclock.queries.warehouse import reclaim_warehouse_storage
from railclock.sources.scratch import get_checkpoint_dir
from railclock.sources.table import Table
from railclock.streaming.records import StopStateUpserter
from railclock.streaming.replay import replay
from tests.awkward_data import LOADS
from tests.builders import (
    SERVICE_DATE,
    format_clock_time,
    make_df,
    write_lake_file,
    make_snapshot,
    snapshots,
    stop,
    collect_sorted_tuples,
    make_sample_snapshots,
)
from tests.comparison import assert_matches_sql
from tests.test_core_and_marts import (
    MONDAY,
    make_time_fact_row,
    make_staged_loads,
    route,
)

NO_GRACE_PERIOD = timedelta()


def days(spark, *offsets):
    return make_df(
        spark,
        "day date, id bigint",
        [(SERVICE_DATE + timedelta(offset), offset) for offset in offsets],
    )


def test_replaced_data_is_retained_until_reader_grace_period_expires(spark, tmp_path):
    table = Table(spark, str(tmp_path), "day")
    table.replace(days(spark, 0, 1))
    reader = table.pinned()
    table.replace(days(spark, 2))
    assert table.reclaim() == 0
    assert collect_sorted_tuples(reader.read(), "id") == [(0,), (1,)]
    assert table.reclaim(NO_GRACE_PERIOD) > 0 == table.reclaim(NO_GRACE_PERIOD)
    assert (
        table.stored_rows().count()
        == table.read().count()
        == len(list((tmp_path / "data").iterdir()))
        == 1
    )


def test_retention_deletes_expired_partitions_and_failed_writes_but_keeps_external_writes(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), "day")
    table.replace(days(spark, 0, 1, 14))
    external_path = tmp_path / f"data/write=earlier/day={SERVICE_DATE}"
    days(spark, 0).drop("day").write.parquet(str(external_path))
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(days(spark, 5), [str(SERVICE_DATE)])
    expire_partitions(table, 14, NO_GRACE_PERIOD)
    assert sorted(path.name[-2:] for path in tmp_path.glob("data/write=w*/day=*")) == [
        "17",
        "30",
    ]
    assert table.unused_folders() == [str(external_path)]


def test_stream_stores_only_current_rows(spark, tmp_path):
    records = [
        make_snapshot(train, format_clock_time(5 * step), [stop("A"), stop("B")])
        for train in "12"
        for step in range(6)
    ]
    job = StopStateUpserter(spark, str(tmp_path))
    assert (
        replay(job, [snapshots(spark, records)], "landed_at", deliveries=6).count() == 4
    )
    assert job.stops.stored_rows().count() == 4


def test_cycle_publishes_marts_and_cleans_up_intermediate_results(
    spark, lake, warehouse
):
    existing_checkpoints = set(Path(get_checkpoint_dir(spark)).glob("railclock-*/*"))
    write_lake_file(lake, "datafiles/a.json", make_sample_snapshots())
    Cycle(lake, replace(warehouse, namespace="weekly"), SERVICE_DATE).run()
    assert (
        set(Path(get_checkpoint_dir(spark)).glob("railclock-*/*"))
        == existing_checkpoints
    )
    assert collect_sorted_tuples(
        spark.newSession().table("weekly.on_time_train_instance"), "train_id"
    ) == [("60",), ("61",)]


def test_tables_store_only_current_rows_after_each_load(spark, awkward_dir):
    report_df = reclaim_warehouse_storage(spark, awkward_dir)
    assert assert_matches_sql(
        report_df.drop("bytes_freed"), "rows_after_each_load", awkward_dir
    ) == 14 * len(LOADS)
    assert [
        bytes_freed > 0
        for _, bytes_freed in collect_sorted_tuples(
            report_df.groupBy("load_date").sum("bytes_freed")
        )
    ][:2] == [False, True]


def test_published_tables_reflect_each_refresh_and_stay_readable_after_failure(
    spark, warehouse, monkeypatch, capsys
):
    warehouse = replace(warehouse, namespace="board", reader_grace=NO_GRACE_PERIOD)
    reader_session = spark.newSession()
    facts = [
        make_time_fact_row(0, 1, "10:00"),
        make_time_fact_row(0, 2, "10:00", day=None, run=2),
    ]
    routes = [route(load, "1", destination) for load, destination in enumerate("XYZ")]
    loads = make_staged_loads(
        spark, time_fact=facts, route_stop_dim=[], train_dim=routes
    )

    def read_published_destinations():
        return collect_sorted_tuples(
            reader_session.table("board.on_time_train_instance"),
            "final_arrival_destination",
        )

    def fail(*args, **kwargs):
        raise OSError("storage is down")

    for load, destination in zip(LOADS, "XYZ"):
        merge_loads(warehouse, loads, [load])
        if destination == "Z":
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="storage is down"
            ):
                patch.setattr(marts, "publish_mart", fail)
                refresh_marts(warehouse)
            assert read_published_destinations() == [(None,), ("Y",)]
        refresh_marts(warehouse)
        reclaim_storage(warehouse)
        assert read_published_destinations() == [(None,), (destination,)]

    series_df = reader_session.table("board.time_series_train")
    assert collect_sorted_tuples(series_df, "train_instance_date") == [
        (None,),
        (MONDAY,),
    ]
    series_df.filter(f"train_instance_date = DATE '{MONDAY}'").explain()
    assert "PartitionFilters: [isnotnull(train_instance_date" in capsys.readouterr().out
    assert (
        reader_session.sql(
            "SHOW TABLES IN board LIKE 'on_time_train_instance_*'"
        ).count()
        == 2
    )

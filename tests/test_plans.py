"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
import statistics
from contextlib import suppress
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from railclock.operators import star
from railclock.operators.joins import null_safe_join
from railclock.operators.records import get_valid_entries
from railclock.operators.stops import stored_numbering
from railclock.plans.core import read_load_metrics, merge_loads
from railclock.plans.history import merge_star
from railclock.queries import delays, geography
from railclock.queries import star as star_queries
from railclock.queries.catalog import discover_queries
from railclock.session import overridden
from railclock.sources.scratch import materialize
from railclock.sources.table import Load
from railclock.streaming.records import StopStateUpserter
from tests.awkward_data import LOADS
from tests.builders import at, make_snapshot, snapshots, stop, collect_sorted_tuples
from tests.test_core_and_marts import TUESDAY, make_time_fact_row, make_staged_loads

REPORT_QUERIES = [
    name
    for name, query in discover_queries().items()
    if query.__module__ == delays.__name__
]

# Make Spark plan kilobytes of test data the way it would plan gigabytes on a large cluster.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_cross_joins_global_sorts_and_python_udfs(
    spark, awkward_dir, plan, name
):
    plan_text = plan(discover_queries()[name](spark, awkward_dir), "simple")
    assert not re.search(
        "Cartesian|NestedLoop|rangepartitioning|Python|InArrow|InPandas", plan_text
    )
    assert not re.search(r"Window \[.*\n.*Sort \[.*\n.*SinglePartition", plan_text)


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (
            delays.stop_delay_series,
            {"code", "eta", "departure", "arrival", "estimated", "scheduled"},
        ),
        (
            star_queries.build_route_stop_dim,
            {"code", "departure", "arrival", "scheduled"},
        ),
        (star_queries.build_position_fact, {"code"}),
        (star_queries.build_train_dim, {"code"}),
        (geography.standstill_episodes, {"code", "eta"}),
        (geography.slow_zone_grid, set()),
    ],
)
def test_scans_prune_unused_nested_fields(spark, awkward_dir, plan, query, fields):
    entry_schemas = re.findall(
        r"ReadSchema: .*times:array<(.*)", plan(query(spark, awkward_dir))
    )
    assert set(re.findall(r"(\w+):", " ".join(entry_schemas))) == fields


def test_delay_series_scans_once_and_aggregates_before_its_two_shuffles(
    spark, awkward_dir, plan
):
    plan_text = plan(delays.stop_delay_series(spark, awkward_dir), "simple")
    operators = re.findall(r"- (FileScan|Exchange|HashAggregate|\w*Join)", plan_text)
    assert operators[::-1] == [
        "FileScan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Exchange",
    ]


def test_null_safe_join_splits_skewed_partition(spark, plan):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, NULL) AS key", "xxhash64(id) AS value"
    )
    with overridden(spark, LARGE_DATA_SETTINGS):
        joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"]).agg(
            count("count"), F.max("value")
        )
        assert joined_df.collect()[0][0] == 30_000
    assert "skew=true" in plan(joined_df, "simple")


def test_duplicate_records_do_not_skew_time_fact_partitions(spark):
    records = [make_snapshot(str(n), "10:00", [stop("A")]) for n in range(6000)]
    df = materialize(
        snapshots(spark, records + records[:1] * 3000).repartition(8), "rows"
    )
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, no_broadcast_or_aqe):
        facts_df = star.time_fact(df, stored_numbering(get_valid_entries(df)))
        partition_sizes = [
            n
            for _, n in facts_df.groupBy(spark_partition_id())
            .sum("stop_number")
            .collect()
        ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 2 * statistics.median(partition_sizes)


def test_star_statistics_use_two_scans_and_no_joins(spark, awkward_dir, plan):
    plan_text = plan(star_queries.star_table_statistics(spark, awkward_dir), "simple")
    assert re.findall(r"- (FileScan|\w*Join)", plan_text) == ["FileScan"] * 2


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each of the session's shuffle files still on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for file in (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


@pytest.mark.parametrize("n_old", [2000, 100_000])
def test_load_shuffle_size_does_not_grow_with_unaffected_history(
    spark, warehouse, n_old
):
    old_rows = [
        make_time_fact_row(0, record_id, "09:00")
        for record_id in Random(0).sample(range(1000, 2**62), n_old)
    ]
    recent_rows = [
        make_time_fact_row(load, record_id, f"1{load}:00", TUESDAY)
        for load in (1, 2)
        for record_id in range(100 * load)
    ]
    loads = {
        "time_fact": materialize(
            make_staged_loads(spark, time_fact=old_rows + recent_rows)["time_fact"],
            "loads",
        )
    }
    merge_loads(warehouse, loads, LOADS[:2])
    existing_files = get_shuffle_file_sizes(spark)
    with overridden(spark, LARGE_DATA_SETTINGS):
        merge_loads(warehouse, loads, LOADS[2:3])
    # Shuffling just the keys of the larger history would take 800,000 bytes.
    assert (
        0
        < sum(
            size
            for file, size in get_shuffle_file_sizes(spark).items()
            if file not in existing_files
        )
        < 50_000
    )
    assert collect_sorted_tuples(read_load_metrics(warehouse))[-1][2:] == (
        200,
        0,
        0,
        100,
        100,
        n_old + 200,
    )


def measure_shuffle_bytes(spark, job) -> int:
    existing_files = get_shuffle_file_sizes(spark)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job()
    return sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )


def make_incompressible_payload(seed: int) -> str:
    """Return a synthetic 10,000-byte string that shuffle compression cannot shrink."""
    return Random(seed).randbytes(5000).hex()


def test_upsert_does_not_shuffle_stop_arrays_of_superseded_records(spark, tmp_path):
    records = [
        make_snapshot(
            str(n % 20),
            f"10:{n // 20:02}",
            [stop("A", station=make_incompressible_payload(n))],
        )
        for n in range(400)
    ]
    batch_df = materialize(snapshots(spark, records).repartition(16), "batch")
    job = StopStateUpserter(spark, str(tmp_path))
    with overridden(spark, {"spark.sql.files.minPartitionNum": "16"}):
        assert (
            measure_shuffle_bytes(
                spark, lambda: job.process(batch_df, Load("stream", 0))
            )
            < 2 * 20 * 10_000
        )
    assert (
        collect_sorted_tuples(job.result(), "station_code", "collected_at")
        == [("A", at("10:19"))] * 20
    )


def test_cycle_shuffles_fact_rows_once_unless_duplicated_or_renumbered(
    spark, warehouse
):
    records = [
        make_snapshot(str(n), "10:00", [stop("A", diff=make_incompressible_payload(n))])
        for n in range(200)
    ]
    for name, df in star.build_star_schema(
        materialize(snapshots(spark, records + records[:2]), "rows")
    ).items():
        warehouse.staging(name).replace(df)
    assert (
        measure_shuffle_bytes(spark, lambda: merge_star(warehouse)) < 1.5 * 200 * 10_000
    )
    assert warehouse.core("time_fact").read().count() == 200


def test_load_shuffles_rows_once_unless_key_is_duplicated_or_already_stored(
    spark, warehouse
):
    keys = [(0, record_id) for record_id in range(100)] + [
        (1, record_id) for record_id in (*range(98, 200), 99, 150)
    ]
    rows = [
        make_time_fact_row(load, record_id, f"1{load}:00")
        | {"diff": make_incompressible_payload(record_id)}
        for load, record_id in keys
    ]
    loads = {
        "time_fact": materialize(
            make_staged_loads(spark, time_fact=rows)["time_fact"], "loads"
        )
    }
    merge_loads(warehouse, loads, LOADS[:1])
    assert (
        measure_shuffle_bytes(spark, lambda: merge_loads(warehouse, loads, LOADS[1:2]))
        < 1.5 * 200 * 10_000
    )
    assert collect_sorted_tuples(read_load_metrics(warehouse))[-1][2:] == (
        104,
        0,
        0,
        100,
        2,
        200,
    )
    assert warehouse.core("time_fact").read().count() == 200

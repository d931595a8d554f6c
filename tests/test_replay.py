"""Splitting stored history into replay batches must not require a task to buffer all its rows."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from railclock.queries import streams
from railclock.session import overridden
from railclock.streaming import replay
from railclock.streaming.records import LiveBoard
from tests.builders import at, make_snapshot, snapshots, stop, collect_sorted_tuples
from tests.test_plans import make_incompressible_payload, get_shuffle_file_sizes

RECORDS = [
    make_snapshot("1", clock, [stop("A")], landed_at=at(clock))
    for clock in ("10:00", "11:00", "12:00")
]


@pytest.fixture
def sorted_feeds(monkeypatch) -> list[bool]:
    """Record whether each write of replay batches is partitioned, which makes Spark sort the rows."""
    partitioned_flags = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(self, path, **options):
        original_parquet(self, path, **options)
        if "/waiting" in path:
            partitioned_flags.append(
                any(entry.is_dir() for entry in Path(path).iterdir())
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return partitioned_flags


def test_replay_does_not_sort_input_and_keeps_output_partitioned(
    spark, data_folder, sorted_feeds
):
    records_df = streams.stream_dedupe_records(
        spark, data_folder(train_snapshots=RECORDS * 2)
    )
    assert collect_sorted_tuples(records_df, "collected_at") == [
        (at("10:00"),),
        (at("11:00"),),
        (at("12:00"),),
    ]
    assert sorted_feeds == [False] * 3
    assert all("/collection_date=" in file for file in records_df.inputFiles())


def test_delay_marts_backfill_without_sorting_input(spark, data_folder, sorted_feeds):
    series_df = streams.stream_delay_marts(spark, data_folder(train_snapshots=RECORDS))
    assert collect_sorted_tuples(series_df, "station_code", "collected_at") == [
        ("A", at("10:00"))
    ]
    assert sorted_feeds == [False] * 3


def test_delay_marts_distribute_large_history_across_tasks(
    spark, data_folder, monkeypatch
):
    monkeypatch.setattr(replay, "_TASK_BYTES", 100_000, raising=False)
    monkeypatch.setattr(replay, "_ROW_GROUPS", {"parquet.block.row.count.limit": "2"})
    stops = sorted((str(n), make_incompressible_payload(n)) for n in range(200))
    input_dir = data_folder(
        train_snapshots=[
            make_snapshot(train, "10:00", [stop(code)]) for train, code in stops
        ]
    )
    single_core_settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    existing_files = get_shuffle_file_sizes(spark)
    with overridden(spark, single_core_settings):
        series_df = streams.stream_delay_marts(spark, input_dir)
    # Each task writes all its output rows to a single shuffle file.
    assert (
        max(
            size
            for file, size in get_shuffle_file_sizes(spark).items()
            if file not in existing_files
        )
        < 200 * 10_000 / 5
    )
    assert collect_sorted_tuples(series_df, "train_id", "station_code") == stops


def test_replay_preserves_session_config_and_reverts_its_overrides_on_failure(
    spark, tmp_path
):
    config_key = "spark.sql.files.maxPartitionBytes"

    def fail(batch, load):
        raise ConnectionError(f"stopped with {spark.conf.get(config_key)}")

    job = LiveBoard(spark, str(tmp_path))
    job.process = fail
    with overridden(spark, {config_key: "3m"}), pytest.raises(
        Exception, match="stopped with 3m"
    ):
        replay.replay(job, [snapshots(spark, RECORDS)], "landed_at")
    assert (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None
    )
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )

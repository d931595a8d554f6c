"""Tests for streaming jobs with late records, duplicates, restarts and replayed batches."""

import os
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railclock.operators.delays import final_stop_per_run, stop_delay_series
from railclock.operators.records import parse_records
from railclock.queries.streams import stream_dedupe_within_watermark
from railclock.sources.datasets import SCHEMAS
from railclock.sources.lake import Lake
from railclock.streaming import job as stream_job
from railclock.streaming.forecast_positions import ForecastPositionJoiner
from railclock.streaming.job import StreamJob, read_parquet_stream
from railclock.streaming.lake_ingest import LakeIngest
from railclock.streaming.marts import DelayMarts
from railclock.streaming.monitors import (
    DelayAlerts,
    OriginDelayWindows,
    TrackingSessions,
)
from railclock.streaming.records import (
    LiveBoard,
    RecordDeduplicator,
    StopStateUpserter,
    WatermarkDeduplicator,
)
from tests import awkward_data
from tests.builders import (
    SERVICE_DATE,
    at,
    read_lake_contents,
    write_lake_file,
    make_snapshot,
    snapshots,
    stop,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows


class StreamJobHarness:
    """Writes input files for a streaming job and restarts it from its checkpoint for each batch."""

    def __init__(
        self, spark, base_dir: Path, job, *job_args, datasets=("train_snapshots",)
    ):
        self._spark = spark
        self._folder = base_dir
        self._datasets = datasets
        self.job = lambda: job(spark, str(base_dir / "job"), *job_args)

    def _drain(self, job: StreamJob) -> StreamJob:
        job.drain(
            *(
                read_parquet_stream(
                    self._spark, str(self._folder / name), SCHEMAS[name]
                )
                for name in self._datasets
            )
        )
        return job

    def _land(self, batches) -> None:
        for name, rows in zip(self._datasets, batches):
            source_dir = self._folder / name
            source_dir.mkdir(exist_ok=True)
            table = pa.Table.from_pylist(rows, awkward_data.SCHEMAS[name])
            pq.write_table(
                table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
            )

    def deliver(self, *batches) -> StreamJob:
        self._land(batches)
        return self._drain(self.job())

    def deliver_twice(self, *batches) -> StreamJob:
        """Force a replay by failing after the batch is written but before Spark commits it to the checkpoint."""
        self._land(batches)
        job = self.job()
        original_process = job.process

        def process_and_fail(batch, load):
            original_process(batch, load)
            raise ConnectionError("stopped")

        job.process = process_and_fail
        with pytest.raises(Exception, match="stopped"):
            self._drain(job)
        return self._drain(self.job())


def make_delay_snapshot(collected_time, delay_minutes=0, train="1", **fields) -> dict:
    return make_snapshot(
        train,
        collected_time,
        [stop("A"), stop("B", eta="5 min", diff_min=delay_minutes)],
        departed=True,
        **fields,
    )


def test_deduplicator_removes_duplicates_and_quarantines_missing_timestamps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_job, "_MAX_PIECES", 1)
    harness = StreamJobHarness(spark, tmp_path, RecordDeduplicator)
    harness.deliver([make_delay_snapshot("12:00"), make_delay_snapshot("12:00")])
    job = harness.deliver_twice(
        [
            make_delay_snapshot("12:00"),
            make_delay_snapshot("01:00", instance=""),
            make_delay_snapshot("13:00", collected_at=""),
        ]
    )
    assert collect_sorted_tuples(
        job.result(), "collected_at", "train_instance_date"
    ) == [(at("01:00"), None), (at("12:00"), SERVICE_DATE)]
    assert collect_sorted_tuples(job.quarantine.read(), "reason") == [("bad_stamp",)]
    assert len(job.result().inputFiles()) == 1


def test_watermark_deduplicator_removes_duplicates_and_quarantines_late_records(
    spark, tmp_path
):
    harness = StreamJobHarness(
        spark, tmp_path, WatermarkDeduplicator, timedelta(hours=2)
    )
    harness.deliver_twice([make_delay_snapshot("12:00"), make_delay_snapshot("12:00")])
    job = harness.deliver(
        [
            make_delay_snapshot("12:00"),
            make_delay_snapshot("10:00"),
            make_delay_snapshot("09:59"),
            make_delay_snapshot("13:00", collected_at="noon"),
        ]
    )
    assert collect_sorted_tuples(job.result(), "collected_at") == [
        (at("10:00"),),
        (at("12:00"),),
    ]
    assert collect_sorted_tuples(job.quarantine.read(), "stamp", "reason") == [
        ("2025-08-16_09_59", "too_late"),
        ("noon", "bad_stamp"),
    ]


def test_late_record_inserts_new_stops_without_overwriting_existing_ones(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, StopStateUpserter)
    harness.deliver([make_snapshot("1", "12:00", [stop("B", diff_min=None)])])
    job = harness.deliver_twice(
        [make_delay_snapshot("11:00", 7), make_delay_snapshot("13:00", instance="")]
    )
    rows = collect_sorted_tuples(
        job.result(), "station_code", "collected_at", "diff_min"
    )
    assert rows == [("A", at("11:00"), None), ("B", at("12:00"), None)]
    assert collect_sorted_tuples(job.quarantine.read(), "reason") == [("bad_date",)]


def test_delay_marts_match_batch_results_after_each_micro_batch(spark, tmp_path):
    tomorrow = SERVICE_DATE.replace(day=SERVICE_DATE.day + 1)
    batches = [
        [make_snapshot("1", "13:10", [stop("C", ("13:00", "13:09"))])],
        # Late record with a preceding stop and an earlier report of the stored arrival.
        [
            make_snapshot(
                "1",
                "13:05",
                [stop("B", ("12:00", "12:01")), stop("C", ("13:00", "13:04"))],
            )
        ],
        # A second run changes the route, and the change must propagate to the first run.
        [
            make_snapshot(
                "1",
                "10:00",
                [stop("B", eta="2 h", day=tomorrow)],
                day=tomorrow,
                to_loc="Z",
            )
        ],
    ]
    harness = StreamJobHarness(spark, tmp_path, DelayMarts)
    delivered_records = []
    for deliver, batch in zip(
        [harness.deliver, harness.deliver_twice, harness.deliver], batches
    ):
        job = deliver(batch)
        delivered_records += batch
        assert_same_rows(
            job.stop_series.read(),
            stop_delay_series(snapshots(spark, delivered_records)),
        )
        assert_same_rows(
            job.final_stops.read(),
            final_stop_per_run(snapshots(spark, delivered_records)),
        )


def test_live_board_keeps_latest_status_and_latest_valid_position(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, LiveBoard)
    harness.deliver([make_delay_snapshot("12:00", 4, lat=0.0, lng=0.0)])
    board_df = harness.deliver(
        [make_delay_snapshot("11:00", 9, lat=45.0, lng=-73.0, arrived=True)]
    ).result()
    assert collect_sorted_tuples(board_df) == [
        ("1", SERVICE_DATE, at("12:00"), "running", "B", 4, 45.0, -73.0, at("11:00"))
    ]


def test_late_record_splits_alert(spark, tmp_path):
    columns = ["opened_at", "closed_at", "n_records", "peak_delay_minutes"]
    harness = StreamJobHarness(spark, tmp_path, DelayAlerts)
    job = harness.deliver(
        [
            make_delay_snapshot("09:50", 14),
            make_delay_snapshot("10:00", 15),
            make_delay_snapshot("10:10", 10),
            make_delay_snapshot("10:20", 30),
        ]
    )
    assert collect_sorted_tuples(job.result(), *columns) == [(at("10:00"), None, 3, 30)]
    job = harness.deliver_twice(
        [make_delay_snapshot("10:05", 9), make_delay_snapshot("10:20", 30)]
    )
    assert collect_sorted_tuples(job.result(), *columns) == [
        (at("10:00"), at("10:05"), 1, 15),
        (at("10:20"), None, 1, 30),
    ]


def test_late_record_merges_two_sessions(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, TrackingSessions)
    job = harness.deliver(
        [
            make_delay_snapshot("10:00"),
            make_delay_snapshot("10:20"),
            make_delay_snapshot("10:00", train="2"),
        ]
    )
    assert collect_sorted_tuples(job.result(), "train_id", "n_records") == [
        ("1", 1),
        ("1", 1),
        ("2", 1),
    ]
    job = harness.deliver([make_delay_snapshot("10:10")])
    assert collect_sorted_tuples(job.result(), "train_id", "n_records") == [
        ("1", 3),
        ("2", 1),
    ]


def test_windows_include_late_records_and_exclude_duplicates(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, OriginDelayWindows)
    harness.deliver([make_delay_snapshot("01:00", 6)])
    windows_df = harness.deliver_twice(
        [make_delay_snapshot("01:00", 6), make_delay_snapshot("00:59", -2)]
    ).result()
    shared_windows = [(at(f"00:{minute}"), 2, 1, 2.0, 6) for minute in (15, 30, 45)]
    assert collect_sorted_tuples(windows_df.drop("from_loc")) == [
        (at("00:00"), 1, 0, -2.0, -2),
        *shared_windows,
        (at("01:00"), 1, 1, 6.0, 6),
    ]


def test_stream_join_writes_each_match_once_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_fact_row(record_id):
        timestamps = dict.fromkeys(
            ["collected_at", "collected_at_t", "arrival_eta"], at("10:00")
        )
        return {
            "train_stop_record_id": record_id,
            "train_instance_id": 1,
            "load_date": SERVICE_DATE,
        } | timestamps

    harness = StreamJobHarness(
        spark,
        tmp_path,
        ForecastPositionJoiner,
        datasets=("staged_time_fact", "staged_position_fact"),
    )
    harness.deliver([make_fact_row(1), make_fact_row(4)], [make_fact_row(2)])
    job = harness.deliver_twice(
        [make_fact_row(2), make_fact_row(3), make_fact_row(3)],
        [make_fact_row(1), make_fact_row(3)],
    )
    assert collect_sorted_tuples(job.result(), "train_stop_record_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]


def test_ingest_loads_each_file_exactly_once_regardless_of_name_or_mtime(
    lake, tmp_path, monkeypatch
):
    def ingest() -> LakeIngest:
        job = LakeIngest(lake, str(tmp_path / "job"))
        job.ingest_available()
        return job

    def archive_one_and_fail(self, moves):
        original_move(self, moves.orderBy("file_path").limit(1))
        raise ConnectionError("stopped")

    def ingest_with_failure_and_retry() -> LakeIngest:
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(Lake, "move", archive_one_and_fail)
            ingest()
        return ingest()

    original_move = Lake.move
    ignored_paths = [
        "datafiles/retry/a.json",
        "datafiles/folder.json/a.json",
        "datafiles/a.json.tmp",
    ]
    for path in [
        "datafiles/1 é%41.json",
        "datafiles/2.json",
        "datafiles/_hidden.json",
        *ignored_paths,
    ]:
        write_lake_file(lake, path, [make_snapshot(path, "10:00", [stop("A")])])
    write_lake_file(lake, "datafiles/empty.json", "")
    ingest_with_failure_and_retry()

    # Write a new file that reuses an ingested file's name and has a much older modification time.
    write_lake_file(
        lake, "datafiles/2.json", [make_snapshot("again", "10:05", [stop("A")])]
    )
    shutil.copystat(shutil.__file__, tmp_path / "lake/datafiles/2.json")
    job = ingest_with_failure_and_retry()

    train_ids = [train for (train,) in collect_sorted_tuples(job.result(), "train_id")]
    assert train_ids == [
        "again",
        "datafiles/1 é%41.json",
        "datafiles/2.json",
        "datafiles/_hidden.json",
    ]
    assert collect_sorted_tuples(job.quarantine.read(), "file_path") == [
        ("datafiles/empty.json",)
    ]
    assert sorted(
        path for path in read_lake_contents(lake) if path.startswith("datafiles/")
    ) == sorted(ignored_paths)


def test_running_ingest_processes_files_as_they_arrive(lake, tmp_path):
    job = LakeIngest(lake, str(tmp_path / "job"))
    query = job.start(job.landing_stream(), every="100 milliseconds")
    try:
        # Backdate the second file well beyond the maximum file age of Spark's file source.
        for train in "123":
            write_lake_file(lake, "draft", [make_snapshot(train, "10:00", [stop("A")])])
            if train == "2":
                os.utime(tmp_path / "lake/draft", (1e9, 1e9))
            (tmp_path / "lake/draft").rename(tmp_path / f"lake/datafiles/{train}.json")
            # Wait twice: the first call may return after a trigger that listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result(), "train_id") == [("1",), ("2",), ("3",)]
    assert sorted(read_lake_contents(lake)) == [
        f"processed/{train}.json" for train in "123"
    ]


def test_every_input_row_is_emitted_deduplicated_or_quarantined(
    spark, awkward_dir, tmp_path
):
    deduplicated_df = stream_dedupe_within_watermark(spark, awkward_dir, str(tmp_path))
    quarantined_df = WatermarkDeduplicator(
        spark, str(tmp_path), timedelta()
    ).quarantine.read()
    input_df = parse_records(
        spark.read.parquet(f"{awkward_dir}/train_snapshots.parquet")
    )
    key_columns = ["train_id", "collected_at"]
    assert (
        deduplicated_df.count()
        == deduplicated_df.select(key_columns).distinct().count()
    )
    assert (
        input_df.count()
        == input_df.join(deduplicated_df, key_columns, "left_semi").count()
        + quarantined_df.count()
    )
    assert collect_sorted_tuples(quarantined_df.select("reason").distinct()) == [
        ("bad_stamp",),
        ("too_late",),
    ]

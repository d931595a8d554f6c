"""Tests for file handling in the collector, batch load and archive jobs. The malformed contents are synthetic."""

import json
import logging

import pyarrow as pa
import pytest

from railclock.analytics.feed_quality import detect_schema_drift
from railclock.plans import staging
from railclock.plans.archive import archive_consumed, archive_prefix
from railclock.plans.collector import collect
from railclock.schemas import STAR_TABLES
from railclock.session import overridden
from railclock.sources import object_tasks
from railclock.sources.lake import Lake
from railclock.sources.table import Table
from tests.builders import (
    SERVICE_DATE,
    make_df,
    read_lake_contents,
    write_lake_file,
    make_snapshot,
    stop,
    collect_sorted_tuples,
    make_sample_snapshots,
)


def test_collector_timestamps_records_preserves_fields_and_reports_rejections(
    spark, lake
):
    record = {
        "from": "É",
        "lat": 45.25,
        "speed": "n/a",
        "notes": [{"text": 'a "b"\n'}, None],
        "to": None,
    }
    downloads = [
        (
            "feed_2025-08-16_12_10.json",
            json.dumps({"7 (b)": record | {"train_id": "other"}}, indent=2),
        ),
        ("feed_2025-08-16_12_15.json", "{}"),
        ("feed_2025-08-16_12_20.json", '{"1": {}, "2": null}'),
        ("feed_2025-08-16_12_25.json", '{"1": {'),
        ("feed_2025-08-16_25_00.json", "{}"),
        ("../feed_2025-08-16_12_30.json", "{}"),
    ]
    for _ in range(2):
        rejected = collect(
            make_df(spark, "file_name string, body string", downloads), lake
        )

    files = read_lake_contents(lake)
    assert {path: json.loads(content) for path, content in files.items()} == {
        "datafiles/feed_2025-08-16_12_10.json": [
            record | {"train_id": "7 (b)", "collected_at": "2025-08-16_12_10"}
        ],
        "datafiles/feed_2025-08-16_12_15.json": [],
    }
    assert not any(b"\n" in content for content in files.values())
    reasons = [reason for _, reason in collect_sorted_tuples(rejected)]
    assert reasons == [
        "unsafe_name",
        "record_not_an_object",
        "not_a_json_object",
        "bad_stamp",
    ]


def test_collector_preserves_all_records_in_large_download(spark, lake):
    document = {
        str(train_id): {"times": [stop("A", ("12:00", "12:01"))]}
        for train_id in range(20_000)
    }
    collect(
        make_df(
            spark,
            "file_name string, body string",
            [("feed_2025-08-16_12_10.json", json.dumps(document))],
        ),
        lake,
    )
    assert collect_sorted_tuples(
        staging.read_lake_snapshots(lake),
        "count(DISTINCT train_id)",
        "sum(size(times))",
    ) == [(20_000, 20_000)]


def test_load_stages_quarantines_and_archives_only_consumed_files(
    lake, warehouse, monkeypatch, caplog
):
    write_lake_file(
        lake,
        "datafiles/good.json",
        [
            *make_sample_snapshots(),
            make_snapshot("9", "10:00", [stop("A")], instance="soon"),
        ],
    )
    write_lake_file(lake, "datafiles/empty.json", "")
    write_lake_file(lake, "datafiles/latin.json", b'[{"from": "\xe9"}]')
    write_lake_file(lake, "datafiles/retry/nested.json", make_sample_snapshots())
    original_write_staging = staging.write_staging

    def add_file_then_write_staging(*args):
        write_lake_file(
            lake,
            "datafiles/meanwhile.json",
            [make_snapshot("70", "15:00", [stop("A")])],
        )
        original_write_staging(*args)

    with monkeypatch.context() as patch, caplog.at_level(logging.INFO, "railclock"):
        patch.setattr(staging, "write_staging", add_file_then_write_staging)
        staging.load_lake_to_staging(lake, warehouse)

    archived = {f"processed/{name}.json" for name in ("good", "empty", "latin")}
    assert read_lake_contents(lake).keys() == {
        "datafiles/meanwhile.json",
        "datafiles/retry/nested.json",
        *archived,
    }
    assert [warehouse.staging(name).read().count() for name in STAR_TABLES] == [
        12,
        6,
        2,
        4,
        1,
        6,
    ]
    assert (
        warehouse.staging("time_fact").partitions()
        == warehouse.staging("position_fact").partitions()
        == {str(SERVICE_DATE)}
    )
    corrupt_files = warehouse.quarantine(staging.CORRUPT_FILES).read()
    assert collect_sorted_tuples(corrupt_files, "file_path") == [
        ("datafiles/empty.json",),
        ("datafiles/latin.json",),
    ]
    assert collect_sorted_tuples(
        warehouse.quarantine(staging.UNUSABLE_RECORDS).read(), "train_id", "reason"
    ) == [("9", "bad_date")]
    assert "diffMin" in caplog.text and caplog.text.count("Staged {") == 5

    staging.load_lake_to_staging(lake, warehouse)
    assert collect_sorted_tuples(warehouse.staging("time_fact").read(), "train_id") == [
        ("70",)
    ]


def test_failed_load_archives_nothing(lake, warehouse, monkeypatch):
    def raise_storage_error(*args, **kwargs):
        raise OSError("storage is down")

    write_lake_file(lake, "datafiles/good.json", make_sample_snapshots())
    monkeypatch.setattr(Table, "replace", raise_storage_error)
    with pytest.raises(OSError, match="storage is down"):
        staging.load_lake_to_staging(lake, warehouse)
    assert list(read_lake_contents(lake)) == ["datafiles/good.json"]


def test_file_modified_after_listing_is_not_archived(lake):
    write_lake_file(lake, "datafiles/a.json", "[]")
    listing = lake.landed_files()
    write_lake_file(lake, "datafiles/a.json", "[{}]")
    archive_consumed(lake, listing)
    assert read_lake_contents(lake) == {"datafiles/a.json": b"[{}]"}


def test_interrupted_archive_resumes_idempotently_without_data_loss(lake, monkeypatch):
    colliding_paths = [
        "datafiles/a.json",
        "datafiles/retry/a.json",
        "datafiles_old/a.json",
        "processed/a.json",
    ]
    ignored_paths = ["datafiles/b.JSON", "datafiles/b.json.tmp", "other/c.json"]
    for path in colliding_paths + ignored_paths:
        write_lake_file(lake, path, path)
    original_move = Lake.move

    def move_then_fail(self, moves):
        original_move(self, moves)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Lake, "move", move_then_fail)
        archive_prefix(lake)
    archive_prefix(lake)

    expected = {path: path.encode() for path in ignored_paths} | {
        "processed/a.json": b"datafiles_old/a.json"
    }
    assert read_lake_contents(lake) == expected
    assert sorted(read_lake_contents(lake.superseded()).values()) == [
        path.encode() for path in colliding_paths if "old" not in path
    ]
    assert archive_prefix(lake).isEmpty()
    assert read_lake_contents(lake) == expected


@pytest.mark.parametrize("prefix", ["", "a", "a/", "a/b", "a/b/", "missing/x"])
def test_listing_returns_files_matching_prefix(lake, prefix):
    paths = [
        ".a",
        "_railclock/a.json",
        "a.json",
        "a/b.json",
        "a/b/c/d.json",
        "a/bb/e",
        "ab/f.json",
        "z",
    ]
    for path in paths:
        write_lake_file(lake, path, path)
    expected = [(path, len(path)) for path in paths if path.startswith(prefix)]
    assert collect_sorted_tuples(lake.files(prefix), "file_path", "n_bytes") == expected


def test_put_rejects_path_traversal(spark, lake):
    with pytest.raises(Exception, match="not a path inside the lake"):
        lake.put(
            make_df(
                spark,
                "file_path string, body string",
                [("datafiles/../../outside.json", "[]")],
            )
        )


def test_read_falls_back_to_object_tasks_only_for_files_spark_skips(
    spark, tmp_path, monkeypatch
):
    def fake_read_files(root, batches):
        for batch in batches:
            yield batch.append_column(
                "body", pa.array([b"fetched"] * len(batch), pa.binary())
            )

    lake = Lake(spark, str(tmp_path / "a [lake] {1}"))
    regular_files = ["a.json", "b é%41*.json", "c=1/d.json"]
    skipped_files = ["_e.json", ".f.json", "10:00.json", "_g/h.json"]
    for name in regular_files + skipped_files:
        write_lake_file(lake, f"datafiles/{name}", name)
    assert collect_sorted_tuples(lake.read(lake.files()), "body") == [
        (name,) for name in sorted(regular_files + skipped_files)
    ]
    monkeypatch.setattr(object_tasks, "read_files", fake_read_files)
    assert collect_sorted_tuples(lake.read(lake.files()), "body") == [
        (body,) for body in regular_files + ["fetched"] * len(skipped_files)
    ]


@pytest.mark.parametrize(
    ("n_records", "n_characters"), [(135, 1_000_000), (1, 21_000_000)]
)
def test_large_documents_are_not_treated_as_corrupt(
    spark, lake, warehouse, tmp_path, n_records, n_characters
):
    record = {
        "instance": str(SERVICE_DATE),
        "times": [{"code": "A"}],
        "notes": "x" * n_characters,
    }
    downloads = Lake(spark, str(tmp_path / "downloads"))
    write_lake_file(
        downloads,
        "feed_2025-08-16_12_10.json",
        json.dumps(dict.fromkeys(range(n_records), record)),
    )
    assert collect(
        downloads.read(downloads.files()).withColumnRenamed("file_path", "file_name"),
        lake,
    ).isEmpty()
    drift = detect_schema_drift(lake.read(lake.landed_files())).filter(
        "verdict = 'unknown'"
    )
    assert collect_sorted_tuples(drift, "field_path", "n_values") == [
        ("notes", n_records)
    ]
    staging.load_lake_to_staging(lake, warehouse)
    assert warehouse.staging("time_fact").read().count() == n_records


def test_valid_file_exceeding_nesting_limit_fails_load_and_is_not_archived(
    lake, warehouse
):
    write_lake_file(
        lake, "datafiles/deep.json", '[{"notes": ' + "[" * 2000 + "]" * 2000 + "}]"
    )
    with pytest.raises(Exception, match="too large or deep"):
        staging.load_lake_to_staging(lake, warehouse)
    assert list(read_lake_contents(lake)) == ["datafiles/deep.json"]


def test_collector_requires_session_to_allow_duplicate_keys(spark, lake):
    downloads = make_df(spark, "file_name string, body string", [])
    with overridden(
        spark, {"spark.sql.variant.allowDuplicateKeys": "false"}
    ), pytest.raises(ValueError, match="true"):
        collect(downloads, lake)
